"""From raw documents to token ids: language, repeated lines, near copies, leaks, pieces.

Each stage takes ``(spark, docs, data_dir)``.  All but the last return the
columns of ``docs``, and each works on what the one before it has kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegraph.llm import decontaminate, language, line_dedup, pieces, simhash
from tidegraph.llm.joins import join_written
from tidegraph.llm.text import read_text_table
from tidegraph.session import materialize

# Texts whose best language is less certain than this are rejected.
LEAST_CERTAINTY = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language can be told; texts without letters go."""
    found = language.identify(docs, language.fit(docs, key=F.col("doc_id")))
    rejected = materialize(found.where((F.col("lang_pred") == language.UNDETERMINED) | (F.col("score") < LEAST_CERTAINTY))
                           .select("doc_id").distinct())
    return join_written(docs, rejected, "doc_id", "left_anti")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that an earlier line repeats."""
    return line_dedup.drop_repeated_lines(docs).drop("removed_lines").withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group of near copies."""
    groups = simhash.near_duplicates(docs, shingle_words=4, radius=4)
    copies = materialize(groups.where("doc_id != component_id").select("doc_id").distinct())
    return join_written(docs, copies, "doc_id", "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.without_leaks(docs, read_text_table(spark, data_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of every document."""
    return pieces.encode_texts(docs, pieces.PieceModel.load())


STAGES = [
    ("language ID", keep_known_languages),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("SentencePiece encoding", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents, each written before the next one reads it."""
    docs = read_text_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs
