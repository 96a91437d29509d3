"""One function of ``(spark, data_dir)`` per operator, with the settings used in production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegraph.llm import decontaminate, katz, language, line_dedup, page_text, pieces, pivot_search, quality, simhash
from tidegraph.llm.text import read_text_table


def fold(folds: int):
    """A document's fold, from its id alone."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """log10 probability of every document under a model learnt from six of seven folds."""
    docs = read_text_table(spark, data_dir, "documents")
    scores = katz.katz_scores(docs, train=fold(7) != 2)
    return scores.select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return page_text.extract_main_text(read_text_table(spark, data_dir, "pages"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; one of five folds is kept out of training."""
    docs = read_text_table(spark, data_dir, "documents")
    model = language.fit(docs.where(fold(5) != 0), key=F.col("doc_id"))
    return language.identify(docs, model).withColumn("held_out", fold(5) == 0)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and group of near copies of every document."""
    return simhash.near_duplicates(read_text_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word statistics, compression ratios and verdict of every document."""
    return quality.quality_rules(read_text_table(spark, data_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that an earlier line repeats or nearly repeats."""
    return line_dedup.drop_repeated_lines(read_text_table(spark, data_dir, "documents").select("doc_id", "text"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to its text."""
    return pieces.encode_texts(read_text_table(spark, data_dir, "documents"), pieces.PieceModel.load())


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, as it stands or with other values."""
    return decontaminate.find_leaks(read_text_table(spark, data_dir, "documents"), read_text_table(spark, data_dir, "benchmark"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hundredth embedding, by id, the ten others with the largest inner product."""
    return pivot_search.largest_products(read_text_table(spark, data_dir, "embeddings"), queries=F.col("vec_id") % 100 == 0)
