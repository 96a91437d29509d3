"""Language identification by words first, character n-grams second.

The model holds the log frequency of known words per language.  A word that
the model does not know is scored by its longest known character n-grams,
falling back from five characters to one.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS_PER_LANGUAGE = 2_500
MAX_WORDS = 100_000
LONGEST_GRAM = 5
UNDETERMINED = "und"
CACHED_WORDS = 300_000

# Runs of letters; they can hold fractions and the like, which are no letters.
LETTERS = re.compile(r"[^\W\d_]+")
NO_LETTER = -1


@dataclass(frozen=True)
class LanguageModel:
    """Log frequencies per language of words and of character n-grams."""

    languages: tuple[str, ...]
    words: dict[str, np.ndarray]
    grams: dict[str, np.ndarray]
    unseen: np.ndarray


def grams_of(word: str, size: int) -> list[str]:
    """The n-grams of a word with its edges marked, so that endings count as such."""
    edged = f"^{word}$"
    return [edged[i:i + size] for i in range(len(edged) - size + 1)]


def log_frequencies(counts: dict[str, np.ndarray], n_languages: int) -> tuple[dict[str, np.ndarray], np.ndarray]:
    totals = sum(counts.values(), np.zeros(n_languages)) + 0.5 * (len(counts) + 1)
    return {k: np.log((c + 0.5) / totals) for k, c in counts.items()}, np.log(0.5 / totals)


def fit(labelled: DataFrame, text_col: str = "text", label_col: str = "lang", key: Column | None = None,
        rows_per_language: int = SAMPLE_ROWS_PER_LANGUAGE, max_words: int = MAX_WORDS) -> LanguageModel:
    """Learn a model from a bounded sample of labelled texts.

    About ``rows_per_language`` whole texts of each label are read, chosen by
    a hash of ``key`` (the text, if none is given); the model keeps the
    ``max_words`` most frequent words of the sample, so its size is bounded.
    Rows without a text or label are left out.
    """
    rows = labelled.where(F.col(text_col).isNotNull() & F.col(label_col).isNotNull()).select(
        F.col(text_col).alias("text"), F.col(label_col).alias("label"),
        F.pmod(F.xxhash64(key if key is not None else F.col(text_col)), F.lit(1_000_000)).alias("draw"))
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    languages = tuple(sorted(sizes))
    if not languages:
        return LanguageModel((), {}, {}, np.zeros(0))
    share = F.create_map(*[F.lit(x) for label, n in sizes.items()
                           for x in (label, min(1.0, rows_per_language / n) * 1_000_000)])
    counted = (rows.where(F.col("draw") < share[F.col("label")])
               .select("label", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), 1)).alias("word"))
               .groupBy("word", "label").count()
               .orderBy(F.desc("count"), "word", "label").limit(max_words))
    column = {label: i for i, label in enumerate(languages)}
    words: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(languages)))
    for row in counted.collect():
        words[row["word"]][column[row["label"]]] += row["count"]
    grams: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(languages)))
    for word, counts in words.items():
        damped = np.log1p(counts)  # else a few frequent words would decide what endings look like
        for size in range(1, LONGEST_GRAM + 1):
            for gram in grams_of(word, size):
                grams[gram] += damped
    by_size = [log_frequencies({g: c for g, c in grams.items() if len(g) == size}, len(languages))[0]
               for size in range(1, LONGEST_GRAM + 1)]
    word_scores, unseen = log_frequencies(words, len(languages))
    return LanguageModel(languages, word_scores, {k: v for part in by_size for k, v in part.items()}, unseen)


class WordScores(dict):
    """Word -> row of a growing matrix of per-language scores."""

    def __init__(self, model: LanguageModel):
        super().__init__({word: i for i, word in enumerate(model.words)})
        self.model = model
        self.matrix = np.zeros((len(self) + 1024, len(model.languages)))
        if model.words:
            self.matrix[:len(self)] = np.stack(list(model.words.values()))

    def backoff(self, word: str) -> np.ndarray:
        for size in range(LONGEST_GRAM, 0, -1):
            known = [g for g in map(self.model.grams.get, grams_of(word, size)) if g is not None]
            if known:
                return np.mean(known, axis=0)
        return self.model.unseen

    def __missing__(self, word: str) -> int:
        if not any(map(str.isalpha, word)):
            self[word] = NO_LETTER
            return NO_LETTER
        row = len(self)
        if row >= len(self.matrix):
            self.matrix = np.concatenate([self.matrix, np.zeros_like(self.matrix)])
        self.matrix[row] = self.backoff(word)
        self[word] = row
        return row


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``lang_pred`` and its posterior ``score`` for every document, from its whole text.

    Texts that are null or hold no letter are ``und`` with score 0, as are all
    texts if the model has seen no language.  Only the text is looked at.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = None
        for batch in batches:
            if scores is None or len(scores) > len(shared.value.words) + CACHED_WORDS:
                scores = WordScores(shared.value)
            languages, predicted, sure = shared.value.languages, [], []
            for text in batch.column(1).to_pylist():
                words = LETTERS.findall(text.lower()) if text and languages else []
                rows = list(map(scores.__getitem__, words))
                if NO_LETTER in rows:
                    rows = [row for row in rows if row != NO_LETTER]
                if not rows:
                    predicted.append(UNDETERMINED)
                    sure.append(0.0)
                    continue
                total = scores.matrix[rows].sum(axis=0)
                best = int(total.argmax())
                predicted.append(languages[best])
                sure.append(1.0 / math.fsum(np.exp(total - total[best])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), pa.array(predicted, pa.string()), pa.array(sure, pa.float64())],
                [id_col, "lang_pred", "score"])

    return docs.select(id_col, text_col).mapInArrow(predict, f"{id_col} long, lang_pred string, score double")
