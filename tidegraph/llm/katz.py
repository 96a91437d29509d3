"""Katz backoff language model over word n-grams, built and applied at corpus scale.

The probability of a word after a history of up to ``order - 1`` words is its
Good-Turing discounted relative frequency if the n-gram was seen in training,
else its probability after the history without its first word, times a backoff
weight that makes the probabilities after each history sum to one.  A single
word's probability backs off in turn to one unknown word.

Texts are held as *blocks* of local word numbers.  A block asks for the corpus
count of each of its distinct n-grams once, however often they occur,
and the answers come back in the order of the questions, so frequent words and
repeated passages cost no more than rare ones.  Counts are asked for one length
of n-grams after the other, so that only one length's questions are on disk.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidegraph.llm.text import as_bytes
from tidegraph.session import discard, materialize, materialize_buckets

BLOCK_TOKENS = 800_000
BUCKET_KEYS = 2_000_000
# Counts up to this one are discounted by Good-Turing, larger ones by as much as this one.
RELIABLE = 5
ORDER = 3
END = b"\n"  # no word, as it is white space
START = np.uint64(0x5851F42D4C957F2D)  # stands for each word before a text

BLOCK_DDL = "block long, ids array<long>, train array<boolean>, tokens binary, words binary"
QUESTION_DDL = "length int, bucket int, block long, keys binary, counts binary"
ANSWER_DDL = "length int, bucket int, block long, totals binary, owned binary, shared binary, spectrum array<long>"
DOCS_DDL = ("struct<ids: array<long>, train: array<boolean>, n_tokens: array<long>, n_known: array<long>, "
            "base: array<double>, score: array<double>>")
# Per length: the counts of histories that backed off, with and without their first word, and the text and history of each such place.
OPEN_DDL = "array<struct<counts: binary, shorter: binary, docs: binary, histories: binary>>"
PARTIAL_DDL = (f"length int, bucket int, block long, keys binary, needed binary, discounted binary, lower binary, "
               f"docs {DOCS_DDL}, open {OPEN_DDL}")


def pack(values: np.ndarray) -> bytes:
    """Compressed bytes of an array, equal-weight bytes side by side."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return zstandard.ZstdCompressor(level=1).compress(planes)


def unpack(data: bytes, dtype: type) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(size, -1)
    return np.ascontiguousarray(planes.T).view(dtype).ravel()


def pack_sorted(keys: np.ndarray) -> bytes:
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data, np.uint64), dtype=np.uint64)


def pack_repeated(values: np.ndarray) -> bytes:
    """Compressed bytes of an array with few distinct values: these, and the number of the one at each place."""
    distinct, of = np.unique(values, return_inverse=True)
    head = pack(distinct)
    return len(head).to_bytes(4, "little") + head + pack(of.astype(np.min_scalar_type(len(distinct))))


def unpack_repeated(data: bytes, dtype: type) -> np.ndarray:
    cut = 4 + int.from_bytes(data[:4], "little")
    distinct = unpack(data[4:cut], dtype)
    return distinct[unpack(data[cut:], np.min_scalar_type(len(distinct)))]


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """64-bit hashes of ordered pairs of hashes."""
    with np.errstate(over="ignore"):
        mixed = (first * np.uint64(0x9E3779B97F4A7C15)) ^ (second + (first >> np.uint64(29)))
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return mixed ^ (mixed >> np.uint64(32))


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """One row at a time, as each holds a whole block."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


class Numbers(dict):
    """Words numbered in the order of their first use."""

    def __missing__(self, word: bytes) -> int:
        self[word] = len(self)
        return self[word]


def text_blocks(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of (id, text, train) rows; each text is closed by an end token, number 0."""
    task, made = TaskContext.get().partitionId(), 0

    def block() -> pa.RecordBatch:
        words = np.fromiter(map(xxhash.xxh64_intdigest, numbers), np.uint64, len(numbers))
        row = (task << 32 | made, ids, train, pack(np.concatenate(tokens)), pack(words))
        return pa.RecordBatch.from_arrays(
            [pa.array([v], t) for v, t in zip(row, (pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.binary(), pa.binary()))],
            ["block", "ids", "train", "tokens", "words"])

    numbers, ids, train, tokens, size = Numbers({END: 0}), [], [], [], 0
    for batch in rows:
        for doc, text, learn in zip(batch.column(0).to_pylist(), as_bytes(batch.column(1)), batch.column(2).to_pylist()):
            words = text.lower().split()
            words.append(END)
            tokens.append(np.fromiter(map(numbers.__getitem__, words), np.uint32, len(words)))
            ids.append(doc)
            train.append(bool(learn))
            size += len(words)
            if size >= BLOCK_TOKENS:
                yield block()
                made += 1
                numbers, ids, train, tokens, size = Numbers({END: 0}), [], [], [], 0
    if ids:
        yield block()


@dataclass
class Grams:
    """A block's distinct n-grams of one length, in the order of their hashes.

    ``at`` is a place of each, ``of`` the n-gram that ends at each place, and
    ``history`` the one that ends before it, counted with a history of ``START``
    alone at number ``start``.
    """

    keys: np.ndarray
    of: np.ndarray
    at: np.ndarray | None = None
    history_keys: np.ndarray | None = None
    history: np.ndarray | None = None
    start: int = 0


@dataclass
class Block:
    """Texts side by side, with their n-grams from single words up."""

    doc: np.ndarray
    learn: np.ndarray
    end: int
    grams: list[Grams]

    @classmethod
    def read(cls, train: list[bool], tokens: bytes, words: bytes, order: int) -> Block:
        local, hashes = unpack(tokens, np.uint32), unpack(words, np.uint64)
        by_hash = np.argsort(hashes)
        place = np.empty(len(by_hash), np.uint32)
        place[by_hash] = np.arange(len(by_hash), dtype=np.uint32)
        ends = np.flatnonzero(local == 0)
        sizes = np.diff(ends, prepend=-1)
        first = np.concatenate([[0], ends[:-1] + 1])
        word, start = hashes[local], START
        grams, keys = [Grams(hashes[by_hash], place[local])], word
        for _ in range(order - 1):
            below = grams[-1]
            at_start = int(np.searchsorted(below.keys, start))
            history = np.roll(below.of, 1)
            history += history >= at_start
            history[first] = at_start
            before = np.roll(keys, 1)
            before[first] = start
            keys = pair_keys(before, word)
            unique, at, of = np.unique(keys, return_index=True, return_inverse=True)
            grams.append(Grams(unique, of.astype(np.uint32), at, np.insert(below.keys, at_start, start), history, at_start))
            start = pair_keys(np.array([start]), np.array([START]))[0]
        return cls(np.repeat(np.arange(len(ends), dtype=np.uint32), sizes), np.repeat(np.array(train, bool), sizes), int(place[0]), grams)


def split_by_bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Bounds of ``buckets`` equal ranges of hash values in sorted ``keys``."""
    edges = np.array([(i << 64) // buckets for i in range(buckets)], np.uint64)
    return np.append(np.searchsorted(keys, edges), len(keys))


def count_questions(length: int, buckets: int):
    """Function from blocks to their distinct n-grams of one length, with counts in training texts."""
    def ask(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(rows):
            block = Block.read(row["train"], row["tokens"], row["words"], length)
            grams = block.grams[-1]
            counts = np.bincount(grams.of, block.learn, len(grams.keys)).astype(np.uint32)
            cuts = split_by_bucket(grams.keys, buckets)
            out = [(length, i, row["block"], pack_sorted(grams.keys[a:b]), pack(counts[a:b]))
                   for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), (pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary()))],
                ["length", "bucket", "block", "keys", "counts"])
    return ask


def count_answers(group: pa.Table) -> pa.Table:
    """Corpus totals of one bucket's keys, for each block in the order it asked.

    Each key seen in training is owned by one block, which will add it to the
    backoff sums.  ``shared`` marks keys that several blocks hold.  ``spectrum`` holds tokens, types and types seen 1, 2, ... times.
    """
    blocks = group.column("block").to_pylist()
    keys = [unpack_sorted(k) for k in group.column("keys").to_pylist()]
    counts = np.concatenate([unpack(c, np.uint32) for c in group.column("counts").to_pylist()])
    cuts = np.cumsum([0, *map(len, keys)])
    unique, of = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(of, counts, len(unique)).astype(np.uint64)
    seen = np.flatnonzero(counts)[::-1]
    first = np.full(len(unique), -1)
    first[of[seen]] = seen  # the last write, by the first block, stays
    owned = np.zeros(len(counts), bool)
    owned[first[first >= 0]] = True
    shared = (np.bincount(of) > 1)[of]
    spectrum = [int(totals.sum()), int((totals > 0).sum()), *(int((totals == r).sum()) for r in range(1, RELIABLE + 2))]
    rows = [(blocks[i], pack(totals[of[a:b]]), pack(np.packbits(owned[a:b])), pack(np.packbits(shared[a:b])), spectrum if i == 0 else None)
            for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:]))]
    length, bucket = group.column("length")[0].as_py(), group.column("bucket")[0].as_py()
    columns = [[length] * len(rows), [bucket] * len(rows), *zip(*rows)]
    types = (pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.list_(pa.int64()))
    return pa.table([pa.array(c, t) for c, t in zip(columns, types)],
                    names=["length", "bucket", "block", "totals", "owned", "shared", "spectrum"])


@dataclass(frozen=True)
class Discounts:
    """Good-Turing discounts from how many types were seen once, twice, and so on."""

    tokens: int
    types: int
    amounts: tuple[float, ...]
    left: float

    @classmethod
    def of(cls, spectrum: list[int]) -> Discounts:
        tokens, types, *seen = spectrum
        amounts = [0.0]
        for r in range(1, RELIABLE + 1):
            amount = r - (r + 1) * seen[r] / seen[r - 1] if seen[r - 1] else 0.5
            amounts.append(amount if 0 < amount < r else 0.5)  # small corpora have ragged counts
        rest = types - sum(seen[:RELIABLE])
        left = sum(a * n for a, n in zip(amounts[1:], seen)) + amounts[-1] * rest
        return cls(tokens, types, tuple(amounts), left / tokens if tokens else 1.0)

    def apply(self, counts: np.ndarray) -> np.ndarray:
        return counts - np.array(self.amounts)[np.minimum(counts, RELIABLE).astype(np.int64)]


def masked(data: bytes, size: int) -> np.ndarray:
    return np.unpackbits(unpack(data, np.uint8))[:size].astype(bool)


def evaluate_blocks(discounts: list[Discounts], buckets: int):
    """Function from blocks with their counts to scores that lack only backoff weights,
    and to each block's share of the sums that give these weights."""
    words = discounts[0]
    schema = to_arrow_schema(StructType.fromDDL(PARTIAL_DDL))

    def evaluate(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(rows):
            block = Block.read(row["train"], row["tokens"], row["words"], len(discounts))
            told = sorted(row["answers"], key=lambda a: (a["length"], a["bucket"]))
            totals, owned, shared = [], [], []
            for length in range(1, len(discounts) + 1):
                parts = [(unpack(a["totals"], np.uint64), a["owned"], a["shared"]) for a in told if a["length"] == length]
                totals.append(np.concatenate([t for t, _, _ in parts]).astype(np.float64))
                owned.append(np.concatenate([masked(o, len(t)) for t, o, _ in parts]))
                shared.append(np.concatenate([masked(s, len(t)) for t, _, s in parts]))
            known = totals[0][block.grams[0].of]
            chance = np.where(known > 0, words.apply(known) / max(words.tokens, 1), words.left)
            # Discounted count of the n-gram at each place, and the count of its history.
            left_at, all_at = words.apply(known), np.full(len(known), float(max(words.tokens, 1)))
            n_texts, n_docs, out, opened = totals[0][block.end], len(row["ids"]), [], []
            for length, (grams, discount) in enumerate(zip(block.grams[1:], discounts[1:]), 2):
                counts, mine = totals[length - 1], owned[length - 1]
                before = np.insert(totals[length - 2], grams.start, n_texts)
                left = discount.apply(counts)
                # Sums over the n-grams this block owns, by history.  Their last words were seen
                # after the shorter history too, whose count is divided by once sums are complete.
                at = grams.at[mine]
                discounted = np.bincount(grams.history[at], left[mine], len(before))
                below = np.bincount(grams.history[at], left_at[at], len(before))
                seen = counts[grams.of] > 0
                open_at = np.flatnonzero(~seen & (before[grams.history] > 0))
                needed, places, histories = np.unique(grams.history[open_at], return_index=True, return_inverse=True)
                shorter = all_at[open_at[places]]
                left_at, all_at = left[grams.of], np.maximum(before[grams.history], 1)
                chance = np.where(seen, left_at / all_at, chance)
                is_needed = np.zeros(len(before), bool)
                is_needed[needed] = True
                # No other block asks for a history that it doesn't hold.
                spots = np.flatnonzero(is_needed | ((discounted > 0) & np.insert(shared[length - 2], grams.start, True)))
                cuts = split_by_bucket(grams.history_keys[spots], buckets)
                out += [(length, i, row["block"], pack_sorted(grams.history_keys[s]), pack(np.packbits(is_needed[s])), pack_repeated(discounted[s]), pack_repeated(below[s]), None, None)
                        for i, s in enumerate(np.split(spots, cuts[1:-1])) if len(s)]
                opened.append({"counts": pack(before[needed]), "shorter": pack(shorter), "docs": pack(block.doc[open_at]),
                               "histories": pack(histories.astype(np.uint32))})
            per_doc = lambda v: np.bincount(block.doc, v, n_docs)
            base = np.log10((known + 1) / (words.tokens + words.types + 1))
            docs = {"ids": row["ids"], "train": row["train"], "n_tokens": per_doc(None).astype(np.int64),
                    "n_known": per_doc(known > 0).astype(np.int64), "base": per_doc(base), "score": per_doc(np.log10(chance))}
            out.append((0, -1, row["block"], None, None, None, None, docs, opened))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)
    return evaluate


def backoff_sums(group: pa.Table) -> pa.Table:
    """Corpus sums of one bucket's histories, for each block those it needs, in the order of their hashes."""
    keys = [unpack_sorted(k) for k in group.column("keys").to_pylist()]
    cuts = np.cumsum([0, *map(len, keys)])
    unique, of = np.unique(np.concatenate(keys), return_inverse=True)
    sums = [np.bincount(of, np.concatenate([unpack_repeated(v, np.float64) for v in group.column(c).to_pylist()]), len(unique))
            for c in ("discounted", "lower")]
    asked = [of[a:b][masked(m, b - a)] for a, b, m in zip(cuts[:-1], cuts[1:], group.column("needed").to_pylist())]
    told = [pa.array([pack(s[at]) for at in asked], pa.binary()) for s in sums]
    answers = pa.table([group.column("length"), group.column("block"), group.column("bucket"), *told],
                       names=["length", "block", "bucket", "discounted", "lower"])
    return answers.filter(pa.array([len(at) > 0 for at in asked]))


SCORE_DDL = ("{id} long, train boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def close_scores(train_tokens: int, id_col: str):
    """Function from scores and backoff sums to one finished row per text."""
    def close(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(rows):
            docs, score = row["docs"], np.array(row["docs"]["score"])
            told = sorted(row["sums"] or [], key=lambda s: (s["length"], s["bucket"]))
            for length, opened in enumerate(row["open"], 2):
                counts = unpack(opened["counts"], np.float64)
                if not len(counts):
                    continue
                discounted, lower = (np.concatenate([unpack(s[c], np.float64) for s in told if s["length"] == length])
                                     for c in ("discounted", "lower"))
                weight = (1 - discounted / counts) / (1 - lower / unpack(opened["shorter"], np.float64))
                score += np.bincount(unpack(opened["docs"], np.uint32),
                                     np.log10(weight)[unpack(opened["histories"], np.uint32)], len(score))
            n = len(score)
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs["ids"], pa.int64()), pa.array(docs["train"], pa.bool_()), pa.array(docs["n_tokens"], pa.int64()),
                 pa.array(docs["n_known"], pa.int64()), pa.array([train_tokens] * n, pa.int64()),
                 pa.array(docs["base"], pa.float64()), pa.array(score, pa.float64())],
                [id_col, "train", "n_tokens", "n_known", "train_tokens", "base_score", "score"])
    return close


def katz_scores(docs: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text", order: int = ORDER) -> DataFrame:
    """log10 probability of every whole text under a model learnt from the ``train`` rows.

    The model holds n-grams of up to ``order`` words.
    Words are lower-cased (A-Z) and each text, empty or null ones too, ends
    with an end token.  ``n_known`` counts tokens seen in training,
    ``base_score`` is the add-one unigram score over ``train_tokens``.  If
    ``train`` selects nothing, every token is the one unknown word and scores
    0.  Repeated rows count as often as they occur.
    """
    rows = docs.select(F.col(id_col), F.col(text_col), F.coalesce(train, F.lit(False)).alias("learn"))
    # Blocks lie in buckets, so that only the answers move when they meet.
    places = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = materialize_buckets(rows.mapInArrow(text_blocks, BLOCK_DDL), ["block"], places)
    n_bytes = blocks.agg(F.sum(F.length("tokens"))).first()[0] or 0
    buckets = max(1, round(n_bytes / BUCKET_KEYS))
    by_length = [materialize(blocks.mapInArrow(count_questions(n, buckets), QUESTION_DDL)
                             .groupBy("length", "bucket").applyInArrow(count_answers, ANSWER_DDL)) for n in range(1, order + 1)]
    answers = reduce(DataFrame.unionByName, by_length)
    spectra = {r["length"]: list(r)[1:] for r in answers.where("spectrum is not null").groupBy("length").agg(
        *[F.sum(F.col("spectrum")[i]).alias(f"s{i}") for i in range(RELIABLE + 3)]).collect()}
    discounts = [Discounts.of(spectra.get(n, [0] * (RELIABLE + 3))) for n in range(1, order + 1)]
    told = answers.repartition(places, "block").groupBy("block").agg(F.collect_list(F.struct("length", "bucket", "totals", "owned", "shared")).alias("answers"))
    partial = materialize(blocks.join(told, "block").mapInArrow(evaluate_blocks(discounts, buckets), PARTIAL_DDL),
                          partition_by="length")
    discard(blocks, *by_length)
    sums = (partial.where("length > 0").select("length", "bucket", "block", "keys", "needed", "discounted", "lower")
            .groupBy("length", "bucket").applyInArrow(backoff_sums, "length int, block long, bucket int, discounted binary, lower binary")
            .groupBy("block").agg(F.collect_list(F.struct("length", "bucket", "discounted", "lower")).alias("sums")))
    return (partial.where("length = 0").select("block", "docs", "open")
            .join(sums, "block", "left").mapInArrow(close_scores(discounts[0].tokens, id_col), SCORE_DDL.format(id=id_col)))
