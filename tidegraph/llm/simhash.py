"""SimHash near-duplicates: fingerprints, bit-sliced comparison, components.

Fingerprints within ``radius`` bits of each other agree on some of the parts
they are cut into, so candidates share a bucket keyed by those parts.  Inside
buckets the differing bits are held as vertical planes, one per bit position,
and added up for many pairs at once with bitwise counters.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegraph.llm.components import connected_components
from tidegraph.llm.text import as_bytes
from tidegraph.session import materialize

SHINGLE_WORDS = 4
RADIUS = 4
HASH_SEED = 42
# Parts that must agree beyond the pigeonhole minimum make keys longer and buckets smaller.
EQUAL_PARTS = 2
# Larger buckets are compared in pieces of this many fingerprints.
BUCKET_ROWS = 50_000
BLOCK_PAIRS = 1 << 15


def fingerprint(text: bytes, shingle_words: int) -> int:
    """64-bit SimHash of the lower-cased word shingles of a text, as a signed number."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle_words, len(words))
    spans = zip(starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), BLOCK_PAIRS):
        ones += np.unpackbits(hashes[i:i + BLOCK_PAIRS].view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text, shingle_words) for text in as_bytes(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), pa.array(prints, pa.int64())], [id_col, "print"])

    return docs.select(id_col, text_col).mapInArrow(hash_texts, f"{id_col} long, print long")


def within(differences: np.ndarray, radius: int) -> np.ndarray:
    """Which of the 64-bit ``differences`` have at most ``radius`` bits set.

    Works on blocks: bit k of all differences forms plane k, planes are added
    into carry-save counters, and a block is left once each of its counts has
    passed the radius.
    """
    out = np.zeros(len(differences), bool)
    for start in range(0, len(differences), BLOCK_PAIRS):
        block = differences[start:start + BLOCK_PAIRS]
        bits = np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        planes = np.packbits(bits, axis=0, bitorder="little").T
        counters = [np.zeros(planes.shape[1], np.uint8) for _ in range((radius + 1).bit_length())]
        over = np.zeros(planes.shape[1], np.uint8)
        for k, carry in enumerate(planes):
            for i, counter in enumerate(counters):
                counters[i], carry = counter ^ carry, counter & carry
            reached = np.full_like(over, 255)
            for i, counter in enumerate(counters):
                reached &= counter if (radius + 1) >> i & 1 else ~counter
            over |= reached
            if k % 8 == 7 and (over == 255).all():
                break
        out[start:start + len(block)] = np.unpackbits(~over, bitorder="little")[:len(block)].astype(bool)
    return out


def bucket_links(keys: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints within ``radius`` of each other per bucket.

    Rows are sorted by key.  Each round takes one pivot of every bucket, one
    already linked if possible, and compares it with the rows not linked yet,
    so a group of n close fingerprints gives n - 1 links.
    """
    left, right = [], []
    linked = np.zeros(len(keys), np.int8)
    while len(keys):
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        sizes = np.diff(np.append(starts, len(keys)))
        rank = linked.astype(np.int64) * len(keys) + np.arange(len(keys))[::-1]
        best = np.maximum.reduceat(rank, starts) % len(keys)
        pivots = len(keys) - 1 - best
        pivot = np.repeat(pivots, sizes)
        free = (linked == 0) & (np.arange(len(keys)) != pivot)
        rows = np.flatnonzero(free)
        near = rows[within(prints[rows] ^ prints[pivot[rows]], radius)] if len(rows) else rows
        left.append(prints[pivot[near]])
        right.append(prints[near])
        linked[near] = 1
        open_buckets = np.add.reduceat(((linked == 0) & (np.arange(len(keys)) != pivot)).astype(np.int64), starts) > 0
        stay = np.repeat(open_buckets, sizes)
        stay[pivots] = False
        keys, prints, linked = keys[stay], prints[stay], linked[stay]
    return (np.concatenate(left), np.concatenate(right)) if left else (prints, prints)


def bucket_keys(value: Column, radius: int, equal_parts: int) -> Column:
    """One key for each choice of ``equal_parts`` out of ``radius + equal_parts`` parts of the bits."""
    parts = radius + equal_parts
    edges = [round(64 * i / parts) for i in range(parts + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    return F.array(*[F.xxhash64(F.lit(i), value.bitwiseAND(F.lit(signed(sum(masks[p] for p in chosen)))))
                     for i, chosen in enumerate(combinations(range(parts), equal_parts))])


def close_pairs(prints: DataFrame, radius: int, equal_parts: int) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints that connect all those within ``radius`` bits."""
    keyed = prints.select("print", F.explode(bucket_keys(F.col("print"), radius, equal_parts)).alias("key"))
    sizes = keyed.groupBy("key").count().where("count > 1").select(
        "key", F.ceil(F.col("count") / BUCKET_ROWS).cast("int").alias("pieces"))
    # Of a large bucket, each two pieces meet in a task of their own.
    piece = F.pmod(F.xxhash64("print"), F.col("pieces"))
    other = F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))
    pieces = (keyed.join(sizes, "key").select("key", "print", piece.alias("own"), other.alias("other"))
              .select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("bucket"), "print"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in with_end(batches):
            if batch is not None:
                keys = np.concatenate([keys, batch.column(0).to_numpy()])
                values = np.concatenate([values, batch.column(1).to_numpy()])
                if not len(keys):
                    continue
            done = len(keys) if batch is None else int(np.searchsorted(keys, keys[-1]))
            a, b = bucket_links(keys[:done], values[:done], radius)
            keys, values = keys[done:], values[done:]
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return pieces.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(compare, "a long, b long")


def with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS, equal_parts: int = EQUAL_PARTS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    Documents are in one component if a chain of fingerprints, each within
    ``radius`` bits of the next, joins them; it is named by its smallest id.
    Texts without a word, nulls included, have fingerprint zero and are linked
    like any other; texts with fewer words than a shingle are one shingle.
    Rows with a null id keep it and never name a component that has an id.
    """
    prints = materialize(fingerprints(docs, id_col, text_col, shingle_words))
    distinct = materialize(prints.groupBy("print").agg(F.min(id_col).alias("first_id")))
    groups = connected_components(close_pairs(distinct.select("print"), radius, equal_parts))
    linked = distinct.join(groups.withColumnRenamed("node", "print"), "print", "left")
    named = linked.groupBy(F.coalesce("component", "print").alias("component")).agg(F.min("first_id").alias("component_id"))
    classes = linked.select("print", F.coalesce("component", "print").alias("component")).join(named, "component").drop("component")
    return prints.join(classes, "print").select(
        id_col, F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
