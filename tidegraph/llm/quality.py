"""Quality rules for documents: word statistics and compression bands.

Natural prose compresses by a factor that depends on its length and little
else.  Text that compresses much better repeats itself; text that hardly
compresses is random data.  Each document is compressed whole and in fixed
chunks, so that a repetitive stretch inside a long text shows as well.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from tidegraph.llm.text import as_bytes


@dataclass(frozen=True)
class Band:
    """What prose of ``size`` bytes reaches; sizes between two bands lie between their limits.

    ``least`` is the ratio of bytes before to bytes after compression.  ``most``
    counts characters before instead, as scripts with several bytes a
    character compress better without repeating themselves.
    """

    size: int
    least: float
    most: float


# Labelled good documents lie within, and English licence texts but for their most repetitive parts.
# Random base64 lies below it from 300 bytes on and random hex from 3 KB on; shorter hex compresses like prose.
BANDS = (
    Band(1, 0.0, 2.2),
    Band(200, 0.9, 2.2),
    Band(400, 1.24, 2.3),
    Band(800, 1.42, 2.4),
    Band(1_600, 1.62, 2.6),
    Band(3_000, 1.91, 2.75),
    Band(4_096, 1.95, 2.85),
    Band(6_400, 2.05, 2.95),
    Band(12_800, 2.18, 3.1),
    Band(50_000, 2.3, 3.4),
    Band(1_000_000, 2.35, 3.8),
)
CHUNK_BYTES = 4096
MAX_BAD_CHUNKS = 0.2
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = b"#*$%&|<>"

SCHEMA = ("{id} long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
          "n_repeat_words long, base_failed boolean, ratio double, bad_chunks double, kept boolean")


def repeated_window_words(words: list[bytes], width: int = 3) -> int:
    """Words that lie in a window of ``width`` words which occurs at least twice."""
    windows = Counter(zip(*(words[i:] for i in range(width))))
    if len(windows) == max(0, len(words) - width + 1):
        return 0
    covered = reach = 0
    for start, window in enumerate(zip(*(words[i:] for i in range(width)))):
        if windows[window] > 1:
            covered += start + width - max(start, reach)
            reach = start + width
    return covered


def in_band(text: bytes, packed: int, bands: tuple[Band, ...]) -> bool:
    """Whether a text that compresses to ``packed`` bytes does so like prose of its length."""
    size = math.log(len(text))
    sizes = [math.log(b.size) for b in bands]
    least = np.interp(size, sizes, [b.least for b in bands])
    most = np.interp(size, sizes, [b.most for b in bands])
    return bool(least * packed <= len(text) and len(text.decode("utf-8", "ignore")) <= most * packed)


def compression_verdict(text: bytes, compressor: zstandard.ZstdCompressor, bands: tuple[Band, ...],
                        chunk_bytes: int) -> tuple[float, float, bool]:
    """Whole-text ratio, share of chunks outside their band, and whether the whole text is inside."""
    if not text:
        return 0.0, 0.0, False
    packed = len(compressor.compress(text))
    inside = in_band(text, packed, bands)
    if len(text) <= chunk_bytes:
        return len(text) / packed, float(not inside), inside
    chunks = [text[i:i + chunk_bytes] for i in range(0, len(text), chunk_bytes)]
    bad = sum(not in_band(c, len(compressor.compress(c)), bands) for c in chunks)
    return len(text) / packed, bad / len(chunks), inside


def quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  bands: tuple[Band, ...] = BANDS, chunk_bytes: int = CHUNK_BYTES,
                  max_bad_chunks: float = MAX_BAD_CHUNKS) -> DataFrame:
    """One row per document with its word statistics and verdict.

    ``base_failed`` marks texts under 50 words and texts of which more than
    half the words lie in repeated three-word windows.  ``kept`` is true for
    the others whose compression ratio fits the band of their length and of
    whose chunks at most ``max_bad_chunks`` fall outside theirs.  A null text
    counts as empty and fails; repeated rows each get their own result.
    """
    schema = SCHEMA.format(id=id_col)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            rows = []
            for text in as_bytes(batch.column(1)):
                words = text.split()
                joined = b"".join(words)
                lines = [line for line in text.split(b"\n") if line.strip()]
                repeats = repeated_window_words(words)
                failed = len(words) < MIN_WORDS or 100 * repeats > MAX_REPEAT_PERCENT * len(words)
                ratio, bad, inside = compression_verdict(text, compressor, bands, chunk_bytes)
                rows.append((len(words), len(joined.decode("utf-8", "replace")),
                             len(joined) - len(joined.translate(None, SYMBOLS)),
                             len(lines) - len(set(lines)), repeats, failed, ratio, bad,
                             not failed and inside and bad <= max_bad_chunks))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), TYPES)] if rows else [pa.array([], t) for t in TYPES]
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), *columns], NAMES)

    names = [field.split()[0] for field in schema.split(", ")]
    NAMES = names
    TYPES = [pa.int64()] * 5 + [pa.bool_(), pa.float64(), pa.float64(), pa.bool_()]
    return docs.select(id_col, text_col).mapInArrow(judge, schema)
