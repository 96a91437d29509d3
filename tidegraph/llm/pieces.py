"""SentencePiece encoding and decoding by suffix-array matching.

For BPE models.  The new words of a batch are joined and indexed by a suffix
array, a binary search gives every piece the range of its occurrences, and
these become edges from their start to their end.  Sorted by position, edges
are relaxed from left to right: an edge extends the pieces before it if BPE
would not merge across the seam, which exactly one edge into each position
fulfils.  The result is that of running all merges in order of rank.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
# Words that a worker remembers, and characters that it indexes at once.
CACHED_WORDS = 1_000_000
INDEX_CHARS = 100_000
NEVER = np.iinfo(np.int64).max


def merge_tree(piece: str, ranks: dict[str, int]) -> tuple[str, str] | None:
    """The two parts whose merge makes ``piece``, or None if BPE never arrives at it."""
    parts, last = list(piece), None
    while len(parts) > 1:
        merges = [(ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]
        if not merges:
            return None
        i = min(merges)[1]
        last = parts[i], parts[i + 1]
        parts[i:i + 2] = ["".join(last)]
    return last


@dataclass
class PieceModel:
    """A BPE vocabulary with what is needed to match its pieces and to judge seams between them."""

    pieces: list[str]
    byte_ids: dict[int, int]
    unknown: int
    ranks: dict[str, int]
    whole_words: bool = True
    left_edge: np.ndarray = field(default=None, repr=False)
    right_edge: np.ndarray = field(default=None, repr=False)
    born: np.ndarray = field(default=None, repr=False)
    merge_keys: np.ndarray = field(default=None, repr=False)
    merge_ranks: np.ndarray = field(default=None, repr=False)
    reachable: np.ndarray = field(default=None, repr=False)

    @classmethod
    def load(cls, path: str | None = None) -> PieceModel:
        """Read a model file; by default the 32,000-piece one in the folder TOKENIZER_DIR names."""
        import sentencepiece

        source = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
        count = source.vocab_size()
        pieces = [source.id_to_piece(i) for i in range(count)]
        normal = [i for i in range(count) if not (source.is_byte(i) or source.is_control(i) or source.is_unknown(i) or source.is_unused(i))]
        byte_ids = {int(pieces[i][3:5], 16): i for i in range(count) if source.is_byte(i)}
        by_score = sorted(normal, key=lambda i: (-source.get_score(i), i))
        model = cls(pieces, byte_ids, source.unk_id(), {pieces[i]: r for r, i in enumerate(by_score)},
                    not any(re.search(f"[^{SPACE}]{SPACE}", pieces[i]) for i in normal))
        model.prepare({pieces[i]: i for i in normal})
        return model

    def prepare(self, ids: dict[str, int]) -> None:
        parts = {p: (merge_tree(p, self.ranks) if len(p) > 1 else ("", "")) for p in ids}
        self.reachable = np.array(sorted(ids[p] for p, t in parts.items() if t is not None))
        depth = max(map(len, ids), default=1)
        self.left_edge, self.right_edge = (np.full((len(self.pieces), depth), -1, np.int64) for _ in range(2))
        self.born = np.full(len(self.pieces), -1, np.int64)
        for piece, i in ids.items():
            if len(piece) > 1:
                self.born[i] = self.ranks[piece]
            for side, edge in ((0, self.left_edge), (1, self.right_edge)):
                part, level = piece, 0
                while part and parts.get(part) is not None:
                    edge[i, level] = ids[part]
                    part, level = parts[part][side], level + 1
        merges = {ids[p[:k]] << 32 | ids[p[k:]]: self.ranks[p] for p in ids for k in range(1, len(p)) if p[:k] in ids and p[k:] in ids}
        self.merge_keys = np.array(sorted(merges), np.int64)
        self.merge_ranks = np.array([merges[k] for k in self.merge_keys.tolist()], np.int64)

    def seam_holds(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether BPE keeps each ``left`` and ``right`` piece apart when they stand side by side.

        They merge if at some time the last part of the left piece and the
        first part of the right one both exist and their own merge ranks
        before the merges that would take either away.
        """
        holds = np.ones(len(left), bool)
        for i in range(self.right_edge.shape[1]):
            x = self.right_edge[left, i]
            if not (x >= 0).any() or not len(self.merge_keys):
                break
            x_gone = self.born[self.right_edge[left, i - 1]] if i else np.full(len(left), NEVER)
            for j in range(self.left_edge.shape[1]):
                y = self.left_edge[right, j]
                if not (y >= 0).any():
                    break
                y_gone = self.born[self.left_edge[right, j - 1]] if j else np.full(len(left), NEVER)
                rows = np.flatnonzero((x >= 0) & (y >= 0) & holds & (self.born[x] <= y_gone) & (self.born[y] < x_gone))
                key = x[rows] << 32 | y[rows]
                at = np.minimum(np.searchsorted(self.merge_keys, key), len(self.merge_keys) - 1)
                rank = np.where(self.merge_keys[at] == key, self.merge_ranks[at], NEVER)
                holds[rows[(rank < x_gone[rows]) & (rank <= y_gone[rows]) & (rank < NEVER)]] = False
        return holds


class Encoder:
    """Encodes texts in one worker and remembers the words it has seen."""

    def __init__(self, model: PieceModel):
        self.model = model
        spelt = [model.pieces[i] for i in model.reachable]
        self.lengths = np.array([len(p) for p in spelt], np.int64)
        self.letters = {c: i + 1 for i, c in enumerate(sorted({c for p in spelt for c in p}))}
        self.width = -(-max(self.lengths, default=1) // 4)
        codes = np.zeros((len(spelt), self.width * 4), np.uint64)
        for row, piece in zip(codes, spelt):
            row[:len(piece)] = [self.letters[c] for c in piece]
        inside = np.arange(codes.shape[1]) < self.lengths[:, None]
        self.least, self.most = self.quads(codes), self.quads(np.where(inside, codes, 0xFFFF))
        self.code_of = np.zeros(0x110000, np.uint16)
        for char, code in self.letters.items():
            self.code_of[ord(char)] = code
        self.known_pairs, self.known_holds = np.zeros(0, np.int64), np.zeros(0, bool)
        self.unit = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+" if model.whole_words else r"(?s).+")
        self.forget()

    def forget(self) -> None:
        self.words: dict[str, int] = {}
        self.flat, self.starts = np.zeros(0, np.int32), np.zeros(1, np.int64)

    @staticmethod
    def quads(codes: np.ndarray) -> np.ndarray:
        """Rows of 16-bit codes as columns of four codes each."""
        four = codes.astype(np.uint64).reshape(len(codes), -1, 4)
        return (four[:, :, 0] << np.uint64(48) | four[:, :, 1] << np.uint64(32) | four[:, :, 2] << np.uint64(16) | four[:, :, 3]).T

    def suffix_array(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions sorted by the characters that follow, and these characters as keys."""
        padded = np.concatenate([codes, np.zeros(self.width * 4 + 3, np.uint16)]).astype(np.uint64)
        n = len(codes)
        quad = padded[:-3] << np.uint64(48) | padded[1:-2] << np.uint64(32) | padded[2:-1] << np.uint64(16) | padded[3:]
        order = np.argsort(quad[:n], kind="stable")
        same = np.zeros(n, bool)  # whether a suffix starts like the one before it
        same[1:] = True
        for k in range(1, self.width):  # sort ties by the next four characters
            before = quad[order + 4 * (k - 1)]
            same[1:] &= before[1:] == before[:-1]
            tied = np.flatnonzero(same | np.append(same[1:], False))
            group = np.cumsum(~same)[tied]
            order[tied] = order[tied][np.lexsort((quad[order[tied] + 4 * k], group))]
        return order, np.stack([quad[order + 4 * k] for k in range(self.width)])

    def bounds(self, keys: np.ndarray, pieces: np.ndarray, after: bool) -> np.ndarray:
        """Binary search of every piece: the first suffix not before it (or, with ``after``, behind it)."""
        low, high = np.zeros(pieces.shape[1], np.int64), np.full(pieces.shape[1], keys.shape[1])
        while (low < high).any():
            middle = (low + high) // 2
            at = np.minimum(middle, keys.shape[1] - 1)
            less, equal = np.zeros(len(at), bool), np.ones(len(at), bool)
            for key, piece in zip(keys, pieces):
                less |= equal & (key[at] < piece)
                equal &= key[at] == piece
            right = (less | equal if after else less) & (low < high)
            low = np.where(right, middle + 1, low)
            high = np.where(right, high, np.minimum(middle, high))
        return low

    def holds(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``seam_holds``, remembered by pair."""
        pairs, of = np.unique(left << 32 | right, return_inverse=True)
        at = np.searchsorted(self.known_pairs, pairs)
        new = np.ones(len(pairs), bool)
        inside = at < len(self.known_pairs)
        new[inside] = self.known_pairs[at[inside]] != pairs[inside]
        result = np.zeros(len(pairs), bool)
        result[~new] = self.known_holds[at[~new]]
        if new.any():
            result[new] = self.model.seam_holds(pairs[new] >> 32, pairs[new] & 0xFFFFFFFF)
            if len(self.known_pairs) > 4 * CACHED_WORDS:
                self.known_pairs, self.known_holds = pairs, result
            else:
                self.known_pairs = np.insert(self.known_pairs, at[new], pairs[new])
                self.known_holds = np.insert(self.known_holds, at[new], result[new])
        return result[of]

    def encode_words(self, words: list[str]) -> None:
        """Add the pieces of new, distinct words to what is known."""
        text = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le"), np.uint32)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        begin = np.concatenate([[0], np.cumsum(sizes + 1)])[:-1]
        codes = self.code_of[text]
        order, keys = self.suffix_array(codes)
        first, last = self.bounds(keys, self.least, False), self.bounds(keys, self.most, True)
        counts = last - first
        piece = np.repeat(np.arange(len(counts)), counts)
        start = order[np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(first, counts)]
        end, token = start + self.lengths[piece], self.model.reachable[piece]
        # A character that no piece covers is an edge of its own, later written as bytes.
        word_of = np.repeat(np.arange(len(words)), sizes + 1)
        strange = np.flatnonzero(codes == 0)
        strange = strange[strange != (begin + sizes)[word_of[strange]]]
        start, end = np.concatenate([start, strange]), np.concatenate([end, strange + 1])
        token = np.concatenate([token, np.full(len(strange), self.model.unknown)])
        offset = end - begin[word_of[start]]
        by_position = np.argsort(offset, kind="stable")
        start, end, token = start[by_position], end[by_position], token[by_position]
        cuts = np.cumsum(np.bincount(offset, minlength=1))
        best = np.full(len(text) + 1, -1, np.int64)  # last piece of the text up to a position
        came = np.full(len(text) + 1, -1, np.int64)
        opening = np.zeros(len(text) + 1, bool)
        opening[begin] = True
        for a, b in zip(cuts[:-1], cuts[1:]):
            s, e, t = start[a:b], end[a:b], token[a:b]
            before = best[s]
            free = opening[s] | (before == self.model.unknown) | (t == self.model.unknown)
            asked = np.flatnonzero(~free & (before >= 0))
            free[asked] = self.holds(before[asked], t[asked])
            best[e[free]], came[e[free]] = t[free], s[free]
        self.collect(words, text, begin, begin + sizes, best, came)

    def collect(self, words: list[str], text: np.ndarray, begin: np.ndarray, end: np.ndarray,
                best: np.ndarray, came: np.ndarray) -> None:
        """Follow the edges back from the end of each word and store its pieces in order."""
        spots, at, rows = [], end, np.arange(len(words))
        while len(at):
            going = at > begin[rows]
            at, rows = at[going], rows[going]
            spots.append(at)
            at = came[at]
        spots = np.sort(np.concatenate(spots)) if spots else np.zeros(0, np.int64)
        tokens, sizes = best[spots], np.ones(len(spots), np.int64)
        strange = np.flatnonzero(tokens == self.model.unknown).tolist()
        spelt = [[self.model.byte_ids.get(b, self.model.unknown) for b in chr(text[spots[i] - 1]).encode()] for i in strange]
        sizes[strange] = [*map(len, spelt)]
        ids = np.repeat(tokens.astype(np.int32), sizes)
        first = np.cumsum(sizes) - sizes
        for i, written in zip(strange, spelt):
            ids[first[i]:first[i] + len(written)] = written
        per_word = np.bincount(np.searchsorted(end, spots), sizes, len(words)).astype(np.int64)
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(per_word)])
        self.flat = np.concatenate([self.flat, ids])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts in a row, and where each text starts among them."""
        if len(self.words) > CACHED_WORDS:
            self.forget()
        places, new, waiting = [], [], 0
        for text in texts:
            units = self.unit.findall(SPACE + text.replace(" ", SPACE)) if text else []
            for unit in units:
                if unit not in self.words:
                    self.words[unit] = len(self.words)
                    new.append(unit)
                    waiting += len(unit) + 1
            places.append(np.fromiter(map(self.words.__getitem__, units), np.int64, len(units)))
            if waiting > INDEX_CHARS:
                self.encode_words(new)
                new, waiting = [], 0
        if new:
            self.encode_words(new)
        place = np.concatenate(places) if places else np.zeros(0, np.int64)
        sizes = self.starts[place + 1] - self.starts[place]
        ends = np.cumsum(sizes)
        ids = self.flat[np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - sizes, sizes) + np.repeat(self.starts[place], sizes)]
        words_before = np.cumsum([0, *map(len, places)])
        return ids, np.concatenate([[0], ends])[words_before]


def decoder(model: PieceModel):
    """Function from piece ids back to the text."""
    spelt = [p.replace(SPACE, " ").encode() for p in model.pieces]
    for value, i in model.byte_ids.items():
        spelt[i] = bytes([value])

    def decode(ids: list[int]) -> str:
        return b"".join(map(spelt.__getitem__, ids)).decode("utf-8", "replace")[1:]
    return decode


def encode_texts(docs: DataFrame, model: PieceModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``piece_ids``, ``n_pieces`` and whether they decode to the very text (``exact``).

    The ids are those of the model's own BPE encoding.  Null and empty texts
    have no pieces.  Only texts that hold the piece marker U+2581 itself are
    not exact, as it stands for a space.  Repeated rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decode = Encoder(shared.value), decoder(shared.value)
        for batch in batches:
            for part in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
                texts = [text or "" for text in part.column(1).to_pylist()]
                ids, starts = encoder.encode(texts)
                exact = [decode(ids[a:b].tolist()) == text for text, a, b in zip(texts, starts, starts[1:])]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).cast(pa.int64()), pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids, pa.int32())),
                     pa.array(np.diff(starts), pa.int64()), pa.array(exact, pa.bool_())],
                    [id_col, "piece_ids", "n_pieces", "exact"])

    return docs.select(id_col, text_col).mapInArrow(encode, f"{id_col} long, piece_ids array<int>, n_pieces long, exact boolean")


def decode_pieces(encoded: DataFrame, model: PieceModel, id_col: str = "doc_id", pieces_col: str = "piece_ids") -> DataFrame:
    """``doc_id`` and the ``text`` that its pieces spell; null pieces give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = decoder(shared.value)
        for batch in batches:
            texts = [decode(ids or []) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), pa.array(texts, pa.string())], [id_col, "text"])

    return encoded.select(id_col, pieces_col).mapInArrow(spell, f"{id_col} long, text string")
