"""SentencePiece BPE with merge-dropout: varied segmentations that all decode to the text.

Merges are taken from an agenda, best score first. A keyed hash skips some of them,
so the same key always gives the same pieces and another key gives others. No piece
spans a change from other characters to a space, so text is encoded a word at a time.
Every occurrence of a word has a key of its own. Each worker keeps the merges of words
it has seen, and merges a word anew only where the key skips one of them.
"""

from __future__ import annotations

import heapq
import os
import re
from array import array
from collections.abc import Iterator
from itertools import chain, pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sportlake.llm.text import batches, mix

MODEL = "piece_bpe_32k.model"
DROPOUT, SEED = 0.1, 10
#: Words whose merges a worker keeps, and words that are merged at once.
KEPT_WORDS, MERGED_WORDS = 400_000, 1 << 14
#: Words of more characters are encoded one by one.
LONG_UNIT = 48
_UNIT = re.compile(r" *[^ \n]+|\n| +")


class KnownWords:
    """Pieces of words of which no merge is skipped, and the merges in their order."""

    def __init__(self) -> None:
        self.numbers: dict[str, int] = {}
        self.pieces: list[bytes] = []
        self.merges, self.ends = np.zeros(0, dtype=np.int64), np.zeros(1, dtype=np.int64)

    def add(self, units: list[str], pieces: list[bytes], merges: np.ndarray, sizes: np.ndarray) -> None:
        self.numbers.update(zip(units, range(len(self.pieces), len(self.pieces) + len(units)), strict=True))
        self.pieces += pieces
        self.merges = np.concatenate([self.merges, merges])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])


class Pieces:
    """A piece vocabulary with scores, where spaces stand for themselves."""

    def __init__(self, names: list[str], scores: list[float], special: set[int], bytes_from: int) -> None:
        usable = [i for i in range(len(names)) if i not in special]
        self.ids = {names[i].replace("▁", " "): i for i in usable}
        if any(re.search(r"[^ ] |\n", n) for n in self.ids):
            raise ValueError("a piece spans several words")
        self.bytes_from = bytes_from
        self.text = [b"" if i in special else n.replace("▁", " ").encode() for i, n in enumerate(names)]
        self.text[bytes_from : bytes_from + 256] = [bytes([b]) for b in range(256)]
        self.rank = np.zeros(len(names), dtype=np.int64)  # equal scores have equal ranks
        self.rank[usable] = np.unique([-scores[i] for i in usable], return_inverse=True)[1]
        self.chars = np.full(0x110000, -1, dtype=np.int64)
        for name, i in self.ids.items():
            if len(name) == 1:
                self.chars[ord(name)] = i
        pairs = {
            self.ids[n[:k]] * len(names) + self.ids[n[k:]]: i for n, i in self.ids.items() for k in range(1, len(n)) if n[:k] in self.ids and n[k:] in self.ids
        }
        self.pairs = np.array(sorted(pairs), dtype=np.int64)
        self.wholes = np.array([pairs[k] for k in self.pairs.tolist()], dtype=np.int64)
        slots = self._slot(self.pairs)
        self.table, self.crowded = np.full(1 << 20, -1, dtype=np.int64), np.bincount(slots, minlength=1 << 20) > 1
        self.table[slots] = np.arange(len(slots))

    @classmethod
    def read(cls, path: str) -> Pieces:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.vocab_size())
        special = {i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)}
        return cls([model.id_to_piece(i) for i in ids], [model.get_score(i) for i in ids], special, model.piece_to_id("<0x00>"))

    @staticmethod
    def _slot(pairs: np.ndarray) -> np.ndarray:
        return ((pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)).astype(np.int64)

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that two pieces make together, or -1."""
        pairs = np.where((left >= 0) & (right >= 0), left * len(self.rank) + right, -1)
        slots = self._slot(pairs)
        at = self.table[slots]
        if len(again := np.flatnonzero(self.crowded[slots] & (self.pairs[at] != pairs))):
            at[again] = np.minimum(np.searchsorted(self.pairs, pairs[again]), len(self.pairs) - 1)
        return np.where((at >= 0) & (self.pairs[at] == pairs), self.wholes[at], -1)

    @staticmethod
    def _merge(at, piece):
        """A number for the merge that makes a piece at a place of a word; takes whole numbers or arrays of them."""
        return (at * 0x85EBCA77 + piece * 0xC2B2AE3D) & 0xFFFFFFFF

    @staticmethod
    def _draw(key, merge):
        """32 pseudorandom bits for one candidate merge; takes whole numbers or arrays of them."""
        x = (key * 0x9E3779B1 + merge) & 0xFFFFFFFF
        x = ((x ^ (x >> 15)) * 0x2C1B3C6D) & 0xFFFFFFFF
        return x ^ (x >> 13)

    def _encode_long_unit(self, unit: str, key: int, limit: int) -> tuple[list[int], list[int]]:
        """Pieces and merges of one word with the spaces before it, from a heap of candidate merges."""
        ids, rank, symbols, agenda, merges = self.ids, self.rank, list(unit), [], []
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))

        def propose(i: int, j: int) -> None:
            if i >= 0 and j < len(symbols) and (piece := ids.get(symbols[i] + symbols[j])) is not None:
                heapq.heappush(agenda, (int(rank[piece]), i, j, len(symbols[i]), len(symbols[j]), piece))

        for i in range(len(symbols) - 1):
            propose(i, i + 1)
        while agenda:
            _, i, j, m, n, piece = heapq.heappop(agenda)
            if after[i] != j or len(symbols[i]) != m or len(symbols[j]) != n or self._draw(key, merge := self._merge(i, piece)) < limit:
                continue
            merges.append(merge)
            symbols[i], symbols[j], after[i] = symbols[i] + symbols[j], "", after[j]
            if after[i] < len(symbols):
                before[after[i]] = i
            propose(i, after[i])
            propose(before[i], i)
        return [y for x in symbols if x for y in ([ids[x]] if x in ids else self._bytes(x))], merges

    def _bytes(self, char: str) -> list[int]:
        return [self.bytes_from + b for b in char.encode("utf-8", "surrogatepass")]

    def encode_units(self, units: list[str], keys: np.ndarray, dropout: float = 0.0) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """Encode many words, each with the spaces before it and a 32-bit key.

        Returns their pieces as 32-bit ids, the merges of all words, and how many each
        word has. All words take their best merge at the same time, round after round.
        The few long ones are left to a heap, whose work does not grow with their square.
        """
        limit, found = int(dropout * 2**32), [b""] * len(units)
        short = [i for i, u in enumerate(units) if len(u) <= LONG_UNIT]
        merged = [(np.zeros(0, dtype=np.int64),) * 2]
        for i in np.setdiff1d(np.arange(len(units)), short).tolist():
            ids, merges = self._encode_long_unit(units[i], int(keys[i]), limit)
            found[i] = array("i", ids).tobytes()
            merged.append((np.full(len(merges), i), np.array(merges, dtype=np.int64)))
        numbers = np.array(short, dtype=np.int64)
        points = np.frombuffer("".join([units[i] for i in short]).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        sizes = np.array([len(units[i]) for i in short], dtype=np.int64)
        word, own = np.repeat(np.arange(len(short)), sizes), keys[numbers]
        at = np.arange(len(word)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        symbol = self.chars[points]
        symbol = np.where(symbol < 0, -1 - points.astype(np.int64), symbol)
        whole = np.full(len(word), -1)
        whole[:-1] = np.where(word[1:] == word[:-1], self._merged(symbol[:-1], symbol[1:]), -1)
        done = []
        while len(word):
            starts = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            order = np.where(whole >= 0, self.rank[whole], 1 << 30) << 32 | np.arange(len(word))
            best = np.minimum.reduceat(order, starts)
            live = best >> 32 < 1 << 30
            i = best[live] & 0xFFFFFFFF
            merge = self._merge(at[i], whole[i])
            skipped = self._draw(own[word[i]], merge) < limit
            whole[i[skipped]] = -1
            i = i[~skipped]
            merged.append((numbers[word[i]], merge[~skipped]))
            symbol[i] = whole[i]
            keep = np.repeat(live, np.diff(np.append(starts, len(word))))
            done.append((word[~keep], symbol[~keep]))
            keep[i + 1] = False
            i = (np.cumsum(keep) - 1)[i]
            word, at, symbol, whole = word[keep], at[keep], symbol[keep], whole[keep]
            changed = np.concatenate([i, i[(i > 0) & (word[i] == word[i - 1])] - 1])
            after = np.minimum(changed + 1, len(word) - 1)
            whole[changed] = np.where((after > changed) & (word[after] == word[changed]), self._merged(symbol[changed], symbol[after]), -1)
        if done:
            word, symbol = (np.concatenate([x[i] for x in done]) for i in (0, 1))
            order = np.argsort(word, kind="stable")
            flat, ends = symbol[order].astype(np.int32).tobytes(), (4 * np.cumsum(np.bincount(word, minlength=len(short)))).tolist()
            foreign = set(word[symbol < 0].tolist())
            for n, (i, a, b) in enumerate(zip(short, [0, *ends], ends, strict=False)):
                found[i] = flat[a:b]
                if n in foreign:
                    found[i] = array("i", [y for x in array("i", flat[a:b]) for y in ([x] if x >= 0 else self._bytes(chr(-1 - x)))]).tobytes()
        owner, merges = (np.concatenate([x[i] for x in merged]) for i in (0, 1))
        return found, merges[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(units))

    def encode(self, texts: list[str], seed: int = SEED, dropout: float = 0.0, keys: list[int] | None = None, known: KnownWords | None = None) -> list[np.ndarray]:
        """Piece ids of each text, as if a space stood before it; an empty text has none.

        `keys` has a 32-bit number for each text. With the seed and the place of a word
        in its text, it decides which merges of the word are skipped. `known` keeps
        words from call to call.
        """
        known = KnownWords() if known is None else known
        parts = [_UNIT.findall(f" {t}") if t else [] for t in texts]
        sizes = np.array([len(x) for x in parts], dtype=np.int64)
        bounds, units = np.concatenate([[0], np.cumsum(sizes)]), list(chain.from_iterable(parts))
        new = list(set(units) - known.numbers.keys())
        for a in range(0, len(new), MERGED_WORDS):
            some = new[a : a + MERGED_WORDS]
            known.add(some, *self.encode_units(some, np.zeros(len(some), dtype=np.int64)))
        word = np.fromiter(map(known.numbers.__getitem__, units), dtype=np.int64, count=len(units))
        found = list(map(known.pieces.__getitem__, word.tolist()))
        if dropout > 0:
            own = np.repeat(np.array(keys or [0] * len(texts), dtype=np.uint64) << np.uint64(32), sizes) + (np.arange(len(units)) - np.repeat(bounds[:-1], sizes)).astype(np.uint64)
            own = (mix(own ^ mix(np.array([seed], dtype=np.int64).view(np.uint64))) >> np.uint64(32)).astype(np.int64)
            again = self._with_skips(own, known.ends[word], known.ends[word + 1], known.merges, int(dropout * 2**32))
            for a in range(0, len(again), MERGED_WORDS):
                some = again[a : a + MERGED_WORDS]
                for i, x in zip(some.tolist(), self.encode_units([units[i] for i in some.tolist()], own[some], dropout)[0], strict=True):
                    found[i] = x
        return [np.frombuffer(b"".join(found[a:b]), dtype=np.int32) for a, b in pairwise(bounds.tolist())]

    def _with_skips(self, keys: np.ndarray, at: np.ndarray, ends: np.ndarray, merges: np.ndarray, limit: int) -> np.ndarray:
        """Which words have a merge, from `at` to `ends` among all merges, that their key skips."""
        found, left = [np.zeros(0, dtype=np.int64)], np.flatnonzero(at < ends)
        keys, at, ends = keys[left], at[left], ends[left]
        while len(left):
            skipped = self._draw(keys, merges[at]) < limit
            found.append(left[skipped])
            on = ~skipped & (at + 1 < ends)
            left, keys, at, ends = left[on], keys[on], at[on] + 1, ends[on]
        return np.concatenate(found)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.text.__getitem__, ids.tolist()))[1:].decode("utf-8", "surrogatepass")


def encode_documents(documents: DataFrame, model: str | None = None, dropout: float = DROPOUT, seed: int = SEED) -> DataFrame:
    """Encode every text and decode it again.

    Takes doc_id and text; other columns are ignored. Returns doc_id, n_pieces,
    pieces (ids) and restored (whether decoding gives the text back). A null text
    counts as empty, and an empty text has no pieces. `model` is the path of a
    SentencePiece BPE model, by default MODEL in the folder that TOKENIZER_DIR
    names; only the caller's machine needs the file.
    """
    vocabulary = documents.sparkSession.sparkContext.broadcast(Pieces.read(model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)))

    def encoded(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, known = vocabulary.value, KnownWords()
        for part in parts:
            ids, texts = part.column(0).to_pylist(), [x or "" for x in part.column(1).to_pylist()]
            for a, b in batches(texts, 4096, 12 << 20):
                found = pieces.encode(texts[a:b], seed, dropout, [crc32(str(i).encode()) for i in ids[a:b]], known)
                if len(known.pieces) > KEPT_WORDS:
                    known = KnownWords()
                sizes = np.array([len(x) for x in found])
                flat = pa.array(np.concatenate(found))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).slice(a, b - a),
                        pa.array(sizes, pa.int64()),
                        pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), flat),
                        pa.array([pieces.decode(x) == t for x, t in zip(found, texts[a:b], strict=True)], pa.bool_()),
                    ],
                    ["doc_id", "n_pieces", "pieces", "restored"],
                )

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encoded, "doc_id long, n_pieces long, pieces array<int>, restored boolean")


def pieces_of_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode the whole `documents` table with merge-dropout."""
    return encode_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
