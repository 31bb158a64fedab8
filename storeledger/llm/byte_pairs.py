"""Byte-level BPE encoding and decoding of whole texts.

Each short word holds its part boundaries and the merge rank of every
neighbouring pair in one contiguous row. The lowest rank is found by scanning
the row; its boundary is deleted and the ranks beside it are looked up again.
Many words are encoded at once, a row each.
"""

from __future__ import annotations

import heapq
import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
NO_RANK = np.iinfo(np.int32).max
# Longer words take a heap of pairs, since scanning a row anew after every
# merge grows with the square of its length.
SHORT_WORD = 48
MAX_CHUNKS = 500_000


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in the vocabulary file.

    Printable Latin-1 characters stand for themselves, the others are numbered from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class BytePairs:
    """Merge ranks and token bytes of a tokenizers file with a byte-level BPE model."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            data = json.load(file)
        vocab, merges = data["model"]["vocab"], data["model"]["merges"]
        as_byte = byte_characters()
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.specials = regex.compile("|".join(
            regex.escape(t) for t in sorted(self.special, key=len, reverse=True)) or r"(?!)")
        size = max([*vocab.values(), *self.special.values()]) + 1
        self.bytes = [b""] * size
        for token, i in vocab.items():
            self.bytes[i] = bytes(as_byte[c] for c in token)
        for token, i in self.special.items():
            self.bytes[i] = token.encode()
        self.table = pa.array(self.bytes, pa.large_binary())
        self.first = np.zeros(256, np.int32)
        for char, byte in as_byte.items():
            self.first[byte] = vocab[char]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.ranks = np.append(order.astype(np.int32), NO_RANK)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int32)
        self.chunks: dict[str, bytes | None] = {}
        self.heads: dict[str, bytes | None] = {}

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of ids; NO_RANK where the pair does not merge or has an end (-1)."""
        keys = left.astype(np.int64) << 32 | right.astype(np.int64) & 0xFFFFFFFF
        at = np.searchsorted(self.keys, keys)
        return np.where((self.keys[at] == keys) & (right >= 0), self.ranks[at], NO_RANK)

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word as packed unsigned 32-bit integers."""
        out: list[bytes] = [b""] * len(words)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        for low, high in ((1, 4), (5, 8), (9, 14), (15, 24), (25, SHORT_WORD)):
            chosen = np.flatnonzero((lengths >= low) & (lengths <= high))
            for some in np.array_split(chosen, len(chosen) // 50_000 + 1):
                if len(some):
                    self._encode_rows(words, some, lengths[some], high, out)
        for i in np.flatnonzero(lengths > SHORT_WORD):
            out[i] = self._encode_long(words[i])
        return out

    def _encode_rows(self, words, chosen, lengths, width, out) -> None:
        text = np.frombuffer(b"".join(words[i].ljust(width, b"\0") for i in chosen), np.uint8)
        column = np.arange(width)
        parts = np.full((len(chosen), width + 1), -1, np.int32)
        parts[:, :-1] = np.where(column < lengths[:, None],
                                 self.first[text].reshape(-1, width), -1)
        ranks = np.full((len(chosen), width + 1), NO_RANK, np.int32)
        ranks[:, :-1] = self.rank(parts[:, :-1], parts[:, 1:])
        active = np.arange(len(chosen))
        while len(active):
            row_ranks = ranks[active]
            at = row_ranks.argmin(axis=1)
            lowest = row_ranks[np.arange(len(active)), at]
            going = lowest != NO_RANK
            active, at, lowest, row_ranks = active[going], at[going], lowest[going], row_ranks[going]
            if not len(active):
                break
            row_parts, rows = parts[active], np.arange(len(active))
            moved = np.arange(width) > at[:, None]
            row_parts[:, :-1] = np.where(moved, row_parts[:, 1:], row_parts[:, :-1])
            row_ranks[:, :-1] = np.where(moved, row_ranks[:, 1:], row_ranks[:, :-1])
            row_parts[:, -1], row_ranks[:, -1] = -1, NO_RANK
            row_parts[rows, at] = self.merged[lowest]
            row_ranks[rows, at] = self.rank(row_parts[rows, at], row_parts[rows, at + 1])
            before = np.maximum(at - 1, 0)
            row_ranks[rows, before] = np.where(
                at > 0, self.rank(row_parts[rows, before], row_parts[rows, at]), row_ranks[rows, before])
            parts[active], ranks[active] = row_parts, row_ranks
        sizes = (parts >= 0).sum(axis=1)
        flat, ends = parts[parts >= 0].astype(np.uint32).tobytes(), 4 * np.cumsum(sizes)
        for i, start, end in zip(chosen.tolist(), (ends - 4 * sizes).tolist(), ends.tolist()):
            out[i] = flat[start:end]

    def _encode_long(self, word: bytes) -> bytes:
        parts = self.first[np.frombuffer(word, np.uint8)].tolist()
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        start = self.rank(np.array(parts[:-1]), np.array(parts[1:])).tolist()
        heap = [(rank, i, parts[i], parts[i + 1]) for i, rank in enumerate(start) if rank != NO_RANK]
        heapq.heapify(heap)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if parts[i] != left or j >= len(parts) or parts[j] != right:
                continue
            parts[i], parts[j], after[i] = int(self.merged[rank]), -1, after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            for a in (before[i], i):
                b = after[a] if a >= 0 else len(parts)
                if b < len(parts):
                    found = int(self.rank(np.array([parts[a]]), np.array([parts[b]]))[0])
                    if found != NO_RANK:
                        heapq.heappush(heap, (found, a, parts[a], parts[b]))
        return np.array([p for p in parts if p >= 0], np.uint32).tobytes()

    def _learn(self, chunks: set[str], known: dict[str, bytes | None], lead: str) -> None:
        """Encode chunks; None marks one whose pieces depend on the white space around it."""
        new = [chunk for chunk in chunks if chunk not in known]
        pieces = [None if chunk[-1:].isspace() or lead and not chunk.strip() or lead and chunk[0].isspace()
                  else PIECES.findall(lead + chunk) for chunk in new]
        distinct = list(set().union(*filter(None, pieces)))
        ids = dict(zip(distinct, self.encode_words([piece.encode() for piece in distinct])))
        for chunk, found in zip(new, pieces):
            known[chunk] = None if found is None else b"".join(map(ids.__getitem__, found))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as packed unsigned 32-bit integers.

        A text is cut before every single space between two words, where no
        piece can cross, and each distinct chunk is encoded once.
        """
        if len(self.chunks) + len(self.heads) > MAX_CHUNKS:
            self.chunks.clear()
            self.heads.clear()
        split = [text.split(" ") for text in texts]
        self._learn({chunk for chunks in split for chunk in chunks[1:]}, self.chunks, " ")
        self._learn({chunks[0] for chunks in split}, self.heads, "")
        out = []
        for text, (head, *rest) in zip(texts, split):
            found = [self.heads[head], *map(self.chunks.__getitem__, rest)]
            if None in found or self.specials.search(text):
                found = self._encode_whole(text)
            out.append(b"".join(found))
        return out

    def _encode_whole(self, text: str) -> list[bytes]:
        out, start = [], 0
        for special in [*self.specials.finditer(text), None]:
            end = special.start() if special else len(text)
            pieces = PIECES.findall(text[start:end])
            distinct = list(set(pieces))
            ids = dict(zip(distinct, self.encode_words([piece.encode() for piece in distinct])))
            out += map(ids.__getitem__, pieces)
            if special:
                out.append(np.uint32(self.special[special[0]]).tobytes())
                start = special.end()
        return out


@lru_cache(maxsize=2)
def _loaded(path: str) -> BytePairs:
    return BytePairs(path)


def _ids(texts: pa.Array, path: str) -> pa.ListArray:
    pairs, packed = _loaded(path), []
    for first in range(0, len(texts), 500):
        packed += pairs.encode([t or "" for t in texts.slice(first, 500).to_pylist()])
    sizes = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
    offsets = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(packed), np.int32))


def _texts(ids: pa.ListArray, path: str) -> pa.Array:
    """Each list's tokens are looked up at once and lie one after another in memory."""
    found = _loaded(path).table.take(ids.flatten())
    starts = np.frombuffer(found.buffers()[1], np.int64) if len(found) else np.zeros(1, np.int64)
    raw = memoryview(found.buffers()[2] or b"")
    bounds = starts[np.concatenate(([0], np.cumsum(ids.value_lengths().fill_null(0).to_numpy())))].tolist()
    return pa.array([str(raw[a:b], "utf-8", "replace") if valid else None for a, b, valid in zip(
        bounds[:-1], bounds[1:], ids.is_valid().to_pylist())], pa.string())


def encode(text: Column, path: str) -> Column:
    """Token ids of a text; a null or empty text has none. ``path`` is read by the executors."""
    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        return _ids(texts, path)

    return ids(text)


def decode(ids: Column, path: str) -> Column:
    """Text of an array of token ids; bytes that are not UTF-8 become U+FFFD. Null ids give null."""
    @F.arrow_udf("string")
    def text(arrays: pa.Array) -> pa.Array:
        return _texts(arrays, path)

    return text(ids)


def encode_and_decode(text: Column, path: str) -> Column:
    """``ids`` of a text and the ``decoded`` text of those ids, without encoding it once for each."""
    @F.arrow_udf("struct<ids:array<int>,decoded:string>")
    def both(texts: pa.Array) -> pa.Array:
        ids = _ids(texts, path)
        return pa.StructArray.from_arrays([ids, _texts(ids, path)], ["ids", "decoded"])

    return both(text)
