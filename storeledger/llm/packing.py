"""Packing of tokenised examples into training sequences by vector bin packing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from storeledger.llm.tokens import encode_texts, forget_words

PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, "
          "offset long, token_bytes binary")
_SEQUENCE_BITS = 33  # sequence ids carry the task's partition above the count within it


class SequencePacker:
    """Fills sequences under limits on tokens, segments and loss-bearing tokens.

    The open sequence takes the example whose needs best match what is left of
    all limits (the largest dot product of needs and rests, both as shares of
    the limits) among those that fit. When none fits, the example with the
    largest dot product is cut, and its rest stays in the pool.
    """

    def __init__(self, max_tokens: int, max_segments: int, max_loss_tokens: int):
        self.limits = np.array([max_tokens, max_segments, max_loss_tokens], float)
        self.sequence = 0
        self.pool: list[tuple[int, int, int]] = []

    def pack(self, examples: list[tuple[int, int, int]], last: bool
             ) -> Iterator[tuple[int, int, int, int, int]]:
        """Place (example, tokens, tokens without loss at its start) and those left over before.

        Yields (example, start, length, sequence, offset). Unless ``last``, what
        does not fill a sequence waits for the next call.
        """
        pool = self.pool + examples
        key = np.array([example[0] for example in pool], np.int64)
        tokens = np.array([example[1] for example in pool], np.int64)
        silent = np.array([example[2] for example in pool], np.int64)
        start = np.zeros(len(pool), np.int64)
        if self.pool:
            start[:len(self.pool)] = self._starts
        left = int(tokens.sum())
        while left and (last or left >= self.limits[0]):
            rest, offset = self.limits.copy(), 0
            if left < rest[0]:
                # The end of the pool goes into sequences of a power of two, which need no padding.
                rest[0] = 1 << (left.bit_length() - 1)
            while rest[0] > 0 and rest[1] > 0 and left:
                needs = np.stack([tokens, np.ones(len(tokens)), np.maximum(tokens - silent, 0)], 1)
                match = (needs / self.limits) @ (rest / self.limits)
                match[tokens == 0] = -1
                fits = (needs <= rest).all(axis=1) & (tokens > 0)
                chosen = int(np.where(fits, match, -1).argmax() if fits.any() else match.argmax())
                length = int(min(tokens[chosen], rest[0], silent[chosen] + rest[2]))
                if length <= 0:
                    break
                yield int(key[chosen]), int(start[chosen]), length, self.sequence, offset
                rest -= (length, 1, max(length - silent[chosen], 0))
                start[chosen] += length
                tokens[chosen] -= length
                silent[chosen] = max(silent[chosen] - length, 0)
                offset, left = offset + length, left - length
            self.sequence += 1
            held = tokens > 0
            if held.sum() < 0.5 * len(held):
                key, tokens, silent, start = key[held], tokens[held], silent[held], start[held]
        held = tokens > 0
        self.pool = list(zip(key[held].tolist(), tokens[held].tolist(), silent[held].tolist()))
        self._starts = start[held]


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, max_tokens: int = 4096,
                   max_segments: int = 512, max_loss_tokens: int | None = None,
                   pool_rows: int = 400, prompt_chars: str | None = None) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and cut and pack them into sequences.

    Every document ends with ``end_id``; a null text has that id alone. Each
    task packs what it reads, ``pool_rows`` documents at a time, so nothing is
    shuffled and a lost task is simply run again. All sequences are full but
    for the end of a task, whose tokens go into sequences of a power of two.
    The result has a row per piece with its ids as unsigned little-endian
    32-bit integers. Repeated doc_ids are packed row by row.

    ``prompt_chars`` names a column with the number of characters at a text's
    start that bear no loss. A sequence holds ``max_loss_tokens`` others at most,
    and may then stay shorter than ``max_tokens``.
    """
    def silent_tokens(part: pa.RecordBatch, whole: list[np.ndarray]) -> list[int]:
        """Tokens that lie in the prompt; one across its end bears loss."""
        if prompt_chars is None:
            return [0] * len(part)
        prompts = pa.array([(text or "")[:max(size or 0, 0)] for text, size in zip(
            part["text"].to_pylist(), part[prompt_chars].to_pylist())], pa.string())
        return [int(np.append(ids[:len(own)] == own[:len(ids)], False).argmin())
                for ids, own in zip(whole, encode_texts(prompts, tokenizer))]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = SequencePacker(max_tokens, max_segments, max_loss_tokens or max_tokens)
        base = TaskContext.get().partitionId() << _SEQUENCE_BITS
        held: dict[int, tuple[int | None, np.ndarray]] = {}
        count = 0

        def placed(new: list[tuple[int, int, int]], last: bool) -> pa.RecordBatch:
            rows = []
            for key, start, length, sequence, offset in packer.pack(new, last):
                doc_id, ids = held[key]
                rows.append((doc_id, start, length, len(ids), base + sequence, offset,
                             ids[start:start + length].astype("<u4").tobytes()))
            waiting = {example[0] for example in packer.pool}
            for key in held.keys() - waiting:
                del held[key]
            types = [pa.int64()] * 6 + [pa.binary()]
            names = [field.split(" ")[0] for field in PIECES.split(", ")]
            columns = zip(*rows) if rows else [[]] * 7
            return pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(columns, types)], names)

        for batch in batches:
            for first in range(0, len(batch), pool_rows):
                part, new = batch.slice(first, pool_rows), []
                encoded = encode_texts(part["text"], tokenizer)
                for doc_id, ids, silent in zip(part["doc_id"].to_pylist(), encoded, silent_tokens(part, encoded)):
                    held[count] = doc_id, np.append(ids, np.uint32(end_id))
                    new.append((count, len(ids) + 1, silent))
                    count += 1
                yield placed(new, last=False)
        forget_words(tokenizer)
        yield placed([], last=True)

    columns = ["doc_id", "text"] + ([prompt_chars] if prompt_chars else [])
    return docs.select(*columns).mapInArrow(pack, PIECES)
