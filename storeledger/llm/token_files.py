"""Token ids as flat binary files that training jobs map into memory.

A part has two files: the ids of its documents one after another as unsigned
integers (16 bits if the vocabulary allows, else 32), and an index with the
documents' ids and n + 1 64-bit offsets, both little-endian. Parts hold
ascending ranges of doc_id. ``manifest`` gives each part's base, which is the
number of ids in all parts before it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from storeledger.llm.tokens import encode_texts, vocabulary_size

NO_ID = np.iinfo(np.int64).min  # stands for a null doc_id in an index


def _place(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder named by a path or a URI."""
    if folder.startswith("file:"):
        folder = "/" + folder[5:].lstrip("/")
    return (fs.LocalFileSystem(), folder) if folder.startswith("/") else fs.FileSystem.from_uri(folder)


def _array(store: fs.FileSystem, path: str, kind: str) -> np.ndarray:
    """A whole file as numbers; mapped into memory, where the file system is a mounted one."""
    if isinstance(store, fs.LocalFileSystem):
        with pa.memory_map(path) as file:
            return np.frombuffer(file.read_buffer(), kind)
    with store.open_input_file(path) as file:
        return np.frombuffer(file.read_buffer(), kind)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> list[dict]:
    """Encode ``docs`` (doc_id, text) and write them to ``folder`` in ascending doc_id order.

    ``folder`` must be one that all executors share. Each document ends with
    ``end_id``; a null text has that id alone. Returns the manifest, a row per
    part. File names carry the task attempt, and the manifest names only files
    of attempts that succeeded, so a lost executor leaves no wrong part behind.
    """
    kind = "<u2" if max(vocabulary_size(tokenizer) - 1, end_id) < 1 << 16 else "<u4"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        store, path = _place(folder)
        store.create_dir(path, recursive=True)
        name = f"part-{task.partitionId():06d}-{task.taskAttemptId()}"
        doc_ids, sizes = [], [0]
        with store.open_output_stream(f"{path}/{name}.ids") as out:
            for batch in batches:
                doc_ids += [NO_ID if i is None else i for i in batch["doc_id"].to_pylist()]
                for first in range(0, len(batch), 500):
                    found = encode_texts(batch["text"].slice(first, 500), tokenizer)
                    ended = [np.append(ids, np.uint32(end_id)) for ids in found]
                    sizes += map(len, ended)
                    out.write(np.concatenate(ended).astype(kind).tobytes())
        offsets = np.cumsum(sizes, dtype="<u8")
        with store.open_output_stream(f"{path}/{name}.index") as out:
            out.write(np.array(doc_ids, "<i8").tobytes() + offsets.tobytes())
        yield pa.RecordBatch.from_pydict({
            "part": [task.partitionId()], "name": [name], "documents": [len(doc_ids)],
            "tokens": [int(offsets[-1])]})

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    rows = ordered.mapInArrow(write, "part long, name string, documents long, tokens long").collect()
    parts = sorted((row.asDict() for row in rows if row.documents), key=lambda part: part["part"])
    bases = accumulate((part["tokens"] for part in parts), initial=0)
    return [part | {"base": base, "kind": kind} for part, base in zip(parts, bases)]


def read_token_files(spark: SparkSession, folder: str, manifest: list[dict]) -> DataFrame:
    """Documents of stored parts: doc_id, start among all ids, n_tokens, and the crc32 of the ids
    as unsigned little-endian 32-bit integers."""
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _place(folder)
        for part in (row for batch in batches for row in batch.to_pylist()):
            index = _array(store, f"{path}/{part['name']}.index", "<i8")
            ids = _array(store, f"{path}/{part['name']}.ids", part["kind"])
            doc_ids, offsets = index[:part["documents"]], index[part["documents"]:]
            sums = [zlib.crc32(ids[start:end].astype("<u4").tobytes())
                    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            yield pa.RecordBatch.from_arrays([
                pa.array(doc_ids, mask=doc_ids == NO_ID), pa.array(offsets[:-1] + part["base"]),
                pa.array(np.diff(offsets)), pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"])

    parts = spark.createDataFrame(
        [(p["name"], p["documents"], p["base"], p["kind"]) for p in manifest],
        "name string, documents long, base long, kind string")
    return parts.repartition(max(len(manifest), 1)).mapInArrow(read, schema)
