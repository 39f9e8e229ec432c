"""Token ids as Arrow IPC files of fixed-length sequences, for zero-copy random access.

Documents are concatenated in ``doc_id`` order, each terminated by an end-of-document token
(``end_id``), and split into sequences. Each row of a file is one sequence:

- ``input_ids``: a fixed-size list of unsigned 16-bit ids, or 32-bit if the vocabulary needs it;
- ``attention_mask``: a fixed-size list of booleans, false for the padding at the end of a file;
- ``document_ends``: the ``doc_id`` and exclusive end offset of each document ending in this row.

``manifest.json`` lists the files in order and is written last. Every task attempt writes to a
unique file name, so orphaned files from failed or retried tasks are never listed or read.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, make_valid_utf8, xxhash64

from epitally.llm.arrays import (
    chunk_slices,
    lengths_to_offsets,
    release_memory,
    row_numbers,
)
from epitally.llm.columns import text_or_empty
from epitally.llm.encoding import Encoding
from epitally.operators.ranking import sort_balanced
from epitally.sources import files

MANIFEST = "manifest.json"

_BATCH_TOKENS = 1 << 20
_CHUNK_BYTES = 4 << 20

# Token ids, the doc_id of each document that ends in them, and each exclusive end offset.
_Run = tuple[np.ndarray, pa.Array, np.ndarray]


def _resolve_file_system(location: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a Spark location. Local files are memory-mapped."""
    if location.startswith("file:") or "://" not in location:
        return fs.LocalFileSystem(use_mmap=True), location.removeprefix(
            "file:"
        ).removeprefix("//")
    return fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))


def _open(folder: str, name: str) -> pa.NativeFile:
    file_system, path = _resolve_file_system(files.join_path(folder, name))
    return file_system.open_input_file(path)


@dataclass(frozen=True)
class _SequencePacker:
    encoding: Encoding
    sequence_length: int
    end_id: int

    @property
    def batch_rows(self) -> int:
        return max(_BATCH_TOKENS // self.sequence_length, 1)

    def _encoded(self, batches: Iterator[pa.RecordBatch]) -> Iterator[_Run]:
        encode = None
        for batch in batches:
            encode = encode or self.encoding.start_task()
            for chunk in chunk_slices(batch["text"], _CHUNK_BYTES):
                ids, offsets = encode(batch["text"][chunk])
                ends = offsets[1:] + np.arange(1, len(offsets))
                yield np.insert(ids, offsets[1:], self.end_id), batch["doc_id"][
                    chunk
                ], ends

    def _sequences(
        self, ids: np.ndarray, doc_ids: pa.Array, ends: np.ndarray
    ) -> pa.RecordBatch:
        seq_len = self.sequence_length
        fits_uint16 = max(self.encoding.largest_id, self.end_id) < 1 << 16
        padded = np.pad(ids, (0, -len(ids) % seq_len), constant_values=self.end_id)
        padded = padded.astype(np.uint16 if fits_uint16 else np.uint32)
        mask = np.arange(len(padded)) < len(ids)
        rows, positions = np.divmod(ends - 1, seq_len)
        list_offsets = np.searchsorted(
            rows, np.arange(len(padded) // seq_len + 1)
        ).astype(np.int32)
        ends_in_row = positions.astype(np.int32) + 1
        doc_ends = pa.StructArray.from_arrays([doc_ids, ends_in_row], ["doc_id", "end"])
        return pa.record_batch(
            {
                "input_ids": pa.FixedSizeListArray.from_arrays(padded, seq_len),
                "attention_mask": pa.FixedSizeListArray.from_arrays(mask, seq_len),
                "document_ends": pa.ListArray.from_arrays(list_offsets, doc_ends),
            }
        )

    def _packed(self, chunks: Iterator[_Run]) -> Iterator[pa.RecordBatch]:
        """Yield batches of exactly ``batch_rows`` sequences. The last batch may be smaller."""
        capacity = self.batch_rows * self.sequence_length
        ids = np.empty(0, np.uint32)
        doc_ids = pa.array([], pa.int64())
        ends = np.empty(0, int)
        for new_ids, new_doc_ids, new_ends in chunks:
            ends = np.append(ends, new_ends + len(ids))
            ids = np.append(ids, new_ids)
            doc_ids = pa.concat_arrays([doc_ids, new_doc_ids])
            while len(ids) >= capacity:
                num_docs = int(np.searchsorted(ends, capacity, side="right"))
                yield self._sequences(
                    ids[:capacity], doc_ids[:num_docs], ends[:num_docs]
                )
                ids = ids[capacity:]
                doc_ids = doc_ids[num_docs:]
                ends = ends[num_docs:] - capacity
        if len(ids):
            yield self._sequences(ids, doc_ids, ends)

    def write(
        self, folder: str, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Write a partition to one file and yield its manifest entry. Skip empty partitions."""
        packed = self._packed(self._encoded(batches))
        if (first_batch := next(packed, None)) is None:
            return
        entry = {"name": f"part-{uuid.uuid4().hex}.arrow", "sequences": 0, "tokens": 0}
        file_system, path = _resolve_file_system(files.join_path(folder, entry["name"]))
        with file_system.open_output_stream(path) as sink:
            with pa.ipc.new_file(sink, first_batch.schema) as writer:
                for batch in chain([first_batch], packed):
                    writer.write_batch(batch)
                    entry["sequences"] += batch.num_rows
                    entry["tokens"] += batch["attention_mask"].values.true_count
        release_memory()
        yield pa.RecordBatch.from_pylist([entry])


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    sequence_length: int = 2048,
) -> None:
    """Tokenize each text in full and write the ids to a new ``folder``, one file per doc_id range.

    The folder must be accessible to both Spark and pyarrow on every node. A null or empty text
    produces only ``end_id``, and a long text spans multiple sequences. Null doc_ids sort first,
    ties are broken by a hash of the text, and duplicate rows are kept. An empty DataFrame
    produces a manifest with no files. Other columns are ignored.
    """
    spark = docs.sparkSession
    if sequence_length < 1 or end_id < 0:
        raise ValueError(
            "the sequence length must be positive and the end id not negative"
        )
    packer = _SequencePacker(Encoding(tokenizer_file), sequence_length, end_id)
    folder = files.make_folder(spark, folder)
    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    texts = sort_balanced(texts, ["doc_id", xxhash64("text")])
    file_entries = texts.withColumn("text", make_valid_utf8("text")).mapInArrow(
        partial(packer.write, folder), "name string, sequences long, tokens long"
    )
    manifest = {
        "sequence_length": sequence_length,
        "batch_rows": packer.batch_rows,
        "end_id": end_id,
        "files": [entry.asDict() for entry in file_entries.collect()],
    }
    files.write_note(
        spark, files.join_path(folder, MANIFEST), json.dumps(manifest, indent=1)
    )


def _read_document_batches(
    source: pa.NativeFile, start: int
) -> Iterator[pa.RecordBatch]:
    reader = pa.ipc.open_file(source)
    remainder = np.empty(0, np.int32)
    for batch in map(reader.get_batch, range(reader.num_record_batches)):
        doc_ends = batch["document_ends"]
        seq_len = batch["input_ids"].type.list_size
        doc_ids, ends_in_row = doc_ends.values.flatten()
        ends = (
            len(remainder)
            + row_numbers(doc_ends.offsets.to_numpy()) * seq_len
            + ends_in_row.to_numpy()
        )
        offsets = np.append(0, ends)
        ids = np.append(
            remainder, batch["input_ids"].values.to_numpy().astype(np.int32)
        )
        documents = pa.ListArray.from_arrays(
            offsets.astype(np.int32), ids[: offsets[-1]]
        )
        yield pa.record_batch(
            {"doc_id": doc_ids, "start": start + offsets[:-1], "ids": documents}
        )
        remainder = ids[offsets[-1] :]
        start = start + offsets[-1]


def _ids_to_bytes(documents: pa.RecordBatch) -> pa.RecordBatch:
    """Reinterpret each list of ids as binary (little-endian 32-bit), without copying."""
    ids = documents["ids"]
    buffers = [None, pa.py_buffer(ids.offsets.to_numpy() * 4), ids.values.buffers()[1]]
    return documents.set_column(
        2, "ids", pa.Array.from_buffers(pa.binary(), len(ids), buffers)
    )


def read_token_documents(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Read the ``doc_id``, ``start`` and ``ids`` of every document, with one task per file.

    ``start`` is the document's global token offset, excluding padding. ``ids`` includes the end
    token; it is an array, or with ``as_bytes`` a binary of little-endian unsigned 32-bit integers.
    """
    manifest_json = files.read_text_file(spark, files.join_path(folder, MANIFEST))
    if manifest_json is None:
        raise FileNotFoundError(f"{folder} holds no complete set of token files")
    file_entries, folder = json.loads(manifest_json)["files"], files.qualify_path(
        spark, folder
    )
    token_offsets = lengths_to_offsets([entry["tokens"] for entry in file_entries])

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_index in chain.from_iterable(
            batch["id"].to_pylist() for batch in batches
        ):
            with _open(folder, file_entries[file_index]["name"]) as source:
                documents = _read_document_batches(source, token_offsets[file_index])
                yield from map(_ids_to_bytes, documents) if as_bytes else documents

    schema = f"doc_id long, start long, ids {'binary' if as_bytes else 'array<int>'}"
    return spark.range(
        len(file_entries), numPartitions=max(len(file_entries), 1)
    ).mapInArrow(read_partition, schema)


def document_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stored document's ``start``, ``n_tokens`` and the CRC-32 of its token ids."""
    return read_token_documents(spark, folder, as_bytes=True).select(
        "doc_id",
        "start",
        (length("ids") / 4).cast("long").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


class TokenSequences:
    """Random-access reader for training without Spark: ``ids, mask = TokenSequences(folder)[n]``.

    ``ids`` is a NumPy view and ``mask`` an Arrow view of the memory-mapped file.
    """

    def __init__(self, folder: str):
        with _open(folder, MANIFEST) as source:
            self.manifest = json.loads(source.read())
        self._folder, self._readers = folder, {}
        self._firsts = lengths_to_offsets(
            [entry["sequences"] for entry in self.manifest["files"]]
        ).tolist()

    def __len__(self) -> int:
        return self._firsts[-1]

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        index = range(len(self))[index]
        file_index = bisect_right(self._firsts, index) - 1
        if file_index not in self._readers:
            name = self.manifest["files"][file_index]["name"]
            self._readers[file_index] = pa.ipc.open_file(_open(self._folder, name))
        batch_index, row = divmod(
            index - self._firsts[file_index], self.manifest["batch_rows"]
        )
        batch = self._readers[file_index].get_batch(batch_index)
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )
