"""Token ids in Arrow files of equal-length sequences that can be mapped into memory.

Documents are written in ascending id order, one file for each range of ids.
A file holds record batches of two fixed-size lists: ``ids`` and ``mask``.
Values of a fixed-size list lie side by side, so sequence ``i`` is found by
arithmetic and read without a copy. A small index file beside it lists where
each document begins.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.ipc as ipc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunelens.llm.storage import checkpointed, map_batches, shared_dir
from tunelens.llm.tokens import default_tokenizer, token_ids

#: Sequences in a record batch.
BATCH_ROWS = 256


def _located(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


class SequenceWriter:
    """Cuts a stream of token ids into rows of ``width`` ids; the last row is padded and masked."""

    def __init__(self, sink: pa.NativeFile, width: int, kind: np.dtype) -> None:
        self.width, self.kind = width, kind
        self.schema = pa.schema([
            ("ids", pa.list_(pa.from_numpy_dtype(kind), width)), ("mask", pa.list_(pa.bool_(), width)),
        ])
        self.writer = ipc.new_file(sink, self.schema)
        self.waiting: list[np.ndarray] = []
        self.held = 0

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids.astype(self.kind))
        self.held += len(ids)
        if self.held >= BATCH_ROWS * self.width:
            self._flush(self.held - self.held % (BATCH_ROWS * self.width))

    def _flush(self, count: int) -> None:
        ids = np.concatenate(self.waiting)
        self.waiting, self.held = [ids[count:]], len(ids) - count
        ids = ids[:count]
        padded = np.zeros(-(-count // self.width) * self.width, dtype=self.kind)
        padded[:count] = ids
        mask = np.arange(len(padded)) < count
        for at in range(0, len(padded), BATCH_ROWS * self.width):
            end = at + BATCH_ROWS * self.width
            columns = [
                pa.FixedSizeListArray.from_arrays(pa.array(x[at:end]), self.width) for x in (padded, mask)
            ]
            self.writer.write_batch(pa.record_batch(columns, schema=self.schema))

    def close(self) -> None:
        if self.held:
            self._flush(self.held)
        self.writer.close()


class SequenceReader:
    """Random access to a file's sequences, masks and token ranges, without copies where files are mapped."""

    def __init__(self, path: str) -> None:
        system, name = _located(path)
        self.source = pa.memory_map(name) if isinstance(system, fs.LocalFileSystem) else system.open_input_file(name)
        self.reader = ipc.open_file(self.source)
        self.width = self.reader.schema.field("ids").type.list_size

    def __len__(self) -> int:
        batches = self.reader.num_record_batches
        return (batches - 1) * BATCH_ROWS + self.reader.get_batch(batches - 1).num_rows if batches else 0

    def sequence(self, row: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and mask of one sequence."""
        batch, at = self.reader.get_batch(row // BATCH_ROWS), row % BATCH_ROWS * self.width
        ids, mask = (batch.column(x).values.slice(at, self.width) for x in range(2))
        return ids.to_numpy(), mask.to_numpy(zero_copy_only=False)

    def tokens(self, start: int, count: int) -> np.ndarray:
        """``count`` ids from the file's token ``start`` on."""
        size, parts = BATCH_ROWS * self.width, []
        while count:
            ids = self.reader.get_batch(start // size).column(0).values
            parts.append(ids.slice(start % size, count).to_numpy())
            start, count = start + len(parts[-1]), count - len(parts[-1])
        return parts[0] if len(parts) == 1 else np.concatenate(parts or [np.zeros(0, dtype="<u4")])


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int, width: int = 2048, key: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Write every document's ids, with ``end_id`` after each, and return the list of files.

    Returns ``part`` (files in ascending order of ids), ``path``, ``n_docs``
    and ``n_tokens``. Only files in this list belong to the result: a task
    that runs twice, as after the loss of an executor, writes a new file each
    time, and one of them is listed. Null and empty texts have the end id only;
    null ids come first; repeated rows are written as often as they occur.
    Other columns are ignored. ``folder`` must be shared by all executors.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = token_ids(tokenizer, 400_000), TaskContext.get().partitionId()
        kind = np.dtype("<u2" if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4")
        system, base = _located(folder)
        system.create_dir(base, recursive=True)
        name, end = f"part-{part:06d}-{uuid.uuid4().hex}.arrow", np.array([end_id], dtype="<u4").tobytes()
        names, sizes = [], []
        with system.open_output_stream(f"{base}/{name}") as sink:
            writer = SequenceWriter(sink, width, kind)
            for batch in batches:
                names.append(batch.column(0).cast(pa.int64()))
                for document in batch.column(1):
                    ids = np.frombuffer(encoder.encode(document.as_py()) + end, dtype="<u4")
                    writer.add(ids)
                    sizes.append(len(ids))
            writer.close()
        if sizes:
            ends = np.cumsum(sizes)
            index = pa.table({"doc_id": pa.chunked_array(names), "start": ends - sizes, "n_tokens": np.array(sizes)})
            with system.open_output_stream(f"{base}/{name}.index") as sink, ipc.new_file(sink, index.schema) as out:
                out.write_table(index)
            yield pa.record_batch({
                "part": pa.array([part], pa.int64()), "path": [f"{folder}/{name}"],
                "n_docs": pa.array([len(sizes)], pa.int64()), "n_tokens": pa.array([int(ends[-1])], pa.int64()),
            })

    ordered = docs.select(F.col(key), F.col(text)).repartitionByRange(F.col(key)).sortWithinPartitions(F.col(key))
    return checkpointed(map_batches(ordered, write, "part long, path string, n_docs long, n_tokens long", tokenizes=True))


def read_token_files(files: DataFrame) -> DataFrame:
    """One row per document in the listed files: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``.

    ``start`` counts the ids of all documents before it. The checksum is that
    of the ids as little-endian unsigned 32-bit integers, computed from the files.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    listed = files.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("before"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            file = SequenceReader(row["path"])
            system, name = _located(f"{row['path']}.index")
            with system.open_input_file(name) as source:
                index = ipc.open_file(source).read_all()
            spans = zip(index["start"].to_pylist(), index["n_tokens"].to_pylist(), strict=True)
            sums = [zlib.crc32(file.tokens(*span).astype("<u4").tobytes()) for span in spans]
            yield from pa.table({
                "doc_id": index["doc_id"], "start": pa.array(index["start"].to_numpy() + row["before"]),
                "n_tokens": index["n_tokens"], "ids_crc32": pa.array(sums, pa.int64()),
            }).to_batches()

    return map_batches(
        listed.repartition(max(1, files.count())), read, "doc_id long, start long, n_tokens long, ids_crc32 long",
    )


def document_token_files(spark: SparkSession, root: str, tokenizer: str | None = None, end_id: int = 1) -> DataFrame:
    """Write all ``documents`` as token files in the session's shared folder and read them back."""
    files = write_token_files(
        spark.read.parquet(f"{root}/documents.parquet"), f"{shared_dir(spark)}/tokens-{uuid.uuid4().hex}",
        tokenizer or default_tokenizer(), end_id,
    )
    return read_token_files(files)
