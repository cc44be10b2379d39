"""Token ids as length-delimited binary records, with an offset index for shuffled reads.

A record file holds one frame per text::

    length of the payload   unsigned 64-bit
    masked CRC-32 of the 8 bytes above
    payload                 one byte with the bytes per id (2 or 4), then the ids
    masked CRC-32 of the payload

All numbers are little-endian.  A checksum is masked (rotated by 15 bits, plus a constant) so
that a checksum stored inside checked data does not weaken it.  The index is a Parquet table with
one row per record: its file, byte offset, and place in the order of ids.  A file belongs to the
data set when the index names it: files left by lost or repeated tasks are never read.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paxcast.llm.token_ids import token_ids

MASK_DELTA = 0xA282EAD8
TEXTS_AT_ONCE = 500


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + MASK_DELTA) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return length + struct.pack("<I", masked_crc(length)) + payload + struct.pack("<I", masked_crc(payload))


def read_frame(stream) -> bytes:
    """The next payload of an open record file; raises ValueError where it is cut short or damaged."""
    head = stream.read(12)
    if len(head) < 12 or struct.unpack("<I", head[8:])[0] != masked_crc(head[:8]):
        raise ValueError("damaged record length")
    size = struct.unpack("<Q", head[:8])[0]
    body = stream.read(size + 4)
    if len(body) < size + 4 or struct.unpack("<I", body[size:])[0] != masked_crc(body[:size]):
        raise ValueError("damaged record")
    return body[:size]


def _open_folder(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def write_token_records(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Write every text's ids and ``end_id`` under ``path`` in ascending order of ``id_col``.

    Creates ``records/`` with the record files and ``index/`` with the offset index; fails when the
    index exists.  Ids take two bytes where the tokenizer has at most 65,536.  A null text is
    written as an empty one; rows with a null id come first, and repeated ids stay side by side.
    An empty table gives an empty index.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, encoder = TaskContext.get(), token_ids(tokenizer_path)
        kind = "<u2" if max(encoder.vocabulary_size - 1, end_id) < 1 << 16 else "<u4"
        store, folder = _open_folder(f"{path}/records")
        store.create_dir(folder, recursive=True)
        name = f"part-{task.partitionId():06d}-{task.taskAttemptId()}.rec"
        offset = start = 0
        with store.open_output_stream(f"{folder}/{name}") as out:
            for whole in batches:
                for k in range(0, whole.num_rows, TEXTS_AT_ONCE):
                    batch, rows = whole.slice(k, TEXTS_AT_ONCE), []
                    for ids in encoder.encode(batch.column(1).to_pylist()):
                        values = np.append(np.frombuffer(ids, "<u4"), end_id).astype(kind)
                        record = frame(bytes([values.itemsize]) + values.tobytes())
                        out.write(record)
                        rows.append((task.partitionId(), name, offset, start, len(values)))
                        offset, start = offset + len(record), start + len(values)
                    columns = [pa.array(c) for c in zip(*rows, strict=True)]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0), *columns], ["id", "part", "file", "offset", "start", "n_tokens"]
                    )

    ordered = (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .repartitionByRange("id")
        .sortWithinPartitions("id")
    )
    schema = f"id {id_type}, part long, file string, offset long, start long, n_tokens long"
    ordered.mapInArrow(run, schema).write.mode("errorifexists").parquet(f"{path}/index")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """The offset index; ``start`` counts the ids of all records before this one."""
    index = spark.read.parquet(f"{path}/index")
    sizes = index.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
    return index.join(bases, "part").withColumn("start", F.col("start") + F.col("base")).drop("base")


def _read_records(index: DataFrame, path: str, describe: Callable[[list[np.ndarray]], pa.Array], column: str) -> DataFrame:
    """The index's records, one file after another, with what ``describe`` makes of their ids."""
    name, kind = column.split()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = _open_folder(f"{path}/records")
        stream, opened = None, None
        for whole in batches:
            for k in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch, found = whole.slice(k, TEXTS_AT_ONCE), []
                for file, offset in zip(batch.column("file").to_pylist(), batch.column("offset").to_pylist(), strict=True):
                    if file != opened:
                        stream, opened = store.open_input_file(f"{folder}/{file}"), file
                    if stream.tell() != offset:
                        stream.seek(offset)
                    payload = read_frame(stream)
                    found.append(np.frombuffer(payload, f"<u{payload[0]}", offset=1))
                kept = [batch.column(c) for c in ("id", "start", "n_tokens")]
                yield pa.RecordBatch.from_arrays([*kept, describe(found)], ["id", "start", "n_tokens", name])

    id_type = index.schema["id"].dataType.simpleString()
    by_file = index.repartition("part").sortWithinPartitions("part", "offset")
    return by_file.mapInArrow(run, f"id {id_type}, start long, n_tokens long, {name} {kind}")


def read_token_records(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """Every record: its id, ``start``, ``n_tokens`` and ``ids``, with checksums verified."""

    def lists(found: list[np.ndarray]) -> pa.Array:
        ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found).astype(np.int32)))

    return _read_records(read_index(spark, path), path, lists, "ids array<int>").withColumnRenamed("id", id_col)


def record_checksums(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """Every record read back as its id, ``start``, ``n_tokens`` and ``ids_crc32``, over ids of four bytes each."""

    def checksums(found: list[np.ndarray]) -> pa.Array:
        return pa.array([zlib.crc32(ids.astype("<u4").tobytes()) for ids in found], pa.int64())

    return _read_records(read_index(spark, path), path, checksums, "ids_crc32 long").withColumnRenamed("id", id_col)
