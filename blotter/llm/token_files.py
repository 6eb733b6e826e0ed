"""Token ids as files of equal-length sequences.

Each file is an Arrow stream of record batches with two columns of fixed-size
lists: ``tokens`` (ids) and ``starts`` (true at a document's first token). All
sequences of a file have the same length, so all full batches have the same
size, which stands in the schema's metadata. ``read_sequence`` goes straight to
the batch that it needs and returns views of the mapped file. The ids of a document end with
``end_id``; documents follow each other in ascending doc_id order. A file ends
with a document; its last sequence is padded, and ``n_tokens`` in the schema's
metadata says where the padding starts.

Null and empty texts give the end id alone. Repeated rows are written as often
as they occur. Other columns are ignored; an empty table gives no documents.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.saving import saved
from blotter.llm.tokens import definition, encoder

SEQUENCE = 2048
#: Tokens after which a file is closed at the next document's end.
FILE_TOKENS = 4_000_000
BATCH_ROWS = 256


def _stream(docs: list[tuple[int, np.ndarray]], length: int, place: dict[str, int]) -> bytes:
    """One file's content."""
    sizes = np.array([len(ids) for _, ids in docs], np.int64)
    total = int(sizes.sum())
    rows = -(-total // length)
    tokens = np.zeros(rows * length, docs[0][1].dtype)
    np.concatenate([ids for _, ids in docs], out=tokens[:total])
    starts = np.zeros(rows * length, bool)
    starts[np.cumsum(sizes) - sizes] = True
    known = np.array([d is not None for d, _ in docs])
    ids = np.array([d or 0 for d, _ in docs], "<i8")
    metadata = {k: str(v) for k, v in (place | {"n_tokens": total}).items()} | {
        "doc_ids": base64.b64encode(ids.tobytes()), "known": base64.b64encode(known.tobytes()),
    }
    table = pa.table({
        "tokens": pa.FixedSizeListArray.from_arrays(pa.array(tokens), length),
        "starts": pa.FixedSizeListArray.from_arrays(pa.array(starts), length),
    })
    batch = table.slice(0, BATCH_ROWS).combine_chunks().to_batches()[0]
    table = table.replace_schema_metadata(metadata | {"batch_bytes": str(pa.ipc.get_record_batch_size(batch))})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as out:
        out.write_table(table, max_chunksize=BATCH_ROWS)
    return sink.getvalue().to_pybytes()


def write_tokens(
    docs: DataFrame, path: str, tokenizer: str, end_id: int = 0,
    length: int = SEQUENCE, file_tokens: int = FILE_TOKENS,
) -> None:
    """Writes the token files of ``docs`` (doc_id, text) to a new folder.
    ``tokenizer``: path of a tokenizer's JSON file, read here."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(definition(tokenizer))

    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(shared.value)
        end = np.array([end_id], encode.dtype)
        part, n, held, size = TaskContext.get().partitionId(), 0, [], 0

        def close() -> pa.RecordBatch:
            content = _stream(held, length, {"part": part, "file": n})
            return pa.RecordBatch.from_arrays([pa.array([content], pa.binary())], ["content"])

        for batch in batches:
            texts = encode.ids(t.as_py() for t in batch["text"])
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), texts, strict=True):
                held.append((doc_id, np.concatenate([ids, end])))
                size += len(held[-1][1])
                if size >= file_tokens:
                    yield close()
                    n, held, size = n + 1, [], 0
        if held:
            yield close()

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(parts, "doc_id")
    content = ordered.sortWithinPartitions("doc_id").mapInArrow(files, "content binary")
    # The text writer puts the bytes down as they are; the line end that it
    # adds comes after the stream's end mark, where readers don't look.
    content.select(F.col("content").cast("string").alias("value")).write.option("maxRecordsPerFile", 1).text(path)


def read_sequence(file: str | bytes | pa.NativeFile, row: int) -> tuple[np.ndarray, pa.BooleanArray]:
    """Tokens and starts of one sequence, without reading others. ``file``:
    the path of a local file, which is mapped to memory, its content, or an
    open file of any Arrow file system."""
    source = pa.memory_map(file) if isinstance(file, str) else pa.BufferReader(file) if isinstance(file, bytes) else file
    source.seek(0)
    schema = pa.ipc.read_schema(source)
    if not 0 <= row * schema.field("tokens").type.list_size < int(schema.metadata[b"n_tokens"]):
        raise IndexError(f"the file has no sequence {row}")
    source.seek(source.tell() + row // BATCH_ROWS * int(schema.metadata[b"batch_bytes"]))
    batch = pa.ipc.read_record_batch(pa.ipc.read_message(source), schema)
    tokens, starts = (batch[c][row % BATCH_ROWS].values for c in ("tokens", "starts"))
    return tokens.to_numpy(), starts


def documents_in(content: bytes) -> tuple[dict[str, int], list[tuple[int | None, np.ndarray]]]:
    """A file's place among the files, and its documents with their ids."""
    stream = pa.ipc.open_stream(pa.py_buffer(content))
    about = stream.schema.metadata
    table = stream.read_all().combine_chunks()
    tokens, starts = (table[c].chunk(0).flatten().to_numpy(zero_copy_only=False) for c in ("tokens", "starts"))
    cuts = np.append(np.flatnonzero(starts), int(about[b"n_tokens"]))
    ids = np.frombuffer(base64.b64decode(about[b"doc_ids"]), "<i8").tolist()
    known = np.frombuffer(base64.b64decode(about[b"known"]), bool)
    docs = [(d if k else None, tokens[a:b]) for d, k, a, b in zip(ids, known, cuts, cuts[1:], strict=False)]
    return {k: int(about[k.encode()]) for k in ("part", "file", "n_tokens")}, docs


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (tokens of all documents before), n_tokens and ids_crc32
    of every document, read from the files of a folder."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                place, docs = documents_in(content.as_py())
                sizes = np.array([len(ids) for _, ids in docs], np.int64)
                yield pa.RecordBatch.from_pydict({
                    "part": np.full(len(docs), place["part"], np.int64),
                    "file": np.full(len(docs), place["file"], np.int64),
                    "doc_id": pa.array([d for d, _ in docs], pa.int64()),
                    "at": np.cumsum(sizes) - sizes,
                    "n_tokens": sizes,
                    "ids_crc32": np.array([zlib.crc32(ids.astype("<u4").tobytes()) for _, ids in docs], np.int64),
                })

    schema = "part long, file long, doc_id long, at long, n_tokens long, ids_crc32 long"
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    found = saved(files.mapInArrow(index, schema))
    # Sums over few rows: one for each file, and one for each writing task.
    before = lambda *by: Window.partitionBy(*by[:-1]).orderBy(by[-1]).rowsBetween(Window.unboundedPreceding, -1)
    sizes = found.groupBy("part", "file").agg(F.sum("n_tokens").alias("size"))
    parts = sizes.groupBy("part").agg(F.sum("size").alias("size")).select(
        "part", F.coalesce(F.sum("size").over(before("part")), F.lit(0)).alias("part_start")
    )
    starts = sizes.join(parts, "part").select(
        "part", "file",
        (F.col("part_start") + F.coalesce(F.sum("size").over(before("part", "file")), F.lit(0))).alias("file_start"),
    )
    return found.join(starts, ["part", "file"]).select(
        "doc_id", (F.col("file_start") + F.col("at")).alias("start"), "n_tokens", "ids_crc32"
    )
