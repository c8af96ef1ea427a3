"""Token ids on disk: byte planes of fixed-size blocks, each compressed on its own.

The ids of all documents follow each other in the order of the documents' ids. Four bytes make an id, and
the first bytes of a block's ids are stored together, then the second ones, and so on: the high bytes are
nearly all alike and shrink to almost nothing. A chunk holds whole documents in one or more blocks, and lists
them. Its row in the table ``chunks`` is its entry in the index too, as the planes are a column of their own,
which a search by document or by position leaves unread.

Tasks write chunks through Spark, so the files can lie wherever Spark can write, and a lost executor
leaves none behind. The table ``parts`` has the number of ids before the chunks of each task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from bondtape.llm.packing import word_encoder
from bondtape.llm.pieces import in_batches

BLOCK = 1 << 16  # ids
_WIDTH = 4  # bytes of an id


def to_planes(ids: bytes, level: int = 3) -> list[bytes]:
    """The compressed byte planes of little-endian 32-bit ids, four for each block."""
    compress = zstandard.ZstdCompressor(level=level).compress
    blocks = (np.frombuffer(ids[at : at + _WIDTH * BLOCK], np.uint8).reshape(-1, _WIDTH) for at in range(0, len(ids), _WIDTH * BLOCK))
    return [compress(plane.tobytes()) for block in blocks for plane in block.T]


def from_planes(planes: Iterable[bytes]) -> bytes:
    """The ids that ``to_planes`` was given."""
    expand = zstandard.ZstdDecompressor().decompress
    columns = [np.frombuffer(expand(plane), np.uint8) for plane in planes]
    return b"".join(np.stack(columns[at : at + _WIDTH], axis=1).tobytes() for at in range(0, len(columns), _WIDTH))


def write_token_ids(docs: DataFrame, tokenizer_file: str, end_id: int, path: str, chunk: int = 4 * BLOCK) -> None:
    """Writes the ids of each document and ``end_id``, in ascending order of doc_id, to the new folder ``path``.

    A chunk ends with the document that brings it to ``chunk`` ids or more. A null or empty text is the end
    id alone. Null doc_ids come first; rows that repeat a doc_id are separate documents, in the order of
    their texts. Other columns are ignored.
    """
    kind, end = docs.schema["doc_id"].dataType, end_id.to_bytes(_WIDTH, "little")
    schema = pa.schema([
        ("part", pa.int32()), ("first", pa.int64()), ("n", pa.int64()), ("doc_ids", pa.list_(to_arrow_type(kind))), ("lengths", pa.list_(pa.int64())), ("planes", pa.list_(pa.binary())),
    ])

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        encoder, part, first = word_encoder(tokenizer_file), TaskContext.get().partitionId(), 0
        held, names, size = [], [], 0

        def closed() -> tuple:
            return part, first, size, names, [len(ids) // _WIDTH for ids in held], to_planes(b"".join(held))

        for batch in batches:
            for doc, ids in zip(batch.column(0), encoder.encode_all(batch.column(1))):
                held.append(ids + end)
                names.append(doc.as_py())
                size += len(held[-1]) // _WIDTH
                if size >= chunk:
                    yield closed()
                    first, held, names, size = first + size, [], [], 0
        if held:
            yield closed()

    # Parts are ranges of doc_ids, numbered in their order.
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    encoded = rows.mapInArrow(
        lambda batches: in_batches(chunks(batches), schema, lambda r: 16 * len(r[3]) + sum(map(len, r[5]))),
        f"part int, first long, n long, doc_ids array<{kind.simpleString()}>, lengths array<long>, planes array<binary>",
    )
    encoded.write.option("compression", "none").parquet(f"{path}/chunks")
    sizes = docs.sparkSession.read.parquet(f"{path}/chunks").groupBy("part").agg(F.sum("n").alias("n"))
    before = F.sum("n").over(Window.orderBy("part")) - F.col("n")  # one row a part
    sizes.select("part", before.alias("before")).write.parquet(f"{path}/parts")


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """The documents in the files below ``path``: doc_id, start (ids of all documents before it), n_tokens and ids.

    ``ids`` are little-endian unsigned 32-bit integers, the end id included. Chunks are read independently.
    """
    stored = spark.read.parquet(f"{path}/chunks")
    kind = stored.schema["doc_ids"].dataType.elementType
    schema = pa.schema([("part", pa.int32()), ("doc_id", to_arrow_type(kind)), ("first", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for part, first, names, lengths, planes in zip(*batch.columns):
                ids, at = from_planes(planes.as_py()), 0
                for doc, n in zip(names.as_py(), lengths.as_py()):
                    yield part.as_py(), doc, first.as_py() + at, n, ids[_WIDTH * at : _WIDTH * (at + n)]
                    at += n

    rows = stored.select("part", "first", "doc_ids", "lengths", "planes").mapInArrow(
        lambda batches: in_batches(documents(batches), schema, lambda r: 32 + len(r[4])), f"part int, doc_id {kind.simpleString()}, first long, n_tokens long, ids binary"
    )
    return rows.join(spark.read.parquet(f"{path}/parts"), "part").select("doc_id", (F.col("before") + F.col("first")).alias("start"), "n_tokens", "ids")
