"""Comma-separated files: the Enhanced feed as it arrives, and daily panels as they are handed over."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bondtape.sources.feed import typed_text
from bondtape.sources.tables import ENHANCED_SCHEMA

PANEL_SCHEMA = "cusip_id string, trd_exctn_dt date, clean_price double, volume double, transaction_number bigint"

# Quotes within quoted text are doubled; white space counts.
FORMAT = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

# Files are put together from slices of this many bytes; a task copies some of them, one at a time.
SLICE = 1 << 24
SLICES_PER_TASK = 8


def has_wrapped_values(spark: SparkSession, path: str) -> bool:
    """Whether a value of the file has a line break in it.

    Its first line then has an odd number of quotes. In a file without such lines every line is a row.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def read_enhanced_csv(spark: SparkSession, path: str) -> DataFrame:
    """The Enhanced feed's reports from one comma-separated file with a header.

    Columns are found by name, in any case and order; one that the file lacks is NULL, or blank if it is
    text. Text stays as written and is never NULL; unreadable numbers, dates and times are NULL. Times
    become seconds since midnight. The file is read in parallel unless one of its values has a line break:
    only a reader that starts at the top can tell where rows begin then.
    """
    rows = spark.read.options(**FORMAT, multiLine=has_wrapped_values(spark, path)).csv(path)
    at = {name.strip().lower(): n for n, name in reversed(list(enumerate(rows.columns)))}
    rows = rows.toDF(*(f"_{n}" for n in range(len(rows.columns))))
    kinds = ENHANCED_SCHEMA | {"trd_exctn_tm": "time", "trd_rpt_tm": "time"}

    def column(name: str, kind: str):
        text = F.col(f"_{at[name]}") if name in at else F.lit(None).cast("string")
        return typed_text(F.coalesce(text, F.lit("")), kind).alias(name)

    return rows.select(*(column(name, kind) for name, kind in kinds.items()))


def _put_together(spark: SparkSession, pieces: list, target: str) -> None:
    """Copies listed files one after another into the new file ``target``, all on a disk that the cluster shares.

    Tasks write at different places of the file at once. Writing a place again, as a repeated task does,
    changes nothing.
    """
    slices, size = [], 0
    for piece in pieces:
        source, length = piece.getPath().toUri().getPath(), piece.getLen()
        slices += [(source, start, size + start) for start in range(0, length, SLICE)]
        size += length

    def copy(piece: tuple[str, int, int]) -> None:
        source, start, place = piece
        with open(source, "rb") as part, open(os.open(target, os.O_WRONLY | os.O_CREAT, 0o666), "wb") as whole:
            part.seek(start)
            whole.seek(place)
            whole.write(part.read(SLICE))

    spark.sparkContext.parallelize(slices, -(-len(slices) // SLICES_PER_TASK)).foreach(copy)


def write_csv_files(df: DataFrame, folder: str, name: str, names: list[str], sort_by: list[str]) -> None:
    """Writes the rows of each value of the text column ``name`` to ``<folder>/<value>.csv``, sorted by ``sort_by``.

    ``names`` lists the values; each gets a file, with a header even if it has no rows. On a shared disk many
    tasks write a file, each a stretch of its rows. Other file systems can't fill a file from several places;
    there one task writes it, sorting on disk if need be. Files of an earlier run are replaced whole, each in
    one step.
    """
    spark = df.sparkSession
    parts = f"{folder.rstrip('/')}/_parts-{uuid.uuid4().hex}"
    columns = [c for c in df.columns if c != name]
    options = FORMAT | {"dateFormat": "yyyy-MM-dd"}
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    hadoop, conf = jvm.org.apache.hadoop.fs, spark.sparkContext._jsc.hadoopConfiguration()
    by_many = hadoop.Path(parts).getFileSystem(conf).getUri().getScheme() == "file"

    # Spark keeps the order of rows within a file if the column that names the files can't be NULL.
    rows = df.select(F.coalesce(name, F.lit("")).alias(name), *columns)
    if not by_many:
        rows = rows.repartitionByRange(len(names), name)
    elif sort_by:
        rows = rows.repartitionByRange(name, *sort_by)
    rows.sortWithinPartitions(name, *sort_by).write.options(**options | {"header": not by_many}).partitionBy(name).csv(parts)

    files = hadoop.FileContext.getFileContext(hadoop.Path(parts).toUri(), conf)
    replace = gateway.new_array(hadoop.Options.Rename, 1)
    replace[0] = hadoop.Options.Rename.OVERWRITE

    def listed(path: str) -> list:
        """The part files in a folder, in the order of their tasks."""
        found = files.util().globStatus(hadoop.Path(f"{path}/part-*")) or []
        return sorted(found, key=lambda f: (len(f.getPath().getName()), f.getPath().getName()))

    def header(path: str) -> list:
        spark.createDataFrame([], df.select(*columns).schema).coalesce(1).write.options(**options).csv(path)
        return listed(path)

    first = header(f"{parts}/_header") if by_many else []
    for n, value in enumerate(names):
        pieces = first + listed(f"{parts}/{name}={value}") or header(f"{parts}/_empty-{n}")
        whole = pieces[0].getPath()
        if by_many:
            whole = hadoop.Path(f"{parts}/_whole-{n}")
            _put_together(spark, pieces, whole.toUri().getPath())
            # Hadoop may keep a checksum of the file that this one replaces; an empty one takes its place.
            if files.util().exists(hadoop.Path(f"{folder.rstrip('/')}/.{value}.csv.crc")):
                open(hadoop.Path(f"{parts}/._whole-{n}.crc").toUri().getPath(), "wb").close()
        files.rename(whole, hadoop.Path(f"{folder.rstrip('/')}/{value}.csv"), replace)
    files.delete(hadoop.Path(parts), True)


def read_panel_csv(spark: SparkSession, *paths: str) -> DataFrame:
    """Daily panels read back with their types, and the name of each row's file as ``sample``."""
    rows = spark.read.options(**FORMAT, dateFormat="yyyy-MM-dd").schema(PANEL_SCHEMA).csv(list(paths))
    return rows.withColumn("sample", F.regexp_extract("_metadata.file_name", r"(.*)\.csv$", 1))
