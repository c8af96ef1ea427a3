"""Delivery folders: the daily pipe-delimited text files as they are handed over, below one folder.

Files are picked by their names. Their headers drift: era layouts differ, and columns get swapped, added
or left out. So the files are grouped by header and each group is one scan, in which every column has a
fixed place. Lines with more or fewer fields than their header stay aside as text.
"""

from __future__ import annotations

import functools
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bondtape.functions import file_date_from_name
from bondtape.sources.feed import ACADEMIC_STEM, BOND_FILE_COLUMNS, BOND_STEM, POST_FILE_COLUMNS, PRE_FILE_COLUMNS, typed_text
from bondtape.sources.tables import CUTOVER


def delivered_files(spark: SparkSession, folder: str, stem: str = ACADEMIC_STEM) -> DataFrame:
    """path, length, modificationTime and file_date of the files ``<stem>YYYY-MM-DD.txt``, at any depth and in any case."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    dated = files.select("path", "length", "modificationTime", file_date_from_name("path", stem).alias("file_date"))
    return dated.where("file_date IS NOT NULL")


def files_by_header(spark: SparkSession, paths: list[str]) -> dict[tuple[str, ...], list[str]]:
    """The files that share a header, by its lower-cased column names; empty files are left out.

    A file's first line is the first row of its first block. Only one row a file reaches the driver.
    """
    if not paths:
        return {}
    lines = spark.read.text(paths).select("value", "_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id().alias("n"))
    first = lines.where("file_block_start = 0").groupBy("file_path").agg(F.min_by("value", "n").alias("header"))
    found: dict[tuple[str, ...], list[str]] = {}
    for path, header in first.orderBy("file_path").collect():
        found.setdefault(tuple(header.rstrip("\r").lower().split("|")), []).append(unquote(path))
    return found


def _scan(spark: SparkSession, header: tuple[str, ...], paths: list[str], stem: str, columns: dict[str, str]) -> DataFrame:
    """The lines of files with one header: typed columns, and ``malformed`` with the text of a line that doesn't fit."""
    reader = spark.read.schema(", ".join([*(f"_{n} string" for n in range(len(header))), "malformed string"]))
    lines = reader.options(sep="|", quote="", header=True, columnNameOfCorruptRecord="malformed", columnPruning=False).csv(paths)
    # An empty field is blank text; a column that the files lack is NULL.
    fields = {name: F.coalesce(f"_{header.index(name)}", F.lit("")) if name in header else F.lit(None).cast("string") for name in columns}
    return lines.select(
        F.url_decode("_metadata.file_name").alias("file_name"),
        file_date_from_name("_metadata.file_name", stem).alias("file_date"),
        *(typed_text(fields[name], kind).alias(name) for name, kind in columns.items()),
        "malformed",
        F.lit(len(header)).alias("n_header_fields"),
    )


def read_delivery(spark: SparkSession, paths: list[str], columns: dict[str, str], stem: str = ACADEMIC_STEM) -> DataFrame:
    """All lines of the given files but headers and blank lines, typed by ``columns``.

    Well-formed lines have NULL in ``malformed``; of the others only the text in it counts.
    """
    scans = [_scan(spark, header, files, stem, columns) for header, files in files_by_header(spark, paths).items()]
    if not scans:
        kinds = {"time": "int", "date8": "date"}
        typed = ", ".join(f"{name} {kinds.get(kind, kind)}" for name, kind in columns.items())
        return spark.createDataFrame([], f"file_name string, file_date date, {typed}, malformed string, n_header_fields int")
    return functools.reduce(DataFrame.unionByName, scans)


def _paths(files: DataFrame) -> list[str]:
    return [row.path for row in files.select("path").orderBy("path").collect()]


def read_academic_pre(spark: SparkSession, folder: str) -> DataFrame:
    """The trade files dated before the cutover."""
    return read_delivery(spark, _paths(delivered_files(spark, folder).where(F.col("file_date") < F.lit(CUTOVER))), PRE_FILE_COLUMNS)


def read_academic_post(spark: SparkSession, folder: str, max_year: int = 9999) -> DataFrame:
    """The trade files dated from the cutover to the end of ``max_year``."""
    files = delivered_files(spark, folder).where((F.col("file_date") >= F.lit(CUTOVER)) & (F.year("file_date") <= max_year))
    return read_delivery(spark, _paths(files), POST_FILE_COLUMNS)


def read_bond_master(spark: SparkSession, folder: str, year: int | None = None) -> DataFrame:
    """The bond master files, of one year or all, with each file's date as ``date``."""
    files = delivered_files(spark, folder, BOND_STEM)
    files = files if year is None else files.where(F.year("file_date") == year)
    return read_delivery(spark, _paths(files), BOND_FILE_COLUMNS, BOND_STEM).withColumnRenamed("file_date", "date")


def malformed_lines(lines: DataFrame) -> DataFrame:
    """The lines of ``read_delivery`` that don't fit their header, with both field counts."""
    n_fields = F.size(F.split("malformed", r"\|", -1))
    return lines.where("malformed IS NOT NULL").select("file_name", F.col("malformed").alias("line"), n_fields.alias("n_fields"), "n_header_fields")
