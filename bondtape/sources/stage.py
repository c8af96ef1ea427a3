"""Saved stages: tables written between steps so a job can restart from them.

A stage is a Parquet folder. Spark's file committer writes the ``_SUCCESS`` marker only after every
task has committed, so a folder without it was left by a stopped run and is rebuilt, never read.
Stages live in the shared folder the cluster names in ``spark.checkpoint.dir``. Each state of an input
folder and of this library's code gets its own subfolder, so jobs over different inputs never mix, and
changed tables or rules give new stages.
"""

from __future__ import annotations

import functools
import hashlib
import tempfile
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for stages and checkpoints, from the session's settings.

    ``spark.checkpoint.dir`` (or a directory set on the context) is used as given. A local-mode
    session without one gets a fresh folder of its own, since there the machine is the cluster;
    any other session must name a shared folder.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="bondtape-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def found_paths(spark: SparkSession, pattern: str) -> list:
    """File-system entries that match ``pattern``."""
    p, fs = _hadoop_path(spark, pattern)
    return list(fs.globStatus(p) or [])


def _tag(text: str) -> str:
    return hashlib.sha1(text.encode()).hexdigest()[:12]


def inputs_state(spark: SparkSession, root: str) -> str:
    """A fingerprint of the table files in ``root``: their names, sizes and modification times."""
    lines = []
    for table in found_paths(spark, f"{root.rstrip('/')}/*.parquet"):
        _, fs = _hadoop_path(spark, root)
        files = fs.listFiles(table.getPath(), True)
        while files.hasNext():
            f = files.next()
            lines.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return _tag("\n".join(sorted(lines)))


@functools.cache
def code_state() -> str:
    """A fingerprint of the code that builds stages."""
    parts = (files("bondtape") / name for name in ("functions", "operators", "plans", "sources"))
    modules = sorted((m for part in parts for m in part.iterdir() if m.name.endswith(".py")), key=str)
    return _tag("\n".join(m.read_text("utf-8") for m in modules))


def files_state(files: DataFrame) -> str:
    """A fingerprint of listed files, given by path, length and modificationTime; few or many."""
    digest = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return _tag(str(files.agg(F.count("*"), F.sum(digest)).first()))


def job_folder(spark: SparkSession, root: str, job: str, state: str | None = None) -> str:
    """The folder for one job's stages over the input in ``root``, as that and the code are now.

    ``state`` is the input's fingerprint, by default that of the tables in ``root``.
    """
    state = state or inputs_state(spark, root)
    return f"{checkpoint_root(spark)}/bondtape/{_tag(root.rstrip('/'))}/{state}-{code_state()}/{job}"


def restart_folder(spark: SparkSession, root: str, job: str, stage: str, tables: tuple[str, ...]) -> str | None:
    """The job folder whose saved ``stage`` a restart can go on from; None if it must be built.

    That is the one of the present tables. If ``tables`` are no longer all there, it is the one that the
    present code saved last.
    """
    folder = job_folder(spark, root, job)
    if is_complete(spark, f"{folder}/{stage}"):
        return folder
    if all(path_exists(spark, f"{root.rstrip('/')}/{t}.parquet") for t in tables):
        return None
    saved = found_paths(spark, f"{checkpoint_root(spark)}/bondtape/{_tag(root.rstrip('/'))}/*-{code_state()}/{job}/{stage}/_SUCCESS")
    last = max(saved, key=lambda s: s.getModificationTime(), default=None)
    return last and last.getPath().getParent().getParent().toString()


def is_complete(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def save_stage(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def load_stage(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def ensure_stage(
    spark: SparkSession,
    path: str,
    build: Callable[[], DataFrame],
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Read the stage at ``path`` when complete; otherwise build it, write it, then read it.

    Reading back cuts the lineage: later steps start from the written table, and a lost executor
    re-reads Parquet instead of recomputing the whole chain.
    """
    if not is_complete(spark, path):
        save_stage(build(), path, partition_by)
    return load_stage(spark, path)
