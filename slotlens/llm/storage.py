"""Intermediate tables and binary files in the folder that all executors share."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from slotlens.sources.workspace import output_folder


# Whether Spark deletes the shuffle files of a query when it ends, and not some time after.
DELETE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Store = Callable[[DataFrame, str], DataFrame]
"""Writes a table under a name and reads it back, as `stored` does."""


@contextmanager
def shuffles_deleted(spark: SparkSession) -> Iterator[None]:
    """Queries run inside leave no shuffle files behind."""
    before = spark.conf.get(DELETE_SHUFFLES, None)
    spark.conf.set(DELETE_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(DELETE_SHUFFLES)
        else:
            spark.conf.set(DELETE_SHUFFLES, before)


def _written(df: DataFrame, path: str) -> DataFrame:
    with shuffles_deleted(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` written as Parquet to a new run folder and read back.

    Cuts lineage: a lost executor costs a re-read, not a recomputation. It also
    gives later joins the table's real size. The shuffles behind it are not
    needed again, so their files go at once.
    """
    return _written(df, output_folder(df.sparkSession, f"llm/{name}", fresh=True))


def stored_for(df: DataFrame, name: str, use: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What `use` makes of `df`, stored; `df` is stored as well, but only until then."""
    with step_tables(df.sparkSession) as step:
        return stored(use(step(df, name)), f"{name}-result")


@contextmanager
def step_tables(spark: SparkSession) -> Iterator[Store]:
    """A function like `stored`, whose tables are deleted when the step ends.

    What the step returns must be stored before that, by other means.
    """
    paths = []

    def store(df: DataFrame, name: str) -> DataFrame:
        paths.append(output_folder(spark, f"llm/{name}", fresh=True))
        return _written(df, paths[-1])

    try:
        yield store
    finally:
        for path in paths:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI as Spark writes it, and the path within it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    if "://" not in path:
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(arrow_uri(path))


def arrow_uri(path: str) -> str:
    """Arrow knows one name for S3, Hadoop several."""
    scheme, _, rest = path.partition("://")
    return f"s3://{rest}" if scheme in ("s3a", "s3n") else path


def new_file(folder: str, stem: str, suffix: str) -> str:
    """A path in `folder` that no other task or attempt uses.

    Tasks report the files that they finished as result rows, so files of
    failed or repeated attempts are never read.
    """
    return f"{folder}/{stem}-{uuid.uuid4().hex}{suffix}"
