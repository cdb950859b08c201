"""Saving tables as Parquet and reading them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotlens.schemas import SCHEMAS, TABLE_NAMES
from slotlens.tables import Tables

# Tables written partitioned: the partition column and the date it truncates to a month.
PARTITIONED: dict[str, tuple[str, str]] = {
    "slots": ("slot_month", "slot_date"),
}


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Replace the table at `path` (overwrite, never append)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def save_tables(tables: Tables, folder: str) -> dict[str, str]:
    """Write the six tables under `folder`, slots partitioned by month.

    Partitioning slots by the month of slot_date lets monthly reports prune to
    the months they read. Returns the path of each table.
    """
    paths = {}
    for name, df in tables.items():
        path = f"{folder.rstrip('/')}/{name}"
        if name in PARTITIONED:
            col, source = PARTITIONED[name]
            write_table(df.withColumn(col, F.trunc(source, "month")), path, col)
        else:
            write_table(df, path)
        paths[name] = path
    return paths


def load_saved_tables(spark: SparkSession, folder: str) -> Tables:
    """Read tables written by `save_tables` with their declared schemas."""
    frames = {}
    for name in TABLE_NAMES:
        path = f"{folder.rstrip('/')}/{name}"
        schema = SCHEMAS[name]
        if name in PARTITIONED:
            col, _ = PARTITIONED[name]
            schema = T.StructType([*schema.fields, T.StructField(col, T.DateType())])
            frames[name] = spark.read.schema(schema).parquet(path).drop(col)
        else:
            frames[name] = spark.read.schema(schema).parquet(path)
    return Tables(**frames)


def row_counts(tables: Tables) -> DataFrame:
    """One row per table with its stored row count, repeats included."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(
                 F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
