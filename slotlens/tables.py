"""The six base tables as one immutable container."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from slotlens.schemas import SCHEMAS, TABLE_NAMES


@dataclass(frozen=True)
class Tables:
    clinics: DataFrame
    specialties: DataFrame
    doctors: DataFrame
    patients: DataFrame
    slots: DataFrame
    appointments_raw: DataFrame

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)

    def items(self):
        return ((name, self.get(name)) for name in TABLE_NAMES)

    def with_table(self, name: str, df: DataFrame) -> "Tables":
        return replace(self, **{name: df})


def load_tables(spark: SparkSession, folder: str, fmt: str = "parquet") -> Tables:
    """Scan `{folder}/{table}.parquet` for each table with its declared schema.

    The schema is given, never inferred, so a file with other column types fails
    the scan instead of silently changing the meaning of a column.
    """
    frames = {
        name: spark.read.schema(SCHEMAS[name]).format(fmt).load(f"{folder.rstrip('/')}/{name}.{fmt}")
        for name in TABLE_NAMES
    }
    return Tables(**frames)
