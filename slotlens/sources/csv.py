"""CSV exchange with the feed's conventions.

Header line, UTF-8, columns in declared order, timestamps as
`yyyy-MM-dd HH:mm:ss`, an empty field for NULL. Outer spaces are part of the
data (`"cancelled "` is a real spelling), so the writer's default trimming is
turned off. Reading uses the declared schema and fails on a malformed row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

_COMMON = {
    "header": "true",
    "encoding": "UTF-8",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quote": '"',
    "escape": '"',
}


def write_csv(df: DataFrame, path: str, schema: T.StructType | None = None) -> None:
    """Replace the CSV folder at `path`; columns follow `schema` when given."""
    if schema is not None:
        df = df.select(*[f.name for f in schema.fields])
    df.write.mode("overwrite").options(**_COMMON).option("quoteAll", "false").csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Typed read: an empty field becomes NULL, padding is kept, bad rows fail the load.

    Quoted fields may hold commas, quotes and line breaks, so records are
    parsed across lines.
    """
    return (spark.read.schema(schema).options(**_COMMON)
            .option("mode", "FAILFAST").option("multiLine", "true")
            .option("enforceSchema", "false")
            .csv(path))
