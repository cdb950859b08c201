"""Round trips through CSV and saved Parquet tables."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter
from decimal import Decimal

from pyspark.sql import types as T

from slotlens.schemas import APPOINTMENTS_RAW
from slotlens.sources import csv, parquet
from slotlens.tables import load_tables
from tests.conftest import scale_dir


def test_csv_round_trip_keeps_padding_and_awkward_values(spark):
    # Made-up feed rows with the awkward values a CSV file has to carry.
    ts = dt.datetime(2025, 3, 1, 9, 30, 15)
    rows = [
        (1, 10, 100, ts, "cancelled ", ' says "no", then leaves', " Paid ", Decimal("12.50"), "web"),
        (2, 11, 101, None, "", "line one\nline two", None, None, "  "),
        (3, 12, None, ts, None, "comma, inside", "", Decimal("0.00"), "front desk"),
    ]
    nullable = T.StructType([T.StructField(f.name, f.dataType, True) for f in APPOINTMENTS_RAW.fields])
    df = spark.createDataFrame(rows, nullable)
    out = tempfile.mkdtemp(prefix="csv-") + "/feed"
    csv.write_csv(df, out, APPOINTMENTS_RAW)
    back = csv.read_csv(spark, out, APPOINTMENTS_RAW)
    expected = [tuple(None if v == "" else v for v in r) for r in rows]
    assert Counter(tuple(r) for r in back.collect()) == Counter(expected)
    header = spark.read.text(out).first().value
    assert header == ",".join(f.name for f in APPOINTMENTS_RAW.fields)


def test_csv_read_fails_on_malformed_rows(spark):
    out = tempfile.mkdtemp(prefix="csv-bad-")
    with open(f"{out}/part.csv", "w", encoding="utf-8") as fh:
        fh.write(",".join(f.name for f in APPOINTMENTS_RAW.fields) + "\n")
        fh.write("not-a-number,1,1,2025-01-01 10:00:00,a,b,c,1.00,d\n")
    try:
        csv.read_csv(spark, out, APPOINTMENTS_RAW).collect()
    except Exception as exc:
        assert "Malformed" in str(exc) or "FAILFAST" in str(exc) or "malformed" in str(exc)
    else:
        raise AssertionError("a malformed row must fail the load")


def test_saved_tables_overwrite_and_partition_slots(spark):
    tables = load_tables(spark, scale_dir("sf0.001"))
    out = tempfile.mkdtemp(prefix="saved-")
    parquet.save_tables(tables, out)
    parquet.save_tables(tables, out)
    counts = {r.table_name: r.row_count for r in parquet.row_counts(parquet.load_saved_tables(spark, out)).collect()}
    assert counts == {r.table_name: r.row_count for r in parquet.row_counts(tables).collect()}
    import os
    months = [d for d in os.listdir(f"{out}/slots") if d.startswith("slot_month=")]
    assert len(months) == 12
