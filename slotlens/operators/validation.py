"""Constraint checks on the base tables, and quarantine of bad feed rows.

Files enforce no key, NOT NULL, reference or length constraint, so each
declared constraint becomes a report. Each check is one aggregation per table
(or one anti-join per reference), unpivoted into rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotlens.schemas import FOREIGN_KEYS, MAX_LENGTHS, NOT_NULL, UNIQUE_KEYS
from slotlens.sources.workspace import shared_folder
from slotlens.tables import Tables

# Required columns of the feed for the quarantine rules; the attributes may be NULL.
FEED_REQUIRED = ("appointment_id", "slot_id", "patient_id", "booked_at")


def _stack(df: DataFrame, table: str, label: str, counts: dict[str, Column],
           extra: dict[str, Column] | None = None) -> DataFrame:
    """One aggregation over `df`, then one output row per entry of `counts`."""
    agg = df.agg(*[c.alias(f"_{i}") for i, c in enumerate(counts.values())])
    rows = [F.struct(F.lit(name).alias(label), F.col(f"_{i}").cast("bigint").alias("violations"))
            for i, name in enumerate(counts)]
    out = agg.select(F.explode(F.array(*rows)).alias("_r")).select(
        F.lit(table).alias("table_name"), f"_r.{label}", "_r.violations")
    if extra:
        out = out.withColumns(extra)
    return out


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_not_null(tables: Tables) -> DataFrame:
    """NULL count of every required column, zero counts included; blank is not NULL."""
    parts = [_stack(tables.get(t), t, "column_name",
                    {c: F.count_if(F.col(c).isNull()) for c in cols})
             for t, cols in NOT_NULL.items() if cols]
    return _union(parts).orderBy("table_name", "column_name")


def check_unique_keys(tables: Tables) -> DataFrame:
    """Key values held by two or more rows; NULL keys are not listed."""
    parts = [tables.get(t).where(F.col(c).isNotNull())
             .groupBy(F.col(c).cast("string").alias("key_value"))
             .agg(F.count(F.lit(1)).alias("row_count"))
             .where(F.col("row_count") > 1)
             .select(F.lit(t).alias("table_name"), F.lit(c).alias("key_column"),
                     "key_value", "row_count")
             for t, c in UNIQUE_KEYS]
    return _union(parts).orderBy("table_name", "key_column", "key_value")


def rows_without_parent(rows: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """(column, rows): the key values that `parents` lacks, NULL included, with their number of rows.

    Rows are counted per key before the join, so a key that very many rows
    hold reaches it as one row.
    """
    return (rows.groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
            .join(parents.select(column), column, "left_anti"))


def foreign_key_violations(tables: Tables, child: str, column: str, parent: str) -> DataFrame:
    """Child rows (repeats counted) whose non-NULL reference has no parent row."""
    return (rows_without_parent(tables.get(child).where(F.col(column).isNotNull()), column, tables.get(parent))
            .agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("violations")))


def check_foreign_keys(tables: Tables) -> DataFrame:
    parts = [foreign_key_violations(tables, child, col, parent)
             .select(F.lit(f"{child}.{col}->{parent}").alias("constraint_name"), "violations")
             for child, col, parent in FOREIGN_KEYS]
    return _union(parts)


def check_string_lengths(tables: Tables) -> DataFrame:
    """Values longer than their declared limit, in characters; NULL is not counted."""
    parts = []
    for t, limits in MAX_LENGTHS.items():
        counts = {c: F.count_if(F.length(c) > n) for c, n in limits.items()}
        stacked = _stack(tables.get(t), t, "column_name", counts)
        lim = F.create_map(*[x for c, n in limits.items() for x in (F.lit(c), F.lit(n))])
        parts.append(stacked.select("table_name", "column_name",
                                    lim[F.col("column_name")].cast("int").alias("max_length"),
                                    "violations"))
    return _union(parts).orderBy("table_name", "column_name")


def column_checks(tables: Tables) -> DataFrame:
    """NOT NULL and length violations of every table, from one aggregation per table."""
    parts = []
    for t in NOT_NULL:
        counts = {("not_null", c): F.count_if(F.col(c).isNull()) for c in NOT_NULL[t]}
        counts.update({("max_length", c): F.count_if(F.length(c) > n)
                       for c, n in MAX_LENGTHS.get(t, {}).items()})
        if not counts:
            continue
        agg = tables.get(t).agg(*[e.alias(f"_{i}") for i, e in enumerate(counts.values())])
        rows = [F.struct(F.lit(check).alias("check"), F.lit(col).alias("subject"),
                         F.col(f"_{i}").cast("bigint").alias("violations"))
                for i, (check, col) in enumerate(counts)]
        parts.append(agg.select(F.explode(F.array(*rows)).alias("_r"))
                     .select(F.lit(t).alias("table_name"), "_r.check", "_r.subject", "_r.violations"))
    return _union(parts)


def validation_report(tables: Tables) -> DataFrame:
    """One row per declared constraint: (table_name, check, subject, violations).

    NOT NULL and length checks share one scan per table; unique counts
    distinct values seen more than once; foreign_key counts orphan child rows
    and names its subject child.column.
    """
    unique = _union([
        tables.get(t).where(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.count_if(F.col("_n") > 1).alias("violations"))
        .select(F.lit(t).alias("table_name"), F.lit("unique").alias("check"),
                F.lit(c).alias("subject"), "violations")
        for t, c in UNIQUE_KEYS])
    foreign = _union([
        foreign_key_violations(tables, child, col, parent)
        .select(F.lit(child).alias("table_name"), F.lit("foreign_key").alias("check"),
                F.lit(f"{child}.{col}").alias("subject"), "violations")
        for child, col, parent in FOREIGN_KEYS])
    return (_union([column_checks(tables), unique, foreign])
            .withColumn("violations", F.col("violations").cast("bigint"))
            .orderBy("table_name", "check", "subject"))


def flag_feed_rows(raw: DataFrame, slots: DataFrame, patients: DataFrame) -> DataFrame:
    """The raw feed with `reasons`, the array of rules each row breaks (empty if none).

    Missing keys are found first and checkpointed. The feed is joined with
    these few only, in a join whose large partitions Spark can split.
    """
    shared_folder(raw.sparkSession)
    no_slot = rows_without_parent(raw, "slot_id", slots).select("slot_id", F.lit(True).alias("_no_slot")).checkpoint()
    no_patient = (rows_without_parent(raw, "patient_id", patients)
                  .select("patient_id", F.lit(True).alias("_no_patient")).checkpoint())
    limits = MAX_LENGTHS["appointments_raw"]
    joined = raw.join(no_slot, "slot_id", "left").join(no_patient, "patient_id", "left")
    rules = [F.when(F.col(c).isNull(), F.lit(f"null:{c}")) for c in FEED_REQUIRED]
    rules.append(F.when(F.col("_no_slot"), F.lit("orphan:slot_id")))
    rules.append(F.when(F.col("_no_patient"), F.lit("orphan:patient_id")))
    rules += [F.when(F.length(c) > n, F.lit(f"too_long:{c}")) for c, n in limits.items()]
    reasons = F.filter(F.array(*rules), lambda r: r.isNotNull())
    return joined.withColumn("reasons", reasons).select(*raw.columns, "reasons")


def accepted_rows(flagged: DataFrame) -> DataFrame:
    return flagged.where(F.size("reasons") == 0).drop("reasons")


def quarantined_rows(flagged: DataFrame) -> DataFrame:
    """One row per raw row occurrence and broken rule."""
    return (flagged.where(F.size("reasons") > 0)
            .select(*[c for c in flagged.columns if c != "reasons"],
                    F.explode("reasons").alias("reason")))
