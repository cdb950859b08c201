"""Physical plans: JVM-side, few shuffles, and safe against hot keys and large copy groups."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from slotlens.operators import cleaning, joins
from slotlens.operators import opportunities as O
from slotlens.operators.cleaning import appointments_clean, dedupe_bookings, slot_dimension
from slotlens.operators.facts import slot_fact
from slotlens.operators.joins import lookup_join
from slotlens.tables import load_tables
from tests.conftest import scale_dir


def plan_text(df) -> str:
    """The physical plan; for an executed adaptive plan, only its final form."""
    text = df._jdf.queryExecution().executedPlan().toString()
    return re.sub(r"#\d+L?", "", text.split("== Initial Plan ==")[0])


@pytest.fixture(scope="module")
def tables(spark):
    return load_tables(spark, scale_dir("sf0.01"))


@pytest.mark.parametrize("build", [appointments_clean, slot_fact])
def test_no_python_or_cartesian(tables, build):
    text = plan_text(build(tables))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in text


def test_fact_scans_each_base_table_once(tables):
    text = plan_text(slot_fact(tables))
    assert text.count("slots.parquet") == 1
    assert text.count("appointments_raw.parquet") == 1


def test_fact_shuffles(tables):
    """Slots once on slot_id; the feed once on the duplicate key and once on slot_id."""
    text = plan_text(slot_fact(tables))
    assert text.count("hashpartitioning(slot_id") == 2
    assert text.count("hashpartitioning(appointment_id, slot_id, patient_id, booked_at") == 1
    assert "hashpartitioning(patient_id" not in text


def test_copies_are_combined_before_any_shuffle(tables):
    lines = plan_text(slot_fact(tables)).split("\n")
    # A top-1 per duplicate group runs below the feed's shuffle, and the slot copies
    # are pre-aggregated below the slots' shuffle.
    exchange = next(i for i, l in enumerate(lines) if "hashpartitioning(appointment_id" in l)
    assert any("WindowGroupLimit" in l for l in lines[exchange + 1:])
    slot_exchange = next(i for i, l in enumerate(lines)
                         if "hashpartitioning(slot_id" in l and "ENSURE_REQUIREMENTS" in l
                         and "partial_first" in " ".join(lines[i + 1:i + 3]))
    assert slot_exchange


def test_action_list_aggregates_the_fact_once(tables):
    df = O.all_opportunities(slot_fact(tables))
    df.collect()
    text = plan_text(df)
    assert text.count("slots.parquet") == 1
    assert text.count("appointments_raw.parquet") == 1


def test_a_group_of_copies_holding_a_third_of_the_feed(spark, tables):
    raw = tables.appointments_raw
    hot = raw.limit(1).crossJoin(spark.range(raw.count() // 2).select()).select(*raw.columns)
    skewed = raw.unionByName(hot)
    kept = dedupe_bookings(skewed)
    assert kept.count() == dedupe_bookings(raw).count()


def test_hot_keys_take_the_broadcast_branch(spark):
    # Made-up facts: key 7 holds a third of the rows; the dimension is unique on k.
    facts = spark.range(3000).select((F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id"))).alias("k"),
                                     F.col("id").alias("v"))
    dim = spark.range(3000).select(F.col("id").alias("k"), (F.col("id") * 10).alias("w"))
    split = lookup_join(facts, dim, "k", small=False, hot_rows=100)
    plain = facts.join(dim, "k")
    assert Counter(tuple(r) for r in split.select("k", "v", "w").collect()) == \
        Counter(tuple(r) for r in plain.select("k", "v", "w").collect())
    left = lookup_join(facts, dim.where("k <> 5"), "k", how="left", small=False, hot_rows=100)
    assert left.count() == facts.count()
    text = plan_text(split)
    assert "BroadcastHashJoin" in text and "LeftAnti" in text and "LeftSemi" in text


def test_facts_with_hot_keys_are_computed_once(spark):
    facts = spark.range(3001).select((F.col("id") % 3).alias("k"), F.col("id").alias("v"))
    dim = spark.range(3).select(F.col("id").alias("k"), (F.col("id") * 10).alias("w"))
    joined = lookup_join(facts, dim, "k", small=False, hot_rows=100, key_source=spark.range(3000).select((F.col("id") % 3).alias("k")))
    assert plan_text(joined).count("Range (0, 3001,") == 1
    assert joined.where("w = 10 * k").count() == 3001


def test_slots_are_shuffled_without_names(tables):
    lines = plan_text(slot_dimension(tables)).split("\n")
    shuffle = next(i for i, line in enumerate(lines) if "hashpartitioning(slot_id" in line)
    assert not any("BroadcastHashJoin" in line for line in lines[shuffle:])


def test_large_tables_are_dealt_by_their_number_of_rows(tables, monkeypatch):
    """A task's share of the slots must not grow with the table."""
    monkeypatch.setattr(cleaning, "FEW_SLOTS", 0)
    monkeypatch.setattr(joins, "TASK_ROWS", 1000)
    tasks = -(-tables.slots.count() // 1000)
    assert tasks > 8
    assert f"hashpartitioning(slot_id, {tasks})" in plan_text(slot_dimension(tables))


def test_large_tables_give_the_same_bookings_and_slots(tables, monkeypatch):
    expected = [Counter(tuple(r) for r in build(tables).collect()) for build in (appointments_clean, slot_fact)]
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(cleaning, "FEW_SLOTS", 0)
    assert cleaning.small_dimensions(tables) == set()
    assert [Counter(tuple(r) for r in build(tables).collect()) for build in (appointments_clean, slot_fact)] == expected
