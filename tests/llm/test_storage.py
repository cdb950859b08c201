"""Intermediate tables take disk only while they are needed."""

from __future__ import annotations

import os
from urllib.parse import urlparse

from pyspark.sql import functions as F

from slotlens.llm.fuzzy_lines import line_groups
from slotlens.llm.storage import DELETE_SHUFFLES, stored, stored_for
from slotlens.sources.workspace import output_folder


def shuffle_files(spark) -> int:
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return sum(files.apply(i).getName().startswith("shuffle_") for i in range(files.size()))


def test_a_stored_table_leaves_no_shuffle_files(spark):
    before, setting = shuffle_files(spark), spark.conf.get(DELETE_SHUFFLES)
    counts = stored(spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count(), "counts")
    assert shuffle_files(spark) <= before
    assert spark.conf.get(DELETE_SHUFFLES) == setting
    assert counts.where("count = 100").count() == 10


def test_a_table_stored_for_one_step_is_deleted_after_it(spark):
    seen = []

    def doubled(table):
        seen.extend(path.removeprefix("file:").replace("//", "/") for path in table.inputFiles())
        assert all(os.path.exists(path) for path in seen)
        return table.select((F.col("id") * 2).alias("id"))

    assert sorted(r.id for r in stored_for(spark.range(3), "numbers", doubled).collect()) == [0, 2, 4]
    assert seen and not any(os.path.exists(path) for path in seen)


def test_candidates_for_near_copies_are_deleted_once_compared(spark):
    # Made-up lines, two of them near copies.
    texts = ["one two three four five six seven eight nine ten", "one two three four five six seven eight nine tan", "something else"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    folders = [urlparse(output_folder(spark, f"llm/{name}")).path for name in ("line-pairs", "hash-groups", "first-lines")]

    def runs() -> list[str]:
        return [run for folder in folders if os.path.isdir(folder) for run in os.listdir(folder)]

    before = runs()
    assert [r.kept for r in line_groups(documents).orderBy("doc_id").collect()] == [True, False, True]
    assert sorted(runs()) == sorted(before)
    assert all(os.path.isdir(folder) for folder in folders)
