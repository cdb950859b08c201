"""Rearranged texts against a plain loop over characters, and back again."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from slotlens.llm import fill_middle

# Made-up texts: empty, only line feeds, markers of our own, many lines, characters of several bytes.
TEXTS = [None, "", "\n", "\n\n\n", "one line", "a\nb", "a\nb\n", "é\r\n🙂\nß", "has <P> in it\nx", "<S>", "x" * 50_000 + "\ny", "a <M\n> b",
         *["\n".join(f"line {i} of {n}" for i in range(n)) for n in range(2, 40)]]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, "clash") for i, text in enumerate(TEXTS)] + [(None, "a\nb\nc", None), (3, TEXTS[3], "clash"), (-5, "a\nb", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, form string")


def by_hand(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    low, high = sorted(x % (len(units) + 1) for x in h[:2])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return doc_id, len(units), "plain", None, None, text
    p, m, s = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if h[3] % 100 < 50:
        return doc_id, len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return doc_id, len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_texts_are_cut_and_joined_as_by_hand(documents):
    expected = sorted((by_hand(r.doc_id, r.text) for r in documents.collect()), key=str)
    assert sorted((tuple(r) for r in fill_middle.fill_in_middle(documents).collect()), key=str) == expected
    assert {r[2] for r in expected} == {"plain", "psm", "spm"}


def test_small_runs_of_rows_give_the_same_result(documents, monkeypatch):
    whole = sorted(fill_middle.fill_in_middle(documents).collect(), key=str)
    monkeypatch.setattr(fill_middle.pieces_of, "__defaults__", (10,))
    assert sorted(fill_middle.fill_in_middle(documents.coalesce(1)).collect(), key=str) == whole


def test_every_text_can_be_rebuilt(documents):
    made = fill_middle.fill_in_middle(documents).select("doc_id", fill_middle.restored(F.col("output"), F.col("form")).alias("text"))
    assert sorted(made.collect(), key=str) == sorted(documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).collect(), key=str)


def test_digests_and_an_empty_table(documents):
    for r in fill_middle.rearranged_documents(documents).collect():
        if r.form == "plain":
            assert r.output_sha256 == r.restored_sha256
    assert fill_middle.rearranged_documents(documents.limit(0)).count() == 0


def test_the_share_of_plain_texts_is_a_parameter(spark):
    rows = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("a\nb\nc").alias("text"))
    assert 800 < fill_middle.fill_in_middle(rows, percent=50).where("form = 'plain'").count() < 1200
