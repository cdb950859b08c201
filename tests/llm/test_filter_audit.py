"""The audit's counts against running the five filters one after another in every order."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

import pytest

from slotlens.llm import filter_audit

LONG = " ".join(f"w{i}" for i in range(250))
# Made-up texts that fail different filters.
TEXTS = [None, "", LONG, LONG, LONG + " #", "short one", "short one", "AB " * 300, LONG.upper(), "é " * 10 + "A", LONG + "\x1c%", LONG + "é",
         "a a a", "a b a b", "x y " * 210, LONG + " |", LONG]


@pytest.fixture(scope="module")
def tables(spark):
    rows = [(i, text, ["web", "books", None, ""][i % 4], 5) for i, text in enumerate(TEXTS)]
    labels = [(i, int(i % 3 == 0), int(i % 5 == 0)) for i in range(0, len(TEXTS), 2)] + [(2, None, None), (900, 1, 1)]
    return (spark.createDataFrame(rows, "doc_id long, text string, source string, failed int"),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


def fails(doc_id: int, text: str, rows) -> str:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    found = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
             "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
             "E": any((other.text or "") == text and other.doc_id < doc_id for other in rows)}
    return "".join(name for name, failed in found.items() if failed)


def by_hand(documents, labels) -> dict[tuple, tuple]:
    rows = documents.collect()
    good = {r.doc_id for r in labels.collect() if r.quality == 1}
    toxic = {r.doc_id for r in labels.collect() if r.toxic == 1}
    failed = {r.doc_id: fails(r.doc_id, r.text or "", rows) for r in rows}
    result = {}
    for part in {r.source or "" for r in rows}:
        own = [r.doc_id for r in rows if (r.source or "") == part]
        shares = Counter()
        for order in permutations("ABCDE"):
            left = set(own)
            for step, name in enumerate(order, 1):
                removed = {d for d in left if name in failed[d]}
                left -= removed
                shares[name] += len(removed)
                result[part, "".join(order), step] = (
                    len(left), len(removed), sum(name in failed[d] for d in own) - len(removed),
                    sum(failed[d] == name for d in own), len(removed & good), len(removed & toxic))
        for (p, order, step), row in result.items():
            if p == part:
                result[p, order, step] = (*row, shares[order[step - 1]])
    return result


def test_counts_equal_those_of_filters_run_in_every_order(tables):
    expected = by_hand(*tables)
    rows = filter_audit.document_filter_audit(*tables).collect()
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in rows} == expected and len(rows) == len(expected) == 3 * 600
    assert any(v[3] for v in expected.values())


def test_documents_without_id_and_repeated_rows(spark):
    rows = [(None, "same", "a"), (None, "same", "a"), (4, "same", "a"), (4, "same", "a"), (5, "same", "a"), (None, "other", "a")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    failures = filter_audit.document_failures(documents, labels)
    assert sorted(r.failed >> 4 for r in failures.collect()) == [0, 0, 0, 1, 1, 1]


def test_an_empty_table_has_no_parts(tables):
    documents, labels = tables
    assert filter_audit.document_filter_audit(documents.limit(0), labels).count() == 0
    assert filter_audit.document_filter_audit(documents, labels.limit(0)).where("good_lost + toxic_lost > 0").count() == 0
