"""Licence notices and licence names in documents, by a positional index of rare words.

Each template, a licence's name or a sentence of its notice, is indexed under
its rarest words, judged by how many documents of the corpus hold each word.
The index keeps the place of each word in its template. A document's places of
an indexed word, less the word's place in the template, say where the template
would begin; where the rare words agree on a beginning, the template's key
phrases are verified there. Most documents hold no indexed word and are passed
over at once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotlens.llm.words import plain_word_spans, plain_words

RARE_WORDS = 6
LEAST_AGREEMENT = 0.5
SHIFT = 3

# Licence names whose every place counts, and the label each gives.
NAMES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# (label, a sentence of the notice, phrases that must be there), in the licences' own words.
NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
     "associated documentation files (the \"Software\"), to deal in the Software without restriction",
     ["to deal in the software without restriction"]),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
     ["except in compliance with the license"]),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
     "Public License as published by the Free Software Foundation", ["published by the free software foundation"]),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
     "that the following conditions are met", ["redistribution and use in source and binary forms"]),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
     "hereby granted", ["distribute this software for any purpose with or without fee"]),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License", ["mozilla public license"]),
    ("unlicense", "This is free and unencumbered software released into the public domain",
     ["unencumbered software released into the public domain"]),
    ("cc-by-nc", "Licensed under CC BY-NC", ["cc by nc"]),
    ("cc-by-sa", "Licensed under CC BY-SA", ["cc by sa"]),
]

HITS = "array<struct<label:string,is_name:boolean,first_word:long,end_word:long,start_byte:long,end_byte:long,score:double>>"


@dataclass(frozen=True)
class Template:
    label: str
    is_name: bool
    words: list[bytes]
    phrases: list[tuple[int, list[bytes]]]
    """Key phrases, each with its place in the template."""


def templates() -> list[Template]:
    def place(words: list[bytes], phrase: list[bytes]) -> int:
        return next(i for i in range(len(words)) if words[i:i + len(phrase)] == phrase)

    names = [(label, True, name, [name]) for name, label in NAMES.items()]
    notices = [(label, False, text, phrases) for label, text, phrases in NOTICES]
    made = []
    for label, is_name, text, phrases in names + notices:
        words = plain_words(text.encode())
        keys = [plain_words(p.encode()) for p in phrases]
        made.append(Template(label, is_name, words, [(place(words, k), k) for k in keys]))
    return made


def rarity(documents: DataFrame, words: Iterable[bytes]) -> dict[bytes, float]:
    """The inverse document frequency of each of `words` over all documents."""
    wanted = frozenset(words)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total = defaultdict(int), 0
        for batch in batches:
            for text in batch.column(0):
                total += 1
                for word in wanted.intersection(plain_words(text.as_py() or b"")):
                    held[word] += 1
        yield pa.RecordBatch.from_arrays([pa.array([b"", *held], pa.binary()), pa.array([total, *held.values()], pa.int64())],
                                         ["word", "n"])

    rows = (documents.select(F.col("text").cast("binary")).mapInArrow(count, "word binary, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).collect())  # a row per template word at most
    held = {bytes(r.word): r.n for r in rows}
    return {w: log((1 + held.get(b"", 0)) / (1 + held.get(w, 0))) for w in wanted}


class LicenseIndex:
    def __init__(self, made: list[Template], idf: dict[bytes, float], rare_words: int = RARE_WORDS):
        self.templates = made
        self.places: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        self.indexed = []
        for number, template in enumerate(made):
            rarest = sorted({*template.words}, key=lambda w: (-idf[w], w))[:rare_words]
            own = [(w, i) for i, w in enumerate(template.words) if w in rarest]
            for word, place in own:
                self.places[word].append((number, place))
            self.indexed.append(len(own))

    def find(self, words: list[bytes]) -> Iterator[tuple[Template, int, float]]:
        """(template, word at which it begins, share of its indexed words that agree)"""
        if self.places.keys().isdisjoint(words):
            return
        agree: dict[int, dict[int, int]] = defaultdict(lambda: defaultdict(int))
        for i, word in enumerate(words):
            if word in self.places:
                for number, place in self.places[word]:
                    agree[number][i - place] += 1
        for number, begins in agree.items():
            template = self.templates[number]
            # A notice may have gained or lost a few words, a name may not.
            shift = 0 if template.is_name else SHIFT
            done = None
            for begin in sorted(begins):
                if done is not None and begin <= done:
                    continue
                score = min(1.0, sum(begins.get(begin + s, 0) for s in range(shift + 1)) / self.indexed[number])
                if score >= (1 if template.is_name else LEAST_AGREEMENT) and all(
                        any(words[max(0, at):max(0, at) + len(phrase)] == phrase
                            for at in range(begin + place - shift, begin + place + shift + 1))
                        for place, phrase in template.phrases):
                    yield template, max(0, begin), score
                    done = begin + shift


def find_licenses(documents: DataFrame) -> DataFrame:
    """`documents` with the added columns `n_words` (long) and `licenses`, an entry for each place found.

    An entry has the label, whether it is a licence's name or its notice, the
    span of words, the span of bytes in the original text and the score. A null
    text has no words. Columns named like the added ones are replaced.
    """
    columns = [c for c in documents.columns if c.lower() not in ("n_words", "licenses")]
    made = templates()
    index = LicenseIndex(made, rarity(documents, {w for t in made for w in t.words}))
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"),
                            F.col("text").cast("binary").alias("text"))

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("label", pa.string()), ("is_name", pa.bool_()), ("first_word", pa.int64()),
                                   ("end_word", pa.int64()), ("start_byte", pa.int64()), ("end_byte", pa.int64()),
                                   ("score", pa.float64())]))
        for batch in batches:
            n_words, hits = [], []
            for text in batch.column("text"):
                text = text.as_py() or b""
                words = plain_words(text)
                n_words.append(len(words))
                found = list(index.find(words))
                if found:
                    starts, ends = plain_word_spans(text)
                spans = [(t, a, min(a + len(t.words), len(words)), score) for t, a, score in found]
                hits.append([{"label": t.label, "is_name": t.is_name, "first_word": a, "end_word": b,
                              "start_byte": starts[a], "end_byte": ends[b - 1], "score": score} for t, a, b, score in spans])
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(n_words, pa.int64()), pa.array(hits, kind)],
                                             ["row", "n_words", "licenses"])

    schema = rows.select("row", F.lit(0).cast("long").alias("n_words"), F.array().cast(HITS).alias("licenses")).schema
    return rows.mapInArrow(scan, schema).select("row.*", "n_words", "licenses")


def license_labels(documents: DataFrame) -> DataFrame:
    """One row per document: the places of licence names, their labels, and the labels of all that was found."""
    found = find_licenses(documents.select("doc_id", "text"))
    names = F.filter("licenses", lambda x: x.is_name)

    def labels(hits):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(hits, lambda x: x.label))), ",")

    starts = F.transform(names, lambda x: x.first_word)
    return found.select("doc_id", "n_words", F.size(names).cast("long").alias("n_base"),
                        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                        labels(names).alias("base_labels"), labels(F.col("licenses")).alias("labels"),
                        F.coalesce(F.array_max(F.transform("licenses", lambda x: x.score)), F.lit(0.0)).alias("score"))
