"""Language identification with error-correcting output codes.

Each language has a codeword of bits. For every bit, a binary classifier tells
from letter trigrams whether a text belongs to the languages whose bit is 1. A
text gets the language whose codeword loses least against all answers, each
weighted by how well its classifier does; a few wrong answers do no harm. Where
the second-best codeword is almost as close, the text is marked as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
SAMPLE_PARTS = 64
PREDICTED = ("lang_pred", "score", "ambiguous")
BUCKETS = 1 << 16
SAMPLE_PER_LANGUAGE = 2_000
AMBIGUOUS_MARGIN = 0.02
LETTERS_AT_ONCE = 1 << 20


@cache
def folded_letters() -> np.ndarray:
    """For every code point its lower-case letter, or 0 if it is no letter."""
    return np.fromiter((ord(c.lower()[0]) if c.isalpha() else 0 for c in map(chr, range(0x110000))), np.uint32)


def trigrams(text: str) -> Iterator[np.ndarray]:
    """Hashed trigrams centred on each letter, a stretch of the text at a time; all else counts as a gap."""
    for start in range(0, len(text), LETTERS_AT_ONCE):
        # One character more on either side, so that stretches meet without a seam.
        piece = text[max(0, start - 1):start + LETTERS_AT_ONCE + 1]
        codes = folded_letters()[np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), np.uint32)]
        codes = np.concatenate([[0] * (start == 0), codes, [0] * (start + LETTERS_AT_ONCE >= len(text))]).astype(np.uint32)
        a, b, c = codes[:-2], codes[1:-1], codes[2:]
        mixed = (a * np.uint32(0x9E3779B1) ^ b * np.uint32(0x85EBCA6B)) * np.uint32(0xC2B2AE35) + c * np.uint32(0x27D4EB2F)
        yield (mixed ^ mixed >> np.uint32(15))[b != 0] % np.uint32(BUCKETS)


def codewords(languages: int, seed: int = 7) -> np.ndarray:
    """A row of +1 and -1 per language; any two rows differ in many places.

    Up to five languages get every possible split into two groups. More get
    random splits, the best of some draws by their smallest distance.
    """
    if not languages:
        return np.zeros((0, 0), np.int8)
    if languages <= 5:
        splits = [[1 if s >> k & 1 else -1 for k in range(languages)] for s in range(1, 1 << (languages - 1))]
        return np.array(splits, np.int8).reshape(-1, languages).T
    bits = int(np.ceil(10 * np.log2(languages)))
    draws = np.random.default_rng(seed)

    def closest(code: np.ndarray) -> int:
        return int(((bits - code.astype(int) @ code.T) // 2 + bits * np.eye(languages, dtype=int)).min())

    return max((draws.choice(np.array([-1, 1], np.int8), (languages, bits)) for _ in range(50)), key=closest)


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray
    """A codeword per language."""
    weights: np.ndarray
    """For each trigram bucket and bit, the log odds that the bit is 1."""
    trust: np.ndarray
    """For each bit, how far its classifier beats guessing."""

    def answers(self, text: str) -> tuple[np.ndarray, int]:
        """Each classifier's mean log odds over the text, and the number of letters."""
        total, letters = np.zeros(self.code.shape[1]), 0
        for found in trigrams(text):
            total += self.weights[found].sum(axis=0, dtype=float)
            letters += len(found)
        return total / max(letters, 1), letters

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """(language, score from 0 to 1, whether another language is almost as close)"""
        odds, letters = self.answers(text or "")
        if not letters or not self.languages:
            return UNKNOWN, 0.0, False
        agreement = self.code * odds * 4 * np.log1p(letters)
        loss = (self.trust * np.logaddexp(0, -agreement)).sum(axis=1)
        likely = np.exp(loss.min() - loss)
        likely /= likely.sum()
        second, best = np.argsort(likely, kind="stable")[-2:] if len(likely) > 1 else (None, 0)
        close = second is not None and likely[best] - likely[second] < AMBIGUOUS_MARGIN
        return self.languages[best], float(likely[best]), bool(close)


def fit_language_model(labelled: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learns from the text and lang of up to `sample_per_language` whole documents of each language.

    The sample is the documents with the lowest hashes of their text, so reruns
    choose the same ones. Rows without text or lang are left out. The driver
    gets the trigram counts of each language and the classifiers' answers for
    the sample, both bounded by the sample and the number of languages.
    """
    usable = labelled.where("text is not null and lang is not null")
    mark = F.xxhash64("text")
    chosen = usable.select("lang", mark.alias("mark")).distinct()
    # The lowest of each part of a language first, so that no task gets a whole language.
    for group in (Window.partitionBy("lang", F.pmod("mark", F.lit(SAMPLE_PARTS))), Window.partitionBy("lang")):
        chosen = (chosen.withColumn("rank", F.row_number().over(group.orderBy("mark")))
                  .where(F.col("rank") <= sample_per_language).select("lang", "mark"))
    sample = (usable.select("lang", "text", mark.alias("mark")).join(F.broadcast(chosen), ["lang", "mark"])
              .dropDuplicates(["lang", "mark"]).select("lang", "text"))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                own = counts.setdefault(lang, np.zeros(BUCKETS, np.int64))
                for found in trigrams(text):
                    own += np.bincount(found, minlength=BUCKETS)
        for lang, own in counts.items():
            bucket = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(bucket), pa.string()), pa.array(bucket, pa.int32()), pa.array(own[bucket])],
                ["lang", "bucket", "n"])

    counted = (sample.mapInArrow(count, "lang string, bucket int, n long")
               .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counted["lang"].unique())
    table = np.full((len(languages), BUCKETS), 0.5)
    table[[languages.index(x) for x in counted["lang"]], counted["bucket"]] += counted["n"]
    table /= table.sum(axis=1, keepdims=True)
    code = codewords(len(languages))
    weights = np.zeros((BUCKETS, code.shape[1]), np.float32)
    for bit in range(code.shape[1]):
        one = code[:, bit] > 0
        weights[:, bit] = np.log(table[one].mean(axis=0)) - np.log(table[~one].mean(axis=0))
    model = LanguageModel(languages, code, weights, np.ones(code.shape[1]))
    if len(languages) > 1:
        model.trust = trust_in_answers(sample, model)
    return model


def trust_in_answers(sample: DataFrame, model: LanguageModel) -> np.ndarray:
    """For each classifier, twice its share of right answers less one, and at least 0.01."""
    shared = sample.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        right, texts = np.zeros(model.code.shape[1], np.int64), 0
        for batch in batches:
            for lang, text in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                odds, letters = model.answers(text)
                if letters:
                    right += odds * model.code[model.languages.index(lang)] > 0
                    texts += 1
        yield pa.RecordBatch.from_arrays([pa.array(range(len(right)), pa.int32()), pa.array(right),
                                          pa.array([texts] * len(right), pa.int64())], ["bit", "right", "texts"])

    rows = (sample.mapInArrow(judge, "bit int, right long, texts long").groupBy("bit")
            .agg((F.sum("right") / F.sum("texts")).alias("share")).orderBy("bit").collect())
    return np.maximum([2 * r.share - 1 for r in rows], 0.01)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """`documents` with lang_pred (string), score (double, 0 to 1) and ambiguous (boolean).

    Whole texts are read. A null text, or one without letters, gets `und` and
    score 0. Existing columns with these names are replaced; all others pass
    through and play no part.
    """
    columns = [c for c in documents.columns if c.lower() not in PREDICTED]
    return predicted_rows(documents, columns, model).select("row.*", *PREDICTED)


def predicted_rows(documents: DataFrame, columns: list[str], model: LanguageModel) -> DataFrame:
    """(row, lang_pred, score, ambiguous), where row holds `columns` of each document."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), "text")

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(text.as_py()) for text in batch.column("text")]
            best, score, close = zip(*found, strict=True) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(best, pa.string()), pa.array(score, pa.float64()),
                 pa.array(close, pa.bool_())], ["row", *PREDICTED])

    schema = rows.drop("text").schema
    for name, kind in zip(PREDICTED, ("string", "double", "boolean"), strict=True):
        schema = schema.add(name, kind)
    return rows.mapInArrow(predict, schema)


def held_out() -> Column:
    """True for the fifth of the documents, by a checksum of their id, that is never learnt from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(documents: DataFrame) -> DataFrame:
    """One row per document: whether it was held out, its predicted language, the score, the ambiguity mark."""
    rows = documents.select("doc_id", "text", "lang", held_out().alias("held_out"))
    model = fit_language_model(rows.where("not held_out"))
    return identify_languages(rows.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score", "ambiguous")


def keep_identified(documents: DataFrame) -> DataFrame:
    """The documents whose language is clear. Texts without letters and ambiguous ones go."""
    model = fit_language_model(documents.where(~held_out()))
    return (predicted_rows(documents, documents.columns, model)
            .where((F.col("lang_pred") != UNKNOWN) & ~F.col("ambiguous")).select("row.*"))
