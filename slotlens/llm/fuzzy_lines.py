"""Removing lines that repeat, exactly or nearly, across all documents.

Lines are compared in lower case and without punctuation. Each is the set of
its pairs of adjacent words. Of this set, several hash functions each pick the
lowest value: two lines agree in such a value as often as their sets overlap.
Lines that agree in all values of a key are candidates. Keys of three values
keep apart long lines that only share common phrases; short lines, where one
changed word changes much of the set, have keys of two values as well.
Candidates are verified by edit similarity. Connected lines form a group, of
which the first occurrence stays.

First each line is compared with one other line only, which gathers the variants
of a common line into groups. After that, only keys that still hold several
groups are looked at, and only lines of different groups are compared, so a common
line never costs all pairs of its variants.

Edits are counted in letters, and in words where a line has more than LONG_WORDS.

All steps are Spark expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotlens.llm.components import connected_components
from slotlens.llm.storage import Store, step_tables, stored, stored_for

LEAST_SIMILARITY = 0.8
HASHES = 18
# The hash functions of each key. Every function serves two keys, and no two keys have more than one in common.
KEY_HASHES = [range(n, n + 3) for n in range(0, HASHES, 3)] + [range(n, HASHES, HASHES // 3) for n in range(HASHES // 3)]
SHORT_WORDS = 12
LONG_WORDS = 60

# Everything between words except single spaces, which already are as they should be.
BETWEEN_WORDS = r"[^a-z0-9 \p{L}\p{N}][^a-z0-9\p{L}\p{N}]*| [^a-z0-9\p{L}\p{N}]+"


def document_lines(documents: DataFrame) -> DataFrame:
    """(doc_id, line_no, line, id): every line with a word, normalised; id is a 128-bit hash of the line."""
    lines = documents.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "raw"))
    plain = F.trim(F.regexp_replace(F.lower("raw"), BETWEEN_WORDS, " "))
    return (lines.select("doc_id", F.col("line_no").cast("long"), plain.alias("line")).where("line <> ''")
            .withColumn("id", F.unhex(F.md5("line"))))


def with_keys(lines: DataFrame) -> DataFrame:
    """(print, keys) of each distinct line: a 64-bit hash of its id, and the keys that near copies are likely to share.

    A line's copies have the same lowest values, so they need no removal before.
    """
    # Zipped word pairs are hashed within generated code, which a lambda over the array is not.
    edge, words = F.array(F.lit("")), F.split("line", " ")
    split = lines.select("id", (F.size(words) <= SHORT_WORDS).alias("short"), words.alias("words"))
    pairs = F.arrays_zip(F.concat(edge, "words").alias("left"), F.concat("words", edge).alias("right"))
    hashed = (split.select("id", "short", F.explode(pairs).alias("pair"))
              .select("id", "short", F.xxhash64("pair.left", "pair.right").alias("pair")))
    picked = hashed.groupBy("id", "short").agg(*[F.min(F.xxhash64("pair", F.lit(n))).alias(f"low_{n}") for n in range(HASHES)])

    def keys_of(size: int, first: int) -> list[Column]:
        return [F.xxhash64(F.lit(first + n), *[f"low_{i}" for i in low[:size]]) for n, low in enumerate(KEY_HASHES)]

    threes, twos = keys_of(3, 0), keys_of(2, len(KEY_HASHES))
    return picked.select(F.xxhash64("id").alias("print"),
                         F.when(F.col("short"), F.array(*threes, *twos)).otherwise(F.array(*threes)).alias("keys"))


def shared_keys(keys: DataFrame) -> DataFrame:
    """(key, print, lead): each line's keys that another line has as well, with the lowest such line."""
    keyed = keys.select("print", F.explode("keys").alias("key"))
    crowded = keyed.groupBy("key").agg(F.min("print").alias("lead"), F.max("print").alias("last")).where("lead < last")
    return keyed.join(stored(crowded.drop("last"), "shared-keys"), "key")


def as_letters(words: Column) -> Column:
    """The words as a string with one character for each, by which edits in words can be counted."""
    codes = F.transform(words, lambda w: F.lpad(F.hex(F.pmod(F.xxhash64(w), F.lit(1 << 19)) + (1 << 16)), 8, "0"))
    return F.decode(F.unhex(F.array_join(codes, "")), "UTF-32")


def within_edits(a: Column, b: Column) -> Column:
    """Whether the edit similarity of two strings is high enough."""
    allowed = F.floor(F.greatest(F.length(a), F.length(b)) * (1 - LEAST_SIMILARITY) + 1e-9).cast("int")
    # Beyond the allowed distance, levenshtein gives up and returns -1.
    return F.call_function("levenshtein", a, b, allowed) >= 0


def similar(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """Those of the stored pairs (a, b) of line ids whose edit similarity is high enough."""
    needed = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    words = F.split("line", " ")
    # A line similar to a long one has words enough for `coded` as well.
    coded = F.when(F.size(words) >= LEAST_SIMILARITY * LONG_WORDS, as_letters(words))
    texts = (lines.select("id", "line").join(stored(needed, "paired-lines"), "id", "left_semi")
             .dropDuplicates(["id"])
             .select("id", F.when(F.size(words) <= LONG_WORDS, F.col("line")).alias("line"), coded.alias("coded")))

    def compared(texts: DataFrame) -> DataFrame:
        both = (pairs.join(texts.select(F.col("id").alias("a"), F.col("line").alias("line_a"), F.col("coded").alias("coded_a")), "a")
                .join(texts.select(F.col("id").alias("b"), F.col("line").alias("line_b"), F.col("coded").alias("coded_b")), "b"))
        by_letter = F.col("line_a").isNotNull() & F.col("line_b").isNotNull()
        return both.where(F.when(by_letter, within_edits(F.col("line_a"), F.col("line_b")))
                          .otherwise(within_edits(F.col("coded_a"), F.col("coded_b")))).select("a", "b")

    return stored_for(texts, "line-texts", compared)


def first_pairs(shared: DataFrame, firsts: DataFrame, stored: Store) -> DataFrame:
    """Candidates (a, b) that tie each line to the first of its hash, and each hash to the lowest lead of its keys."""
    heads = stored(firsts.groupBy("print").agg(F.min("id").alias("head")), "first-lines")
    own = firsts.join(heads, "print").where("id <> head").select(F.col("head").alias("a"), F.col("id").alias("b"))
    near = stored(shared.where("print <> lead").groupBy("print").agg(F.min("lead").alias("lead")), "near-hashes")
    return own.unionByName(near.join(heads.select(F.col("print").alias("lead"), F.col("head").alias("a")), "lead")
                           .join(heads.select("print", F.col("head").alias("b")), "print").select("a", "b"))


def remaining_links(shared: DataFrame, grouped: DataFrame, stored: Store) -> DataFrame:
    """Candidates (a, b) between lines (id, print, root) that still lie in different groups."""
    spans = stored(grouped.groupBy("print").agg(F.min("root").alias("low"), F.max("root").alias("high")), "hash-groups")
    rooted = stored(shared.select("key", "print").join(spans, "print"), "grouped-keys")
    mixed = stored(rooted.groupBy("key").agg(F.min("low").alias("least"), F.max("high").alias("most"))
                   .where("least < most").select("key"), "mixed-keys")
    open_keys = stored(rooted.join(mixed, "key", "left_semi"), "open-keys")
    other = open_keys.select("key", *[F.col(c).alias(f"{c}_b") for c in ("print", "low", "high")])
    apart = (F.col("low") != F.col("high")) | (F.col("low") != F.col("low_b")) | (F.col("high") != F.col("high_b"))
    near = open_keys.join(other, "key").where((F.col("print") < F.col("print_b")) & apart)
    hashes = stored(near.select("print", "print_b").distinct()
                    .unionByName(spans.where("low < high").select("print", F.col("print").alias("print_b"))), "near-hashes")
    others = grouped.select(*[F.col(c).alias(f"{c}_b") for c in ("id", "print", "root")])
    return (hashes.join(grouped, "print").join(others, "print_b").where("root <> root_b")
            .select(F.least("id", "id_b").alias("a"), F.greatest("id", "id_b").alias("b")).distinct())


def line_groups(documents: DataFrame) -> DataFrame:
    """One row per line with a word: doc_id, line_no, group_doc, group_line and kept.

    group_doc and group_line name the first line of its group, by doc_id and
    line number; kept is true for that line alone. Lines without words are
    left out; a null or empty text has none. Of repeated rows with one doc_id,
    each keeps the same lines.
    """
    texts = stored(document_lines(documents), "lines")
    firsts = stored(texts.groupBy("id").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "line_no")).alias("first"))
        .withColumn("print", F.xxhash64("id")), "distinct-lines")
    shared = stored_for(with_keys(texts), "line-keys", shared_keys)

    def grouped(links: DataFrame, stored: Store = stored) -> DataFrame:
        groups = stored(connected_components(links), "line-groups")
        return stored(firsts.join(groups, firsts["id"] == groups["node"], "left").select(
            "id", "print", "first", F.coalesce("root", "id").alias("root")), "grouped-lines")

    # Comparing texts takes the most disk, so what led to the candidates is deleted before.
    spark = documents.sparkSession
    with step_tables(spark) as candidates:
        with step_tables(spark) as step:
            pairs = candidates(first_pairs(shared, firsts, step), "line-pairs")
        links = similar(pairs, texts)
    with step_tables(spark) as candidates:
        with step_tables(spark) as step:
            groups = grouped(links, step).select("id", "print", "root")
            pairs = candidates(remaining_links(shared, groups, step), "line-pairs")
        more = similar(pairs, texts)
    rooted = grouped(stored(links.unionByName(more), "line-links"))
    first_of = rooted.groupBy("root").agg(F.min("first").alias("group"))
    placed = stored(rooted.join(first_of, "root").select("id", "group"), "line-places")
    return texts.join(placed, "id").select(
        "doc_id", "line_no", F.col("group.doc_id").alias("group_doc"), F.col("group.line_no").alias("group_line"),
        (F.col("doc_id").eqNullSafe(F.col("group.doc_id")) & (F.col("line_no") == F.col("group.line_no"))).alias("kept"))
