"""Document quality from rules that vote, weighed by how accurate they turn out to be.

Each rule calls a text good or bad, or abstains. No labels are needed:
expectation-maximisation finds how common good texts and several kinds of bad
ones are, and how often each rule is right about each, such that the votes seen
are most likely. It learns from rules that agree, so two rules or more notice
each kind. A text's posterior probability of being good then replaces the
usual filter in which every rule must pass.

All steps are Spark expressions. The texts are read once. As the rules see
texts only through their votes, the iterations run on the number of texts for
each combination of votes, of which there are few.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotlens.llm.storage import stored
from slotlens.llm.values import let
from slotlens.llm.words import SPACE_WORD, SPACES

MOST_ROUNDS = 50
SETTLED = 1e-4
LEAST_POSTERIOR = 0.5


def repeated_words(words: Column) -> Column:
    """The number of words in three-word windows that occur twice or more, the first time included.

    Windows are compared by a 64-bit hash. Sorted with their places, equal
    windows become neighbours, which takes no comparison of all pairs.
    """
    hashes = F.transform(F.sequence(F.lit(1), F.size(words) - 2), lambda i: F.xxhash64(
        F.element_at(words, i), F.element_at(words, i + 1), F.element_at(words, i + 2)))

    def places(windows: Column) -> Column:
        def has_twin(window: Column, i: Column) -> Column:
            before, after = F.get(windows, i - 1)["hash"], F.get(windows, i + 1)["hash"]
            return before.eqNullSafe(window["hash"]) | after.eqNullSafe(window["hash"])
        return F.transform(F.filter(windows, has_twin), lambda w: w["place"])

    def covered(found: Column) -> Column:
        return F.size(F.array_distinct(F.flatten(F.transform(found, lambda p: F.array(p, p + 1, p + 2)))))

    def count(all_hashes: Column) -> Column:
        some = F.size(F.array_distinct(all_hashes)) < F.size(all_hashes)
        windows = F.sort_array(F.transform(all_hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))
        return F.when(some, covered(let(windows, places))).otherwise(0)

    return F.when(F.size(words) < 4, 0).otherwise(let(hashes, count))


def text_measures(documents: DataFrame) -> DataFrame:
    """doc_id and the numbers that the rules look at, for whole texts. A null text has no words."""
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.filter(F.split(text, SPACES), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(SPACE_WORD))

    def without(characters: str) -> Column:
        return F.length(text) - F.length(F.regexp_replace(text, characters, ""))

    def of_words(w: Column) -> Column:
        return F.struct(F.size(w).cast("long").alias("n_words"),
                        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
                        F.size(F.array_distinct(w)).cast("long").alias("n_distinct_words"),
                        repeated_words(w).cast("long").alias("n_repeat_words"))

    def of_lines(x: Column) -> Column:
        return F.struct(F.size(x).cast("long").alias("n_lines"),
                        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))

    return documents.select(
        "doc_id", let(words, of_words).alias("words"), let(lines, of_lines).alias("lines"),
        without("[#*$%&|<>]+").cast("long").alias("n_symbols"), without("[A-Z]+").cast("long").alias("n_capitals"),
        without("!+").cast("long").alias("n_shouts"),
        F.regexp_count(text, F.lit(rf"[#*$%&|<>]{SPACES}")).cast("long").alias("n_symbol_ends")).select(
        "doc_id", "words.*", "lines.*", "n_symbols", "n_capitals", "n_shouts", "n_symbol_ends")


# Each rule's signs of a bad and of a good text. It abstains where neither holds.
RULES = {
    "length": ("n_words < 50", "n_words >= 100"),
    "symbols": ("10 * n_symbols > n_words", "100 * n_symbols <= n_words"),
    "symbol_ends": ("20 * n_symbol_ends > n_words", "100 * n_symbol_ends <= n_words"),
    "repetition": ("100 * n_repeat_words > 30 * n_words", "100 * n_repeat_words <= 15 * n_words"),
    "variety": ("n_words >= 50 and 100 * n_distinct_words < 30 * n_words", "100 * n_distinct_words >= 40 * n_words"),
    "lines": ("100 * n_dup_lines > 30 * n_lines", "n_lines > 1 and n_dup_lines = 0"),
    "word_length": ("word_chars < 3 * n_words or word_chars > 10 * n_words",
                    "2 * word_chars >= 7 * n_words and word_chars <= 8 * n_words"),
    "capitals": ("100 * n_capitals > 30 * word_chars", "100 * n_capitals <= 10 * word_chars"),
    "shouting": ("20 * n_shouts > n_words", "100 * n_shouts <= n_words"),
}


def votes(measures: DataFrame) -> DataFrame:
    """`measures` with a column `vote_<rule>` per rule: -1 bad, 1 good, 0 no vote."""
    return measures.withColumns({f"vote_{name}": F.when(F.expr(bad), -1).when(F.expr(good), 1).otherwise(0)
                                 for name, (bad, good) in RULES.items()})


VOTES = (-1, 0, 1)
GOOD = "good"
# The ways in which texts are bad, and the rules that notice each.
KINDS = {
    GOOD: [],
    "marked": ["symbols", "symbol_ends"],
    "repetitive": ["repetition", "variety", "lines"],
    "shouted": ["capitals", "shouting"],
}
# How a rule votes before anything is learnt: on texts that it should notice, and on all others.
NOTICED = dict(zip(VOTES, (0.8, 0.1, 0.1), strict=True))
PASSED = dict(zip(VOTES, (0.05, 0.15, 0.8), strict=True))


@dataclass
class RuleModel:
    share: dict[str, float]
    """Of all texts, the share of each kind."""
    habits: dict[str, dict[str, dict[int, float]]]
    """For each kind and rule, the probability of each vote."""

    def probability(self, kind: str) -> Column:
        """The probability that a text is of this kind, given its votes."""
        odds = [F.exp(self._log_likelihood(other) - self._log_likelihood(kind)) for other in self.share if other != kind]
        return 1 / (1 + sum(odds[1:], odds[0]))

    def _log_likelihood(self, kind: str) -> Column:
        total = F.lit(log(self.share[kind]))
        for rule, habit in self.habits[kind].items():
            vote = F.col(f"vote_{rule}")
            total += F.when(vote == 1, log(habit[1])).when(vote == -1, log(habit[-1])).otherwise(log(habit[0]))
        return total


def first_guess() -> RuleModel:
    share = {kind: 0.85 if kind == GOOD else 0.15 / (len(KINDS) - 1) for kind in KINDS}
    return RuleModel(share, {kind: {rule: NOTICED if rule in noticing else PASSED for rule in RULES}
                             for kind, noticing in KINDS.items()})


def fit_rules(voted: DataFrame) -> RuleModel:
    """Learns how common each kind of text is and how each rule votes on it.

    A rule's accuracy is the share of right votes among these. Each round is one
    aggregation over the combinations of votes. Without texts the first guess
    is returned.
    """
    patterns = stored(voted.groupBy(*[f"vote_{rule}" for rule in RULES]).agg(F.count("*").alias("texts")).coalesce(1),
                      "vote-patterns")
    first = model = first_guess()
    for _ in range(MOST_ROUNDS):
        kinds = patterns.select("*", *[(model.probability(kind) * F.col("texts")).alias(kind) for kind in KINDS])
        by_vote = kinds.select(*KINDS, F.explode(F.array(*[
            F.struct(F.lit(rule).alias("rule"), F.col(f"vote_{rule}").alias("vote")) for rule in RULES])).alias("x"))
        sums = {(r.rule, r.vote): r for r in by_vote.groupBy("x.rule", "x.vote").agg(
            *[F.sum(kind).alias(kind) for kind in KINDS]).collect()}  # three rows per rule at most
        if not sums:
            break
        any_rule = next(iter(RULES))
        of_kind = {kind: sum(r[kind] for (rule, _), r in sums.items() if rule == any_rule) for kind in KINDS}
        texts = sum(of_kind.values())
        before, model = model, RuleModel(
            {kind: (of_kind[kind] + first.share[kind]) / (texts + 1) for kind in KINDS},
            {kind: {rule: {vote: ((sums[rule, vote][kind] if (rule, vote) in sums else 0) + first.habits[kind][rule][vote])
                           / (of_kind[kind] + 1) for vote in VOTES} for rule in RULES} for kind in KINDS})
        if max(abs(before.share[kind] - model.share[kind]) for kind in KINDS) < SETTLED:
            break
    return model


def judge_documents(documents: DataFrame) -> DataFrame:
    """One row per document: its measures, votes, the posterior `quality` and the verdict `kept`.

    A text of fewer than 50 words, or with more than half its words in repeated
    windows, fails whatever the votes say. Repeated rows are judged one by one.
    """
    voted = votes(stored(text_measures(documents), "text-measures"))
    failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    return (voted.withColumn("quality", fit_rules(voted).probability(GOOD))
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= LEAST_POSTERIOR))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    "kept", "quality", *[f"vote_{rule}" for rule in RULES]))
