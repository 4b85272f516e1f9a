"""Quality rules: a decision list learned from labelled documents, applied as Spark expressions.

Each document gets plain text statistics. :func:`learn_rules` finds conjunctions of thresholds on
them that pick out low-quality documents, one rule after another (sequential covering): a rule grows
by the threshold with the best information gain, is pruned on rows held back for that, and the rows
it covers leave before the next rule is sought. The rules become one ordered ``CASE WHEN``, so
scoring is a single pass of built-in functions without a shuffle.

Null, empty and blank texts count as texts without words and fail the base rule. Repeated rows are
judged one by one. Without labelled rows of both kinds there are no learned rules and the base rule
alone decides. Columns of the input other than the id and the text are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.llm.columns import SPACES, words_of

#: Most labelled documents that the rules are learned from, those with the smallest hash of their id.
LABELLED_ROWS = 20_000
#: A rule must be right on this share of the rows it covers, or it ends the list.
LEAST_PRECISION = 0.9
MOST_RULES = 12
MOST_CONDITIONS = 4

#: Statistics that the learned thresholds apply to, as expressions over the counts.
FEATURES = {
    "n_words": "n_words",
    "word_length": "word_chars / n_words",
    "symbol_share": "n_symbols / word_chars",
    "mark_share": "n_marks / word_chars",
    "capital_share": "n_capitals / word_chars",
    "digit_share": "n_digits / word_chars",
    "repeat_share": "n_repeat_words / n_words",
    "distinct_share": "n_distinct_words / n_words",
    "duplicate_line_share": "n_dup_lines / n_lines",
    "line_words": "n_words / n_lines",
}


@dataclass(frozen=True)
class Condition:
    """``feature <= bound`` or, with ``above``, ``feature > bound``."""

    feature: str
    above: bool
    bound: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.bound:.4g}"


Rule = tuple[Condition, ...]


def _count(text: Column, pattern: str) -> Column:
    return (F.length(text) - F.length(F.regexp_replace(text, pattern, ""))).cast("long")


def _size(array: Column | str) -> Column:
    return F.size(array).cast("long")


def with_statistics(docs: DataFrame, text_col: str, prefix: str) -> DataFrame:
    """Add the counts of each whole text as columns named ``prefix`` and the count's name.

    ``n_repeat_words`` counts the words that lie in a run of three words held at least twice. The
    runs are hashed; only a text with equal hashes has them sorted with their positions, where equal
    runs are neighbours, and each of them adds the words since the one before, three at most.
    """
    words, lines, runs, places, repeats = (f"{prefix}_{x}" for x in ("words", "lines", "runs", "places", "repeats"))
    text = F.coalesce(F.col(text_col), F.lit(""))
    hashes = F.when(
        F.size(words) > 2,
        F.transform(
            F.sequence(F.lit(0), F.size(words) - 3),
            lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)),
        ),
    ).otherwise(F.array().cast("array<bigint>"))
    ordered = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    same = lambda x, k: F.coalesce(x["h"] == F.get(places, k)["h"], F.lit(False))
    found = F.filter(places, lambda x, k: same(x, k - 1) | same(x, k + 1))
    covered = F.aggregate(
        repeats,
        F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
        lambda a, i: F.struct((a["n"] + F.least(F.lit(3), i - a["last"])).alias("n"), i.alias("last")),
    )["n"]
    counts = {
        "n_words": _size(words),
        "word_chars": F.length(F.array_join(words, "")).cast("long"),
        "n_symbols": _count(text, "[#*$%&|<>]"),
        "n_dup_lines": _size(lines) - _size(F.array_distinct(lines)),
        "n_repeat_words": F.coalesce(covered, F.lit(0)).cast("long"),
        "n_marks": _count(text, "[!?.,;:]"),
        "n_capitals": _count(text, "\\p{Lu}"),
        "n_digits": _count(text, "[0-9]"),
        "n_distinct_words": _size(F.array_distinct(words)),
        "n_lines": _size(lines),
    }
    # One column for each step that later ones use more than once: the optimizer then keeps the steps apart.
    return (
        docs.withColumn(words, words_of(F.col(text_col)))
        .withColumn(lines, F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != ""))
        .withColumn(runs, hashes)
        .withColumn(places, F.when(F.size(F.array_distinct(runs)) < F.size(runs), ordered))
        .withColumn(repeats, F.sort_array(F.transform(found, lambda x: x["i"])))
        # Through a generator, so that a filter on a count does not pull its whole computation down to the scan.
        .select(*docs.columns, F.inline(F.array(F.struct(*[c.alias(f"{prefix}{k}") for k, c in counts.items()]))))
    )


def base_failed(prefix: str = "") -> Column:
    """Too short to judge, or mostly repetition: under 50 words, or over half of them repeated."""
    n_words = F.col(f"{prefix}n_words")
    return (n_words < 50) | (100 * F.col(f"{prefix}n_repeat_words") > 50 * n_words)


def _features(prefix: str = "") -> list[Column]:
    """The values of :data:`FEATURES`; 0 where a text has nothing to divide by."""
    value = lambda name: F.col(f"{prefix}{name}").cast("double")
    share = lambda a, b: F.coalesce(F.try_divide(value(a), value(b)), F.lit(0.0))
    return [(share(*e.split(" / ")) if " / " in e else value(e)).alias(k) for k, e in FEATURES.items()]


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> DataFrame:
    """At most ``rows`` labelled documents (doc_id, text, quality), the smallest hashes of ids first."""
    known = (
        labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
        .groupBy("doc_id").agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    )
    # The sample has a fixed bound, so it fits any executor.
    return docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")


def learn_rules(labelled: DataFrame) -> list[Rule]:
    """Learn rules that pick out the rows with ``quality`` 0, from a bounded sample (doc_id, text, quality)."""
    stats = with_statistics(labelled.select("doc_id", "text", "quality"), "text", "")
    found = stats.where(~base_failed()).select("doc_id", "quality", *_features()).collect()
    found.sort(key=lambda r: (crc32(str(r["doc_id"]).encode()), r["quality"]))
    values = np.array([r[2:] for r in found], float).reshape(len(found), len(FEATURES))
    return cover(values, np.array([r["quality"] == 0 for r in found], bool))


def cover(values: np.ndarray, bad: np.ndarray) -> list[Rule]:
    """Sequential covering: rules over the columns of ``values`` that hold for rows where ``bad``."""
    names, rules = list(FEATURES), []
    pruning = np.arange(len(bad)) % 3 == 2
    left = np.ones(len(bad), bool)
    while len(rules) < MOST_RULES and (left & bad & ~pruning).any():
        rule = _prune(_grow(values, bad, left & ~pruning, names), values, bad, left & pruning, names)
        hit = left & _holds(rule, values, names)
        if not rule or (bad & hit).sum() < max(2, LEAST_PRECISION * hit.sum()):
            break
        rules.append(rule)
        left &= ~hit
    return rules


def _holds(rule: Rule, values: np.ndarray, names: list[str]) -> np.ndarray:
    held = np.ones(len(values), bool)
    for c in rule:
        column = values[:, names.index(c.feature)]
        held &= column > c.bound if c.above else column <= c.bound
    return held


def _grow(values: np.ndarray, bad: np.ndarray, rows: np.ndarray, names: list[str]) -> Rule:
    """Add the condition of the highest information gain until only bad rows are covered."""
    rule: Rule = ()
    while len(rule) < MOST_CONDITIONS and (rows & ~bad).any():
        before = np.log2((rows & bad).sum() / rows.sum())
        best = (0.0, None)
        for k, name in enumerate(names):
            order = np.argsort(values[rows, k], kind="stable")
            column, hits = values[rows, k][order], np.cumsum(bad[rows][order])
            cuts = np.flatnonzero(column[1:] > column[:-1])
            for above in (False, True):
                good_hits = hits[-1] - hits[cuts] if above else hits[cuts]
                size = len(column) - cuts - 1 if above else cuts + 1
                gain = good_hits * (np.log2(np.maximum(good_hits, 1e-9) / size) - before)
                if len(cuts) and gain.max() > best[0] + 1e-9:
                    i = cuts[gain.argmax()]
                    best = (gain.max(), Condition(name, above, float((column[i] + column[i + 1]) / 2)))
        if best[1] is None:
            break
        rule += (best[1],)
        rows = rows & _holds((best[1],), values, names)
    return rule


def _prune(rule: Rule, values: np.ndarray, bad: np.ndarray, rows: np.ndarray, names: list[str]) -> Rule:
    """Drop final conditions while that does not lower the rule's worth on rows it was not grown on."""

    def worth(part: Rule) -> float:
        hit = rows & _holds(part, values, names)
        return ((hit & bad).sum() - (hit & ~bad).sum()) / max(1, hit.sum())

    while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
        rule = rule[:-1]
    return rule


def rejected(rules: list[Rule], prefix: str = "") -> Column:
    """The number of the first rule that holds, in order from 1, or null if none does."""
    features = dict(zip(FEATURES, _features(prefix), strict=True))
    verdict = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        held = F.lit(True)
        for c in rule:
            held &= features[c.feature] > c.bound if c.above else features[c.feature] <= c.bound
        verdict = F.when(held, number).otherwise(verdict)
    return verdict


def judge(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """One row per document: its id, counts, ``base_failed``, ``kept`` and the number of the rule that rejected it."""
    return (
        with_statistics(docs.select("doc_id", "text"), "text", "").drop("text")
        .withColumn("base_failed", base_failed())
        .withColumn("rule", F.when(~F.col("base_failed"), rejected(rules)))
        .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
    )


def keep_good(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """The documents that pass the base rule and every learned rule, with all their columns."""
    prefix = "_quality_"
    while any(c.lower().startswith(prefix) for c in docs.columns):
        prefix += "_"
    held = with_statistics(docs, "text", prefix)
    return held.where(~base_failed(prefix) & rejected(rules, prefix).isNull()).select(*docs.columns)
