"""Spelling variants: words that are one edit apart, each with the far more frequent word it varies.

A word is a run of Latin letters with A-Z lower-cased. An edit inserts, deletes or replaces one letter, so it
changes the letter counts of a word by a squared distance of two at most. Matrix products of letter counts give
these distances for whole blocks of words, and what is near enough is verified letter by letter.

Words of adjacent lengths meet in blocks: letters fall into eight classes, and a word belongs to the block of its
class counts and to those of its class counts less one letter. Words one edit apart share exactly one block in
which they are compared. A crowded block is dealt out in parts, each compared with every other.

Null and empty texts have no words. Repeated documents count again. Columns other than the text are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.groups import BLOCK, group_slices, whole_groups
from martlet.sources.workspace import ensure_checkpoint_dir, new_run_dir

LETTERS = "A-Za-zÀ-ÿ"
CLASSES = 8
#: A form is at least this many times as frequent as its variant.
DOMINANCE = 5
_CLASS_VALUES = np.random.default_rng(12).integers(1, 1 << 63, CLASSES, dtype=np.uint64)


def word_counts(docs: DataFrame, least_letters: int, least_count: int) -> DataFrame:
    """``word, n``: the words of at least so many letters and occurrences."""
    run = re.compile(f"[{LETTERS}]{{{least_letters},}}")

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            counts = Counter()
            for text in rows["text"]:
                counts.update(run.findall(text or ""))
            # Bytes are lower-cased from A to Z alone.
            yield pd.DataFrame({"word": [w.encode().lower().decode() for w in counts], "n": list(counts.values())})

    counts = docs.select("text").mapInPandas(counted, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _letters(words: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """All letters in a row, one byte each, and the length of each word."""
    coded = [w.encode("latin-1") for w in words]
    return np.frombuffer(b"".join(coded), np.uint8), np.fromiter(map(len, coded), np.int64, len(coded))


def _placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each word once per block it belongs to; ``less`` is the class of the letter left out, or -1."""
    for rows in batches:
        letters, lengths = _letters(rows["word"])
        at = np.repeat(np.arange(len(rows)) * CLASSES, lengths) + letters % CLASSES
        counts = np.bincount(at, minlength=len(rows) * CLASSES).reshape(-1, CLASSES)
        own = (counts.astype(np.uint64) * _CLASS_VALUES).sum(axis=1, dtype=np.uint64)
        row, less = np.nonzero(counts)
        first = (counts[row] > 0).argmax(axis=1) == less
        row = np.concatenate([np.arange(len(rows)), row])
        yield pd.DataFrame({
            "key": np.concatenate([own, own[row[len(rows) :]] - _CLASS_VALUES[less]]).view(np.int64),
            "less": np.concatenate([np.full(len(rows), -1), less]),
            "first": np.concatenate([np.zeros(len(rows), bool), first]),
            "word": rows["word"].to_numpy()[row], "n": rows["n"].to_numpy()[row],
        })


def _one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether each row of letters is the row of ``long`` without one letter, or with one replaced if equally long."""
    size = short.shape[1]
    if long.shape[1] == size:
        return (short != long).sum(axis=1) == 1
    head = np.logical_and.accumulate(short == long[:, :-1], axis=1).sum(axis=1)
    tail = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return head + tail >= size


def _close(one: np.ndarray, other: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of rows whose letter counts are at a squared distance of two or less, tile by tile."""
    squares = (other * other).sum(axis=1)
    for at in range(0, len(one), 1024):
        tile = one[at : at + 1024]
        distances = (tile * tile).sum(axis=1)[:, None] + squares - 2 * (tile @ other.T)
        i, j = np.nonzero(distances <= 2)
        yield i + at, j


def _near(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pairs of words one edit apart within each block, listed in both directions."""
    for rows in whole_groups(batches, "block"):
        letters, lengths = _letters(rows["word"])
        ends = np.cumsum(lengths)
        less, first, part = (rows[c].to_numpy() for c in ("less", "first", "part"))
        used, places = np.unique(letters, return_inverse=True)
        left, right = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for start, end in group_slices(rows["block"].to_numpy()):
            middle = start + np.searchsorted(less[start:end], 0)
            if middle == end:
                continue
            size = lengths[middle]
            span = slice(ends[start] - lengths[start], ends[end - 1])
            at = np.repeat(np.arange(end - start) * len(used), lengths[start:end]) + places[span]
            # Products of counts are exact in single precision up to 2**24.
            exact = np.float32 if size < 4096 else np.float64
            counts = np.bincount(at, minlength=(end - start) * len(used)).reshape(end - start, -1).astype(exact)
            shorter = letters[span][: (middle - start) * (size - 1)].reshape(-1, size - 1)
            longer = letters[span][(middle - start) * (size - 1) :].reshape(-1, size)
            rest = counts[middle - start :]
            for texts, own, base in ((shorter, counts[: middle - start], start), (longer, rest, middle)):
                for i, j in _close(own, rest):
                    a, b = i + base, j + middle
                    # Words of equal class counts share several blocks; they count in the first alone.
                    fits = ((a < b) & ((less[a] != less[b]) | first[a])) & ((part[a] != part[b]) | (part[a] < 0))
                    i, j = i[fits], j[fits]
                    fits = _one_edit(texts[i], longer[j])
                    left.append(i[fits] + base)
                    right.append(j[fits] + middle)
        a, b = np.concatenate(left + right), np.concatenate(right + left)
        word, n = rows["word"].to_numpy(), rows["n"].to_numpy()
        yield pd.DataFrame({"word": word[a], "near": word[b], "near_n": n[b]})


def near_words(words: DataFrame, block: int = BLOCK) -> DataFrame:
    """``word, near, near_n`` for every two of the distinct ``words`` (word, n) that are one edit apart, both ways."""
    placed = words.select("word", "n").mapInPandas(_placed, "key long, less int, first boolean, word string, n long")
    sizes = placed.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    parts = F.ceil(F.col("size") / block).cast("int")
    own = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    dealt = placed.join(sizes, "key").withColumn("parts", parts).withColumn("own", own)
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return (
        met.select(
            F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("block"),
            F.when(F.col("own") == F.col("other"), -1).otherwise(F.col("own")).alias("part"), "less", "first", "word", "n",
        )
        .repartition("block").sortWithinPartitions("block", "less")
        .mapInPandas(_near, "word string, near string, near_n long")
    )


def spelling_variants(docs: DataFrame, least_letters: int = 6, least_count: int = 5, block: int = BLOCK) -> DataFrame:
    """One row per word: ``word, form, root, n, n_near, form_n``.

    ``form`` is the most frequent word one edit away (ties: the smallest), if it is at least five times as frequent,
    and ``root`` the last word reached from form to form, the word itself if it has none."""
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    staged = f"{new_run_dir(spark, 'spelling')}/words"
    word_counts(docs, least_letters, least_count).write.parquet(staged)
    words = spark.read.schema("word string, n long").parquet(staged)
    best = near_words(words, block).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    )
    dominant = -F.col("best.rank") >= DOMINANCE * F.col("n")
    found = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(dominant, F.col("best.near")).alias("form"), F.when(dominant, -F.col("best.rank")).alias("form_n"),
    ).checkpoint()
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    # Every form is five times as frequent as the word before it, which bounds the steps; each round doubles them.
    most, steps = words.agg(F.max("n")).first()[0] or 0, 1
    while DOMINANCE**steps <= most:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
        steps *= 2
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
