"""Repeated passages: maximal repeats from an interval tree over an enhanced suffix array.

A suffix array of a whole corpus fits no machine, but only repeats of some least length matter. Each
stretch of that length is labelled by the smallest hash of the shorter stretches within it; equal
stretches have equal labels, wherever they stand. The array is therefore built label by label, for
labels that occur more than once, from the text around them.

Within a task, suffixes that begin a repeat are sorted, the common prefixes of neighbours are taken,
and one scan with a stack builds the tree of common-prefix intervals. An interval whose suffixes
follow different bytes cannot be extended to the left: it is a maximal repeat, and all its suffixes are
occurrences, those of the intervals within it included. What these repeats cover is what a text
shares with others or with itself.

Texts are handled as UTF-8 bytes. Null texts count as empty; texts shorter than the least length
hold no repeat. Ids must be unique. Columns other than the id and the text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.columns import free_name
from martlet.llm.groups import whole_groups
from martlet.llm.hashing import window_hashes
from martlet.sources.workspace import new_run_dir

#: Occurrences of one label that a task takes at once; more are dealt out, and what is left single is compared by hash.
BLOCK = 16_384
_OCCURRENCE = "doc_id long, start long, length long, repeat_id long"


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (width - span)], values[width - span :]) if span < width else values


def labels(data: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ranges of positions whose stretch of ``least`` bytes has the same label.

    Returns first positions, counts, labels, and whether a label's own stretch occurs again in the text.
    """
    short = max(1, least // 6)
    width = least - short + 1
    hashes = window_hashes(data, short)
    if len(hashes) < width:
        return (np.empty(0, np.int64),) * 2 + (np.empty(0, np.uint64), np.empty(0, bool))
    low = _smallest(hashes, width)
    starts = np.flatnonzero(np.concatenate([[True], low[1:] != low[:-1]]))
    counts = np.diff(np.append(starts, len(low)))
    if counts.max() > width:  # periodic text: cut the range so that none is long
        extra = [np.arange(s, s + n, width) for s, n in zip(starts, counts, strict=True)]
        starts = np.concatenate(extra)
        counts = np.diff(np.append(starts, len(low)))
    found = low[starts]
    marked = np.zeros(1 << 16, bool)
    marked[found & np.uint64(0xFFFF)] = True
    values, times = np.unique(hashes[marked[hashes & np.uint64(0xFFFF)]], return_counts=True)
    return starts, counts, found, times[np.searchsorted(values, found)] > 1


def common_prefix(a: bytes, b: bytes) -> int:
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while high - low > 1:
        mid = (low + high) // 2
        low, high = (mid, high) if a[:mid] == b[:mid] else (low, mid)
    return low


def interval_tree(common: list[int], before: list[int], least: int) -> list[tuple[int, int, int]]:
    """The maximal repeats of at least ``least`` bytes: length, first and last suffix in the array, inner intervals first.

    ``common[i]`` is the common prefix of the sorted suffixes i - 1 and i, and ``before`` the byte before each
    suffix, or -1 where its left neighbour is not in the array.
    """
    found, open_intervals = [], []  # open ones: common prefix, first suffix, byte before all of them or -1
    for i, byte in enumerate(before):
        after = common[i + 1] if i + 1 < len(before) else 0
        first = i
        while open_intervals and open_intervals[-1][0] > after:
            length, first, other = open_intervals.pop()
            byte = byte if byte == other else -1
            if byte == -1:
                found.append((length, first, i))
        if open_intervals and open_intervals[-1][0] == after:
            if open_intervals[-1][2] != byte:
                open_intervals[-1][2] = -1
        elif after >= least:
            open_intervals.append([after, first, byte])
    return found


def _repeats(least: int, longest: bool):
    def repeats(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, "block"):
            yield _batch_repeats(rows, least, longest)

    return repeats


def _name(repeat: bytes) -> int:
    return int.from_bytes(blake2b(repeat, digest_size=8).digest(), "little", signed=True)


def _batch_repeats(rows: pd.DataFrame, least: int, longest: bool) -> pd.DataFrame:
    contexts = rows["context"].tolist()
    data = np.frombuffer(b"".join(contexts), np.uint8)
    ends = np.cumsum([len(c) for c in contexts])
    begins, counts = ends - [len(c) for c in contexts], rows["count"].to_numpy()
    owner = np.repeat(np.arange(len(rows)), counts)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = begins[owner] + offset
    hashes = window_hashes(data, least)[at]
    order = np.argsort(hashes, kind="stable")
    edges = np.flatnonzero(np.concatenate([[True], hashes[order][1:] != hashes[order][:-1]]))
    times = np.diff(np.append(edges, len(order)))
    # A repeat begins where the bytes before its occurrences differ, or where a range begins.
    before = np.where(offset == 0, -1, data[np.maximum(at - 1, 0)].astype(np.int64))[order]
    begins_here = (np.minimum.reduceat(before, edges) != np.maximum.reduceat(before, edges)) | (np.minimum.reduceat(before, edges) < 0)
    chosen = np.repeat((times > 1) & begins_here, times)
    picked, group = order[chosen], np.repeat(edges, times)[chosen]
    # Equal stretches in one range overlap, so the text between them is periodic: the first and the last stand for the run.
    by_range = np.lexsort((offset[picked], owner[picked], group))
    picked, group = picked[by_range], group[by_range]
    new = np.concatenate([[True], (group[1:] != group[:-1]) | (owner[picked][1:] != owner[picked][:-1])]) if len(picked) else np.empty(0, bool)
    ends_run = np.append(new[1:], True) if len(picked) else new
    # The left neighbour of a run's last stretch lies within the run and is left out of the array.
    first_byte = np.where(new & (offset[picked] > 0), data[np.maximum(at[picked] - 1, 0)].astype(np.int64), -1)
    picked, first_byte = picked[new | ends_run], first_byte[new | ends_run]

    texts = [contexts[k][o:] for k, o in zip(owner[picked].tolist(), offset[picked].tolist(), strict=True)]
    array = sorted(range(len(texts)), key=texts.__getitem__)
    texts = [texts[k] for k in array]
    common = [0, *(common_prefix(a, b) for a, b in zip(texts, texts[1:], strict=False))]
    tree = interval_tree(common, first_byte[array].tolist(), least)
    names = np.array([0 if longest else _name(texts[first][:length]) for length, first, _ in tree], np.int64)
    spans = np.array(tree, np.int64).reshape(-1, 3)
    if longest:
        inner = np.full(len(texts), -1)
        for k in range(len(tree) - 1, -1, -1):
            inner[tree[k][1] : tree[k][2] + 1] = k
        member, repeat = np.flatnonzero(inner >= 0), inner[inner >= 0]
    else:
        sizes = spans[:, 2] - spans[:, 1] + 1
        repeat = np.repeat(np.arange(len(tree)), sizes)
        member = np.arange(len(repeat)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + spans[repeat, 1]
    where = picked[array][member] if len(member) else np.empty(0, np.int64)
    frame = pd.DataFrame({
        "doc_id": rows["doc_id"].to_numpy()[owner[where]], "start": rows["start"].to_numpy()[owner[where]] + offset[where],
        "length": spans[repeat, 0], "repeat_id": names[repeat],
    })
    # For labels dealt out over several tasks: one occurrence of each stretch, named by its hash, with length 0.
    dealt = rows["dealt"].to_numpy()[owner[order[edges]]]
    single = np.sort(order[edges][dealt])  # in the order of the texts, which compresses well
    if len(single):
        single_rows = {"doc_id": rows["doc_id"].to_numpy()[owner[single]], "start": rows["start"].to_numpy()[owner[single]] + offset[single], "length": 0, "repeat_id": hashes[single].view(np.int64)}
        frame = pd.concat([frame, pd.DataFrame(single_rows)], ignore_index=True)
    return frame


def find_repeats(docs: DataFrame, least: int = 200, block: int = BLOCK, longest: bool = False) -> DataFrame:
    """All occurrences of each maximal repeat of at least ``least`` bytes: doc_id, start, length and repeat_id.

    With ``longest``, each place is listed once, with the length of its longest repeat and without the repeat's id, which
    covers the same bytes with fewer rows.
    Repeats longer than the text around one label are given in parts that overlap. Where a repeat overlaps itself, its
    first and last occurrence in the run are listed. A label with more than ``block`` places is dealt out: repeats between
    its tasks are listed as stretches of the least length, which cover the same bytes.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text").where(F.octet_length("text") >= least)

    def labelled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            parts = [labels(np.frombuffer(t.encode("utf-8", "replace"), np.uint8), least) for t in rows["text"]]
            if parts:
                starts, counts, found, again = map(np.concatenate, zip(*parts, strict=True))
                ids = np.repeat(rows["doc_id"].to_numpy(), [len(p[0]) for p in parts])
                yield pd.DataFrame({"doc_id": ids, "start": starts, "count": counts, "label": found.view(np.int64), "again": again})

    staged, schema = new_run_dir(spark, "repeats"), "doc_id long, start long, count int, label long, again boolean"
    docs.mapInPandas(labelled, schema).write.option("compression", "zstd").parquet(staged)
    places = spark.read.schema(schema).parquet(staged)
    shared = places.groupBy("label").agg(F.count("*").alias("n"), F.max("again").alias("again")).where("n > 1 OR again").drop("again")
    tasks = F.ceil(F.col("n") / block)
    wanted = (
        places.join(shared, "label")
        .select(
            "doc_id", "start", "count", (F.col("n") > block).alias("dealt"),
            F.xxhash64("label", F.pmod(F.xxhash64("doc_id", "start"), tasks)).alias("block"),
        )
        .groupBy("doc_id").agg(F.collect_list(F.struct("start", "count", "block", "dealt")).alias("places"))
    )

    def contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for doc_id, text, found in zip(rows["doc_id"], rows["text"], rows["places"], strict=True):
                data = text.encode("utf-8", "replace")
                yield pd.DataFrame({
                    "doc_id": doc_id, "start": [p["start"] for p in found], "count": [p["count"] for p in found],
                    "block": [p["block"] for p in found], "dealt": [p["dealt"] for p in found],
                    "context": [data[p["start"] : p["start"] + p["count"] + least - 1] for p in found],
                })

    found = (
        docs.join(wanted, "doc_id").mapInPandas(contexts, "doc_id long, start long, count int, block long, dealt boolean, context binary")
        .repartition("block").sortWithinPartitions("block").mapInPandas(_repeats(least, longest), _OCCURRENCE)
    )
    out = new_run_dir(spark, "repeats")
    found.write.option("compression", "zstd").parquet(out)
    found = spark.read.schema(_OCCURRENCE).parquet(out)
    across = found.where("length = 0")
    again = across.groupBy("repeat_id").agg(F.count("*").alias("n")).where("n > 1")
    return found.where("length > 0").unionByName(
        across.join(again, "repeat_id").select("doc_id", "start", F.lit(least).cast("long").alias("length"), "repeat_id")
    )


def _cut(text: str | None, spans: list | None) -> tuple[int, int, int, bytes]:
    """Bytes of a text, bytes removed, runs removed, and what is left. ``spans`` are sorted by their start."""
    data, kept, at, n_spans, removed = (text or "").encode("utf-8", "replace"), [], 0, 0, 0
    for span in spans if spans is not None else ():
        start, end = span["start"], span["start"] + span["length"]
        if start > at or not n_spans:
            kept.append(data[at:start])
            n_spans += 1
            at = start
        removed += max(0, end - at)
        at = max(at, end)
    kept.append(data[at:])
    return len(data), removed, n_spans, b"".join(kept)


def _spans(docs: DataFrame, least: int, block: int) -> DataFrame:
    found = find_repeats(docs, least, block, longest=True)
    return found.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("start", "length"))).alias("spans"))


def remove_repeats(docs: DataFrame, least: int = 200, block: int = BLOCK) -> DataFrame:
    """Cut every repeated stretch, first occurrences included: doc_id, n_bytes, n_removed, n_spans and the kept bytes."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = [_cut(t, s) for t, s in zip(rows["text"], rows["spans"], strict=True)]
            frame = pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept"])
            yield frame.assign(doc_id=rows["doc_id"].to_numpy())

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    return docs.select("doc_id", "text").join(_spans(docs, least, block), "doc_id", "left").mapInPandas(cut, schema)


def without_repeats(docs: DataFrame, least: int = 200) -> DataFrame:
    """The documents with all their columns and repeated stretches cut from the text; a character cut in two goes whole."""
    spans, cut_text = free_name(docs, "_spans"), free_name(docs, "_cut_text")

    @F.pandas_udf("string")
    def left(texts: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series([_cut(t, s)[3].decode("utf-8", "ignore") for t, s in zip(texts, found, strict=True)])

    joined = docs.join(_spans(docs, least, BLOCK).withColumnRenamed("spans", spans), "doc_id", "left")
    text = F.when(F.col(spans).isNull(), F.col("text")).otherwise(F.col(cut_text))
    return joined.withColumn(cut_text, left("text", spans)).withColumn("text", text).select(*docs.columns)
