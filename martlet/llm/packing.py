"""Packing of tokenised documents into training sequences, shortest pack first.

Each document is cut into full sequences and a tail. The tails are packed by the histogram of their
lengths alone: lengths are placed longest first, each into the pattern of open sequences with the
most room, and a pattern carries a count instead of single sequences. A tail is cut again only when
the open room already suffices for all tokens still to be placed, so that a new sequence would end
up padded. Finally each tail finds its place by its length and its rank among tails of that length.

Null and empty texts are a single end token. Repeated rows are packed one by one, and an empty table
gives no sequences. Columns other than the id and the text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.tokens import PATTERN, read_json_ranks
from martlet.sources.workspace import new_run_dir

_encodings: dict[str, tiktoken.Encoding] = {}


def place_lengths(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int, int, int]]:
    """Pack a histogram of lengths below ``size`` into sequences.

    Returns placements (length, first_rank, last_rank, skip, taken, first_sequence, offset): of the
    pieces of that length, those with these ranks have ``taken`` tokens from ``skip`` on placed at
    ``offset`` of the sequences numbered from ``first_sequence`` in order of rank.
    """
    # For each length still to place: (original length, first rank, count, skip). For each room left: (first sequence, count).
    waiting = {n: [(n, 0, c, 0)] for n, c in counts.items() if c}
    open_room: dict[int, list[tuple[int, int]]] = {}
    left, room, sequences, out = sum(n * c for n, c in counts.items()), 0, 0, []
    while waiting:
        length = max(waiting)
        origin, rank, count, skip = waiting[length].pop()
        if not waiting[length]:
            del waiting[length]
        most = max(open_room, default=0)
        taken = length
        if most >= length or (most and room >= left):
            taken = min(length, most)
            first, free = open_room[most].pop()
            if not open_room[most]:
                del open_room[most]
            used = min(count, free)
            if free > used:
                open_room.setdefault(most, []).append((first + used, free - used))
            offset = size - most
        else:
            # Open only as many sequences as the tokens after them can still fill.
            used = count if room + count * size <= left else max(1, min(count, (left - room) // size))
            first, most, offset = sequences, size, 0
            sequences += used
            room += used * size
        if count > used:
            waiting.setdefault(length, []).append((origin, rank + used, count - used, skip))
        if taken < length:
            waiting.setdefault(length - taken, []).append((origin, rank, used, skip + taken))
        if most > taken:
            open_room.setdefault(most - taken, []).append((first, used))
        left -= used * taken
        room -= used * taken
        out.append((origin, rank, rank + used - 1, skip, taken, first, offset))
    return out


def _encoding(name: str) -> tiktoken.Encoding:
    if name not in _encodings:
        ranks = read_json_ranks(SparkFiles.get(name))
        _encodings[name] = tiktoken.Encoding(name, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    return _encodings[name]


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer_path: str, size: int = 1024, end_token: int = 0) -> DataFrame:
    """Pack whole documents, each followed by ``end_token``, into sequences of ``size`` tokens.

    Returns one row per piece: doc_id, start (its document's tokens before it), length, ids
    (little-endian unsigned 32-bit), doc_tokens, sequence_id and offset within the sequence.
    """
    spark.sparkContext.addFile(tokenizer_path)
    name = tokenizer_path.rstrip("/").rsplit("/", 1)[-1]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Pieces of each document; tails get a rank within their length and task, full ones a sequence."""
        encoding, part = _encoding(name), TaskContext.get().partitionId()
        ranks, full = [0] * size, 0
        for rows in batches:
            out = []
            for doc_id, text in zip(rows["doc_id"], rows["text"], strict=True):
                ids = np.array([*encoding.encode_ordinary(text or ""), end_token], "<u4")
                for start in range(0, len(ids), size):
                    piece = ids[start : start + size]
                    if len(piece) == size:
                        rank, full = full, full + 1
                    else:
                        rank = ranks[len(piece)]
                        ranks[len(piece)] += 1
                    out.append((doc_id, start, len(piece), piece.tobytes(), len(ids), part, rank, len(piece) == size))
            yield pd.DataFrame(out, columns=["doc_id", "start", "length", "ids", "doc_tokens", "part", "rank", "is_full"])

    # Ranks hold only for the run of a task that is kept, so they are written before they are used.
    staged = new_run_dir(spark, "packing")
    schema = "doc_id long, start long, length long, ids binary, doc_tokens long, part long, rank long, is_full boolean"
    docs.select("doc_id", "text").mapInPandas(cut, schema).write.partitionBy("is_full").option("compression", "zstd").parquet(staged)
    pieces = spark.read.schema(schema).parquet(staged)
    tails = pieces.where(~F.col("is_full"))

    counts = tails.groupBy("length", "part").agg(F.count("*").alias("n")).groupBy("length")
    histogram = {r["length"]: r["n"] for r in counts.agg(F.sum("n").alias("n")).collect()}
    # The number of placements depends on the sequence size, not on the number of documents.
    places = spark.createDataFrame(
        place_lengths(histogram, size) or [(0,) * 7],
        "length long, first_rank long, last_rank long, skip long, taken long, first_sequence long, offset long",
    )
    before = (
        tails.groupBy("length", "part").agg(F.count("*").alias("n"))
        .selectExpr("length", "part", "sum(n) OVER (PARTITION BY length ORDER BY part) - n AS ranks_before")
    )
    ranked = tails.join(before, ["length", "part"]).withColumn("rank", F.col("rank") + F.col("ranks_before"))
    placed = ranked.join(F.broadcast(places), "length").where(F.col("rank").between(F.col("first_rank"), F.col("last_rank")))
    return placed.select(
        "doc_id",
        (F.col("start") + F.col("skip")).alias("start"),
        F.col("taken").alias("length"),
        F.expr("substring(ids, int(4 * skip + 1), int(4 * taken))").alias("ids"),
        "doc_tokens",
        (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"),
        "offset",
    ).unionByName(
        # Sequences of a single document are numbered below 0, by task and by rank within it.
        pieces.where("is_full").select(
            "doc_id", "start", "length", "ids", "doc_tokens",
            (-1 - F.shiftleft("part", 36) - F.col("rank")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"),
        )
    )
