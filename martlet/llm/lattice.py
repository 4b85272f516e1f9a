"""Near-duplicate vectors by lattice hashing.

In each of several tables two random projections take a unit vector to eight dimensions each, where
the nearest point of the E8 lattice is its cell. The nearest point of the lattice's other half gives
the neighbouring cells, which are probed as well. Vectors that meet in a cell are compared by cosine
in double precision, however many they are: a crowded cell is dealt out in parts, and every two parts
meet. Splitting it by more projections instead would part close vectors as well. Links spread through
a cell, and the number of links is counted in blocks within each linked group, so close groups never
become lists of pairs. Equal vectors are compared as one.

Null, empty and zero vectors, vectors with null or non-finite components, and vectors of another
length than most link with nothing. Equal vectors are linked. Columns other than the id and the
vector are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.groups import BLOCK, connected_components, group_slices, spread, whole_groups
from martlet.llm.hashing import mix
from martlet.sources.workspace import new_run_dir

TABLES = 10
#: Spread of a projected unit vector along each of the eight dimensions; lattice points are at least 1.41 apart.
#: With it, pairs of cosine 0.95 meet in a cell in 98 of 100 cases, and pairs of cosine 0.6 in 3.
SCALE = 0.6


def nearest_points(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest E8 lattice point of each row, and the nearest one of the lattice's other half.

    E8 is the integer points of even sum together with the same points moved by one half. All
    coordinates are returned doubled, as integers.
    """

    def even(y: np.ndarray) -> np.ndarray:
        near = np.rint(y)
        gap = y - near
        worst = np.abs(gap).argmax(axis=1)
        rows = np.flatnonzero(near.sum(axis=1) % 2)
        near[rows, worst[rows]] += np.where(gap[rows, worst[rows]] >= 0, 1, -1)
        return near

    whole, half = even(x), even(x - 0.5) + 0.5
    first = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    pick = lambda a, b: (2 * np.where(first[:, None], a, b)).astype(np.int64)
    return pick(whole, half), pick(half, whole)


def cells(vectors: np.ndarray) -> np.ndarray:
    """Keys of the home cell and three neighbouring cells of each unit vector in every table."""
    random = np.random.default_rng(8)
    weights = random.integers(1, 1 << 62, 8, dtype=np.int64)
    out = []
    for table in range(TABLES):
        keys = []
        for half in (0, 1):
            x = vectors @ random.standard_normal((vectors.shape[1], 8)) * SCALE + random.uniform(0, 1, 8)
            keys.append([mix((p * weights).sum(axis=1).view(np.uint64) + np.uint64(2 * table + half)) for p in nearest_points(x)])
        out += [mix(a + np.uint64(3) * b) for a in keys[0] for b in keys[1]]
    return np.stack(out, axis=1).view(np.int64)


def _unit(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    vectors = np.frombuffer(b"".join(rows["vector"]), np.float64).reshape(len(rows), -1)
    return rows["vec_id"].to_numpy(), vectors


def _prepared(dimensions: int):
    def prepared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            fit = [v is not None and len(v) == dimensions for v in rows["embedding"]]
            ids = rows["vec_id"].to_numpy()[fit]
            x = np.array([np.asarray(v, np.float64) for v in rows["embedding"][fit]]).reshape(-1, dimensions)
            with np.errstate(all="ignore"):
                x = x / np.abs(x).max(axis=1, initial=0, keepdims=True)  # so that squares neither vanish nor overflow
                x = x / np.sqrt((x * x).sum(axis=1, keepdims=True))
            good = np.isfinite(x).all(axis=1)
            ids, x = ids[good], x[good]
            if len(ids):
                yield pd.DataFrame({"vec_id": ids, "vector": [v.tobytes() for v in x], "cells": list(cells(x))})

    return prepared


def _not_alone(x: np.ndarray, threshold: float) -> np.ndarray:
    """Positions of the rows that are near another row."""
    found = []
    for at in range(0, len(x), 512):
        near = x[at : at + 512] @ x.T >= threshold
        near[np.arange(len(near)), np.arange(at, at + len(near))] = False
        found.append(at + np.flatnonzero(near.any(axis=1)))
    return np.concatenate(found)


def _linked(threshold: float):
    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, "cell"):
            ids, x = _unit(rows)
            a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for start, end in group_slices(rows["cell"].to_numpy()):
                busy = _not_alone(x[start:end], threshold)
                own, own_ids = x[start + busy], ids[start + busy]
                for root, hit in spread(len(busy), lambda i, js: own[js] @ own[i] >= threshold):
                    a.append(np.full(len(hit), own_ids[root]))
                    b.append(own_ids[hit])
            yield pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)})

    return linked


def _counted(threshold: float):
    """Links of the asking rows of each block to its other rows."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, "block"):
            ids, x = _unit(rows)
            asks, answers = rows["asks"].to_numpy(), rows["answers"].to_numpy()
            for start, end in group_slices(rows["block"].to_numpy()):
                q, r = start + np.flatnonzero(asks[start:end]), start + np.flatnonzero(answers[start:end])
                for at in range(0, len(q), 512):
                    part = q[at : at + 512]
                    near = (x[part] @ x[r].T >= threshold) & (part[:, None] != r)
                    yield pd.DataFrame({"vec_id": ids[part], "n": near.sum(axis=1)})

    return counted


def near_vectors(vectors: DataFrame, threshold: float = 0.95, block: int = BLOCK) -> DataFrame:
    """One row per vector (vec_id, embedding): vec_id, n_links, component_id (smallest id reachable) and kept."""
    vectors = vectors.select("vec_id", "embedding")
    lengths = vectors.groupBy(F.size("embedding").alias("n")).count().where("n > 0").orderBy(F.desc("count"), "n").first()
    staged, schema = new_run_dir(vectors.sparkSession, "lattice"), "vec_id long, vector binary, cells array<long>"
    vectors.where("embedding IS NOT NULL").mapInPandas(_prepared(lengths["n"] if lengths else 1), schema).write.parquet(staged)
    found = vectors.sparkSession.read.schema(schema).parquet(staged)
    # Equal vectors are represented by their smallest id.
    first = found.groupBy("vector").agg(F.min("vec_id").alias("first_id"))
    copies = found.select("vec_id", "vector").join(first, "vector").where("vec_id <> first_id").select("first_id", "vec_id")
    distinct = found.join(first.select(F.col("first_id").alias("vec_id")), "vec_id", "left_semi")
    members = distinct.select("vec_id", F.explode(F.array_distinct("cells")).alias("cell"))
    shared = members.groupBy("cell").agg(F.count("*").alias("n")).where("n > 1")
    # A crowded cell is dealt out in parts of half a block, and every two parts meet in a block.
    n_parts = F.when(F.col("n") <= block, 1).otherwise(F.ceil(2 * F.col("n") / block)).cast("int")
    part = F.pmod(F.xxhash64("vec_id"), n_parts).cast("int")
    meeting = (
        members.join(shared, "cell").select("vec_id", "cell", part.alias("part"), F.explode(F.sequence(F.lit(0), n_parts - 1)).alias("other"), "n")
        .where((F.col("part") != F.col("other")) | (F.col("n") <= block))
        .select("vec_id", F.xxhash64("cell", F.least("part", "other"), F.greatest("part", "other")).alias("cell"))
    )
    links = (
        meeting.join(distinct.select("vec_id", "vector"), "vec_id")
        .repartition("cell").sortWithinPartitions("cell").mapInPandas(_linked(threshold), "a long, b long")
        .union(copies)
    )
    parts = connected_components(links)
    parts = parts.union(parts.select("component", "component").distinct()).toDF("vec_id", "component_id")
    sizes = parts.groupBy("component_id").agg(F.count("*").alias("n"))

    # Each row asks in the blocks of its own number, and answers in those of every number.
    blocks = F.ceil(F.col("n") / block).cast("int")
    own = F.pmod(F.xxhash64("vec_id"), blocks).cast("int")
    every = F.sequence(F.lit(0), blocks - 1)
    pair = lambda row, column: F.struct(row.alias("row"), column.alias("column"))
    places = F.array_distinct(F.concat(F.transform(every, lambda k: pair(own, k)), F.transform(every, lambda k: pair(k, own))))
    dealt = (
        found.select("vec_id", "vector").join(parts.join(sizes, "component_id"), "vec_id")
        .select("vec_id", "vector", "component_id", own.alias("own"), F.explode(places).alias("place"))
        .select(
            "vec_id", "vector", F.xxhash64("component_id", "place").alias("block"),
            (F.col("place.row") == F.col("own")).alias("asks"), (F.col("place.column") == F.col("own")).alias("answers"),
        )
    )
    counts = (
        dealt.repartition("block").sortWithinPartitions("block").mapInPandas(_counted(threshold), "vec_id long, n long")
        .groupBy("vec_id").agg(F.sum("n").alias("n"))
    )
    return (
        vectors.select("vec_id").join(counts, "vec_id", "left").join(parts, "vec_id", "left")
        .select("vec_id", F.coalesce("n", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )
