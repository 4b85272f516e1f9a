"""Linking rows into groups: whole groups per batch, spreading within a group, connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.sources.workspace import ensure_checkpoint_dir

#: Rows of one group that a task takes at once; larger groups are dealt out over several tasks.
BLOCK = 4096


def whole_groups(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Regroup the batches of a partition sorted by ``key`` so that none cuts a group in two."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch[key].to_numpy()
        if held and held[0][key].iloc[0] != keys[0]:
            yield pd.concat(held, ignore_index=True)
            held = []
        cut = np.flatnonzero(keys != keys[-1])
        if len(cut):
            yield pd.concat([*held, batch.iloc[: cut[-1] + 1]], ignore_index=True)
            held = []
            batch = batch.iloc[cut[-1] + 1 :]
        held.append(batch)
    if held:
        yield pd.concat(held, ignore_index=True)


def group_slices(keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """First and last position (exclusive) of each run of equal keys."""
    edges = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]])).tolist()
    return zip(edges, edges[1:], strict=False)


def spread(size: int, near: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
    """Connect the rows 0 to ``size`` - 1 of a group: yields a row and those first reached from it.

    ``near(row, others)`` tells which of the others the row is linked with. Each row asks once, and only
    about rows that are not connected yet, so no link between separate parts is missed.
    """
    rest = np.arange(size)
    while len(rest) > 1:
        root, rest, queue = rest[0], rest[1:], [rest[0]]
        while queue and len(rest):
            hit = near(queue.pop(), rest)
            if hit.any():
                yield root, rest[hit]
                queue += rest[hit].tolist()
                rest = rest[~hit]


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest id reachable from each node of ``edges`` (a, b): rows (id, component), smallest ids left out.

    Alternates two steps that pull the neighbours of a node towards its smallest one until every node
    hangs on the smallest of its component. A node with very many neighbours only ever meets one row
    in the joins, so its edges can be split over tasks.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("low"))
        large = edges.join(lowest, "b").select("a", F.least("b", "low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        pulled = large.join(lowest, "a")
        edges = (
            pulled.select("a", F.col("low").alias("b")).union(pulled.where("b <> low").select("b", "low")).distinct().checkpoint()
        )
        if edges.join(edges.select(F.col("b").alias("a")).distinct(), "a", "left_semi").isEmpty():
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
