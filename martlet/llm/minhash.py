"""Near-duplicate documents by b-bit MinHash, confirmed on full shingle sets.

Every text becomes the set of its word shingles and 125 minima over it. Five minima at a time make 25
band keys; of all minima the two low bits are packed into a 32-byte signature. Documents that share a
band key are compared by the differing bits of their signatures, corrected for chance agreement, and
those that may be similar form clusters. Within a cluster, links are confirmed on the full sets.

Documents with equal sets are one row from the start, and links spread through a group instead of
being listed, so copies never become pairs. A pair at the threshold is missed by all bands with a
chance of 5 in 100,000.

Null, empty and blank texts have an empty set and are linked with nothing. Repeated ids are allowed.
Columns other than the id and the text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.groups import BLOCK, connected_components, group_slices, spread, whole_groups
from martlet.llm.hashing import mix, shingle_set
from martlet.sources.workspace import new_run_dir

BANDS, BAND_ROWS = 25, 5
MINIMA = BANDS * BAND_ROWS
#: An estimate may fall short of the similarity by this much (over four standard errors) and still be checked.
MARGIN = 0.2
_random = np.random.default_rng(51)
_FACTORS = _random.integers(0, 1 << 32, (MINIMA, 1), dtype=np.uint32) | np.uint32(1)
_TERMS = _random.integers(0, 1 << 32, (MINIMA, 1), dtype=np.uint32)


def signature(shingles: np.ndarray) -> tuple[np.ndarray, bytes]:
    """Band keys and packed low bits of the minima of a set."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    minima = np.full(MINIMA, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(values), 2048):
        np.minimum(minima, (values[at : at + 2048] * _FACTORS + _TERMS).min(axis=1), out=minima)
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in minima.reshape(BANDS, BAND_ROWS).T:
        keys = mix(keys) + column
    # The low bits of a minimum depend on the low bits of its shingle alone, so they are mixed first.
    low = mix(minima.astype(np.uint64) + (np.arange(MINIMA, dtype=np.uint64) << np.uint64(32)))
    bits = np.zeros(256, np.uint8)
    bits[0 : 2 * MINIMA : 2], bits[1 : 2 * MINIMA : 2] = low & np.uint64(1), (low >> np.uint64(1)) & np.uint64(1)
    return mix(keys).view(np.int64), np.packbits(bits).tobytes()


def estimated_similarity(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Share of equal minima, from packed signatures as rows of four 64-bit words, less chance agreement (1 in 4)."""
    differing = one ^ others
    differing = (differing | (differing >> np.uint64(1))) & np.uint64(0x5555555555555555)
    agreeing = 1 - np.bitwise_count(differing).sum(axis=1) / MINIMA
    return (agreeing - 0.25) / 0.75


def _signed(words: int):
    def signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for doc_id, text in zip(rows["doc_id"], rows["text"], strict=True):
                found = shingle_set(text or "", words)
                keys, low = signature(found)
                sums = np.array([found.sum(dtype=np.uint64), mix(found).sum(dtype=np.uint64)]).view(np.int64)
                out.append((doc_id, len(found), int(sums[0]), int(sums[1]), keys, low))
            yield pd.DataFrame(out, columns=["doc_id", "n_shingles", "set_a", "set_b", "keys", "low"])

    return signed


def _candidates(threshold: float):
    """Connect the documents of each band key whose estimated similarity may reach the threshold."""

    def candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, "key"):
            ids = rows["doc_id"].to_numpy()
            low = np.frombuffer(b"".join(rows["low"]), np.uint64).reshape(-1, 4)
            a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for start, end in group_slices(rows["key"].to_numpy()):
                own = low[start:end]
                for root, hit in spread(end - start, lambda i, js: estimated_similarity(own[i], own[js]) >= threshold - MARGIN):
                    a.append(np.full(len(hit), ids[start + root]))
                    b.append(ids[start + hit])
            yield pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)})

    return candidates


class SetGroup:
    """Exact similarity between the sets of one group."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.sizes, self.percent = np.array([len(s) for s in sets]), percent
        self.values = np.unique(np.concatenate(sets), return_inverse=True)[1]
        self.ends = np.cumsum(self.sizes)
        self.flags = np.zeros(len(self.values) + 1, np.int32)
        self.rows, self.flat = np.arange(len(sets)), self.values

    def near(self, i: int, others: np.ndarray) -> np.ndarray:
        if 2 * len(others) <= len(self.rows):  # leave out rows that are connected already
            self.rows = others
            self.flat = np.concatenate([self.values[self.ends[k] - self.sizes[k] : self.ends[k]] for k in others])
        own = self.values[self.ends[i] - self.sizes[i] : self.ends[i]]
        self.flags[own] = 1
        sizes = self.sizes[self.rows]
        shared = np.add.reduceat(self.flags[self.flat], np.cumsum(sizes) - sizes)
        self.flags[own] = 0
        similar = 100 * shared >= self.percent * (sizes + self.sizes[i] - shared)
        return similar if len(others) == len(self.rows) else similar[np.searchsorted(self.rows, others)]


def _confirmed(words: int, threshold: float):
    def confirmed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, "block"):
            ids, texts = rows["doc_id"].to_numpy(), rows["text"].to_numpy()
            a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for start, end in group_slices(rows["block"].to_numpy()):
                group = SetGroup([shingle_set(t, words) for t in texts[start:end]], round(100 * threshold))
                for root, hit in spread(end - start, group.near):
                    a.append(np.full(len(hit), ids[start + root]))
                    b.append(ids[start + hit])
            yield pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)})

    return confirmed


def _links(texts: DataFrame, dealt: DataFrame, words: int, threshold: float) -> DataFrame:
    """Confirmed links (a, b) within each block of ``dealt`` (doc_id, block)."""
    return (
        texts.join(dealt, "doc_id").repartition("block").sortWithinPartitions("block")
        .mapInPandas(_confirmed(words, threshold), "a long, b long")
    )


def near_duplicates(docs: DataFrame, words: int = 5, threshold: float = 0.8, block: int = BLOCK) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (smallest id linked with it, itself included) and kept."""
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    staged = new_run_dir(spark, "minhash")
    schema = "doc_id long, n_shingles long, set_a long, set_b long, keys array<long>, low binary"
    docs.mapInPandas(_signed(words), schema).write.parquet(f"{staged}/signatures")
    signed = spark.read.schema(schema).parquet(f"{staged}/signatures")

    # Equal sets are represented by their smallest id.
    classes = signed.where("n_shingles > 0").groupBy("n_shingles", "set_a", "set_b").agg(F.min("doc_id").alias("first_id"))
    distinct = signed.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    members = distinct.select("doc_id", "low", F.explode("keys").alias("key"))
    shared = members.groupBy("key").agg(F.count("*").alias("n"), F.min("doc_id").alias("low_id")).where("n > 1")
    members = members.join(shared, "key")
    compared = (
        members.where(F.col("n") <= block).select("key", "doc_id", "low").repartition("key").sortWithinPartitions("key")
        .mapInPandas(_candidates(threshold), "a long, b long")
    )
    # A band key of very many documents joins them all, without comparison: the full sets decide later.
    joined = members.where(F.col("n") > block).select(F.col("low_id").alias("a"), F.col("doc_id").alias("b"))
    clusters = connected_components(compared.union(joined))
    clusters = clusters.union(clusters.select("component", "component").distinct()).toDF("doc_id", "cluster")
    sizes = clusters.groupBy("cluster").agg(F.count("*").alias("n"))
    clusters = clusters.join(sizes, "cluster").checkpoint()
    texts = docs.join(clusters.select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    texts.write.parquet(f"{staged}/texts")
    texts = spark.read.schema("doc_id long, text string").parquet(f"{staged}/texts")

    # Large clusters are dealt out in blocks that have some documents in common, by which their parts meet.
    blocks = F.ceil(F.col("n") / (block // 2)).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), blocks).cast("int")
    common = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("n")) < block // 8
    places = F.when(F.col("n") <= block, F.array(F.lit(0))).when(common, F.sequence(F.lit(0), blocks - 1)).otherwise(F.array(own))
    dealt = clusters.select("doc_id", "cluster", F.explode(places).alias("place")).select("doc_id", F.xxhash64("cluster", "place").alias("block"))
    links = _links(texts, dealt, words, threshold).checkpoint()
    found = connected_components(links)

    large = clusters.where(F.col("n") > block)
    if not large.isEmpty():
        # Any link still missing has an end outside the cluster's largest part: compare those with all of the cluster.
        parts = large.join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn("part", F.coalesce("component", "doc_id"))
        counts = parts.groupBy("cluster", "part").agg(F.count("*").alias("k"))
        largest = counts.groupBy("cluster").agg(F.max_by("part", F.struct("k", "part")).alias("main"))
        parts = parts.join(largest, "cluster").withColumn("own", own).withColumn("last", blocks - 1)
        every = F.sequence(F.lit(0), F.col("last"))
        outside = parts.where("part <> main")
        outer_blocks = outside.select("cluster", F.col("own").alias("row")).distinct()
        dealt = (
            outside.select("doc_id", "cluster", F.col("own").alias("row"), F.explode(every).alias("place"))
            .union(parts.join(outer_blocks, "cluster").select("doc_id", "cluster", "row", F.col("own").alias("place")))
            .select("doc_id", F.xxhash64("cluster", "row", "place").alias("block")).distinct()
        )
        found = connected_components(links.union(_links(texts, dealt, words, threshold)))

    return (
        signed.select("doc_id", "n_shingles", "set_a", "set_b").join(classes, ["n_shingles", "set_a", "set_b"], "left")
        .join(found.withColumnRenamed("id", "first_id"), "first_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "first_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def keep_one(docs: DataFrame, words: int = 5, threshold: float = 0.8) -> DataFrame:
    """The documents without their near duplicates: of each linked group the smallest id stays, with all its columns."""
    kept = near_duplicates(docs, words, threshold).where("kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)
