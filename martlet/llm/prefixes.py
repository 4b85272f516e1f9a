"""Shared openings of conversations as a prefix tree: how much a trainer or a cache saves by reading them once.

Each distinct sequence of first messages is a node, whose members are the conversations that begin with it. Every
conversation gets a running digest per message. A count-min sketch over all digests never estimates too little, so an
estimate of one proves that no other conversation goes on that way: from there on its nodes are listed where they
are. Only digests that may be shared are shuffled and grouped exactly, without their texts.

The sketch takes four cells a message in each of its rows, up to ``SKETCH_CELLS``. Beyond that more digests seem shared;
the result is the same and more rows are shuffled.

A conversation is one row and stays in one task. Null roles and texts count as empty, null conversations as without
messages; a conversation without messages is a member of the root alone. Ids identify conversations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.llm.hashing import mix
from martlet.sources.workspace import ensure_checkpoint_dir, new_run_dir

SKETCH_ROWS = 3
SKETCH_CELLS = 1 << 24
_SLICE = 1 << 16
_ROOT = hashlib.blake2b(digest_size=16).digest()
#: Ids whose texts are joined at once, before they are hashed in order.
_IDS = 4096


def gather_messages(turns: DataFrame) -> DataFrame:
    """``conv_id, messages``: the turns (conv_id, turn, role, text) of each conversation in order, null turns first.

    Turns of equal number are ordered by role and text."""
    message = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = F.sort_array(F.collect_list(message))
    return turns.groupBy("conv_id").agg(F.transform(ordered, lambda m: F.struct(m["role"], m["text"])).alias("messages"))


def _digested(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The digests of the first 0, 1, 2 ... messages of each conversation, and the code points in their texts."""
    for rows in batches:
        digests, sizes = [], []
        for messages in rows["messages"]:
            running, own, chars = hashlib.blake2b(digest_size=16), [_ROOT], [0]
            for message in messages if messages is not None else ():
                role, text = (((message or {}).get(k) or "") for k in ("role", "text"))
                chars.append(chars[-1] + len(text))
                role, text = role.encode("utf-8", "replace"), text.encode("utf-8", "replace")
                running.update(b"%d,%d:" % (len(role), len(text)) + role + text)
                own.append(running.digest())
            digests.append(b"".join(own))
            sizes.append(chars)
        yield pd.DataFrame({"conv_id": rows["conv_id"], "digests": digests, "chars": sizes})


def _cells(digests: np.ndarray, width: int) -> list[np.ndarray]:
    """The cell of each digest (two 64-bit words) in every row of the sketch, numbered through all rows."""
    return [(mix(digests[:, 0] + np.uint64(k) * digests[:, 1]) % np.uint64(width)).astype(np.int64) + k * width for k in range(SKETCH_ROWS)]


def _words(digests: bytes) -> np.ndarray:
    """Digests without the root's, as rows of two words."""
    return np.frombuffer(digests, np.uint64).reshape(-1, 2)[1:]


def _count(width: int):
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(SKETCH_ROWS * width, np.uint8)
        for rows in batches:
            for cells in _cells(np.concatenate([_words(d) for d in rows["digests"]]), width):
                found, times = np.unique(cells, return_counts=True)
                counts[found] = np.minimum(counts[found] + times, 2)
        for at in range(0, len(counts), _SLICE):
            if counts[at : at + _SLICE].any():
                yield pd.DataFrame({"at": [at], "counts": [counts[at : at + _SLICE].tobytes()]})

    return count


def _added(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add up the counts of each slice; one and more than one is all that matters."""
    at, total = None, None
    for rows in batches:
        for place, counts in zip(rows["at"], rows["counts"], strict=True):
            counts = np.frombuffer(counts, np.uint8)
            if place == at:
                total = np.minimum(total + counts, 2)
                continue
            if at is not None:
                yield pd.DataFrame({"at": [at], "counts": [total.tobytes()]})
            at, total = place, counts
    if at is not None:
        yield pd.DataFrame({"at": [at], "counts": [total.tobytes()]})


def sketch_digests(digested: DataFrame, width: int) -> np.ndarray:
    """The count-min sketch of all digests, with counts up to two: ``SKETCH_ROWS`` times ``width`` cells of a byte."""
    sketch = np.zeros(SKETCH_ROWS * width, np.uint8)
    slices = digested.select("digests").mapInPandas(_count(width), "at long, counts binary")
    for row in slices.repartition("at").sortWithinPartitions("at").mapInPandas(_added, "at long, counts binary").toLocalIterator():
        sketch[row.at : row.at + _SLICE] = np.frombuffer(row.counts, np.uint8)
    return sketch


def _screened(sketch, width: int):
    """Add ``alone``: the first depth at which no other conversation goes on in the same way; one past the end if none."""

    def screened(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            counts = sketch.value
            depths = []
            for digests in rows["digests"]:
                seen = np.min([counts[cells] for cells in _cells(_words(digests), width)], axis=0)
                single = np.flatnonzero(seen == 1)
                depths.append(1 + (single[0] if len(single) else len(seen)))
            yield rows.assign(alone=depths)

    return screened


def _hashed_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of the comma-joined ids of each key, from texts in ascending order that may span batches."""
    key, running = None, None
    for rows in batches:
        done = []
        for own, ids in zip(rows["key"], rows["ids"], strict=True):
            if own == key:
                running.update(b"," + ids.encode())
                continue
            if key is not None:
                done.append((key, running.hexdigest()))
            key, running = own, hashlib.sha256(ids.encode())
        yield pd.DataFrame(done, columns=["key", "ends_sha256"])
    if key is not None:
        yield pd.DataFrame({"key": [key], "ends_sha256": [running.hexdigest()]})


def _key(depth: str) -> Column:
    """The digest of the first ``depth`` messages, an expression."""
    return F.expr(f"substring(digests, 16 * ({depth}) + 1, 16)")


def _with_parents(rows: DataFrame, nodes: DataFrame, root_id: int) -> DataFrame:
    """Add ``parent_conv_id`` to rows with the digest of a shared ``parent``. The root, which has most children, isn't joined."""
    below = F.col("parent") == F.lit(_ROOT)
    ids = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return rows.where(below).withColumn("parent_conv_id", F.lit(root_id)).unionByName(rows.where(~below).join(ids, "parent", "left"))


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """One row per distinct sequence of first messages of the ``conversations`` (conv_id, messages array<struct<role, text>>).

    ``conv_id`` is the smallest member and names the node together with ``depth``, its number of messages;
    ``parent_conv_id`` (null at the root) names the node one message shorter. ``n_convs`` counts members, ``n_children``
    and ``n_leaves`` the nodes right below and the childless ones in the subtree. ``saved_tokens`` are the code points
    that the members of the subtree's nodes repeat, and ``ends_sha256`` digests the ids that end here."""
    spark = conversations.sparkSession
    ensure_checkpoint_dir(spark)
    staged = new_run_dir(spark, "prefixes")
    schema = "conv_id long, digests binary, chars array<long>"
    conversations.select("conv_id", "messages").mapInPandas(_digested, schema).write.parquet(f"{staged}/digests")
    digested = spark.read.schema(schema).parquet(f"{staged}/digests")
    messages = digested.agg(F.sum(F.size("chars") - 1)).first()[0] or 0
    width = min(SKETCH_CELLS, 4 * messages + 1)
    sketch = spark.sparkContext.broadcast(sketch_digests(digested, width))
    schema += ", alone int"
    digested.mapInPandas(_screened(sketch, width), schema).write.parquet(f"{staged}/screened")
    found = spark.read.schema(schema).parquet(f"{staged}/screened").withColumn("n", F.size("chars") - 1)
    tails = found.where("alone <= n").withColumn("parent", _key("alone - 1"))

    # Depths that may be shared are grouped exactly, by digests alone.
    opening = found.withColumn("depth", F.explode(F.sequence(F.lit(0), F.col("alone") - 1)))
    parent = F.when(F.col("depth") > 0, _key("depth - 1"))
    nodes = opening.select(_key("depth").alias("key"), parent.alias("parent"), "depth", "conv_id").groupBy("key", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")
    ).checkpoint()
    children = nodes.where("depth > 0").select("parent").union(tails.select("parent")).groupBy(F.col("parent").alias("key")).agg(
        F.count("*").alias("n_children")
    )
    nodes = nodes.join(children, "key", "left").fillna(0, ["n_children"]).checkpoint()
    root = nodes.where("depth = 0").first()

    # A conversation stands for the nodes of which it is the smallest member: all from some depth on. Counting each
    # node there alone, sums over the members of a node are sums over its subtree.
    own = nodes.groupBy("conv_id").agg(F.min("depth").alias("first"), F.max((F.col("n_children") == 0).cast("long")).alias("leaf"))
    counted = opening.join(own, "conv_id", "left").withColumn("first", F.coalesce("first", "alone"))
    repeated = F.expr("greatest(0, chars[greatest(first - 1, 0)] - chars[greatest(depth - 1, 0)])")
    leaf = F.when(F.col("alone") <= F.col("n"), 1).otherwise(F.coalesce("leaf", F.lit(0)))
    sums = counted.select(_key("depth").alias("key"), repeated.alias("repeated"), leaf.alias("leaf")).groupBy("key").agg(
        F.sum("leaf").alias("n_leaves"), F.sum("repeated").alias("saved_tokens")
    )
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")), ",")
    ends = (
        found.where("alone > n").groupBy(_key("n").alias("key"), F.floor(F.col("conv_id") / _IDS).alias("part")).agg(ids.alias("ids"))
        .repartition("key").sortWithinPartitions("key", "part").select("key", "ids").mapInPandas(_hashed_ids, "key binary, ends_sha256 string")
    )
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    whole = nodes.join(sums, "key").join(ends, "key", "left").fillna(hashlib.sha256().hexdigest(), ["ends_sha256"])
    root_id = root.conv_id if root else None
    shared = whole.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long")).unionByName(
        _with_parents(whole.where("depth > 0"), nodes, root_id)
    )
    last = F.col("depth") == F.col("n")
    single = _with_parents(tails.select("conv_id", "alone", "n", "parent"), nodes, root_id).withColumn(
        "depth", F.explode(F.sequence("alone", "n"))
    ).select(
        "conv_id", "depth", F.when(F.col("depth") == F.col("alone"), F.col("parent_conv_id")).otherwise(F.col("conv_id")).alias("parent_conv_id"),
        F.lit(1).alias("n_convs"), F.when(last, 0).otherwise(1).alias("n_children"), F.lit(1).alias("n_leaves"), F.lit(0).alias("saved_tokens"),
        F.sha2(F.when(last, F.col("conv_id").cast("string")).otherwise("").cast("binary"), 256).alias("ends_sha256"),
    )
    rows = shared.select(*columns).unionByName(single)
    return rows.select(*[F.col(c) if c == "ends_sha256" else F.col(c).cast("long").alias(c) for c in columns])
