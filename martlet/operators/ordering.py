"""Running aggregates over a global order without funnelling the rows through one task.

A window with ``orderBy`` and no ``partitionBy`` puts every row in a single partition. Instead:

1. the rows are partitioned by ranges of the order and checkpointed, which fixes the partition each row lies in;
2. each partition is summarised (one row per partition), the summaries' exclusive prefix is computed
   over that table and broadcast back (its size is the number of partitions, not the data);
3. a window within each partition adds the running value inside it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlet.sources.workspace import ensure_checkpoint_dir

_RANGE = "__range"
_AGGS = {"sum": F.sum, "max": F.max}


def running_aggregates(
    df: DataFrame,
    order_cols: list[str],
    values: dict[str, tuple[str | Column, str]],
    inclusive: bool = True,
    partitions: int | None = None,
) -> DataFrame:
    """Add one column per entry of ``values``: ``name -> (value column, 'sum' | 'max')``.

    The result for a row aggregates ``value`` over all rows before it in ``order_cols`` order
    (and the row itself when ``inclusive``). Order columns must identify rows uniquely and be
    non-null. Sums of nothing are 0; maxima of nothing are null.
    """
    for _, how in values.values():
        if how not in _AGGS:
            raise ValueError(f"unsupported running aggregate {how!r}")
    ensure_checkpoint_dir(df.sparkSession)
    value_cols = [(F.col(c) if isinstance(c, str) else c).alias(f"__v_{name}") for name, (c, _) in values.items()]
    ranged = df.select("*", *value_cols).repartitionByRange(*([partitions] if partitions else []), *order_cols)
    ranged = ranged.withColumn(_RANGE, F.spark_partition_id()).checkpoint()
    totals = ranged.groupBy(_RANGE).agg(*[_AGGS[how](f"__v_{name}").alias(f"__t_{name}") for name, (_, how) in values.items()])
    before = Window.orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        _RANGE, *[_AGGS[how](f"__t_{name}").over(before).alias(f"__o_{name}") for name, (_, how) in values.items()]
    )
    upto = Window.partitionBy(_RANGE).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow if inclusive else -1
    )
    out_cols = []
    for name, (_, how) in values.items():
        inside, offset = _AGGS[how](f"__v_{name}").over(upto), F.col(f"__o_{name}")
        if how == "sum":
            out_cols.append((F.coalesce(offset, F.lit(0)) + F.coalesce(inside, F.lit(0))).alias(name))
        else:
            out_cols.append(F.greatest(offset, inside).alias(name))
    return ranged.join(F.broadcast(offsets), _RANGE, "left").select(*df.columns, *out_cols)
