"""Numbering rows in a total order without funnelling them through one task.

A window with ORDER BY and no PARTITION BY moves every row into a single
partition.  ``with_positions`` instead range-partitions and sorts the rows,
checkpoints that layout so it cannot change on recomputation or executor loss,
counts the rows of each partition (one number per partition, collected), and
adds each partition's starting offset to its local row index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigila.session import checkpointed

# monotonically_increasing_id puts the partition index above bit 33.
_LOCAL_BITS = 33


def with_positions(df: DataFrame, order: list[Column], name: str = "position",
                   partitions: int | None = None, cache_input: bool = False) -> DataFrame:
    """Add a 1-based ``name`` column numbering rows in ``order``.

    ``order`` must be a total order (end it with a unique key) for positions
    to be reproducible.  ``cache_input`` keeps an expensive input in memory
    while its range bounds are sampled and its layout is written; a plain
    scan is cheaper to read twice.
    """
    source = df.persist() if cache_input else df
    # Without a fixed count, adaptive execution may merge small neighbouring ranges; merged
    # ranges stay contiguous, so the order across partitions is kept.
    ranged = source.repartitionByRange(partitions, *order) if partitions else source.repartitionByRange(*order)
    laid_out = checkpointed(ranged.sortWithinPartitions(*order))
    if cache_input:
        source.unpersist()
    tagged = laid_out.withColumn("_mid", F.monotonically_increasing_id())
    counts = (tagged.groupBy(F.shiftright("_mid", _LOCAL_BITS).alias("_pid"))
                    .agg(F.count(F.lit(1)).alias("_n"))
                    .collect())
    sizes = {row["_pid"]: row["_n"] for row in counts}
    offsets, running = [], 0
    for pid in range(max(sizes, default=-1) + 1):
        offsets.append(running)
        running += sizes.get(pid, 0)
    if not offsets:
        return tagged.drop("_mid").withColumn(name, F.lit(None).cast("bigint"))
    offset = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]),
                          (F.shiftright("_mid", _LOCAL_BITS) + 1).cast("int"))
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    return tagged.withColumn(name, offset + local + 1).drop("_mid")


def with_totals_before(df: DataFrame, order: list[Column], value: str, name: str = "before") -> DataFrame:
    """Add the sum of ``value`` over all rows that come earlier in ``order``, which must be a total order.

    Only one sum per partition reaches the driver process.
    """
    laid_out = checkpointed(df.repartitionByRange(*order).sortWithinPartitions(*order))
    tagged = laid_out.withColumn("_mid", F.monotonically_increasing_id()).withColumn("_pid", F.shiftright("_mid", _LOCAL_BITS))
    sums = {row["_pid"]: row["_n"] for row in tagged.groupBy("_pid").agg(F.sum(value).alias("_n")).collect()}
    starts, running = [], 0
    for pid in range(max(sums, default=-1) + 1):
        starts.append(running)
        running += sums.get(pid, 0)
    start = F.element_at(F.array(*[F.lit(n).cast("bigint") for n in starts or [0]]), (F.col("_pid") + 1).cast("int"))
    inside = F.sum(value).over(Window.partitionBy("_pid").orderBy("_mid").rowsBetween(Window.unboundedPreceding, 0)) - F.col(value)
    return tagged.withColumn(name, start + inside).drop("_mid", "_pid")
