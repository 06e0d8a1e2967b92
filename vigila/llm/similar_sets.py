"""Groups of similar shingle sets, from banded signatures and exact comparison."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigila.llm.components import connected_components
from vigila.session import checkpointed

SMALL_BUCKET = 16  # members up to which the pairs of a bucket are joined; larger buckets are compared in blocks
BLOCK = 512        # members of a large bucket on each side of a block


def similar_groups(signatures: DataFrame, load_sets: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """Group distinct sets linked by a Jaccard similarity of at least ``percent`` hundredths.

    ``signatures`` holds one row per distinct set: ``unit`` (its identity), ``n`` (its size) and
    ``bands``.  ``load_sets`` takes a frame of units and returns ``unit, shingles`` for them.
    Returns ``id, component`` for the units that have a link.

    Sets that share a band key are candidates.  First every member of a bucket is compared with
    the bucket's most central member, the one whose buckets are largest; that joins a group of
    near copies with as many comparisons as it has members.  Then all candidates that are still in
    different components are compared: every member outside a bucket's largest component with
    every other member.  So no link between candidates that would join two components is missed.
    """
    rows = signatures.select("unit", "n", F.explode("bands").alias("band"))
    shared = rows.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    buckets = checkpointed(rows.join(shared, "band"))
    central = buckets.groupBy("unit").agg(F.sum(F.log("members")).alias("weight"))
    sets = checkpointed(load_sets(central.select("unit")))

    weighed = buckets.join(central, "unit")
    pivots = weighed.groupBy("band").agg(F.max(F.struct("weight", "unit", "n")).alias("pivot"))
    pairs = (buckets.join(pivots, "band").where("unit <> pivot.unit")
                    .where(_sizes_allow(F.col("n"), F.col("pivot.n"), percent))
                    .select(F.greatest("unit", "pivot.unit").alias("a"), F.least("unit", "pivot.unit").alias("b")))
    links = checkpointed(_confirmed(pairs.distinct(), sets, percent))

    found = connected_components(links)
    for find in (_links_of_small_buckets, _links_of_large_buckets):
        late = checkpointed(find(_split_buckets(buckets, found), sets, percent))
        if not late.isEmpty():
            links = links.unionAll(late)
            found = connected_components(links)
    return found


def _split_buckets(buckets: DataFrame, found: DataFrame) -> DataFrame:
    """The members of buckets that hold several components, with their ``component``."""
    labelled = (buckets.join(found.withColumnRenamed("id", "unit"), "unit", "left")
                       .select("band", "unit", "n", "members", F.coalesce("component", "unit").alias("component")))
    split = labelled.groupBy("band").agg(F.min("component").alias("one"), F.max("component").alias("two")).where("one <> two")
    return checkpointed(labelled.join(split.select("band"), "band", "left_semi"))


def _links_of_small_buckets(split: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    small = split.where(F.col("members") <= SMALL_BUCKET)
    others = small.select("band", F.struct("unit", "component", "n").alias("other"))
    pairs = (small.join(others, "band").where("unit < other.unit and component <> other.component")
                  .where(_sizes_allow(F.col("n"), F.col("other.n"), percent))
                  .select(F.col("other.unit").alias("a"), F.col("unit").alias("b")))
    return _confirmed(pairs.distinct(), sets, percent)


def _links_of_large_buckets(split: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links that join the components of large buckets.

    The members outside the largest component and all members are dealt into blocks, and every
    block of the first meets every block of the second in a task of its own.
    """
    large = split.where(F.col("members") > SMALL_BUCKET)
    parts = large.groupBy("band", "component").agg(F.count("*").alias("part"))
    most = parts.groupBy("band").agg(F.max(F.struct("part", "component")).alias("most"))
    told = large.join(most, "band").withColumn("outside", F.col("component") != F.col("most.component"))
    lots = lambda count: F.ceil(count / BLOCK).cast("int")
    of_outside, of_all = lots(F.col("members") - F.col("most.part")), lots(F.col("members"))
    own = lambda count: F.pmod(F.xxhash64("unit"), count).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), count - 1))
    asking = told.where("outside").select("band", "unit", "component", F.lit(True).alias("asks"), own(of_outside).alias("one"), every(of_all).alias("two"))
    asked = told.select("band", "unit", "component", F.lit(False).alias("asks"), every(of_outside).alias("one"), own(of_all).alias("two"))
    # A member on both sides of a block is sent once.
    placed = (asking.unionAll(asked).groupBy(F.xxhash64("band", "one", "two").alias("block"), "unit", "component")
                    .agg(F.bool_or("asks").alias("asks"), F.bool_or(~F.col("asks")).alias("asked")))
    return (placed.join(sets, "unit").select("block", "unit", "component", "asks", "asked", "shingles")
                  .groupBy("block").applyInArrow(_joining_links(percent), "a long, b long").distinct())


def _joining_links(percent: int):
    """Compare the asking sets of a block with the others; one link for every two components that it joins."""
    def compare(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        asks = block["asks"].to_numpy()
        units, shingles = block["unit"].to_numpy(), block["shingles"].combine_chunks()
        parts = np.unique(block["component"].to_numpy(), return_inverse=True)[1]
        sizes = np.diff(shingles.offsets.to_numpy())
        words = np.unique(shingles.flatten().to_numpy(), return_inverse=True)[1]
        sets = np.split(words, np.cumsum(sizes)[:-1])
        asked = np.flatnonzero(block["asked"].to_numpy())
        links = []
        if len(asked):
            held, starts = np.concatenate([sets[i] for i in asked]), np.cumsum(sizes[asked]) - sizes[asked]
            own = np.zeros(len(words), dtype=np.int32)
            for i in np.flatnonzero(asks):
                near = np.minimum(sizes[i], sizes[asked]) * 100 >= np.maximum(sizes[i], sizes[asked]) * percent
                if not (near & (parts[asked] != parts[i])).any():
                    continue
                own[sets[i]] = 1
                common = np.add.reduceat(own[held], starts)
                own[sets[i]] = 0
                linked = asked[common * 100 >= (sizes[i] + sizes[asked] - common) * percent]
                for j in linked[np.unique(parts[linked], return_index=True)[1]]:
                    if parts[j] != parts[i]:
                        links.append((max(units[i], units[j]), min(units[i], units[j])))
                        parts[parts == parts[j]] = parts[i]
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})
    return compare


def _sizes_allow(one, two, percent: int):
    """Whether sets of these sizes can reach the similarity at all."""
    return F.least(one, two) * 100 >= F.greatest(one, two) * percent


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    joined = (pairs.join(sets.select(F.col("unit").alias("a"), F.col("shingles").alias("first")), "a")
                   .join(sets.select(F.col("unit").alias("b"), F.col("shingles").alias("second")), "b"))
    sized = joined.select("a", "b", F.size(F.array_intersect("first", "second")).cast("long").alias("common"),
                          (F.size("first") + F.size("second")).cast("long").alias("total"))
    return sized.where(F.col("common") * 100 >= (F.col("total") - F.col("common")) * percent).select("a", "b")
