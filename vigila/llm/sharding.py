"""Shards of near-equal size from indivisible groups, by Karmarkar-Karp differencing."""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigila.session import checkpointed
from vigila.sources.tables import scan_table

GROUPS_PER_PART = 8192   # groups that one task differences at a time
PARTS_PER_MERGE = 1024   # partial partitions that one task combines
LOTS = 64                # tasks that number the rows of one shard


def difference(piles: np.ndarray) -> np.ndarray:
    """Combine partial partitions (rows of pile sizes) and return where each row's piles go.

    The two partitions with the largest spread are combined first, the largest piles of one with
    the smallest of the other, until one partition is left.
    """
    n, k = piles.shape
    orders = list(np.argsort(piles, axis=1, kind="stable"))
    sizes = list(np.take_along_axis(piles, np.array(orders), axis=1))
    heap = [(int(s[0] - s[-1]), i) for i, s in enumerate(sizes)]
    heapq.heapify(heap)
    joined = []
    while len(heap) > 1:
        _, a = heapq.heappop(heap)
        _, b = heapq.heappop(heap)
        total = sizes[a] + sizes[b][::-1]
        order = np.argsort(total, kind="stable")
        sizes[a] = sizes[b] = None
        sizes.append(total[order])
        joined.append((a, b))
        orders.append(order)
        heapq.heappush(heap, (int(sizes[-1][0] - sizes[-1][-1]), len(sizes) - 1))
    places = [None] * len(sizes)
    places[-1] = np.arange(k)
    for node in range(len(sizes) - 1, -1, -1):
        at = np.empty(k, dtype=np.int64)
        at[orders[node]] = places[node]
        if node < n:
            places[node] = at
        else:
            a, b = joined[node - n]
            places[a], places[b], places[node] = at, at[::-1], None
    return np.array(places[:n])


def assign_groups(groups: DataFrame, shards: int) -> DataFrame:
    """Add ``shard`` to rows of ``group`` columns and ``weight``, with shard weights as equal as differencing gets them."""
    parts = groups.count() // GROUPS_PER_PART + 1
    keys = [c for c in groups.columns if c != "weight"]
    dealt = groups.withColumn("part", F.pmod(F.xxhash64(*keys), F.lit(parts)))

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(keys, ignore_index=True)
        piles = np.zeros((len(rows), shards), dtype=np.int64)
        piles[:, -1] = rows["weight"]
        return rows.assign(pile=difference(piles)[:, -1])

    schema = dealt.withColumn("pile", F.lit(0).cast("int")).schema
    placed = checkpointed(dealt.groupBy("part").applyInPandas(place, schema))
    sums = placed.groupBy("part", "pile").agg(F.sum("weight").alias("weight"))
    partial = sums.groupBy("part").agg(F.map_from_entries(F.collect_list(F.struct("pile", "weight"))).alias("by_pile"))
    piles = F.array(*[F.coalesce(F.col("by_pile")[i], F.lit(0)).cast("long") for i in range(shards)])
    settled = _settle(partial.select("part", piles.alias("piles")), shards)
    return placed.join(settled, "part").select(*keys, F.get("places", "pile").alias("shard"))


def _settle(partial: DataFrame, shards: int) -> DataFrame:
    """Where each pile of each partial partition goes: ``part, places``; in rounds, each a thousand times smaller."""
    partial = checkpointed(partial)
    if partial.count() <= 1:
        return partial.select("part", F.array(*map(F.lit, range(shards))).alias("places"))

    def combine(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("part", ignore_index=True)
        piles = np.stack(rows["piles"].to_list()).astype(np.int64)
        places = difference(piles)
        total = np.zeros(shards, dtype=np.int64)
        np.add.at(total, places, piles)
        return pd.DataFrame({"part": rows["part"], "parent": rows["parent"], "own": list(places), "total": [total] * len(rows)})

    grouped = partial.withColumn("parent", F.floor(F.col("part") / PARTS_PER_MERGE).cast("long")).groupBy("parent")
    merged = checkpointed(grouped.applyInPandas(combine, "part long, parent long, own array<int>, total array<long>"))
    above = _settle(merged.groupBy("parent").agg(F.first("total").alias("piles")).withColumnRenamed("parent", "part"), shards)
    return (merged.join(above.select(F.col("part").alias("parent"), F.col("places").alias("outer")), "parent")
                  .select("part", F.transform("own", lambda i: F.get("outer", i)).alias("places")))


def shard_documents(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Deal documents into ``shards`` shards with near-equal bytes; equal texts stay together.

    Returns ``doc_id, size, text_crc32, shard, slot``.  A size is the text's UTF-8 bytes plus 16
    for the record; a null text counts as empty.  ``slot`` numbers the rows of a shard from 0
    without gaps, in the order of a hash of ``doc_id``.  Repeated rows each get a slot.  A group of
    equal texts larger than an even share fills its shard alone.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
                       F.xxhash64(text).alias("text_hash"))
    key = ["text_hash", "text_crc32", "size"]
    groups = checkpointed(rows.groupBy(*key).agg(F.sum("size").alias("weight")))
    placed = checkpointed(rows.join(assign_groups(groups, shards), key)
                              .select("doc_id", "size", "text_crc32", F.col("shard").cast("int").alias("shard"),
                                      F.pmod(F.xxhash64("doc_id"), F.lit(LOTS)).alias("lot")))
    counts = placed.groupBy("shard", "lot").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("lot")) - F.col("n")
    inner = F.row_number().over(Window.partitionBy("shard", "lot").orderBy("doc_id", "text_crc32"))
    return (placed.withColumn("inner", inner).join(counts.select("shard", "lot", before.alias("before")), ["shard", "lot"])
                  .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("inner") - 1).cast("long").alias("slot")))


def write_shards(docs: DataFrame, path: str, shards: int = 40) -> None:
    """Write ``docs`` as one folder of Parquet files per shard.  ``doc_id`` must be unique; a column ``shard`` is replaced."""
    placed = shard_documents(docs, shards).select("doc_id", "shard")
    docs.drop("shard").join(placed, "doc_id").write.partitionBy("shard").parquet(path)


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forty shards of the stored documents with near-equal bytes."""
    dealt = shard_documents(scan_table(spark, tables_dir, "documents"))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
