"""Nearest vectors by inner product, along shifted Hilbert curves."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigila.functions.ordering import with_positions
from vigila.session import checkpointed
from vigila.sources.tables import scan_table

AXES, BITS = 8, 7        # projected dimensions, and bits of each in a curve key
CURVES = 3               # orderings, each with its own projection and shift
BLOCK = 4096             # neighbouring vectors on a curve that are compared together
QUERY_PACK = 4096        # queries that visit a block together


def hilbert_keys(cells: np.ndarray) -> np.ndarray:
    """Positions along a Hilbert curve of integer cells (one row of ``AXES`` coordinates each)."""
    x = cells.astype(np.int64).T.copy()
    q = 1 << (BITS - 1)
    while q > 1:
        for i in range(AXES):
            high = (x[i] & q) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] ^= np.where(high, q - 1, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, AXES):
        x[i] ^= x[i - 1]
    flip, q = np.zeros(x.shape[1], dtype=np.int64), 1 << (BITS - 1)
    while q > 1:
        flip ^= np.where(x[AXES - 1] & q, q - 1, 0)
        q >>= 1
    x ^= flip
    keys = np.zeros(x.shape[1], dtype=np.int64)
    for bit in range(BITS - 1, -1, -1):
        for i in range(AXES):
            keys = (keys << 1) | ((x[i] >> bit) & 1)
    return keys


def _curve_key(vector: Column, curve: int) -> Column:
    @F.pandas_udf("long")
    def keys(vectors: pd.Series) -> pd.Series:
        found, lengths = np.zeros(len(vectors), dtype=np.int64), np.array([len(v) for v in vectors])
        for length in np.unique(lengths):
            at = np.flatnonzero(lengths == length)
            rows = np.stack(vectors.iloc[at].to_list()).astype(np.float64)
            rng = np.random.default_rng(curve)
            axes, shift = rng.standard_normal((length, AXES)), rng.random(AXES)
            flat = rows / np.linalg.norm(rows, axis=1, keepdims=True) @ axes
            cells = np.clip((flat / 8 + 0.5 + (shift - 0.5) / 4) * (1 << BITS), 0, (1 << BITS) - 1)
            found[at] = hilbert_keys(cells.astype(np.int64))
        return pd.Series(found)
    return keys(vector)


def _best(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each query's k best rows of one block that reach its floor; ties go to the smaller id."""
    if not len(queries) or not len(rows):
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    x, q = np.stack(rows["vector"].to_list()), np.stack(queries["asked"].to_list())
    ids, own, floor = rows["vec_id"].to_numpy(), queries["query_id"].to_numpy(), queries["floor"].to_numpy()
    centre = x.mean(axis=0)
    slack = 1e-12 * np.linalg.norm(q, axis=1) * np.linalg.norm(x, axis=1).max()  # more than rounding can add to a product
    reach = q @ centre + np.linalg.norm(q, axis=1) * np.linalg.norm(x - centre, axis=1).max()
    out = []
    for at in np.array_split(np.flatnonzero(reach >= floor - slack), len(q) // 256 + 1):
        scores = q[at] @ x.T
        scores[own[at][:, None] == ids[None, :]] = -np.inf
        if len(ids) > k:
            floor[at] = np.maximum(floor[at], np.partition(scores, -k, axis=1)[:, -k])
        one, two = np.nonzero((scores >= (floor - slack)[at][:, None]) & (scores > -np.inf))
        exact = np.zeros(len(one))
        for a in range(x.shape[1]):  # one order of addition everywhere, so equal vectors always score the same
            exact += q[at, a][one] * x[two, a]
        found = pd.DataFrame({"query_id": own[at][one], "vec_id": ids[two], "score": exact})
        out.append(found.sort_values(["score", "vec_id"], ascending=[False, True]).groupby("query_id").head(k))
    return pd.concat(out)


def _visit(queries: DataFrame, rows: DataFrame, keys: list[str], k: int) -> DataFrame:
    # Keys must have the same types on both sides, or equal ones are sent to different tasks.
    compare = lambda q, r: _best(q, r, k)
    queries = queries.select(*[F.col(name).alias(name) for name in queries.columns])  # both sides stem from the same rows
    return queries.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInPandas(compare, "query_id long, vec_id long, score double")


def _top(found: DataFrame, k: int) -> DataFrame:
    """The k best rows of each query as one sorted array; every block already sent k at most."""
    by_rank = F.struct((-F.col("score")).alias("down"), "vec_id", "score")
    once = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return once.groupBy("query_id").agg(F.slice(F.array_sort(F.collect_list(by_rank)), 1, k).alias("best"))


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` rows of largest inner product for every query: ``query_id, rank, vec_id, score``.

    Queries are compared first with the neighbouring blocks of several shifted Hilbert orderings.
    The k-th score found there is a floor: blocks whose bounding ball cannot reach it are passed
    over, and the rest are searched, so the answer is exact however little structure the vectors
    have.  Ties go to the smaller ``vec_id``.

    Vectors are compared with those of their own length.  Vectors that are null, zero, or hold null
    or non-finite components take no part.  Repeated rows of one ``vec_id`` count once.
    """
    vector = F.col("embedding").cast("array<double>")
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    kept = vectors.where("vec_id is not null").select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"), is_query.alias("is_query")).where(sound)
    kept = checkpointed(kept.dropDuplicates(["vec_id"]).withColumn("length", F.size("vector")))

    near, blocks = None, None
    for curve in range(CURVES):
        keyed = kept.withColumn("curve_key", _curve_key(F.col("vector"), curve))
        placed = with_positions(keyed, [F.col("length"), F.col("curve_key"), F.col("vec_id")])
        placed = placed.select("vec_id", "vector", "length", "is_query", F.floor((F.col("position") - 1) / (BLOCK // 4)).alias("block"))
        blocks = blocks or placed.withColumn("block", F.floor(F.col("block") / 4))
        asking = placed.where("is_query").select(F.col("vec_id").alias("query_id"), F.col("vector").alias("asked"), "length", F.lit(float("-inf")).alias("floor"),
                                                 F.explode(F.array(F.col("block") - 1, F.col("block"), F.col("block") + 1)).alias("block"))
        found = _visit(asking, placed, ["length", "block"], k)
        near = found if near is None else near.unionAll(found)
    floors = _top(near, k).select("query_id", F.when(F.size("best") >= k, F.get("best", F.lit(k - 1))["score"]).alias("floor"))

    packs = kept.where("is_query").count() // QUERY_PACK + 1
    spans = F.broadcast(blocks.groupBy("length").agg(F.min("block").alias("first"), F.max("block").alias("last")))
    asking = (kept.where("is_query").select(F.col("vec_id").alias("query_id"), "vector", "length").join(floors, "query_id", "left").join(spans, "length")
                  .select("query_id", F.col("vector").alias("asked"), "length", F.coalesce("floor", F.lit(float("-inf"))).alias("floor"),
                          F.pmod(F.xxhash64("query_id"), F.lit(packs)).cast("int").alias("pack"), F.explode(F.sequence("first", "last")).alias("block")))
    rows = blocks.select("vec_id", "vector", "length", "block", F.explode(F.sequence(F.lit(0), F.lit(packs - 1))).alias("pack"))
    return (_top(_visit(asking, rows, ["length", "pack", "block"], k), k)
            .select("query_id", F.posexplode("best").alias("at", "one"))
            .select("query_id", (F.col("at") + 1).cast("int").alias("rank"), "one.vec_id", "one.score"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest stored embeddings of every twentieth one."""
    return nearest_vectors(scan_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
