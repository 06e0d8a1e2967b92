"""Keyed partial updates, deletes and inserts applied to any table.

A change set has columns ``key``, ``op`` ('update', 'delete', 'insert'),
``seq`` (the order changes apply in) and one nullable column per table
column.  Changes of one key are gathered into a small sorted array and
folded over each affected row with ``aggregate``: an update patches the
non-null change columns, a delete ends the row, an insert starts a new row
(folded over the changes after it).  Rows without changes pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _filled(c: Column, dtype: T.DataType) -> Column:
    ok = c.isNotNull()
    if isinstance(dtype, T.StringType):
        ok = ok & (c != "")
    return ok


def apply_changes(table: DataFrame, changes: DataFrame, key: str, required: list[str]) -> DataFrame:
    """The table after applying ``changes`` keyed on ``key``, in ``seq`` order per key."""
    fields = [f for f in table.schema.fields if f.name != key]
    cols = [f.name for f in fields]
    entry = F.struct(F.col("seq"), F.col("op"), *[F.col(c) for c in cols])
    ops = changes.groupBy(F.col("key").alias(key)).agg(F.array_sort(F.collect_list(entry)).alias("_ops"))

    def fold(start_alive: Column, start: dict, steps: Column) -> Column:
        init = F.struct(start_alive.alias("alive"), *[start[c].alias(c) for c in cols])

        def step(acc, o):
            patched = F.struct(acc["alive"].alias("alive"),
                               *[F.coalesce(o[c], acc[c]).alias(c) for c in cols])
            dead = F.struct(F.lit(False).alias("alive"), *[acc[c].alias(c) for c in cols])
            return (F.when(acc["alive"] & (o["op"] == "update"), patched)
                     .when(o["op"] == "delete", dead)
                     .otherwise(acc))

        return F.aggregate(steps, init, step)

    touched = table.join(ops, key, "left")
    stored_state = fold(F.lit(True), {c: F.col(c) for c in cols}, F.coalesce(F.col("_ops"), F.array().cast(
        ops.schema["_ops"].dataType)))
    kept = (touched.withColumn("_s", stored_state).where(F.col("_s.alive"))
                   .select(key, *[F.col(f"_s.{c}").cast(f.dataType).alias(c) for c, f in zip(cols, fields)]))

    required_ok = F.lit(True)
    for r in required:
        dtype = table.schema[r].dataType
        required_ok = required_ok & _filled(F.col("key") if r == key else F.col(r), dtype)
    inserts = (changes.where((F.col("op") == "insert") & required_ok)
                      .select(F.col("key").alias(key), F.col("seq").alias("_at"), *cols)
                      .join(ops, key))
    later = F.filter(F.col("_ops"), lambda o: o["seq"] > F.col("_at"))
    insert_state = fold(F.lit(True), {c: F.col(c) for c in cols}, later)
    added = (inserts.withColumn("_s", insert_state).where(F.col("_s.alive"))
                    .select(key, *[F.col(f"_s.{c}").cast(f.dataType).alias(c) for c, f in zip(cols, fields)]))
    order = [f.name for f in table.schema.fields]
    return kept.select(*order).unionByName(added.select(*order))
