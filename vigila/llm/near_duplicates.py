"""Near-duplicate documents by circulant MinHash."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigila.llm.rows import columns_of
from vigila.llm.shingles import circulant_bands, set_identity, shingle_sets
from vigila.llm.similar_sets import similar_groups
from vigila.session import checkpointed
from vigila.sources.tables import scan_table


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, bands: int = 25, rows: int = 5) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Documents are linked when the Jaccard similarity of their sets of ``width``-word shingles is
    at least ``percent`` hundredths.  ``component_id`` is the smallest ``doc_id`` reachable over
    links and ``kept`` marks the document that has it.

    Null and blank texts have no shingles and stand alone.  Equal texts are always linked.  A row
    without ``doc_id`` is in no group: its ``component_id`` is null and it is kept.  A repeated
    ``doc_id`` gives one row per input row.  Only ``doc_id`` and ``text`` are read.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = checkpointed(docs.mapInArrow(_signatures(width, bands, rows), "doc_id long, unit long, n long, bands array<long>"))
    grouped = signed.where("n > 0 and doc_id is not null")
    units = checkpointed(grouped.groupBy("unit", "n").agg(F.min(F.struct("doc_id", "bands")).alias("one"))
                                .select("unit", "n", "one.doc_id", "one.bands"))

    def load_sets(wanted: DataFrame) -> DataFrame:
        chosen = units.select("unit", "doc_id").join(wanted, "unit", "left_semi")
        texts = docs.join(chosen.select("doc_id"), "doc_id", "left_semi")
        return (texts.mapInArrow(_sets(width), "unit long, shingles array<long>")
                     .join(chosen.select("unit"), "unit", "left_semi").dropDuplicates(["unit"]))

    found = similar_groups(units, load_sets, percent)
    classes = units.select("unit", "doc_id").join(found.withColumnRenamed("id", "unit"), "unit", "left")
    classes = classes.select("unit", "doc_id", F.coalesce("component", "unit").alias("component"))
    lowest = classes.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    labels = classes.join(lowest, "component").select("unit", "component_id")
    alone = F.when(F.col("n") == 0, F.col("doc_id"))
    return (signed.join(labels, "unit", "left")
                  .select("doc_id", F.col("n").alias("n_shingles"),
                          F.when(F.col("doc_id").isNotNull(), F.coalesce(alone, "component_id")).alias("component_id"))
                  .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` without those that are near copies of a document with a smaller ``doc_id``."""
    dropped = near_duplicates(docs, **options).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(columns_of(docs))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the stored documents: three-word shingles, similarity 0.85."""
    return near_duplicates(scan_table(spark, tables_dir, "documents"), width=3, percent=85)


def _signatures(width: int, bands: int, rows: int):
    def sign(batches):
        for batch in batches:
            n, units, keys = [], [], []
            for _, shingles in shingle_sets(batch.column("text"), width):
                n.append(len(shingles))
                units.append(set_identity(shingles))
                keys.append(circulant_bands(shingles, bands, rows) if len(shingles) else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(units, pa.int64()), pa.array(n, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
                names=["doc_id", "unit", "n", "bands"])
    return sign


def _sets(width: int):
    def load(batches):
        for batch in batches:
            units, sets = [], []
            for _, shingles in shingle_sets(batch.column("text"), width):
                units.append(set_identity(shingles))
                sets.append(shingles.view("int64"))
            yield pa.RecordBatch.from_arrays([pa.array(units, pa.int64()), pa.array(sets, pa.list_(pa.int64()))],
                                             names=["unit", "shingles"])
    return load
