"""Upload ingest as a Structured Streaming job.

Manifest rows and landed files arrive as two file streams; each micro-batch
(``foreachBatch``) records what landed in the store and then decides every
batch that can already be decided the way the one-shot ingest would:

* a batch with a bad manifest, or for an area-week already stored, is
  decided at once;
* otherwise a batch waits for its file, and also waits while an earlier
  submitted batch of the same area-week still waits, so competing uploads
  are settled in submission order.

``finish`` decides whatever is still waiting (a missing file rejects its
batch).  Progress is the streaming checkpoint plus the store itself: landed
rows and decisions are appended only when absent, so replaying a
micro-batch or restarting changes nothing.  No watermark is used: late
uploads for old weeks are kept and relabel their year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigila import schemas
from vigila.operators import uploads as U
from vigila.plans import ingest as I
from vigila.sources.store import TableStore

LANDED_BATCHES = "landed_batches"
LANDED_FILES = "landed_files"
STREAM_TABLES = {**schemas.STORE_TABLES, LANDED_BATCHES: schemas.UPLOAD_BATCHES, LANDED_FILES: schemas.UPLOAD_FILES}


def stream_store(spark: SparkSession, root: str) -> TableStore:
    return TableStore(spark, root, STREAM_TABLES)


def _land(store: TableStore, batches: DataFrame, files: DataFrame) -> None:
    """Append landed manifest rows and files that the store does not hold yet."""
    new_batches = batches.dropDuplicates(["batch_id"]).join(
        store.read(LANDED_BATCHES).select("batch_id"), "batch_id", "left_anti")
    new_files = files.dropDuplicates(["file_name", "landed_at", "body"]).join(
        store.read(LANDED_FILES).select("file_name", "landed_at", "body"), ["file_name", "landed_at", "body"],
        "left_anti")
    store.publish(appends={LANDED_BATCHES: new_batches, LANDED_FILES: new_files})


def decidable(store: TableStore, shapes: DataFrame, final: bool) -> DataFrame:
    """Landed, undecided batches that can be decided now (all of them when ``final``)."""
    waiting = store.read(LANDED_BATCHES).join(store.read("ingest_log").select("batch_id"), "batch_id", "left_anti")
    if final:
        return waiting
    years = F.col("year").isin(I.years_of(waiting))  # only these years can hold area-weeks of waiting batches
    stored = U.stored_area_weeks(store.read("case_records").where(years), store.read("population").where(years))
    m = U.manifest_errors(waiting, shapes).join(stored.withColumn("_stored", F.lit(True)),
                                                ["area", "year", "week"], "left")
    landed = store.read(LANDED_FILES).select("file_name").distinct().withColumn("_landed", F.lit(True))
    m = m.join(landed, "file_name", "left").withColumn("_order", F.struct("submitted_at", "batch_id"))
    contested = F.col("error").isNull() & F.col("_stored").isNull()
    blockers = (m.where(contested & F.col("_landed").isNull())
                 .groupBy("area", "year", "week").agg(F.min("_order").alias("_blocker")))
    m = m.join(blockers, ["area", "year", "week"], "left")
    ready = (~contested) | (F.col("_landed").isNotNull()
                            & (F.col("_blocker").isNull() | (F.col("_order") < F.col("_blocker"))))
    ids = m.where(ready).select("batch_id")
    return waiting.join(ids, "batch_id", "left_semi")


def process(store: TableStore, shapes: DataFrame, responses: DataFrame, final: bool = False) -> None:
    """Decide and ingest every batch that can be decided now."""
    ready = decidable(store, shapes, final)
    if ready.isEmpty():
        return
    files = store.read(LANDED_FILES).join(ready.select("file_name").distinct(), "file_name", "left_semi")
    I.ingest(store, ready, files, shapes, responses)


def start(spark: SparkSession, store: TableStore, batches_inbox: str, files_inbox: str, shapes: DataFrame,
          responses: DataFrame, checkpoint: str, files_per_trigger: int = 1):
    """Start the stream over the two inboxes; runs until every landed file is processed."""
    b = (spark.readStream.schema(schemas.UPLOAD_BATCHES).option("maxFilesPerTrigger", files_per_trigger)
              .parquet(batches_inbox).withColumn("_kind", F.lit("batch")))
    f = (spark.readStream.schema(schemas.UPLOAD_FILES).option("maxFilesPerTrigger", files_per_trigger)
              .parquet(files_inbox).withColumn("_kind", F.lit("file")))
    both = b.unionByName(f, allowMissingColumns=True)

    def each(micro: DataFrame, epoch_id: int) -> None:
        batch_cols = [c.name for c in schemas.UPLOAD_BATCHES.fields]
        file_cols = [c.name for c in schemas.UPLOAD_FILES.fields]
        micro = micro.persist()
        _land(store, micro.where(F.col("_kind") == "batch").select(*batch_cols),
              micro.where(F.col("_kind") == "file").select(*file_cols))
        micro.unpersist()
        process(store, shapes, responses)

    return (both.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
                .trigger(availableNow=True).start())


def finish(store: TableStore, shapes: DataFrame, responses: DataFrame) -> DataFrame:
    """Decide every batch still waiting (its file never landed) and return all decisions."""
    process(store, shapes, responses, final=True)
    return store.read("ingest_log").select(*I.DECISION_COLUMNS)

