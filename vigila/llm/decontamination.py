"""Find benchmark passages in training documents, and remove the documents or words they spoil."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigila.llm.rows import columns_of
from vigila.llm.words import folded_words, plain_words
from vigila.session import checkpointed
from vigila.sources.tables import scan_table

# A hash set is broadcast up to this many windows (about 16 bytes each); beyond it, the join is shuffled.
BROADCAST_WINDOWS = 1_000_000


def _window_key(words, start, width: int):
    """A hash of a window's first and last words and two between, enough to find candidates."""
    picked = sorted({0, (width - 1) // 3, 2 * (width - 1) // 3, width - 1})
    return F.xxhash64(*[F.get(words, start + k) for k in picked])


def benchmark_windows(items: DataFrame, width: int) -> DataFrame:
    """Distinct ``item_id, width, words`` of every window; a shorter item is one window."""
    split = items.select(F.col("item_id").cast("string").alias("item_id"), plain_words(F.col("text")).alias("all"))
    sized = split.where(F.size("all") > 0).withColumn("width", F.least(F.size("all"), F.lit(width)))
    starts = F.sequence(F.lit(1), F.size("all") - F.col("width") + 1)
    return (sized.select("item_id", "width", F.explode(F.transform(starts, lambda i: F.slice("all", i, F.col("width")))).alias("words"))
                 .distinct())


def contamination(docs: DataFrame, items: DataFrame, width: int = 13, percent: int = 5) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_hit, items, contaminated``.

    Every run of ``width`` consecutive words of a benchmark item is a window; an item with fewer
    words is one window.  A document's word is hit when any occurrence of a window covers it.
    ``items`` are the sorted ids of items with occurring windows, and a document is contaminated
    when at least ``percent`` hundredths of its words are hit.

    Null and blank texts have no words and are clean; items without words match nothing.  Rows
    without ``doc_id`` are reported as clean.  Rows that repeat a ``doc_id`` are judged by all
    hits of that id.  Only ``doc_id``, ``text`` and ``item_id`` are read.
    """
    windows = checkpointed(benchmark_windows(items, width))
    widths = sorted(r["width"] for r in windows.select("width").distinct().collect())  # at most `width` numbers
    small = windows.count() <= BROADCAST_WINDOWS
    folded = docs.select("doc_id", folded_words(F.col("text")).alias("words"))
    spots = docs.select("doc_id", F.lit(0).alias("start"), F.lit(0).alias("width")).limit(0)
    for w in widths:
        own = windows.where(F.col("width") == w).select(F.transform("words", F.upper).alias("words"))
        keys = own.select(_window_key("words", F.lit(0), w).alias("key")).distinct()
        starts = F.when(F.size("words") >= w, F.sequence(F.lit(0), F.size("words") - w))
        every = folded.select("doc_id", F.posexplode_outer(F.transform(starts, lambda i: _window_key("words", i, w))).alias("start", "key"))
        spots = spots.unionAll(every.join(F.broadcast(keys) if small else keys, "key", "left_semi")
                                    .select("doc_id", "start", F.lit(w).alias("width")))
    found = checkpointed(spots.where("doc_id is not null").distinct())

    texts = docs.join(found.select("doc_id").distinct(), "doc_id", "left_semi").select("doc_id", plain_words(F.col("text")).alias("words"))
    spans = texts.join(found, "doc_id").select("doc_id", "start", "width", F.slice("words", F.col("start") + 1, F.col("width")).alias("words"))
    sure = checkpointed(spans.join(windows, ["width", "words"]).select("doc_id", "start", "width", "item_id").distinct())

    earlier = Window.partitionBy("doc_id").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    ends = sure.groupBy("doc_id", "start").agg(F.max(F.col("start") + F.col("width")).alias("end"))
    fresh = F.col("end") - F.greatest("start", F.coalesce("reached", F.lit(0)))
    covered = (ends.withColumn("reached", F.max("end").over(earlier))
                   .groupBy("doc_id").agg(F.sum(F.greatest(fresh, F.lit(0))).cast("long").alias("n_hit")))
    named = (sure.select("doc_id", "item_id").distinct()
                 .groupBy("doc_id").agg(F.array_sort(F.collect_list("item_id")).alias("items")))
    counted = folded.select("doc_id", F.size("words").cast("long").alias("n_words"))
    hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return (counted.join(covered.join(named, "doc_id"), "doc_id", "left")
                   .select("doc_id", "n_words", hit.alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))
                   .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * 100 >= F.col("n_words") * percent)))


def drop_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, unchanged."""
    spoilt = contamination(docs, items, **options).where("contaminated").select("doc_id").distinct()
    return docs.join(spoilt, "doc_id", "left_anti").select(columns_of(docs))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every stored document is taken from the benchmark table."""
    found = contamination(scan_table(spark, tables_dir, "documents"), scan_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")
