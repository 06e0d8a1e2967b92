"""Clean a document corpus and encode it as training data for language models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigila.llm.bpe import default_tokenizer, with_tokens
from vigila.llm.decontamination import drop_contaminated
from vigila.llm.language_id import identify_languages
from vigila.llm.near_duplicates import drop_near_duplicates
from vigila.llm.private_data import redact
from vigila.llm.rows import whole_row
from vigila.session import work_dir
from vigila.sources.tables import scan_table

LEAST_SCORE = 0.4  # documents whose most likely language is less likely than this are rejected


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters or without a likely language; ``lang`` keeps its stored value."""
    told = identify_languages(docs.select("doc_id", "text", "lang", whole_row(docs)))
    return told.where((F.col("lang_pred") != "und") & (F.col("score") >= LEAST_SCORE)).select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents with nearly the same text, keep the one with the smallest ``doc_id``."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return drop_contaminated(docs, scan_table(spark, tables_dir, "benchmark"))


def redact_private_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in texts; all documents stay, with ``n_chars`` of the new text."""
    clean = redact(docs)
    return clean.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else clean


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the token ids of every text, and whether decoding them gives the text back."""
    coded = with_tokens(docs, default_tokenizer())
    return coded.withColumn("round_trip", F.col("decoded_text") == F.coalesce("text", F.lit(""))).drop("decoded_text")


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", keep_uncontaminated),
    ("personal data redaction", redact_private_data),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each stage's result is written and read again."""
    docs = scan_table(spark, tables_dir, "documents")
    folder = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
