"""Language identification by sparse logistic regression on character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigila.llm.rows import row_columns, whole_row
from vigila.sources.tables import scan_table

FEATURES = 1 << 14
ROWS_PER_LANGUAGE = 1500  # labelled documents per language that the classifier is fitted on
LOTS = 64                 # parts in which a language's documents are first chosen from


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of a whole text's 1- to 3-character runs, and how often each occurs."""
    letters = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype=np.uint32)
    run, counts = np.zeros(len(letters), dtype=np.uint32), np.zeros(FEATURES, dtype=np.int64)
    for width in range(min(3, len(letters))):
        run = (run[:len(letters) - width] + letters[width:]) * np.uint32(0x9E3779B1)
        counts += np.bincount(run >> np.uint32(18), minlength=FEATURES)
    used = np.flatnonzero(counts)
    return used, counts[used]


def weighted(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text's TF-IDF features, scaled to length 1."""
    used, counts = ngram_counts(text)
    values = (1 + np.log(counts)) * idf[used]
    return used, values / max(np.sqrt((values ** 2).sum()), 1e-12)


def fit_ftrl(rows: list, classes: int, rate: float = 2.0, l1: float = 0.01, l2: float = 0.1, passes: int = 3) -> np.ndarray:
    """Multinomial logistic weights by follow-the-regularised-leader with an elastic-net penalty.

    ``rows`` holds ``(features, values, class)``.
    """
    z, n = np.zeros((FEATURES, classes)), np.zeros((FEATURES, classes))
    solve = lambda z, n: np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((1 + np.sqrt(n)) / rate + l2))
    for _ in range(passes):
        for used, values, label in rows:
            w = solve(z[used], n[used])
            p = _softmax(values @ w)
            p[label] -= 1
            g = values[:, None] * p
            z[used] += g - (np.sqrt(n[used] + g * g) - np.sqrt(n[used])) / rate * w
            n[used] += g * g
    return solve(z, n)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit(labelled: DataFrame) -> dict | None:
    """Fit languages, IDF weights, classifier weights and temperature to ``doc_id, text, lang``.

    Document frequencies cover every labelled document.  The classifier and its temperature use
    at most ``ROWS_PER_LANGUAGE`` of each language, chosen by a hash of ``doc_id``.  Returns None
    where there is nothing to learn from.
    """
    labelled = labelled.where("lang is not null and text is not null")

    def frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(FEATURES + 1, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                seen[ngram_counts(text)[0]] += 1
                seen[-1] += 1
        yield pd.DataFrame({"feature": np.flatnonzero(seen), "n": seen[seen > 0]})

    found = labelled.select("text").mapInPandas(frequencies, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")).toPandas()
    seen = np.zeros(FEATURES + 1)
    seen[found["feature"]] = found["n"]
    if not seen[-1]:
        return None
    idf = np.log((1 + seen[-1]) / (1 + seen[:-1])) + 1

    # First within lots, so that the last numbering of a common language reads a bounded number of rows.
    order = F.xxhash64("doc_id"), F.col("doc_id")
    lot = F.pmod(F.xxhash64("doc_id"), F.lit(LOTS))
    chosen = labelled.select("doc_id", "lang")
    for keys in (["lang", lot], ["lang"]):
        by_hash = Window.partitionBy(*keys).orderBy(*order)
        chosen = chosen.withColumn("nth", F.row_number().over(by_hash)).where(F.col("nth") <= ROWS_PER_LANGUAGE)

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [weighted(text, idf) for text in batch["text"]]
            yield pd.DataFrame({"lang": batch["lang"], "nth": batch["nth"], "used": [r[0].astype(np.uint16).tobytes() for r in rows],
                                "weights": [r[1].astype(np.float32).tobytes() for r in rows]})

    joined = labelled.select("doc_id", "text").join(chosen, "doc_id")
    sample = joined.mapInPandas(features, "lang string, nth int, used binary, weights binary").toPandas()
    languages = sorted(sample["lang"].unique())
    sample = sample.sort_values(["nth", "lang"], ignore_index=True)
    rows = [(np.frombuffer(u, np.uint16), np.frombuffer(v, np.float32), languages.index(lang))
            for u, v, lang in zip(sample["used"], sample["weights"], sample["lang"])]
    weights = fit_ftrl([r for i, r in enumerate(rows) if i % 5], len(languages)) if len(rows) > 5 else fit_ftrl(rows, len(languages))
    aside = rows[::5]
    scores, truth = np.array([v @ weights[u] for u, v, _ in aside]), np.array([label for *_, label in aside])
    loss = lambda t: -np.log(np.maximum(_softmax(scores / t)[np.arange(len(truth)), truth], 1e-12)).mean()
    return {"languages": languages, "idf": idf, "weights": weights, "temperature": min(np.geomspace(0.02, 5, 60), key=loss)}


def predict(text: Column, model: dict | None) -> Column:
    """``struct<lang, score>`` of a text column; ``und`` and 0 for a text that is null or has no letter."""
    @F.pandas_udf("lang string, score double")
    def languages(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            out = []
            for text in texts:
                if model is None or text is None or not any(map(str.isalpha, text)):
                    out.append(("und", 0.0))
                    continue
                used, values = weighted(text, model["idf"])
                p = _softmax(values @ model["weights"][used] / model["temperature"])
                out.append((model["languages"][int(p.argmax())], float(p.max())))
            yield pd.DataFrame(out, columns=["lang", "score"])
    return languages(text)


def held_out() -> Column:
    """Whether a document is kept out of training: a fifth of all, by checksum of ``doc_id``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def identify_languages(docs: DataFrame) -> DataFrame:
    """``docs`` with ``held_out``, ``lang_pred`` and ``score``, learnt from the documents that aren't held out.

    Null labels teach nothing.  Null ``doc_id`` rows are predicted but not learnt from.  An empty
    table gives an empty result; without any label every text is ``und``.  Input columns with the names
    of the three new ones are replaced.
    """
    model = fit(docs.where(~held_out()).select("doc_id", "text", "lang"))
    seen = docs.select(whole_row(docs), F.coalesce(held_out(), F.lit(False)).alias("held_out"), predict(F.col("text"), model).alias("found"))
    return seen.select(row_columns(docs, held_out=F.col("held_out"), lang_pred=F.col("found.lang"), score=F.col("found.score")))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every stored document."""
    return identify_languages(scan_table(spark, tables_dir, "documents")).select("doc_id", "held_out", "lang_pred", "score")
