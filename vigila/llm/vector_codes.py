"""Short codes for vectors: each quarter of a vector is replaced by the nearest entry of a codebook."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigila.session import checkpointed
from vigila.sources.tables import scan_table

PARTS, ENTRIES, ROUNDS = 4, 256, 4
SCALE = 1024
LIMIT = 1 << 28          # scaled components beyond it count as it, so that distances stay exact in 64 bits
LEAVES = 1024            # distinct parts whose distances are held at once


def nearest_entries(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index and squared distance of each part's nearest codebook entry; ties go to the lower index.

    ``parts`` are distinct and in lexicographic order, the leaves of a trie with one level per
    dimension.  The trie is walked depth first in runs of neighbouring leaves.  A node's distances to
    all entries, summed over its dimensions so far, are worked out once for every leaf below it.
    """
    index, distance = np.empty(len(parts), dtype=np.int64), np.empty(len(parts), dtype=np.int64)
    for first in range(0, len(parts), LEAVES):
        run = parts[first:first + LEAVES]
        starts_node = np.zeros(len(run), dtype=bool)
        starts_node[0] = True
        node, summed = np.zeros(len(run), dtype=np.int64), np.zeros((1, len(book)), dtype=np.int64)
        for depth in range(parts.shape[1]):
            starts_node[1:] |= run[1:, depth] != run[:-1, depth]
            heads = np.flatnonzero(starts_node)
            step = run[heads, depth][:, None] - book[None, :, depth]
            summed = summed[node[heads]] + step * step
            node = np.cumsum(starts_node) - 1
        best = summed.argmin(axis=1)[node]
        index[first:first + LEAVES], distance[first:first + LEAVES] = best, summed[node, best]
    return index, distance


def _coded(vectors: np.ndarray, books: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each part position: the distinct parts, how often each occurs, its place for every vector, its entry and distance."""
    for at, book in enumerate(books):
        width = book.shape[1]
        parts, back, counts = np.unique(vectors[:, at * width:(at + 1) * width], axis=0, return_inverse=True, return_counts=True)
        yield parts, counts, back.reshape(-1), *nearest_entries(parts, book)


def _moved(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with every used entry at the floored mean of its parts."""
    width = books.shape[2]

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at, (parts, counts, _, entry, _) in enumerate(_coded(np.stack(batch["scaled"].to_list()), books)):
                total = np.zeros((len(books[at]), width), dtype=np.int64)
                np.add.at(total, entry, parts * counts[:, None])
                n = np.bincount(entry, weights=counts, minlength=len(total)).astype(np.int64)
                used = np.flatnonzero(n)
                yield pd.DataFrame({"part": at, "entry": used, "n": n[used], "total": list(total[used])})

    found = vectors.select("scaled").mapInPandas(sums, "part int, entry int, n long, total array<long>")
    summed = found.groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.get("total", F.lit(i))) for i in range(width)]).alias("total"))
    moved = books.copy()
    for row in summed.collect():  # at most one row per codebook entry
        moved[row.part, row.entry] = np.array(row.total, dtype=np.int64) // row.n
    return moved


def vector_codes(vectors: DataFrame) -> DataFrame:
    """``vectors`` as codes: ``vec_id, code, error, label_error, codebooks_sha256``.

    Components are scaled by 1024 and floored, and vectors are cut into four equal parts.  The parts of
    the 256 smallest ``vec_id`` are the first codebook entries; four rounds move every entry to the
    floored mean of the parts nearest to it.  ``code`` has two hex digits for each part's entry,
    ``error`` is the squared distance lost, and ``label_error`` its sum over all rows of the same ``label``.

    Rows without ``vec_id`` and vectors that are null, hold null or non-finite components, or can't be
    cut into four equal parts are left out.  Vectors of different lengths have codebooks of their own.  Scaled
    components are held to 2^28 in size.  Repeated rows are coded each.
    """
    scaled = F.transform("embedding", lambda x: F.floor(F.greatest(F.lit(-LIMIT), F.least(F.lit(LIMIT), x.cast("double") * SCALE))).cast("long"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = checkpointed(vectors.where("vec_id is not null").where(sound).where((F.size("embedding") > 0) & (F.size("embedding") % PARTS == 0))
                               .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").alias("label"), scaled.alias("scaled")))
    coded = kept.select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error"), F.lit("").alias("codebooks_sha256")).limit(0)
    for row in kept.select(F.size("scaled").alias("length")).distinct().orderBy("length").collect():
        coded = coded.unionAll(_code_length(kept.where(F.size("scaled") == row.length), row.length))
    coded = checkpointed(coded)
    sums = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of")
    return (coded.join(sums, F.col("label").eqNullSafe(F.col("of")))
                 .select("vec_id", "code", "error", "label_error", "codebooks_sha256"))


def _code_length(vectors: DataFrame, length: int) -> DataFrame:
    """Codes of vectors that all have ``length`` components."""
    first = vectors.orderBy("vec_id", "scaled").limit(ENTRIES).collect()
    books = np.array([row.scaled for row in first], dtype=np.int64).reshape(-1, PARTS, length // PARTS).transpose(1, 0, 2).copy()
    for _ in range(ROUNDS):
        books = _moved(vectors, books)
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()

    def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            digits, error = np.zeros(len(batch), dtype=object), np.zeros(len(batch), dtype=np.int64)
            digits[:] = ""
            for _, _, back, entry, distance in _coded(np.stack(batch["scaled"].to_list()), books):
                digits += np.array([f"{e:02x}" for e in range(ENTRIES)], dtype=object)[entry[back]]
                error += distance[back]
            yield batch.drop(columns="scaled").assign(code=digits, error=error, codebooks_sha256=digest)

    label = vectors.schema["label"].dataType.simpleString()
    return vectors.mapInPandas(code, f"vec_id long, label {label}, code string, error long, codebooks_sha256 string")


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four-byte codes of all stored embeddings, with the error of each and of its label."""
    return vector_codes(scan_table(spark, tables_dir, "embeddings"))
