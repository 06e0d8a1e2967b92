"""Token pieces of documents, packed into training sequences by vector best fit."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from unicodedata import is_normalized

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigila.llm.bpe import ship_vocabulary
from vigila.session import checkpointed
from vigila.sources.tables import scan_table

END_OF_DOCUMENT = 0      # token that closes every document
PIECES_PER_LOT = 8192    # pieces that one task packs at a time
WEIGHTS = (1.0, 0.25, 0.25)  # what free tokens, free document places and free attention cost weigh in the choice of a sequence
_ROWS_AT_ONCE = 1024
_KEPT_WORDS = 1 << 20    # remembered words and parts of texts in each Python worker
_LONG = 64               # characters from which a part is not remembered
_WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


class WordTokens:
    """Token ids of texts, as little-endian 32-bit numbers, by a lower-casing BPE tokenizer with word ends.

    Such a tokenizer drops white space and encodes every word on its own.  So lower-case texts are cut at
    spaces, each distinct part is cut into its words once, and the distinct words of a batch are encoded
    together: a token that ends a word shows where the next one begins.  Texts whose words can't be read
    off their lower-case form are left to the tokenizer as they are.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._ends = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self._ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        special = [regex.escape(token.content) for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._special = regex.compile("|".join(special) or "(?!)")
        self._known: dict[str, bytes] = {}

    def _whole(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4").tobytes()

    def _parts(self, text: str) -> list[str] | None:
        """The parts of a text between spaces in lower case, or None if it holds anything out of the ordinary."""
        lower = text.lower()
        plain = text.isascii() or (is_normalized("NFC", text) and is_normalized("NFC", lower) and "Σ" not in text)
        if not plain or not text.replace("\n", "").isprintable() or self._special.search(text):
            return None
        return lower.split(" ")

    def _learn(self, parts: list[str]) -> None:
        known = self._known
        composed = [part for part in parts if not part.isalpha()]
        split = list(map(_WORD.findall, composed))
        words = list({part for part in parts if part.isalpha()}.union(chain.from_iterable(split)).difference(known))
        for at in range(0, len(words), 1024):
            group = words[at:at + 1024]
            ids = np.array(self._tokenizer.encode_batch_fast([" ".join(group)], add_special_tokens=False)[0].ids, dtype="<u4")
            ends = np.flatnonzero(self._ends[ids]) + 1
            if len(ends) == len(group):
                raw, cuts = ids.tobytes(), [0, *(4 * ends).tolist()]
                known.update(zip(group, map(raw.__getitem__, map(slice, cuts, cuts[1:]))))
            else:
                known.update((word, self._whole(word)) for word in group)
        known.update([(part, b"".join(map(known.__getitem__, own))) for part, own in zip(composed, split)])

    def encode_batch(self, texts: list[str]) -> list[bytes]:
        if len(self._known) > _KEPT_WORDS:
            self._known.clear()
        cut = list(map(self._parts, texts))
        new = list(set(chain.from_iterable(filter(None, cut))).difference(self._known))
        self._learn(new)
        known = self._known.__getitem__
        coded = [self._whole(text) if parts is None else b"".join(map(known, parts)) for text, parts in zip(texts, cut)]
        for part in new:
            if len(part) >= _LONG:
                del self._known[part]
        return coded


@lru_cache(maxsize=2)
def _tokens(name: str) -> WordTokens:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
    return WordTokens(SparkFiles.get(name))


def token_pieces(docs: DataFrame, tokenizer: str, size: int = 2048) -> DataFrame:
    """The tokens of ``docs`` in pieces of at most ``size``: ``doc_id, piece, start, length, tokens``.

    A document is its token ids followed by the closing token; a null text counts as empty, so every
    row has at least one piece.  Only documents longer than ``size`` are cut, into full pieces and a
    last one that may be shorter.  ``tokens`` holds the ids as little-endian 32-bit numbers.
    ``tokenizer`` is the path of a file whose tokenizer treats white space as a break.
    """
    name, closing = ship_vocabulary(docs.sparkSession, tokenizer), np.array([END_OF_DOCUMENT], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _tokens(name).encode_batch
        for batch in batches:
            for first in range(0, len(batch), _ROWS_AT_ONCE):
                rows = batch.slice(first, _ROWS_AT_ONCE)
                coded = [ids + closing for ids in encode([text or "" for text in rows.column("text").to_pylist()])]
                counts = np.array([(len(ids) // 4 + size - 1) // size for ids in coded])
                piece = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                tokens = [ids[at:at + 4 * size] for ids in coded for at in range(0, len(ids), 4 * size)]
                owner = rows.column("doc_id").take(pa.array(np.repeat(np.arange(len(rows)), counts)))
                yield pa.RecordBatch.from_arrays(
                    [owner, pa.array(piece, pa.int32()), pa.array(piece * size, pa.int64()),
                     pa.array([len(t) // 4 for t in tokens], pa.int64()), pa.array(tokens, pa.binary())],
                    names=["doc_id", "piece", "start", "length", "tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, tokens binary")


def best_fit(lengths: np.ndarray, capacity: tuple[int, int, int]) -> np.ndarray:
    """The sequence of each piece; ``lengths`` must fall.

    A sequence has three capacities: tokens, documents, and attention cost, the sum of squared piece
    lengths.  A piece goes where it fits under all three and leaves the smallest weighted residual,
    or else opens a new sequence.
    """
    needs = np.stack([lengths, np.ones_like(lengths), lengths ** 2]).astype(np.float64)
    capacities, smallest = np.array(capacity, dtype=np.float64), needs[:, -1:].max(axis=1, initial=0)
    weights = (np.array(WEIGHTS) / capacities) ** 2
    free, names = np.empty((3, len(lengths))), np.empty(len(lengths), dtype=np.int64)
    placed, used, opened = np.empty(len(lengths), dtype=np.int64), 0, 0
    for k, need in enumerate(needs.T):
        left = free[:, :used] - need[:, None]
        residual = np.where(left.min(axis=0) >= 0, weights @ (left * left), np.inf)
        at = int(residual.argmin()) if used else -1
        if at < 0 or residual[at] == np.inf:
            at, used, opened = used, used + 1, opened + 1
            free[:, at], names[at] = capacities, opened - 1
        free[:, at] -= need
        placed[k] = names[at]
        if (free[:, at] < smallest).any():  # full: the last open sequence takes its place in the arrays
            used -= 1
            free[:, at], names[at] = free[:, used], names[used]
    return placed


def pack_pieces(pieces: DataFrame, size: int = 2048, documents: int | None = None, attention: int | None = None) -> DataFrame:
    """``pieces`` with the ``sequence_id`` they are packed into and their ``offset`` there.

    A sequence takes at most ``size`` tokens, ``documents`` pieces and an attention cost (sum of
    squared lengths) of ``attention``; without the last two only tokens bind.  Pieces are dealt into lots
    that are packed on their own, which leaves at most a few sequences of each lot part empty.  Columns of
    the two names are replaced, repeated rows each get a place.  ``pieces`` needs ``doc_id``, ``piece`` and ``length``; a piece over the limits gets a sequence of its own.
    """
    capacity = (size, documents or size, attention or size * size)
    pieces = pieces.drop("sequence_id", "offset")
    dealt = checkpointed(pieces.withColumn("lot", F.xxhash64("doc_id", "piece")))
    lots = dealt.count() // PIECES_PER_LOT + 1

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], ignore_index=True)
        rows["sequence_id"] = rows["lot"] * PIECES_PER_LOT * 1024 + best_fit(rows["length"].to_numpy(), capacity)
        return rows.assign(offset=rows.groupby("sequence_id")["length"].cumsum() - rows["length"])

    schema = dealt.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema
    return dealt.withColumn("lot", F.pmod("lot", F.lit(lots))).groupBy("lot").applyInPandas(pack, schema).drop("lot")


def training_sequences(pieces: DataFrame) -> DataFrame:
    """The packed sequences themselves: ``sequence_id``, its pieces' ``doc_ids`` and all their ``tokens`` in order.

    ``pieces`` is ``pack_pieces`` of ``token_pieces`` with their tokens.
    """
    inside = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "tokens")))
    return (pieces.groupBy("sequence_id").agg(inside.alias("inside"))
                  .select("sequence_id", F.col("inside.doc_id").alias("doc_ids"),
                          F.aggregate("inside", F.lit(b""), lambda all, one: F.concat(all, one["tokens"])).alias("tokens")))


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All stored documents in as few sequences of 2048 tokens as packing finds, one row per piece."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(scan_table(spark, tables_dir, "documents"), tokenizer)
    packed = pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32")))
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
