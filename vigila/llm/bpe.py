"""Byte-level BPE encoding and decoding by proposing tokens and checking them.

A word's tokens are exactly those of the merge procedure when every adjacent pair stands
unchanged if its two tokens are encoded together.  So a greedy longest match proposes tokens,
the distinct adjacent pairs of a whole batch are looked up at once, and only words with a
failing pair are merged step by step.
"""

from __future__ import annotations

import json
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from vigila.sources.tables import scan_table

_WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_WIDE_SPACE = regex.compile(r" \s|\s ")
_KEPT_WORDS = 1 << 19  # remembered words, and remembered pairs of tokens, in each Python worker
_ROWS_AT_ONCE = 256
_LONG = 64             # characters from which a word is not remembered


def _byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write for the 256 bytes: printable ones stand for themselves."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """A byte-level BPE vocabulary read from a tokenizer's JSON text."""

    def __init__(self, text: str):
        stored = json.loads(text)
        letters = _byte_letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        self.ids = {as_bytes(token): i for token, i in stored["model"]["vocab"].items() if all(c in letters for c in token)}
        self.special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        for content in self.special:
            self.ids.pop(content.encode(), None)
        self.bytes_of = {i: token for token, i in self.ids.items()} | {i: c.encode() for c, i in self.special.items()}
        self.ranks, self.merged = {}, []
        for rank, pair in enumerate(stored["model"]["merges"]):
            left, right = map(as_bytes, pair if isinstance(pair, list) else pair.split(" "))
            self.ranks[self.ids[left], self.ids[right]] = rank
            self.merged.append(self.ids[left + right])
        sizes = defaultdict(lambda: {1, 2, 3})
        for token in self.ids:
            sizes[token[:4]].add(len(token))
        self._sizes = {start: sorted(own, reverse=True) for start, own in sizes.items()}
        self.single = [self.ids[bytes([b])] for b in range(256)]
        self._split = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self._whole: dict[int, bool] = {}
        self._fits: dict[int, bool] = {}
        self._known: dict[str, tuple[int, ...]] = {}
        self._after_space: dict[str, tuple[int, ...]] = {}
        pieces = [self.bytes_of.get(i, b"") for i in range(max(self.bytes_of) + 1)]
        self._lengths = np.array([len(p) for p in pieces])
        self._starts = np.cumsum(self._lengths) - self._lengths
        self._pieces = np.frombuffer(b"".join(pieces), dtype=np.uint8)

    def merge(self, word: bytes) -> list[int]:
        """The exact tokens of one word: the lowest-ranked adjacent pair is merged first, leftmost on ties."""
        tokens = [self.single[b] for b in word]
        if len(tokens) > 256:
            return self._merge_long(tokens)
        rank_of, none = self.ranks.get, len(self.merged)
        ranked = [rank_of(pair, none) for pair in zip(tokens, tokens[1:])]
        while ranked and (best := min(ranked)) < none:
            k = ranked.index(best)
            tokens[k] = self.merged[best]
            del tokens[k + 1], ranked[k]
            if k:
                ranked[k - 1] = rank_of((tokens[k - 1], tokens[k]), none)
            if k < len(ranked):
                ranked[k] = rank_of((tokens[k], tokens[k + 1]), none)
        return tokens

    def _merge_long(self, tokens: list[int]) -> list[int]:
        """The same for very long words, with a heap of pairs over a linked list."""
        import heapq

        after, before, alive = [*range(1, len(tokens)), -1], [-1, *range(len(tokens) - 1)], [True] * len(tokens)
        heap = [(self.ranks[p], k, *p) for k, p in enumerate(zip(tokens, tokens[1:])) if p in self.ranks]
        heapq.heapify(heap)
        while heap:
            rank, k, left, right = heapq.heappop(heap)
            n = after[k]
            if not alive[k] or n < 0 or tokens[k] != left or tokens[n] != right:
                continue
            tokens[k] = self.merged[rank]
            alive[n], after[k] = False, after[n]
            if after[k] >= 0:
                before[after[k]] = k
            for a, b in ((before[k], k), (k, after[k])):
                if a >= 0 and b >= 0 and (pair := (tokens[a], tokens[b])) in self.ranks:
                    heapq.heappush(heap, (self.ranks[pair], a, *pair))
        return [t for t, kept in zip(tokens, alive) if kept]

    def _propose(self, word: bytes) -> list[int]:
        """Greedy longest match, over tokens that merging can reach."""
        found, at = [], 0
        while at < len(word):
            for size in self._sizes.get(word[at:at + 4], (3, 2, 1)):
                token = self.ids.get(word[at:at + size])
                if token is not None and self._is_whole(token):
                    break
            found.append(token)
            at += len(self.bytes_of[token])
        return found

    def _is_whole(self, token: int) -> bool:
        if token not in self._whole:
            self._whole[token] = self.merge(self.bytes_of[token]) == [token]
        return self._whole[token]

    def _learn(self, words: list[str]) -> None:
        """Tokens of new words: proposals whose pairs all fit are right, the others are merged exactly."""
        raw = [w.encode() for w in words]
        proposed = [self._propose(w) for w in raw]
        counts = np.array([len(p) for p in proposed])
        flat = np.fromiter((t for p in proposed for t in p), dtype=np.int64, count=int(counts.sum()))
        owner = np.repeat(np.arange(len(words)), counts)
        inner = owner[1:] == owner[:-1]
        keys, back = np.unique((flat[:-1] * (1 << 32) + flat[1:])[inner], return_inverse=True)
        fits = np.fromiter((self._pair_fits(k) for k in keys.tolist()), dtype=bool, count=len(keys))
        for k in np.unique(owner[1:][inner][~fits[back]]).tolist():
            proposed[k] = self.merge(raw[k])
        self._known.update(zip(words, map(tuple, proposed)))

    def _pair_fits(self, key: int) -> bool:
        if key not in self._fits:
            if len(self._fits) >= _KEPT_WORDS:
                self._fits.clear()
            left, right = key >> 32, key & 0xFFFFFFFF
            self._fits[key] = self.merge(self.bytes_of[left] + self.bytes_of[right]) == [left, right]
        return self._fits[key]

    def _words(self, text: str) -> list[str]:
        """The words and special tokens of a text."""
        words = []
        for piece in self._split.split(text) if self._split else [text]:
            words += [piece] if piece in self.special else _WORD.findall(piece)
        return words

    def _encode_parts(self, parts: list[str]) -> list[tuple[int, ...]]:
        """Tokens of each part of a text; its words are remembered, but for very long ones."""
        split = [self._words(part) for part in parts]
        new = list({w for words in split for w in words}.difference(self._known))
        if plain := [w for w in new if w not in self.special]:
            self._learn(plain)
        known = self._known
        known.update((w, (self.special[w],)) for w in new if w in self.special)
        found = [known[words[0]] if len(words) == 1 else tuple(chain.from_iterable(map(known.__getitem__, words))) for words in split]
        for word in new:
            if len(word) >= _LONG:
                del known[word]
        return found

    def encode_batch(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text; the strings of special tokens become those tokens.

        A single space between two other characters always starts a word, so texts are cut there
        and each distinct part is split and encoded once.  A text where a space touches other white
        space is one part.
        """
        if len(self._known) + len(self._after_space) > _KEPT_WORDS:
            self._known.clear()
            self._after_space.clear()
        known = self._after_space
        cut = [[text] if _WIDE_SPACE.search(text) else text.split(" ") for text in texts]
        new = list(set(chain.from_iterable(parts[1:] for parts in cut)).difference(known))
        known.update(zip(new, self._encode_parts([" " + part for part in new])))
        heads = self._encode_parts([parts[0] for parts in cut])
        found = [np.array([*head, *chain.from_iterable(map(known.__getitem__, parts[1:]))], dtype=np.int32) for head, parts in zip(heads, cut)]
        for part in new:
            if len(part) >= _LONG:
                del known[part]
        return found

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that aren't UTF-8 become replacement characters."""
        if not len(ids):
            return ""
        lengths = self._lengths[ids]
        ends = np.cumsum(lengths)
        at = np.arange(ends[-1]) + np.repeat(self._starts[ids] - ends + lengths, lengths)
        return self._pieces[at].tobytes().decode("utf-8", errors="replace")


@lru_cache(maxsize=2)
def _vocabulary(name: str) -> Vocabulary:
    with open(SparkFiles.get(name), encoding="utf-8") as file:
        return Vocabulary(file.read())


def ship_vocabulary(spark: SparkSession, path: str) -> str:
    """Send a tokenizer file to every executor, and return the name to encode and decode with."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def _coded(vocabulary: str):
    """Add ``token_ids`` and ``decoded_text`` to Arrow batches that hold a ``text``, a few hundred rows at a time."""
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _vocabulary(vocabulary)
        for batch in batches:
            for start in range(0, len(batch), _ROWS_AT_ONCE):
                rows = batch.slice(start, _ROWS_AT_ONCE)
                ids = known.encode_batch([text or "" for text in rows.column("text").to_pylist()])
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                texts = pa.array([known.decode(own) for own in ids], pa.string())
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.ListArray.from_arrays(ends, np.concatenate(ids)), texts],
                                                 names=[*rows.schema.names, "token_ids", "decoded_text"])
    return code


def with_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``docs`` with ``token_ids`` and ``decoded_text``, by the tokenizer file at the path ``tokenizer``.

    Null texts count as empty.  Columns of those two names are replaced; all others, repeated
    rows included, stay as they are.
    """
    docs = docs.drop("token_ids", "decoded_text")
    schema = StructType([*docs.schema.fields, StructField("token_ids", ArrayType(IntegerType())), StructField("decoded_text", StringType())])
    return docs.mapInArrow(_coded(ship_vocabulary(docs.sparkSession, tokenizer)), schema)


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_digests(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Number of tokens and digests of the ids and of the decoded text, for every stored document."""
    docs = scan_table(spark, tables_dir, "documents").select("doc_id", "text")
    coded = with_tokens(docs, tokenizer or default_tokenizer())
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("token_ids", ",").cast("binary"), 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded_text").cast("binary"), 256).alias("decoded_sha256"))
