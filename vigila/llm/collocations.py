"""Phrases whose words stand together more often than chance, counted in whole corpora."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigila.session import checkpointed
from vigila.sources.tables import scan_table

LONGEST = 5                    # words of the longest phrase
BOOK = 65_534                  # most common words, which travel as 16-bit codes; others are spelled
END, SPELLED = 65_534, 65_535  # codes of a piece's end and of a spelled word
SIEVE_BITS = 1 << 24           # size of the filter that tells rare words from those to be spelled
ROUTED_BY = 3                  # leading words that choose where longer phrases are counted
WINDOWS_PER_LOT = 1_000_000
_BYTES_AT_ONCE = 3 << 20
_KEPT_COUNTS = 300_000
_BREAK = b"\xff"               # a byte that no UTF-8 text holds

# A-Z in lower case; . , ; : ! ? and line breaks end a piece.
_FOLD = bytes(0xFF if b in b".,;:!?\n\x0b\x0c\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))


def _words(texts: list[str]) -> list[bytes]:
    """The words of texts in order, with a break after every piece."""
    return "\n".join([*texts, ""]).encode().translate(_FOLD).replace(_BREAK, b" \xff ").split()


def _by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, list[str]]]:
    """Texts of one language at a time, a few megabytes together."""
    texts, sizes = defaultdict(list), Counter()
    for language, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
        texts[language].append(text)
        sizes[language] += len(text)
        if sizes[language] > _BYTES_AT_ONCE:
            yield language, texts.pop(language)
            del sizes[language]
    yield from texts.items()


def count_words(docs: DataFrame) -> DataFrame:
    """Occurrences of every word in every language: ``lang, word, n``."""
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = defaultdict(Counter)

        def flush() -> Iterator[pa.RecordBatch]:
            for language, own in found.items():
                own.pop(_BREAK, None)
                yield pa.RecordBatch.from_arrays([pa.array([language] * len(own), pa.string()), pa.array([word.decode() for word in own], pa.string()),
                                                  pa.array(list(own.values()), pa.int64())], names=["lang", "word", "n"])
            found.clear()

        for batch in batches:
            for language, texts in _by_language(batch):
                found[language].update(_words(texts))
                if sum(map(len, found.values())) > _KEPT_COUNTS:
                    yield from flush()
        yield from flush()

    return docs.mapInArrow(counts, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def _sieve(common: DataFrame) -> bytes:
    """A bit for every frequent word, at a place that its checksum gives; some rare words find a set bit, too."""
    place = F.pmod(F.crc32(F.col("word").cast("binary")), F.lit(SIEVE_BITS))
    bits = common.select(F.shiftright(place, 6).alias("at"), F.expr("shiftleft(1L, CAST(pmod(crc32(CAST(word AS BINARY)), 64) AS INT))").alias("bit"))
    sieve = np.zeros(SIEVE_BITS // 64, dtype="<i8")
    for row in bits.groupBy("at").agg(F.bit_or("bit").alias("bits")).collect():  # at most one row per 64 bits
        sieve[row.at] = row.bits
    return sieve.tobytes()


class _Codes(dict):
    """Numbers of words: codes of the book, a new number for every other word that may be frequent, a break for the rest."""

    def __init__(self, book: list[str], sieve: bytes):
        super().__init__((word.encode(), code) for code, word in enumerate(book))
        self[_BREAK] = -1
        self._sieve, self.spelled = sieve, []

    def __missing__(self, word: bytes) -> int:
        place = zlib.crc32(word) % SIEVE_BITS
        if not self._sieve[place >> 3] >> (place & 7) & 1:
            return -1
        self.spelled.append(word)
        self[word] = number = SPELLED + len(self.spelled)
        return number


def _routed(windows: np.ndarray, routing: np.ndarray, leading: int, lots: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Distinct windows with their counts, lot by lot; the ``leading`` words choose the lot.

    The windows of a lot are in the order of their words, so that they take less room when they are compressed.
    """
    mix = np.zeros(len(windows), dtype=np.uint64)
    for k in range(windows.shape[1]):
        mix = (mix ^ routing[windows[:, k]]) * np.uint64(0x9E3779B97F4A7C15)
        mix ^= mix >> np.uint64(29)
        if k == leading - 1:
            lot = mix % np.uint64(lots)
    low = (windows + 1).astype(np.uint64) & np.uint64((1 << 21) - 1)  # numbers beyond 21 bits only leave repeated windows apart
    keys = [lot << np.uint64(42) | low[:, 0] << np.uint64(21) | low[:, 1]]
    if windows.shape[1] > 2:
        keys.insert(0, low[:, 2] << np.uint64(42) | low[:, 3] << np.uint64(21) | low[:, 4])
    order = np.lexsort(keys)
    windows, lot = windows[order], lot[order]
    heads = np.flatnonzero(np.r_[True, (windows[1:] != windows[:-1]).any(axis=1)]) if len(windows) else np.zeros(0, dtype=np.int64)
    counts, windows, lot = np.diff(np.r_[heads, len(order)]), windows[heads], lot[heads]
    cuts = np.flatnonzero(np.r_[True, lot[1:] != lot[:-1], True]) if len(lot) else [0]
    for low, high in zip(cuts, cuts[1:]):
        yield int(lot[low]), windows[low:high], counts[low:high]


def _squeezed(codes: np.ndarray) -> bytes:
    """16-bit codes, compressed with their low bytes first and then their high bytes, which vary little."""
    return zlib.compress(codes.view(np.uint8).reshape(-1, 2).T.tobytes(), 1)


def _unsqueezed(packed: bytes, length: int) -> np.ndarray:
    """The codes again, one row for each word of the windows."""
    return np.frombuffer(zlib.decompress(packed), np.uint8).reshape(2, -1).T.copy().view("<u2").reshape(length, -1)


def _windows(docs: DataFrame, book: list[str], sieve: bytes, lots: int) -> DataFrame:
    """Where each word starts a phrase, the words from there: packed by language, length and lot.

    A word too rare for any phrase ends the windows before it.  Pairs are routed by both words and longer windows by their first three, so that even a pair that
    holds a large share of all places is counted in many tasks.  Repeated windows travel once, with a count.
    """
    shared = docs.sparkSession.sparkContext.broadcast((book, sieve))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language, texts in _by_language(batch):
                codes = _Codes(*shared.value)
                ids = np.fromiter(map(codes.__getitem__, _words(texts)), dtype=np.int32)
                routing = np.r_[np.arange(SPELLED + 1), [zlib.crc32(w) + (1 << 32) for w in codes.spelled], [0]].astype(np.uint64)
                windows = np.full((len(ids), LONGEST), -1, dtype=np.int32)
                windows[:, 0] = ids
                for k in range(1, LONGEST):
                    windows[:-k, k] = np.where(windows[:-k, k - 1] >= 0, ids[k:], -1)
                rows = []
                for length, leading in ((2, 2), (LONGEST, ROUTED_BY)):
                    for lot, own, counts in _routed(windows[windows[:, leading - 1] >= 0, :length], routing, leading, lots):
                        flat = own.T.reshape(-1)
                        coded = np.where(flat < 0, END, np.minimum(flat, SPELLED)).astype("<u2")
                        rows.append((language, length, lot, _squeezed(coded), counts.astype("<u4").tobytes(),
                                     [codes.spelled[i - SPELLED - 1] for i in flat[flat > SPELLED].tolist()]))
                columns = zip(*rows) if rows else [[]] * 6
                kinds = [pa.string(), pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.binary())]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                                 names=["lang", "length", "lot", "codes", "counts", "spelled"])

    return docs.mapInArrow(pack, "lang string, length int, lot long, codes binary, counts binary, spelled array<binary>")


def frequent_prefixes(windows: np.ndarray, counts: np.ndarray, least: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Prefixes that begin windows at least ``least`` times: their length, a pointer to one window of each, and the counts.

    Multikey three-way quicksort: every part of the pointers is split by one word into those before,
    equal to and after a pivot.  Equal parts go on to the next word, and their sizes are the counts; parts
    that are too small are given up at once.  Pointers carry the number of their part instead of
    being moved, so all parts are split together.  ``windows`` end at the first negative number.
    Pointers start in random order, as a part's last one gives its pivot: sorted windows would else be split one by one.
    """
    pointers, part = np.random.default_rng(0).permutation(len(windows)), np.zeros(len(windows), dtype=np.int64)
    for depth in range(windows.shape[1]):
        live = windows[pointers, depth] >= 0
        pointers, part = pointers[live], part[live]
        equal, below = [], 0
        while len(pointers):
            keys = windows[pointers, depth]
            pivots = np.empty(int(part.max()) + 1, dtype=keys.dtype)
            pivots[part] = keys
            split = 3 * part + np.sign(keys - pivots[part]) + 1
            sizes = np.bincount(split, weights=counts[pointers])
            kept = sizes >= least
            number = np.cumsum(kept) - 1
            live = kept[split]
            pointers, split = pointers[live], split[live]
            done = split % 3 == 1
            equal.append((pointers[done], number[split[done]] + below))
            below += int(kept.sum())
            pointers, part = pointers[~done], number[split[~done]]
        pointers = np.concatenate([p for p, _ in equal]) if equal else pointers
        part = np.unique(np.concatenate([n for _, n in equal]), return_inverse=True)[1] if equal else part
        if not len(pointers):
            return
        one = np.empty(int(part.max()) + 1, dtype=np.int64)
        one[part] = pointers
        yield depth + 1, one, np.bincount(part, weights=counts[pointers]).astype(np.int64)


def frequent_phrases(docs: DataFrame, words: DataFrame, least: int = 100, book_size: int = BOOK) -> DataFrame:
    """Phrases of 2 to 5 words that occur at least ``least`` times in their language: ``lang, phrase, size, n``.

    ``docs`` has ``lang`` and ``text`` without nulls; ``words`` is ``count_words`` of it.
    """
    common = checkpointed(words.where(F.col("n") >= least).groupBy("word").agg(F.sum("n").alias("n")))
    book = [row.word for row in common.orderBy(F.desc("n"), "word").limit(book_size).collect()]
    lots = (words.agg(F.sum("n")).first()[0] or 0) // WINDOWS_PER_LOT + 1
    shared = docs.sparkSession.sparkContext.broadcast(book)

    def count(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        language, length, _ = key
        packed = [_unsqueezed(c, length) for c in rows["codes"]]
        codes = np.concatenate(packed, axis=1).T.astype(np.int32)
        names = [w for own in rows["spelled"] for w in own]
        numbers, spelled = pd.factorize(np.array(names, dtype=object)) if names else ([], [])
        at, first = 0, 0
        for mask in (own == SPELLED for own in packed):  # spelled words are listed word position by word position within each row
            inside = np.zeros(mask.shape, dtype=np.int32)
            inside[mask] = np.asarray(numbers[at:at + int(mask.sum())], dtype=np.int32) + SPELLED
            block = codes[first:first + mask.shape[1]]
            block[mask.T] = inside.T[mask.T]
            at, first = at + int(mask.sum()), first + mask.shape[1]
        codes[codes == END] = -1
        counts = np.concatenate([np.frombuffer(c, "<u4") for c in rows["counts"]])
        known, found = shared.value, {"phrase": [], "size": [], "n": []}
        for size, one, n in frequent_prefixes(codes, counts, least):
            if size == length or ROUTED_BY <= size:
                found["phrase"] += [" ".join(known[c] if c < END else spelled[c - SPELLED].decode() for c in own) for own in codes[one, :size].tolist()]
                found["size"] += [size] * len(n)
                found["n"] += n.tolist()
        return pd.DataFrame({"lang": [language] * len(found["n"]), **found}).astype({"lang": object, "phrase": object})

    packed = _windows(docs, book, _sieve(common), lots)
    return packed.groupBy("lang", "length", "lot").applyInPandas(count, "lang string, phrase string, size int, n long")


def collocations(docs: DataFrame, least: int = 100, top: int = 2000, covered: int = 100, book_size: int = BOOK) -> DataFrame:
    """The ``top`` collocations of every language: ``lang, rank, phrase, a, l, r, n, score``.

    Texts are lower-cased (A-Z) and cut at punctuation and line breaks.  A phrase of 2 to 5 words
    that occurs ``a >= least`` times is cut in two where it holds together least: ``l`` and ``r`` are
    the occurrences of its halves, ``n`` all words of the language, and ``score`` is a thousand times the
    ratio of ``a`` to what chance would give, floored.  Phrases are left out where a longer frequent phrase
    covers ``covered`` percent of their occurrences.  Null texts count as empty and null languages as
    ``und``; repeated rows count each.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    words = checkpointed(count_words(docs))
    single = words.where(F.col("n") >= least).select("lang", F.col("word").alias("phrase"), F.lit(1).alias("size"), "n")
    phrases = checkpointed(frequent_phrases(docs, words, least, book_size))
    known = single.unionAll(phrases).select("lang", "phrase", "n")
    part = F.split("phrase", " ")
    joined = lambda first, n: F.array_join(F.slice(part, first, n), " ")

    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", joined(F.lit(1), F.col("k")).alias("first"), joined(F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"))
    total = words.groupBy("lang").agg(F.sum("n").alias("n"))
    cuts = (cuts.join(known.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
                .join(known.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
                .join(total, "lang"))
    exact = lambda column: F.col(column).cast("decimal(19,0)")
    chance = (exact("l") * exact("r")).alias("chance")
    cuts = cuts.select("*", chance, (exact("a") * exact("n") * F.lit(1000).cast("decimal(4,0)")).cast("decimal(38,0)").alias("seen"))
    weakest = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(F.expr("seen div chance").alias("score"), "k", "l", "r")).alias("cut"))

    longer = phrases.where("size > 2").select("lang", F.explode(F.array(joined(F.lit(1), F.col("size") - 1), joined(F.lit(2), F.col("size") - 1))).alias("phrase"), "n")
    covering = longer.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    free = weakest.join(covering, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (free.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
                .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest collocations of every language in the stored documents."""
    return collocations(scan_table(spark, tables_dir, "documents"))
