"""Packing, collocations and vector codes against brute force on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vigila.llm.collocations import _routed, collocations, frequent_prefixes
from vigila.llm.sequence_packing import WEIGHTS, best_fit, pack_pieces, token_pieces, training_sequences
from vigila.llm.vector_codes import vector_codes

WORD_TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_equal_the_tokenizer(spark, docs, no_docs):
    odd = spark.createDataFrame([(50, "J̌ĎŽ \x1cİΣΑΣ it'S <|endoftext|>x  '' 3½\n\nß"), (50, "again"), (None, "no id")], "doc_id long, text string")
    rows = docs.select("doc_id", "text").unionAll(odd)
    tokenizer, want = Tokenizer.from_file(WORD_TOKENIZER), []
    for row in rows.collect():
        ids = [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 0]
        want += [(row.doc_id, k, at, ids[at:at + 64]) for k, at in enumerate(range(0, len(ids), 64))]
    found = [(r.doc_id, r.piece, r.start, np.frombuffer(r.tokens, "<u4").tolist()) for r in token_pieces(rows, WORD_TOKENIZER, 64).collect()]
    assert sorted(found, key=repr) == sorted(want, key=repr)
    assert token_pieces(no_docs, WORD_TOKENIZER).count() == pack_pieces(token_pieces(no_docs, WORD_TOKENIZER)).count() == 0


def test_best_fit_takes_the_smallest_residual_under_every_limit():
    rng = np.random.default_rng(3)
    lengths = np.sort(rng.integers(1, 100, 400))[::-1].copy()
    for capacity in ((100, 100, 10_000), (100, 3, 10_000), (100, 100, 4_000)):
        free, want = [], []
        for length in lengths.tolist():
            need, options = (length, 1, length ** 2), []
            for k, room in enumerate(free):
                left = [r - n for r, n in zip(room, need)]
                if min(left) >= 0:
                    options.append((sum((x * w / c) ** 2 for x, w, c in zip(left, WEIGHTS, capacity)), k))
            if not options:
                free.append(list(capacity))
            at = min(options)[1] if options else len(free) - 1
            free[at] = [r - n for r, n in zip(free[at], need)]
            want.append(sum(x * x for x in free[at]))
        placed = best_fit(lengths, capacity)
        over = [(lengths[placed == s].sum() > capacity[0]) | ((placed == s).sum() > capacity[1]) | ((lengths[placed == s] ** 2).sum() > capacity[2])
                for s in np.unique(placed) if (placed == s).sum() > 1]
        assert not any(over) and len(np.unique(placed)) == len(free)


def test_sequences_are_gapless_and_nearly_full(spark):
    rows = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit(0).alias("piece"), (F.pmod(F.xxhash64("id"), F.lit(2000)) + 1).alias("length"))
    packed = pack_pieces(rows.unionAll(rows.limit(5)), 2048).toPandas().sort_values(["sequence_id", "offset"])
    groups = packed.groupby("sequence_id")["length"]
    assert len(packed) == 20_005 and groups.sum().max() <= 2048
    assert (packed["offset"] == groups.cumsum() - packed["length"]).all()
    assert groups.ngroups <= 1.01 * packed["length"].sum() / 2048 + 3


def test_sequences_hold_their_documents_tokens(spark, docs):
    pieces = token_pieces(docs, WORD_TOKENIZER)
    made = {r.sequence_id: r for r in training_sequences(pack_pieces(pieces)).collect()}
    for row in pack_pieces(pieces).collect():
        assert zlib.crc32(made[row.sequence_id].tokens[4 * row.offset:4 * (row.offset + row.length)]) == zlib.crc32(row.tokens)


def plain_codes(rows):
    """Codes, errors and codebooks by the definition, in Python numbers."""
    kept = {i: [math.floor(x * 1024) for x in v] for i, v, _ in rows if v and all(x is not None and math.isfinite(x) for x in v)}
    width = len(next(iter(kept.values()))) // 4
    parts = {i: [v[p * width:(p + 1) * width] for p in range(4)] for i, v in kept.items()}
    books = [[parts[i][p] for i in sorted(parts)[:256]] for p in range(4)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))

    for _ in range(4):
        for p, book in enumerate(books):
            members = defaultdict(list)
            for own in parts.values():
                members[nearest(own[p], book)[1]].append(own[p])
            for k, inside in members.items():
                book[k] = [sum(column) // len(inside) for column in zip(*inside)]
    found = {i: [nearest(part, book) for part, book in zip(own, books)] for i, own in parts.items()}
    labels = {i: label for i, _, label in rows}
    errors = {i: sum(d for d, _ in f) for i, f in found.items()}
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return {i: ("".join(f"{k:02x}" for _, k in f), errors[i], sum(errors[j] for j in errors if labels[j] == labels[i]), digest) for i, f in found.items()}


def test_vector_codes_equal_the_definition(spark):
    rng = random.Random(5)
    rows = [(i, [rng.choice([rng.gauss(0, 1), 0.5, -0.25]) for _ in range(8)], rng.choice([1, 2, None])) for i in range(700)]
    rows += [(i + 700, rows[i % 3][1], 3) for i in range(200)]
    rows += [(2000, None, 1), (2001, [1.0] * 7 + [None], 1), (2002, [float("nan")] * 8, 1), (2003, [float("inf")] * 8, 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(5)
    exact = [(i, v and [x if x is None else float(np.float32(x)) for x in v], label) for i, v, label in rows]
    assert {r.vec_id: tuple(r)[1:] for r in vector_codes(table).collect()} == plain_codes(exact)


def test_vector_codes_of_odd_tables(spark):
    schema = "vec_id long, embedding array<float>, label string, error int, code int"
    assert vector_codes(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, [1e30] * 4, "a", 0, 0), (1, [1e30] * 4, "a", 0, 0), (2, [0.5] * 8, None, 0, 0), (3, [1.0] * 6, "b", 0, 0), (None, [1.0] * 4, "b", 0, 0), (4, [], "b", 0, 0)]
    found = sorted(map(tuple, vector_codes(spark.createDataFrame(rows, schema)).select("vec_id", "code", "error").collect()))
    assert found == [(1, "00000000", 0), (1, "00000000", 0), (2, "00000000", 0)]


def plain_collocations(rows, least, top):
    """Collocations by the definition, from dictionaries of all phrases."""
    counts, totals, found = defaultdict(int), defaultdict(int), defaultdict(list)
    for language, text in rows:
        lower = (text or "").translate({upper: upper + 32 for upper in range(65, 91)})
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower):
            words = [w for w in re.split("[ \t]", piece) if w]
            totals[language or "und"] += len(words)
            for i in range(len(words)):
                for j in range(i + 1, min(i + 5, len(words)) + 1):
                    counts[language or "und", tuple(words[i:j])] += 1
    frequent = {key: a for key, a in counts.items() if a >= least and len(key[1]) > 1}
    within = defaultdict(int)
    for (language, words), a in frequent.items():
        for i in range(len(words)):
            for j in range(i + 1, len(words) + 1):
                if j - i < len(words):
                    within[language, words[i:j]] = max(within[language, words[i:j]], a)
    for (language, words), a in frequent.items():
        if within[language, words] < a:
            halves = [(counts[language, words[:k]], counts[language, words[k:]]) for k in range(1, len(words))]
            score, _, l, r = min((1000 * a * totals[language] // (l * r), k, l, r) for k, (l, r) in enumerate(halves))
            found[language].append((-score, -a, " ".join(words).encode(), l, r))
    return sorted((language, rank, phrase.decode(), -a, l, r, totals[language], -score)
                  for language, own in found.items() for rank, (score, a, phrase, l, r) in enumerate(sorted(own)[:top], 1))


def test_collocations_equal_brute_force(spark, no_docs):
    rng, words = random.Random(11), ["red", "Red", "École", "école", "x-1", "sun", "moon", "\x00", "ß", "a", "b"]
    rows = [(rng.choice(["en", "fr", None]), "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", "  ", ". ", "\n", "!?"]) for _ in range(rng.randint(0, 60))))
            for _ in range(300)]
    rows += [("en", "the same passage over and over again")] * 40 + [("en", None), (None, ""), ("de", "only once")]
    table = spark.createDataFrame(rows, "lang string, text string").withColumn("n", F.lit(1)).withColumn("word", F.lit("x")).repartition(7)
    want = plain_collocations(rows, 12, 50)
    for book_size in (65_534, 4):
        assert sorted(map(tuple, collocations(table, 12, 50, book_size=book_size).collect())) == want
    assert collocations(no_docs).count() == 0


def test_windows_travel_sorted_and_are_still_counted_fast():
    rng = np.random.default_rng(3)
    windows = np.sort(rng.integers(0, 40, (5000, 5)), axis=0).astype(np.int32)[rng.permutation(5000)]
    windows[::7, 3:] = -1
    sent = Counter()
    for _, own, counts in _routed(windows, np.arange(100, dtype=np.uint64), 3, 4):
        rows = [tuple(row) for row in own.tolist()]
        assert rows == sorted(set(rows))
        sent.update(dict(zip(rows, counts.tolist())))
    assert sent == Counter(map(tuple, windows.tolist()))

    ascending = np.arange(200_000, dtype=np.int32)[:, None]  # takes minutes if every part is split at its largest word
    assert [len(n) for _, _, n in frequent_prefixes(ascending, np.ones(200_000), 1)] == [200_000]
