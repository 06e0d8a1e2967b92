"""Find licences by the places of their rarest words, and short notices by their full phrases.

Passages of licence texts are indexed by word and position.  A document looks up the rarest licence
words that it holds.  Where several of them stand at the same distances as in a passage, the passage's
key phrase is compared at that place.  So a text is recognised without naming its licence.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigila.llm.words import plain_words
from vigila.sources.tables import scan_table

# Mandatory phrases of the best known licences, and their labels.
NOTICES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Further phrases that also tell a licence.
MORE_NOTICES = {
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "mozilla public license": "mpl",
    "redistribution and use in source and binary forms": "bsd",
}

# Passages of licence texts as plain words, and a key phrase of each that must stand in full.
PASSAGES = {
    "mit": ("permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
            "documentation files the software to deal in the software without restriction including without limitation the rights "
            "to use copy modify merge publish distribute sublicense and or sell copies of the software",
            "free of charge to any person obtaining a copy"),
    "isc": ("permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted "
            "provided that the above copyright notice and this permission notice appear in all copies",
            "for any purpose with or without fee is hereby granted"),
    "bsd": ("redistributions of source code must retain the above copyright notice this list of conditions and the following "
            "disclaimer redistributions in binary form must reproduce the above copyright notice",
            "redistributions of source code must retain"),
    "cc-by-sa": ("if you remix transform or build upon the material you must distribute your contributions under the same license "
                 "as the original",
                 "distribute your contributions under the same license"),
}
SHORTEST = 4   # letters of the shortest indexed word
LOOKED_UP = 16  # rarest licence words that a document looks up
AGREEING = 4   # of them must stand as in a passage


def passage_postings() -> dict[str, list[tuple[str, int]]]:
    """For every indexed word, the passages that hold it and its positions there."""
    postings: dict[str, list[tuple[str, int]]] = {}
    for label, (passage, _) in PASSAGES.items():
        for at, word in enumerate(passage.split()):
            if len(word) >= SHORTEST:
                postings.setdefault(word, []).append((label, at))
    return postings


def _passage_labels(rare: Column, postings: dict[str, list[tuple[str, int]]]) -> Column:
    """Licences of which enough of the words in ``rare`` stand as in a passage, around its key phrase."""
    index = F.create_map(*[c for word, own in postings.items()
                           for c in (F.lit(word), F.array(*[F.struct(F.lit(label).alias("label"), F.lit(at).alias("at")) for label, at in own]))])
    places = F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda i: F.array_contains(rare, F.get("words", i)))
    starts = F.flatten(F.transform(places, lambda i: F.transform(
        index[F.get("words", i)], lambda own: F.struct(own["label"].alias("label"), (i - own["at"]).alias("start")))))
    ordered = F.array_sort(starts)
    agreed = lambda found: F.array_distinct(F.filter(found, lambda one, i: one == F.get(found, i + AGREEING - 1)))

    def holds_key(found: Column) -> Column:
        checks = F.lit(False)
        for label, (passage, key) in PASSAGES.items():
            before = len(passage.split(key)[0].split())
            first, words = found["start"] + before + 1, key.split()
            here = (found["label"] == label) & (first > 0)
            checks = F.when(here, F.slice("words", F.greatest(first, F.lit(1)), len(words)) == F.array(*map(F.lit, words))).otherwise(checks)
        return checks

    # The sorted array is bound once, so that it isn't worked out again for each of its elements.
    labels = F.flatten(F.transform(F.array(ordered), lambda found: F.transform(F.filter(agreed(found), holds_key), lambda one: one["label"])))
    return F.when(F.size(rare) >= AGREEING, labels).otherwise(F.array().cast("array<string>"))


def passage_weights(docs: DataFrame, vocabulary: Column) -> dict[str, float]:
    """Inverse document frequency, over all ``docs`` (with ``words``), of the indexed licence words."""
    held = docs.select(F.explode(F.array_intersect("words", vocabulary)).alias("word")).groupBy("word").count()
    return {row.word: -math.log(row["count"]) for row in held.collect()}  # at most one row per indexed word


def word_weights(docs: DataFrame) -> dict[str, float]:
    """Inverse document frequency, over all ``docs`` (with ``words``), of every word in a notice."""
    vocabulary = sorted({w for phrase in NOTICES | MORE_NOTICES for w in phrase.split()})
    counted = docs.agg(F.count("*"), *[F.count_if(F.array_contains("words", w)) for w in vocabulary]).first()
    return {w: math.log((1 + counted[0]) / (1 + n)) + 1 for w, n in zip(vocabulary, counted[1:])}


def _places(phrase: str, weights: dict[str, float]) -> Column:
    """Starts of a phrase: the postings of its rarest word whose neighbours stand where the phrase has them."""
    parts = phrase.split()
    rare = max(range(len(parts)), key=lambda k: weights[parts[k]])
    starts = F.sequence(F.lit(0), F.size("words") - len(parts))
    here = lambda i: (F.get("words", i + rare) == parts[rare]) & (F.slice("words", i + 1, len(parts)) == F.array(*map(F.lit, parts)))
    possible = (F.size("words") >= len(parts)) & F.array_contains("words", parts[rare])
    return F.when(possible, F.filter(starts, here)).otherwise(F.array().cast("array<int>"))


def find_licenses(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, n_words, places, base_labels, labels, score``.

    ``places`` are the word positions of all known notices, ``labels`` adds the licences told by
    further phrases and by passages of their texts, and ``score`` is the largest share of a notice's word weight that the text
    holds, 1 where a notice stands in full.  Null and blank texts have no words and score 0;
    repeated rows each get a row.
    """
    split = docs.select("doc_id", plain_words(F.col("text")).alias("words"))
    weights = word_weights(split)
    all_notices = NOTICES | MORE_NOTICES
    postings = passage_postings()
    vocabulary = F.array(*map(F.lit, postings))
    rarity = F.create_map(*[F.lit(x) for pair in (passage_weights(split, vocabulary) or {"": 0.0}).items() for x in pair])
    by_rarity = F.array_sort(F.transform(F.array_intersect("words", vocabulary), lambda w: F.struct((-rarity[w]).alias("down"), w.alias("word"))))
    split = split.withColumn("rare", F.slice(by_rarity, 1, LOOKED_UP)["word"])
    found = split.select("doc_id", "words", _passage_labels(F.col("rare"), postings).alias("told"), *[_places(p, weights).alias(f"at_{k}") for k, p in enumerate(all_notices)])
    labels = [F.when(F.size(f"at_{k}") > 0, F.lit(label)) for k, label in enumerate(all_notices.values())]
    tidy = lambda columns: F.array_sort(F.array_distinct(F.array_compact(F.array(*columns))))
    shares = []
    for phrase in all_notices:
        own = set(phrase.split())
        held = sum(F.array_contains("words", w).cast("int") * weights[w] for w in sorted(own))
        shares.append(held / sum(weights[w] for w in own))
    every = F.array_sort(F.array_distinct(F.concat(tidy(labels), "told")))
    return found.select("doc_id", F.size("words").cast("long").alias("n_words"),
                        F.flatten(F.array(*[f"at_{k}" for k in range(len(NOTICES))])).alias("places"),
                        tidy(labels[:len(NOTICES)]).alias("base_labels"), every.alias("labels"),
                        F.when(F.size(every) > 0, 1.0).otherwise(F.least(F.greatest(*shares), F.lit(0.99))).alias("score"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in every stored document."""
    found = find_licenses(scan_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min("places").cast("long").alias("first_word"),
                        F.array_max("places").cast("long").alias("last_word"), F.array_join("base_labels", ",").alias("base_labels"),
                        F.array_join("labels", ",").alias("labels"), "score")
