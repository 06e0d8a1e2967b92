"""Document operators against brute force, exact round trips and the installed tokenizer."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.conftest import prose
from vigila.llm import private_data
from vigila.llm.bpe import default_tokenizer, with_tokens
from vigila.llm.components import connected_components
from vigila.llm.decontamination import contamination, drop_contaminated
from vigila.llm.language_id import identify_languages
from vigila.llm.licenses import find_licenses
from vigila.llm.near_duplicates import drop_near_duplicates, near_duplicates
from vigila.llm.private_data import find_private_data, redact
from vigila.llm.sharding import difference, shard_documents
from vigila.llm.similar_sets import similar_groups

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, k) for k in range(101, 140)] + [(7, 7), (None, 3)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 140)}


def test_components_of_few_edges_take_few_tasks(spark):
    settings = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    earlier = {name: spark.conf.get(name) for name in settings}
    context = spark.sparkContext
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        context.setJobGroup("few-edges", "components of a short path")
        edges = spark.createDataFrame([(i, i + 1) for i in range(20)], "a long, b long")
        assert {r.component for r in connected_components(edges).collect()} == {0}
        jobs = [context.statusTracker().getJobInfo(job) for job in context.statusTracker().getJobIdsForGroup("few-edges")]
        stages = {stage for job in jobs for stage in job.stageIds}
        tasks = sum(info.numCompletedTasks for stage in stages if (info := context.statusTracker().getStageInfo(stage)))
        assert 0 < tasks < 600, tasks
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        for name, value in earlier.items():
            spark.conf.set(name, value)


def test_near_duplicates(docs, no_docs):
    rows = {r.doc_id: r for r in near_duplicates(docs).collect()}
    assert {i for i, r in rows.items() if not r.kept} == {3, 4, 9}
    assert rows[3].component_id == rows[4].component_id == 2 and rows[9].component_id == 8
    assert rows[5].n_shingles == rows[7].n_shingles == 0 and rows[8].n_shingles == 1
    assert drop_near_duplicates(docs).columns == docs.columns and drop_near_duplicates(docs).count() == 11
    assert near_duplicates(no_docs).count() == 0


def test_links_in_a_large_bucket_need_no_pivot(spark):
    members = {unit: list(range(unit * 100, unit * 100 + 10)) for unit in range(600)}
    linked = {(0, 599), (7, 300), (300, 450)}
    for low, high in sorted(linked):
        members[high] = members[low]
    signatures = spark.createDataFrame([(unit, 10, [1]) for unit in members], "unit long, n long, bands array<long>")
    sets = spark.createDataFrame(list(members.items()), "unit long, shingles array<long>")
    found = similar_groups(signatures, lambda wanted: sets.join(wanted, "unit", "left_semi"), 80)
    assert {r.id: r.component for r in found.collect()} == {0: 0, 599: 0, 7: 7, 300: 7, 450: 7}


def test_tokens_equal_the_tokenizer(docs):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    for row in with_tokens(docs, default_tokenizer()).collect():
        assert row.token_ids == tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded_text == (row.text or "")


def test_contamination_equals_brute_force(spark, docs, no_docs):
    base = prose(1, 100)
    items = spark.createDataFrame([("a", " ".join(base[20:40])), ("b", "One"), ("c", None), ("d", " ".join(base[25:45]).upper())], "item_id string, text string")
    windows = {}
    for row in items.collect():
        words = plain(row.text)
        for k in range(max(len(words) - 12, min(len(words), 1))):
            windows.setdefault(tuple(words[k:k + 13]), set()).add(row.item_id)
    found = {r.doc_id: r for r in contamination(docs, items).collect()}
    for row in docs.collect():
        words, hit, names = plain(row.text), set(), set()
        for window, owners in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k:k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    names |= owners
        got = found[row.doc_id]
        assert (got.n_words, got.n_hit, got["items"]) == (len(words), len(hit), sorted(names))
        assert got.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(words))
    assert drop_contaminated(docs, items).columns == docs.columns
    assert contamination(no_docs, items).count() == 0
    assert contamination(docs, items.limit(0)).where("contaminated").count() == 0


def test_private_data(docs, no_docs):
    rows = {r.doc_id: r for r in find_private_data(docs).collect()}
    text = docs.where("doc_id = 13").first().text
    found = [(s.kind, text[s.start:s.end]) for s in rows[13].base]
    assert found == [("email", "a.b@mail.example.com"), ("email", "c@d.org"), ("email", "_e@f.net"), ("ip", "10.0.0.255"),
                     ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 555-0100")]
    assert all(not r.base for i, r in rows.items() if i != 13)
    clean = {r.doc_id: r.text for r in redact(docs).collect()}
    assert clean[13].startswith("Write to [email], [email][email] or [ip] not 10.0.0.256; [phone]; [card] or")
    assert all(clean[r.doc_id] == r.text for r in docs.collect() if r.doc_id != 13)
    assert find_private_data(no_docs).count() == 0


def test_private_data_learns_from_every_candidate(spark, monkeypatch):
    seen, fit = [], private_data.GBTClassifier.fit
    monkeypatch.setattr(private_data.GBTClassifier, "fit", lambda self, rows: seen.append(rows.agg(F.sum("weight")).first()[0]) or fit(self, rows))
    # Addresses made up for the test, one right and one wrong in each text.
    number = F.col("id").cast("string")
    docs = spark.range(14_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("from user"), number, F.lit("@example.org at 999.1.2."), number).alias("text"))
    assert find_private_data(docs).count() == 14_000
    assert seen[0] + seen[1] == 28_000 and min(seen) > 13_000  # each half is judged by trees that learnt from the other
    assert seen[2:] == [28_000]  # the trees in use learnt from all


def test_licenses(docs, no_docs):
    rows = {r.doc_id: r for r in find_licenses(docs).collect()}
    assert rows[14].base_labels == ["cc-by-nc", "mit"] and sorted(rows[14].places) == [1, 7] and rows[14].score == 1
    assert all(not r.labels and r.score < 1 for i, r in rows.items() if i != 14)
    assert find_licenses(no_docs).count() == 0


def test_licence_texts_are_known_without_their_names(spark):
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
           "(the \"Software\"), to deal in the Software without restriction")
    isc = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that"
    bsd = "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."
    share = "If you remix, transform, or build upon the material, you must distribute your contributions under the same license as the original."
    shuffled = " ".join(sorted(isc.split()))
    texts = {1: mit, 2: "x y z " * 500 + isc + " and more", 3: bsd, 4: share, 5: mit + "\n" + bsd, 6: shuffled, 7: mit.replace("person", "body"),
             8: "any person obtaining a copy free of charge of this software", 9: None, 10: "Permission " * 3000}
    found = {r.doc_id: r.labels for r in find_licenses(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert found == {1: ["mit"], 2: ["isc"], 3: ["bsd"], 4: ["cc-by-sa"], 5: ["bsd", "mit"], 6: [], 7: [], 8: [], 9: [], 10: []}


def test_notice_places_equal_brute_force(spark):
    rng = random.Random(8)
    parts = ["Under", "the", "MIT", "license", "Apache", "Version", "2", "CC", "by", "nc", "under the mit license", "x"]
    texts = {i: "".join(rng.choice(parts) + rng.choice([" ", ", ", "-", "\n"]) for _ in range(rng.randint(0, 60))) for i in range(300)}
    for row in find_licenses(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect():
        words, want = plain(texts[row.doc_id]), []
        for phrase in ("under the mit license", "apache license version 2", "cc by nc"):
            want += [k for k in range(len(words)) if words[k:k + len(phrase.split())] == phrase.split()]
        assert sorted(row.places) == sorted(want)


def test_languages_are_learnt_and_held_out(spark, no_docs):
    ends = {"aa": "o", "bb": "ung"}
    rows = [(i, " ".join(w + ends[lang] for w in prose(i, 40)), lang) for i in range(120) for lang in [("aa", "bb")[i % 2]]]
    docs = spark.createDataFrame([*rows, (500, None, "aa"), (501, "12 !", "bb"), (502, "", None)], "doc_id long, text string, lang string")
    found = identify_languages(docs).collect()
    assert all(r.lang_pred == r.lang for r in found if r.doc_id < 500 and r.held_out) and any(r.held_out for r in found)
    assert all(r.lang_pred == "und" and r.score == 0 for r in found if r.doc_id >= 500)
    assert identify_languages(no_docs).count() == 0


def test_shards_are_even_and_keep_equal_texts(docs, no_docs):
    rows = shard_documents(docs, 3).collect()
    assert len(rows) == 14 and len({r.shard for r in rows if r.doc_id in (2, 4)}) == 1
    for shard in range(3):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert shard_documents(no_docs, 3).count() == 0


def test_differencing_balances_better_than_the_largest_item():
    sizes = np.random.default_rng(1).integers(1, 1000, 500)
    piles = np.zeros((500, 8), dtype=np.int64)
    piles[:, -1] = sizes
    totals = np.bincount(difference(piles)[:, -1], weights=sizes, minlength=8)
    assert totals.max() - totals.min() <= 2


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_pipeline(spark, scale):
    import corpus_pipeline

    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    out = corpus_pipeline.run(spark, tables)
    assert out.where("not round_trip").count() == 0 and 0 < out.count() < spark.read.parquet(f"{tables}/documents.parquet").count()
    assert out.where(F.col("text").rlike(r"[a-z]@mail\d")).count() == 0
