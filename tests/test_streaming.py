"""Streaming ingest steps: replayed micro-batches change nothing and the end state equals one batch run."""

import tempfile

from conftest import tables_dir
from vigila.plans import ingest as I
from vigila.sources.tables import Tables
from vigila.streaming import ingest_stream as S


def _snapshot(store):
    return {name: sorted(map(tuple, store.read(name).collect()), key=repr)
            for name in ("case_records", "population", "area_rates", "weather", "ingest_log")}


def test_replayed_micro_batch_changes_nothing(spark):
    d = tables_dir("sf0.001")
    t = Tables(spark, d)
    store = S.stream_store(spark, tempfile.mkdtemp(prefix="stream-"))
    I.bootstrap_store(spark, d, store.root)
    store.refresh()
    for _ in range(2):
        S._land(store, t.upload_batches, t.upload_files)
        S.process(store, t.area_shapes, t.weather_responses)
    once = _snapshot(store)
    S._land(store, t.upload_batches, t.upload_files)
    S.process(store, t.area_shapes, t.weather_responses)
    assert _snapshot(store) == once
    streamed = sorted(map(tuple, S.finish(store, t.area_shapes, t.weather_responses).collect()))

    batch_store = I.bootstrap_store(spark, d, tempfile.mkdtemp(prefix="batch-"))
    I.ingest(batch_store, t.upload_batches, t.upload_files, t.area_shapes, t.weather_responses)
    batch = sorted(map(tuple, batch_store.read("ingest_log").select(*I.DECISION_COLUMNS).collect()))
    assert streamed == batch
    for name in ("case_records", "population", "area_rates", "weather"):
        assert _snapshot(store)[name] == _snapshot(batch_store)[name], name
