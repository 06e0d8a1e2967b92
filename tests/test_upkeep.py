"""Nightly runs, corrections, withdrawals and repairs of a table store."""

import tempfile

import pytest

from conftest import tables_dir
from vigila.operators.repair import repaired
from vigila.plans import ingest

KEPT = ("case_records", "population", "area_rates", "weather")


def _rows(spark, root, names=KEPT):
    store = ingest.open_store(spark, root)
    return {name: sorted(map(tuple, store.read(name).collect()), key=repr) for name in names}


def test_second_repair_changes_nothing(spark):
    schema = "record_id long, area string, year int, month string, week int, gender string, age_group string, cases long"
    # Misspelt records, made up for the test.
    rows = [(1, " alpha", 2024, "x", 2, "male ", "0 TO 10", 1), (2, "Alpha", 2024, None, 2, "Male", "0 to 10", 1),
            (3, "Alpha ", 2024, "x", 53, "Male", "0 to 10", 1), (4, "ALPHA", 2025, "x", 1, "FEMALE", "61 and above", -4),
            (5, " ", 2024, "x", 2, "Male", "0 to 10", 1), (6, "Alpha", 2024, "x", 2, "man", "0 to 10", 1),
            (7, "b", 2024, "x", 2, "Male", "0 to 10", None), (8, None, None, None, None, None, None, None)]
    once = repaired(spark.createDataFrame(rows, schema))
    found = {r.record_id: r for r in once.collect()}
    assert {i: r.reason for i, r in found.items()} == {1: None, 2: None, 3: "week", 4: None, 5: "area", 6: "gender", 7: "cases", 8: "area"}
    assert tuple(found[1])[1:7] == ("Alpha", 2024, "January", 2, "Male", "0 to 10")
    assert tuple(found[4])[1:8] == ("Alpha", 2025, "January", 1, "Female", "61 and above", -4) and found[6].area == "Alpha"
    clean = once.where("reason is null").drop("reason")
    assert sorted(repaired(clean).drop("reason").collect()) == sorted(clean.collect())
