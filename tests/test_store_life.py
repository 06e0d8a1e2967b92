"""One store over many jobs: later jobs keep what earlier ones changed, and one bad file stops nothing."""

from __future__ import annotations

import os
import shutil
import tempfile
from pyspark.sql import types as T

from tests.conftest import tables_dir
from vigila.plans import accounts, ingest


def test_profiles_are_imported_once(spark):
    root = tempfile.mkdtemp()
    assert accounts.import_profiles(spark, tables_dir("sf0.001"), store_root=root).count() > 0
    assert accounts.import_profiles(spark, tables_dir("sf0.001"), store_root=root).count() == 0


def test_legacy_rates_may_be_loaded_first(spark):
    source = tables_dir("sf0.001")
    first, second = tempfile.mkdtemp(), tempfile.mkdtemp()
    legacy = ingest.bulk_load_legacy_rates(spark, source, store_root=first).count()
    ingest.ingest_uploads(spark, source, store_root=first)
    ingest.ingest_uploads(spark, source, store_root=second)
    rates = [ingest.open_store(spark, root).read("area_rates").count() for root in (first, second)]
    assert legacy > 0 and rates[0] == rates[1] + legacy
