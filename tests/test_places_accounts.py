import pytest

from conftest import assert_same, tables_dir
from vigila.plans import accounts as A
from vigila.plans import places as P

CASES = [
    (P.read_facilities, P.READ_FACILITIES_SQL),
    (P.facilities_in_box, P.FACILITIES_IN_BOX_SQL),
    (P.facilities_in_locality, P.FACILITIES_IN_LOCALITY_SQL),
    (P.facility_addresses, P.FACILITY_ADDRESSES_SQL),
    (P.nearest_facilities, P.NEAREST_FACILITIES_SQL),
    (A.enrich_logins, A.ENRICH_LOGINS_SQL),
    (A.login_audit, A.LOGIN_AUDIT_SQL),
    (A.normalize_names, A.NORMALIZE_NAMES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_matches_reference_sql(spark, job, sql, scale):
    assert_same(job(spark, tables_dir(scale)), sql, scale)


def test_audit_time_ignores_session_zone(spark):
    import datetime as dt
    from vigila.operators.accounts import local_time_text
    df = spark.createDataFrame([(dt.datetime(2026, 3, 5, 6, 7, 9, tzinfo=dt.timezone.utc),)], "t timestamp")
    texts = []
    for zone in ("UTC", "America/New_York", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        texts.append(df.select(local_time_text("t", "Asia/Manila")).collect()[0][0])
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert texts == ["March 5, 2026 at 02:07:09 PM"] * 3
