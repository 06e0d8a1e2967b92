"""Upload decisions and account import on small made-up inputs."""

import datetime as dt

from vigila.operators import accounts as A

GOOD = "Gender,Age_Group,Cases\nMale,0 to 10,3\nFemale,0 to 10,2\nFemale,61 and above,1"
BAD = "Gender,Age_Group,Cases\nMale,0 to 10,3\nmale,0 to 10,2"

BATCH_SCHEMA = ("batch_id long, file_name string, area string, year int, week int, population long, "
                "submitted_by string, submitted_at timestamp")


def _t(minutes):
    return dt.datetime(2026, 10, 1) + dt.timedelta(minutes=minutes)


def test_import_profiles_rules(spark):
    # Made-up account requests and profiles.
    profiles = spark.createDataFrame([("p1", "Known@x.org", "A", "B", "user", True, _t(0))],
                                     "id string, email string, first_name string, last_name string, role string, "
                                     "is_enabled boolean, created_at timestamp")
    requests = spark.createDataFrame([
        (1, "Known@x.org", "a", "b", None, _t(1)),          # known email: skipped
        (2, "known@x.org", " maría-josé ", "o'campo", "", _t(2)),  # other case: new
        (3, "new@x.org", "ANA", "de la cruz", "admin", _t(4)),
        (4, "new@x.org", "ana", "dup", "user", _t(3)),      # earlier request for the same email wins
    ], "request_id long, email string, first_name string, last_name string, role string, requested_at timestamp")
    got = {r.request_id: (r.email, r.first_name, r.last_name, r.role, r.is_enabled)
           for r in A.new_profiles(requests, profiles).collect()}
    assert got == {2: ("known@x.org", "María-José", "O'Campo", "user", False),
                   4: ("new@x.org", "Ana", "Dup", "user", False)}
