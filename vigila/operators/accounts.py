"""Staff accounts: login audit trail, name normalisation and account import."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigila.functions.text import capitalize_words
from vigila.operators.joins import sized_join

# Local-time text of the audit trail, e.g. 'March 5, 2026 at 02:07:09 PM'.
AUDIT_TIME_FORMAT = "MMMM d, yyyy 'at' hh:mm:ss a"


def enrich_logins(logins: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each login with the current profile's names and role; empty strings when absent."""
    p = profiles.select(F.col("id").alias("user_id"), F.col("first_name").alias("_f"),
                        F.col("last_name").alias("_l"), F.col("role").alias("_r"))
    # One shared account can make a large share of sign-ins; a checked broadcast keeps its rows spread.
    joined = sized_join(logins.select("id", "user_id", "logged_in_at"), p, "user_id", "left")
    return joined.select("id", "user_id",
                         F.coalesce("_f", F.lit("")).alias("first_name"),
                         F.coalesce("_l", F.lit("")).alias("last_name"),
                         F.coalesce("_r", F.lit("")).alias("role"),
                         "logged_in_at")


def full_name(first: str = "first_name", last: str = "last_name"):
    """First and last name joined by one space, skipping empty or null parts."""
    f = F.when(F.col(first) != "", F.col(first))
    last_part = F.when(F.col(last) != "", F.col(last))
    return F.concat_ws(" ", f, last_part)


def local_time_text(ts: str, tz: str):
    """The instant's wall-clock time in ``tz`` as audit text, whatever the session time zone.

    ``from_utc_timestamp`` shifts the instant by the zone's offset; the shifted
    microseconds are split into a date and a time of day and rebuilt as a
    timestamp without time zone, which formats the same in every session.
    """
    micros = F.unix_micros(F.from_utc_timestamp(F.col(ts), tz))
    day_micros = 86_400_000_000
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(micros / day_micros).cast("int"))
    of_day = F.pmod(micros, F.lit(day_micros))
    seconds = (of_day % 60_000_000) / 1_000_000
    local = F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day),
                                 (of_day / 3_600_000_000).cast("int"),
                                 ((of_day % 3_600_000_000) / 60_000_000).cast("int"),
                                 seconds.cast("decimal(8,6)"))
    return F.date_format(local, AUDIT_TIME_FORMAT)


def normalize_names(profiles: DataFrame) -> DataFrame:
    return profiles.select("id", capitalize_words("first_name").alias("first_name"),
                           capitalize_words("last_name").alias("last_name"))


def new_profiles(requests: DataFrame, profiles: DataFrame) -> DataFrame:
    """Requests whose email is new (exact text), first request per email winning.

    Each winner gets a fresh account id, normalised names, role defaulting to
    'user' and a disabled account.  The earliest request per email is picked
    with a partial+final ``min_by``; known emails are removed by an anti join.
    """
    first = (requests.groupBy("email")
                     .agg(F.min_by("request_id", F.struct("requested_at", "request_id")).alias("request_id")))
    winners = requests.join(first, ["email", "request_id"], "left_semi")
    fresh = winners.join(profiles.select("email").distinct(), "email", "left_anti")
    role = F.when(F.col("role").isNull() | (F.col("role") == ""), F.lit("user")).otherwise(F.col("role"))
    return fresh.select("request_id", F.uuid().alias("id"), "email",
                        capitalize_words("first_name").alias("first_name"),
                        capitalize_words("last_name").alias("last_name"),
                        role.alias("role"), F.lit(False).alias("is_enabled"))


def audit_order():
    return [F.col("logged_in_at").desc(), F.col("id").desc()]
