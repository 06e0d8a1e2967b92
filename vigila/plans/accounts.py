"""Jobs over staff accounts and sign-ins."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigila import schemas
from vigila.functions.ordering import with_positions
from vigila.operators import accounts as A
from vigila.session import work_dir
from vigila.sources.store import TableStore
from vigila.sources.tables import Tables, table_path

# Reference SQL (DuckDB) for the jobs below.
ENRICH_LOGINS_SQL = """
SELECT l.id, l.user_id, coalesce(p.first_name, '') AS first_name, coalesce(p.last_name, '') AS last_name,
       coalesce(p.role, '') AS role, l.logged_in_at
FROM login_logs l LEFT JOIN profiles p ON p.id = l.user_id
"""

LOGIN_AUDIT_SQL = """
SELECT row_number() OVER (ORDER BY logged_in_at DESC, id DESC) AS position, id, user_id, email,
       concat_ws(' ', nullif(first_name, ''), nullif(last_name, '')) AS full_name, role,
       strftime(timezone('Asia/Manila', logged_in_at), '%B ') || CAST(day(timezone('Asia/Manila', logged_in_at)) AS VARCHAR)
         || strftime(timezone('Asia/Manila', logged_in_at), ', %Y at %I:%M:%S %p') AS local_time
FROM login_logs
"""

NORMALIZE_NAMES_SQL = r"""
SELECT id,
  CASE WHEN first_name IS NOT NULL THEN array_to_string(list_transform(
    regexp_extract_all(lower(trim(first_name)), '([\p{L}\p{M}]+|[^\p{L}\p{M}]+)'),
    lambda t: upper(t[1]) || t[2:]), '') END AS first_name,
  CASE WHEN last_name IS NOT NULL THEN array_to_string(list_transform(
    regexp_extract_all(lower(trim(last_name)), '([\p{L}\p{M}]+|[^\p{L}\p{M}]+)'),
    lambda t: upper(t[1]) || t[2:]), '') END AS last_name
FROM profiles
"""


def enrich_logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sign-in with the current profile's names and role."""
    t = Tables(spark, tables_dir)
    return A.enrich_logins(t.login_logs, t.profiles)


def login_audit(spark: SparkSession, tables_dir: str, tz: str = "Asia/Manila") -> DataFrame:
    """Sign-ins newest first with full name and 12-hour local time text."""
    logs = Tables(spark, tables_dir).login_logs
    numbered = with_positions(logs, A.audit_order())
    return numbered.select("position", "id", "user_id", "email", A.full_name().alias("full_name"), "role",
                           A.local_time_text("logged_in_at", tz).alias("local_time"))


def normalize_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile names trimmed, lower-cased and capitalised word by word."""
    return A.normalize_names(Tables(spark, tables_dir).profiles)


def import_profiles(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Create disabled profiles for requested accounts with new emails and append them to the store."""
    t = Tables(spark, tables_dir)
    root = store_root or work_dir(spark, "accounts")
    store = TableStore.open(spark, root, {"profiles": schemas.PROFILES},
                            given={"profiles": table_path(tables_dir, "profiles")})
    created = A.new_profiles(t.profile_requests, store.read("profiles"))
    staged = f"{root}/staged/imported-{uuid.uuid4().hex}"
    created.write.mode("errorifexists").parquet(staged)
    imported = spark.read.parquet(staged)
    store.publish(appends={"profiles": imported.withColumn("created_at", F.current_timestamp())})
    return imported
