"""Declared schemas of the stored and landed tables.

Reading with a declared schema avoids inference passes over the data and
fails fast when a landed file drifts.
"""

from pyspark.sql import types as T

CASE_RECORDS = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("area", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.StringType()),
    T.StructField("week", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("age_group", T.StringType()),
    T.StructField("cases", T.LongType()),
])

POPULATION = T.StructType([
    T.StructField("population_id", T.LongType()),
    T.StructField("area", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.StringType()),
    T.StructField("week", T.IntegerType()),
    T.StructField("population", T.LongType()),
])

UPLOAD_BATCHES = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("area", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("week", T.IntegerType()),
    T.StructField("population", T.LongType()),
    T.StructField("submitted_by", T.StringType()),
    T.StructField("submitted_at", T.TimestampType()),
])

UPLOAD_FILES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])

WEATHER_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

AREA_SHAPES = T.StructType([
    T.StructField("feature_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("geometry", T.StringType()),
])

FACILITY_RESULTS = T.StructType([
    T.StructField("result_id", T.LongType()),
    T.StructField("search_id", T.LongType()),
    T.StructField("search_lat", T.StringType()),
    T.StructField("search_lon", T.StringType()),
    T.StructField("place_id", T.LongType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("lat", T.StringType()),
    T.StructField("lon", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

PROFILES = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("role", T.StringType()),
    T.StructField("is_enabled", T.BooleanType()),
    T.StructField("created_at", T.TimestampType()),
])

PROFILE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("email", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("role", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])

LOGIN_LOGS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("role", T.StringType()),
    T.StructField("logged_in_at", T.TimestampType()),
])

FORECAST_RESULTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("area", T.StringType()),
    T.StructField("week_range", T.StringType()),
    T.StructField("predicted_risk", T.StringType()),
])

PAST_FORECASTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("made_on", T.DateType()),
    T.StructField("area", T.StringType()),
    T.StructField("week_range", T.StringType()),
    T.StructField("predicted_risk", T.StringType()),
])

LEGACY_RATE_FILES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

# Derived tables kept by the store.
AREA_RATES = T.StructType([
    T.StructField("area", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.StringType()),
    T.StructField("week", T.IntegerType()),
    T.StructField("cases", T.LongType()),
    T.StructField("population", T.LongType()),
    T.StructField("attack_rate", T.DoubleType()),
    T.StructField("risk", T.StringType()),
])

WEATHER = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("week", T.IntegerType()),
    T.StructField("month", T.StringType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("humidity", T.DoubleType()),
    T.StructField("rainfall", T.DoubleType()),
    T.StructField("wind_speed", T.DoubleType()),
    T.StructField("wind_direction", T.DoubleType()),
])

TABLES = {
    "case_records": CASE_RECORDS,
    "population": POPULATION,
    "upload_batches": UPLOAD_BATCHES,
    "upload_files": UPLOAD_FILES,
    "weather_responses": WEATHER_RESPONSES,
    "area_shapes": AREA_SHAPES,
    "facility_results": FACILITY_RESULTS,
    "profiles": PROFILES,
    "profile_requests": PROFILE_REQUESTS,
    "login_logs": LOGIN_LOGS,
    "forecast_results": FORECAST_RESULTS,
    "past_forecasts": PAST_FORECASTS,
    "legacy_rate_files": LEGACY_RATE_FILES,
}

INGEST_LOG = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("error_line", T.IntegerType()),
    T.StructField("cases", T.LongType()),
    T.StructField("attack_rate", T.DoubleType()),
    T.StructField("reason", T.StringType()),
    T.StructField("year", T.IntegerType()),
])

YEARLY_SUMMARY = T.StructType(
    [T.StructField("year", T.IntegerType())]
    + [T.StructField(c, T.LongType()) for c in ("cases", "male", "female", "age_0_10", "age_11_20", "age_21_30",
                                                  "age_31_40", "age_41_50", "age_51_60", "age_61_above")])

AREA_YEARLY_SUMMARY = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("area", T.StringType()),
    T.StructField("total_cases", T.LongType()),
])

RISK_FORECAST = T.StructType([
    T.StructField("area", T.StringType()),
    T.StructField("step", T.IntegerType()),
    T.StructField("week_range", T.StringType()),
    T.StructField("predicted_risk", T.StringType()),
])

QUARANTINED_RECORDS = T.StructType(CASE_RECORDS.fields + [T.StructField("reason", T.StringType())])

# Tables kept by the surveillance store.
STORE_TABLES = {
    "case_records": CASE_RECORDS,
    "population": POPULATION,
    "area_rates": AREA_RATES,
    "weather": WEATHER,
    "ingest_log": INGEST_LOG,
    "yearly_summary": YEARLY_SUMMARY,
    "area_yearly_summary": AREA_YEARLY_SUMMARY,
    "risk_forecast": RISK_FORECAST,
    "quarantined_records": QUARANTINED_RECORDS,
    "profiles": PROFILES,
}
