"""Risk classifiers: training, scoring, saving and forecasting.

Both models are multiclass boosted trees over unscaled numeric features.  A
saved model holds its trees, labels, area codes and training means, so
loading it is all a forecast needs.  Models live in a registry folder that
depends only on the rows they were trained on, so any session can use them.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigila.functions import calendar
from vigila.functions.ordering import with_positions
from vigila.operators import features as FT
from vigila.operators import learning as L
from vigila.operators import rates as R
from vigila.operators import weather as W
from vigila.operators.boosting import Boosting, class_shares, fit_trees
from vigila.operators.joins import sized_join
from vigila.operators.weather import MEASURES
from vigila.session import checkpointed, ensure_checkpoint_dir, work_dir
from vigila.sources.tables import Tables
from vigila.plans.dashboard import LABELLED_RATES_SQL

DEFAULT_AS_OF = _dt.date(2027, 1, 4)
AREA_KEYS = ["area", "year", "week"]
CITY_KEYS = ["year", "week"]
CITY_FEATURES = ["year", "week", "population", *MEASURES]
AREA_FEATURES = ["area_code", *CITY_FEATURES]

ROUNDS, SEED = 300, 42


ENCODE_LABELS_SQL = LABELLED_RATES_SQL + """
SELECT risk, CAST(row_number() OVER (ORDER BY risk) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT risk FROM labelled)
"""


CLASS_DISTRIBUTION_SQL = LABELLED_RATES_SQL + """
SELECT risk, count(*) AS rows FROM labelled GROUP BY risk
"""


def class_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per risk label of the area-week rates; sizes the splits and the oversampling."""
    t = Tables(spark, tables_dir)
    return R.classified_rates(t.case_records, t.population).groupBy("risk").agg(F.count(F.lit(1)).alias("rows"))


def encode_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integer code of every risk label of the area-week rates, in sorted text order."""
    t = Tables(spark, tables_dir)
    labels = R.classified_rates(t.case_records, t.population).select("risk").distinct()
    names = label_names(labels)
    return labels.select("risk", _label_code(names).alias("code"))


def label_names(df: DataFrame) -> list[str]:
    """The distinct risk labels in text order; a label's place is its code."""
    return sorted(row.risk for row in df.select("risk").distinct().where("risk is not null").collect())


def _label_code(names: list[str]):
    return (F.array_position(F.array(*map(F.lit, names)), F.col("risk")) - 1).cast("int")


# -- training data ---------------------------------------------------------

def area_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return FT.feature_table(R.classified_rates(t.case_records, t.population), W.weekly_weather(t.weather_responses))


def city_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FT.classify_city(FT.citywide_weekly(area_rows(spark, tables_dir)))


def stratified_split(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Area-week rates split 80/10/10 into train, validation and test by risk class."""
    t = Tables(spark, tables_dir)
    rows = R.classified_rates(t.case_records, t.population).select(*AREA_KEYS, "risk")
    return L.split_rows(rows, "risk", AREA_KEYS, seed).select(*AREA_KEYS, "risk", "split")


def guarded_split(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """City weeks split like the area rows, unstratified where a class is too small."""
    rows = city_rows(spark, tables_dir).select(*CITY_KEYS, "risk")
    return L.split_rows(rows, "risk", CITY_KEYS, seed, guarded=True).select(*CITY_KEYS, "risk", "split")


def _filled(df: DataFrame, means: dict) -> DataFrame:
    return df.fillna({k: float(v) for k, v in means.items()})


def smote_oversample(spark: SparkSession, tables_dir: str, k: int = 5, seed: int = SEED) -> DataFrame:
    """Training area-weeks plus synthetic rows that bring every class to the largest one's size."""
    rows = L.split_rows(area_rows(spark, tables_dir), "risk", AREA_KEYS, seed)
    train = rows.where(F.col("split") == "train").select(
        F.struct(*AREA_KEYS).alias("_id"), "risk", *[F.col(c).cast("double") for c in CITY_FEATURES])
    train = _filled(train, L.fill_means(train, CITY_FEATURES))
    return L.smote(train, CITY_FEATURES, "risk", k, seed).select("risk", "synthetic", *CITY_FEATURES)


# -- fitting ----------------------------------------------------------------

@dataclass
class RiskModel:
    """A trained classifier with everything that scoring needs."""

    features: list[str]
    labels: list[str]
    means: dict[str, float]
    trees: pd.DataFrame
    areas: DataFrame | None = None    # area, area_code

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``shares``, the probability of each label, and ``predicted_risk``.

        Missing measures count as their training means.  Rows of areas that training didn't see are left out.
        """
        coded = sized_join(df, self.areas, "area", "inner") if self.areas is not None else df
        inputs = F.array(*[F.coalesce(F.col(f).cast("double"), F.lit(self.means[f])) for f in self.features])
        scored = coded.withColumn("shares", class_shares(inputs, self.trees, len(self.labels)))
        best = F.array_position("shares", F.array_max("shares")).cast("int")
        return scored.withColumn("predicted_risk", F.element_at(F.array(*map(F.lit, self.labels)), best)).drop("area_code")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a folder, in place of an earlier one."""
        spark.createDataFrame(self.trees).coalesce(1).write.mode("overwrite").parquet(f"{path}/trees")
        about = [(self.features, self.labels, self.means, self.areas is not None)]
        schema = "features array<string>, labels array<string>, means map<string,double>, has_areas boolean"
        spark.createDataFrame(about, schema).coalesce(1).write.mode("overwrite").parquet(f"{path}/about")
        if self.areas is not None:
            self.areas.write.mode("overwrite").parquet(f"{path}/areas")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RiskModel":
        about = spark.read.parquet(f"{path}/about").first()
        areas = spark.read.parquet(f"{path}/areas") if about.has_areas else None
        return cls(about.features, about.labels, about.means, spark.read.parquet(f"{path}/trees").toPandas(), areas)


def _fit(train: DataFrame, features: list[str], k: int, smote_guard: bool, rounds: int, areas: DataFrame | None = None) -> RiskModel:
    """Fit the trees on training rows, oversampled unless the guard finds a class too small for ``k`` neighbours."""
    coded = sized_join(train, areas, "area", "inner") if areas is not None else train
    key = F.struct(*[c for c in AREA_KEYS if c in train.columns]).alias("_id")
    rows = coded.select(key, "risk", *[F.col(f).cast("double") for f in features])
    means = L.fill_means(rows, features)
    filled = checkpointed(_filled(rows, means))
    counts = L.class_counts(filled, "risk")
    if not smote_guard or (len(counts) > 1 and min(counts.values()) >= k + 1):
        filled = L.smote(filled, features, "risk", k, SEED)
    labels = sorted(counts)
    rows = checkpointed(filled.select(F.array(*features).alias("features"), _label_code(labels).alias("label")))
    return RiskModel(features, labels, means, fit_trees(rows, len(labels), Boosting(rounds=rounds, seed=SEED)), areas)


def fit_area_model(features_df: DataFrame, rounds: int = ROUNDS, seed: int = SEED) -> tuple[RiskModel, DataFrame]:
    """Split the area rows, fit the area model on the oversampled train split; (model, split rows)."""
    rows = checkpointed(L.split_rows(features_df, "risk", AREA_KEYS, seed))
    areas = with_positions(rows.select("area").where("area is not null").distinct(), [F.col("area")])
    areas = checkpointed(areas.select("area", (F.col("position") - 1).alias("area_code")))
    return _fit(rows.where(F.col("split") == "train"), AREA_FEATURES, 5, False, rounds, areas), rows


def fit_city_model(city: DataFrame, rounds: int = ROUNDS, seed: int = SEED) -> tuple[RiskModel, DataFrame]:
    rows = checkpointed(L.split_rows(city, "risk", CITY_KEYS, seed, guarded=True))
    return _fit(rows.where(F.col("split") == "train"), CITY_FEATURES, 3, True, rounds), rows


FIT = {"area": fit_area_model, "city": fit_city_model}


# -- the model registry --------------------------------------------------------

class ModelRegistry:
    """Saved models under ``root/v<N>/<name>``.

    ``root/_current/version=<N>`` lists the models of a version and is written last, so models that
    are published together become current together, and only when all are saved.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _versions(self) -> dict[str, int]:
        try:
            rows = self.spark.read.schema("name string, version int").json(f"{self.root}/_current").groupBy("name").agg(
                F.max("version").alias("version")).collect()
        except Exception as err:  # nothing published yet
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return {}
            raise
        return {row["name"]: row["version"] for row in rows}

    def has(self, name: str) -> bool:
        return name in self._versions()

    def publish(self, models: dict[str, RiskModel]) -> None:
        version = max(self._versions().values(), default=0) + 1
        for name, model in models.items():
            model.save(self.spark, f"{self.root}/v{version}/{name}")
        names = self.spark.createDataFrame([(name,) for name in models], "name string")
        names.coalesce(1).write.json(f"{self.root}/_current/version={version}")

    def load(self, name: str) -> RiskModel:
        return RiskModel.load(self.spark, f"{self.root}/v{self._versions()[name]}/{name}")


def registry_for(spark: SparkSession, tables_dir: str) -> ModelRegistry:
    """The registry of models trained on the rows that ``tables_dir`` holds now.

    Changed tables have another registry, so no model is reused for rows it was not trained on.
    """
    base = ensure_checkpoint_dir(spark)
    t = Tables(spark, tables_dir)
    content = [df.agg(F.count("*"), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first()
               for df in (t.case_records, t.population, t.weather_responses)]
    digest = hashlib.sha1(f"{content}".encode()).hexdigest()[:16]
    return ModelRegistry(spark, f"{base}/vigila/models/{digest}")


def _labelled_rows(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return checkpointed(area_rows(spark, tables_dir) if name == "area" else city_rows(spark, tables_dir))


def _train(spark: SparkSession, tables_dir: str, name: str, rounds: int) -> tuple[RiskModel, DataFrame]:
    """Fit one model, publish it, and return it with its split rows."""
    model, rows = FIT[name](_labelled_rows(spark, tables_dir, name), rounds)
    registry_for(spark, tables_dir).publish({name: model})
    return model, rows


def _saved(spark: SparkSession, tables_dir: str, name: str, rounds: int) -> RiskModel:
    """The saved model for the tables as they are; trained first if there is none."""
    registry = registry_for(spark, tables_dir)
    return registry.load(name) if registry.has(name) else _train(spark, tables_dir, name, rounds)[0]


def refresh(features_df: DataFrame, registry: ModelRegistry, rounds: int = ROUNDS) -> DataFrame:
    """Retrain both models on labelled area rows and publish them together.

    The rows are checkpointed, as both models need them; the previous models
    stay current if either fit fails.
    """
    features_df = checkpointed(features_df)
    area_model, area_split = fit_area_model(features_df, rounds)
    city = checkpointed(FT.classify_city(FT.citywide_weekly(features_df)))
    city_model, city_split = fit_city_model(city, rounds)
    registry.publish({"area": area_model, "city": city_model})

    def summary(name, split):
        return split.groupBy().agg(
            F.lit(name).alias("model"), F.count(F.lit(1)).alias("labelled_rows"),
            F.count_distinct("risk").cast("int").alias("classes"),
            F.sum(F.when(F.col("split") == "train", 1).otherwise(0)).cast("bigint").alias("train_rows"),
            F.sum(F.when(F.col("split") == "validation", 1).otherwise(0)).cast("bigint").alias("validation_rows"),
            F.sum(F.when(F.col("split") == "test", 1).otherwise(0)).cast("bigint").alias("test_rows"))

    return summary("area", area_split).unionByName(summary("city", city_split))


def refresh_models(spark: SparkSession, tables_dir: str, rounds: int = ROUNDS) -> DataFrame:
    """Retrain and save both risk models; row counts of each model's labels and splits."""
    return refresh(area_rows(spark, tables_dir), registry_for(spark, tables_dir), rounds)


# -- scoring -----------------------------------------------------------------

def train_area_model(spark: SparkSession, tables_dir: str, rounds: int = ROUNDS) -> DataFrame:
    """Train and save the area model; the held-out test area-weeks with true and predicted risk."""
    model, rows = _train(spark, tables_dir, "area", rounds)
    return model.transform(rows.where("split = 'test'")).select(*AREA_KEYS, "risk", "predicted_risk")


def train_city_model(spark: SparkSession, tables_dir: str, rounds: int = ROUNDS) -> DataFrame:
    """Train and save the city model; the held-out test weeks with true and predicted risk."""
    model, rows = _train(spark, tables_dir, "city", rounds)
    return model.transform(rows.where("split = 'test'")).select(*CITY_KEYS, "risk", "predicted_risk")


def log_loss(scored: DataFrame, labels: list[str]) -> DataFrame:
    """Mean of -ln(p_true) with p clipped to [1e-15, 1]; one row: rows, log_loss."""
    known = F.coalesce(F.get("shares", _label_code(labels)), F.lit(0.0))  # a class absent from training has no share
    p = F.least(F.lit(1.0), F.greatest(F.lit(1e-15), known))
    return scored.agg(F.count(F.lit(1)).alias("rows"), F.avg(-F.log(p)).alias("log_loss"))


def validation_log_loss(spark: SparkSession, tables_dir: str, rounds: int = ROUNDS) -> DataFrame:
    """Multiclass log loss of the saved area and city models on their validation rows."""
    parts = []
    for name, keys in (("area", AREA_KEYS), ("city", CITY_KEYS)):
        model = _saved(spark, tables_dir, name, rounds)
        rows = L.split_rows(_labelled_rows(spark, tables_dir, name), "risk", keys, SEED, guarded=name == "city")
        scored = log_loss(model.transform(rows.where("split = 'validation'")), model.labels)
        parts.append(scored.select(F.lit(name).alias("model"), "rows", "log_loss"))
    return parts[0].unionByName(parts[1])


def model_round_trip(spark: SparkSession, tables_dir: str, rounds: int = ROUNDS) -> DataFrame:
    """Train the area model, save it twice over one place, and score every feature row before and after loading it."""
    rows = _labelled_rows(spark, tables_dir, "area")
    model, _ = fit_area_model(rows, rounds)
    place = f"{work_dir(spark, 'round-trip')}/area"
    model.save(spark, place)
    model.save(spark, place)
    before = model.transform(rows).select(*AREA_KEYS, F.col("predicted_risk").alias("before"))
    after = RiskModel.load(spark, place).transform(rows).select(*AREA_KEYS, F.col("predicted_risk").alias("after"))
    return before.join(after, AREA_KEYS)


# -- forecasting ---------------------------------------------------------------

def area_forecast(model: RiskModel, population: DataFrame, weekly: DataFrame, as_of=DEFAULT_AS_OF, n: int = 10) -> DataFrame:
    """Each area's predicted risk for ``n`` weeks from its latest population and typical weather."""
    return _forecast(model, FT.latest_population(population), weekly, as_of, n)


def city_forecast(model: RiskModel, population: DataFrame, weekly: DataFrame, as_of=DEFAULT_AS_OF, n: int = 10,
                  basis: str = "latest") -> DataFrame:
    """The whole city's predicted risk for ``n`` weeks; its area is null.

    ``basis`` 'latest' feeds the sum of each area's latest population;
    'history' the sum of every stored population row.
    """
    total = F.col({"latest": "latest_sum", "history": "history_sum"}[basis])
    city = FT.city_population(population).select(F.lit(None).cast("string").alias("area"), total.alias("population"))
    return _forecast(model, city, weekly, as_of, n)


def _forecast(model: RiskModel, latest: DataFrame, weekly: DataFrame, as_of, n: int) -> DataFrame:
    rows = FT.future_features(FT.future_grid(latest, as_of, n), W.climatology(weekly))
    week_range = calendar.week_label(calendar.iso_monday("year", "week")).alias("week_range")
    return model.transform(rows).select("area", "step", week_range, "predicted_risk")


def forecast_area_risk(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, n: int = 10,
                       out_dir: str | None = None, rounds: int = ROUNDS) -> DataFrame:
    """Each area's predicted risk for the next n weeks from the saved area model; written as a table."""
    t = Tables(spark, tables_dir)
    model = _saved(spark, tables_dir, "area", rounds)
    out = out_dir or work_dir(spark, "forecasts")
    scored = area_forecast(model, t.population, W.weekly_weather(t.weather_responses), as_of, n)
    scored.write.mode("overwrite").parquet(f"{out}/area_forecast")
    return spark.read.parquet(f"{out}/area_forecast")


def forecast_city_risk(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, n: int = 10,
                       basis: str = "latest", rounds: int = ROUNDS) -> DataFrame:
    """City-wide predicted risk for the next n weeks from the saved city model."""
    t = Tables(spark, tables_dir)
    model = _saved(spark, tables_dir, "city", rounds)
    return city_forecast(model, t.population, W.weekly_weather(t.weather_responses), as_of, n, basis).drop("area")
