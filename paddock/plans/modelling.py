"""Feature, model and prediction jobs over a table folder: each takes ``(spark, source)``.

Models are refitted from the tables on each call of a fitting job; within one
session a fit is reused by the jobs that need the same fitted ensemble.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.operators import features as feat
from paddock.operators import championship, indices, lapmodel, models, season, timing
from paddock.plans.reports import AS_OF
from paddock.session import ensure_checkpoint_dir, scratch_path
from paddock.sources import sinks
from paddock.sources.tables import Catalog


TARGET_YEAR = 2026
LOOKBACK = 6
TREES = 200
SEED = 42

_FITS: dict = {}

SPLIT_DATASET_SQL = """
SELECT id,
       CASE WHEN year = 2026 THEN 'score'
            WHEN ('0x' || substr(md5('42:' || CAST(id AS VARCHAR)), 1, 8))::BIGINT % 10000 < 2000
            THEN 'validation' ELSE 'train' END AS split
FROM qualifying_results
"""

STANDARDIZE_SQL = """
WITH s AS (
  SELECT avg(fastest_lap_time_ms) AS mu, stddev_pop(fastest_lap_time_ms) AS sd
  FROM race_results WHERE year < 2026
)
SELECT id, (fastest_lap_time_ms - mu) / CASE WHEN sd = 0 THEN 1 ELSE sd END AS z
FROM race_results, s
"""

_STAND_IN_SQL = """
WITH r AS (
  SELECT id, year, round, fastest_lap_time_ms / 1000.0 AS y FROM race_results
  WHERE fastest_lap_time_ms IS NOT NULL
), p AS (
  SELECT id, 'best' AS model, y, min(y) OVER (PARTITION BY year, round) AS p FROM r
  UNION ALL
  SELECT id, 'mean', y, avg(y) OVER (PARTITION BY year, round) FROM r
)
"""

REGRESSION_METRICS_SQL = _STAND_IN_SQL + """
, m AS (SELECT model, avg(y) AS ybar FROM p GROUP BY model)
SELECT p.model, count(*) AS n, avg(abs(y - p)) AS mae, avg((y - p) * (y - p)) AS mse,
       sqrt(avg((y - p) * (y - p))) AS rmse,
       CASE WHEN sum((y - ybar) * (y - ybar)) > 0
            THEN 1 - sum((y - p) * (y - p)) / sum((y - ybar) * (y - ybar)) END AS r2
FROM p JOIN m USING (model) GROUP BY p.model
"""

BLEND_PREDICTIONS_SQL = _STAND_IN_SQL + """
, mae AS (SELECT model, avg(abs(y - p)) AS mae FROM p GROUP BY model)
, w AS (
  SELECT model, CASE WHEN (SELECT count(*) FROM mae WHERE mae = 0) > 0
                     THEN CASE WHEN mae = 0 THEN 1.0 / (SELECT count(*) FROM mae WHERE mae = 0) ELSE 0 END
                     ELSE (1 / mae) / (SELECT sum(1 / mae) FROM mae) END AS w
  FROM mae
)
SELECT id, sum(w * p) AS blended FROM p JOIN w USING (model) GROUP BY id
"""

IMPUTE_MEANS_SQL = """
SELECT year, round, session, Driver, LapNumber,
       coalesce(CAST(LapTime AS DOUBLE), avg(LapTime) OVER ()) AS lap_time_filled,
       coalesce(CAST(TyreLife AS DOUBLE), avg(TyreLife) OVER ()) AS tyre_life_filled
FROM lap_times
"""

ENCODE_CATEGORIES_SQL = """
SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS code
FROM (
  SELECT DISTINCT 'driver_id' AS column_name, driver_id AS value FROM race_results WHERE driver_id IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'constructor', constructor FROM race_results WHERE constructor IS NOT NULL
)
"""


def default_circuit(spark: SparkSession, source: str, target_year: int = TARGET_YEAR) -> str:
    """Circuit of the target season's next race as of the reporting date (one calendar row)."""
    nxt = season.next_race(Catalog(spark, source).race_calendar, AS_OF).filter(F.col("year") == target_year)
    row = nxt.select("circuit").collect()
    if not row or row[0][0] is None:
        raise ValueError(f"no next race in {target_year}")
    return row[0][0]


def _entries(t: Catalog, exclusions: list | None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Championship, race and qualifying rows without the excluded (driver, team) pairs."""
    leave_out = indices.exclude_entries
    return (leave_out(t.drivers_championship, exclusions, team_col="constructors"), leave_out(t.race_results, exclusions),
            leave_out(t.qualifying_results, exclusions))


def qualifying_features(spark: SparkSession, source: str, circuit: str | None = None,
                        target_year: int = TARGET_YEAR, exclusions: list | None = None) -> DataFrame:
    t = Catalog(spark, source)
    championship, race, quali = _entries(t, exclusions)
    circuit = circuit or default_circuit(spark, source, target_year)
    return feat.qualifying_features(championship, quali, race, t.weather_samples, target_year, circuit, LOOKBACK)


def training_set(spark: SparkSession, source: str, circuit: str | None = None,
                 target_year: int = TARGET_YEAR, exclusions: list | None = None) -> DataFrame:
    """Six labelled past seasons stacked with the unlabelled target season."""
    return feat.training_set(qualifying_features(spark, source, circuit, target_year, exclusions), target_year, LOOKBACK)


def race_features(spark: SparkSession, source: str, circuit: str | None = None,
                  target_year: int = TARGET_YEAR, exclusions: list | None = None) -> DataFrame:
    t = Catalog(spark, source)
    championship, race, quali = _entries(t, exclusions)
    circuit = circuit or default_circuit(spark, source, target_year)
    return feat.race_features(championship, race, quali, t.lap_times, t.session_results, t.weather_samples,
                              target_year, circuit, LOOKBACK)


def lap_model_features(spark: SparkSession, source: str) -> DataFrame:
    """The 25 lap-model features; the race feature rows are checkpointed once, then encoded."""
    ensure_checkpoint_dir(spark)
    return feat.lap_model_features(race_features(spark, source).checkpoint())


def encode_categories(spark: SparkSession, source: str) -> DataFrame:
    return feat.encode_categories(Catalog(spark, source).race_results, ["driver_id", "constructor"])


def impute_means(spark: SparkSession, source: str) -> DataFrame:
    laps = Catalog(spark, source).lap_times
    filled = feat.impute_means(laps, {"LapTime": "lap_time_filled", "TyreLife": "tyre_life_filled"}, "all")
    return filled.select("year", "round", "session", "Driver", "LapNumber", "lap_time_filled", "tyre_life_filled")


def split_dataset(spark: SparkSession, source: str) -> DataFrame:
    q = Catalog(spark, source).qualifying_results
    return feat.split_dataset(q, F.col("id"), TARGET_YEAR, 0.2, SEED).select("id", "split")


def standardize(spark: SparkSession, source: str) -> DataFrame:
    race = Catalog(spark, source).race_results
    z = feat.standardize(race, "fastest_lap_time_ms", F.col("year") < TARGET_YEAR)
    return z.select("id", "z")


def _stand_in_predictions(spark: SparkSession, source: str) -> DataFrame:
    """(id, model, y, p): each race's best and mean fastest lap as two simple predictors.

    Per-race statistics are a partially aggregated group-by joined back to the
    rows, so a very large race is reduced map-side rather than windowed in one task.
    """
    race = Catalog(spark, source).race_results.filter(F.col("fastest_lap_time_ms").isNotNull())
    rows = race.select("id", "year", "round", (F.col("fastest_lap_time_ms") / F.lit(1000.0)).alias("y"))
    per_race = rows.groupBy("year", "round").agg(F.min("y").alias("best"), F.avg("y").alias("mean"))
    both = rows.join(per_race, ["year", "round"])
    return both.select("id", "y", F.inline(F.array(
        F.struct(F.lit("best").alias("model"), F.col("best").alias("p")),
        F.struct(F.lit("mean").alias("model"), F.col("mean").alias("p")),
    )))


def regression_metrics(spark: SparkSession, source: str) -> DataFrame:
    return models.regression_metrics(_stand_in_predictions(spark, source), "y", "p")


def blend_predictions(spark: SparkSession, source: str) -> DataFrame:
    scored = _stand_in_predictions(spark, source)
    metrics = models.regression_metrics(scored, "y", "p")
    return models.blend_predictions(scored, metrics, "inverse_mae", "id", "p")


# ------------------------------------------------------------ qualifying model

def _row_key() -> F.Column:
    return F.concat_ws("|", F.col("year").cast("string"), "driver_id", "team",
                       F.col("championship_position").cast("string"))


def prepared_qualifying(spark: SparkSession, source: str, circuit: str | None = None,
                        target_year: int = TARGET_YEAR, fit_codes_on: str = "all",
                        exclusions: list | None = None) -> DataFrame:
    """Training set with codes, mean-filled features, a row key and the split column."""
    ts = training_set(spark, source, circuit, target_year, exclusions).withColumn("key", _row_key())
    ts = feat.split_dataset(ts, F.col("key"), target_year, 0.2, SEED, scoring=F.col("is_target"))
    code_rows = ts if fit_codes_on == "all" else ts.filter(F.col("split") == "train")
    codes = feat.encode_categories(code_rows, ["driver_id", "team"])
    ts = feat.apply_codes(ts, codes, "driver_id", "driver_encoded")
    ts = feat.apply_codes(ts, codes, "team", "team_encoded")
    cols = {c: c for c in feat.QUALIFYING_MODEL_FEATURES}
    ts = feat.impute_means(ts, cols, "all")
    # Materialise once in the shared checkpoint folder: fitting, scoring and
    # reporting all read it, and its lineage (six seasons of indices) is long.
    ensure_checkpoint_dir(spark)
    return ts.checkpoint()


def qualifying_ensemble(spark: SparkSession, source: str, circuit: str | None = None,
                        target_year: int = TARGET_YEAR, trees: int = TREES, exclusions: list | None = None):
    """(prepared rows, fitted Ensemble) for the qualifying model.

    A fit is reused only for training rows that are equal to those it was made from.
    """
    circuit = circuit or default_circuit(spark, source, target_year)
    ts = prepared_qualifying(spark, source, circuit, target_year, exclusions=exclusions)
    rows = F.xxhash64(*ts.columns).cast("decimal(38,0)")
    key = (spark.sparkContext.applicationId, trees, SEED, *ts.agg(F.count("*"), F.sum(rows)).first())
    if key not in _FITS:
        train = ts.filter(F.col("split") == "train")
        valid = ts.filter(F.col("split") == "validation")
        ens = models.fit_ensemble(train, valid, feat.QUALIFYING_MODEL_FEATURES, "qualifying_time_s",
                                  models.qualifying_learners(trees, SEED), "key")
        ens.save(scratch_path(spark, "qualifying-models"))
        _FITS[key] = ens
    return ts, _FITS[key]


def fit_qualifying_ensemble(spark: SparkSession, source: str, exclusions: list | None = None) -> DataFrame:
    """Validation MAE, RMSE and blend weight of each qualifying model, and of the blend."""
    ts, ens = qualifying_ensemble(spark, source, exclusions=exclusions)
    valid = ts.filter(F.col("split") == "validation")
    return models.ensemble_report(ens).unionByName(models.blend_report(ens, valid, "key", "qualifying_time_s"))


def feature_importance(spark: SparkSession, source: str, path: str | None = None) -> DataFrame:
    """Importances of the 19 qualifying features in the first booster, written as CSV with a header."""
    _, ens = qualifying_ensemble(spark, source)
    imp = models.feature_importance(ens.models["booster_a"], feat.QUALIFYING_MODEL_FEATURES)
    out = path or scratch_path(spark, "feature-importance")
    imp.coalesce(1).write.option("header", True).csv(out)
    return imp


def fit_qualifying_single(spark: SparkSession, source: str) -> DataFrame:
    """One early-stopped booster; codes fitted on training rows only."""
    ts = prepared_qualifying(spark, source, fit_codes_on="train")
    train = ts.filter(F.col("split") == "train")
    valid = ts.filter(F.col("split") == "validation")
    model, trees = models.early_stopped_booster(train, valid, feat.QUALIFYING_MODEL_FEATURES, "qualifying_time_s",
                                                TREES, 20, SEED, key="key")
    scored = model.transform(models.assemble(valid, feat.QUALIFYING_MODEL_FEATURES)).select(
        F.lit("single").alias("model"), F.col("qualifying_time_s").alias("y"), F.col("prediction").alias("p")
    )
    m = models.regression_metrics(scored, "y", "p")
    return m.select("model", F.lit(trees).cast("int").alias("trees"), "mae", "rmse", "r2")


def predict_qualifying(spark: SparkSession, source: str, out_dir: str | None = None, exclusions: list | None = None) -> DataFrame:
    """Predicted qualifying order of the target season at the chosen circuit.

    One row per driver, for the team of their highest-id championship row.
    Writes the grid and the feature importances as CSV under ``out_dir``.
    """
    ts, ens = qualifying_ensemble(spark, source, exclusions=exclusions)
    dc = Catalog(spark, source).drivers_championship.filter(F.col("year") == TARGET_YEAR)
    team_of = dc.groupBy("driver_id").agg(F.max_by("constructors", "id").alias("team"))
    rows = ts.filter(F.col("split") == "score").join(team_of, ["driver_id", "team"], "left_semi")
    rows = timing.dedupe_entries(rows, ["driver_id"], [("key", "desc", False)])
    blended = ens.blended(rows, "key")
    scored = rows.join(blended, "key").select(
        "year", "driver", "driver_id", F.col("team").alias("constructor"),
        F.greatest(F.round(F.col("blended") * 1000), F.lit(1)).cast("long").alias("predicted_time_ms"),
    )
    w = Window.partitionBy("year").orderBy("predicted_time_ms", "driver_id")
    grid = scored.withColumn("position", F.row_number().over(w).cast("int"))
    grid = grid.withColumn(
        "session_phase",
        F.when(F.col("position") <= 10, "Q3").when(F.col("position") <= 15, "Q2").otherwise("Q1"),
    ).select("position", "driver", "driver_id", "constructor", "predicted_time_ms", "session_phase").cache()
    out_dir = out_dir or scratch_path(spark, "qualifying-prediction")
    sinks.export_report(grid.coalesce(1), os.path.join(out_dir, "grid"), "csv")
    imp = models.feature_importance(ens.models["booster_a"], feat.QUALIFYING_MODEL_FEATURES)
    sinks.export_report(imp.coalesce(1), os.path.join(out_dir, "feature_importance"), "csv")
    return grid


# ------------------------------------------------------------------ lap model

def _saved_lap_model(spark: SparkSession, source: str, trees: int = TREES, exclusions: list | None = None) -> tuple[str, DataFrame]:
    """Fit and save the lap model; returns its folder and the labelled rows with their split.

    Within a session, equal labelled rows use the saved model again.
    """
    ensure_checkpoint_dir(spark)
    rows = race_features(spark, source, exclusions=exclusions).checkpoint()
    codes = feat.encode_categories(rows, list(feat.LAP_CATEGORIES))
    laps = feat.lap_model_features(rows, codes).filter(F.col("lap_time_s").isNotNull())
    laps = laps.withColumn("key", F.concat_ws("|", "year", "driver_id", "team", F.col("LapNumber").cast("int")))
    laps = feat.split_dataset(laps, F.col("key"), TARGET_YEAR, 0.2, SEED, scoring=F.lit(False)).checkpoint()
    known = F.xxhash64(*laps.columns).cast("decimal(38,0)")
    key = ("laps", spark.sparkContext.applicationId, trees, SEED, *laps.agg(F.count("*"), F.sum(known)).first())
    if key not in _FITS:
        _FITS[key] = lapmodel.fit(laps, codes, models.lap_learners(trees, SEED)).save(scratch_path(spark, "lap-model"))
    return _FITS[key], laps


def fit_lap_ensemble(spark: SparkSession, source: str, trees: int = TREES, exclusions: list | None = None) -> DataFrame:
    """Held-out errors of three boosters on the 25 scaled lap features, of their plain mean and of a baseline."""
    path, laps = _saved_lap_model(spark, source, trees, exclusions)
    return lapmodel.report(lapmodel.LapModel.load(spark, path), laps)


def predict_lap_times(spark: SparkSession, source: str, model_path: str | None = None, trees: int = TREES) -> DataFrame:
    """Expected race lap time of every driver of the target season at the next circuit, fastest first.

    Scores with the lap model saved in ``model_path``; without one, fits and saves it first.
    A driver with several teams is scored for the one of their latest championship row.
    """
    model = lapmodel.LapModel.load(spark, model_path or _saved_lap_model(spark, source, trees)[0])
    rows = feat.lap_model_features(race_features(spark, source).filter(F.col("year") == TARGET_YEAR), model.codes)
    entries = Catalog(spark, source).drivers_championship.filter(F.col("year") == TARGET_YEAR)
    latest = entries.groupBy("driver_id", F.col("constructors").alias("team")).agg(F.max("id").alias("latest"))
    one = rows.join(latest, ["driver_id", "team"]).groupBy("driver_id").agg(F.max_by(F.struct(*rows.columns), "latest").alias("r"))
    scored = model.forecast(one.select("r.*")).withColumn("predicted_lap_ms", F.round(F.col("blend") * 1000).cast("long"))
    order = Window.partitionBy("year").orderBy("predicted_lap_ms", "driver_id")  # one season's drivers
    return scored.select(F.row_number().over(order).cast("int").alias("position"), "driver", "driver_id", F.col("team").alias("constructor"), "predicted_lap_ms")


# ---------------------------------------------------------------- race forecast

def race_entrants(t: Catalog, year: int = TARGET_YEAR) -> DataFrame:
    """Drivers of a season whose form is known, with the pace of their car and how often they retire.

    A driver's team is that of their latest championship row; without index rows for it they are left out.
    """
    dc = t.drivers_championship.filter(F.col("year") == year)
    race = t.race_results.filter(F.col("year") == year)
    summary = indices.driver_season_summary(dc, t.qualifying_results.filter(F.col("year") == year), race).filter(
        F.col("overall_driver_index").isNotNull()
    )
    indexed = summary.select("year", "driver_id").distinct()
    last = dc.groupBy("year", "driver_id").agg(
        F.max_by(F.struct("position", "constructors", "driver"), "id").alias("r")
    )
    chosen = indexed.join(last, ["year", "driver_id"]).select(
        "year", F.col("r.driver").alias("driver"), "driver_id", F.col("r.constructors").alias("team"),
        F.col("r.position").alias("championship_position"),
    )
    dri = indices.driver_race_index(race).groupBy("driver_id", F.col("constructor").alias("team")).agg(
        F.min("reliability_rate").alias("reliability_rate")
    )
    tri = indices.team_race_index(race).select(F.col("constructor").alias("team"), "car_race_index")
    paced = timing.pace_estimate(chosen.join(dri, ["driver_id", "team"]).join(tri, "team"))
    return paced.withColumn("dnf_probability", F.lit(1.0) - F.col("reliability_rate") / F.lit(100.0))


def predict_race(spark: SparkSession, source: str) -> DataFrame:
    """Deterministic forecast of the target season's next race: time, order and points per entrant."""
    t = Catalog(spark, source)
    # The forecast is for the season's next race; a season without one gets no rows.
    upcoming = season.next_race(t.race_calendar, AS_OF).filter(F.col("year") == TARGET_YEAR).select("year")
    entrants = race_entrants(t).join(upcoming, "year", "left_semi")
    timed = entrants.withColumn("race_time_ms", F.round(F.col("avg_lap_s") * 44 * 1000).cast("long"))
    ranked = timing.classify_race(timed, ("year",), "driver_id", "race_time_ms", ("driver", "team", "dnf_probability"))
    return ranked.select(
        F.col("position").alias("finish_position"), "driver", "driver_id", F.col("team").alias("constructor"),
        "race_time_ms", "points", "dnf_probability",
    )


def championship_odds(spark: SparkSession, source: str, as_of: dt.date = AS_OF, year: int = TARGET_YEAR, runs: int = 10_000, seed: int = SEED) -> DataFrame:
    """Each driver's chances of wins and the title, from simulations of the rounds that are left."""
    t = Catalog(spark, source)
    of_year = lambda table: table.filter(F.col("year") == year)
    now = championship.season_totals(championship.standings(of_year(t.race_results), of_year(t.sprint_race_results))).filter("entity = 'driver'")
    entrants = race_entrants(t, year).join(now.select(F.col("name").alias("driver_id"), "points"), "driver_id", "left").withColumn(
        "points_now", F.coalesce("points", F.lit(0)).cast("decimal(18,2)")).drop("points").checkpoint()
    left = of_year(t.race_calendar).filter((F.col("date") > F.lit(as_of)) & ~F.col("status").eqNullSafe("Cancelled"))
    chances = championship.simulate(entrants, left, runs, seed)
    return entrants.join(chances, "driver_id").select(
        "driver", "driver_id", F.col("team").alias("constructor"), "points_now", "mean_final_points",
        "win_share", "podium_share", "dnf_share", "title_share")
