"""Feature tables for the qualifying and lap-time models, and their preparation steps.

Season-level features (a few rows per driver and season) are built for all
seasons in one plan; only the lap table grows with the data, and season
features are joined onto it by (year, driver) keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators import indices, timing
from paddock.operators.common import attach_scalar

QUALIFYING_FEATURE_COLUMNS = (
    "year", "driver", "driver_id", "team", "championship_position", "championship_points",
    "avg_qualifying_position", "overall_driver_index", "avg_qualifying_gap_vs_teammate",
    "qualifying_consistency", "times_ahead", "driver_quali_index", "avg_team_qualifying_position",
    "best_team_grid_position", "team_qualifying_consistency", "team_front_row_lockouts",
    "team_q3_appearances", "team_q3_percentage", "car_quali_index", "rainfall", "qualifying_time_s",
)

# Numeric qualifying features fed to the models (17), plus the two category codes.
QUALIFYING_NUMERIC = (
    "year", "championship_position", "championship_points", "avg_qualifying_position",
    "avg_qualifying_gap_vs_teammate", "qualifying_consistency", "times_ahead", "driver_quali_index",
    "overall_driver_index", "avg_team_qualifying_position", "best_team_grid_position",
    "team_qualifying_consistency", "team_front_row_lockouts", "team_q3_appearances", "team_q3_percentage",
    "car_quali_index", "rainfall",
)
QUALIFYING_MODEL_FEATURES = QUALIFYING_NUMERIC + ("driver_encoded", "team_encoded")

# The 25 lap-model features.
LAP_MODEL_FEATURES = (
    "LapNumber", "Stint", "TyreLife", "TyreLife_squared", "championship_position", "championship_points",
    "avg_race_position", "wins", "reliability_rate", "driver_race_index", "overall_driver_index",
    "avg_team_finish_position", "team_wins", "team_points_finishes", "total_team_points", "team_podiums",
    "team_reliability_rate", "car_race_index", "GridPosition", "driver_performance_index",
    "team_performance_index", "driver_encoded", "team_encoded", "circuit_encoded", "Compound_encoded",
)


def event_rounds(results: DataFrame, circuit: str) -> DataFrame:
    """Per season, the lowest round held at ``circuit``."""
    return results.filter(F.col("circuit") == circuit).groupBy("year").agg(F.min("round").alias("event_round"))


def of_events(rounds: DataFrame) -> Column:
    """Condition on year and round that only the rows of these events meet.

    ``rounds`` has one row per season of a look-back, so its few values become constants.
    Parquet scans then skip all files and row groups without these events, before
    anything is shuffled.
    """
    at_events = [(F.col("year") == r.year) & (F.col("round") == r.event_round) for r in rounds.collect()]
    return reduce(Column.__or__, at_events, F.lit(False))


def _no_nulls(cols: list[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def qualifying_features(dc: DataFrame, quali: DataFrame, race: DataFrame, weather: DataFrame,
                        target_year: int, circuit: str, lookback: int = 6) -> DataFrame:
    """One feature row per championship row of seasons ``target_year - lookback`` .. ``target_year``.

    Season summary, team-mate comparison (sides merged, joined on driver and
    team) and team qualifying index; past seasons carry the decisive lap at
    the season's first event at ``circuit`` (seconds) and its rain flag, the
    target season rain 0 and a NULL label. Rows with a NULL anywhere else are
    dropped.
    """
    lo, hi = target_year - lookback, target_year

    def in_range(df: DataFrame) -> DataFrame:
        return df.filter(F.col("year").between(lo, hi))

    q = in_range(quali)
    summary = indices.driver_season_summary(in_range(dc), q, in_range(race))
    mate = indices.teammate_qualifying_index(q, merge_sides=True).select(
        "year", "driver_id", F.col("constructor").alias("team"),
        F.col("avg_gap").alias("avg_qualifying_gap_vs_teammate"),
        F.col("consistency").alias("qualifying_consistency"), "times_ahead", "driver_quali_index",
    )
    team = indices.team_qualifying_index(q).select(
        "year", F.col("constructor").alias("team"),
        F.col("avg_qualifying_position").alias("avg_team_qualifying_position"),
        F.col("best_grid_position").alias("best_team_grid_position"),
        F.col("qualifying_consistency").alias("team_qualifying_consistency"),
        F.col("front_row_lockouts").alias("team_front_row_lockouts"),
        F.col("q3_appearances").alias("team_q3_appearances"),
        F.col("q3_percentage").alias("team_q3_percentage"),
        "car_quali_index",
    )
    event = event_rounds(q, circuit)
    best = timing.qualifying_best_time(q).join(event, "year").filter(F.col("round") == F.col("event_round"))
    labels = best.groupBy("year", "driver_id").agg(
        F.min_by("qualifying_time_ms", "id").alias("t_ms"), F.first("event_round").alias("event_round")
    )
    wet = timing.wet_sessions(weather.filter(F.col("session") == "Qualifying")).select(
        "year", F.col("round").alias("event_round"), "rainfall"
    )
    labelled = labels.join(wet, ["year", "event_round"], "left").select(
        "year", "driver_id", (F.col("t_ms") / F.lit(1000.0)).alias("label_s"),
        F.coalesce("rainfall", F.lit(0)).alias("wet"),
    )
    out = (summary.join(mate, ["year", "driver_id", "team"], "left")
           .join(team, ["year", "team"], "left")
           .join(labelled, ["year", "driver_id"], "left"))
    is_target = F.col("year") == target_year
    out = out.withColumn("rainfall", F.when(is_target, F.lit(0)).otherwise(F.col("wet")).cast("int"))
    out = out.withColumn("qualifying_time_s", F.when(is_target, F.lit(None)).otherwise(F.col("label_s")).cast("double"))
    required = [c for c in QUALIFYING_FEATURE_COLUMNS if c != "qualifying_time_s"]
    keep = _no_nulls(required) & (is_target | F.col("qualifying_time_s").isNotNull())
    return out.filter(keep).select(*QUALIFYING_FEATURE_COLUMNS)


def training_set(features: DataFrame, target_year: int, lookback: int = 6) -> DataFrame:
    """Labelled rows of the ``lookback`` seasons before ``target_year`` plus the unlabelled target rows."""
    past = F.col("year").between(target_year - lookback, target_year - 1) & F.col("qualifying_time_s").isNotNull()
    target = F.col("year") == target_year
    return features.filter(past | target).withColumn("is_target", target).withColumn(
        "qualifying_time_s", F.when(target, F.lit(None).cast("double")).otherwise(F.col("qualifying_time_s"))
    )


def race_features(dc: DataFrame, race: DataFrame, quali: DataFrame, laps: DataFrame, feed: DataFrame,
                  weather: DataFrame, target_year: int, circuit: str, lookback: int = 6) -> DataFrame:
    """Race feature rows: per driver and season, expanded to one row per lap at ``circuit`` in past seasons.

    Season summary, driver race index and team race index are joined on
    (year, driver_id, team) and (year, team), then deduplicated to one row per
    (year, driver, team) keeping the lowest driver race index. Past seasons
    join the enriched laps of the season's first race at ``circuit``; the
    target season keeps one row per driver with rain 0 and no lap columns.
    """
    lo, hi = target_year - lookback, target_year

    def in_range(df: DataFrame) -> DataFrame:
        return df.filter(F.col("year").between(lo, hi))

    r = in_range(race)
    summary = indices.driver_season_summary(in_range(dc), in_range(quali), r)
    dri = indices.driver_race_index(r).select(
        "year", "driver_id", F.col("constructor").alias("team"), "wins", "reliability_rate", "driver_race_index"
    )
    tri = indices.team_race_index(r).select(
        "year", F.col("constructor").alias("team"),
        F.col("avg_finish_position").alias("avg_team_finish_position"), F.col("wins").alias("team_wins"),
        F.col("points_finishes").alias("team_points_finishes"), F.col("total_points").alias("total_team_points"),
        F.col("podiums").alias("team_podiums"), F.col("reliability_rate").alias("team_reliability_rate"),
        "car_race_index",
    )
    season = (summary.join(dri, ["year", "driver_id", "team"], "left").join(tri, ["year", "team"], "left")
              .withColumn("circuit", F.lit(circuit)))
    season = timing.dedupe_entries(
        season, ["year", "driver", "team", "circuit"],
        [("driver_race_index", "desc", True), ("driver_id", "asc", False)],
    )
    at_event = (F.col("session") == "Race") & of_events(event_rounds(r, circuit))
    lap_rows = timing.enrich_laps(
        timing.latest_laps(laps.filter(at_event)), feed.filter(at_event), weather.filter(at_event),
    ).select(
        "year", F.col("Driver").alias("driver_id"), F.col("Team").alias("lap_team"), "LapNumber", "Stint", "Compound", "TyreLife",
        F.col("grid_position").alias("GridPosition"), "rainfall", "pit_in", "pit_out", "LapTime",
    )
    is_target = F.col("year") == target_year
    past = season.filter(~is_target)
    # A lap belongs to the team it was driven for; without a championship row for that team, to the driver's first.
    own = past.select("year", "driver_id", "team").join(lap_rows.select("year", "driver_id", "lap_team").distinct(), ["year", "driver_id"])
    own = own.groupBy("year", "driver_id", "lap_team").agg(F.min(F.struct(~F.col("team").eqNullSafe(F.col("lap_team")), "team"))["team"].alias("team"))
    lap_rows = lap_rows.withColumn("lap_team", F.coalesce("lap_team", F.lit(""))).join(own.withColumn("lap_team", F.coalesce("lap_team", F.lit(""))), ["year", "driver_id", "lap_team"]).drop("lap_team")
    past = past.join(lap_rows, ["year", "driver_id", "team"])
    lap_cols = ["LapNumber", "Stint", "Compound", "TyreLife", "GridPosition", "pit_in", "pit_out", "LapTime"]
    target = season.filter(is_target).select(
        "*", *[F.lit(None).cast(t).alias(c) for c, t in zip(
            lap_cols, ["int", "int", "string", "int", "int", "int", "int", "long"])],
        F.lit(0).alias("rainfall"),
    )
    out = past.unionByName(target).withColumn("lap_time_s", F.col("LapTime") / F.lit(1000.0))
    required = list(season.columns) + ["rainfall"]
    keep = _no_nulls(required) & (is_target | _no_nulls(["LapNumber", "LapTime"]))
    return out.filter(keep)


def encode_categories(df: DataFrame, cols: list[str]) -> DataFrame:
    """Codes 0, 1, 2, ... for each column's distinct non-NULL values in code-point order.

    One row per (column_name, value). All columns are read in one pass; the
    distinct values of a column (a dimension's cardinality) are ranked within
    that column.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])
    vals = df.select(F.inline(pairs)).filter(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("column_name").orderBy("value")
    return vals.select("column_name", "value", (F.row_number().over(w) - 1).cast("int").alias("code"))


def apply_codes(df: DataFrame, codes: DataFrame, col: str, out_col: str | None = None) -> DataFrame:
    """Add ``out_col`` with the code of ``col``; NULL or unseen values get -1."""
    out_col = out_col or f"{col}_encoded"
    m = codes.filter(F.col("column_name") == col).select(F.col("value").alias("__v"), F.col("code").alias(out_col))
    joined = df.join(m, F.col(col).cast("string") == F.col("__v"), "left").drop("__v")
    return joined.withColumn(out_col, F.coalesce(F.col(out_col), F.lit(-1)).cast("int"))


def impute_means(df: DataFrame, cols: dict[str, str], scope: str = "all", split_col: str = "split") -> DataFrame:
    """Fill NULLs with the column mean: of all rows, of each split, or of the training rows.

    ``cols`` maps input column to output column (as DOUBLE). A column without
    any value stays NULL.
    """
    means = [F.avg(F.col(c).cast("double")).alias(f"__mean_{c}") for c in cols]
    if scope == "all":
        out = attach_scalar(df, df.agg(*means))
    elif scope == "train":
        out = attach_scalar(df, df.filter(F.col(split_col) == "train").agg(*means))
    elif scope == "split":
        out = df.join(df.groupBy(split_col).agg(*means), split_col, "left")
    else:
        raise ValueError(f"unknown scope {scope}")
    for c, o in cols.items():
        out = out.withColumn(o, F.coalesce(F.col(c).cast("double"), F.col(f"__mean_{c}")))
    return out.drop(*[f"__mean_{c}" for c in cols])


def split_bucket(key: Column, seed: int = 42) -> Column:
    """A uniform bucket in [0, 10000) from an md5 of the seed and the row key.

    Depends only on the key and the seed, never on partitioning or row order.
    """
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), key.cast("string")))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("long"), F.lit(10000))


def split_dataset(df: DataFrame, key: Column, target_year: int, validation_share: float = 0.2, seed: int = 42,
                  year_col: str = "year", scoring: Column | None = None) -> DataFrame:
    """Add ``split``: 'score' for target-season rows (or ``scoring``), else 'train' or 'validation' 80/20."""
    score = scoring if scoring is not None else F.coalesce(F.col(year_col) == target_year, F.lit(False))
    threshold = int(round(validation_share * 10000))
    return df.withColumn(
        "split",
        F.when(score, F.lit("score")).when(split_bucket(key, seed) < threshold, F.lit("validation"))
        .otherwise(F.lit("train")),
    )


def standardize(df: DataFrame, col: str | list[str], train: Column, out_col: str | list[str] = "z") -> DataFrame:
    """Z-score columns with the training rows' mean and population standard deviation (1 if 0).

    All columns' statistics come from one aggregation over the training rows,
    attached to every row as a one-row broadcast.
    """
    cols = [col] if isinstance(col, str) else list(col)
    outs = [out_col] if isinstance(out_col, str) else list(out_col)
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"__mu{i}"), F.stddev_pop(x).alias(f"__sd{i}")]
    out = attach_scalar(df, df.filter(train).agg(*aggs))
    z = {}
    for i, (c, o) in enumerate(zip(cols, outs)):
        sd = F.when(F.col(f"__sd{i}") == 0, F.lit(1.0)).otherwise(F.col(f"__sd{i}"))
        z[o] = (F.col(c).cast("double") - F.col(f"__mu{i}")) / sd
    out = out.withColumns(z)
    return out.drop(*[f"__mu{i}" for i in range(len(cols))], *[f"__sd{i}" for i in range(len(cols))])


LAP_CATEGORIES = ("driver_id", "team", "circuit", "Compound")


def lap_model_features(race_rows: DataFrame, codes: DataFrame | None = None) -> DataFrame:
    """Race feature rows with squared tyre life, the two interaction terms and category codes.

    ``codes`` are those of encode_categories; without them, they are made from these rows.
    Returns the 25 features plus keys and the label ``lap_time_s``.
    """
    df = race_rows.withColumn("TyreLife_squared", (F.col("TyreLife") * F.col("TyreLife")).cast("double"))
    df = df.withColumn("driver_performance_index", F.col("overall_driver_index") * F.col("reliability_rate"))
    df = df.withColumn("team_performance_index", F.col("car_race_index") * F.col("team_reliability_rate"))
    codes = encode_categories(df, list(LAP_CATEGORIES)) if codes is None else codes
    for name in LAP_CATEGORIES:
        df = apply_codes(df, codes, name, f"{name.removesuffix('_id')}_encoded")
    numeric = [F.col(c).cast("double").alias(c) for c in LAP_MODEL_FEATURES]
    return df.select("year", "driver", "driver_id", "team", *numeric, "lap_time_s")
