"""All-time career reports of drivers and teams.

Each report is a small set of partially aggregated group-bys over the race
results; the hottest key (a team with a third of all rows) is reduced map-side
before any shuffle, and no group is collected whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.operators.common import by_entity, count_if, join_sorted_ints

MILESTONES = (
    "first_race", "last_race", "first_podium", "last_podium",
    "first_win", "last_win", "first_pole", "last_pole",
)


def _milestone_aggs() -> list[Column]:
    """min/max of (date, id, year, grand_prix); NULL dates order before all dates."""
    key = F.struct(F.col("date").alias("date"), F.col("id").alias("id"),
                   F.col("year").alias("year"), F.col("grand_prix").alias("grand_prix"))
    podium = F.col("finish_position") <= 3
    win = F.col("finish_position") == 1
    pole = F.col("grid_position") == 1
    return [
        F.min(key).alias("first_race"), F.max(key).alias("last_race"),
        F.min(F.when(podium, key)).alias("first_podium"), F.max(F.when(podium, key)).alias("last_podium"),
        F.min(F.when(win, key)).alias("first_win"), F.max(F.when(win, key)).alias("last_win"),
        F.min(F.when(pole, key)).alias("first_pole"), F.max(F.when(pole, key)).alias("last_pole"),
    ]


def _year_gp(c: str) -> Column:
    return F.when(F.col(c).isNotNull(), F.struct(F.col(c + ".year").alias("year"),
                                                   F.col(c + ".grand_prix").alias("grand_prix"))).alias(c)


def _totals(rows: DataFrame, keys: list[str], entries_by_race: Column | bool,
            with_milestones: bool = False) -> DataFrame:
    """entries, wins, poles, podiums (and optionally the milestones) per ``keys``.

    Rows are first reduced per race (grand_prix, year), map-side; a team's
    entries are the number of such races, a driver's the number of rows.
    Milestones are the min/max of the per-race min/max, so profiles get totals
    and milestones from one pass.
    """
    per_race = rows.groupBy(*keys, "year", "grand_prix").agg(
        F.count(F.lit(1)).alias("n"),
        count_if(F.col("finish_position") == 1).alias("w"),
        count_if(F.col("grid_position") == 1).alias("p"),
        count_if(F.col("finish_position") <= 3).alias("pod"),
        *(_milestone_aggs() if with_milestones else []),
    )
    outer = [
        (F.min if m.startswith("first") else F.max)(m).alias(m) for m in MILESTONES
    ] if with_milestones else []
    agg = per_race.groupBy(*keys).agg(
        F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("race_count"),
        F.sum("w").alias("wins"), F.sum("p").alias("poles"), F.sum("pod").alias("podiums"), *outer,
    )
    if isinstance(entries_by_race, bool):
        entries = F.col("race_count") if entries_by_race else F.col("row_count")
    else:
        entries = F.when(entries_by_race, F.col("race_count")).otherwise(F.col("row_count"))
    return agg.select(*keys, entries.cast("long").alias("entries"), F.col("wins").cast("long").alias("wins"),
                      F.col("poles").cast("long").alias("poles"), F.col("podiums").cast("long").alias("podiums"),
                      *([F.col(m) for m in MILESTONES] if with_milestones else []))


def _bests(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Best positive grid and finish per ``keys``, with how often each was reached."""
    kinds = F.array(
        F.struct(F.lit("grid").alias("kind"), F.col("grid_position").alias("pos")),
        F.struct(F.lit("finish").alias("kind"), F.col("finish_position").alias("pos")),
    )
    per_pos = rows.select(*keys, F.inline(kinds)).groupBy(*keys, "kind", "pos").agg(F.count(F.lit(1)).alias("n"))
    best = per_pos.groupBy(*keys).agg(
        F.min(F.when((F.col("kind") == "grid") & (F.col("pos") > 0), F.struct("pos", "n"))).alias("g"),
        F.min(F.when((F.col("kind") == "finish") & (F.col("pos") > 0), F.struct("pos", "n"))).alias("f"),
    )
    return best.select(
        *keys,
        F.col("g.pos").cast("int").alias("best_grid"),
        F.coalesce(F.col("g.n"), F.lit(0)).cast("long").alias("best_grid_count"),
        F.col("f.pos").cast("int").alias("best_finish"),
        F.coalesce(F.col("f.n"), F.lit(0)).cast("long").alias("best_finish_count"),
    )


def _best_position(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Least championship position per ``keys`` and the years it was reached (',' joined)."""
    per_pos = rows.groupBy(*keys, "position").agg(F.collect_list("year").alias("years"))
    best = per_pos.groupBy(*keys).agg(F.min(F.struct("position", "years")).alias("b"))
    return best.select(
        *keys, F.col("b.position").alias("best_position"), join_sorted_ints(F.col("b.years")).alias("years")
    )


def _race_rows(race: DataFrame) -> DataFrame:
    return by_entity(race, "driver_id", "constructor", "id", "year", "grand_prix", "date",
                     "grid_position", "finish_position")


# ------------------------------------------------------------------ reports

def career_totals(race: DataFrame) -> DataFrame:
    """Entries, wins, poles and podiums of every driver (by driver_id) and team (by name)."""
    return _totals(_race_rows(race), ["entity", "name"], F.col("entity") == "team")


def career_milestones(race: DataFrame) -> DataFrame:
    """First and last race, podium, win and pole of every driver and team, as (year, grand_prix)."""
    agg = _race_rows(race).groupBy("entity", "name").agg(*_milestone_aggs())
    pairs = F.array(*[F.struct(F.lit(m).alias("milestone"), F.col(m).alias("v")) for m in MILESTONES])
    return agg.select("entity", "name", F.inline(pairs)).filter(F.col("v").isNotNull()).select(
        "entity", "name", "milestone", F.col("v.year").alias("year"), F.col("v.grand_prix").alias("grand_prix")
    )


def career_bests(race: DataFrame) -> DataFrame:
    """Best grid and finish (positions > 0) of every driver and team, and their counts."""
    return _bests(_race_rows(race), ["entity", "name"])


def best_championship(dc: DataFrame, cc: DataFrame) -> DataFrame:
    """Best published championship position of every driver and team, with its seasons."""
    rows = dc.select(F.lit("driver").alias("entity"), F.col("driver_id").alias("name"), "position", "year").unionByName(
        cc.select(F.lit("team").alias("entity"), F.col("constructor").alias("name"), "position", "year")
    )
    return _best_position(rows, ["entity", "name"])


def driver_team_history(race: DataFrame) -> DataFrame:
    """Per driver and team, the distinct seasons raced, ascending and ','-joined."""
    return race.groupBy("driver_id", "constructor").agg(
        join_sorted_ints(F.collect_set("year")).alias("years")
    )


def driver_profile(race: DataFrame, dc: DataFrame) -> DataFrame:
    """One all-time profile per driver_id: name, totals, milestones, bests, championship, teams.

    Every part is an aggregation keyed by driver_id, so the parts are joined
    on co-partitioned sides.
    """
    keys = ["driver_id"]
    names = race.groupBy("driver_id").agg(F.min(F.struct("id", "driver"))["driver"].alias("driver"))
    totals = _totals(race, keys, False, with_milestones=True)
    bests = _bests(race, keys)
    champ = _best_position(dc, keys).select(
        "driver_id", F.col("best_position").alias("best_championship"), F.col("years").alias("championship_years")
    )
    teams = driver_team_history(race).groupBy("driver_id").agg(
        F.array_sort(F.collect_list(F.struct("constructor", "years"))).alias("teams")
    )
    out = names.join(totals, keys).join(bests, keys).join(champ, keys, "left").join(teams, keys, "left")
    return out.select(
        "driver_id", "driver", "entries", "wins", "poles", "podiums",
        *[_year_gp(m) for m in MILESTONES],
        "best_grid", "best_grid_count", "best_finish", "best_finish_count",
        "best_championship", "championship_years", "teams",
    )


def prefix_matches(names: DataFrame, prefixes: DataFrame, name_col: str = "constructor",
                   collation: str = "UNICODE_CI_AI") -> DataFrame:
    """(prefix, name) pairs where the name starts with the prefix, ignoring case and accents.

    Each distinct name is expanded into its leading substrings and equi-joined
    to the prefixes under the collation, so matching is a hash join on two
    small dimension tables rather than a nested loop; '%' and '_' are literal.
    """
    distinct_names = names.select(F.col(name_col).alias("name")).filter(F.col("name").isNotNull()).distinct()
    heads = distinct_names.select(
        "name", F.explode(F.sequence(F.lit(1), F.greatest(F.length("name"), F.lit(1)))).alias("k")
    ).select("name", F.substring("name", 1, F.col("k")).alias("head"))
    p = prefixes.select(F.col("prefix")).filter(F.col("prefix").isNotNull()).distinct()
    joined = heads.join(p, F.collate(F.col("head"), collation) == F.collate(F.col("prefix"), collation))
    return joined.select("prefix", F.col("name").alias(name_col)).distinct()


def team_profile(race: DataFrame, cc: DataFrame, prefixes: DataFrame) -> DataFrame:
    """All-time profile per team-name prefix, over every team whose name starts with it.

    A prefix matching nothing gets 0 counts and NULLs.
    """
    names = race.select("constructor").unionByName(cc.select("constructor"))
    matches = prefix_matches(names, prefixes)
    rows = race.join(matches, "constructor")
    keys = ["prefix"]
    totals = _totals(rows, keys, True, with_milestones=True)
    bests = _bests(rows, keys)
    champ = _best_position(cc.join(matches, "constructor"), keys)
    base = prefixes.select("prefix").filter(F.col("prefix").isNotNull()).distinct()
    out = base.join(totals, keys, "left").join(bests, keys, "left").join(champ, keys, "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "prefix",
        *[F.coalesce(c, zero).alias(c) for c in ("entries", "wins", "poles", "podiums")],
        *[_year_gp(m) for m in MILESTONES],
        "best_grid", F.coalesce("best_grid_count", zero).alias("best_grid_count"),
        "best_finish", F.coalesce("best_finish_count", zero).alias("best_finish_count"),
        F.col("best_position").alias("best_championship"), F.col("years").alias("championship_years"),
    )
