"""Season reports: standings, calendars, result sheets, points and leaderboards.

Every report covers all seasons at once; ``year`` is part of every grouping,
join and window key, so a season filter on the result is pushed down to the
scans by Catalyst.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.points import points_for
from paddock.operators.common import attach_scalar, by_entity

DEFAULT_AS_OF = dt.date(2026, 9, 20)


# ---------------------------------------------------------------- standings

def driver_standings(dc: DataFrame) -> DataFrame:
    """Driver standings recomputed from championship rows.

    Points and wins are summed per (year, driver, driver_id); the group's teams
    are listed once each, joined with '/', in order of the lowest id at which
    each appears. Rows are ranked per season by points, wins (NULLs last),
    driver and driver_id. The stored position is ignored.

    Teams are first reduced to one row per (driver, team) so that the ordered
    list collected per driver holds distinct teams only.
    """
    keys = ["year", "driver", "driver_id"]
    per_team = dc.groupBy(*keys, "constructors").agg(
        F.min("id").alias("first_id"), F.sum("points").alias("points"), F.sum("wins").alias("wins")
    )
    teams = F.array_sort(
        F.collect_list(F.when(F.col("constructors").isNotNull(), F.struct("first_id", "constructors")))
    )
    grouped = per_team.groupBy(*keys).agg(
        F.sum("points").cast("decimal(18,2)").alias("points"),
        F.sum("wins").cast("long").alias("wins"),
        teams.alias("teams"),
    )
    team = F.when(F.size("teams") > 0, F.array_join(F.transform("teams", lambda t: t["constructors"]), "/"))
    w = Window.partitionBy("year").orderBy(
        F.desc_nulls_last("points"), F.desc_nulls_last("wins"), F.asc("driver"), F.asc("driver_id")
    )
    return grouped.select(
        "year",
        F.row_number().over(w).cast("int").alias("position"),
        "driver",
        "driver_id",
        team.alias("team"),
        "points",
        "wins",
    )


def constructor_standings(cc: DataFrame) -> DataFrame:
    """Published constructor standings, as stored (no re-ranking)."""
    return cc.select(
        "id", "year", "position", F.col("constructor").alias("team"), "points", "wins", "constructor_id"
    )


def season_winners(dc: DataFrame, cc: DataFrame) -> DataFrame:
    """Drivers and teams with at least one win in a season, from the published standings."""
    drivers = dc.filter(F.col("wins") >= 1).select(
        F.lit("driver").alias("entity"), "id", "year", F.col("driver").alias("name"), "wins"
    )
    teams = cc.filter(F.col("wins") >= 1).select(
        F.lit("team").alias("entity"), "id", "year", F.col("constructor").alias("name"), "wins"
    )
    return drivers.unionByName(teams)


def available_seasons(dc: DataFrame, race: DataFrame) -> DataFrame:
    """Distinct championship seasons, each with the latest season that has race results."""
    years = dc.select("year").filter(F.col("year").isNotNull()).distinct()
    latest = race.agg(F.max("year").alias("latest_race_year"))
    return attach_scalar(years, latest).select("year", "latest_race_year")


def team_rosters(dc: DataFrame, colours: DataFrame, default_colour: str = "#808080") -> DataFrame:
    """Each season's teams with their drivers (distinct, sorted, ', '-joined) and a colour."""
    rosters = (
        dc.filter(F.col("constructors").isNotNull())
        .groupBy("year", F.col("constructors").alias("team"))
        .agg(F.array_join(F.array_sort(F.collect_set("driver")), ", ").alias("drivers"))
    )
    palette = colours.groupBy(F.col("constructor").alias("team")).agg(F.min("colour").alias("colour"))
    return rosters.join(palette, "team", "left").select(
        "year", "team", "drivers", F.coalesce("colour", F.lit(default_colour)).alias("colour")
    )


# ----------------------------------------------------------------- calendar

def season_calendar(cal: DataFrame, quali: DataFrame, race: DataFrame) -> DataFrame:
    """Each calendar round with pole sitter (qualifying P1) and winner (finish P1).

    Both sides are filtered before the left joins, so unrun rounds keep one row
    with NULLs and several matches give several rows.
    """
    poles = quali.filter(F.col("position") == 1).select(
        "year", "round", F.col("driver").alias("pole_sitter"), F.col("driver_id").alias("pole_sitter_id")
    )
    winners = race.filter(F.col("finish_position") == 1).select(
        "year", "round", F.col("driver").alias("winner"), F.col("driver_id").alias("winner_id")
    )
    c = cal.alias("c")
    out = c.join(poles.alias("p"), (F.col("c.year") == F.col("p.year")) & (F.col("c.round") == F.col("p.round")), "left")
    out = out.join(
        winners.alias("w"), (F.col("c.year") == F.col("w.year")) & (F.col("c.round") == F.col("w.round")), "left"
    )
    return out.select(
        F.col("c.year").alias("year"),
        F.col("c.round").alias("round"),
        F.col("c.GrandPrix").alias("grand_prix"),
        F.col("c.circuit").alias("circuit"),
        F.col("c.date").alias("date"),
        F.col("p.pole_sitter").alias("pole_sitter"),
        F.col("p.pole_sitter_id").alias("pole_sitter_id"),
        F.col("w.winner").alias("winner"),
        F.col("w.winner_id").alias("winner_id"),
        F.col("c.status").alias("status"),
    )


def calendar_status(cal: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Calendar with display status as of a date; future rounds show 'TBA'."""
    future = F.coalesce(F.col("date") > F.lit(as_of), F.lit(False))
    completed = F.coalesce(F.col("status") == "Completed", F.lit(False))
    status = F.when(~future & completed, F.lit("Completed")).otherwise(F.lit("Scheduled"))
    return cal.select(
        "year",
        "round",
        F.col("GrandPrix").alias("grand_prix"),
        "circuit",
        "date",
        F.when(future, F.lit("TBA")).otherwise(F.col("PoleSitter")).alias("pole_sitter"),
        F.when(future, F.lit("TBA")).otherwise(F.col("Winner")).alias("winner"),
        status.alias("status"),
    )


def next_race(cal: DataFrame, as_of: dt.date = DEFAULT_AS_OF, inclusive: bool = False) -> DataFrame:
    """The next race of each season relative to ``as_of``.

    Default: earliest date after ``as_of``, else the latest date, shown as
    'yyyy-MM-dd'. Inclusive: earliest date on or after ``as_of``, else no row,
    shown as 'MMMM dd, yyyy'. Date ties go to the lowest round, then grand prix.

    Written as one aggregation of ordered structs, so the choice is partially
    aggregated before the shuffle instead of sorting every calendar row.
    """
    rows = cal.filter(F.col("year").isNotNull() & F.col("date").isNotNull())
    after = (F.col("date") >= F.lit(as_of)) if inclusive else (F.col("date") > F.lit(as_of))
    round_key = F.coalesce(F.col("round"), F.lit(2147483647))
    pick = F.struct(
        F.col("date").alias("date"), round_key.alias("rk"), F.col("GrandPrix").alias("grand_prix"),
        F.col("round").alias("round"), F.col("circuit").alias("circuit"),
    )
    days = F.datediff(F.col("date"), F.lit(dt.date(1970, 1, 1)))
    latest = F.struct(
        (-days).alias("neg_days"), round_key.alias("rk"), F.col("GrandPrix").alias("grand_prix"),
        F.col("round").alias("round"), F.col("circuit").alias("circuit"), F.col("date").alias("date"),
    )
    agg = rows.groupBy("year").agg(
        F.min(F.when(after, pick)).alias("nxt"), F.min(latest).alias("last")
    )
    chosen = F.col("nxt") if inclusive else F.coalesce(
        F.col("nxt"),
        F.struct(F.col("last.date").alias("date"), F.col("last.rk").alias("rk"),
                 F.col("last.grand_prix").alias("grand_prix"), F.col("last.round").alias("round"),
                 F.col("last.circuit").alias("circuit")),
    )
    fmt = "MMMM dd, yyyy" if inclusive else "yyyy-MM-dd"
    out = agg.select("year", chosen.alias("r")).filter(F.col("r").isNotNull())
    return out.select(
        "year",
        F.col("r.round").alias("round"),
        F.col("r.grand_prix").alias("grand_prix"),
        F.col("r.circuit").alias("circuit"),
        F.date_format("r.date", fmt).alias("date_text"),
    )


# ------------------------------------------------------------ result sheets

def grand_prix_results(race: DataFrame, year: int | None = None, grand_prix: str | None = None) -> DataFrame:
    """Result sheet of every race; with ``year`` and ``grand_prix``, one race in finish order."""
    out = race.select(
        "year", "round", "grand_prix", "circuit", "driver", "driver_id", "constructor",
        "finish_position", "grid_position",
    )
    if year is not None and grand_prix is not None:
        out = out.filter((F.col("year") == year) & (F.col("grand_prix") == grand_prix)).orderBy(
            F.asc_nulls_first("finish_position")
        )
    return out


def grand_prix_qualifying(quali: DataFrame, year: int | None = None, grand_prix: str | None = None) -> DataFrame:
    """Qualifying sheet of every grand prix; with ``year`` and ``grand_prix``, one session in order."""
    out = quali.select(
        "year", "round", "grand_prix", "driver", "driver_id", "constructor", "position",
        "q1_time_ms", "q2_time_ms", "q3_time_ms",
    )
    if year is not None and grand_prix is not None:
        out = out.filter((F.col("year") == year) & (F.col("grand_prix") == grand_prix)).orderBy(
            F.asc_nulls_first("position")
        )
    return out


def championship_results(results: DataFrame, dc: DataFrame, kind: str = "race") -> DataFrame:
    """Result rows of drivers listed in that season's drivers championship (a semi join)."""
    members = dc.select("year", "driver_id")
    kept = results.join(members, ["year", "driver_id"], "left_semi")
    positions = ["finish_position", "grid_position"] if kind == "race" else ["position"]
    return kept.select("id", "year", "round", "grand_prix", "driver", "driver_id", "constructor", *positions)


def results_matrix(results: DataFrame, cal: DataFrame, dc: DataFrame, kind: str = "race") -> DataFrame:
    """Season result grids: a row per (year, driver, team), a cell per calendar grand prix.

    Positions come from championship drivers only (a semi join). Per (driver,
    team, grand prix) the cell holds the first non-NULL position in load order;
    grands prix off the calendar and rows without a position vanish. ``cells``
    lists the season's calendar in round order, with a NULL position for races
    the row has no result in (unrun races), so every season is answered by one
    plan without a data-dependent schema. ``standing`` is the row's position in
    :func:`driver_standings`, the sort key of the grid. Use
    :func:`results_matrix_wide` for one season as columns.

    Each season's calendar is collected into one short array (one entry per
    round) and joined to the grid rows by season; no rows x rounds expansion
    is shuffled.
    """
    pos_col = "finish_position" if kind == "race" else "position"
    rows = championship_results(results, dc, kind).filter(F.col(pos_col).isNotNull())
    calendar = (
        cal.filter(F.col("year").isNotNull() & F.col("GrandPrix").isNotNull())
        .groupBy("year", F.col("GrandPrix").alias("grand_prix"))
        .agg(F.min("round").alias("round"))
    )
    cells = (
        rows.join(calendar.select("year", "grand_prix"), ["year", "grand_prix"], "left_semi")
        .groupBy("year", "driver", "driver_id", "constructor", "grand_prix")
        .agg(F.min_by(pos_col, "id").alias("position"))
    )
    grid = cells.groupBy("year", "driver", "driver_id", "constructor").agg(
        F.map_from_entries(F.collect_list(F.struct("grand_prix", "position"))).alias("by_gp")
    )
    seasons = calendar.groupBy("year").agg(
        F.array_sort(F.collect_list(F.struct(F.coalesce("round", F.lit(2147483647)).alias("rk"),
                                             F.col("grand_prix")))).alias("order")
    )
    standing = driver_standings(dc).select("year", "driver", "driver_id", F.col("position").alias("standing"))
    out = grid.join(seasons, "year").join(standing, ["year", "driver", "driver_id"], "left")
    ordered_cells = F.transform(
        "order",
        lambda c: F.struct(c["grand_prix"].alias("grand_prix"),
                           F.try_element_at(F.col("by_gp"), c["grand_prix"]).alias("position")),
    )
    return out.select(
        "year", "standing", "driver", "driver_id", F.col("constructor").alias("team"), ordered_cells.alias("cells")
    )


def results_matrix_wide(matrix: DataFrame, year: int, grand_prix_names: list[str]) -> DataFrame:
    """One season of :func:`results_matrix` with a column per grand prix, in the given order.

    The caller passes the season's calendar names (one short list per season),
    so the pivot needs no scan to find its columns.
    """
    season = matrix.filter(F.col("year") == year)

    def cell(name: str):
        hits = F.filter("cells", lambda c: c["grand_prix"] == F.lit(name))
        return F.try_element_at(hits, F.lit(1))["position"].alias(name)

    cols = [cell(name) for name in grand_prix_names]
    return season.select("standing", "driver", "driver_id", "team", *cols).orderBy(
        F.asc_nulls_last("standing"), "driver", "team"
    )


# ------------------------------------------------------------------- counts

def pole_counts(race: DataFrame) -> DataFrame:
    """Starts from grid position 1 per (year, driver) and per (year, team)."""
    rows = by_entity(race.filter(F.col("grid_position") == 1), "driver", "constructor", "year")
    return rows.groupBy("entity", "year", "name").agg(F.count(F.lit(1)).alias("poles")).select(
        "entity", "year", "name", "poles"
    )


def podium_counts(race: DataFrame) -> DataFrame:
    """Finishes in the top three per (year, driver) and per (year, team); teams count each car."""
    rows = by_entity(race.filter(F.col("finish_position") <= 3), "driver", "constructor", "year")
    return rows.groupBy("entity", "year", "name").agg(F.count(F.lit(1)).alias("podiums")).select(
        "entity", "year", "name", "podiums"
    )


# ------------------------------------------------------------------- points

def award_points(results: DataFrame, scale: str = "race") -> DataFrame:
    """Points from finishing position on the given scale; status and stored points are ignored."""
    return results.select(
        F.lit(scale).alias("scale"), "id", "finish_position",
        points_for(F.col("finish_position"), scale).alias("awarded"),
    )


def points_ledger(race: DataFrame, sprint: DataFrame) -> DataFrame:
    """Race and sprint rows stacked: (year, round, driver, constructor, points), repeats kept."""
    cols = ["year", "round", "driver", "constructor", "points"]
    return race.select(*cols).unionByName(sprint.select(*cols))


def points_progression(ledger: DataFrame) -> DataFrame:
    """Round points and running season total per driver and per team.

    Round points are partially aggregated before the shuffle; the running total
    is a window per (entity, year, name), which holds one row per round.
    """
    rows = by_entity(ledger, "driver", "constructor", "year", "round", F.coalesce("points", F.lit(0)).alias("pts"))
    per_round = rows.groupBy("entity", "year", "round", "name").agg(
        F.sum("pts").cast("decimal(18,2)").alias("round_points")
    )
    w = Window.partitionBy("entity", "year", "name").orderBy("round").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return per_round.select(
        "entity", "year", "round", "name", "round_points",
        F.sum("round_points").over(w).cast("decimal(18,2)").alias("cumulative_points"),
    )


def top_progression(progression: DataFrame, k: int = 5) -> DataFrame:
    """Full progressions of the ``k`` names with the highest season total per (entity, year)."""
    top = F.max("cumulative_points").over(Window.partitionBy("entity", "year", "name"))
    w = Window.partitionBy("entity", "year").orderBy(F.desc_nulls_last("top"), F.asc("name"))
    ranked = progression.withColumn("top", top).withColumn("rk", F.dense_rank().over(w))
    return ranked.filter(F.col("rk") <= k).select(*progression.columns)


def season_leaderboard(winners: DataFrame, podiums: DataFrame, poles: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` names per (entity, year) by wins + podiums + poles.

    The three parts are stacked and summed in one aggregation instead of two
    full outer joins.
    """
    zero = F.lit(0).cast("long")
    parts = (
        winners.select("entity", "year", "name", F.col("wins").cast("long").alias("wins"),
                       zero.alias("podiums"), zero.alias("poles"))
        .unionByName(podiums.select("entity", "year", "name", zero.alias("wins"), "podiums", zero.alias("poles")))
        .unionByName(poles.select("entity", "year", "name", zero.alias("wins"), zero.alias("podiums"), "poles"))
    )
    totals = parts.groupBy("entity", "year", "name").agg(
        F.sum("wins").cast("long").alias("wins"),
        F.sum("podiums").cast("long").alias("podiums"),
        F.sum("poles").cast("long").alias("poles"),
    ).withColumn("total", F.col("wins") + F.col("podiums") + F.col("poles"))
    w = Window.partitionBy("entity", "year").orderBy(F.desc("total"), F.asc("name"))
    return totals.withColumn("rk", F.row_number().over(w)).filter(F.col("rk") <= k).select(
        "entity", "year", "name", "wins", "podiums", "poles", "total"
    )


def season_charts(ledger: DataFrame, winners: DataFrame, race: DataFrame, k_progression: int = 5,
                  k_leaderboard: int = 10) -> DataFrame:
    """Chart data of every season in one long table.

    ``chart`` is 'progression' (top drivers' and teams' running points, one row
    per round) or 'leaderboard' (wins, podiums, poles and their total).
    """
    prog = top_progression(points_progression(ledger), k_progression)
    board = season_leaderboard(winners, podium_counts(race), pole_counts(race), k_leaderboard)
    null_long = F.lit(None).cast("long")
    null_dec = F.lit(None).cast("decimal(18,2)")
    a = prog.select(
        F.lit("progression").alias("chart"), "entity", "year", "name", "round", "round_points",
        "cumulative_points", null_long.alias("wins"), null_long.alias("podiums"), null_long.alias("poles"),
        null_long.alias("total"),
    )
    b = board.select(
        F.lit("leaderboard").alias("chart"), "entity", "year", "name", F.lit(None).cast("int").alias("round"),
        null_dec.alias("round_points"), null_dec.alias("cumulative_points"), "wins", "podiums", "poles", "total",
    )
    return a.unionByName(b)
