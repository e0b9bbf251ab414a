"""Operators on small rows built here, with odd rows: repeats, NULL codes, junk times, unrun races.

All names, codes and times below are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from paddock import schemas
from paddock.operators import ingest, season, timing
from paddock.plans.loading import stored_marks

TS1 = dt.datetime(2024, 5, 1, 12, 0)
TS2 = dt.datetime(2024, 5, 2, 12, 0)


def feed_row(**kw):
    base = dict(year=2024, round=3, session="Race", DriverNumber="7", Abbreviation="AAA", FullName="Ann A",
                TeamName="Team X", Position=1.0, GridPosition=2.0, Status="Finished", Q1=None, Q2=None, Q3=None,
                Time="1:30:00.123", FastestLap=1.0, FastestLapTime="1:10.7785", FastestLapSpeed=210.12345,
                ingested_at=TS1)
    base.update(kw)
    return tuple(base[f.name] for f in schemas.SESSION_RESULTS.fields)


def schedule(spark, rows):
    return spark.createDataFrame(rows, schemas.EVENT_SCHEDULE)


def sched_row(year=2024, rnd=3, fmt="conventional", name="Made-up Grand Prix", date=dt.date(2024, 4, 28)):
    return (year, rnd, "Nowhere", "Made-up Park", f"Formula {name}", name, date, fmt)


def test_ingest_race_rows(spark):
    feed = spark.createDataFrame([
        feed_row(),                                                   # first landing
        feed_row(ingested_at=TS2, Position=2.0),                      # re-landed later: wins
        feed_row(Abbreviation=None, DriverNumber="9"),                # no driver code: rejected
        feed_row(Abbreviation="BBB", DriverNumber="8", Position=float("nan"), FastestLapTime="NaT"),
        feed_row(Abbreviation="CCC", DriverNumber="5", Position=11.0, FastestLapSpeed=None),
        feed_row(Abbreviation="DDD", round=4),                        # no schedule row for round 4
        feed_row(Abbreviation="EEE", session="Sprint", Position=8.0),
    ], schemas.SESSION_RESULTS)
    sched = schedule(spark, [sched_row(), sched_row()])             # listed twice
    rows = {r.driver_id: r for r in ingest.ingest_race_results(feed, sched).collect()}
    assert set(rows) == {"AAA", "BBB", "CCC"}
    a = rows["AAA"]
    assert (a.finish_position, float(a.points), a.grid_position) == (2, 18.0, 2)
    assert a.fastest_lap_time_ms == 70779 and str(a.fastest_lap_speed_kph) == "210.123"
    assert (a.grand_prix, a.circuit, a.date) == ("Made-up Grand Prix", "Made-up Park", dt.date(2024, 4, 28))
    assert rows["BBB"].finish_position is None and float(rows["BBB"].points) == 0
    assert rows["BBB"].fastest_lap_time_ms is None
    assert float(rows["CCC"].points) == 0 and rows["CCC"].fastest_lap_speed_kph is None
    sprint = ingest.ingest_race_results(feed, sched, sprint=True).collect()
    assert [(r.driver_id, float(r.points)) for r in sprint] == [("EEE", 1.0)]


def test_feed_validation_rows(spark):
    feed = spark.createDataFrame([
        feed_row(),                                                   # clean
        feed_row(Abbreviation="  ", DriverNumber="2"),                # blank code
        feed_row(DriverNumber="3", session="Practice 1"),             # unknown session
        feed_row(DriverNumber="4", round=9),                          # unknown event
        feed_row(DriverNumber="5", Q1="x:y", Q2="NaN", Q3=" 1:07.5 "),  # junk time
        feed_row(DriverNumber="6", Abbreviation=None, Time="soon"),   # two faults
        feed_row(DriverNumber="6", Abbreviation=None, Time="soon"),   # exact repeat
    ], schemas.SESSION_RESULTS)
    sched = schedule(spark, [sched_row()])
    got = sorted((r.DriverNumber, r.reason) for r in ingest.feed_validation(feed, sched).collect())
    assert got == [("2", "missing_driver_code"), ("3", "unknown_session"), ("4", "unknown_event"),
                   ("5", "bad_time"), ("6", "bad_time"), ("6", "missing_driver_code")]
    clean = ingest.usable_feed(feed, sched).select("DriverNumber").collect()
    assert [r.DriverNumber for r in clean] == ["7"]


def test_results_matrix_rows(spark):
    race = spark.createDataFrame([
        (1, 2024, 1, "GP One", "D1", "Driver One", "T"),
        (2, 2024, 2, "GP Two", "D1", "Driver One", "T"),
        (3, 2024, 2, "GP Two", "D1", "Driver One", "T"),      # re-appended copy, later id
        (4, 2024, 1, "GP One", "D2", "Driver Two", "T"),
        (5, 2024, 9, "GP Off", "D2", "Driver Two", "T"),      # not on the calendar
        (6, 2024, 1, "GP One", "ZZ", "Not Listed", "T"),      # not in the championship
        (7, 2024, 2, "GP Two", "D2", "Driver Two", "T"),      # no finishing position
    ], "id BIGINT, year INT, round INT, grand_prix STRING, driver_id STRING, driver STRING, constructor STRING")
    pos = {1: 3, 2: 1, 3: 5, 4: 2, 5: 1, 6: 4, 7: None}
    race = race.withColumn("finish_position", F.udf(lambda i: pos[i], "int")("id")).withColumn(
        "grid_position", F.lit(1))
    cal = spark.createDataFrame([
        (2024, 1, "GP One"), (2024, 2, "GP Two"), (2024, 3, "GP Three"),  # round 3 not run yet
    ], "year INT, round INT, GrandPrix STRING")
    dc = spark.createDataFrame([
        (10, 2024, 1, "Driver One", "D1", "T", 25, 1), (11, 2024, 2, "Driver Two", "D2", "T", 18, 0),
    ], "id BIGINT, year INT, position INT, driver STRING, driver_id STRING, constructors STRING, points INT, "
       "wins INT").withColumn("points", F.col("points").cast("decimal(8,2)"))
    m = {r.driver_id: r for r in season.results_matrix(race, cal, dc).collect()}
    assert set(m) == {"D1", "D2"}
    assert [(c.grand_prix, c.position) for c in m["D1"].cells] == [("GP One", 3), ("GP Two", 1), ("GP Three", None)]
    assert [(c.grand_prix, c.position) for c in m["D2"].cells] == [("GP One", 2), ("GP Two", None), ("GP Three", None)]
    assert (m["D1"].standing, m["D2"].standing) == (1, 2)
    wide = season.results_matrix_wide(season.results_matrix(race, cal, dc), 2024, ["GP One", "GP Two", "GP Three"])
    assert [tuple(r) for r in wide.collect()] == [(1, "Driver One", "D1", "T", 3, 1, None),
                                                  (2, "Driver Two", "D2", "T", 2, None, None)]


def test_codes_and_imputation_scopes(spark):
    from paddock.operators import features as feat

    train = spark.createDataFrame([("b",), ("a",), ("B",), (None,), ("a",)], "v STRING")
    codes = {r.value: r.code for r in feat.encode_categories(train, ["v"]).collect()}
    assert codes == {"B": 0, "a": 1, "b": 2}  # code-point order: upper case first
    probe = spark.createDataFrame([("a",), ("zz",), (None,)], "v STRING")
    got = {r.v: r.v_encoded for r in feat.apply_codes(probe, feat.encode_categories(train, ["v"]), "v").collect()}
    assert got == {"a": 1, "zz": -1, None: -1}
    rows = spark.createDataFrame(
        [("train", 1.0), ("train", 3.0), ("train", None), ("validation", 10.0), ("validation", None),
         ("score", None)], "split STRING, x DOUBLE")
    def filled(scope):
        out = feat.impute_means(rows, {"x": "x_filled"}, scope).collect()
        return sorted((r.split, r.x, r.x_filled) for r in out if r.x is None)
    assert filled("all") == [("score", None, 14 / 3), ("train", None, 14 / 3), ("validation", None, 14 / 3)]
    assert filled("train") == [("score", None, 2.0), ("train", None, 2.0), ("validation", None, 2.0)]
    assert filled("split") == [("score", None, None), ("train", None, 2.0), ("validation", None, 10.0)]


def test_calendar_edges(spark):
    cal = spark.createDataFrame([
        (2026, 5, "GP E", "E", dt.date(2026, 9, 27), "P", "W", "Scheduled"),
        (2026, 4, "GP D", "D", dt.date(2026, 9, 27), "P", "W", "Scheduled"),   # same date, lower round
        (2026, 3, "GP C", "C", dt.date(2026, 9, 20), "P", "W", "Completed"),   # on the reporting day
        (2026, 2, "GP B", "B", None, "P", "W", "Completed"),                   # no date
        (2025, 9, "GP Z", "Z", dt.date(2025, 11, 30), None, None, None),       # season over
        (2025, 8, "GP Y", "Y", dt.date(2025, 11, 30), None, None, "Completed"),
        (None, 1, "GP N", "N", dt.date(2026, 1, 1), None, None, None),          # no season
    ], "year INT, round INT, GrandPrix STRING, circuit STRING, date DATE, PoleSitter STRING, Winner STRING, "
       "status STRING")
    as_of = dt.date(2026, 9, 20)
    nxt = {r.year: (r.round, r.date_text) for r in season.next_race(cal, as_of).collect()}
    assert nxt == {2026: (4, "2026-09-27"), 2025: (8, "2025-11-30")}
    inc = {r.year: (r.round, r.date_text) for r in season.next_race(cal, as_of, inclusive=True).collect()}
    assert inc == {2026: (3, "September 20, 2026")}
    status = {(r.year, r.round): (r.status, r.pole_sitter) for r in season.calendar_status(cal, as_of).collect()}
    assert status[(2026, 5)] == ("Scheduled", "TBA")
    assert status[(2026, 3)] == ("Completed", "P")
    assert status[(2026, 2)] == ("Completed", "P")
    assert status[(2025, 9)] == ("Scheduled", None)


def test_single_race_sheet_lists_unclassified_first(spark):
    race = spark.createDataFrame([
        (2024, 1, "GP One", "C1", "A", "A1", "T", 2, 3), (2024, 1, "GP One", "C1", "B", "B1", "T", None, 1),
        (2024, 1, "GP One", "C1", "C", "C1", "U", 1, 2), (2024, 2, "GP Two", "C2", "A", "A1", "T", 1, 1),
    ], "year INT, round INT, grand_prix STRING, circuit STRING, driver STRING, driver_id STRING, "
       "constructor STRING, finish_position INT, grid_position INT")
    sheet = season.grand_prix_results(race, 2024, "GP One").collect()
    assert [r.driver for r in sheet] == ["B", "C", "A"]


def test_assign_ids(spark):
    rows = spark.createDataFrame(
        [(2024, 3, "BBB"), (2024, 3, "AAA"), (2024, 1, "CCC"), (2023, 9, "AAA"), (2024, 3, "CCC")],
        "year INT, round INT, driver_id STRING")
    got = {(r.year, r.round, r.driver_id): r.id for r in ingest.assign_ids(rows, 41).collect()}
    # Numbered by session in (year, round) order, then by driver code, starting after the current maximum.
    assert got == {(2023, 9, "AAA"): 42, (2024, 1, "CCC"): 43, (2024, 3, "AAA"): 44, (2024, 3, "BBB"): 45,
                   (2024, 3, "CCC"): 46}
    again = {(r.year, r.round, r.driver_id): r.id for r in ingest.assign_ids(rows.repartition(3), 41).collect()}
    assert again == got
    assert sorted(r.id for r in ingest.assign_ids(rows, None).collect()) == [1, 2, 3, 4, 5]


def test_high_water_marks_rows(spark, tmp_path):
    rows = spark.createDataFrame([(1, 2025, 9), (2, 2026, 2), (3, 2026, 5), (4, 2026, 5)], "id BIGINT, year INT, round INT")
    tables = {"race_results": rows, "qualifying_results": rows.limit(0), "sprint_race_results": rows.limit(0),
              "sprint_qualifying_results": rows.filter("year = 2025")}
    for name, table in tables.items():
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    assert {r.target: (r.year, r.round) for r in stored_marks(spark, str(tmp_path)).collect()} == {
        "race_results": (2026, 5), "qualifying_results": (2018, 0), "sprint_race_results": (2018, 0), "sprint_qualifying_results": (2025, 9)}


def test_durations_never_fail(spark):
    texts = {"\t1:10.5\n": 70_500, " 1:02:03 ": 3_723_000, "90.0005": 90_001, "0 days 00:01:02.123000\r\n": 62_123, "NaT\n": None, "": None, "1:1": None, "x\n": None, "1:10.5\n2": None, "99999999999999": None, None: None}
    rows = spark.createDataFrame([feed_row(DriverNumber=str(i), Q1=t) for i, t in enumerate(texts)], schemas.SESSION_RESULTS)
    got = {int(r.DriverNumber): r.q1_ms for r in timing.normalize_timings(rows).collect()}
    assert got == dict(enumerate(texts.values()))


def test_season_calendar_keeps_unrun_rounds(spark):
    cal = spark.createDataFrame([(2024, 1, "A", "a", None, "old", "old", "Completed"), (2024, 2, "B", "b", None, None, None, "Scheduled"), (None, 3, "C", "c", None, None, None, None)],
                                "year int, round int, GrandPrix string, circuit string, date date, PoleSitter string, Winner string, status string")
    quali = spark.createDataFrame([(2024, 1, 1, "Ann", "AAA"), (2024, 1, 2, "Bob", "BBB")], "year int, round int, position int, driver string, driver_id string")
    race = spark.createDataFrame([(2024, 1, 2, "Ann", "AAA"), (2024, 1, 1, "Bob", "BBB"), (2024, 2, None, "Bob", "BBB")], "year int, round int, finish_position int, driver string, driver_id string")
    rows = sorted(season.season_calendar(cal, quali, race).collect(), key=lambda r: r["round"])
    assert [(r.grand_prix, r.pole_sitter_id, r.winner_id, r.status) for r in rows] == [("A", "AAA", "BBB", "Completed"), ("B", None, None, "Scheduled"), ("C", None, None, None)]


def test_latest_laps_and_positions_that_are_not_numbers(spark):
    lap = lambda at, time: tuple({"year": 2024, "round": 3, "session": "Race", "Driver": "AAA", "DriverNumber": "7", "Team": "Team X", "LapNumber": 1, "LapTime": time, "FreshTyre": True, "TrackStatus": "1", "LapStartDate": TS1, "ingested_at": at}.get(f.name) for f in schemas.LAP_TIMES.fields)
    laps = timing.latest_laps(spark.createDataFrame([lap(TS1, 80_000), lap(TS2, 82_000), lap(TS2, 82_000)], schemas.LAP_TIMES))
    feed = spark.createDataFrame([feed_row(Position=float("nan"), GridPosition=None)], schemas.SESSION_RESULTS)
    weather = spark.createDataFrame([], schemas.WEATHER_SAMPLES)
    (row,) = timing.enrich_laps(laps, feed, weather).collect()
    assert (row.LapTime, row.finish_position, row.grid_position, row.full_name) == (82_000, None, None, "Ann A")


def test_race_times_follow_the_clock(spark):
    at = lambda s: dt.datetime(2024, 5, 5, 15, 0, 0) + dt.timedelta(seconds=s)
    laps = [  # Driver, LapNumber, LapStartDate, LapTime
        ("AAA", 1, at(0), None), ("AAA", 2, at(100), 90_000), ("AAA", 3, at(190), 91_500),  # 190 s to the last lap, then 91.5 s
        ("BBB", 1, at(0.5), 99_000), ("BBB", 2, at(99.5), 89_000), ("BBB", 3, at(188.5), 93_000),
        ("CCC", 1, at(1), 95_000), ("CCC", 2, at(96), 95_000),  # a lap down
        ("DDD", 1, at(1), 95_000), ("DDD", 2, at(96), 95_000), ("DDD", 3, at(191), None),  # last lap untimed
    ]
    rows = [(2024, 9, "Race", d, n, start, t, at(9999)) for d, n, start, t in laps + laps[4:6]]
    rows += [(2024, 9, "Sprint", "AAA", 1, at(-500), 1, at(9999))]
    frame = spark.createDataFrame(rows, "year int, round int, session string, Driver string, LapNumber int, LapStartDate timestamp, LapTime long, ingested_at timestamp")
    got = {r.Driver: (r.time_ms, r.position, r.points, r.status) for r in timing.classify_race(timing.race_times_from_laps(frame)).collect()}
    assert got == {"AAA": (281_500, 1, 25, "Finished"), "BBB": (281_500, 2, 18, "Finished"), "CCC": (None, None, 0, "DNF"), "DDD": (None, None, 0, "DNF")}
