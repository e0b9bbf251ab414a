import re
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from paddock.functions.timing import format_mm_ss, parse_duration_ms
from paddock.plans import timing
from tests.oracle import assert_same, duck

CASES = [
    ("qualifying_best_time", timing.QUALIFYING_BEST_TIME_SQL),
    ("wet_sessions", timing.WET_SESSIONS_SQL),
    ("race_totals", timing.RACE_TOTALS_SQL),
    ("rank_grid", timing.RANK_GRID_SQL),
    ("grid_summary", timing.GRID_SUMMARY_SQL),
    ("gap_to_leader", timing.GAP_TO_LEADER_SQL),
    ("classify_race", timing.CLASSIFY_RACE_SQL),
    ("enrich_laps", timing.ENRICH_LAPS_SQL),
    ("dedupe_entries", timing.DEDUPE_ENTRIES_SQL),
    ("pace_estimate", timing.PACE_ESTIMATE_SQL),
    ("pit_stops", timing.PIT_STOPS_SQL),
    ("lap_chart", timing.LAP_CHART_SQL),
    ("tyre_wear", timing.TYRE_WEAR_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_timing_matches_sql(spark, each_source, name, sql):
    assert_same(getattr(timing, name)(spark, each_source), duck(each_source), sql)


def plain_python_parse(text):
    """Straightforward Python reading of a duration text, for comparison."""
    if text is None:
        return None
    t = text.strip()
    frac = r"(?:\.(\d{1,9}))?"
    forms = [
        (r"^(\d+) days? (\d{1,2}):(\d{2}):(\d{2})" + frac + "$", (86400, 3600, 60, 1)),
        (r"^(\d+):(\d{2}):(\d{2})" + frac + "$", (3600, 60, 1)),
        (r"^(\d+):(\d{2})" + frac + "$", (60, 1)),
        (r"^(\d+)" + frac + "$", (1,)),
    ]
    for pattern, units in forms:
        m = re.match(pattern, t)
        if m:
            parts = m.groups()
            whole = sum(int(p) * u for p, u in zip(parts[:-1], units))
            seconds = Decimal(whole) + (Decimal("0." + parts[-1]) if parts[-1] else Decimal(0))
            return int((seconds * 1000).quantize(Decimal(1), rounding=ROUND_HALF_UP))
    return None


def test_normalize_timings_matches_python_reading(spark, source):
    df = timing.normalize_timings(spark, source)
    raw = spark.read.parquet(f"{source}/session_results.parquet").select("Q1", "Q2", "Q3", "Time", "FastestLapTime")
    texts = set()
    for row in raw.collect():
        texts.update(v for v in row if v is not None)
    # Made-up edge cases beyond the landed data.
    texts.update([" 1:48.0825 ", "108.0824", "0 days 01:02:03.0005", "1:02:03.4", "NaN", "NaT", "", "x:y",
                  "2 days 00:00:00", "59.9996", "12:34"])
    probe = spark.createDataFrame([(t,) for t in sorted(texts)], "t STRING")
    got = {r.t: r.ms for r in probe.select("t", parse_duration_ms(F.col("t")).alias("ms")).collect()}
    for t in texts:
        assert got[t] == plain_python_parse(t), t
    assert got["01:48.082" if "01:48.082" in got else " 1:48.0825 "] is not None
    assert df.count() == raw.count()


def test_format_then_parse_round_trip(spark):
    values = [0, 1, 999, 59999, 60000, 108082, 3599999, 3600000, 5025123]
    df = spark.createDataFrame([(v,) for v in values], "ms BIGINT")
    back = df.select("ms", parse_duration_ms(format_mm_ss(F.col("ms"))).alias("back")).collect()
    assert all(r.ms == r.back for r in back)
    texts = {r.ms: r.t for r in df.select("ms", format_mm_ss(F.col("ms")).alias("t")).collect()}
    assert texts[59999] == "00:59.999" and texts[60000] == "01:00.000" and texts[5025123] == "83:45.123"


def test_timing_sheet_formats(spark, source):
    sheet = timing.timing_sheet(spark, source)
    for r in sheet.filter(F.col("q1_text").isNotNull()).limit(50).collect():
        assert re.match(r"^\d{2,}:\d{2}\.\d{3}$", r.q1_text)
    assert sheet.count() == spark.read.parquet(f"{source}/qualifying_results.parquet").count()


def test_display_styles(spark):
    from paddock.operators.timing import display_times

    df = spark.createDataFrame([(108082,), (59999,), (5025123,), (None,)], "ms BIGINT")
    out = display_times(df, {"a": ("ms", "mm_ss_micro"), "b": ("ms", "hh_mm_ss"), "c": ("ms", "race_time"),
                             "d": ("ms", "h_mm_ss")}).collect()
    got = {r.ms: (r.a, r.b, r.c, r.d) for r in out}
    assert got[108082] == ("01:48.082000", "00:01:48.082", "00:01:48.082", "01:48.082")
    assert got[59999] == ("00:59.999000", "00:00:59.999", "00:00:59.999", "00:59.999")
    assert got[5025123] == ("83:45.123000", "01:23:45.123", "01:23:45.123", "1:23:45.123")
    assert got[None] == (None, None, "DNF", None)
