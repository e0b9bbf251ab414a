"""Declared schemas of the stored tables, the landed feed and the lookup.

Durations are BIGINT milliseconds in stored tables and raw text in the feed.
"""

from __future__ import annotations

import re

from pyspark.sql import types as T

_SIMPLE = {
    "BIGINT": T.LongType(), "INT": T.IntegerType(), "STRING": T.StringType(), "DATE": T.DateType(),
    "DOUBLE": T.DoubleType(), "BOOLEAN": T.BooleanType(), "TIMESTAMP": T.TimestampType(),
}


def _struct(spec: str) -> T.StructType:
    """Build a nullable StructType from 'name TYPE, ...' column lists."""
    fields = []
    for name, type_name, precision, scale in re.findall(r"(\w+) (DECIMAL\((\d+),(\d+)\)|\w+)", spec):
        dtype = T.DecimalType(int(precision), int(scale)) if precision else _SIMPLE[type_name]
        fields.append(T.StructField(name, dtype, True))
    return T.StructType(fields)



RACE_RESULTS = _struct(
    "id BIGINT, year INT, round INT, grand_prix STRING, circuit STRING, date DATE, driver STRING, "
    "driver_id STRING, constructor STRING, grid_position INT, finish_position INT, status STRING, "
    "points DECIMAL(8,2), fastest_lap_rank INT, fastest_lap_time_ms BIGINT, fastest_lap_speed_kph DECIMAL(6,3)"
)

QUALIFYING_RESULTS = _struct(
    "id BIGINT, year INT, round INT, grand_prix STRING, circuit STRING, date DATE, driver STRING, "
    "driver_id STRING, constructor STRING, position INT, q1_time_ms BIGINT, q2_time_ms BIGINT, q3_time_ms BIGINT"
)

DRIVERS_CHAMPIONSHIP = _struct(
    "id BIGINT, year INT, position INT, driver STRING, driver_id STRING, constructors STRING, "
    "points DECIMAL(8,2), wins INT"
)

CONSTRUCTORS_CHAMPIONSHIP = _struct(
    "id BIGINT, year INT, position INT, constructor STRING, constructor_id STRING, nationality STRING, "
    "points DECIMAL(8,2), wins INT"
)

RACE_CALENDAR = _struct(
    "year INT, round INT, GrandPrix STRING, circuit STRING, date DATE, PoleSitter STRING, Winner STRING, "
    "status STRING"
)

EVENT_SCHEDULE = _struct(
    "year INT, RoundNumber INT, Country STRING, Location STRING, OfficialEventName STRING, EventName STRING, "
    "EventDate DATE, EventFormat STRING"
)

SESSION_RESULTS = _struct(
    "year INT, round INT, session STRING, DriverNumber STRING, Abbreviation STRING, FullName STRING, "
    "TeamName STRING, Position DOUBLE, GridPosition DOUBLE, Status STRING, Q1 STRING, Q2 STRING, Q3 STRING, "
    "Time STRING, FastestLap DOUBLE, FastestLapTime STRING, FastestLapSpeed DOUBLE, ingested_at TIMESTAMP"
)

LAP_TIMES = _struct(
    "year INT, round INT, session STRING, Driver STRING, DriverNumber STRING, Team STRING, LapNumber INT, "
    "Stint INT, Compound STRING, TyreLife INT, FreshTyre BOOLEAN, Position INT, LapTime BIGINT, "
    "Sector1Time BIGINT, Sector2Time BIGINT, Sector3Time BIGINT, PitInTime BIGINT, PitOutTime BIGINT, "
    "SpeedST DOUBLE, TrackStatus STRING, Deleted BOOLEAN, LapStartDate TIMESTAMP, ingested_at TIMESTAMP"
)

WEATHER_SAMPLES = _struct(
    "year INT, round INT, session STRING, Time BIGINT, AirTemp DOUBLE, Humidity DOUBLE, Pressure DOUBLE, "
    "Rainfall BOOLEAN, TrackTemp DOUBLE, WindDirection INT, WindSpeed DOUBLE"
)

TEAM_COLOURS = _struct("constructor STRING, colour STRING")

# The seven tables of the results database, in catalog order.
STORED_TABLES = {
    "race_results": RACE_RESULTS,
    "sprint_race_results": RACE_RESULTS,
    "qualifying_results": QUALIFYING_RESULTS,
    "sprint_qualifying_results": QUALIFYING_RESULTS,
    "drivers_championship": DRIVERS_CHAMPIONSHIP,
    "constructors_championship": CONSTRUCTORS_CHAMPIONSHIP,
    "race_calendar": RACE_CALENDAR,
}

# The landed timing feed and the display lookup.
FEED_TABLES = {
    "event_schedule": EVENT_SCHEDULE,
    "session_results": SESSION_RESULTS,
    "lap_times": LAP_TIMES,
    "weather_samples": WEATHER_SAMPLES,
}

LOOKUP_TABLES = {"team_colours": TEAM_COLOURS}

# Feed columns a landing may lack; they read as NULL.
OPTIONAL_FEED_COLUMNS = {"session_results": ("FastestLap", "FastestLapTime", "FastestLapSpeed")}

# Result tables written by ingest, keyed by the feed session they come from.
SESSION_TARGETS = {
    "Race": "race_results",
    "Qualifying": "qualifying_results",
    "Sprint": "sprint_race_results",
    "Sprint Qualifying": "sprint_qualifying_results",
}

ALL_TABLES = {**STORED_TABLES, **FEED_TABLES, **LOOKUP_TABLES}
