"""Duration text <-> integer milliseconds, as JVM column expressions.

Accepted text, after trimming white space:

- ``M:SS.f``                minutes may exceed 59
- ``H:MM:SS.f``
- ``S.f``                   bare seconds, fraction optional
- ``D days HH:MM:SS.f``     the pandas Timedelta rendering

The fraction has 1 to 9 digits. The exact duration is rounded half away from
zero to whole milliseconds. NULL, ``NaN``, ``NaT``, empty and any other text
give NULL. Everything is built from ``regexp_extract`` and integer arithmetic,
so parsing stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_FRAC = r"(?:\.([0-9]{1,9}))?"
# The accepted forms, each rewritten to the canonical text 'days|hours|minutes|seconds|fraction'.
DURATION_FORMS = (
    ("days", r"^([0-9]{1,6}) days? ([0-9]{1,2}):([0-9]{2}):([0-9]{2})" + _FRAC + r"\z", "$1|$2|$3|$4|$5"),
    ("hms", r"^([0-9]{1,9}):([0-9]{2}):([0-9]{2})" + _FRAC + r"\z", "|$1|$2|$3|$4"),
    ("ms", r"^([0-9]{1,9}):([0-9]{2})" + _FRAC + r"\z", "||$1|$2|$3"),
    ("s", r"^([0-9]{1,12})" + _FRAC + r"\z", "|||$1|$2"),
)


def strip(text: Column) -> Column:
    """``text`` without white space of any kind at its ends."""
    return F.regexp_replace(text, r"\A\s+|\s+\z", "")


def _canonical(text: Column) -> Column:
    """'d|h|m|s|f' for a readable duration, NULL otherwise.

    Each form's anchored pattern rewrites only text of that form; the
    rewritten text contains '|', which no pattern accepts, so the four
    rewrites never interfere.
    """
    t = strip(text)
    out = t
    for _, pattern, replacement in DURATION_FORMS:
        out = F.regexp_replace(out, pattern, replacement)
    return F.when(~t.contains("|") & out.contains("|"), out)


def _num(part: Column) -> Column:
    return F.when(part == "", F.lit(0)).otherwise(part.try_cast("long"))


def parse_duration_ms(text: Column) -> Column:
    """Duration text to BIGINT milliseconds, NULL when unreadable.

    The exact duration is rounded half away from zero: the fourth fraction
    digit decides whether the millisecond rounds up.
    """
    parts = F.split(_canonical(text), r"\|", -1)
    days, hours, minutes, seconds = (_num(F.get(parts, i)) for i in range(4))
    frac = F.rpad(F.get(parts, 4), 9, "0")
    millis = F.substring(frac, 1, 3).cast("long")
    round_up = F.when(F.substring(frac, 4, 1).cast("int") >= 5, F.lit(1)).otherwise(F.lit(0))
    whole = ((days * 24 + hours) * 60 + minutes) * 60 + seconds
    return whole * 1000 + millis + round_up


def is_duration(text: Column) -> Column:
    """True when ``text`` is written in one of the accepted duration forms."""
    return _canonical(text).isNotNull()


def is_missing_duration(text: Column) -> Column:
    """NULL or one of the feed's missing-value markers."""
    t = strip(text)
    return text.isNull() | t.isin("NaN", "NaT")


def format_mm_ss(ms: Column) -> Column:
    """'MM:SS.mmm': whole minutes (at least two digits), seconds, milliseconds; no rounding."""
    m = F.floor(ms / 60000).cast("long")
    return F.when(
        ms.isNotNull(),
        F.format_string("%02d:%02d.%03d", m, F.floor((ms % 60000) / 1000).cast("long"), (ms % 1000).cast("long")),
    )


def format_h_mm_ss(ms: Column) -> Column:
    """'H:MM:SS.mmm' when the hours are non-zero, else 'MM:SS.mmm'."""
    h = F.floor(ms / 3600000).cast("long")
    rest = ms % 3600000
    long_form = F.format_string(
        "%d:%02d:%02d.%03d", h, F.floor(rest / 60000).cast("long"),
        F.floor((rest % 60000) / 1000).cast("long"), (ms % 1000).cast("long"),
    )
    return F.when(ms.isNull(), F.lit(None)).when(h > 0, long_form).otherwise(format_mm_ss(ms))


def format_hh_mm_ss(ms: Column) -> Column:
    """'HH:MM:SS.mmm' with zero-padded hours, as race time sheets print it."""
    h = F.floor(ms / 3600000).cast("long")
    rest = ms % 3600000
    return F.when(
        ms.isNotNull(),
        F.format_string("%02d:%02d:%02d.%03d", h, F.floor(rest / 60000).cast("long"),
                        F.floor((rest % 60000) / 1000).cast("long"), (ms % 1000).cast("long")),
    )


def format_gap(ms: Column) -> Column:
    """'+S.mmm' seconds behind the leader."""
    return F.when(
        ms.isNotNull(),
        F.format_string("+%d.%03d", F.floor(ms / 1000).cast("long"), (ms % 1000).cast("long")),
    )


def format_mm_ss_micro(ms: Column) -> Column:
    """'MM:SS.ffffff': minutes, seconds and six fraction digits (the sheet style of predicted times)."""
    m = F.floor(ms / 60000).cast("long")
    return F.when(
        ms.isNotNull(),
        F.format_string("%02d:%02d.%03d000", m, F.floor((ms % 60000) / 1000).cast("long"), (ms % 1000).cast("long")),
    )


def format_race_time(ms: Column) -> Column:
    """'HH:MM:SS.mmm' for a classified car, 'DNF' when there is no time."""
    return F.coalesce(format_hh_mm_ss(ms), F.lit("DNF"))


# Display styles of the result sheets, by name.
STYLES = {
    "mm_ss_micro": format_mm_ss_micro,
    "mm_ss": format_mm_ss,
    "hh_mm_ss": format_hh_mm_ss,
    "race_time": format_race_time,
    "h_mm_ss": format_h_mm_ss,
}
