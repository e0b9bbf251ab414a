"""Championship points scales and the column expression that applies them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Points by finishing position, 1st place first.
RACE_SCALE = (25, 18, 15, 12, 10, 8, 6, 4, 2, 1)
SPRINT_SCALE = (8, 7, 6, 5, 4, 3, 2, 1)
# Sprint scale of the first sprint seasons, kept for historical reloads.
EARLY_SPRINT_SCALE = (3, 2, 1)

SCALES = {"race": RACE_SCALE, "sprint": SPRINT_SCALE, "early_sprint": EARLY_SPRINT_SCALE}


def points_for(position: Column, scale: str | tuple = "race") -> Column:
    """Points for a finishing position; other or NULL positions score 0 (INT)."""
    values = SCALES[scale] if isinstance(scale, str) else tuple(scale)
    lookup = F.array(*[F.lit(v) for v in values])
    in_range = position.isNotNull() & (position >= 1) & (position <= len(values))
    return F.when(in_range, F.try_element_at(lookup, position.cast("int"))).otherwise(F.lit(0)).cast("int")
