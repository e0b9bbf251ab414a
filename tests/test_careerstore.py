"""Stored career figures, updated in steps, against those of all rows at once."""

import pytest
from pyspark.sql import functions as F

from paddock.operators import career, careerstore
from paddock.sources.tables import Catalog
from tests.oracle import rows_of_spark


def as_text(race):
    """Every figure of the three career reports as (entity, name, figure) -> text."""
    out = {}
    for report in (career.career_totals(race), career.career_bests(race)):
        for r in report.collect():
            out |= {(r.entity, r.name, c): None if r[c] is None else str(r[c]) for c in report.columns[2:]}
    return out | {(r.entity, r.name, r.milestone): f"{r.year} {r.grand_prix}" for r in career.career_milestones(race).collect()}


@pytest.mark.parametrize("where", ["year < 2024", "id % 3 > 0", "id < 0"])
def test_updates_equal_a_full_run(spark, small_source, tmp_path, where):
    """Also when the parts of a grand prix, or of a team's two cars, come in different loads."""
    race = Catalog(spark, small_source).race_results
    old, new, store = race.filter(where), race.filter(f"NOT ({where})"), str(tmp_path / "store")
    careerstore.create(old, store)
    first, second = new.filter("id % 2 = 0"), new.filter("id % 2 = 1")
    for before, added, after in ((old, first, old.union(first)), (old.union(first), second, race)):
        changed = {(r.entity, r.name, r.figure): (r.old_value, r.new_value) for r in careerstore.update(spark, store, added).collect()}
        was, now = as_text(before), as_text(after)
        assert changed == {k: (was.get(k), v) for k, v in now.items() if was.get(k) != v}
    figures, version = careerstore.stored_figures(spark, store)
    assert version == 2 and rows_of_spark(figures) == rows_of_spark(careerstore.career_figures(race).select(figures.columns))
    assert careerstore.update(spark, store, race.limit(0)).count() == 0


def test_reads_only_the_new_rows_seasons(spark, small_source, tmp_path):
    race, store = Catalog(spark, small_source).race_results, str(tmp_path / "store")
    careerstore.create(race.filter("year < 2025"), store)
    assert {r.year for r in spark.read.parquet(f"{store}/entries").select("year").distinct().collect()} == {r.year for r in race.filter("year < 2025").select(F.col("year")).distinct().collect()}
