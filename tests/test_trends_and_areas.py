"""Merged quartiles keep their rank error; typed area names find their area."""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from donorlake.operators import trends
from donorlake.operators.area_names import ROMAN, match_area_names
from donorlake.plans import analytics, jobs
from donorlake.sources.tables import read_table


def test_quartiles_of_every_span_are_within_the_stated_rank(spark, small_dir):
    groups = defaultdict(list)
    for r in jobs.candidates(spark, small_dir).where("form_fill_date is not null").collect():
        day, district = r.form_fill_date, (r.residence_district or "").strip(" ").upper()
        for measure in trends.MEASURES:
            if r[measure] is not None:
                for period, start in (("month", day.replace(day=1)), ("year", day.replace(day=1, month=1)), ("all", None)):
                    groups[measure, "all", None, period, start].append(r[measure])
                    if district:
                        groups[measure, "district", district, period, start].append(r[measure])
    rows = {tuple(r)[:5]: r for r in analytics.measure_trends(spark, small_dir).collect()}
    assert set(rows) == set(groups)
    for key, values in groups.items():
        values.sort()
        assert rows[key]["count"] == len(values)
        for p in trends.QUARTILES:
            value, room = rows[key][f"q{round(p * 100)}"], 1 + 0.01 * len(values)
            low, high = bisect_left(values, value) + 1, bisect_right(values, value)
            assert low <= high and low - room <= p * len(values) <= high + room


def test_large_groups_keep_the_rank_error_when_months_merge(spark):
    rows = spark.range(300_000).select(F.lit("A ").alias("residence_district"), F.expr("date_add(date'2021-01-01', cast(id % 700 as int))").alias("form_fill_date"),
                                       (F.col("id") * 7919 % 300_000).cast("double").alias("weight"), F.lit(None).cast("int").alias("age"),
                                       F.lit(None).cast("double").alias("hemoglobin_level"))
    whole = trends.quartiles(trends.monthly_summaries(rows), ["measure"]).first()
    assert whole["count"] == 300_000 and all(abs(whole[f"q{q}"] - 3_000 * q) < 3_000 for q in (25, 50, 75))


def form(name: str) -> str:
    plain = "".join(c for c in unicodedata.normalize("NFD", name.lower()) if not unicodedata.combining(c))
    return re.sub(r"[\W_]+", " ", plain).strip()


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def plain_matches(names: Counter, areas: list[tuple]) -> set[tuple]:
    found = set()
    for (level, name), count in names.items():
        own, best = form(name), None
        for index, area, area_level in areas:
            if area_level != level or area is None or not own or not form(area):
                continue
            far, last = edits(own, form(area)), (own.split(" ")[-1], form(area).split(" ")[-1])
            if far * 5 <= len(own) and (last[0] == last[1] or not set(last) & set(ROMAN)):
                best = min(best or (True, 99, 0, ""), (area != name, far, index, area))
        found.add((level, name, count, *((best[2], best[3], best[1]) if best else (None, None, None))))
    return found


def test_typed_names_find_the_area_that_comparing_all_finds(spark, small_dir):
    areas = [(r.feature_index, r.properties.shapeName, r.properties.shapeLevel) for r in read_table(spark, small_dir, "boundaries").collect()]
    # Misspelt names made up for the test.
    typed = ["Dóuala  3è", "", "--", "é", "AB", "Valmor I", "valmor ii", "Valmor", "bonamussadi", None]
    typed += [t for _, a, _ in areas if a for t in (a, a.upper(), a[1:], a[:3] + "x" + a[4:], a[::-1], f" {a}s", a.replace("e", "é"))]
    extra = [(900, "Valmor II", "district"), (901, "Valmor", "district"), (902, "É", "neighborhood"), (903, "e", "neighborhood"), (904, None, "district")]
    rows = spark.createDataFrame([(t, t) for t in typed], "residence_district string, residence_neighborhood string")
    more = spark.createDataFrame([(i, (n, lv), None) for i, n, lv in extra], read_table(spark, small_dir, "boundaries").schema)
    names = Counter((level, t) for t in typed if t is not None for level in ("district", "neighborhood"))
    found = match_area_names(rows, read_table(spark, small_dir, "boundaries").unionByName(more)).collect()
    assert {tuple(r) for r in found} == plain_matches(names, areas + extra)
    assert len(analytics.match_area_names(spark, small_dir).where("shape_name is not null").limit(1).collect()) == 1
