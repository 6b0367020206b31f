"""Finds the mapped area that a typed district or neighborhood name means.

Names are compared in a simplified form, by the fewest single letters to insert,
delete or replace.  An index of letter pairs finds the areas worth comparing: an
edit breaks at most two pairs, so whoever is near enough still shares the others.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from donorlake.functions.lookups import bounded_broadcast

LEVELS = {"district": "residence_district", "neighborhood": "residence_neighborhood"}
# One edit is allowed for this many letters of the typed name.
LETTERS_PER_EDIT = 5
ROMAN = ["i", "ii", "iii", "iv", "v", "vi", "vii", "viii", "ix", "x"]


def _accented() -> tuple[str, str]:
    """Small letters that carry accents, and the plain letters under them."""
    pairs = [(chr(c), unicodedata.normalize("NFD", chr(c))) for c in range(0xC0, min(0x2000, sys.maxunicode))]
    pairs = [(c, parts[0]) for c, parts in pairs if len(parts) > 1 and c.islower() and all(map(unicodedata.combining, parts[1:]))]
    return "".join(c for c, _ in pairs), "".join(plain for _, plain in pairs)


def simplified(name: Column) -> Column:
    """Lower case without accents; whatever is neither letter nor digit becomes one blank, trimmed at the ends."""
    letters = F.regexp_replace(F.translate(F.lower(name), *_accented()), r"\p{Mn}", "")
    return F.trim(F.regexp_replace(letters, r"[^\p{L}\p{Nd}]+", " "))


def _grams(form: Column) -> Column:
    """The form's distinct letter pairs, and the whole form marked as such."""
    pairs = F.when(F.length(form) > 1, F.transform(F.sequence(F.lit(1), F.greatest(F.length(form) - 1, F.lit(1))), lambda i: F.substring(form, i, F.lit(2))))
    return F.array_union(F.coalesce(F.array_distinct(pairs), F.array().cast("array<string>")), F.array(F.concat(F.lit("whole:"), form)))


def match_area_names(candidates: DataFrame, boundaries: DataFrame) -> DataFrame:
    """One row per level and typed name: its candidates and the area it means, if any.

    Candidates are counted by name first, so only distinct names meet the index.
    """
    named = F.inline(F.array(*[F.struct(F.lit(level).alias("level"), F.col(c).alias("name")) for level, c in LEVELS.items()]))
    names = candidates.select(named).where("name is not null").groupBy("level", "name").agg(F.count("*").alias("candidates")) \
        .withColumn("form", simplified(F.col("name")))
    areas = boundaries.select(F.col("properties.shapeLevel").alias("level"), "feature_index", F.col("properties.shapeName").alias("shape_name")) \
        .withColumn("area_form", simplified(F.col("shape_name"))).where("area_form <> ''")
    index = areas.select("*", F.explode(_grams(F.col("area_form"))).alias("gram"))

    allowed = F.floor(F.length("form") / LETTERS_PER_EDIT)
    grams = names.where("form <> ''").select("level", "name", "form", (F.size(_grams(F.col("form"))) - 1 - 2 * allowed).alias("needed"),
                                             F.explode(_grams(F.col("form"))).alias("gram"))
    shared = grams.join(bounded_broadcast(index), ["level", "gram"]) \
        .groupBy("level", "name", "form", "needed", "feature_index", "shape_name", "area_form") \
        .agg(F.count("*").alias("pairs"), F.max(F.col("gram").startswith("whole:")).alias("equal")).where("equal or pairs >= needed")
    last, area_last = F.substring_index("form", " ", -1), F.substring_index("area_form", " ", -1)
    edits = F.levenshtein("form", "area_form")
    near = shared.withColumn("edits", edits).where((F.col("edits") <= allowed)
                                                   & ((last == area_last) | ~(last.isin(ROMAN) | area_last.isin(ROMAN))))
    best = near.groupBy("level", "name").agg(F.min(F.struct(
        (F.col("name") != F.col("shape_name")).alias("differs"), "edits", "feature_index", "shape_name")).alias("a"))
    return names.join(best, ["level", "name"], "left") \
        .select("level", "name", "candidates", "a.feature_index", "a.shape_name", "a.edits")
