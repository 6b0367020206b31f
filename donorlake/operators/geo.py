"""Boundary geometry: outer rings, vertex centroids, map layers and participation.

Coordinates arrive as GeoJSON text.  They are parsed with ``from_json``
into nested arrays, and ring sums use higher-order array functions, so no
geometry library and no Python run on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from donorlake.functions.lookups import bounded_broadcast

POLYGON = "array<array<array<double>>>"
MULTIPOLYGON = "array<array<array<array<double>>>>"


def outer_ring(geometry: Column) -> Column:
    """First ring of a Polygon, or of a MultiPolygon's first polygon; points [lon, lat]."""
    gtype, coords = geometry["type"], geometry["coordinates"]
    return (F.when(gtype == "Polygon", F.try_element_at(F.from_json(coords, POLYGON), F.lit(1)))
            .when(gtype == "MultiPolygon",
                  F.try_element_at(F.try_element_at(F.from_json(coords, MULTIPOLYGON), F.lit(1)), F.lit(1))))


def _ring_sum(ring: Column, index: int) -> Column:
    return F.aggregate(ring, F.lit(0.0), lambda acc, p: acc + p[index])


def ring_table(boundaries: DataFrame) -> DataFrame:
    """One row per feature with its ring's point count and coordinate sums."""
    staged = boundaries.select(
        "feature_index", F.col("properties.shapeName").alias("shape_name"),
        F.col("properties.shapeLevel").alias("shape_level"),
        F.col("geometry.type").alias("geometry_type"), outer_ring(F.col("geometry")).alias("ring"))
    return staged.select(
        "feature_index", "shape_name", "shape_level",
        F.when(F.col("ring").isNotNull(), F.col("geometry_type")).alias("geometry_type"),
        F.size("ring").alias("_size"), _ring_sum(F.col("ring"), 0).alias("sum_lon"),
        _ring_sum(F.col("ring"), 1).alias("sum_lat"),
    ).select("feature_index", "shape_name", "shape_level", "geometry_type",
             F.when(F.col("_size") >= 0, F.col("_size")).cast("int").alias("vertex_count"),
             "sum_lon", "sum_lat")


def _with_centroid(rings: DataFrame, *lead: str) -> DataFrame:
    n = F.col("vertex_count").cast("double")
    return rings.select(*lead, "feature_index", "shape_name", "shape_level", "geometry_type", "vertex_count",
                        F.try_divide(F.col("sum_lon"), n).alias("centroid_lon"),
                        F.try_divide(F.col("sum_lat"), n).alias("centroid_lat"))


def boundary_centroids(boundaries: DataFrame) -> DataFrame:
    """Vertex centroid of every feature's outer ring (closing point included)."""
    return _with_centroid(ring_table(boundaries))


def map_layers(boundaries: DataFrame, districts: DataFrame, neighborhoods: DataFrame) -> DataFrame:
    """Features named by the district list or the neighborhood list; a name in both gives two rows.

    ``districts`` and ``neighborhoods`` each hold one column ``name`` of
    distinct names.  The boundary table is a fixed-size lookup, so it is the
    broadcast side and the name lists never move.
    """
    rings = ring_table(boundaries).where(F.col("vertex_count").isNotNull())
    rings = bounded_broadcast(rings)
    layers = None
    for layer, names in (("district", districts), ("neighborhood", neighborhoods)):
        part = names.join(rings, names["name"] == rings["shape_name"]).select(
            F.lit(layer).alias("layer"), *[rings[c] for c in rings.columns])
        layers = part if layers is None else layers.unionByName(part)
    return layers


def boundary_map_layers(boundaries: DataFrame, districts: DataFrame, neighborhoods: DataFrame) -> DataFrame:
    layers = map_layers(boundaries, districts, neighborhoods)
    return _with_centroid(layers, "layer").select(
        "layer", "feature_index", "shape_name", "geometry_type", "vertex_count", "centroid_lon", "centroid_lat")


def map_center(layers_with_sums: DataFrame) -> DataFrame:
    """Mean of all ring points over the layer rows; a feature in both layers counts twice."""
    agg = layers_with_sums.agg(F.sum("vertex_count").cast("bigint").alias("points"),
                               F.sum("sum_lon").alias("slon"), F.sum("sum_lat").alias("slat"))
    return agg.select(F.coalesce(F.col("points"), F.lit(0)).cast("bigint").alias("points"),
                      F.try_divide(F.col("slon"), F.col("points").cast("double")).alias("center_lon"),
                      F.try_divide(F.col("slat"), F.col("points").cast("double")).alias("center_lat"))


def participation_by_area(candidates: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Candidates per boundary feature with its centroid; features without candidates kept.

    Candidates are first counted per district and per neighborhood (a
    partial aggregate absorbs the hottest neighborhood), and only those
    counts meet the boundary features.
    """
    counts = candidates.select(F.inline(F.array(
        F.struct(F.lit("district").alias("shape_level"), F.col("residence_district").alias("shape_name")),
        F.struct(F.lit("neighborhood").alias("shape_level"), F.col("residence_neighborhood").alias("shape_name")),
    ))).where(F.col("shape_name").isNotNull()).groupBy("shape_level", "shape_name").agg(
        F.count(F.lit(1)).alias("candidates"))
    cents = boundary_centroids(boundaries)
    joined = cents.join(counts, ["shape_level", "shape_name"], "left")
    return joined.select("feature_index", "shape_name", "shape_level",
                         F.coalesce(F.col("candidates"), F.lit(0)).cast("bigint").alias("candidates"),
                         "centroid_lon", "centroid_lat")
