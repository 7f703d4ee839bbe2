"""Read and write zone polygons as GeoJSON.

A zone table has one row per feature: ``feature_pos``, ``zone_name`` and ``geometry_json``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_FEATURE_COLLECTION_SCHEMA = (
    "features array<struct<properties: map<string, string>, geometry: string>>"
)
_MULTIPOLYGON_SCHEMA = "array<array<array<array<double>>>>"


def read_zones(
    spark: SparkSession, path: str, name_property: str = "zone"
) -> DataFrame:
    """Read the features of one FeatureCollection, numbered from 0 in file order.

    A single task parses the document, and the features are then repartitioned across all cores.
    """
    document = spark.read.json(
        path, _FEATURE_COLLECTION_SCHEMA, multiLine=True, mode="FAILFAST"
    )
    features = document.select(F.posexplode("features").alias("position", "feature"))
    return features.repartition(
        spark.sparkContext.defaultParallelism, "position"
    ).select(
        F.col("position").cast("long").alias("feature_pos"),
        F.col("feature.properties")[name_property].alias("zone_name"),
        F.col("feature.geometry").alias("geometry_json"),
    )


def with_polygons(zones: DataFrame) -> DataFrame:
    """Add ``geometry`` as nested arrays of polygon, ring, vertex and [longitude, latitude].

    A Polygon is normalized to a single-member MultiPolygon. Other geometry types yield null.
    """
    geometry_type = F.col("_type")
    coordinates = F.col("_coordinates")
    multipolygon_json = F.when(geometry_type == "MultiPolygon", coordinates).when(
        geometry_type == "Polygon", F.concat(F.lit("["), coordinates, F.lit("]"))
    )
    json_fields = F.json_tuple("geometry_json", "type", "coordinates").alias(
        "_type", "_coordinates"
    )
    return zones.select("*", json_fields).select(
        *zones.columns,
        F.from_json(multipolygon_json, _MULTIPOLYGON_SCHEMA).alias("geometry")
    )


def feature_json(**properties: Column) -> Column:
    """Serialize the row's ``geometry_json`` and the given properties as a GeoJSON Feature."""
    properties_struct = F.struct(
        *[value.alias(name) for name, value in properties.items()]
    )
    template = '{"type":"Feature","properties":%s,"geometry":%s}'
    return F.format_string(template, F.to_json(properties_struct), "geometry_json")


def write_zones(zones: DataFrame, path: str, name_property: str = "zone") -> None:
    """Write a directory containing one FeatureCollection, ordered by ``feature_pos``.

    GeoJSON requires a single file, so one task streams out all the lines.
    """
    is_first = F.col("feature_pos") == zones.agg(F.min("feature_pos")).scalar()
    feature = feature_json(**{name_property: F.col("zone_name")})
    body = zones.select(
        F.lit(1).alias("section"),
        "feature_pos",
        F.concat(F.when(is_first, "").otherwise(","), feature).alias("line"),
    )
    header_footer = zones.sparkSession.sql(
        """VALUES (0, '{"type":"FeatureCollection","features":['), (2, ']}') AS t(section, line)"""
    )
    lines = body.unionByName(header_footer, allowMissingColumns=True).repartition(1)
    lines.sortWithinPartitions("section", "feature_pos").select("line").write.text(path)
