"""Point-in-polygon lookup using ray casting and a single equi-join on grid cells.

The index has one row per cell, listing for each nearby polygon the edges that an eastward ray from
that cell can intersect. Each point is joined to its cell and its edge crossings are counted, so the
lookup keeps one row per point, needs no aggregation and also works on streaming DataFrames.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from georec.plans.joins import broadcast_if_small, lookup_join
from georec.plans.lineage import materialize_with_metrics
from georec.sources.geojson import with_polygons

# Cells are half the mean polygon width and much smaller in height, because rays are horizontal.
COLUMNS_PER_POLYGON = 2
ROWS_PER_POLYGON = 32
BYTES_PER_EDGE = 64


@dataclass(frozen=True)
class ZoneIndex:
    """A reusable grid index of zone polygons for point-in-polygon lookups."""

    cells: DataFrame
    cell_width: float
    cell_height: float

    @classmethod
    def build(cls, zones: DataFrame) -> "ZoneIndex":
        """Build the index from a table of ``feature_pos``, ``zone_name`` and ``geometry_json``."""
        polygons, extent_metrics = materialize_with_metrics(
            _polygon_edges(zones),
            width=F.sqrt(F.avg((F.col("east") - F.col("west")) ** 2)),
            height=F.sqrt(F.avg(F.col("height") ** 2)),
        )
        cell_width = (extent_metrics["width"] or 1.0) / COLUMNS_PER_POLYGON
        cell_height = (extent_metrics["height"] or 1.0) / ROWS_PER_POLYGON

        def explode_cell_range(low: Column, high: Column, cell_size: float) -> Column:
            return F.explode(
                F.sequence(F.floor(low / cell_size), F.floor(high / cell_size))
            )

        polygon_columns = ["feature_pos", "polygon_pos", "zone_name", "west", "east"]
        cells = (
            polygons.select(*polygon_columns, F.inline("edges"))
            .withColumn(
                "_row", explode_cell_range(F.col("y1"), F.col("y2"), cell_height)
            )
            .withColumn(
                "_column",
                explode_cell_range(F.col("west"), F.greatest("x1", "x2"), cell_width),
            )
            .repartition("_row", "_column")
            .groupBy("_row", "_column", *polygon_columns)
            .agg(F.collect_list(F.struct("x1", "y1", "x2", "y2")).alias("edges"))
            .groupBy("_row", "_column")
            .agg(
                F.sort_array(F.collect_list(F.struct(*polygon_columns, "edges"))).alias(
                    "_polygons"
                ),
                F.sum(F.size("edges") + 2).alias("entries"),
            )
        )
        cells, size_metrics = materialize_with_metrics(cells, entries=F.sum("entries"))
        size_bytes = (size_metrics["entries"] or 0) * BYTES_PER_EDGE
        return cls(
            broadcast_if_small(cells.drop("entries"), size_bytes),
            cell_width,
            cell_height,
        )

    def assign(
        self, points: DataFrame, lat: str = "lat", lon: str = "lon"
    ) -> DataFrame:
        """Add ``feature_pos`` and ``zone_name`` of the first feature strictly containing a point.

        Both are null for points on a boundary, in a hole, outside all zones or without coordinates.
        """
        x, y = F.col(lon), F.col(lat)
        points_with_cell = points.withColumns(
            {
                "_row": F.floor(y / self.cell_height),
                "_column": F.floor(x / self.cell_width),
            }
        )
        containing_polygons = F.filter(
            "_polygons", lambda polygon: _contains(polygon, x, y)
        )
        return (
            lookup_join(points_with_cell, self.cells, ["_row", "_column"], "left")
            .select(
                *points.columns,
                F.explode_outer(F.slice(containing_polygons, 1, 1)).alias("_zone")
            )
            .select(*points.columns, "_zone.feature_pos", "_zone.zone_name")
        )


def assign_zones(
    points: DataFrame, zones: DataFrame, lat: str = "lat", lon: str = "lon"
) -> DataFrame:
    """Add the ``feature_pos`` and ``zone_name`` of each point's zone, or nulls if it has none."""
    return ZoneIndex.build(zones).assign(points, lat, lon)


def _polygon_edges(zones: DataFrame) -> DataFrame:
    """Return one row per polygon with its extent and all ring edges, oriented south to north."""

    def make_edge(a: Column, b: Column) -> Column:
        return F.struct(
            a[0].alias("x1"), a[1].alias("y1"), b[0].alias("x2"), b[1].alias("y2")
        )

    def build_ring_edges(ring: Column) -> Column:
        def orient_edge(vertex: Column, prev_index: Column) -> Column:
            prev_vertex = ring[prev_index]
            return F.when(
                prev_vertex[1] <= vertex[1], make_edge(prev_vertex, vertex)
            ).otherwise(make_edge(vertex, prev_vertex))

        return F.transform(F.slice(ring, 2, F.size(ring)), orient_edge)

    id_columns = ["feature_pos", "zone_name"]
    return (
        with_polygons(zones)
        .select(
            *id_columns, F.posexplode_outer("geometry").alias("polygon_pos", "rings")
        )
        .withColumn("edges", F.flatten(F.transform("rings", build_ring_edges)))
        .drop("rings")
        .withColumns(
            {
                "west": F.array_min(F.concat("edges.x1", "edges.x2")),
                "east": F.array_max(F.concat("edges.x1", "edges.x2")),
                "height": F.array_max("edges.y2") - F.array_min("edges.y1"),
            }
        )
    )


def _contains(polygon: Column, x: Column, y: Column) -> Column:
    """Test whether an eastward ray crosses an odd number of edges; null for a point on an edge."""

    def count_crossings(crossings: Column, edge: Column) -> Column:
        x1 = edge["x1"]
        y1 = edge["y1"]
        x2 = edge["x2"]
        y2 = edge["y2"]
        cross_product = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
        return (
            F.when((y < y1) | (y > y2), crossings)
            .when((cross_product > 0) & (y < y2), crossings + 1)
            .when(
                (cross_product != 0) | (x < F.least(x1, x2)) | (x > F.greatest(x1, x2)),
                crossings,
            )
        )

    in_extent = (x > polygon["west"]) & (x < polygon["east"])
    return in_extent & (
        F.aggregate(polygon["edges"], F.lit(0), count_crossings) % 2 == 1
    )
