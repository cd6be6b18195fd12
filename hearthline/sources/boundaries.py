"""School district boundaries from published GeoJSON feature collections."""

from pyspark.sql import DataFrame, SparkSession

from hearthline.frames import with_columns
from hearthline.functions.geometry import mercator_to_degrees

DEGREES = "degrees"
WEB_MERCATOR = "web_mercator"

# Coordinates are first read as a JSON string because their nesting depth depends on the geometry type.
_DOCUMENT_SCHEMA = """
    crs struct<properties: struct<name: string>>,
    features array<struct<
        properties: struct<DistrictName: string, CountyName: string, DistrictType: string>,
        geometry: struct<type: string, coordinates: string>>>"""
_BOUNDARY_TYPE = "array<array<array<array<double>>>>"
_FAILFAST_OPTIONS = "map('mode', 'FAILFAST')"


def read_boundary_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the GeoJSON file or directory at ``path`` as (file_name, file_text)."""
    documents = spark.read.text(path, wholetext=True)
    return documents.selectExpr(
        "_metadata.file_name AS file_name", "value AS file_text"
    )


def parse_documents(files: DataFrame) -> DataFrame:
    """Parse each file into ``features``, ``crs_name`` and ``units`` (null for an unrecognized CRS)."""
    # Use a generator instead of a projection so that pushed-down filters do not re-parse the document.
    document_expr = f"inline(array(from_json(file_text, '{_DOCUMENT_SCHEMA}', {_FAILFAST_OPTIONS})))"
    parsed_df = files.selectExpr("file_name", document_expr).selectExpr(
        "file_name",
        "crs.properties.name AS crs_name",
        "coalesce(features, array()) AS features",
    )
    return with_columns(
        parsed_df,
        units=f"""CASE
            WHEN crs_name IS NULL OR endswith(crs_name, 'CRS84') OR endswith(crs_name, '4326') THEN '{DEGREES}'
            WHEN endswith(crs_name, '3857') THEN '{WEB_MERCATOR}' END""",
    )


def to_districts(documents: DataFrame) -> DataFrame:
    """Return one district row per feature, skipping files with an unrecognized coordinate system.

    ``boundary`` is nested as polygon, ring, vertex, [longitude, latitude]. ``district_id`` is a hash of
    the file name and feature position, so it is stable across loads.
    """
    polygons_expr = """CASE feature.geometry.type
        WHEN 'Polygon' THEN concat('[', feature.geometry.coordinates, ']')
        WHEN 'MultiPolygon' THEN feature.geometry.coordinates END"""
    features = documents.filter("units IS NOT NULL").selectExpr(
        "file_name", "units", "posexplode(features) AS (position, feature)"
    )
    districts = features.selectExpr(
        "xxhash64(file_name, position) AS district_id",
        "file_name",
        "position + 1 AS feature_no",
        "feature.properties.DistrictName AS district_name",
        "feature.properties.CountyName AS county_name",
        "feature.properties.DistrictType AS district_type",
        "units",
        f"from_json({polygons_expr}, '{_BOUNDARY_TYPE}', {_FAILFAST_OPTIONS}) AS boundary",
    )
    return _reproject_to_degrees(districts)


def _reproject_to_degrees(districts: DataFrame) -> DataFrame:
    reprojected = f"""transform(boundary, polygon -> transform(polygon, ring ->
        transform(ring, vertex -> {mercator_to_degrees("vertex")})))"""
    return with_columns(
        districts, boundary=f"if(units = '{WEB_MERCATOR}', {reprojected}, boundary)"
    ).drop("units")


def summarize_boundaries(districts: DataFrame) -> DataFrame:
    """Replace ``boundary`` with its polygon, ring and vertex counts and its bounding box."""
    boundaries = with_columns(districts, boundary="coalesce(boundary, array())")
    vertices = "flatten(flatten(boundary))"
    longitudes, latitudes = (
        f"transform({vertices}, vertex -> vertex[{axis}])" for axis in (0, 1)
    )
    return with_columns(
        boundaries,
        polygon_count="size(boundary)",
        ring_count="size(flatten(boundary))",
        vertex_count=f"size({vertices})",
        min_longitude=f"array_min({longitudes})",
        max_longitude=f"array_max({longitudes})",
        min_latitude=f"array_min({latitudes})",
        max_latitude=f"array_max({latitudes})",
    ).drop("boundary")
