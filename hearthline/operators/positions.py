"""Repair sign-flipped or swapped coordinates, and impute other invalid ones from postal code centroids."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from hearthline.frames import filter_not_null, stack, with_columns
from hearthline.operators.joins import broadcast_if_small
from hearthline.operators.quality import STATE_BOUNDS, BoundingBox
from hearthline.operators.quantiles import median
from hearthline.operators.summaries import summarize
from hearthline.scratch import materialize

COORDINATE_COLUMNS = ("latitude", "longitude")

# Candidate position sources in priority order, each mapped to its latitude and longitude expressions.
POSITION_SOURCES = {
    "given": ("latitude", "longitude"),
    "sign": ("latitude", "-longitude"),
    "swapped": ("longitude", "latitude"),
    "postal_code": ("_centre_latitude", "_centre_longitude"),
}


def compute_postal_centroids(
    dfs: Iterable[DataFrame], bounds: BoundingBox = STATE_BOUNDS
) -> DataFrame:
    """Compute the median latitude and longitude per postal code from the in-bounds coordinates of all inputs."""
    valid_df = stack(
        df.select("postal_code", *COORDINATE_COLUMNS) for df in dfs
    ).filter(bounds.test)
    medians = {f"_centre_{column}": median(column) for column in COORDINATE_COLUMNS}
    return materialize(
        summarize(filter_not_null(valid_df, "postal_code"), ["postal_code"], medians)
    )


def repair_positions(
    records: DataFrame, centroids_df: DataFrame, bounds: BoundingBox = STATE_BOUNDS
) -> DataFrame:
    """Set each record's coordinates to the first candidate position within ``bounds``, or null if there is none.

    ``position_source`` names the source used; ``delivered_latitude`` and ``delivered_longitude`` keep the original values.
    """
    cases = " ".join(
        f"WHEN {bounds.contains(lat, lon)} THEN struct('{source}' AS source, {lat} AS north, {lon} AS east)"
        for source, (lat, lon) in POSITION_SOURCES.items()
    )
    resolved_df = with_columns(
        records.join(broadcast_if_small(centroids_df), "postal_code", "left"),
        _at=f"CASE {cases} END",
    )
    return with_columns(
        resolved_df.select(*records.columns, "_at"),
        latitude="_at.north",
        longitude="_at.east",
        position_source="coalesce(_at.source, 'none')",
        **{f"delivered_{column}": column for column in COORDINATE_COLUMNS},
    ).drop("_at")
