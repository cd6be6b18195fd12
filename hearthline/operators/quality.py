"""Data quality flags for implausible records. Flags are never null, and flagging never drops rows."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame

from hearthline.frames import with_columns
from hearthline.functions.arithmetic import coalesce_false
from hearthline.schema import SOLD, Dataset

log = logging.getLogger(__name__)


class BoundingBox(NamedTuple):
    """A bounding box in WGS84 degrees, with inclusive bounds."""

    south: float
    north: float
    west: float
    east: float

    def contains(self, latitude: str, longitude: str) -> str:
        return (
            f"({latitude} >= {self.south}D AND {latitude} <= {self.north}D"
            f" AND {longitude} >= {self.west}D AND {longitude} <= {self.east}D)"
        )

    @property
    def test(self) -> str:
        return self.contains("latitude", "longitude")


# The approximate extent of California.
STATE_BOUNDS = BoundingBox(south=32.5, north=42.0, west=-124.5, east=-114.1)

IS_MISSING_COORDINATES = "(latitude IS NULL OR longitude IS NULL)"
TIMELINE_FLAGS = (
    "listing_after_close_flag",
    "purchase_after_close_flag",
    "negative_timeline_flag",
)
COORDINATE_FLAGS = (
    "missing_coords_flag",
    "zero_coords_flag",
    "positive_longitude_flag",
    "out_of_state_flag",
)
ROOM_FLAGS = {
    "negative_bedrooms_flag": "bedrooms_total",
    "negative_bathrooms_flag": "bathrooms_total_integer",
}


def flag_timeline(sales: DataFrame) -> DataFrame:
    """Flag sales whose listing or purchase contract date is after the close date."""
    listed_after_close = coalesce_false("listing_contract_date > close_date")
    purchased_after_close = coalesce_false("purchase_contract_date > close_date")
    if "purchase_contract_date" not in sales.columns:
        log.warning(
            "purchase_contract_date is absent, so purchase_after_close_flag is false"
        )
        purchased_after_close = "false"
    return with_columns(
        sales,
        listing_after_close_flag=listed_after_close,
        purchase_after_close_flag=purchased_after_close,
        negative_timeline_flag=f"{listed_after_close} OR {purchased_after_close}",
    )


def flag_coordinates(
    records: DataFrame, bounds: BoundingBox = STATE_BOUNDS
) -> DataFrame:
    """Flag missing or zero coordinates, positive longitudes, and otherwise valid points outside ``bounds``."""
    is_zero = coalesce_false("latitude = 0 OR longitude = 0")
    is_positive_lon = coalesce_false("longitude > 0")
    return with_columns(
        records,
        missing_coords_flag=IS_MISSING_COORDINATES,
        zero_coords_flag=is_zero,
        positive_longitude_flag=is_positive_lon,
        out_of_state_flag=f"NOT ({IS_MISSING_COORDINATES} OR {is_zero} OR {is_positive_lon} OR {coalesce_false(bounds.test)})",
    )


def flag_room_counts(records: DataFrame) -> DataFrame:
    """Flag negative bedroom and bathroom counts, skipping any flag whose source column is missing."""
    flags = {}
    for flag, column in ROOM_FLAGS.items():
        if column in records.columns:
            flags[flag] = coalesce_false(f"{column} < 0")
        else:
            log.warning("%s is absent, so %s is left out", column, flag)
    return with_columns(records, **flags)


def add_quality_flags(
    records: DataFrame, dataset: Dataset, bounds: BoundingBox = STATE_BOUNDS
) -> DataFrame:
    """Add all quality flags that apply to the dataset. Timeline flags apply only to sales."""
    flagged = flag_room_counts(flag_coordinates(records, bounds))
    return flag_timeline(flagged) if dataset == SOLD else flagged
