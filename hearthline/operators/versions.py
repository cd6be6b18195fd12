"""Deduplicate records that are delivered more than once with the same listing key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hearthline.frames import aggregate, filter_not_null


def get_latest_versions(
    records: DataFrame, columns: Sequence[str], /, **measures: str
) -> DataFrame:
    """Return ``columns`` from each listing key's last-loaded row, plus any ``measures`` over all its rows.

    Uses an aggregation rather than a window, so partial aggregation reduces a hot key to one row per task
    before the shuffle.
    """
    return _select_version(records, "max_by", columns, measures)


def get_first_versions(
    records: DataFrame, columns: Sequence[str], /, **measures: str
) -> DataFrame:
    """Like ``get_latest_versions``, but select the first-loaded row."""
    return _select_version(records, "min_by", columns, measures)


def _select_version(
    records: DataFrame,
    agg_function: str,
    columns: Sequence[str],
    measures: dict[str, str],
) -> DataFrame:
    version_sql = (
        f"{agg_function}(struct({', '.join(f'`{name}`' for name in columns)}), row_id)"
    )
    deduplicated = aggregate(
        filter_not_null(records, "listing_key"),
        ["listing_key"],
        version=version_sql,
        **measures,
    )
    return deduplicated.selectExpr("listing_key", "version.*", *measures)
