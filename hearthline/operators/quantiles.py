"""Exact quantiles for groups of any size, without sorting a whole group or collecting it in one task.

Spark's ``percentile`` holds all distinct values of a group in the memory of one task. This module uses
iterative histogram refinement instead:

1. Count each group's values in log-scale bins about 3% wide. There are few bins, so partial aggregation
   removes most of the data before the shuffle. Cumulative counts identify the bin containing the quantile.
2. Scan the values again and filter to that bin. Split any range that is still too large into equal-width
   bins and select the one containing the quantile, repeating as needed.
3. Sort the few remaining values and interpolate.

A range is *resolved* (``_settled``) once its bounds are the two values to interpolate between. Small groups
and integer measures usually resolve in step 1. Regular aggregates are computed in the same step, in the
single bin of a constant placeholder measure, so the input is scanned at most twice. The plan is the same
for any input size.

Internal columns: ``_band`` is the log-scale bin from step 1. A *target* is a group combined with one
``_measure`` and ``_fraction``. Its current range spans ``_low`` to ``_high`` and contains ``_size`` values,
with the quantile at offset ``_position``.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hearthline.frames import aggregate, stack, with_columns
from hearthline.functions.arithmetic import round_half_even
from hearthline.functions.parsing import null_if_nan
from hearthline.operators.joins import broadcast_if_small
from hearthline.scratch import (
    fits_broadcast,
    materialize,
    materialize_with_metric,
    release,
)

# Maximum number of values per group to sort in a single task.
SORT_LIMIT = 500_000

_COARSE_BIN_SQL = "floor(signum(_value) * log1p(abs(_value)) * 32)"
_FINE_BIN_SQL = "floor((_value - _low) / (_high - _low) * 4096)"
_RANGE_AGGREGATES = {
    "_size": "sum(_weight)",
    "_low": "min(_value)",
    "_high": "max(_value)",
}
_MAX_UNRESOLVED_SIZE_SQL = "max(if(_settled, 0, _size))"
_INTERPOLATION_SQL = """if(_low = _high OR _position = floor(_position), _low,
    (ceil(_position) - _position) * _low + (_position - floor(_position)) * _high)"""


@dataclass(frozen=True)
class Quantile:
    """A quantile, linearly interpolated at position (n - 1) * fraction of n sorted values. Ignores null and NaN."""

    value: str
    fraction: float
    places: int | None = None


def median(value: str, places: int | None = None) -> Quantile:
    """Return the 0.5 quantile: the middle value, or the mean of the two middle values."""
    return Quantile(value, 0.5, places)


_PLACEHOLDER_QUANTILE = median("0")


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, Quantile],
    weight: str = "1",
    extra_aggs: Mapping[str, str] | None = None,
    sort_limit: int = SORT_LIMIT,
) -> DataFrame:
    """Return one row per group, with a column for each named quantile and each SQL aggregate in ``extra_aggs``.

    ``weight`` is each row's frequency weight in the quantiles and must be positive.
    """
    extra_aggs = extra_aggs or {}
    all_quantiles = [_PLACEHOLDER_QUANTILE, *quantiles.values()]
    measures = list(dict.fromkeys(quantile.value for quantile in all_quantiles))
    bin_keys = [*keys, "_measure", "_band"]
    target_keys = [*keys, "_measure", "_fraction"]
    values = _bin_values(df, measures, weight)

    totals = {
        f"_total{index}": f"if(_measure = 0, {sql}, NULL)"
        for index, sql in enumerate(extra_aggs.values())
    }
    bins = _add_target_positions(
        aggregate(values, bin_keys, **_RANGE_AGGREGATES, **totals),
        target_keys,
        measures,
        all_quantiles,
    )
    ranges, max_unresolved_size = materialize_with_metric(
        _select_target_ranges(bins, target_keys, list(totals)), _MAX_UNRESOLVED_SIZE_SQL
    )
    if max_unresolved_size is None:
        return aggregate(
            df.limit(0),
            keys,
            **dict.fromkeys(quantiles, "max(double(NULL))"),
            **extra_aggs,
        )
    resolved = [ranges.filter("_settled")]
    candidates = (
        _filter_to_unresolved_ranges(values, ranges, bin_keys)
        if max_unresolved_size
        else None
    )

    materialized = []
    while max_unresolved_size > sort_limit:
        group_columns = [name for name in candidates.columns if name != "_weight"]
        materialized.append(
            materialize(aggregate(candidates, group_columns, _weight="sum(_weight)"))
        )
        release(*materialized[:-1])
        ranges, max_unresolved_size = materialize_with_metric(
            _refine_ranges(materialized[-1], target_keys, _FINE_BIN_SQL),
            _MAX_UNRESOLVED_SIZE_SQL,
        )
        resolved.append(ranges.filter("_settled"))
        candidates = _filter_to_unresolved_ranges(
            materialized[-1], ranges, [*target_keys, "_band"]
        )
    if max_unresolved_size:
        resolved.append(_refine_ranges(candidates, target_keys, "_value"))

    def quantile_sql(quantile: Quantile) -> str:
        is_target = f"_measure = {measures.index(quantile.value)} AND _fraction = {quantile.fraction}D"
        return round_half_even(f"max(if({is_target}, _value, NULL))", quantile.places)

    output_aggs = {name: quantile_sql(quantile) for name, quantile in quantiles.items()}
    output_aggs |= {name: f"max({total})" for name, total in zip(extra_aggs, totals)}
    return aggregate(
        with_columns(stack(resolved), _value=_INTERPOLATION_SQL), keys, **output_aggs
    )


def _bin_values(df: DataFrame, measures: Sequence[str], weight: str) -> DataFrame:
    measures_sql = ", ".join(null_if_nan(f"double({measure})") for measure in measures)
    return (
        df.selectExpr(
            "*",
            f"{weight} AS _weight",
            f"posexplode(array({measures_sql})) AS (_measure, _value)",
        )
        .filter("_value IS NOT NULL")
        .selectExpr("*", f"{_COARSE_BIN_SQL} AS _band")
    )


def _add_target_positions(
    bins: DataFrame,
    target_keys: Sequence[str],
    measures: Sequence[str],
    quantiles: Sequence[Quantile],
) -> DataFrame:
    """Explode each bin into one row per fraction requested for its measure, and add the quantile's position."""
    fractions_by_measure = [
        sorted({q.fraction for q in quantiles if q.value == measure})
        for measure in measures
    ]
    arrays_sql = ", ".join(
        "array(" + ", ".join(f"{fraction}D" for fraction in fractions) + ")"
        for fractions in fractions_by_measure
    )
    return bins.selectExpr(
        "*", f"explode(array({arrays_sql})[_measure]) AS _fraction"
    ).selectExpr(
        "*",
        f"(sum(_size) OVER (PARTITION BY {', '.join(target_keys)}) - 1) * _fraction AS _position",
    )


def _select_target_ranges(
    bins: DataFrame, target_keys: Sequence[str], passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Select the bin containing each target's position, and make the position relative to the start of that bin.

    A position at or after a bin's last value falls between that value and the first value of the next bin.
    """
    window = f"(PARTITION BY {', '.join(target_keys)} ORDER BY _low)"
    with_positions = with_columns(
        bins,
        _position=f"_position - (sum(_size) OVER {window} - _size)",
        _next=f"coalesce(lead(_low) OVER {window}, _high)",
    )
    at_bin_end = "_position >= _size - 1"
    return with_positions.filter("_position >= 0 AND _position < _size").selectExpr(
        *target_keys,
        *passthrough_columns,
        "_band",
        "_position",
        "_size",
        f"if({at_bin_end}, _high, _low) AS _low",
        f"if({at_bin_end}, _next, _high) AS _high",
        f"{at_bin_end} OR _low = _high OR _size = 2 AS _settled",
    )


def _filter_to_unresolved_ranges(
    values: DataFrame, ranges: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the values that fall in an unresolved range, joined to that range.

    Most values match no range. Joining on a single hash filters them out several times faster than joining
    on the key columns, and the hashes alone can still be broadcast when the ranges are too large.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    unresolved = broadcast_if_small(ranges).filter("NOT _settled")
    if not fits_broadcast(ranges):
        hashes = materialize(unresolved.selectExpr(f"{key_hash} AS _open"))
        if fits_broadcast(hashes):
            values = values.join(
                broadcast_if_small(hashes), expr(f"_open = {key_hash}"), "left_semi"
            )
    range_columns = dict.fromkeys([*keys, "_fraction", "_position", "_low", "_high"])
    lookup = unresolved.selectExpr(
        f"{key_hash} AS _open", f"struct({', '.join(range_columns)}) AS _range"
    )
    keys_match = " AND ".join(f"{key} <=> _range.{key}" for key in keys)
    join_condition = f"_open = {key_hash} AND _value >= _range._low AND if({keys_match}, _value, NULL) <= _range._high"
    return values.join(lookup, expr(join_condition)).select(
        "_range.*", "_value", "_weight"
    )


def _refine_ranges(
    candidates: DataFrame, target_keys: Sequence[str], bin_sql: str
) -> DataFrame:
    bins = aggregate(
        with_columns(candidates, _cell=bin_sql),
        [*target_keys, "_band", "_position", "_cell"],
        **_RANGE_AGGREGATES,
    )
    return _select_target_ranges(bins, target_keys)
