"""Grouped summaries that combine regular SQL aggregates with exact quantiles."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from hearthline.frames import aggregate, filter_not_null, explode_variants
from hearthline.functions.literals import literal
from hearthline.operators.joins import broadcast_if_small
from hearthline.operators.quantiles import Quantile, exact_quantiles
from hearthline.operators.ranking import sort_descending
from hearthline.scratch import materialize

Measures = Mapping[str, str | Quantile]


def first_non_null_sql(value: str, order_by: Sequence[str]) -> str:
    """Return a SQL aggregate for the first non-null value when rows are sorted by the ``order_by`` expressions."""
    return f"min_by({value}, if({value} IS NULL, NULL, struct({', '.join(order_by)})))"


def mode_sql(value: str) -> str:
    """Return a SQL aggregate for the most frequent non-null value, breaking ties by the smallest value.

    The aggregate keeps a counter per distinct value, so use it for low-cardinality columns such as city.
    """
    return f"mode({value}, true)"


def summarize(
    df: DataFrame, keys: Sequence[str], measures: Measures, weight: str = "1"
) -> DataFrame:
    """Group by ``keys`` and compute ``measures``. Null keys are grouped like any other value.

    A measure is a SQL aggregate or a ``Quantile``; quantiles count each row ``weight`` times. Quantiles
    take at most two passes over ``df``, and the first runs eagerly during this call.
    """
    quantiles = {
        name: measure
        for name, measure in measures.items()
        if isinstance(measure, Quantile)
    }
    if not quantiles:
        return aggregate(df, keys, **measures)
    sql_aggs = {
        name: measure for name, measure in measures.items() if name not in quantiles
    }
    return exact_quantiles(df, keys, quantiles, weight, sql_aggs).select(
        *keys, *measures
    )


def summarize_top_n(
    df: DataFrame, keys: Sequence[str], measures: Measures, rank_by: str, limit: int
) -> DataFrame:
    """Summarize the top ``limit`` groups by the measure ``rank_by``, in descending order.

    Rows with a null key are excluded. The top groups are selected first, using only that measure, so
    quantiles and distinct counts are computed for ``limit`` groups rather than for all of them.
    """
    df = filter_not_null(df, *keys)
    top_groups = materialize(
        sort_descending(
            aggregate(df, keys, total=measures[rank_by]), "total", keys, limit
        )
    )
    top_group_rows = df.join(broadcast_if_small(top_groups), list(keys), "left_semi")
    return sort_descending(
        summarize(top_group_rows, keys, measures), rank_by, keys, limit
    )


def summarize_tables(
    df: DataFrame, keys: Sequence[str], measures_by_table: Mapping[str, Measures]
) -> dict[str, DataFrame]:
    """Return several named summaries over the same keys, all projected from one materialized aggregation."""
    aliases = _alias_distinct_measures(measures_by_table)
    shared_summary = materialize(
        summarize(df, keys, {alias: measure for measure, alias in aliases.items()})
    )
    return {
        table: shared_summary.selectExpr(
            *keys,
            *(f"{aliases[measure]} AS `{name}`" for name, measure in measures.items()),
        )
        for table, measures in measures_by_table.items()
    }


def summarize_columns(
    df: DataFrame, label_column: str, measures_by_label: Mapping[str, Measures]
) -> DataFrame:
    """Return one row per label, usually a column name, with its measures computed over the whole table.

    All labels must define the same measure names. They share the same passes over the table.
    """
    aliases = _alias_distinct_measures(measures_by_label)
    totals = summarize(df, [], {alias: measure for measure, alias in aliases.items()})
    variants = [
        {
            label_column: literal(label),
            **{name: aliases[measure] for name, measure in measures.items()},
        }
        for label, measures in measures_by_label.items()
    ]
    return explode_variants(totals, [], variants)


def _alias_distinct_measures(
    measure_sets: Mapping[str, Measures],
) -> dict[str | Quantile, str]:
    """Map each distinct measure in ``measure_sets`` to a generated column alias."""
    distinct_measures = dict.fromkeys(
        measure for measures in measure_sets.values() for measure in measures.values()
    )
    return {
        measure: f"measure_{index}" for index, measure in enumerate(distinct_measures)
    }
