import random

import numpy as np
import pytest

from hearthline.operators.quantiles import Quantile, exact_quantiles, median
from hearthline.operators.summaries import (
    first_non_null_sql,
    mode_sql,
    summarize,
    summarize_top_n,
)
from tests.support import NAN, assert_same_rows, make_df, rows

FRACTIONS = (0.0, 0.01, 0.25, 0.5, 0.75, 1.0)
QUANTILES = {
    f"q{index}": Quantile("x", fraction) for index, fraction in enumerate(FRACTIONS)
}


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(5)
    return {
        "spread": [rng.lognormvariate(13, 1) for _ in range(3000)],
        "one narrow band": [1e6 + rng.random() * 1e-3 for _ in range(2000)] + [1.001e6],
        "few values": [float(rng.randrange(4)) for _ in range(1000)],
        "both signs": [rng.gauss(0, 0.01) for _ in range(501)] + [0.0, -0.0],
        "extremes": [-1e300, -5e-324, 5e-324, 1e300],
        "single": [7.5],
        "pair": [1.0, 1.001],
        None: [3.0, 1.0, 2.0, 2.001],
    }


@pytest.fixture(scope="module")
def values(spark, groups):
    pairs = [(key, x) for key, xs in groups.items() for x in [*xs, None, NAN]]
    return make_df(spark, "key string, x double", pairs).repartition(4)


@pytest.mark.parametrize("sort_limit", [10**6, 10])
def test_exact_quantiles_match_numpy(values, groups, sort_limit):
    result_df = exact_quantiles(values, ["key"], QUANTILES, sort_limit=sort_limit)
    expected = [
        (key, *map(float, np.quantile(xs, FRACTIONS))) for key, xs in groups.items()
    ]
    assert_same_rows(rows(result_df), expected, tolerance=1e-15)


def test_quantiles_match_spark_percentile_exactly(values):
    percentile_exprs = {
        name: f"percentile(nanvl(x, NULL), {q.fraction}D)"
        for name, q in QUANTILES.items()
    }
    result_df = summarize(values, ["key"], QUANTILES)
    assert_same_rows(
        rows(result_df), rows(summarize(values, ["key"], percentile_exprs)), tolerance=0
    )


def test_weights_are_equivalent_to_repeated_rows(spark, either_plan):
    weighted_rows = [(100.0, 3), (100.5, 1), (101.0, 2), (101.5, 1), (400.0, 1)]
    result_df = summarize(
        make_df(spark, "x double, n bigint", weighted_rows), [], QUANTILES, weight="n"
    )
    repeated_values = [x for x, n in weighted_rows for _ in range(n)]
    assert rows(result_df) == [
        pytest.approx(tuple(np.quantile(repeated_values, FRACTIONS)))
    ]


@pytest.mark.parametrize("size", ["count(*)", "sum(1)"])
def test_summarize_keeps_all_null_groups(spark, either_plan, size):
    df = make_df(spark, "key string, x double", [("a", None), ("b", 1.0), ("b", 2.005)])
    summary_df = summarize(df, ["key"], {"middle": median("x", 2), "size": size})
    assert sorted(rows(summary_df)) == [("a", None, 1), ("b", 1.5, 2)]


def test_global_aggregation_of_empty_input_returns_one_row(spark, either_plan):
    summary_df = summarize(
        make_df(spark, "x double", []), [], {"size": "count(*)", "middle": median("x")}
    )
    assert rows(summary_df) == [(0, None)]


def test_top_n_excludes_null_keys_and_breaks_ties_by_key(spark, either_plan):
    df = make_df(
        spark,
        "key string, x double",
        [(key, 1.0) for key in ["c", "b", "z", "z", None, None, None]],
    )
    top_df = summarize_top_n(
        df, ["key"], {"size": "count(*)", "middle": median("x")}, "size", limit=2
    )
    assert rows(top_df) == [("z", 2, 1.0), ("b", 1, 1.0)]


def test_first_non_null_and_mode_ignore_nulls(spark):
    df = make_df(
        spark,
        "position int, x string",
        list(enumerate([None, "b", "a", "b", "a", None, None])),
    )
    aggregations = {
        "first": first_non_null_sql("x", ["position"]),
        "usual": mode_sql("x"),
    }
    assert rows(summarize(df.repartition(3), [], aggregations)) == [("b", "a")]
    assert rows(summarize(df.filter("x IS NULL"), [], aggregations)) == [(None, None)]
