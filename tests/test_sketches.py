"""Compare sketch estimates with exact results, using enough rows to exceed the sketches' capacity."""

from collections import Counter

import numpy as np
import pytest

from hearthline.operators.outliers import Fences
from hearthline.scratch import materialize
from hearthline.sketches import counts, quantiles
from tests.support import rows


@pytest.fixture(scope="module")
def homes(spark):
    return materialize(
        spark.range(0, 200_000, numPartitions=6).selectExpr(
            "CASE WHEN id < 3 THEN 'Tiny' WHEN id % 3 = 0 THEN 'Hot' WHEN id % 50 > 0 THEN string(id % 4) END"
            " AS county",
            "string(id % 5) AS month",
            "if(id % 7 = 0, 500000D, exp(13 + randn(1))) AS close_price",
            "double(NULL) AS unknown",
            "CASE WHEN id < 3 THEN NULL WHEN id % 9 = 0 THEN '' ELSE string(floor(pow(1e7, rand(2)))) END AS office",
        )
    )


def assert_near_rank(estimate, values, fraction, rank_error):
    assert (values < estimate).sum() <= (fraction + rank_error) * len(values) + 1
    assert (values <= estimate).sum() >= (fraction - rank_error) * len(values) - 1


def test_approximate_profile_and_fences_are_within_rank_error_bound(homes):
    prices = homes.toPandas()["close_price"].to_numpy()
    price_profile, null_profile = rows(
        quantiles.approximate_profile(homes, ["close_price", "unknown", "absent"])
    )
    assert (
        price_profile[:3] == ("close_price", len(prices), prices.min())
        and price_profile[-1] == prices.max()
    )
    for estimate, percent in zip(
        price_profile[3:-1], quantiles.PROFILE_PERCENTS, strict=True
    ):
        assert_near_rank(estimate, prices, percent / 100, 0.001)
    assert null_profile == ("unknown", 0, *[None] * 7)

    fences = quantiles.approximate_fences(homes, ["close_price", "unknown"])
    assert_near_rank(fences["close_price"].q1, prices, 0.25, 0.001)
    assert_near_rank(fences["close_price"].q3, prices, 0.75, 0.001)
    assert fences["unknown"] == Fences()


def test_merged_sketches_estimate_medians_for_all_grouping_sets(homes):
    keys = ["county", "month"]
    homes_pdf = homes.toPandas().dropna(subset=keys)
    medians = rows(
        quantiles.medians_from_sketches(
            materialize(quantiles.build_price_sketches(homes, keys)), keys
        )
    )
    assert (
        len(medians)
        == len(homes_pdf.groupby(keys))
        + homes_pdf["county"].nunique()
        + homes_pdf["month"].nunique()
        + 1
    )
    for county, month, sales_count, estimate in medians:
        mask = ((homes_pdf["county"] == county) | (county is None)) & (
            (homes_pdf["month"] == month) | (month is None)
        )
        assert sales_count == mask.sum()
        assert_near_rank(estimate, homes_pdf["close_price"][mask].to_numpy(), 0.5, 0.02)


def test_distinct_counts_are_within_five_percent(homes):
    homes_pdf = homes.toPandas().dropna(subset=["county"])
    expected = {None: homes_pdf, **dict(list(homes_pdf.groupby("county")))}
    estimates = rows(
        counts.approximate_distinct_counts(homes, "county", {"offices": "office"})
    )
    assert {county for county, _, _ in estimates} == set(expected)
    for county, row_count, office_count in estimates:
        assert row_count == len(expected[county])
        assert office_count == pytest.approx(
            expected[county]["office"].nunique(), rel=0.05
        )


def test_heavy_hitters_include_all_frequent_values_and_exclude_rare_ones(homes):
    exact_counts = Counter(homes.toPandas()["office"].dropna())
    total = exact_counts.total()
    assert len(exact_counts) > 3 * counts.MAX_TRACKED_VALUES
    result = rows(counts.find_heavy_hitters(homes, ["office"]))
    assert {value for _, value, _, _ in result} >= {
        value for value, n in exact_counts.items() if n >= 0.005 * total
    }
    for _, value, estimate, total_rows in result:
        assert total_rows == total and exact_counts[value] >= 0.004 * total
        assert np.abs(estimate - exact_counts[value]) <= 0.001 * total
