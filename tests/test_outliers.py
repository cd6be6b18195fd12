from hearthline.operators import outliers
from hearthline.operators.outliers import Fences
from tests.support import column, make_df, rows, sales


def test_only_values_strictly_outside_fences_are_outliers(spark, either_plan):
    df = make_df(
        spark, "row_id int, x double", list(enumerate([1, 2, 3, 4, 5, 100, None]))
    )
    fences = outliers.compute_fences(df, ["x"])
    assert fences == {"x": Fences(2.25, 4.75, 2.5, -1.5, 8.5)}
    boundary_df = make_df(
        spark, "row_id int, x double", list(enumerate([-1.6, -1.5, 8.5, 8.6, None]))
    )
    assert column(outliers.flag_outliers(boundary_df, fences), "x_outlier_flag") == [
        True,
        False,
        False,
        True,
        False,
    ]
    assert column(outliers.trim_outliers(df, ["x"]), "x") == [1, 2, 3, 4, 5, None]


def test_missing_and_all_null_columns_produce_no_outliers(spark, caplog):
    df = make_df(spark, "row_id int, empty double", [(1, None)])
    assert outliers.compute_fences(df, ["empty", "absent"]) == {"empty": Fences()}
    assert "absent is absent" in caplog.text
    assert (
        outliers.trim_outliers(df, ["empty"]).count()
        == outliers.trim_outliers(df, ["absent"]).count()
        == 1
    )


def test_peer_outliers_use_per_group_fences(spark, either_plan):
    low_priced = [
        {"county_or_parish": "Cheap", "close_price": price}
        for price in (100, 101, 102, 103, 900)
    ]
    high_priced = [
        {"county_or_parish": "Dear", "close_price": price}
        for price in (890, 900, 910, 920)
    ]
    sales_df = sales(
        spark,
        [*low_priced, *high_priced, {"county_or_parish": None, "close_price": 1e9}],
    )
    outliers_df = outliers.find_peer_outliers(sales_df, fields=["close_price"])
    assert rows(outliers_df, "row_id", "field_value", "lower_fence", "upper_fence") == [
        (5, 900.0, 98.0, 106.0)
    ]


def test_trimming_iterates_per_group_until_convergence(spark, either_plan):
    prices = {"tail": [10, 11, 12, 13, 14, 22, 1000], "calm": [5, 5, 6], None: [1]}
    df = make_df(
        spark,
        "area string, price double",
        [(area, x) for area, xs in prices.items() for x in xs],
    )
    assert sorted(rows(outliers.trim_until_stable(df, "area", "price"))) == [
        ("calm", 0, 3, 0, 4.25, 6.25, 5.0),
        ("tail", 2, 5, 2, 8.0, 16.0, 12.0),
    ]
