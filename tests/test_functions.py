import random
from datetime import datetime
from decimal import ROUND_HALF_EVEN, Decimal

import pytest

from hearthline.frames import aggregate
from hearthline.functions import arithmetic, dates, parsing
from hearthline.functions.geometry import great_circle_metres
from hearthline.functions.literals import literal, is_in
from hearthline.functions.text import normalize_business_name
from tests.support import evaluate_expression, make_df, rows, settings


def test_literals_round_trip(spark):
    values = [
        "it's",
        "back\\slash\\",
        "''",
        "a\nb",
        "${spark.master}",
        "",
        0.1 + 0.2,
        1e-300,
        float("inf"),
        -3,
        None,
    ]
    assert rows(spark.range(1).selectExpr(*map(literal, values))) == [tuple(values)]


@pytest.mark.parametrize(
    ("values", "kept"),
    [(["a"], ["a"]), (["b", None], ["b", None]), ([], []), ([None], [None])],
)
def test_is_in_matches_null_only_when_listed(spark, values, kept):
    df = make_df(spark, "x string", [("a",), ("b",), (None,)])
    assert [x for (x,) in rows(df.filter(is_in("x", values)))] == kept


def test_round_half_even_rounds_scaled_double(spark):
    results = evaluate_expression(
        spark,
        arithmetic.round_half_even("x", 2),
        "x double",
        [0.125, 0.545, 1.005, 1.015, -0.001, None],
    )
    assert list(map(repr, results)) == ["0.12", "0.55", "1.0", "1.01", "0.0", "None"]


def test_safe_divide_returns_null_for_zero_denominator(spark):
    assert evaluate_expression(
        spark, arithmetic.safe_divide("a", "b", 4), "a int, b int", [(1, 3), (1, 0)]
    ) == [0.3333, None]


def test_exact_sum_and_mean_match_decimal_arithmetic(spark):
    rng = random.Random(3)
    groups = {
        key: [
            Decimal(rng.randrange(-(10**6), 10**10)) / 100
            for _ in range(rng.choice([1, 2, 2, 4, 30]))
        ]
        for key in range(300)
    }
    df = make_df(
        spark,
        "key int, x double",
        [(key, float(x)) for key, xs in groups.items() for x in xs],
    )
    measures = {
        "total": arithmetic.exact_sum("x", 2),
        "mean": arithmetic.exact_mean("x", 2),
    }
    assert sorted(rows(aggregate(df.repartition(5), ["key"], **measures))) == [
        (
            key,
            float(sum(xs)),
            float((sum(xs) / len(xs)).quantize(Decimal("0.01"), ROUND_HALF_EVEN)),
        )
        for key, xs in groups.items()
    ]


def test_exact_mean_handles_all_null_groups_and_large_values(spark):
    df = make_df(spark, "key int, x double", [(1, None), (2, 1e200), (2, 3e200)])
    means_df = aggregate(df, ["key"], mean=arithmetic.exact_mean("x", 2))
    assert sorted(rows(means_df)) == [(1, None), (2, pytest.approx(2e200))]


def test_parse_number_accepts_only_decimal_numbers(spark):
    valid = {"3": 3.0, " 3.0 ": 3.0, "8.5E+05": 850_000.0, "-.5": -0.5, "+7.": 7.0}
    invalid = [
        "$420,000",
        "call agent",
        "NaN",
        "Infinity",
        "3d",
        "0x1F",
        "1e999",
        ".",
        "",
        "3\n",
        "٣",
        None,
    ]
    results = evaluate_expression(
        spark, parsing.parse_number("x"), "x string", [*valid, *invalid]
    )
    assert results == [*valid.values(), *[None] * len(invalid)]


def test_parse_key_preserves_integers_and_keeps_other_keys_distinct(spark):
    raw_keys = ["17", " 17.0", None, "OC17", "OC17", "17.5", "9" * 30]
    keys = evaluate_expression(spark, parsing.parse_key("x"), "x string", raw_keys)
    assert keys[:3] == [17, 17, None] and keys[3] == keys[4] and len(set(keys)) == 5


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_parse_timestamp_accepts_three_formats_in_any_time_zone(spark, zone):
    valid = {
        "2024-02-29": datetime(2024, 2, 29),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "12/31/1970": datetime(1970, 12, 31),
    }
    out_of_range = [
        "2023-02-29",
        "31/12/2024",
        "0000-00-00",
        "0000-01-01",
        "2024-03-01 24:00:00",
    ]
    malformed = [
        "TBD",
        "2024-3-1",
        "2024",
        "2024-03-01T10:00:00",
        " 2024-03-01",
        "2024-03-01\n",
        "",
        None,
    ]
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        results = evaluate_expression(
            spark,
            parsing.parse_timestamp("x"),
            "x string",
            [*valid, *out_of_range, *malformed],
        )
    assert results == [*valid.values(), *[None] * len(out_of_range + malformed)]


def test_only_exact_missing_tokens_become_null(spark):
    near_matches = [" NA", "none", "Na", " "]
    results = evaluate_expression(
        spark,
        parsing.null_if_missing("x"),
        "x string",
        [*parsing.MISSING_TOKENS, *near_matches],
    )
    assert results == [None] * len(parsing.MISSING_TOKENS) + near_matches


def test_parse_header_unquotes_names_and_preserves_empty_names(spark):
    results = evaluate_expression(
        spark, parsing.parse_header("x"), "x string", ['﻿"A,1",B,,"C""D",', "A"]
    )
    assert results == [["A,1", "B", "", 'C"D', ""], ["A"]]


def test_elapsed_days_floors_partial_days_and_ignores_daylight_saving(spark):
    intervals = [
        (datetime(2024, 1, 1, 23), datetime(2024, 1, 2, 1)),
        (datetime(2024, 1, 1, 12), datetime(2024, 1, 1, 10)),
        (datetime(2024, 3, 9), datetime(2024, 3, 11)),
        (datetime(2024, 3, 10, 2, 30), datetime(2024, 3, 11, 2, 45)),
        (datetime(2024, 1, 1), None),
    ]
    with settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        days = evaluate_expression(
            spark,
            dates.elapsed_days("a", "b"),
            "a timestamp_ntz, b timestamp_ntz",
            intervals,
        )
    assert days == [0, -1, 2, 1, None]


def test_month_index_handles_year_rollover(spark):
    next_month = dates.month_index_to_key(f"{dates.month_index('x')} + 1")
    assert evaluate_expression(
        spark, next_month, "x string", ["2024-11", "2024-12"]
    ) == ["2024-12", "2025-01"]


def test_extract_delivery_month_uses_first_six_digits(spark):
    file_names = ["Sold202405_000123.csv", "notes.txt"]
    assert evaluate_expression(
        spark, dates.extract_delivery_month("x"), "x string", file_names
    ) == ["2024-05", None]


def test_one_degree_of_latitude_is_111_kilometres(spark):
    distance = great_circle_metres("34D", "-118D", "x", "-118D")
    assert evaluate_expression(spark, distance, "x double", [35.0]) == [
        pytest.approx(111_194.93)
    ]


def test_normalize_business_name_maps_spelling_variants_to_same_key(spark):
    variants = [
        "Zéphor & O'Neil, Inc. #4",
        "ZÉPHOR AND ONEIL #4 ",
        "zephor  &  o’neil L.L.C. 4",
    ]
    assert set(
        evaluate_expression(spark, normalize_business_name("x"), "x string", variants)
    ) == {"zephor and oneil 4"}
