"""Tests for the physical plan properties that the jobs need in order to scale."""

import pytest

from hearthline.competition import queries as competition
from hearthline.dashboards import queries as dashboards
from hearthline.market import queries as market
from hearthline.operators.districts import add_district
from hearthline.operators.filters import match_filters
from hearthline.operators.joins import broadcast_if_small
from hearthline.scratch import materialize
from hearthline.sources.tables import MarketTables
from tests.support import collect_and_get_plan, recorded_plans, settings


@pytest.fixture
def folder(spark, data_root):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield f"{data_root}/sf0.001"


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, folder):
    with recorded_plans() as plans:
        market.price_by_county(spark, folder).collect()
    plan = "".join(plans)
    assert (
        "EqualTo(property_type,Residential)" in plan
        and "GreaterThan(close_price,0.0)" in plan
    )
    assert "public_remarks" not in plan and "close_date" not in plan


@pytest.mark.parametrize(
    "query",
    [
        dashboards.monthly_trends,
        competition.top_agents,
        competition.top_offices,
        market.monthly_price_vs_rate,
    ],
)
def test_sales_table_is_scanned_at_most_twice(spark, folder, query):
    with recorded_plans() as plans:
        query(spark, folder).collect()
    assert "".join(plans).count("/sold.parquet") in (1, 2)


def test_lookup_joins_do_not_shuffle(spark, folder):
    tables = MarketTables(spark, folder)
    enriched_df = match_filters(
        add_district(tables.trimmed_sales, tables.district_index), tables.filter_index
    )
    assert "ShuffleQueryStage" not in collect_and_get_plan(enriched_df)
    assert "ShuffleQueryStage" not in collect_and_get_plan(
        market.rate_at_contract(spark, folder)
    )


def test_top_n_limit_is_applied_before_shuffle(spark, folder):
    assert "row_number(), 5, Partial" in collect_and_get_plan(
        competition.area_leaders(spark, folder)
    )
    assert "TakeOrderedAndProject" in collect_and_get_plan(
        competition.top_agents(spark, folder)
    )


def test_uses_skew_join_when_lookup_is_too_large_to_broadcast(spark, large_table_plans):
    skewed_df = spark.range(0, 300_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "rand(1) AS price"
    )
    lookup_df = materialize(spark.range(1000).selectExpr("id AS key", "id AS fence"))
    skew_settings = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, skew_settings):
        plan = collect_and_get_plan(
            skewed_df.join(broadcast_if_small(lookup_df), "key").filter(
                "price > fence + 0.999"
            )
        )
    assert "skew=true" in plan and "Broadcast" not in plan
