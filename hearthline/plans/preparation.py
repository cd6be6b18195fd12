"""Pipeline stages that transform combined records into analysis-ready tables.

Each stage writes its output with all columns, writes its reports and returns the stored table. Reports
read the stored Parquet and scan only the columns they describe.
"""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from hearthline.audits import profiles, steps
from hearthline.concurrency import for_each_dataset
from hearthline.frames import aggregate, existing_columns, require_columns, with_columns
from hearthline.functions.literals import is_in
from hearthline.operators import cleaning, features, outliers, positions
from hearthline.operators.districts import (
    add_district,
    index_districts,
    locate_in_districts,
    select_districts,
)
from hearthline.operators.quality import COORDINATE_FLAGS, add_quality_flags
from hearthline.operators.ranking import sort_descending
from hearthline.operators.rates import add_monthly_rate
from hearthline.plans.workspace import Workspace
from hearthline.schema import LINEAGE_COLUMNS, SOLD, Dataset
from hearthline.scratch import materialize, releasing_intermediates

log = logging.getLogger(__name__)

WITH_RATES = "with_rates"
CLEAN = "clean"
WITH_DISTRICTS = "with_districts"
OUTLIERS_FLAGGED = "outliers_flagged"
TRIMMED = "trimmed"
REPAIRED = "repaired"


def validate_and_enrich(
    workspace: Workspace, dataset: Dataset, residential: DataFrame, rates: DataFrame
) -> DataFrame:
    """Profile residential records and write them with parsed types, year-month and monthly mortgage rate."""
    require_columns(
        residential, [dataset.event_date], f"adding rates to {dataset.name}"
    )
    typed = features.add_year_month(cleaning.parse_columns(residential), dataset)
    enriched = workspace.stage(WITH_RATES, dataset).write(
        add_monthly_rate(typed, rates)
    )
    missing_stats = materialize(profiles.missing_values(residential))
    sorted_missing_stats = sort_descending(
        missing_stats, "missing_percent", ["column_name"]
    )
    workspace.report(
        dataset,
        numeric_summary=lambda: profiles.summarize_key_metrics(enriched, dataset),
        columns=profiles.profile_table(enriched),
        property_types=profiles.profile_property_types(enriched),
        missing_values=sorted_missing_stats,
        most_missing=sorted_missing_stats.limit(20),
        sparse_columns=sorted_missing_stats.filter("reported_sparse"),
        rate_coverage=steps.enrichment_coverage(enriched),
    )
    return enriched


def clean_and_engineer(
    workspace: Workspace, dataset: Dataset, residential: DataFrame
) -> DataFrame:
    """Drop sparse columns, filter out invalid records and write the result with derived features.

    Fails with the column name if a column required by the validity rules or features was dropped.
    """
    pruned, dropped_columns = cleaning.drop_sparse_columns(
        residential, keep=(*LINEAGE_COLUMNS, "year_month", "rate_30yr_fixed")
    )
    log.info("sparse columns dropped from %s: %s", dataset.name, dropped_columns)
    required_columns = {
        rule.column for rule in cleaning.get_validity_rules(dataset)
    } | {"listing_contract_date", dataset.event_date}
    require_columns(pruned, sorted(required_columns), f"cleaning {dataset.name}")

    typed = cleaning.parse_columns(pruned)
    clean = workspace.stage(CLEAN, dataset).write(
        features.add_features(cleaning.filter_valid(typed, dataset), dataset)
    )
    workspace.report(
        dataset,
        feature_check=lambda: steps.feature_check(clean),
        dropped_columns=profiles.profile_table(residential).filter(
            is_in("column_name", dropped_columns)
        ),
        cleaning_funnel=steps.cleaning_funnel(typed, dataset),
        feature_coverage=steps.compute_feature_coverage(
            clean, list(features.feature_expressions(dataset))
        ),
        dom_distribution=steps.dom_distribution(clean),
    )
    return clean


def prepare_districts(workspace: Workspace, districts: DataFrame) -> DataFrame:
    """Report district counts by type and return the spatial index of the unified districts."""
    workspace.report(districts=steps.count_district_types(districts))
    return index_districts(select_districts(districts))


def add_school_districts(
    workspace: Workspace, dataset: Dataset, clean: DataFrame, index: DataFrame
) -> DataFrame:
    """Left join records to districts and write the result. A record in two districts produces two rows."""
    with_districts = workspace.stage(WITH_DISTRICTS, dataset).write(
        add_district(clean, index)
    )
    workspace.report(
        dataset,
        district_matches=steps.count_district_matches(with_districts),
        top_districts=steps.get_top_districts(with_districts),
    )
    return with_districts


@releasing_intermediates()
def repair_coordinates(
    workspace: Workspace, clean: Mapping[Dataset, DataFrame], index: DataFrame
) -> dict[Dataset, DataFrame]:
    """Write both datasets with repaired or imputed coordinates and the first matching district by name.

    Also reports, per position source, the row count and how many rows gained a district from the repair.
    """
    centroids = positions.compute_postal_centroids(clean.values())

    def repair_dataset(dataset: Dataset) -> DataFrame:
        located = locate_in_districts(
            positions.repair_positions(clean[dataset], centroids), index
        )
        with_district_name = with_columns(
            located, district_name="array_min(districts.district_name)"
        ).drop("districts")
        repaired = workspace.stage(REPAIRED, dataset).write(with_district_name)
        original_positions = repaired.selectExpr(
            "position_source",
            "district_name",
            *(
                f"if(position_source = 'given', NULL, delivered_{axis}) AS {axis}"
                for axis in positions.COORDINATE_COLUMNS
            ),
        )
        was_unmatched = (
            "position_source != 'given' AND array_min(districts.district_name) IS NULL"
        )
        count_exprs = {
            "row_count": "count(*)",
            "gained_district": f"count(district_name) FILTER (WHERE {was_unmatched})",
        }
        source_counts = aggregate(
            locate_in_districts(original_positions, index),
            ["position_source"],
            **count_exprs,
        )
        workspace.report(dataset, position_sources=source_counts)
        return repaired

    return for_each_dataset(workspace.spark, repair_dataset)


def flag_in_place(
    workspace: Workspace, dataset: Dataset, stage: str = WITH_DISTRICTS
) -> DataFrame:
    """Overwrite a stage table, adding quality flags and sale metrics and truncating timestamps to dates.

    An already flagged stage is not rewritten, because the flags depend on times of day lost in truncation.
    """
    table = workspace.stage(stage, dataset)
    records = table.read()
    if not existing_columns(records, COORDINATE_FLAGS):
        records = add_quality_flags(cleaning.parse_columns(records), dataset)
        if dataset == SOLD:
            records = features.add_sale_metrics(records)
        records = table.write(features.truncate_to_dates(records))

    reports = {"quality_flags": steps.count_quality_flags(records)}
    if dataset == SOLD:
        reports["feature_sample"] = steps.feature_sample(records)
        reports["metric_coverage"] = steps.compute_feature_coverage(
            records, ["yr_mo", *steps.SALE_METRICS]
        )
        reports["metric_check"] = lambda: steps.feature_check(
            records, steps.SALE_METRICS
        )
    workspace.report(dataset, **reports)
    return records


def detect_outliers(
    workspace: Workspace,
    sales: DataFrame,
    fields: Sequence[str] = outliers.OUTLIER_FIELDS,
) -> DataFrame:
    """Write and return all sales with outlier flags, and write a separate table with the outliers removed."""
    fences = outliers.compute_fences(sales, fields)
    flagged = workspace.stage(OUTLIERS_FLAGGED, SOLD).write(
        outliers.flag_outliers(sales, fences)
    )
    workspace.stage(TRIMMED, SOLD).write(outliers.drop_outliers(flagged))
    reports = {
        "outlier_impact": lambda: steps.outlier_impact(flagged, list(fences)),
        "outlier_flags": steps.count_outlier_flags(flagged, list(fences)),
    }
    if fences:
        reports["outlier_fences"] = steps.summarize_outlier_bounds(flagged, fences)
    workspace.report(SOLD, **reports)
    return flagged
