"""Incrementally join sales to listing records, regardless of arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hearthline.frames import (
    aggregate,
    filter_not_null,
    stack,
    union_with_label,
    with_columns,
)
from hearthline.operators.cleaning import parse_columns, filter_residential
from hearthline.operators.joins import broadcast_if_small
from hearthline.plans.incremental import KEY_RANGE_PARTITION_SQL
from hearthline.plans.workspace import Workspace
from hearthline.schema import LISTINGS, SOLD, Dataset
from hearthline.scratch import materialize
from hearthline.session import get_shuffle_partitions
from hearthline.sources.stored import BatchTable
from hearthline.streaming.runner import run_foreach_batch, stream_records

MAX_DAYS_TO_CLOSE = 365

# A join key with more candidate pairs than this is salted to spread it over several tasks.
PAIRS_PER_TASK = 1_000_000

_MATCH_SCHEMA = "listing_row_id bigint, sale_row_id bigint, listing_key bigint, days_to_close int, price_move double"


def get_matches_table(workspace: Workspace) -> BatchTable:
    """Return the output table of ``match_listings_to_sales``."""
    return workspace.batches("listing_sale_matches", _MATCH_SCHEMA)


def match_listings_to_sales(
    workspace: Workspace, listings_inbox: str, sales_inbox: str
) -> None:
    """Append each (listing, sale) pair with the same key where the sale closed within a year after the listing.

    Records can arrive arbitrarily late, so all of them must be retained. A stream-stream join would keep
    them in executor state, with each hot key in a single task. Instead they are stored in a narrow state
    table, and each micro-batch reads and updates only the key ranges it touches. A pair is emitted in the
    micro-batch in which its second record arrives.
    """

    def stream_events(dataset: Dataset, inbox: str) -> DataFrame:
        records = parse_columns(
            filter_residential(stream_records(workspace.spark, inbox))
        )
        events = records.selectExpr(
            "listing_key",
            "row_id",
            f"date({dataset.event_date}) AS day",
            f"{dataset.price} AS price",
        )
        return filter_not_null(events, "listing_key", "day")

    state_table = workspace.partitioned("listing_sale_events", KEY_RANGE_PARTITION_SQL)

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        if state_table.version() > batch_no:
            return
        new_events = materialize(batch_df)
        combined_events = state_table.with_stored(
            with_columns(new_events, is_new="true"), state_table.parts_of(new_events)
        )
        get_matches_table(workspace).write(_match_new_events(combined_events), batch_no)
        state_table.write(combined_events.drop("is_new"))

    streams = {
        LISTINGS.name: stream_events(LISTINGS, listings_inbox),
        SOLD.name: stream_events(SOLD, sales_inbox),
    }
    run_foreach_batch(
        workspace,
        "listing_sale_matches",
        union_with_label("dataset", streams),
        process_batch,
    )


def _match_new_events(events: DataFrame) -> DataFrame:
    """Return the (listing, sale) pairs in which at least one record is new.

    Hot keys are salted: listings are hashed into buckets (``share``) and sales are replicated to every bucket.
    Adaptive query execution would not split these keys, because they only become large in the join output.
    """
    is_listing = f"dataset = '{LISTINGS.name}'"
    key_counts = aggregate(
        events,
        ["listing_key"],
        listed=f"count_if({is_listing})",
        sold=f"count_if(NOT {is_listing})",
        new="max(is_new)",
    )
    salt_count_expr = (
        f"int(least(listed, ceil(double(listed) * sold / {PAIRS_PER_TASK}))) AS shares"
    )
    affected_keys = materialize(
        key_counts.filter("new AND listed > 0 AND sold > 0").selectExpr(
            "listing_key", salt_count_expr
        )
    )
    affected_events = materialize(
        events.join(broadcast_if_small(affected_keys), "listing_key")
    )
    salted_listings = with_columns(
        affected_events.filter(is_listing), share="int(pmod(xxhash64(row_id), shares))"
    )
    replicated_sales = affected_events.filter(f"NOT {is_listing}").selectExpr(
        "*", "explode(sequence(0, shares - 1)) AS share"
    )
    new_listing_matches = _join_listings_to_sales(
        salted_listings.filter("is_new"), replicated_sales
    )
    return stack(
        [
            new_listing_matches,
            _join_listings_to_sales(
                salted_listings.filter("is_new IS NULL"),
                replicated_sales.filter("is_new"),
            ),
        ]
    )


def _join_listings_to_sales(listings: DataFrame, sales: DataFrame) -> DataFrame:
    num_partitions = get_shuffle_partitions(listings.sparkSession)
    left_df, right_df = (
        df.repartition(num_partitions, "listing_key", "share").hint("merge")
        for df in (listings, sales)
    )
    days_to_close = "datediff(sale.day, listing.day)"
    join_condition = expr(
        "listing.listing_key = sale.listing_key AND listing.share = sale.share"
        f" AND {days_to_close} >= 0 AND {days_to_close} <= {MAX_DAYS_TO_CLOSE}"
    )
    matched_df = left_df.alias("listing").join(right_df.alias("sale"), join_condition)
    return matched_df.selectExpr(
        "listing.row_id AS listing_row_id",
        "sale.row_id AS sale_row_id",
        "sale.listing_key",
        f"{days_to_close} AS days_to_close",
        "sale.price - listing.price AS price_move",
    )
