"""Graph analysis of deals between offices."""

from pyspark.sql import DataFrame

from hearthline.frames import aggregate
from hearthline.operators.graphs import page_rank


def compute_office_pagerank(sales: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each office's PageRank, with edges from buyer office to listing office weighted by deal count."""
    deals = sales.selectExpr(
        "buyer_office_name AS source", "list_office_name AS target"
    ).filter("source != target")
    scores = page_rank(
        aggregate(deals, ["source", "target"], weight="count(*)"), iterations
    )
    return scores.selectExpr(
        "node AS office_name",
        "in_weight AS listed_deals",
        "out_weight AS bought_deals",
        "score",
    )
