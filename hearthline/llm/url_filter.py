"""Allow or block URLs by rule, falling back to gradient-boosted trees on lexical and host suffix features."""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthline.frames import aggregate, explode_variants, with_columns
from hearthline.functions.literals import literal
from hearthline.functions.sizes import quote_identifier
from hearthline.llm.expressions import let
from hearthline.operators.joins import join_lookup
from hearthline.scratch import materialize, materialize_with_metric, release

# Blocked pages are dropped permanently, so require a high predicted probability.
BLOCK_THRESHOLD = 0.8

# Pseudo-count for smoothing each host suffix's block rate toward the global block rate.
SUFFIX_SMOOTHING = 20
SUFFIX_LENGTHS = (1, 2, 3)

_ENTROPY_SQL = let(
    "aggregate(shares, 0d, (bits, share) -> bits - share * log2(share))",
    shares="transform(array_remove(array_distinct(split(url, '')), ''), "
    "letter -> 1 - length(replace(url, letter)) / length(url))",
)
LEXICAL_FEATURES = {
    "length": "length(url)",
    "host_length": "length(host)",
    "host_labels": "regexp_count(host, '[^.]+')",
    "host_hyphens": "regexp_count(host, '-')",
    "depth": "regexp_count(path, '[^/]+')",
    "digit_ratio": "regexp_count(url, '[0-9]') / greatest(length(url), 1)",
    "host_digit_ratio": "regexp_count(host, '[0-9]') / greatest(length(host), 1)",
    "entropy": f"round({_ENTROPY_SQL}, 9)",
    "parameters": "regexp_count(regexp_extract(url, '^[^?#]*[?]([^#]*)'), '[^&;]+')",
}


class UrlRule(NamedTuple):
    """An ``allow`` or ``block`` rule matching URLs on ``host`` or its subdomains with the prefix ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class BoostingParams:
    """Gradient boosting hyperparameters. Training uses at most ``max_examples`` labelled URLs, sampled by hash."""

    trees: int = 20
    depth: int = 3
    step_size: float = 0.2
    max_examples: int = 50_000
    seed: int = 0


class UrlModel(NamedTuple):
    """A fitted classifier and its host suffix statistics. ``trees`` is None if there was no training data."""

    trees: GBTClassificationModel | None
    suffixes: DataFrame
    blocked_share: float


def apply_rules(
    pages_df: DataFrame, rules: Sequence[UrlRule], id_column: str = "page_id"
) -> DataFrame:
    """Return ``id_column``, ``url``, ``host``, ``path``, and the longest matching ``rule`` and its ``verdict``.

    ``rule`` and ``verdict`` are null if no rule matches. The host extends from the first ``://`` to the next
    ``/``, ``?`` or ``#``, with ASCII letters lowercased; the path continues up to a ``?`` or ``#``. A null URL is
    treated as empty, and a URL without ``://`` has an empty host and path. Ties between rules of equal length go
    to the longer host, then to ``block``.
    """
    sorted_rules = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        reverse=True,
    )
    when_clauses = "".join(
        f"WHEN endswith('.' || host, {literal('.' + rule.host)}) AND startswith(path, {literal(rule.path)}) "
        f"THEN array({literal(rule.host + rule.path)}, {literal(rule.verdict)}) "
        for rule in sorted_rules
    )
    match_expr = f"CASE {when_clauses} END" if rules else "cast(NULL AS array<string>)"
    rule_results_df = with_columns(
        _parse_urls(pages_df.selectExpr(f"{quote_identifier(id_column)} AS id", "url")),
        fitting=match_expr,
    )
    return rule_results_df.selectExpr(
        f"id AS {quote_identifier(id_column)}",
        "url",
        "host",
        "path",
        "fitting[0] AS rule",
        "fitting[1] AS verdict",
    )


def train_url_model(
    labelled_df: DataFrame, params: BoostingParams = BoostingParams()
) -> UrlModel:
    """Train a classifier on deduplicated (url, blocked) rows. Suffix statistics use all rows, not just the sample.

    URLs are split into two folds by hash, and each fold's features use the suffix statistics of the other fold
    to prevent target leakage. Unlabelled rows are ignored.
    """
    deduplicated_df = _parse_urls(
        labelled_df.select("url", "blocked").filter("blocked IS NOT NULL")
    ).distinct()
    examples_df, block_rate = materialize_with_metric(
        deduplicated_df, "avg(double(blocked))"
    )
    suffixes_df = explode_variants(
        examples_df,
        ["blocked"],
        [
            {"suffix": _suffix_key_sql(suffix_length, "1 - half")}
            for suffix_length in SUFFIX_LENGTHS
        ],
    )
    suffix_stats_df = materialize(
        aggregate(suffixes_df, ["suffix"], urls="count(*)", blocks="count_if(blocked)")
    )
    gbt_model = None
    if block_rate is not None:
        sample_df = examples_df.orderBy(
            F.expr(f"xxhash64({params.seed}L, url)"), "blocked"
        ).limit(params.max_examples)
        features_df = materialize(
            _add_url_features(sample_df, suffix_stats_df, block_rate).selectExpr(
                "features", "double(blocked) AS label"
            )
        )
        sorted_df = features_df.coalesce(1).sortWithinPartitions("features", "label")
        classifier = GBTClassifier(
            maxIter=params.trees,
            maxDepth=params.depth,
            stepSize=params.step_size,
            seed=params.seed,
        )
        gbt_model = classifier.setMinInstancesPerNode(10).fit(
            sorted_df.withColumn("features", array_to_vector("features"))
        )
        release(features_df)
    release(examples_df)
    return UrlModel(gbt_model, suffix_stats_df, block_rate or 0.0)


def filter_urls(
    pages_df: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel,
    block_threshold: float = BLOCK_THRESHOLD,
    id_column: str = "page_id",
) -> DataFrame:
    """Run ``apply_rules`` and add the model's ``block_probability``, which sets the verdict if no rule matches.

    Each input row yields one row, even if its id is null or duplicated; other columns are ignored. A model
    trained without labelled URLs allows everything.
    """
    rule_results_df = apply_rules(pages_df, rules, id_column).withColumnRenamed(
        id_column, "id"
    )
    if model.trees is None:
        scored_df = with_columns(rule_results_df, chance="0d")
    else:
        features_df = _add_url_features(
            _parse_urls(rule_results_df), model.suffixes, model.blocked_share
        )
        predictions_df = model.trees.transform(
            features_df.withColumn("features", array_to_vector("features"))
        )
        scored_df = predictions_df.withColumn(
            "chance", vector_to_array("probability")[1]
        )
    return scored_df.selectExpr(
        f"id AS {quote_identifier(id_column)}",
        "url",
        "host",
        "path",
        "rule",
        f"coalesce(verdict, if(chance >= {literal(block_threshold)}, 'block', 'allow')) AS verdict",
        "round(chance, 6) AS block_probability",
    )


def _parse_urls(urls_df: DataFrame) -> DataFrame:
    extract_template = "regexp_extract(url, '://([^/?#]*)([^?#]*)', {})"
    return with_columns(
        with_columns(urls_df, url="make_valid_utf8(coalesce(url, ''))"),
        host=f"translate({extract_template.format(1)}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')",
        path=extract_template.format(2),
        half="pmod(xxhash64(url), 2)",
    )


def _suffix_key_sql(suffix_length: int, fold_expr: str) -> str:
    return f"xxhash64({suffix_length}, substring_index(host, '.', -{suffix_length}), {fold_expr})"


def _add_url_features(
    urls_df: DataFrame, suffix_stats_df: DataFrame, global_block_rate: float
) -> DataFrame:
    """Add a ``features`` array: the lexical features, plus log count and smoothed block rate per suffix length."""
    feature_exprs = list(LEXICAL_FEATURES.values())
    for suffix_length in SUFFIX_LENGTHS:
        joined_df = join_lookup(
            with_columns(urls_df, suffix=_suffix_key_sql(suffix_length, "half")),
            suffix_stats_df,
            ["suffix"],
            "left",
        )
        urls_df = joined_df.withColumnsRenamed(
            {"urls": f"urls{suffix_length}", "blocks": f"blocks{suffix_length}"}
        )
        url_count = f"coalesce(urls{suffix_length}, 0)"
        blocked_count = f"coalesce(blocks{suffix_length}, 0)"
        prior = literal(SUFFIX_SMOOTHING * global_block_rate)
        feature_exprs += [
            f"log1p({url_count})",
            f"({blocked_count} + {prior}) / ({url_count} + {SUFFIX_SMOOTHING})",
        ]
    return with_columns(
        urls_df,
        features="array("
        + ", ".join(f"double({expr})" for expr in feature_exprs)
        + ")",
    )
