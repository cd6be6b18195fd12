"""Hedonic regression on a home's numeric features and target-encoded categorical features, such as city.

Location features have too many values for one coefficient each, and most values have few sales. A first
regression therefore uses only the numeric features, and each category value is encoded as its mean residual,
shrunk towards zero for small samples. A second regression combines the numeric features with these effects.
Training uses out-of-fold effects, because leave-one-out encoding would leak a sale's residual wherever
nearly all sales share a value. Unseen values have an effect of zero.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hearthline.frames import aggregate, filter_not_null, explode_variants, with_columns
from hearthline.functions.literals import literal
from hearthline.operators.joins import broadcast_if_small
from hearthline.operators.ranking import load_order_columns
from hearthline.scratch import materialize, materialize_with_metric, release

_RIDGE_PENALTY = 1e-4
_NUM_FOLDS = 10


@dataclass(frozen=True)
class HedonicModel:
    """A fitted model. ``formula`` is a SQL expression over the predictors and the category effects."""

    predictors: Mapping[str, str]
    categories: Sequence[str]
    effects: DataFrame
    formula: str

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``score``: the predicted label, or its log-odds for a binary label."""
        features_df = _join_category_effects(
            with_columns(df, **self.predictors), self.effects, self.categories
        )
        return features_df.selectExpr(*df.columns, f"{self.formula} AS score")


def fit_hedonic(
    df: DataFrame,
    label: str,
    predictors: Mapping[str, str],
    categories: Sequence[str],
    prior_sales: int,
    family: str = "gaussian",
    robust_reach: float | None = None,
) -> HedonicModel | None:
    """Fit a model to the SQL expression ``label``, or return None if there are no training rows.

    Null predictors are imputed with the mean, and constant predictors are ignored. ``prior_sales`` controls
    shrinkage: a category value with that many sales gets half of its mean residual as its effect. ``family``
    is "gaussian", or "binomial" for a binary label. If ``robust_reach`` is set, a sale whose residual exceeds
    that multiple of the mean absolute residual gets a Huber weight, which caps its influence at that threshold.
    """
    fold_expr = (
        f"int(pmod(xxhash64({', '.join(load_order_columns(df))}), {_NUM_FOLDS}))"
    )
    input_df = with_columns(
        df, label=f"double({label})", weight="1D", fold=fold_expr, **predictors
    )
    input_df = input_df.select("label", "weight", "fold", *predictors, *categories)
    mean_exprs = ", ".join(
        f"if(min({name}) < max({name}), avg({name}), NULL) AS {name}"
        for name in predictors
    )
    materialized_df, stats = materialize_with_metric(
        input_df, f"struct(count(*) AS size, {mean_exprs})"
    )
    if not stats["size"]:
        return None
    numeric_terms = [
        f"coalesce({name} - {literal(stats[name])}, 0D)" for name in predictors
    ]

    train_df = with_columns(
        materialized_df,
        residual=f"label - ({_fit_regression(materialized_df, numeric_terms, 'gaussian')})",
    )
    if robust_reach is not None:
        threshold = literal(
            robust_reach
            * aggregate(train_df, [], scale="avg(abs(residual))").first().scale
        )
        train_df = with_columns(
            train_df,
            weight=f"if(abs(residual) > {threshold}, {threshold} / abs(residual), 1)",
        )
    variants = [{"category": literal(name), "value": name} for name in categories]
    unpivoted_df = filter_not_null(
        explode_variants(train_df, ["residual", "weight", "fold"], variants), "value"
    )

    def out_of_fold_sums_sql(expr: str) -> str:
        """Return SQL for an array of sums that exclude each fold in turn, followed by the overall sum."""
        return f"array({', '.join(f'sum(if(fold = {fold}, 0, {expr}))' for fold in range(_NUM_FOLDS + 1))})"

    sum_exprs = {
        "total": out_of_fold_sums_sql("weight * residual"),
        "sales": out_of_fold_sums_sql("weight"),
    }
    effects_df = materialize(
        aggregate(unpivoted_df, ["category", "value"], **sum_exprs)
    )

    def build_effect_terms(excluded_fold: str | int) -> list[str]:
        return [
            f"coalesce({name}_total[{excluded_fold}] / ({name}_sales[{excluded_fold}] + {prior_sales}), 0D)"
            for name in categories
        ]

    features_df = _join_category_effects(train_df, effects_df, categories)
    formula = _fit_regression(
        features_df,
        numeric_terms + build_effect_terms("fold"),
        family,
        numeric_terms + build_effect_terms(_NUM_FOLDS),
    )
    release(materialized_df)
    return HedonicModel(predictors, categories, effects_df, formula)


def _join_category_effects(
    df: DataFrame, effects_df: DataFrame, categories: Sequence[str]
) -> DataFrame:
    for name in categories:
        category_df = broadcast_if_small(effects_df).filter(
            f"category = {literal(name)}"
        )
        lookup_df = category_df.selectExpr(
            f"value AS {name}", f"total AS {name}_total", f"sales AS {name}_sales"
        )
        df = df.join(lookup_df, name, "left")
    return df


def _fit_regression(
    train_df: DataFrame,
    terms: Sequence[str],
    family: str,
    scoring_terms: Sequence[str] = (),
) -> str:
    """Regress ``label`` on ``terms`` and return the linear predictor as SQL, over ``scoring_terms`` if given."""
    features_df = train_df.selectExpr(
        "label", "weight", f"array({', '.join(terms)}) AS terms"
    )
    if family != "gaussian":
        features_df = materialize(features_df)
    regression = GeneralizedLinearRegression(
        family=family, regParam=_RIDGE_PENALTY, tol=1e-4, weightCol="weight"
    )
    model = regression.fit(
        features_df.select(
            "label", "weight", array_to_vector(col("terms")).alias("features")
        )
    )
    release(features_df)
    weighted_terms = (
        f"{literal(float(coef))} * {term}"
        for coef, term in zip(model.coefficients, scoring_terms or terms)
    )
    return " + ".join([literal(model.intercept), *weighted_terms])
