"""Binary classification on a small set of numeric and categorical features."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    struct,
)

from tillmark.operators.joins import skew_join
from tillmark.sources.scratch import drop_scratch_tables, materialize

# L2 penalty, divided by the row count so it stabilises small samples and barely affects large ones.
_RIDGE_PENALTY = 12.0
# Pseudo-count used to smooth each category's observed rate towards its predicted rate.
_PRIOR_WEIGHT = 60.0


@dataclass(frozen=True)
class LogisticModel:
    """A logistic model fitted on the training data only.

    Attributes:
        base: The log-odds expression for the numeric features.
        effects: For each categorical column, a materialized table mapping each ``_value`` to its
            ``_effect`` on the log-odds. It covers every category seen in training, including null.
            Unseen categories have no effect.
    """

    base: Column
    effects: Mapping[str, DataFrame]

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add ``output_col`` with the predicted probability of a true label, never null."""
        scored = df.withColumn(output_col, self.base)
        for column, effects in self.effects.items():
            keyed, skew_proxy = (
                x.withColumn("_value", _null_safe_key(column)) for x in (scored, df)
            )
            joined = skew_join(keyed, effects, ["_value"], "left", like=skew_proxy)
            log_odds = col(output_col) + coalesce("_effect", lit(0.0))
            scored = joined.select(*df.columns, log_odds.alias(output_col))
        return scored.withColumn(output_col, 1 / (1 + exp(-col(output_col))))


def fit_logistic(
    training: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    label: str,
) -> LogisticModel:
    """Fit a logistic model to the rows whose boolean ``label`` is not null.

    Numeric features, which must be finite or null, are fitted with L2 regularisation. Each
    categorical feature in turn then adjusts the log-odds by the gap between each category's
    observed and predicted rates, so any cardinality is supported. If the data has no usable
    signal, the model predicts a smoothed base rate.
    """
    training = training.where(isnotnull(label))
    model = LogisticModel(_fit_numeric(training, numeric_cols, label), {})
    for column in categorical_cols:
        expected = greatest(least(avg("_chance"), lit(1 - 1e-9)), lit(1e-9))
        observed = (count_if(label) + _PRIOR_WEIGHT * expected) / (
            count("*") + _PRIOR_WEIGHT
        )
        effect = F.round(
            log(observed / (1 - observed)) - log(expected / (1 - expected)), 6
        )
        grouped = model.score(training, "_chance").groupBy(
            _null_safe_key(column).alias("_value")
        )
        effects = materialize(grouped.agg(effect.alias("_effect")))
        model = LogisticModel(model.base, {**model.effects, column: effects})
    return model


def _fit_numeric(
    training: DataFrame, numeric_cols: Sequence[str], label: str
) -> Column:
    """Return the log-odds fitted by iteratively reweighted least squares, mean-imputing nulls."""
    row_count, positive_count, *moments = training.agg(
        count("*"),
        count_if(label),
        *(array(avg(name), F.stddev(name)) for name in numeric_cols)
    ).first()
    features = [
        coalesce((col(name) - mean) / stddev, lit(0.0))
        for name, (mean, stddev) in zip(numeric_cols, moments)
        if stddev
    ]
    if positive_count in (0, row_count) or not features:
        return lit(math.log((positive_count + 1) / (row_count - positive_count + 1)))

    examples = training.select(array(*features), col(label).cast("double"))
    examples = materialize(examples.toDF("inputs", "label"))
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=_RIDGE_PENALTY / row_count, tol=1e-3
    )
    model = regression.fit(
        examples.select(array_to_vector("inputs").alias("features"), "label")
    )
    drop_scratch_tables(examples)

    # Round for reproducibility: the last digits depend on task completion order.
    terms = (
        feature * round(float(coef), 6)
        for feature, coef in zip(features, model.coefficients)
    )
    return sum(terms, lit(round(model.intercept, 6)))


def _null_safe_key(column: str) -> Column:
    """Wrap ``column`` in a struct so that nulls match each other in a join."""
    return struct(col(column).alias("value"))
