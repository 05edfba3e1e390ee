"""Per-key ordinary least squares regression, computed from aggregates."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, covar_pop, expr, sqrt, struct

from tillmark.operators.aggregates import varies
from tillmark.operators.joins import skew_join
from tillmark.sources.scratch import materialize

# A feature is collinear if the others leave less than this fraction of its variance unexplained.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_linear(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    target: str,
    min_rows: int = 1,
) -> DataFrame:
    """Regress ``target`` on a few finite ``features`` per key, treating null as a regular key.

    The output columns are ``keys``, ``row_count``, ``intercept``, ``slopes`` (in the order of
    ``features``) and ``rmse``. The last three are null if a key has fewer than ``min_rows`` rows or
    no unique solution. RMSE is computed in a second scan, because deriving it from the covariances
    loses half its significant digits when the residuals are small.
    """
    df = df.select(struct(*keys).alias("_key"), *features, target)
    models = materialize(_solve_normal_equations(df, features, target, min_rows))
    terms = (col("slopes")[index] * col(name) for index, name in enumerate(features))
    residual = col(target) - sum(terms, col("intercept"))
    errors = (
        skew_join(df, models, ["_key"])
        .groupBy("_key")
        .agg(sqrt(avg(residual * residual)).alias("rmse"))
    )
    return models.join(errors, "_key").select(
        "_key.*", "row_count", "intercept", "slopes", "rmse"
    )


def _solve_normal_equations(
    df: DataFrame, features: Sequence[str], target: str, min_rows: int
) -> DataFrame:
    """Solve the centred normal equations by Gauss-Jordan elimination, using one row per key."""
    names = [*features, target]
    num_features = len(features)
    cells = [(i, j) for i in range(num_features) for j in range(num_features + 1)]
    can_fit = reduce(and_, map(varies, features), count("*") >= min_rows)
    system = df.groupBy("_key").agg(
        count("*").alias("row_count"),
        can_fit.alias("solvable"),
        *(avg(name).alias(f"mean_{i}") for i, name in enumerate(names)),
        *(
            covar_pop(name, name).alias(f"variance_{i}")
            for i, name in enumerate(features)
        ),
        *(covar_pop(names[i], names[j]).alias(f"m_{i}_{j}") for i, j in cells),
    )
    for p in range(num_features):
        updates = {
            "solvable": f"solvable AND m_{p}_{p} > variance_{p} * {_COLLINEARITY_TOLERANCE}"
        }
        for i, j in cells:
            scaled = f"try_divide(m_{p}_{j}, m_{p}_{p})"
            updates[f"m_{i}_{j}"] = (
                scaled if i == p else f"m_{i}_{j} - m_{i}_{p} * {scaled}"
            )
        system = system.withColumns({name: expr(sql) for name, sql in updates.items()})

    slopes = [f"m_{i}_{num_features}" for i in range(num_features)]
    dot_product = " + ".join(f"{slope} * mean_{i}" for i, slope in enumerate(slopes))
    return system.selectExpr(
        "_key",
        "row_count",
        f"if(solvable, mean_{num_features} - ({dot_product}), NULL) AS intercept",
        f"if(solvable, array({', '.join(slopes)}), NULL) AS slopes",
    )
