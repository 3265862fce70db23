"""Logistic regression that is fitted by MLlib and then applied as a plain column expression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirflow.workspace import materialize, working_scope


@working_scope()
def fit_probability(
    examples: DataFrame,
    features: Sequence[str],
    label: str,
    l2_penalty: float,
    digits: int = 12,
) -> Column | None:
    """Fit a model and return an expression over ``features`` for P(``label``), or ``None`` if a class is missing.

    The model minimises mean log loss plus ``l2_penalty`` times the sum of the squared weights, on unscaled features
    and with an unpenalised intercept. Duplicate examples become one weighted row, so each iteration reads fewer rows.
    Weights are rounded to ``digits`` decimals; a low value hides differences caused by floating-point summation order.
    """
    weighted = materialize(
        examples.groupBy(*features, label).agg(F.count("*").alias("_copies")),
        "examples",
    )
    if weighted.select(label).distinct().count() < 2:
        return None
    vectors = VectorAssembler(
        inputCols=list(features), outputCol="_features"
    ).transform(weighted)
    model = LogisticRegression(
        featuresCol="_features",
        labelCol=label,
        weightCol="_copies",
        regParam=2 * l2_penalty,
        standardization=False,
        tol=1e-12,
        maxIter=200,
    ).fit(vectors.withColumn(label, F.col(label).cast("double")))
    intercept, *weights = (
        round(float(value), digits) for value in (model.intercept, *model.coefficients)
    )
    margin = sum(
        (F.col(name) * weight for name, weight in zip(features, weights)),
        F.lit(intercept),
    )
    return 1 / (1 + F.exp(-margin))
