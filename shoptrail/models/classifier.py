"""Binary classifier shared by the scoring models."""

import warnings

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, lit

# Training stops at the convergence tolerance. MLlib also needs an iteration limit, which no fit is expected to reach.
MAX_ITERATIONS = 10_000


def fit_and_score(
    train_df: DataFrame, scoring_df: DataFrame, label_col: str, regularization: float
) -> DataFrame:
    """Fit a logistic regression on the ``features`` vector and add the predicted ``score`` to ``scoring_df``.

    The score is the probability that ``label_col`` is true, or the base rate if ``train_df`` lacks either class.
    """
    examples = train_df.select("features", col(label_col).cast("double").alias("label"))
    base_rate = examples.agg(avg("label")).first()[0] or 0.0
    if base_rate in (0.0, 1.0):
        return scoring_df.withColumn("score", lit(base_rate))
    model = LogisticRegression(
        regParam=regularization, maxIter=MAX_ITERATIONS, tol=1e-4
    ).fit(examples)
    warn_if_not_converged(model.summary.totalIterations)
    return model.transform(scoring_df).select(
        *scoring_df.columns, vector_to_array("probability")[1].alias("score")
    )


def warn_if_not_converged(iterations: int) -> None:
    if iterations >= MAX_ITERATIONS:
        warnings.warn(
            f"The model had not converged after {iterations} iterations",
            RuntimeWarning,
            stacklevel=2,
        )
