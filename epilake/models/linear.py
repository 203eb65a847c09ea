"""Linear models: fitted by Spark ML, stored as a table, and applied as a column expression."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, exp, greatest, least, lit, log

from epilake.functions.columns import ColumnOrName

# Added before the log transform, so that noise in small counts is not mistaken for growth.
_PSEUDO_COUNT = 5
_RIDGE_PENALTY = 0.001
_MAX_LOG_GROWTH = 3.0


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one coefficient per feature column."""

    intercept: float
    coefficients: Mapping[str, float]

    def score(self) -> Column:
        """Return the linear predictor as a column expression."""
        terms = (col(name) * value for name, value in self.coefficients.items())
        return sum(terms, lit(self.intercept))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model as one Parquet row with a column per term."""
        terms = {"intercept": self.intercept, **self.coefficients}
        model_df = spark.range(1, numPartitions=1).select(
            *[lit(v).alias(n) for n, v in terms.items()]
        )
        model_df.write.parquet(folder, mode="overwrite")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LinearModel":
        """Load the model saved in ``folder``."""
        terms = spark.read.parquet(folder).first().asDict()
        return cls(terms.pop("intercept"), terms)


def log_count(count: ColumnOrName) -> Column:
    """Log-transform a smoothed count, making exponential growth linear. Negatives count as 0."""
    return log(greatest(count, lit(0.0)) + _PSEUDO_COUNT)


def fit_growth(
    examples: DataFrame, features: Sequence[str], target_column: str
) -> LinearModel:
    """Fit a regression of log growth from ``baseline``, a :func:`log_count`, to the target count.

    Examples are weighted by baseline count, since errors are measured in cases and not in percent.
    """
    labelled_df = examples.withColumns(
        {"label": log_count(target_column) - col("baseline"), "weight": exp("baseline")}
    )
    regression = LinearRegression(
        weightCol="weight", regParam=_RIDGE_PENALTY, solver="normal"
    )
    return _fit_linear_model(regression, labelled_df, features)


def predict_count(model: LinearModel) -> Column:
    """Return the count predicted by a :func:`fit_growth` model; always finite and non-negative."""
    log_growth = clip_feature(model.score(), _MAX_LOG_GROWTH)
    return greatest(exp(col("baseline") + log_growth) - _PSEUDO_COUNT, lit(0.0))


def fit_log_odds(
    examples: DataFrame, features: Sequence[str], target_column: str
) -> LinearModel:
    """Fit a logistic regression on a boolean target column."""
    labelled_df = examples.withColumn("label", col(target_column).cast("double"))
    return _fit_linear_model(
        LogisticRegression(regParam=_RIDGE_PENALTY, tol=1e-4), labelled_df, features
    )


def probability(model: LinearModel) -> Column:
    """Return the probability predicted by a :func:`fit_log_odds` model."""
    return 1 / (1 + exp(-model.score()))


def clip_feature(value: Column, bound: float) -> Column:
    """Clip a feature to ``[-bound, bound]``, so that an outlier cannot dominate the fit."""
    return least(greatest(value, lit(-bound)), lit(bound))


def _fit_linear_model(
    estimator, labelled_df: DataFrame, features: Sequence[str]
) -> LinearModel:
    """Fit the estimator. Empty input gives an all-zero model, predicting no change or even odds."""
    if labelled_df.isEmpty():
        return LinearModel(0.0, dict.fromkeys(features, 0.0))
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    fitted = estimator.fit(assembler.transform(labelled_df))
    coefficients = fitted.coefficients.toArray().tolist()
    return LinearModel(fitted.intercept, dict(zip(features, coefficients)))
