"""Model training, persistence and backtesting shared by the three forecasts."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_add

from epilake.models.linear import LinearModel
from epilake.operators.reshape import filter_not_null
from epilake.sources.scratch import materialize

# Backtests train on data before this Monday and evaluate on data from then on.
DEFAULT_CUTOFF = date(2022, 1, 3)


@dataclass(frozen=True)
class Forecaster:
    """The forecasting pipeline for one feed.

    ``examples`` transforms the feed into one row per series and period, with features from before
    the period. ``outcome`` names the label column, which is null where unknown, and ``start`` names
    the period's start date column.
    """

    start: str
    period_days: int
    outcome: str
    examples: Callable[[DataFrame], DataFrame]
    fit: Callable[[DataFrame], LinearModel]
    forecast: Callable[[DataFrame, LinearModel], DataFrame]

    def backtest(
        self, raw: DataFrame, model_folder: str, cutoff: date = DEFAULT_CUTOFF
    ) -> DataFrame:
        """Train on the periods that end before ``cutoff``, and forecast the later labelled ones."""
        labelled_df = materialize(
            filter_not_null(self.examples(raw), self.outcome), "examples"
        )
        train_df = labelled_df.filter(date_add(self.start, self.period_days) <= cutoff)
        test_df = labelled_df.filter(col(self.start) >= cutoff)
        return self.forecast(test_df, self.stored_model(train_df, model_folder))

    def stored_model(self, examples: DataFrame, model_folder: str) -> LinearModel:
        """Fit, save and reload a model, so that the persisted version is the one evaluated."""
        self.fit(examples).save(examples.sparkSession, model_folder)
        return LinearModel.load(examples.sparkSession, model_folder)
