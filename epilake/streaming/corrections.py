"""Daily case counts that accumulate corrections and ignore redelivered duplicates."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, max_by, struct, when

from epilake import schemas
from epilake.concurrency import run_in_parallel
from epilake.functions.dates import to_micros
from epilake.operators.feeds import (
    CASE_SOURCE_KEYS,
    CASES,
    DEATHS,
    amount_for_indicator,
    parse_cases,
)
from epilake.operators.joins import join_payloads
from epilake.operators.partitioning import (
    sort_for_shuffle_compression,
    partition_for_sorting,
)
from epilake.session import full_feed_job_config
from epilake.sources.scratch import materialize
from epilake.streaming.layered_table import LayeredTable
from epilake.streaming.ledger import AppendOnlyTable
from epilake.streaming.quarantine import Quarantine

_KEY = [*CASE_SOURCE_KEYS, "reported_date"]
_FEED_SCHEMA = schemas.with_landing_time(schemas.RAW_CASES)
_PARSED_COLUMN_TYPES = {"reported_date": schemas.DATE, "amount": schemas.LONG}
_REPORTS_SCHEMA = schemas.schema(
    **{field.name: field.dataType for field in _FEED_SCHEMA}, **_PARSED_COLUMN_TYPES
)
_TOTALS_SCHEMA = schemas.schema(
    country_code=schemas.TEXT,
    source=schemas.TEXT,
    reported_date=schemas.DATE,
    cases_count=schemas.LONG,
    deaths_count=schemas.LONG,
    reports=schemas.LONG,
    updated_at=schemas.UTC_TIME,
)


@dataclass(frozen=True)
class CorrectedCasesTable:
    """A persisted table of cases and deaths per source and date.

    Distinguishing duplicates from corrections requires the full report history, which is kept in a
    ledger partitioned by reported date. A delivery reads only its own date partitions and
    recomputes totals only for its own sources. Duplicates are never counted, so an interrupted
    merge is safe to retry.

    Full rows are compared only where duplicates are possible: on dates already in the ledger, or
    where a source delivers an indicator more than once for a date. Other rows skip deduplication.
    """

    spark: SparkSession
    folder: str

    @property
    def quarantine(self) -> Quarantine:
        """Quarantine for rows lacking a known indicator, country code, valid date or integer count."""
        return Quarantine(self.spark, f"{self.folder}/quarantine", _FEED_SCHEMA)

    def merge(self, raw: DataFrame, delivery_id: str | int) -> None:
        """Upsert a delivery, inserting totals for new dates and updating those with new reports."""
        is_valid = (
            col("indicator").isin(CASES, DEATHS).eqNullSafe(True)
            & col("country_code").isNotNull()
            & col("reported_date").isNotNull()
            & col("amount").isNotNull()
        )
        # Invalid rows get a null date, so they touch no ledger partition. They also sort first,
        # which lets the quarantine scan skip the remaining Parquet pages of the batch.
        date = col("reported_date")
        parsed = parse_cases(raw).withColumn("reported_date", when(is_valid, date))
        sort_keys = [
            when(date.isNotNull(), col("country_code")),
            "source",
            date,
            "indicator",
        ]
        # A streaming micro-batch has its own SparkSession, so configure both sessions.
        with full_feed_job_config(self.spark), full_feed_job_config(raw.sparkSession):
            batch, dates = self._ledger.with_days(
                sort_for_shuffle_compression(parsed, *sort_keys)
            )
            invalid_rows = batch.filter(date.isNull()).select(*_FEED_SCHEMA.names)
            quarantine_invalid = partial(
                self.quarantine.keep, invalid_rows, delivery_id
            )
            merge_valid = partial(
                self._add, delivery_id, batch.filter(date.isNotNull()), dates
            )
            run_in_parallel(self.spark, [quarantine_invalid, merge_valid])

    def read(self) -> DataFrame:
        """Return the current totals, one row per country code, source and date."""
        return self._totals.read()

    @property
    def _totals(self) -> LayeredTable:
        return LayeredTable(
            self.spark, f"{self.folder}/totals", _TOTALS_SCHEMA, _get_latest_totals
        )

    @property
    def _ledger(self) -> AppendOnlyTable:
        return AppendOnlyTable(
            self.spark, f"{self.folder}/ledger", _REPORTS_SCHEMA, "reported_date"
        )

    def _add(
        self, delivery_id: str | int, reports: DataFrame, dates: list[str]
    ) -> None:
        ledger = self._ledger
        existing_dates = ledger.stored(dates)
        ledger.append(reports)

        case_reports = count(amount_for_indicator(CASES))
        has_multiple = (greatest(case_reports, count("*") - case_reports) > 1).alias(
            "twice"
        )
        # Use max: only single-report counts are taken from here, and summing duplicates could overflow.
        by_key = materialize(_aggregate_by_key(reports, F.max, has_multiple), "keys")
        needs_dedup = col("twice") | col("reported_date").cast("string").isin(
            existing_dates
        )
        join_key = struct(*_KEY).alias("key")
        keys_to_dedup = by_key.filter(needs_dedup).select(join_key)
        history = join_payloads(
            ledger.read(dates).select("*", join_key), keys_to_dedup, "key"
        )
        recomputed_totals = _aggregate_by_key(_deduplicate_reports(history), F.sum)
        totals = (
            by_key.filter(~needs_dedup).drop("twice").unionByName(recomputed_totals)
        )
        self._totals.merge(totals, delivery_id, combined=True)


def _deduplicate_reports(reports: DataFrame) -> DataFrame:
    return reports.groupBy(*schemas.RAW_CASES.names, *_PARSED_COLUMN_TYPES).agg(
        F.min("landed_at").alias("landed_at")
    )


def _aggregate_by_key(
    reports: DataFrame, agg_func: Callable[[Column], Column], *extra_aggs: Column
) -> DataFrame:
    return reports.groupBy(*_KEY).agg(
        agg_func(amount_for_indicator(CASES)).alias("cases_count"),
        agg_func(amount_for_indicator(DEATHS)).alias("deaths_count"),
        count("*").alias("reports"),
        F.max("landed_at").alias("updated_at"),
        *extra_aggs,
    )


def _get_latest_totals(totals: DataFrame) -> DataFrame:
    """Return the latest version of the totals for each key.

    A newer version has more reports, or an earlier ``updated_at`` because a report turned out to
    have landed earlier. Each layer has at most one row per key, so an additional sort before the
    shuffle would not help.
    """
    version = struct("reports", -to_micros("updated_at"))
    latest = max_by(struct(*totals.drop(*_KEY).columns), version).alias("latest")
    by_key = partition_for_sorting(totals, *_KEY).groupBy(*_KEY)
    return by_key.agg(latest).select(*_KEY, "latest.*")
