"""Reports for the strain page: hospital and ICU bed occupancy.

Occupancy is a semi-additive measure: it can be summed across sources and countries, but not days.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    lag,
    last_day,
    lead,
    least,
    lit,
    sequence,
    struct,
    trunc,
    unix_date,
    when,
)

from epilake.functions.columns import alias_columns
from epilake.functions.dates import (
    day_of_month_bitmask,
    iso_week_monday,
    start_of_week,
    start_of_month,
)
from epilake.functions.measures import PER_100K, ratio, ratio_if_positive, sum_where
from epilake.functions.parsing import to_plain_decimal
from epilake.operators.feeds import (
    ADMISSIONS,
    HOSPITAL,
    HOSPITAL_SERIES_KEYS,
    ICU,
    bed_counts,
    aggregate_country_occupancy,
    revised_levels,
)
from epilake.operators.lookups import (
    COUNTRY_NAME_COL,
    filter_known_countries,
    join_lookup,
    get_populations,
)
from epilake.operators.reshape import (
    max_per_key,
    aggregate_by_country_and_world,
    filter_not_null,
    full_outer_join_all,
    with_columns_evaluated_once,
)


def occupancy_levels(raw: DataFrame, countries: DataFrame) -> DataFrame:
    """Compute daily occupancy and the number of reporting sources, per country and globally.

    A distinct count would shuffle every report twice, for the country and the global totals.
    Instead, each source's reporting days in a month are encoded as a single bitmask.
    """
    date_col = "reported_date"
    source_month_keys = ["source", "month_start"]
    measures = {"hospital_occupancy": HOSPITAL, "icu_occupancy": ICU}
    sum_exprs = {
        name: sum_where(col("indicator") == indicator, "beds")
        for name, indicator in measures.items()
    }
    pre_aggregated = (
        bed_counts(filter_known_countries(raw, "country", countries, COUNTRY_NAME_COL))
        .withColumn("month_start", start_of_month(date_col))
        .groupingSets(
            [["country", date_col], ["country", *source_month_keys]],
            "country",
            date_col,
            *source_month_keys,
        )
        .agg(*alias_columns(**sum_exprs, days=bit_or(day_of_month_bitmask(date_col))))
    )
    by_scope = aggregate_by_country_and_world(
        pre_aggregated,
        "country",
        [date_col, *source_month_keys],
        days=bit_or("days"),
        **{name: sum_where(col(date_col).isNotNull(), name) for name in measures},
    )
    start_date = coalesce(date_col, "month_start")
    end_date = coalesce(date_col, last_day("month_start"))
    return (
        by_scope.withColumn(date_col, explode(sequence(start_date, end_date)))
        .filter(col("days").bitwiseAND(day_of_month_bitmask(date_col)) != 0)
        .groupBy("scope", "country", date_col)
        .agg(
            *[F.sum(name).alias(name) for name in measures],
            count("source").alias("sources"),
        )
    )


def compute_peak_occupancy(raw: DataFrame, countries: DataFrame) -> DataFrame:
    """Compute each country's peak occupancy, its earliest date and the latest-to-peak ratio."""
    earliest_date_tiebreaker = (-unix_date("reported_date")).alias("earliness")
    occupancy = aggregate_country_occupancy(raw).unpivot(
        ["country", "reported_date"], None, "indicator", "level"
    )
    peak_and_latest = (
        filter_not_null(occupancy, "level")
        .groupBy("country", "indicator")
        .agg(
            F.max(struct("level", earliest_date_tiebreaker, "reported_date")).alias(
                "peak"
            ),
            F.max(struct("reported_date", "level")).alias("latest"),
        )
    )
    metric_exprs = alias_columns(
        peak_level="peak.level",
        peak_date="peak.reported_date",
        latest_level="latest.level",
        latest_date="latest.reported_date",
        latest_share_of_peak=ratio_if_positive("latest.level", "peak.level"),
        peak_per_100k=ratio("peak.level", "population", PER_100K),
    )
    with_population = join_lookup(
        peak_and_latest, "country", get_populations(countries, COUNTRY_NAME_COL)
    )
    return with_population.select("country", "indicator", *metric_exprs)


def strain_episodes(
    raw: DataFrame, percent_of_peak: int = 80, max_gap_days: int = 3
) -> DataFrame:
    """Find the periods in which a source's occupancy stayed near its own peak.

    An episode ends when occupancy falls below ``percent_of_peak`` or when consecutive reports are
    more than ``max_gap_days`` apart. The default allows for a weekend without reports.
    """
    series_window = Window.partitionBy(*HOSPITAL_SERIES_KEYS)
    ordered_window = series_window.orderBy("reported_date")
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    beds = col("beds").cast("decimal(19,0)")
    peak = col("peak").cast("decimal(19,0)")
    is_high = (beds > 0) & (beds * 100 >= peak * percent_of_peak)
    gap_days = datediff("reported_date", lag("reported_date").over(ordered_window))
    continues_episode = lag("is_high", default=False).over(ordered_window) & (
        gap_days <= max_gap_days
    )
    return (
        revised_levels(raw)
        .withColumn("peak", F.max("beds").over(unbounded_window))
        .withColumn("is_high", is_high)
        .withColumn("opening_date", when(~continues_episode, col("reported_date")))
        .filter("is_high")
        .withColumn("start_date", F.max("opening_date").over(ordered_window))
        .groupBy(*HOSPITAL_SERIES_KEYS, "start_date")
        .agg(
            F.max("reported_date").alias("end_date"),
            count("*").alias("reported_days"),
            F.max("beds").alias("peak_level"),
        )
    )


def forward_fill_occupancy(raw: DataFrame, valid_days: int = 7) -> DataFrame:
    """Compute daily occupancy per country, forward-filling reporting gaps to avoid false dips.

    Each value applies until the source's next report, for at most ``valid_days`` days including
    the report date.
    """
    ordered_window = Window.partitionBy(*HOSPITAL_SERIES_KEYS).orderBy("reported_date")
    days_to_next_report = datediff(
        lead("reported_date").over(ordered_window), "reported_date"
    )
    return (
        revised_levels(raw)
        .withColumn("days_held", least(days_to_next_report, lit(valid_days)))
        .withColumn("age", explode(sequence(lit(0), col("days_held") - 1)))
        .groupBy(
            "country",
            "indicator",
            date_add("reported_date", "age").alias("reported_date"),
        )
        .agg(
            F.sum("beds").alias("occupancy"),
            count("*").alias("sources"),
            count_if(col("age") > 0).alias("carried_sources"),
        )
    )


def estimate_length_of_stay(raw: DataFrame) -> DataFrame:
    """Estimate the mean length of stay in days per country, bed type and quarter.

    By Little's law, this is bed-days divided by admissions. Only weeks in which a source reports
    both are included, using the latest revision of each. Missing days are imputed with the
    source's mean occupancy for that week. Negative values mean "unknown" and are excluded.
    """
    join_keys = [*HOSPITAL_SERIES_KEYS, "week_start"]
    weekly_bed_days = (
        revised_levels(raw)
        .filter(col("beds") >= 0)
        .groupBy(
            *HOSPITAL_SERIES_KEYS, start_of_week("reported_date").alias("week_start")
        )
        .agg((7 * avg("beds")).alias("bed_days"))
    )
    return (
        filter_not_null(
            full_outer_join_all(
                join_keys, weekly_bed_days, _get_latest_weekly_admissions(raw)
            ),
            "bed_days",
            "admissions",
        )
        .groupBy(
            "country",
            "indicator",
            trunc("week_start", "quarter").alias("quarter_start"),
        )
        .agg(
            count("*").alias("source_weeks"),
            F.sum("bed_days").alias("bed_days"),
            F.sum("admissions").alias("admissions"),
        )
        .withColumn("mean_stay_days", ratio("bed_days", "admissions"))
    )


def _get_latest_weekly_admissions(raw: DataFrame) -> DataFrame:
    """Return the latest revision of weekly admissions, mapped to the matching occupancy indicator."""
    admissions = raw.filter(col("indicator").isin(*ADMISSIONS.values()))
    parsed = filter_not_null(
        with_columns_evaluated_once(admissions, admissions=to_plain_decimal("value")),
        "admissions",
    )
    latest = max_per_key(
        parsed, [*HOSPITAL_SERIES_KEYS, "year_week"], ["landed_at", "admissions"]
    )
    return (
        latest.filter(col("admissions") >= 0)
        .replace(list(ADMISSIONS.values()), list(ADMISSIONS), "indicator")
        .select(
            *HOSPITAL_SERIES_KEYS,
            iso_week_monday("year_week").alias("week_start"),
            "admissions",
        )
    )
