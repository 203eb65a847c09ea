"""Build the calendar lookup. Keep it up to date: weekly rows past its end date are dropped."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    date_format,
    dayofmonth,
    dayofyear,
    explode,
    lit,
    make_date,
    sequence,
    substring,
    weekofyear,
    when,
)

from epilake import schemas
from epilake.functions.columns import alias_columns
from epilake.functions.dates import iso_week_monday
from epilake.operators.reshape import union_all
from epilake.sources import delimited
from epilake.sources.lake import CALENDAR, RAW_HOSPITAL, RAW_TESTING, Lake
from epilake.sources.storage import Storage


def build_calendar(spark: SparkSession, first_year: int, last_year: int) -> DataFrame:
    """Build one row per day of the given years, using ISO week numbers but calendar years."""
    years = spark.range(first_year, last_year + 1, numPartitions=1)
    year_bounds = (
        make_date("id", lit(month), lit(day)) for month, day in ((1, 1), (12, 31))
    )
    days = years.select(explode(sequence(*year_bounds)).alias("day"))
    day = col("day")
    year = F.year(day)
    month = F.month(day)
    week = weekofyear(day)
    columns = alias_columns(
        date_key=(year * 100 + month) * 100 + dayofmonth(day),
        the_date=day,
        the_year=year,
        the_month=month,
        the_day=dayofmonth(day),
        day_name=date_format(day, "EEEE"),
        day_of_year=dayofyear(day),
        week_of_month=ceil(dayofmonth(day) / 7),
        week_of_year=week,
        month_name=date_format(day, "MMMM"),
        year_month=year * 100 + month,
        year_week=year * 100 + week,
    )
    return days.select(*columns).to(schemas.CALENDAR)


def extend_calendar(lake: Lake) -> DataFrame:
    """Rebuild the lookup to cover its existing years and those of all valid weeks in the feeds."""
    _recover_interrupted_swap(lake)
    feeds = [
        lake.read(feed) for feed in (RAW_TESTING, RAW_HOSPITAL) if lake.holds(feed)
    ]
    year_dfs = [lake.spark.range(0).select(col("id").cast("int").alias("year"))]
    if feeds:
        week_labels = union_all(
            *(feed.select("year_week") for feed in feeds)
        ).distinct()
        valid_year = when(
            iso_week_monday("year_week").isNotNull(), substring("year_week", 1, 4)
        )
        year_dfs.append(week_labels.select(valid_year.cast("int").alias("year")))
    if lake.holds(CALENDAR):
        year_dfs.append(lake.read(CALENDAR).select(F.year("the_date").alias("year")))
    first_year, last_year = (
        union_all(*year_dfs).agg(F.min("year"), F.max("year")).first()
    )
    year_range = (1, 0) if first_year is None else (first_year, last_year)
    return replace_calendar(lake, build_calendar(lake.spark, *year_range))


def replace_calendar(lake: Lake, calendar: DataFrame) -> DataFrame:
    """Replace the stored lookup with ``calendar`` and return it as read back from storage.

    The new data is written to a staging folder first. The old lookup stays in place until that
    write completes, and is then archived in its zone's ``history`` folder.
    """
    _recover_interrupted_swap(lake)
    storage = Storage(lake.spark)
    current_path = lake.path(CALENDAR)
    delimited.write_folder(
        calendar.select(*CALENDAR.schema.names), _staging_folder(lake)
    )
    if storage.exists(current_path):
        storage.rename(
            current_path,
            lake.folder(CALENDAR.zone, "history", f"dim_date-{uuid4().hex}"),
        )
    storage.rename(_staging_folder(lake), current_path)
    return lake.read(CALENDAR)


def _staging_folder(lake: Lake) -> str:
    return f"{lake.path(CALENDAR)}_next"


def _recover_interrupted_swap(lake: Lake) -> None:
    """Promote the staged lookup if a previous run was interrupted between its two renames."""
    storage = Storage(lake.spark)
    current_path = lake.path(CALENDAR)
    if not storage.exists(current_path) and storage.exists(
        f"{_staging_folder(lake)}/_SUCCESS"
    ):
        storage.rename(_staging_folder(lake), current_path)
