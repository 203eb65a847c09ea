"""Explicit schema definitions. Readers never infer schemas, and all columns are nullable."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VarcharType,
)

TEXT = StringType()
BYTES = BinaryType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
UTC_TIME = TimestampNTZType()
SHARE_SUM = DecimalType(14, 2)
SHARE_TOTAL = DecimalType(28, 2)


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def text_schema(*names: str) -> StructType:
    """Build a schema of string columns."""
    return schema(**dict.fromkeys(names, TEXT))


def with_landing_time(feed_schema: StructType) -> StructType:
    """Return the schema with ``landed_at`` appended: the time the row's file arrived in storage."""
    return StructType([*feed_schema.fields, StructField("landed_at", UTC_TIME)])


# Lookups

COUNTRIES = text_schema(
    "country", "country_code_2_digit", "country_code_3_digit", "continent", "population"
)
CALENDAR = schema(
    date_key=LONG,
    the_date=DATE,
    the_year=INT,
    the_month=INT,
    the_day=INT,
    day_name=TEXT,
    day_of_year=LONG,
    week_of_month=LONG,
    week_of_year=LONG,
    month_name=TEXT,
    year_month=INT,
    year_week=INT,
)

# Raw feeds, with columns in file order

RAW_CASES = text_schema(
    "country",
    "country_code",
    "continent",
    "population",
    "indicator",
    "daily_count",
    "date",
    "rate_14_day",
    "source",
)
RAW_HOSPITAL = text_schema(
    "country", "indicator", "date", "year_week", "value", "source", "url"
)
RAW_TESTING = schema(
    country=TEXT,
    country_code=TEXT,
    year_week=TEXT,
    new_cases=LONG,
    tests_done=LONG,
    population=LONG,
    testing_rate=DOUBLE,
    positivity_rate=DOUBLE,
    testing_data_source=TEXT,
)

# The population file has a composite key column (age band and area) and one column per year.
POPULATION_KEY = "indic_de_geo_time"
POPULATION_KEY_HEADER = "indic_de,geo\\time"
POPULATION_YEARS = tuple(range(2015, 2021))

# The six disjoint age bands that cover a population, mapped to their processed column names.
AGE_BANDS = {
    "Y0_14": "age_group_0_14",
    "Y15_24": "age_group_15_24",
    "Y25_49": "age_group_25_49",
    "Y50_64": "age_group_50_64",
    "Y65_79": "age_group_65_79",
    "Y80_MAX": "age_group_80_max",
}


def year_column(year: int) -> str:
    """Return the DataFrame column name for a year in the population file."""
    return f"y{year}"


RAW_POPULATION = text_schema(POPULATION_KEY, *map(year_column, POPULATION_YEARS))

# Ingestion and scheduling

UPLOADS = schema(upload_id=LONG, file_name=TEXT, landed_at=UTC_TIME, content=BYTES)
RESPONSES = schema(url=TEXT, http_status=INT, content_type=TEXT, body=TEXT)
MANIFEST = schema(
    entry_id=LONG, source_base_url=TEXT, source_relative_url=TEXT, sink_file_name=TEXT
)
TRIGGERS = schema(
    trigger_id=LONG,
    trigger_name=TEXT,
    source=TEXT,
    parent_trigger_id=LONG,
    start_time=UTC_TIME,
    due_until=UTC_TIME,
    window_seconds=LONG,
    offset_seconds=LONG,
)
RUNS = schema(
    run_id=LONG,
    trigger_id=LONG,
    window_start=UTC_TIME,
    window_end=UTC_TIME,
    status=TEXT,
    started_at=UTC_TIME,
    ended_at=UTC_TIME,
)

# Processed zone

_COUNTRY = {"country": TEXT, "country_code_2_digit": TEXT, "country_code_3_digit": TEXT}

PROCESSED_POPULATION = schema(
    **_COUNTRY, population=LONG, **dict.fromkeys(AGE_BANDS.values(), SHARE_SUM)
)
PROCESSED_CASES = schema(
    **_COUNTRY,
    population=LONG,
    cases_count=LONG,
    deaths_count=LONG,
    reported_date=DATE,
    source=TEXT,
)
PROCESSED_HOSPITAL = schema(
    **_COUNTRY,
    population=LONG,
    reported_date=DATE,
    hospital_occupancy_count=LONG,
    icu_occupancy_count=LONG,
    source=TEXT,
)
PROCESSED_TESTING = schema(
    **_COUNTRY,
    year_week=TEXT,
    week_start_date=DATE,
    week_end_date=DATE,
    new_cases=LONG,
    tests_done=LONG,
    population=LONG,
    testing_rate=DOUBLE,
    positivity_rate=DOUBLE,
    testing_data_source=TEXT,
)

# Serving schemas, keyed by table name

_SERVING_COUNTRY = {
    "country": VarcharType(100),
    "country_code_2_digit": VarcharType(2),
    "country_code_3_digit": VarcharType(3),
}

SERVING = {
    "cases_and_deaths": schema(
        **_SERVING_COUNTRY,
        population=LONG,
        cases_count=LONG,
        deaths_count=LONG,
        reported_date=DATE,
        source=VarcharType(500),
    ),
    "hospital_admissions_daily": schema(
        **_SERVING_COUNTRY,
        population=LONG,
        reported_date=DATE,
        hospital_occupancy_count=LONG,
        icu_occupancy_count=LONG,
        source=VarcharType(500),
    ),
    "testing": schema(
        **_SERVING_COUNTRY,
        year_week=VarcharType(8),
        week_start_date=DATE,
        week_end_date=DATE,
        new_cases=LONG,
        tests_done=LONG,
        population=LONG,
        testing_data_source=VarcharType(500),
    ),
}
