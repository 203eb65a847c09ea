"""Expose the datasets of every zone by name for ad hoc SQL queries."""

from pyspark.sql import DataFrame

from epilake import schemas
from epilake.sources import lake as datasets
from epilake.sources.catalog import ServingStore
from epilake.sources.lake import Lake

# Per-country summary: population, raw and processed case rows, served cases and tests, peak beds.
COUNTRY_DIGEST_SQL = """
WITH facts AS (
    SELECT country_code, 'raw_rows' AS measure, count(*) AS amount
    FROM {raw_cases_deaths} GROUP BY 1
    UNION ALL
    SELECT country_code_3_digit, 'processed_rows', count(*) FROM {processed_cases_deaths} GROUP BY 1
    UNION ALL
    SELECT country_code_3_digit, 'cases', sum(cases_count)
    FROM {serving_cases_and_deaths} GROUP BY 1
    UNION ALL
    SELECT country_code_3_digit, 'tests', sum(tests_done) FROM {serving_testing} GROUP BY 1
    UNION ALL
    SELECT country_code_3_digit, 'beds', sum(hospital_occupancy_count)
    FROM {serving_hospital_admissions_daily} GROUP BY country_code_3_digit, reported_date
    UNION ALL
    SELECT country_code_3_digit, 'population', population FROM {processed_population}
)
SELECT country_code,
       max(amount) FILTER (WHERE measure = 'population') AS population,
       max(amount) FILTER (WHERE measure = 'raw_rows') AS raw_case_rows,
       max(amount) FILTER (WHERE measure = 'processed_rows') AS processed_case_rows,
       max(amount) FILTER (WHERE measure = 'cases') AS served_cases,
       max(amount) FILTER (WHERE measure = 'tests') AS served_tests,
       max(amount) FILTER (WHERE measure = 'beds') AS peak_beds
FROM facts
WHERE country_code IN (SELECT country_code_3_digit FROM {lookup_dim_country})
GROUP BY country_code
"""


def read_named_datasets(
    lake: Lake, serving: ServingStore | None = None
) -> dict[str, DataFrame]:
    """Read all existing datasets, keyed by ``<zone>_<name>`` (e.g. ``raw_testing``)."""
    dfs_by_name = {
        f"{dataset.zone}_{dataset.name}": lake.read(dataset)
        for dataset in (*datasets.INPUTS, *datasets.OUTPUTS)
        if lake.holds(dataset)
    }
    if serving:
        dfs_by_name |= {
            f"serving_{table}": serving.read(table) for table in schemas.SERVING
        }
    return dfs_by_name


def register_views(lake: Lake, serving: ServingStore | None = None) -> list[str]:
    """Register the results of :func:`read_named_datasets` as temp views and return their names."""
    dfs_by_name = read_named_datasets(lake, serving)
    for name, df in dfs_by_name.items():
        df.createOrReplaceTempView(name)
    return list(dfs_by_name)


def query_zones(
    lake: Lake, sql: str, serving: ServingStore | None = None, **extra_dfs: DataFrame
) -> DataFrame:
    """Run a SQL query with dataset placeholders, e.g. ``SELECT * FROM {raw_testing}``.

    No views are left in the session. ``extra_dfs`` binds more DataFrames, such as earlier results.
    """
    return lake.spark.sql(sql, **read_named_datasets(lake, serving) | extra_dfs)
