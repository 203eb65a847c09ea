"""Access to a directory of Parquet tables: feeds with landing timestamps, lookups and logs."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from epilake import schemas
from epilake.concurrency import run_in_parallel
from epilake.session import force_skew_join_optimization
from epilake.sources import lake as datasets
from epilake.sources.lake import Dataset, Lake

# Approximate micro-batch size when a stream processes a backlog.
BYTES_PER_BATCH = 256 << 30

TABLES = {
    "dim_country": schemas.COUNTRIES,
    "dim_date": schemas.CALENDAR,
    "raw_cases_deaths": schemas.with_landing_time(schemas.RAW_CASES),
    "raw_hospital": schemas.with_landing_time(schemas.RAW_HOSPITAL),
    "raw_testing": schemas.with_landing_time(schemas.RAW_TESTING),
    "raw_population": schemas.RAW_POPULATION,
    "population_uploads": schemas.UPLOADS,
    "source_files": schemas.RESPONSES,
    "file_manifest": schemas.MANIFEST,
    "window_triggers": schemas.TRIGGERS,
    "window_runs": schemas.RUNS,
}
FEEDS = ("raw_cases_deaths", "raw_hospital", "raw_testing")

_TABLE_OF_DATASET = {
    datasets.COUNTRIES: "dim_country",
    datasets.COUNTRY_CODES: "dim_country",
    datasets.CALENDAR: "dim_date",
    datasets.RAW_CASES: "raw_cases_deaths",
    datasets.RAW_HOSPITAL: "raw_hospital",
    datasets.RAW_TESTING: "raw_testing",
    datasets.RAW_POPULATION: "raw_population",
}


def _table(name: str) -> property:
    return property(lambda tables: tables.read(name), doc=f"The table ``{name}``.")


@dataclass(frozen=True)
class Tables:
    """The tables in ``folder``, each stored as a file or directory named ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    countries = _table("dim_country")
    calendar = _table("dim_date")
    cases = _table("raw_cases_deaths")
    hospital = _table("raw_hospital")
    testing = _table("raw_testing")
    population = _table("raw_population")
    uploads = _table("population_uploads")
    responses = _table("source_files")
    manifest = _table("file_manifest")
    triggers = _table("window_triggers")
    runs = _table("window_runs")

    def __post_init__(self):
        force_skew_join_optimization(self.spark)

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema, avoiding a schema inference job."""
        return self.spark.read.schema(TABLES[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a stream of its existing and newly arriving files."""
        reader = self.spark.readStream.schema(TABLES[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
        # By default Spark ignores files a week older than the newest, which would skip backfills.
        reader = reader.option("maxFileAge", "36500d")
        # A plain path must be a directory, whereas a glob can also match a single file.
        return reader.parquet(f"{self.folder}/{{{name}}}.parquet")

    def archive(self, lake: Lake) -> list[str]:
        """Copy a lake's lookup and raw datasets to new tables and return the table names."""

        def write_table(dataset: Dataset) -> str:
            name = _TABLE_OF_DATASET[dataset]
            df = lake.read_landed(dataset) if name in FEEDS else lake.read(dataset)
            df.write.parquet(f"{self.folder}/{name}.parquet")
            return name

        existing = filter(lake.holds, datasets.INPUTS)
        return run_in_parallel(
            self.spark, [partial(write_table, dataset) for dataset in existing]
        )

    def restore(self, root: str, *selected: Dataset, compression: str = "none") -> Lake:
        """Restore the selected raw and lookup datasets (default: all) to the lake at ``root``."""
        lake = Lake(self.spark, root, uniform_raw=True, compression=compression)
        write_tasks = [
            partial(lake.write, dataset, self.read(_TABLE_OF_DATASET[dataset]))
            for dataset in selected or datasets.INPUTS
        ]
        run_in_parallel(self.spark, write_tasks)
        return lake

    def mount(self, root: str, *selected: Dataset, compression: str = "none") -> Lake:
        """Like :meth:`restore`, but the lake reads the datasets directly from the tables."""
        names = {_TABLE_OF_DATASET[dataset] for dataset in selected or datasets.INPUTS}
        mounts = {
            d: self.read(name) for d, name in _TABLE_OF_DATASET.items() if name in names
        }
        return Lake(self.spark, root, mounts=mounts, compression=compression)
