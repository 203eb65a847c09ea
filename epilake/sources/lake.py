"""Data lake layout: zones under one root, with datasets stored as folders of delimited files."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from epilake import schemas
from epilake.functions.columns import alias_columns, quoted
from epilake.session import force_skew_join_optimization
from epilake.sources import delimited, delivered
from epilake.sources.scratch import create_scratch_folder
from epilake.sources.storage import Storage


@dataclass(frozen=True, eq=False)
class Dataset:
    """The location and schema of a dataset in the lake."""

    zone: str
    name: str
    schema: StructType


COUNTRIES = Dataset("lookup", "dim_country", schemas.COUNTRIES)
CALENDAR = Dataset("lookup", "dim_date", schemas.CALENDAR)
RAW_CASES = Dataset("raw", "cases_deaths", schemas.RAW_CASES)
RAW_HOSPITAL = Dataset("raw", "hospital_admissions", schemas.RAW_HOSPITAL)
RAW_TESTING = Dataset("raw", "testing", schemas.RAW_TESTING)
RAW_POPULATION = Dataset("raw", "population", schemas.RAW_POPULATION)
PROCESSED_CASES = Dataset("processed", "cases_deaths", schemas.PROCESSED_CASES)
PROCESSED_HOSPITAL = Dataset(
    "processed", "hospital_admissions_daily", schemas.PROCESSED_HOSPITAL
)
PROCESSED_TESTING = Dataset("processed", "testing", schemas.PROCESSED_TESTING)
PROCESSED_POPULATION = Dataset("processed", "population", schemas.PROCESSED_POPULATION)

INPUTS = (COUNTRIES, CALENDAR, RAW_CASES, RAW_HOSPITAL, RAW_TESTING, RAW_POPULATION)
OUTPUTS = (PROCESSED_CASES, PROCESSED_HOSPITAL, PROCESSED_TESTING, PROCESSED_POPULATION)

# The first three columns of the country lookup: the name and both country codes.
COUNTRY_CODES = Dataset("lookup", "dim_country", schemas.COUNTRIES[:3])


@dataclass(frozen=True)
class Lake:
    """Reads and writes datasets by zone and name.

    ``root`` is any URI accessible to the session. Zones are subfolders of the root, unless it
    contains a ``{zone}`` placeholder, which supports object stores with one container per zone.

    Raw files are assumed to be in their original source format, so each is parsed with its own
    header. Set ``uniform_raw`` if Spark wrote them from tables, whose values may be empty or
    contain line breaks. ``mounts`` maps datasets to DataFrames that are read instead of their
    folders. ``compression`` is the output codec, ``none`` or ``gzip``. Reads support both.
    """

    spark: SparkSession
    root: str
    uniform_raw: bool = False
    mounts: Mapping[Dataset, DataFrame] = field(default_factory=dict)
    compression: str = "none"

    def __post_init__(self):
        force_skew_join_optimization(self.spark)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in a scratch folder."""
        return cls(spark, create_scratch_folder(spark, "lake"))

    def folder(self, zone: str, *segments: str) -> str:
        """Return the path of a zone, with any path segments appended."""
        root = self.root.rstrip("/")
        zone_folder = (
            root.replace("{zone}", zone) if "{zone}" in root else f"{root}/{zone}"
        )
        return "/".join([zone_folder, *segments])

    def path(self, dataset: Dataset) -> str:
        """Return the path of a dataset's folder."""
        return self.folder(dataset.zone, dataset.name)

    @property
    def manifest(self) -> str:
        """The default path of the ingestion manifest."""
        return self.folder("configs", "manifest.json")

    @property
    def incoming(self) -> str:
        """The staging folder where files are written before being renamed into a raw dataset."""
        if "{zone}" in self.root:
            return self.folder("raw", "_incoming")
        return self.folder("_incoming")

    def holds(self, dataset: Dataset) -> bool:
        """Return whether a dataset is mounted or exists in storage."""
        return dataset in self.mounts or Storage(self.spark).exists(self.path(dataset))

    def read(self, dataset: Dataset) -> DataFrame:
        """Read a dataset. ``COUNTRIES`` is read by column name and fails if a column is missing."""
        if dataset in self.mounts:
            return self.mounts[dataset].select(*dataset.schema.names)
        if dataset is RAW_POPULATION:
            return self.read_population()
        if dataset.zone == "raw" and not self.uniform_raw:
            return self.read_delivered(dataset).select(*dataset.schema.names)
        if dataset is COUNTRIES:
            countries_df = delimited.read_folder(self.spark, self.path(dataset))
            return countries_df.select(*dataset.schema.names)
        return delimited.read_folder(self.spark, self.path(dataset), dataset.schema)

    def read_delivered(
        self, dataset: Dataset, origins: DataFrame | None = None
    ) -> DataFrame:
        """Read a feed with its ``file`` and ``landed_at`` metadata columns.

        All-string feeds are read by header name, and typed feeds by position. ``origins``
        optionally maps each ``file`` to an ``origin`` that replaces the file name.
        """
        folder = self.path(dataset)
        schema = dataset.schema
        if any(column.dataType != schemas.TEXT for column in schema):
            return delivered.read_by_position(
                self.spark, folder, schema, origins=origins
            )
        headers = {name: name for name in schema.names}
        return delivered.read_by_header(self.spark, folder, headers, origins=origins)

    def read_landed(self, dataset: Dataset) -> DataFrame:
        """Read a feed with each source file's modification time as ``landed_at``."""
        if dataset in self.mounts:
            return self.mounts[dataset]
        return self.read_delivered(dataset).drop("file")

    def read_population(
        self, years: Sequence[int] = schemas.POPULATION_YEARS
    ) -> DataFrame:
        """Read the raw population composite key and the given years. Missing years are null."""
        folder = self.path(RAW_POPULATION)
        headers = {
            column: name.strip() for column, name in _population_headers(years).items()
        }
        if RAW_POPULATION in self.mounts:
            return self.mounts[RAW_POPULATION].to(schemas.text_schema(*headers))
        if not self.uniform_raw:
            return delivered.read_by_header(
                self.spark, folder, headers, delimiter="\t", padded_headers=True
            ).select(*headers)
        wide_df = delimited.read_folder(self.spark, folder, delimiter="\t")
        source_columns = {
            name.strip(" "): col(quoted(name)) for name in wide_df.columns
        }
        null_value = lit(None).cast("string")
        columns = {
            column: source_columns.get(name, null_value)
            for column, name in headers.items()
        }
        return wide_df.select(*alias_columns(**columns))

    def write(self, dataset: Dataset, df: DataFrame) -> None:
        """Overwrite a dataset. Columns are matched by name."""
        df = df.select(*dataset.schema.names)
        delimiter = ","
        if dataset is RAW_POPULATION:
            df = df.withColumnsRenamed(_population_headers(schemas.POPULATION_YEARS))
            delimiter = "\t"
        folder = self.path(dataset)
        delimited.write_folder(
            df, folder, delimiter=delimiter, compression=self.compression
        )


def _population_headers(years: Sequence[int]) -> dict[str, str]:
    """Map column names to population file headers. Year headers have a trailing space."""
    headers = {schemas.year_column(year): f"{year} " for year in years}
    return {schemas.POPULATION_KEY: schemas.POPULATION_KEY_HEADER, **headers}
