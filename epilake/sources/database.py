"""JDBC storage for serving tables."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from functools import cached_property
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, VarcharType

from epilake import schemas
from epilake.operators.conform import text_widths
from epilake.sources.catalog import DEFAULT_SCHEMA
from epilake.sources.scratch import (
    materialize_and_measure,
    is_local_mode,
    create_scratch_folder,
)
from epilake.sources.storage import Storage

# Spark config prefix for JDBC connection settings (url, user, password, etc.).
SETTINGS_PREFIX = "spark.epilake.jdbc."

_LOAD_ATTEMPTS = 3
_ROWS_PER_REQUEST = 10_000

# Dialect-specific overrides for ALTER TABLE ... RENAME TO, keyed by JDBC subprotocol.
_RENAME_SQL_BY_DIALECT = {
    "derby": "RENAME TABLE {old} TO {new}",
    "sqlserver": "EXEC sp_rename '{old}', '{plain_new}'",
}

# Databases measure string length in UTF-16 code units, and one character can take two.
_UNITS_PER_CHARACTER = 2


@dataclass(frozen=True)
class DatabaseStore:
    """Reads and writes the serving tables in one database schema.

    ``properties`` holds the JDBC connection properties, including any credentials.
    ``connections`` limits how many tasks access the database concurrently. ``text_type`` is the
    SQL type used for Unicode strings.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    schema: str = DEFAULT_SCHEMA
    connections: int = 8
    text_type: str = "VARCHAR"
    _defining: threading.Lock = field(
        default_factory=threading.Lock, init=False, repr=False
    )

    @classmethod
    def from_settings(
        cls, spark: SparkSession, schema: str = DEFAULT_SCHEMA
    ) -> "DatabaseStore | None":
        """Create a store from the Spark config, or return None if no JDBC URL is set."""
        properties = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        url = properties.pop("url", None)
        return cls(spark, url, properties, schema) if url else None

    @classmethod
    def embedded(cls, spark: SparkSession) -> "DatabaseStore":
        """Create a temporary Derby database. Requires local mode, as only one JVM can open it."""
        location = urlsplit(
            Storage(spark).uri(create_scratch_folder(spark, "database"))
        )
        if location.scheme != "file" or not is_local_mode(spark):
            raise RuntimeError(
                f"set {SETTINGS_PREFIX}url to a database that executors can reach"
            )
        folder = unquote(location.path)
        spark._jvm.System.setProperty("derby.stream.error.file", f"{folder}/derby.log")
        return cls(spark, f"jdbc:derby:{folder}/data;create=true")

    def name(self, table: str) -> str:
        """Return the quoted, schema-qualified table name."""
        return f"{self.identifier(self.schema)}.{self.identifier(table)}"

    def identifier(self, name: str) -> str:
        """Quote an identifier so that the database preserves its case."""
        return self._quote + name.replace(self._quote, 2 * self._quote) + self._quote

    def query(self, sql: str) -> DataFrame:
        """Push a query down to the database and return its result."""
        return self.spark.read.jdbc(
            self.url, f"({sql}) answer", properties=dict(self.properties)
        )

    def create(self, table: str) -> None:
        """Create the schema and a typed serving table if they do not exist."""
        self._create(schemas.SERVING[table], table)

    def read(self, table: str) -> DataFrame:
        """Read a serving table in parallel, range-partitioned on its first date column."""
        date_column = next(
            f.name for f in schemas.SERVING[table] if f.dataType == schemas.DATE
        )
        column = self.identifier(date_column)
        min_date, max_date = self.query(
            f"SELECT MIN({column}) AS first_day, MAX({column}) AS last_day FROM {self.name(table)}"
        ).first()
        reader = self.spark.read.option("fetchsize", _ROWS_PER_REQUEST)
        if min_date is not None:
            reader = reader.options(
                partitionColumn=date_column,
                lowerBound=min_date.isoformat(),
                upperBound=max_date.isoformat(),
                numPartitions=self.connections,
            )
        return reader.jdbc(self.url, self.name(table), properties=dict(self.properties))

    def replace(self, table: str, df: DataFrame) -> None:
        """Atomically overwrite a table with ``df``, so readers never see a partial load.

        Tasks commit independently, so they write to a staging table. A single transaction then
        swaps the two table names without moving data. Empty strings are stored as null.
        """
        table_schema = schemas.SERVING[table]
        staging_table = f"{table}_staging"
        swap_table = f"{table}_swap"
        self._create(table_schema, table, staging_table)
        # Spark binds null strings as null CLOBs, which some databases reject for VARCHAR columns.
        text_columns = list(text_widths(table_schema))
        self._stage(
            df.select(*table_schema.names).fillna("", text_columns), staging_table
        )
        quoted_names = [self.identifier(name) for name in text_columns]
        assignments = ", ".join(f"{name} = NULLIF({name}, '')" for name in quoted_names)
        any_empty = " OR ".join(f"{name} = ''" for name in quoted_names)
        self._execute(
            f"UPDATE {self.name(staging_table)} SET {assignments} WHERE {any_empty}"
        )
        renames = [
            (table, swap_table),
            (staging_table, table),
            (swap_table, staging_table),
        ]
        self._execute(*(self._rename(old, new) for old, new in renames))
        self._execute(f"TRUNCATE TABLE {self.name(staging_table)}")

    def _rename(self, old: str, new: str) -> str:
        template = _RENAME_SQL_BY_DIALECT.get(
            self.url.split(":")[1], "ALTER TABLE {old} RENAME TO {new}"
        )
        return template.format(
            old=self.name(old), new=self.identifier(new), plain_new=new
        )

    def _stage(self, df: DataFrame, staging_table: str) -> None:
        """Load each row into the staging table exactly once.

        If an executor is lost just after a task commits, the retried task inserts duplicates.
        A row count check detects this and restarts the load. The DataFrame is materialized first,
        so that the few tasks with a JDBC connection only have to write.
        """
        materialized_df, expected_count = materialize_and_measure(
            df, "outgoing", F.count("*")
        )
        for _ in range(_LOAD_ATTEMPTS):
            self._execute(f"TRUNCATE TABLE {self.name(staging_table)}")
            self._append(materialized_df, staging_table)
            count = self.query(
                f"SELECT COUNT(*) AS n FROM {self.name(staging_table)}"
            ).first()[0]
            if count == expected_count:
                return
        raise RuntimeError(
            f"sent {expected_count} rows to {staging_table}, but it holds {count}"
        )

    def _append(self, df: DataFrame, table: str) -> None:
        writer = df.write.options(
            numPartitions=self.connections, batchsize=_ROWS_PER_REQUEST
        )
        writer.jdbc(
            self.url, self.name(table), mode="append", properties=dict(self.properties)
        )

    def _create(self, table_schema: StructType, *tables: str) -> None:
        columns_ddl = ", ".join(map(self._column_definition, table_schema))
        with self._defining, self._connection() as connection:
            metadata = connection.getMetaData()
            if not _catalog_contains(
                metadata.getSchemas(None, self.schema), "TABLE_SCHEM", self.schema
            ):
                self._execute(f"CREATE SCHEMA {self.identifier(self.schema)}")
            for table in tables:
                result_set = metadata.getTables(None, self.schema, table, None)
                if not _catalog_contains(result_set, "TABLE_NAME", table):
                    self._execute(f"CREATE TABLE {self.name(table)} ({columns_ddl})")

    def _column_definition(self, column: StructField) -> str:
        sql_type = column.dataType.simpleString().upper()
        if isinstance(column.dataType, VarcharType):
            sql_type = (
                f"{self.text_type}({_UNITS_PER_CHARACTER * column.dataType.length})"
            )
        return f"{self.identifier(column.name)} {sql_type}"

    def _execute(self, *statements: str) -> None:
        """Execute statements in a single transaction."""
        with self._connection() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
            except BaseException:
                connection.rollback()
                raise
            connection.commit()

    @cached_property
    def _quote(self) -> str:
        with self._connection() as connection:
            return connection.getMetaData().getIdentifierQuoteString()

    @contextmanager
    def _connection(self) -> Iterator:
        jvm = self.spark._jvm
        if "driver" in self.properties:
            registry = (
                jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry
            )
            registry.register(self.properties["driver"])
        properties = jvm.java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        with closing(
            jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            yield connection


def _catalog_contains(result_set, column: str, name: str) -> bool:
    """Check a JDBC metadata result set for an exact name, since JDBC filters only by pattern."""
    with closing(result_set):
        while result_set.next():
            if result_set.getString(column) == name:
                return True
    return False
