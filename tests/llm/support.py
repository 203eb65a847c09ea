"""Synthetic edge-case documents and reference implementations of shared steps."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

LONG_TEXT = " ".join(f"word{n % 9973}x{n % 7}" for n in range(40_000))

EDGE_CASE_TEXTS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r"),
    (4, "one"),
    (5, "ONE"),
    (6, "Two  words "),
    (7, "the same text, sent more than once"),
    (7, "the same text, sent more than once"),
    (8, "the same text, sent more than once"),
    (8, "the same text, sent more than once"),
    (8, "another text under an id that is taken"),
    (None, "the same text, sent more than once"),
    (None, "a text without an id"),
    (None, None),
    (9, "É é é ß İ ΣΟΦΟΣ 你好　世界   😀   x \x00 \u0085 y ́z"),
    (10, "it's  <|endoftext|>  they'll\n\n go <s> <0x41>\r\n"),
    (11, LONG_TEXT),
    (12, LONG_TEXT + " end"),
    (13, "a" * 20_000),
    (-(2**63), "the least id"),
    (2**63 - 1, "the greatest id"),
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row key hash salt block word bits root node label score toxic votes ids length start position "
    "range kept keep_id fingerprint component_id findings owner number host part entry vector a.b"
).split()


def table(spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str) -> DataFrame:
    """Create a DataFrame of up to three partitions, with extra columns to expose name collisions."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    df = spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
    extra_columns = [
        lit("extra").alias(name)
        for name in CONFLICTING_COLUMNS
        if name not in schema.names
    ]
    return df.coalesce(3).select("*", *extra_columns)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from rows of ID, text, and optionally source and language."""
    return table(
        spark,
        rows,
        "doc_id long, text string, source string, lang string, n_chars long",
    )


def collect_texts(docs: DataFrame) -> list[tuple[int | None, str]]:
    """Collect ``(doc_id, text)`` pairs, replacing null texts with empty strings."""
    return [
        (row.doc_id, row.text or "") for row in docs.select("doc_id", "text").collect()
    ]


def connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[set[int]]:
    """Return the connected component of each of the ``num_nodes`` nodes."""
    components = [{node} for node in range(num_nodes)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return components


def min_non_null_id(ids: Iterable[int | None]) -> int | None:
    """Return the smallest non-null ID, or None if there is none."""
    return min((value for value in ids if value is not None), default=None)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
