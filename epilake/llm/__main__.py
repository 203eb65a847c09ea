"""Run one corpus operator on a folder of tables, and store its result."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from epilake.llm.queries import QUERIES
from epilake.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    parser = argparse.ArgumentParser(prog="epilake.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.add_argument("tables", help="folder of Parquet tables")
        subparser.add_argument("output", help="new Parquet folder for the result")
        subparser.set_defaults(query=query)
    arguments = parser.parse_args(argv)
    arguments.query(spark or build_session(), arguments.tables).write.parquet(
        arguments.output
    )


if __name__ == "__main__":
    main()
