"""Reference SQL definitions of the query results.

Each package has a ``sql`` folder that defines its results in unoptimized DuckDB SQL. These
definitions are the source of truth for each metric, and the tests compare the Spark jobs against
them. Within a definition, ``$name`` expands to another definition as a subquery.
"""

from pathlib import Path
from string import Template

_SQL_FILES = {file.stem: file for file in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql_definition(name: str) -> bool:
    """Return whether a query has a SQL definition. Estimates and fitted models cannot have one."""
    return name in _SQL_FILES


def load_sql_definition(name: str) -> str:
    """Load a definition as a self-contained statement that references the input tables by name."""
    template = Template(_SQL_FILES[name].read_text(encoding="utf-8"))
    subqueries = {
        ref: f"(\n{load_sql_definition(ref)})" for ref in template.get_identifiers()
    }
    return template.substitute(subqueries)
