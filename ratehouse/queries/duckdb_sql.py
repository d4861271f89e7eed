"""Independent DuckDB SQL reference implementations, used by the tests to verify query results."""

import re
from importlib.resources import files

SQL_FOLDER = files(__package__) / "sql"

# An `-- include NAME` directive at the start of a line expands to the contents of `sql/shared/NAME.sql`.
INCLUDE = re.compile(r"^-- include (\w+)", re.MULTILINE)


def statement(name: str) -> str:
    """Return a query's SQL with includes expanded. The SQL uses the dataset's table names."""
    sql = (SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8").rstrip()
    return INCLUDE.sub(lambda match: statement(f"shared/{match[1]}"), sql)


def load_statements() -> dict[str, str]:
    """Load all available SQL statements, keyed by query name."""
    names = sorted(
        file.name.removesuffix(".sql")
        for file in SQL_FOLDER.iterdir()
        if file.name.endswith(".sql")
    )
    return {name: statement(name) for name in names}
