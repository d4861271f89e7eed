"""An independent reference query in DuckDB SQL, used by the tests to verify results."""

from importlib.resources import files

REPEATED_PASSAGES = (
    (files(__package__) / "sql" / "repeated_passages.sql")
    .read_text(encoding="utf-8")
    .rstrip()
)
