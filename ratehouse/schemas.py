"""Column and constraint definitions for the star schema and its input tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field


def quote_identifier(name: str) -> str:
    """Quote a column name as an SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from column names and types."""
    return ", ".join(
        f"{quote_identifier(name)} {data_type}" for name, data_type in columns.items()
    )


@dataclass(frozen=True)
class PeriodPartitioning:
    """Time-based partitioning for a table. `number` is an SQL expression with a {} placeholder for `column`."""

    column: str
    number: str

    def of(self, value: str | None = None) -> str:
        """Return the SQL expression for the period of `value`, which defaults to `column`."""
        return self.number.format(value or self.column)


@dataclass(frozen=True)
class Table:
    """A table definition with ordered columns and constraints.

    Parquet does not enforce constraints, so loads validate them before writing; see `operators.constraints`.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    foreign_keys: Mapping[str, "Table"] = field(default_factory=dict)
    periods: PeriodPartitioning | None = None

    @property
    def ddl(self) -> str:
        return ddl(self.columns)


CURRENCY_ATTRIBUTES = {
    "name": "string",
    "short_code": "string",
    "code": "string",
    "precision": "int",
    "subunit": "int",
    "symbol": "string",
    "symbol_first": "boolean",
    "decimal_mark": "string",
    "thousands_separator": "string",
}

DIM_CURRENCY = Table(
    "dim_currency",
    {"currency_id": "bigint", **CURRENCY_ATTRIBUTES},
    key=("currency_id",),
    unique=("short_code",),
)

DIM_DATE = Table(
    "dim_date",
    {"date_id": "bigint", "date": "date", "year": "int", "month": "int", "day": "int"},
    key=("date_id",),
    unique=("date",),
)

FACTS = Table(
    "fact_exchange_rate",
    {
        "fact_id": "bigint",
        "date_id": "bigint",
        "currency_id": "bigint",
        "rate": "double",
        "base_currency": "string",
        "timestamp": "bigint",
    },
    key=("fact_id",),
    required=("date_id", "currency_id"),
    foreign_keys={"date_id": DIM_DATE, "currency_id": DIM_CURRENCY},
    periods=PeriodPartitioning("date_id", "{} DIV 128"),
)

STAR_TABLES = (DIM_CURRENCY, DIM_DATE, FACTS)

# One row per fetch attempt for a base currency and date. Rows with the same response_id are duplicates.
SNAPSHOT_RESPONSES = Table(
    "snapshot_responses",
    {
        "response_id": "bigint",
        "requested_base": "string",
        "requested_date": "date",
        "fetched_at": "timestamp",
        "body": "string",
        "error": "string",
    },
)

# One row per page of the provider's currency catalogue. Pages with the same fetch_date form one catalogue.
CATALOG_RESPONSES = Table(
    "catalog_responses",
    {
        "response_id": "bigint",
        "fetch_date": "date",
        "body": "string",
        "error": "string",
    },
)

# One row per quote, delivered already flattened. Rows with the same batch_id and pos are duplicates.
STAGED_QUOTES = Table(
    "staged_quotes",
    {
        "batch_id": "bigint",
        "pos": "int",
        "currency_code": "string",
        "rate": "double",
        "base_currency": "string",
        "date": "date",
        "timestamp": "bigint",
        "received_at": "timestamp",
    },
)

# Loosely typed input records for the currency dimension.
STAGED_CURRENCIES = Table(
    "staged_currencies",
    {
        "record_id": "bigint",
        "id": "bigint",
        "name": "string",
        "short_code": "string",
        "code": "string",
        "precision": "string",
        "subunit": "string",
        "symbol": "string",
        "symbol_first": "string",
        "decimal_mark": "string",
        "remark": "string",
    },
)

STAGED_DATES = Table("staged_dates", DIM_DATE.columns)

STAGED_FACTS = Table("staged_facts", {"batch_id": "bigint", **FACTS.columns})
