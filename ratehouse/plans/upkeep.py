"""Jobs that import, profile and export the stored star schema."""

import uuid
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, lit, struct

from ratehouse.concurrency import together
from ratehouse.operators.joins import lookup
from ratehouse.operators.shapes import with_labels, union_by_name
from ratehouse.schemas import STAR_TABLES, Table, quote_identifier
from ratehouse.sources.files import Folder
from ratehouse.sources.partitioned import write_partitioned
from ratehouse.sources.warehouse import Warehouse
from ratehouse.star import StarSchema

FLAT_RATES = Table(
    "flat_rates",
    {
        "fact_id": "bigint",
        "date": "date",
        "year": "int",
        "month": "int",
        "currency_code": "string",
        "currency_name": "string",
        "rate": "double",
        "base_currency": "string",
        "timestamp": "bigint",
    },
    key=("fact_id",),
)


def import_star(warehouse: Warehouse, source: StarSchema) -> None:
    """Append the rows of another star schema unchanged, including their keys, in a single commit."""
    with warehouse.change() as change:
        together(
            change.spark,
            *(
                partial(change.append, table, source.read(table))
                for table in STAR_TABLES
            ),
        )


def describe_columns(star: StarSchema) -> DataFrame:
    """Return one row per table and column with its position, data type, total row count and non-null count."""

    def describe_table(table: Table) -> DataFrame:
        df = star.read(table)
        column_stats = (
            struct(
                lit(name).alias("column_name"),
                expr(f"{position} AS column_position"),
                expr(f"'{data_type}' AS data_type"),
                expr("count(*) AS total_rows"),
                expr(f"count({quote_identifier(name)}) AS filled_rows"),
            )
            for position, (name, data_type) in enumerate(df.dtypes, start=1)
        )
        stats_df = df.agg(array(*column_stats).alias("columns"))
        return with_labels(
            stats_df.selectExpr("inline(columns)"), table_name=table.name
        )

    return union_by_name(map(describe_table, STAR_TABLES))


def denormalise_rates(star: StarSchema) -> DataFrame:
    """Inner join facts to both dimensions to add the date, currency code and currency name."""
    currencies = star.currencies.selectExpr(
        "currency_id", "short_code AS currency_code", "name AS currency_name"
    )
    return lookup(star.dated_facts(), currencies, ["currency_id"]).select(
        *FLAT_RATES.columns
    )


def export_flat_rates(star: StarSchema, target: str) -> DataFrame:
    """Export `FLAT_RATES` as plain Parquet partitioned under `<target>/year=YYYY/`, and read back the result.

    The export is staged under `<target>.versions` and renamed to the target only once complete. Any previous export
    is archived in that versions directory. Raises `FileExistsError` if the target contains anything but an export.

    Facts are stored roughly in date order, so each task writes one or two year partitions without a shuffle or sort.
    """
    rates = denormalise_rates(star)
    spark = rates.sparkSession
    target_dir = Folder(rates.sparkSession, target)
    if not all(name.startswith("year=") for name in target_dir.names()):
        raise FileExistsError(
            f"{target_dir.path} holds something other than an export."
        )
    parent_path, name = target_dir.path.rsplit("/", 1)
    parent_dir = Folder(spark, f"{parent_path}/")
    version_path = f"{name}.versions/{uuid.uuid4().hex}"
    write_partitioned(rates, f"{parent_path}/{version_path}", "year")
    if parent_dir.exists(name):
        parent_dir.rename(name, f"{version_path}-replaced")
    parent_dir.rename(version_path, name)
    return (
        spark.read.schema(FLAT_RATES.ddl)
        .parquet(target_dir.path)
        .select(*FLAT_RATES.columns)
    )
