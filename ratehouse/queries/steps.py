"""Individual load and report steps, each run over a full table, for tracing and debugging row-level results."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_last

from ratehouse.analytics import reports
from ratehouse.clock import HISTORY_START, Clock
from ratehouse.functions import dates
from ratehouse.functions.rates import cross_ratio
from ratehouse.operators import quotes, snapshots
from ratehouse.operators.keys import highest_key, get_max_key
from ratehouse.operators.shapes import conform_to_schema, with_labels, union_by_name
from ratehouse.plans import fetching, upkeep
from ratehouse.queries.dataset import AS_OF, copy_warehouse
from ratehouse.schemas import (
    DIM_CURRENCY,
    FACTS,
    SNAPSHOT_RESPONSES,
    STAGED_CURRENCIES,
    STAGED_FACTS,
    STAGED_QUOTES,
    STAR_TABLES,
)
from ratehouse.sources.tables import read_star, read_table

QUOTE_COLUMNS = ["batch_id", "pos", "base_currency", "date", "currency_code", "rate"]


def extract_json_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the raw base currency, date and timestamp from each JSON response, along with its rate count."""
    fields = snapshots.extract_fields(read_table(spark, folder, SNAPSHOT_RESPONSES))
    return fields.selectExpr(
        "response_id",
        "base_currency",
        "date_text",
        "stated_timestamp",
        "array_size(map_keys(rates)) AS rates",
    )


def filter_usable_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Return the responses whose document contains at least one rate."""
    fields = snapshots.extract_fields(read_table(spark, folder, SNAPSHOT_RESPONSES))
    return fields.where("fault IS NULL").select("response_id", *snapshots.REQUEST_KEY)


def parse_snapshot_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return the requested date and snapshot date (null if unparseable) of each document that contains rates."""
    documents = _read_documents(spark, folder, AS_OF).where(
        "fault IS NULL OR fault = 'bad_date'"
    )
    return documents.select("response_id", "requested_date", "date")


def default_epoch_timestamp(
    spark: SparkSession, folder: str, clock: Clock = AS_OF
) -> DataFrame:
    """Return each valid document's timestamp, defaulting to the clock's current time if missing or zero."""
    return (
        _read_documents(spark, folder, clock)
        .where("fault IS NULL")
        .select("response_id", "timestamp")
    )


def unpivot_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each valid document's rates into rows, in document order."""
    return snapshots.explode_quotes(_read_documents(spark, folder, AS_OF)).select(
        "response_id", "pos", "currency_code", "rate"
    )


def conform_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Align the staged currencies with the dimension by dropping and adding columns, without casting values."""
    staged = read_table(spark, folder, STAGED_CURRENCIES).withColumnRenamed(
        "id", "currency_id"
    )
    return conform_to_schema(staged, DIM_CURRENCY.columns)


def semi_join_known_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the staged quotes whose code exists in the currency dimension."""
    return quotes.filter_known_quotes(
        _read_staged_quotes(spark, folder), read_star(spark, folder).currencies
    ).select(*QUOTE_COLUMNS)


def anti_join_unmatched_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct staged codes that are missing from the currency dimension."""
    unmatched = quotes.filter_unknown_quotes(
        _read_staged_quotes(spark, folder), read_star(spark, folder).currencies
    )
    return unmatched.select("currency_code").distinct()


def lookup_currency_key(spark: SparkSession, folder: str) -> DataFrame:
    """Look up each staged quote's `currency_id`, which is null for unmatched codes."""
    joined = quotes.with_currency_id(
        _read_staged_quotes(spark, folder), read_star(spark, folder).currencies, "left"
    )
    return joined.select(*QUOTE_COLUMNS, "currency_id")


def lookup_date_key(spark: SparkSession, folder: str) -> DataFrame:
    """Look up each staged quote's `date_id`, which is null for dates missing from the dimension."""
    return quotes.with_date_id(
        _read_staged_quotes(spark, folder), read_star(spark, folder).dates
    ).select(*QUOTE_COLUMNS, "date_id")


def assign_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `fact_id` that each staged quote would be assigned if loaded now."""
    star = read_star(spark, folder)
    staged = _read_staged_quotes(spark, folder)
    matched = quotes.filter_known_quotes(
        quotes.deduplicate_staged_quotes(staged, star.stored_days(among=staged)),
        star.currencies,
    )
    keyed_quotes = quotes.with_fact_id(matched, get_max_key(star.facts, "fact_id"))
    return keyed_quotes.select(
        "fact_id", "date", "base_currency", "pos", "currency_code"
    )


def distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct (base currency, date) pairs that already have facts and are skipped by loads."""
    return read_star(spark, folder).stored_days()


def date_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the year, month and day from each staged quote's date."""
    return _read_staged_quotes(spark, folder).select(
        "batch_id", "pos", "date", *dates.date_parts("date")
    )


def max_loaded_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return each base currency's high-water mark: the latest date with facts."""
    return fetching.get_high_water_marks(read_star(spark, folder))


def shift_date(
    spark: SparkSession, folder: str, start_date: date = HISTORY_START
) -> DataFrame:
    """Return the date from which loading resumes for each stored base currency."""
    return fetching.with_resume_date(max_loaded_date(spark, folder), start_date)


def date_series(spark: SparkSession, folder: str, clock: Clock = AS_OF) -> DataFrame:
    """Generate all dates from each stored base currency's resume date through yesterday."""
    return fetching.find_pending_days(max_loaded_date(spark, folder), clock).select(
        *snapshots.REQUEST_KEY
    )


def format_request_date(spark: SparkSession, folder: str) -> DataFrame:
    """Format each response's requested date as the ISO string sent to the provider."""
    responses = read_table(spark, folder, SNAPSHOT_RESPONSES)
    return responses.select(
        "response_id", dates.format_iso_date("requested_date").alias("request_text")
    )


def max_key_or_zero(spark: SparkSession, folder: str) -> DataFrame:
    """Return each warehouse table's maximum surrogate key, or 0 if it is empty. New keys start after this value."""
    star = read_star(spark, folder)
    return union_by_name(
        with_labels(highest_key(star.read(table), *table.key), table_name=table.name)
        for table in STAR_TABLES
    )


def append_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Append the staged facts to a warehouse copy by column name, without validation, and return the full table."""
    warehouse = copy_warehouse(spark, folder)
    with warehouse.change() as txn:
        txn.append(FACTS, read_table(spark, folder, STAGED_FACTS))
    return warehouse.read(FACTS)


def scan_table_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Read only the `currency_id` and `short_code` columns of the currency dimension."""
    return read_star(spark, folder).currencies.select("currency_id", "short_code")


def project_rename(spark: SparkSession, folder: str) -> DataFrame:
    """Select each fact's rate with its short code aliased to `currency_code`, as used in reports."""
    star = read_star(spark, folder)
    return star.with_codes(star.facts).select(
        "fact_id", "currency_code", "rate", "base_currency"
    )


def star_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join the facts to the dimensions to add the date, currency code and currency name."""
    return upkeep.denormalise_rates(read_star(spark, folder))


def filter_by_code(spark: SparkSession, folder: str, code: str = "EUR") -> DataFrame:
    """Return the facts for the given currency code."""
    return reports.facts_of_currency(read_star(spark, folder), code)


def filter_latest_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return the facts for the latest loaded date."""
    return reports.facts_of_latest_day(read_star(spark, folder))


def self_join_same_day(
    spark: SparkSession, folder: str, left_code: str = "EUR", right_code: str = "GBP"
) -> DataFrame:
    """Join the facts for two currencies on base currency and date."""
    return reports.same_day_pairs(read_star(spark, folder), left_code, right_code)


def rate_ratio(
    spark: SparkSession, folder: str, left_code: str = "EUR", right_code: str = "GBP"
) -> DataFrame:
    """Compute the rate ratio for each pair of facts from `self_join_same_day`."""
    return self_join_same_day(spark, folder, left_code, right_code).select(
        "fact_id_1", "fact_id_2", cross_ratio()
    )


def sort_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Sort the facts by rate in descending order, with nulls last."""
    return read_star(spark, folder).facts.orderBy(desc_nulls_last("rate"), "fact_id")


def count_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows in the fact table."""
    return reports.row_count(read_star(spark, folder).facts)


def union_all_labelled(spark: SparkSession, folder: str) -> DataFrame:
    """Union the stored and staged facts, labelling each row with its source table name."""
    return union_by_name(
        with_labels(
            read_table(spark, folder, table).select(*FACTS.columns),
            table_name=table.name,
        )
        for table in (FACTS, STAGED_FACTS)
    )


def group_rate_range(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the rate range (max minus min) for each currency pair."""
    return reports.rate_ranges(read_star(spark, folder))


def top_k(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Return the `k` widest rate ranges across the warehouse."""
    return reports.widest_ranges_overall(read_star(spark, folder), k)


def _read_documents(spark: SparkSession, folder: str, clock: Clock) -> DataFrame:
    return snapshots.parse_documents(
        read_table(spark, folder, SNAPSHOT_RESPONSES), clock
    )


def _read_staged_quotes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, STAGED_QUOTES)
