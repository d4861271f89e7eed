"""Parse the provider's raw daily documents into quotes, with a rejection reason for each that cannot be loaded."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    from_json,
    isnotnull,
    lit,
    min_by,
    struct,
    transform,
    when,
)

from ratehouse.clock import Clock
from ratehouse.functions.dates import day_range, parse_iso_date
from ratehouse.functions.json_values import (
    STRICT_JSON_OPTIONS,
    distinct_entries,
    is_json_object,
    parse_json_number,
    typed_value,
    escape_overflow_strings,
)
from ratehouse.operators.joins import lookup, not_matching
from ratehouse.operators.quotes import BASE_DATE_KEY, filter_known_quotes
from ratehouse.operators.shapes import ensure_min_parallelism, repartition_for_fanout
from ratehouse.scratch import Materializer, materialize_as_table

# Rates are read as strings because one quoted number would otherwise null out the whole map. Variant columns preserve
# the JSON type of a value, which distinguishes the string "5" from the number 5.
DOCUMENT_SCHEMA = (
    "base variant, date string, timestamp variant, rates map<string, string>"
)

REQUEST_KEY = ["requested_base", "requested_date"]
RESPONSE_COLUMNS = ["response_id", *REQUEST_KEY, "body", "error", "arrival"]

# Precedence among valid documents for the same base and date: the first in ascending order is loaded. A source whose
# ids do not increase over time adds an `arrival` column to its responses; otherwise it defaults to `response_id`.
REQUEST_ORDER = ("requested_date", "arrival")
ARRIVAL_ORDER = ("arrival",)


def deduplicate_responses(
    responses: DataFrame, materializer: Materializer = materialize_as_table
) -> DataFrame:
    """Deduplicate by `response_id`. Duplicates are detected from ids alone, so only their bodies need to be shuffled.

    The duplicate ids are materialized so that Spark has accurate size statistics when deciding whether to broadcast.
    """
    duplicate_ids = materializer(
        responses.groupBy("response_id")
        .count()
        .where("count > 1")
        .select("response_id")
    )
    deduplicated = lookup(
        responses, duplicate_ids, ["response_id"], "left_semi"
    ).dropDuplicates(["response_id"])
    return lookup(responses, duplicate_ids, ["response_id"], "left_anti").unionByName(
        deduplicated
    )


def extract_fields(
    responses: DataFrame, materializer: Materializer = materialize_as_table
) -> DataFrame:
    """Extract the raw top-level document fields from each distinct response.

    `fault` is `fetch_failed`, `malformed_json` or `no_rates` when there is nothing to extract, and null otherwise.
    """
    if "arrival" not in responses.columns:
        responses = responses.withColumn("arrival", col("response_id"))
    deduplicated = ensure_min_parallelism(
        deduplicate_responses(responses.select(*RESPONSE_COLUMNS), materializer),
        "response_id",
    )
    fields = from_json(
        expr(escape_overflow_strings("body")), DOCUMENT_SCHEMA, STRICT_JSON_OPTIONS
    )
    document = when(is_json_object("if(error IS NULL, body, NULL)"), fields)
    # Wrapping the parse in a generator evaluates it once; in a projection it would be re-evaluated for every filter.
    parsed = deduplicated.withColumn("document", explode(array(document)))
    return parsed.select(
        *RESPONSE_COLUMNS,
        expr("""
            CASE WHEN error IS NOT NULL OR body IS NULL THEN 'fetch_failed'
                 WHEN document IS NULL THEN 'malformed_json'
                 WHEN document.rates IS NULL OR size(document.rates) = 0 THEN 'no_rates'
            END AS fault"""),
        typed_value("document.base", "string").alias("base_currency"),
        expr("document.date AS date_text"),
        typed_value("document.timestamp", "bigint").alias("stated_timestamp"),
        "document.rates",
    )


def parse_documents(
    responses: DataFrame,
    clock: Clock,
    materializer: Materializer = materialize_as_table,
) -> DataFrame:
    """Parse each distinct response into its base currency, date, timestamp, `quotes` and `fault`, if any.

    A missing date defaults to the requested date, and an unparseable one is flagged as `bad_date`. A missing or zero
    timestamp defaults to the current time. `unreadable_codes` lists codes whose value is neither null nor numeric.
    """
    quotes = transform(
        distinct_entries("rates"),
        lambda entry: struct(
            entry["key"].alias("currency_code"),
            parse_json_number(entry["value"]).alias("rate"),
            isnotnull(entry["value"]).alias("stated"),
        ),
    )
    fields = extract_fields(responses, materializer).withColumns(
        {"date": parse_iso_date("date_text", "requested_date"), "quotes": quotes}
    )
    return fields.selectExpr(
        *RESPONSE_COLUMNS,
        "coalesce(fault, if(date IS NULL, 'bad_date', NULL)) AS fault",
        "base_currency",
        "date",
        f"coalesce(nullif(stated_timestamp, 0), {clock.epoch_seconds}L) AS timestamp",
        "quotes",
        "filter(quotes, quote -> quote.stated AND quote.rate IS NULL).currency_code AS unreadable_codes",
    )


def explode_quotes(documents: DataFrame) -> DataFrame:
    """Explode each valid document into one row per quote, with its position in the document as `pos`.

    `is_unreadable` distinguishes a non-numeric value from an explicit null.
    """
    header_columns = ["base_currency", "date", "timestamp"]
    entries = documents.where("fault IS NULL").selectExpr(
        "response_id", "posexplode(quotes) AS (pos, quote)", *header_columns
    )
    is_unreadable = "quote.stated AND quote.rate IS NULL AS is_unreadable"
    return entries.selectExpr(
        "response_id",
        "pos",
        "quote.currency_code",
        "quote.rate",
        *header_columns,
        is_unreadable,
    )


def with_rate_faults(documents: DataFrame, currencies: DataFrame) -> DataFrame:
    """Flag documents with an unparseable rate for a known code as `bad_rate`; unknown codes are never loaded."""
    unreadable = documents.selectExpr(
        "response_id", "explode(unreadable_codes) AS currency_code"
    )
    rate_faults = (
        filter_known_quotes(unreadable, currencies)
        .selectExpr("response_id", "'bad_rate' AS rate_fault")
        .distinct()
    )
    flagged = documents.join(rate_faults, "response_id", "left")
    return flagged.withColumn("fault", coalesce("fault", "rate_fault")).drop(
        "rate_fault"
    )


def get_first_document_per_day(
    documents: DataFrame,
    columns: Sequence[str],
    precedence: Sequence[str] = REQUEST_ORDER,
) -> DataFrame:
    """Return the `columns` of the first valid document per base currency and date, ordered by `precedence`."""
    first_document = min_by(struct(*columns), struct(*precedence)).alias("first")
    return (
        documents.where("fault IS NULL")
        .groupBy(*BASE_DATE_KEY)
        .agg(first_document)
        .select(*BASE_DATE_KEY, "first.*")
    )


def find_rejections(
    documents: DataFrame,
    currencies: DataFrame,
    loaded_days: DataFrame,
    precedence: Sequence[str] = REQUEST_ORDER,
) -> DataFrame:
    """Return (`response_id`, `reason`) for every rejected document.

    A valid document is a `duplicate_date` if its base and date are in `loaded_days` or another takes precedence.
    """
    validated = with_rate_faults(documents, currencies)
    accepted = not_matching(
        get_first_document_per_day(validated, ["response_id"], precedence),
        loaded_days,
        BASE_DATE_KEY,
    )
    rejected = validated.join(accepted, "response_id", "left_anti")
    return rejected.selectExpr(
        "response_id", "coalesce(fault, 'duplicate_date') AS reason"
    )


def resolve_daily_responses(
    responses: DataFrame, bases: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return a body or an error for each of the `bases` on every day from `start_date` through `end_date`.

    The body comes from the earliest successful response. If there is none, `error` is the latest error or `missing`.
    """
    resolved = responses.groupBy(*REQUEST_KEY).agg(
        expr(
            "min_by(body, response_id) FILTER (WHERE error IS NULL AND body IS NOT NULL) AS body"
        ),
        expr("max_by(error, response_id) FILTER (WHERE error IS NOT NULL) AS error"),
    )
    days = day_range(lit(start_date), lit(end_date))
    expected_requests = repartition_for_fanout(bases, "requested_base").withColumn(
        "requested_date", explode(days)
    )
    return expected_requests.join(resolved, REQUEST_KEY, "left").selectExpr(
        *REQUEST_KEY,
        "body",
        "if(body IS NULL, coalesce(error, 'missing'), NULL) AS error",
    )
