"""Reports on warehouse completeness and provider reliability."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, isnull, when

from ratehouse.clock import Clock
from ratehouse.functions.dates import grain
from ratehouse.functions.rates import is_usable
from ratehouse.operators import constraints
from ratehouse.operators.quotes import find_duplicate_quotes, filter_unknown_quotes
from ratehouse.operators.shapes import with_labels, union_by_name
from ratehouse.operators.snapshots import REQUEST_KEY
from ratehouse.schemas import DIM_DATE, FACTS, STAR_TABLES
from ratehouse.star import StarSchema


def get_load_progress(star: StarSchema, clock: Clock) -> DataFrame:
    """Return each base's load progress and lag in days. Facts with a null base are grouped into one row."""
    daily_counts = star.facts.groupBy("base_currency", "date_id").agg(
        expr("count(*) AS facts"), expr("max(fact_id) AS last_id")
    )
    return (
        star.with_dates(daily_counts)
        .groupBy("base_currency")
        .agg(
            expr("min(date) AS first_date"),
            expr("max(date) AS last_date"),
            expr("count(*) AS loaded_days"),
            expr("sum(facts) AS fact_count"),
            expr("max(last_id) AS max_fact_id"),
            expr(
                f"greatest(datediff(DATE '{clock.yesterday}', max(date)), 0) AS days_behind"
            ),
        )
    )


def find_missing_date_ranges(star: StarSchema) -> DataFrame:
    """Find gaps between each base's first and last loaded dates. Only a backfill requests these dates again."""
    loaded_dates = star.stored_days().where("base_currency IS NOT NULL")
    with_next_date = loaded_dates.selectExpr(
        "*", "lead(date) OVER (PARTITION BY base_currency ORDER BY date) AS next_date"
    )
    return with_next_date.where("datediff(next_date, date) > 1").selectExpr(
        "base_currency",
        "date_add(date, 1) AS gap_start",
        "date_sub(next_date, 1) AS gap_end",
        "datediff(next_date, date) - 1 AS missing_days",
    )


def currency_coverage(star: StarSchema) -> DataFrame:
    """Report each currency's date coverage and number of bases. `status` is current, lapsed or never."""
    quote_stats = (
        star.dated_facts()
        .groupBy("currency_id")
        .agg(
            expr("count(*) AS fact_count"),
            expr("count(DISTINCT date) AS quoted_days"),
            expr("count(DISTINCT base_currency) AS bases"),
            expr("min(date) AS first_date"),
            expr("max(date) AS last_date"),
        )
    )
    coverage = star.currencies.select("currency_id", "short_code").join(
        quote_stats, "currency_id", "left"
    )
    status = when(isnull("last_date"), "never").when(
        col("last_date") == star.latest_date(), "current"
    )
    return coverage.fillna(0, ["fact_count", "quoted_days", "bases"]).withColumn(
        "status", status.otherwise("lapsed")
    )


def calendar_rollup(star: StarSchema) -> DataFrame:
    """Summarise the volume and quality of stored rates by month, by year and overall, with exact distinct counts.

    A single pass pre-aggregates each month's facts by date, by currency and by base before the rollup. Each fact
    appears in all three grouping sets, so totals use only the date set to avoid overcounting.
    """
    month_key = ["year", "month"]
    dimensions = ["date", "currency_id", "base_currency"]
    facts = star.dated_facts().withColumn("usable", is_usable())
    monthly_counts = facts.groupingSets(
        [[*month_key, name] for name in dimensions], *month_key, *dimensions
    ).agg(expr("count(*) AS facts"), expr("count(*) - count_if(usable) AS unusable"))
    rollup_counts = monthly_counts.groupingSets(
        [[*month_key, *dimensions], ["year", *dimensions], dimensions],
        *month_key,
        *dimensions,
    ).agg(expr("sum(facts) AS facts"), expr("sum(unusable) AS unusable"))
    # An all-null row does not affect the counts, but ensures a grand total row even when the warehouse is empty.
    null_row = star.facts.sparkSession.range(1, numPartitions=1).select()
    totals = (
        rollup_counts.unionByName(null_row, allowMissingColumns=True)
        .groupBy(*month_key)
        .agg(
            expr("sum(if(date IS NULL, 0, facts)) AS fact_count"),
            expr("count(date) AS loaded_days"),
            expr("count(currency_id) AS currencies"),
            expr("count(base_currency) AS bases"),
            expr("sum(if(date IS NULL, 0, unusable)) AS unusable_rates"),
        )
    )
    return totals.select(grain(), "*")


def audit(star: StarSchema) -> DataFrame:
    """Count violations of declared constraints and unenforced data quality rules in each stored table.

    The quality rules require one fact per base, date and currency, usable rates, catalogued bases, and dates that
    have facts and correct date parts. Rules with no violations are omitted.
    """
    facts, dates = star.facts, star.dates
    constraint_violations = (
        constraints.violations(table, star.read(table), None, star.read)
        for table in STAR_TABLES
    )
    bases = facts.selectExpr("base_currency AS currency_code").distinct()
    quality_checks = [
        (FACTS, "one_per_day", "fact_id", find_duplicate_quotes(facts)),
        (FACTS, "usable", "rate", facts.where(~is_usable().eqNullSafe(True))),
        (
            FACTS,
            "catalogued",
            "base_currency",
            filter_unknown_quotes(bases, star.currencies),
        ),
        (
            DIM_DATE,
            "has_facts",
            "date_id",
            dates.join(facts.select("date_id").distinct(), "date_id", "left_anti"),
        ),
        (
            DIM_DATE,
            "parts_agree",
            "date",
            dates.where("(year, month, day) != (year(date), month(date), day(date))"),
        ),
    ]
    group_cols = ["table_name", "rule", "column_name"]
    quality_violations = (
        with_labels(df, table_name=table.name, rule=rule, column_name=name)
        for table, rule, name, df in quality_checks
    )
    findings = union_by_name(
        df.select(*group_cols) for df in (*constraint_violations, *quality_violations)
    )
    return findings.groupBy(*group_cols).agg(expr("count(*) AS findings"))


def fetch_reliability(responses: DataFrame) -> DataFrame:
    """Report attempts, failures, retried days, days with no successful fetch, and the most common error per base."""
    attempts = responses.select("response_id", *REQUEST_KEY, "error").distinct()
    # Aggregate each base by date and by error in a single pass; rows grouped by error have a null date.
    attempt_counts = (
        attempts.withColumn("failed", isnotnull("error"))
        .groupingSets([REQUEST_KEY, ["requested_base", "error"]], *REQUEST_KEY, "error")
        .agg(expr("count(*) AS tries"), expr("count_if(failed) AS failed"))
    )
    date_filter = "FILTER (WHERE requested_date IS NOT NULL)"
    return attempt_counts.groupBy("requested_base").agg(
        expr(f"sum(tries) {date_filter} AS attempts"),
        expr(f"sum(failed) {date_filter} AS failures"),
        expr("count(requested_date) AS requested_days"),
        expr(f"count_if(tries > 1) {date_filter} AS retried_days"),
        expr(f"count_if(tries = failed) {date_filter} AS lost_days"),
        expr(
            "min_by(error, struct(-tries, error)) FILTER (WHERE error IS NOT NULL) AS top_error"
        ),
    )
