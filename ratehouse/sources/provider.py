"""HTTP client for an exchange rate provider's API, called from executors under a shared rate limit."""

import math
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from http.client import HTTPException
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ratehouse.operators.keys import with_row_number
from ratehouse.operators.snapshots import REQUEST_KEY
from ratehouse.schemas import CATALOG_RESPONSES, SNAPSHOT_RESPONSES

# Request timeout, too many requests, and server errors that are usually transient.
RETRYABLE_STATUSES = (408, 429, 500, 502, 503, 504)

# Errors that indicate a missing document, from either the API or a directory used in its place.
NOT_FOUND_ERRORS = ("http 404", "FileNotFoundError")

# Limits how many response bodies a task holds in memory at once.
REQUESTS_PER_BATCH = 256

RESPONSE_SCHEMA = pa.schema(
    {
        "response_id": pa.int64(),
        "requested_base": pa.string(),
        "requested_date": pa.date32(),
        "fetched_at": pa.timestamp("us", "UTC"),
        "body": pa.string(),
        "error": pa.string(),
    }
)

PAGE_SCHEMA = pa.schema(
    {
        "response_id": pa.int64(),
        "fetch_date": pa.date32(),
        "body": pa.string(),
        "error": pa.string(),
    }
)


class ProviderError(Exception):
    """Raised when the provider is unusable, for example because it rejects the access key."""


class Attempt(NamedTuple):
    """The result of one request attempt: the time it was sent and either the response body or the error."""

    fetched_at: datetime
    body: str | None
    error: str | None


def download_text(url: str, timeout_seconds: float) -> str:
    """Send a GET request and return the decoded body. Raise `HTTPError` for a status of 400 or above."""
    with urlopen(url, timeout=timeout_seconds) as response:
        return response.read().decode("utf-8-sig", errors="replace")


@dataclass(frozen=True)
class Provider:
    """Connection settings for a provider.

    The URLs are templates, and both may use `{key}`. `snapshot_url` takes `{base}` and `{date}`; a paginated
    `catalog_url` takes a 1-based `{page}`. At the full request rate, responses are written to the landing zone every
    `landing_seconds`, which bounds the work lost on failure.
    """

    snapshot_url: str
    catalog_url: str
    access_key: str = field(default="", repr=False)
    requests_per_second: float = 10.0
    connections: int = 8
    attempts: int = 3
    retry_seconds: float = 1.0
    timeout_seconds: float = 30.0
    landing_seconds: float = 300.0
    download: Callable[[str, float], str] = download_text


class RateLimitedClient:
    """Client throttled to one task's share of the rate limit. Retries also count against the limit."""

    def __init__(self, provider: Provider):
        self._provider = provider
        self._interval = provider.connections / provider.requests_per_second
        # Delay the first request, since the previous task may have only just sent its last one.
        self._next_turn = time.monotonic() + self._interval

    def request(self, url_template: str, **params: str) -> Iterator[Attempt]:
        """Request a document, yielding each attempt until success, a non-retryable error or the attempt limit."""
        provider = self._provider
        params = {**params, "key": provider.access_key}
        url = url_template.format(
            **{name: quote(value, safe="") for name, value in params.items()}
        )
        for attempt in range(provider.attempts):
            self._wait_for_turn()
            sent_at = datetime.now(UTC)
            try:
                body = provider.download(url, provider.timeout_seconds)
            except (OSError, HTTPException, ValueError) as exc:
                yield Attempt(sent_at, None, _describe_failure(exc))
                if isinstance(exc, HTTPError) and exc.code not in RETRYABLE_STATUSES:
                    return
                backoff_seconds = max(
                    provider.retry_seconds * 2**attempt, _parse_retry_after(exc)
                )
                self._next_turn = max(
                    self._next_turn, time.monotonic() + backoff_seconds
                )
            else:
                yield Attempt(sent_at, self._without_key(body), None)
                return

    def _wait_for_turn(self) -> None:
        if (wait_seconds := self._next_turn - time.monotonic()) > 0:
            time.sleep(wait_seconds)
        self._next_turn = time.monotonic() + self._interval

    def _without_key(self, body: str) -> str:
        """Redact the access key, since some services echo the request in the response."""
        key = self._provider.access_key
        return (
            body.replace(key, "***").replace(quote(key, safe=""), "***")
            if key
            else body
        )


def fetch_snapshots(
    requests_df: DataFrame, provider: Provider, id_offset: int = 0
) -> Iterator[DataFrame]:
    """Fetch each (`requested_base`, `requested_date`), with one row per attempt and unique ids above `id_offset`.

    Yields one DataFrame per date range, earliest first, each with `provider.connections` partitions.
    Every action on a DataFrame calls the provider again, so write it to the landing zone once and read it from there.
    """

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = RateLimitedClient(provider)

        def fetch_rows(
            number: int, requested_base: str, requested_date: date
        ) -> Iterator[dict]:
            attempts = client.request(
                provider.snapshot_url,
                base=requested_base,
                date=requested_date.isoformat(),
            )
            for response_id, attempt in enumerate(
                attempts, start=id_offset + (number - 1) * provider.attempts + 1
            ):
                values = (response_id, requested_base, requested_date, *attempt)
                yield dict(zip(RESPONSE_SCHEMA.names, values, strict=True))

        for batch in batches:
            for start in range(0, batch.num_rows, REQUESTS_PER_BATCH):
                reqs = batch.slice(start, REQUESTS_PER_BATCH).to_pylist()
                yield pa.RecordBatch.from_pylist(
                    [row for req in reqs for row in fetch_rows(**req)], RESPONSE_SCHEMA
                )

    numbered_df = with_row_number(
        requests_df.select(*REQUEST_KEY), ["requested_date", "requested_base"], "number"
    )
    chunk_size = math.ceil(provider.landing_seconds * provider.requests_per_second)
    for offset in range(0, numbered_df.count(), chunk_size):
        chunk_df = numbered_df.where(
            f"number BETWEEN {offset + 1} AND {offset + chunk_size}"
        )
        partitioned_df = chunk_df.repartition(
            provider.connections, "number"
        ).sortWithinPartitions("number")
        yield partitioned_df.mapInArrow(fetch_partition, SNAPSHOT_RESPONSES.ddl)


def fetch_pages(
    spark: SparkSession,
    provider: Provider,
    fetch_date: date,
    pages: range,
    id_offset: int,
) -> DataFrame:
    """Fetch catalog pages, keeping the last attempt for each. Its id is `id_offset` plus the page number."""

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = RateLimitedClient(provider)
        for batch in batches:
            for page in batch["id"].to_pylist():
                *_, last = client.request(provider.catalog_url, page=str(page))
                row = {
                    "response_id": id_offset + page,
                    "fetch_date": fetch_date,
                    "body": last.body,
                    "error": last.error,
                }
                yield pa.RecordBatch.from_pylist([row], PAGE_SCHEMA)

    pages_df = spark.range(
        pages.start, pages.stop, numPartitions=min(provider.connections, len(pages))
    )
    return pages_df.mapInArrow(fetch_partition, CATALOG_RESPONSES.ddl)


def check_access(provider: Provider) -> None:
    """Request the first catalog page and raise `ProviderError` if it fails."""
    *_, last = RateLimitedClient(provider).request(provider.catalog_url, page="1")
    if last.error:
        raise ProviderError(
            f"The provider cannot be reached or refuses the access key: {last.error}"
        )


def _describe_failure(exc: Exception) -> str:
    """Return a short error label. The exception message is omitted, as it may contain the URL and access key."""
    if isinstance(exc, HTTPError):
        return f"http {exc.code}"
    reason = getattr(exc, "reason", None)
    cause = reason if isinstance(reason, Exception) else exc
    if isinstance(cause, TimeoutError):
        return "timeout"
    if isinstance(cause, ConnectionResetError):
        return "connection reset"
    return type(cause).__name__


def _parse_retry_after(exc: Exception) -> float:
    """Return the Retry-After header in seconds, or 0 if it is missing or not a whole number."""
    seconds = (getattr(exc, "headers", None) or {}).get("Retry-After", "")
    return float(seconds) if seconds.isdecimal() else 0.0
