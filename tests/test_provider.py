"""Tests for fetching, using local files and stubs instead of a web service."""

import time
from dataclasses import replace
from urllib.error import HTTPError, URLError

import pytest
from ratehouse.plans.fetching import fetch, get_high_water_marks, find_pending_days
from ratehouse.sources.landing import LandingZone
from ratehouse.sources.provider import RateLimitedClient, Provider, ProviderError
from tests.building import CLOCK, day, make_star, collect_sorted

# Dummy key for these tests; not a real credential.
ACCESS_KEY = "made up/key"


def make_stub_provider(*responses: str | Exception, **overrides) -> Provider:
    response_iter = iter(responses)

    def download(url: str, _timeout_seconds: float) -> str:
        response = next(response_iter)
        if isinstance(response, Exception):
            raise response
        return response.format(url=url)

    provider = Provider(
        "test:{base}?key={key}",
        "",
        ACCESS_KEY,
        requests_per_second=1e6,
        retry_seconds=0,
        download=download,
    )
    return replace(provider, **overrides)


def attempts(provider: Provider) -> list[tuple]:
    return [
        attempt[1:]
        for attempt in RateLimitedClient(provider).request(
            provider.snapshot_url, base="A&B"
        )
    ]


@pytest.fixture
def requests(spark):
    """Return the pending USD requests for days 2 to 5."""
    return find_pending_days(
        get_high_water_marks(make_star(spark, [(1, "USD", "EUR", 1.0)])), CLOCK
    )


def make_http_error(status: int, **headers: str) -> HTTPError:
    return HTTPError(f"test:?key={ACCESS_KEY}", status, ACCESS_KEY, headers, None)


def test_retries_transient_errors_and_redacts_access_key():
    provider = make_stub_provider(
        make_http_error(429), URLError(TimeoutError(ACCESS_KEY)), "{url} " + ACCESS_KEY
    )
    assert attempts(provider) == [
        (None, "http 429"),
        (None, "timeout"),
        ("test:A%26B?key=*** ***", None),
    ]
    assert ACCESS_KEY not in repr(provider)


def test_stops_retrying_on_permanent_error_or_max_attempts():
    assert attempts(make_stub_provider(make_http_error(401), "unused")) == [
        (None, "http 401")
    ]
    assert (
        attempts(make_stub_provider(*[ConnectionResetError()] * 9))
        == [(None, "connection reset")] * 3
    )


def test_respects_retry_after_header(monkeypatch):
    sleep_durations = []
    monkeypatch.setattr(time, "sleep", sleep_durations.append)
    attempts(make_stub_provider(make_http_error(429, **{"Retry-After": "30"}), "fine"))
    assert sleep_durations == [pytest.approx(30, abs=1)]


def test_invalid_access_key_fails_before_requesting_snapshots(
    spark, tmp_path, requests
):
    landing = LandingZone(spark, str(tmp_path))
    with pytest.raises(ProviderError, match="http 401"):
        fetch(requests, make_stub_provider(make_http_error(401)), landing, CLOCK)
    assert landing.snapshots().isEmpty()


def test_resumed_fetch_requests_only_remaining_days(spark, tmp_path, requests):
    def make_provider(failure_date: object) -> Provider:
        def download(url: str, _timeout_seconds: float) -> str:
            if url == str(failure_date):
                raise RuntimeError("the machine is lost")
            with (tmp_path / "asked").open("a") as request_log:
                print(url, file=request_log)
            return "{}"

        return Provider(
            "{date}",
            "",
            requests_per_second=1000,
            landing_seconds=0.002,
            connections=1,
            download=download,
        )

    landing = LandingZone(spark, str(tmp_path / "landing"))
    with pytest.raises(Exception, match="the machine is lost"):
        fetch(requests, make_provider(failure_date=day(4)), landing, CLOCK)
    assert collect_sorted(landing.snapshots(), "requested_date") == [
        (day(2),),
        (day(3),),
    ]
    assert collect_sorted(
        fetch(requests, make_provider(failure_date=None), landing, CLOCK),
        "requested_date",
    ) == [(day(4),), (day(5),)]
    assert (tmp_path / "asked").read_text().split() == [
        str(day(day_number)) for day_number in (2, 3, 4, 5)
    ]
