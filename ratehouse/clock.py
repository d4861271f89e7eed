"""The fixed reference time used throughout a run."""

from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

# The first day for which the provider has rates.
HISTORY_START = date(1996, 1, 1)


@dataclass(frozen=True)
class Clock:
    """A fixed timestamp with second precision, so that a retried task or run sees the same "now"."""

    epoch_seconds: int

    @classmethod
    def now(cls) -> "Clock":
        return cls(int(datetime.now(UTC).timestamp()))

    @classmethod
    def at(cls, iso_timestamp: str) -> "Clock":
        """Create a clock from an ISO 8601 string, assuming UTC if it has no offset."""
        instant = datetime.fromisoformat(iso_timestamp)
        return cls(int(instant.replace(tzinfo=instant.tzinfo or UTC).timestamp()))

    @property
    def today(self) -> date:
        return datetime.fromtimestamp(self.epoch_seconds, UTC).date()

    @property
    def yesterday(self) -> date:
        """The last day whose rates are final."""
        return self.today - timedelta(days=1)
