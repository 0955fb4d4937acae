"""Pipeline configuration: thresholds, calendar range and custom data quality checks."""

from dataclasses import dataclass
from datetime import date, timedelta

from tripmill.months import month_range


@dataclass(frozen=True)
class Rule:
    """Validation rule that rejects a trip with reason `name` when `condition` is true.

    The condition is a SQL predicate over the staged columns.
    """

    name: str
    condition: str


@dataclass(frozen=True)
class ShareGate:
    """Quality gate that fails a month if at least `max_pct` percent of trips match `condition`.

    The condition is a SQL predicate over the enriched columns and the boolean columns
    `pickup_zone_known` and `dropoff_zone_known`.
    """

    name: str
    condition: str
    max_pct: float


@dataclass(frozen=True)
class Settings:
    """Settings for a pipeline run. `calendar_start` is inclusive and `calendar_end` is exclusive.

    If `min_day_share` is set, a month fails when any day has less than that fraction of a full
    day's row count.
    """

    max_trip_distance_miles: float = 100
    max_trip_duration_min: float = 180
    max_rejected_pct: float = 10
    min_day_share: float | None = None
    calendar_start: date = date(2025, 1, 1)
    calendar_end: date = date(2025, 4, 1)
    extra_rules: tuple[Rule, ...] = ()
    extra_gates: tuple[ShareGate, ...] = ()

    @property
    def calendar_months(self) -> list[date]:
        """The months that overlap the calendar range."""
        return month_range(self.calendar_start, self.calendar_end - timedelta(days=1))


DEFAULT_SETTINGS = Settings()
