"""Trip validation rules.

Rules are named predicates, so the silver filter, the quarantine and the audits share one definition. A row
passes a rule only if the predicate is true: null, NaN and infinite values fail.
"""

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from meterlake.functions.expressions import all_of, literal
from meterlake.functions.features import duration_minutes, speed_mph
from meterlake.functions.numeric import INFINITY
from meterlake.schemas import DROPOFF, PICKUP

# Valid codes that a meter may report.
PAYMENT_CODES = (1, 2, 3, 4, 5, 6)
RATE_CODES = (1, 2, 3, 4, 5, 6)


@dataclass(frozen=True)
class Period:
    """A date range, inclusive of both ends."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"a period cannot end ({self.last}) before it starts ({self.first})"
            )

    @classmethod
    def year(cls, year: int) -> "Period":
        """Return the period covering one calendar year."""
        return cls(date(year, 1, 1), date(year, 12, 31))

    @classmethod
    def month(cls, year: int, month: int) -> "Period":
        """Return the period covering one calendar month."""
        next_month_start = date(year + month // 12, month % 12 + 1, 1)
        return cls(date(year, month, 1), next_month_start - timedelta(days=1))

    @property
    def days(self) -> int:
        return (self.last - self.first).days + 1

    def holds(self, timestamp: str = PICKUP) -> str:
        """Build a filter for timestamps in the period, in a form that supports Parquet predicate pushdown."""
        start = datetime.combine(self.first, time())
        return f"({timestamp} >= {literal(start)} AND {timestamp} < {literal(start + timedelta(days=self.days))})"


@dataclass(frozen=True)
class TripRules:
    """Validation thresholds for trips. Only the passenger limit is inclusive.

    ``period`` also rejects pickups outside its date range. Set it when the input spans multiple years, because
    the gold tables key on month number without the year.
    """

    max_distance: float = 500
    max_total: float = 2000
    max_passengers: int = 8
    max_minutes: float = 180
    max_speed: float = 150
    period: Period | None = None

    @property
    def cleaning(self) -> dict[str, str]:
        """Rules on the raw columns. They are simple comparisons, so they are pushed down to the Parquet scan."""
        rules = {
            "fare": f"fare_amount > 0 AND fare_amount < {INFINITY}",
            "distance": f"trip_distance > 0 AND trip_distance < {literal(self.max_distance)}",
            "total": f"total_amount > 0 AND total_amount < {literal(self.max_total)}",
            "passengers": f"passenger_count >= 1 AND passenger_count <= {self.max_passengers}",
            "times": f"{DROPOFF} > {PICKUP}",
            "zones": "pulocationid IS NOT NULL AND dolocationid IS NOT NULL",
        }
        return rules | ({"period": self.period.holds()} if self.period else {})

    @property
    def plausibility(self) -> dict[str, str]:
        """Rules on the derived duration and speed."""
        minutes = duration_minutes()
        return {
            "duration": f"{minutes} > 0 AND {minutes} < {literal(self.max_minutes)}",
            "speed": f"{speed_mph('trip_distance', minutes)} < {literal(self.max_speed)}",
        }

    @property
    def is_clean(self) -> str:
        return all_of(self.cleaning.values())

    @property
    def is_plausible(self) -> str:
        return all_of(self.plausibility.values())

    @property
    def is_valid(self) -> str:
        return f"({self.is_clean} AND {self.is_plausible})"


STANDARD_RULES = TripRules()
