"""Row-level trip features. All are defined for invalid trips too."""

from meterlake.functions.clock import clock_seconds, seconds_between
from meterlake.functions.expressions import code_to_label, literal, is_in
from meterlake.functions.numeric import finite
from meterlake.schemas import DROPOFF, PICKUP

# Inclusive pickup hour range for each part of the day; all other hours are night.
DAY_PARTS = {"morning": (6, 11), "afternoon": (12, 16), "evening": (17, 20)}
NIGHT = "night"

# ``dayofweek`` values for Sunday and Saturday.
WEEKEND_DAYS = (1, 7)

# Labels for the meter's payment codes.
PAYMENT_LABELS = {1: "Credit Card", 2: "Cash", 3: "No Charge", 4: "Dispute"}
UNKNOWN = "Unknown"

PICKUP_DATE = f"date({PICKUP})"
PICKUP_SECOND = clock_seconds(PICKUP)
DROPOFF_SECOND = clock_seconds(DROPOFF)
TRIP_SECONDS = seconds_between(PICKUP, DROPOFF)

# Pickup hour bucket of a silver row: 0-23 on weekdays and 24-47 on weekends.
HOUR_SLOT = "(if(is_weekend, 24, 0) + pickup_hour)"

# Directed and undirected route keys, each packing a trip's two 32-bit zone ids into one bigint.
ROUTE_KEY = "(shiftleft(bigint(pulocationid), 32) | (dolocationid & 4294967295))"
UNDIRECTED_ROUTE_KEY = f"least({ROUTE_KEY}, shiftleft(bigint(dolocationid), 32) | (pulocationid & 4294967295))"


def duration_minutes(pickup: str = PICKUP, dropoff: str = DROPOFF) -> str:
    """Return the wall-clock duration in minutes, unrounded and possibly negative."""
    return f"({seconds_between(pickup, dropoff)} / 60)"


def speed_mph(distance: str, minutes: str) -> str:
    """Return the average speed in mph, or null if the duration is not positive."""
    return f"try_divide({finite(distance)}, greatest({minutes}, 0) / 60)"


def time_of_day(hour: str) -> str:
    """Map an hour to its time-of-day label. Unknown hours default to night."""
    cases = " ".join(
        f"WHEN {hour} >= {first_hour} AND {hour} <= {last_hour} THEN {literal(label)}"
        for label, (first_hour, last_hour) in DAY_PARTS.items()
    )
    return f"CASE {cases} ELSE {literal(NIGHT)} END"


def is_weekend(day_of_week: str) -> str:
    """Build a predicate that is true on Saturday and Sunday, and false on other or unknown days."""
    return f"coalesce({is_in(day_of_week, WEEKEND_DAYS)}, false)"


def fare_per_mile(fare: str, distance: str) -> str:
    """Return the unrounded fare per mile, or null if the distance is not positive."""
    return f"if({finite(distance)} > 0, try_divide({finite(fare)}, {distance}), NULL)"


def tip_percentage(tip: str, fare: str) -> str:
    """Return the tip as an unrounded percentage of the fare, or 0 if the fare is not positive."""
    return f"if({finite(fare)} > 0, try_divide({finite(tip)}, {fare}) * 100, 0D)"


def payment_label(code: str) -> str:
    """Map a payment code to its label, or 'Unknown' if the code is null or unmapped."""
    return code_to_label(code, PAYMENT_LABELS, otherwise=UNKNOWN)
