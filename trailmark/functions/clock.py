"""UTC helpers for epoch milliseconds. Integer arithmetic keeps results independent of the session time zone."""

from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from trailmark.functions.columns import ColumnOrName, as_column, floor_div

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

DAY_PARTITION_COLUMNS = ("year", "month", "day")
HOUR_PARTITION_COLUMNS = (*DAY_PARTITION_COLUMNS, "hour")

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_ISO_8601_PATTERN = r"^(\d{4}-\d\d-\d\d)(?:[T ](\d\d:\d\d)(:\d\d(?:\.\d+)?)?(Z|[+-]\d\d(?::?\d\d)?)?)?\z"


def epoch_ms(dt: datetime) -> int:
    """Convert a datetime to epoch milliseconds. Naive datetimes are treated as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc)
    return (aware_dt - _EPOCH) // timedelta(milliseconds=1)


def epoch_ms_to_date(ms: int) -> date:
    """Convert epoch milliseconds to a UTC date."""
    return (_EPOCH + timedelta(milliseconds=ms)).date()


@dataclass(frozen=True)
class Interval:
    """A half-open interval ``[start_ms, end_ms)`` in epoch milliseconds."""

    start_ms: int
    end_ms: int

    def __post_init__(self) -> None:
        if self.end_ms <= self.start_ms:
            raise ValueError(f"an interval must end after it starts: {self}")

    @classmethod
    def between(cls, start: datetime, end: datetime) -> "Interval":
        return cls(epoch_ms(start), epoch_ms(end))

    @classmethod
    def before(cls, as_of: datetime, *, days: int = 0, hours: int = 0) -> "Interval":
        """Return the lookback interval that ends at ``as_of``."""
        end_ms = epoch_ms(as_of)
        return cls(end_ms - days * DAY_MS - hours * HOUR_MS, end_ms)

    def holds(self, ms: ColumnOrName = "timestamp") -> Column:
        return as_column(ms).between(self.start_ms, self.end_ms - 1)


def period_start(ms: ColumnOrName, width_ms: int) -> Column:
    """Truncate epoch milliseconds to the start of the epoch-aligned period of the given width."""
    return as_column(ms) - F.pmod(ms, F.lit(width_ms))


def utc_date(ms: ColumnOrName) -> Column:
    """Convert an epoch milliseconds column to a UTC date."""
    return F.date_from_unix_date(floor_div(ms, DAY_MS).try_cast("int"))


def timestamp_to_utc_date(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp column, such as the server's ``received_at``, to a UTC date."""
    return utc_date(F.unix_millis(timestamp))


def day_start_ms(day: ColumnOrName) -> Column:
    """Return the start of a UTC day in epoch milliseconds."""
    return F.unix_date(day).cast("long") * DAY_MS


def day_parts(day: Column) -> dict[str, Column]:
    return {"year": F.year(day), "month": F.month(day), "day": F.dayofmonth(day)}


def date_from_parts() -> Column:
    """Build a date from the ``year``, ``month`` and ``day`` partition columns."""
    return F.make_date(*DAY_PARTITION_COLUMNS)


def time_parts(ms: ColumnOrName) -> dict[str, Column]:
    """Return ``event_datetime`` (second precision) and the ``year``, ``month``, ``day`` and ``hour`` columns."""
    day = utc_date(ms)
    ms_since_midnight = F.pmod(ms, F.lit(DAY_MS))
    time_of_day = F.timestamp_add(
        "MILLISECOND", ms_since_midnight, F.expr("TIMESTAMP_NTZ'1970-01-01'")
    )
    return {
        "event_datetime": F.concat(
            day.cast("string"), F.date_format(time_of_day, " HH:mm:ss")
        ),
        **day_parts(day),
        "hour": (ms_since_midnight / HOUR_MS).cast("int"),
    }


def iso_to_ms(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 date or datetime to epoch milliseconds, or null if invalid. The offset defaults to UTC."""

    def extract_group(group: int, default: str) -> Column:
        return F.coalesce(
            F.nullif(F.regexp_extract(text, _ISO_8601_PATTERN, group), F.lit("")),
            F.lit(default),
        )

    normalised = F.concat(
        extract_group(1, "unreadable"),
        F.lit("T"),
        extract_group(2, "00:00"),
        extract_group(3, ":00"),
        extract_group(4, "Z"),
    )
    return F.unix_millis(normalised.try_cast("timestamp_ltz"))
