"""Date and time expressions that never depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_date(ts: Column | str, zone: Column | str) -> Column:
    """Calendar date of an instant on the wall clock of ``zone``.

    ``zone`` is a column of IANA zone names (or its name), so it may differ per
    row; daylight-saving rules come from the zone. Use ``F.lit`` for one zone.
    """
    # the zone's wall clock, counted in seconds as if it were UTC: much faster per row than convert_timezone
    wall = F.unix_seconds(F.from_utc_timestamp(_col(ts), _col(zone)))
    return F.date_from_unix_date(F.floor(wall / 86400).cast("int"))


def naive_date(ts: Column | str) -> Column:
    """Date of a naive timestamp as stored; labelling it with a zone never moves it."""
    return F.to_date(_col(ts))


def date_to_timestamp(d: Column | str) -> Column:
    """Date to a naive midnight timestamp."""
    return _col(d).cast("timestamp_ntz")


def iso_text(d: Column | str) -> Column:
    """ISO ``yyyy-MM-dd`` text of a date."""
    return F.date_format(_col(d), "yyyy-MM-dd")


def monday_zero_weekday(d: Column | str) -> Column:
    """Day of week with Monday = 0 and Sunday = 6 (``dayofweek`` has Sunday = 1)."""
    return F.weekday(_col(d))


def meteorological_season(d: Column | str) -> Column:
    """Northern meteorological season of a date's month."""
    m = F.month(_col(d))
    return (
        F.when(m.isin(12, 1, 2), "winter")
        .when(m.isin(3, 4, 5), "spring")
        .when(m.isin(6, 7, 8), "summer")
        .otherwise("autumn")
    )
