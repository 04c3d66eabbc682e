"""Order-date parsing, calendar keys and calendar attributes."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from starmart.functions.sql import TEXT_END, ident, literal

# Accepted order-date layouts: month/day/year or year-month-day, one- or
# two-digit month and day, optionally one space and a time H:mm or H:mm:ss.
_TIME = r"( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?"
US_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})" + _TIME + TEXT_END
ISO_DATE = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})" + _TIME + TEXT_END


def order_day_sql(column: str) -> str:
    """SQL for the calendar day named by free-form order-date text, or null.

    The text is trimmed of spaces, then read as ``M/d/yyyy`` or
    ``yyyy-MM-dd`` (one or two digits for month and day) with an optional
    time, which is dropped.  Text in another layout, or naming no real day
    such as ``2021-02-30``, gives null.
    """
    t = f"trim({ident(column)})"
    us, iso = literal(US_DATE), literal(ISO_DATE)

    def ymd(pattern: str, y: int, m: int, d: int) -> str:
        return (f"concat_ws('-', regexp_extract({t}, {pattern}, {y}), "
                f"lpad(regexp_extract({t}, {pattern}, {m}), 2, '0'), "
                f"lpad(regexp_extract({t}, {pattern}, {d}), 2, '0'))")

    return (f"try_to_date(CASE WHEN {t} RLIKE {us} THEN {ymd(us, 3, 1, 2)} "
            f"WHEN {t} RLIKE {iso} THEN {ymd(iso, 1, 2, 3)} END, 'yyyy-MM-dd')")


def parse_order_day(column: str) -> Column:
    """The calendar day named by the order-date text in ``column`` (see ``order_day_sql``)."""
    return F.expr(order_day_sql(column))


def date_key(day: Column) -> Column:
    """The day as the integer ``yyyymmdd``."""
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int")


def day_from_key(time_id: Column) -> Column:
    """The day named by a ``yyyymmdd`` key, null when it names no real day."""
    return F.try_to_date(F.lpad(time_id.cast("string"), 8, "0"), "yyyyMMdd")


def calendar_columns(day: Column) -> list[Column]:
    """Calendar dimension columns of a day, in the stored column order.

    ``day_of_week`` counts Monday as 1 and Sunday as 7; ``day_name`` is the
    full English name; ``is_weekend`` is true on Saturday and Sunday.
    """
    weekday = F.weekday(day)
    return [
        date_key(day).alias("time_id"),
        day.alias("cal_date"),
        F.year(day).alias("year"),
        F.quarter(day).alias("quarter"),
        F.month(day).alias("month"),
        F.dayofmonth(day).alias("day"),
        (weekday + 1).alias("day_of_week"),
        F.date_format(day, "EEEE").alias("day_name"),
        (weekday >= 5).alias("is_weekend"),
    ]
