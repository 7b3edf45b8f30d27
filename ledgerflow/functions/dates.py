"""Parsing statement date cells and deriving calendar attributes.

Exports write times in one of three styles: ISO-like text, the Hungarian
dotted style, or a spreadsheet serial number (days since 1899-12-30, time of
day as the fraction).  Every parse is exact: a cell either matches one
style completely or is unparsable (NULL here, flagged by the caller).  So are
days outside the years 1 to 9999, the range that Spark documents for dates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"
DOTTED_TIME = r"^\d{4}\.\d{2}\.\d{2}\. \d{2}:\d{2}:\d{2}\z"
SERIAL_TIME = r"^\d+(\.\d+)?\z"
ISO_DAY = r"^\d{4}-\d{2}-\d{2}\z"
DOTTED_DAY = r"^\d{4}\.\d{2}\.\d{2}\.\z"
SERIAL_DAY = r"^\d+\z"

# Day zero of spreadsheet serial dates (the 1900 date system).
SERIAL_EPOCH = "1899-12-30"
# Days from the serial epoch to 1970-01-01.
SERIAL_EPOCH_TO_UNIX_DAYS = 25569
# The serial number of 9999-12-31.
LAST_SERIAL_DAY = 2_958_465
MILLIS_PER_DAY = 86_400_000


def _serial_time(cell: Column) -> Column:
    # a number too large for a timestamp becomes NULL, as other unparsable cells
    serial = cell.try_cast("decimal(38,12)")
    since_epoch = F.when(serial < LAST_SERIAL_DAY + 1, serial) - F.lit(SERIAL_EPOCH_TO_UNIX_DAYS)
    millis = F.round(F.try_multiply(since_epoch, F.lit(MILLIS_PER_DAY)), 0).try_cast("bigint")
    return F.timestamp_micros(F.try_multiply(millis, F.lit(1000).cast("bigint")))


def parse_transaction_time(cell: Column) -> Column:
    """Text cell -> timestamp (UTC session), NULL when the cell is NULL or
    does not parse."""
    return (
        F.when(cell.rlike(ISO_TIME), F.try_to_timestamp(cell, F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]")))
        .when(cell.rlike(DOTTED_TIME), F.try_to_timestamp(cell, F.lit("yyyy.MM.dd. HH:mm:ss")))
        .when(cell.rlike(SERIAL_TIME), _serial_time(cell))
    )


def parse_booking_date(cell: Column) -> Column:
    """Text cell -> date, NULL when the cell is NULL or does not parse."""
    return (
        F.when(cell.rlike(ISO_DAY), F.try_to_timestamp(cell, F.lit("yyyy-MM-dd")).cast("date"))
        .when(cell.rlike(DOTTED_DAY), F.try_to_timestamp(cell, F.lit("yyyy.MM.dd.")).cast("date"))
        .when(
            cell.rlike(SERIAL_DAY),
            F.date_add(F.lit(SERIAL_EPOCH).cast("date"), F.when(cell.try_cast("int") <= LAST_SERIAL_DAY, cell.try_cast("int"))),
        )
    )


def year_month(day: Column) -> Column:
    """'yyyy-MM' label of a date; NULL for NULL."""
    return F.date_format(day, "yyyy-MM")


def month_index(day: Column) -> Column:
    """Months since year 0, so consecutive calendar months differ by one."""
    return F.year(day) * 12 + F.month(day) - 1


def day_of_week_sunday0(day: Column) -> Column:
    """Day of week counted Sunday = 0 .. Saturday = 6."""
    return F.dayofweek(day) - 1
