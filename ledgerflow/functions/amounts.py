"""Amount cells: parsing and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.schemas import RAW_AMOUNT, TYPED_AMOUNT

# An optional minus sign, digits, optionally a point and more digits.
AMOUNT_TEXT = r"^-?\d+(\.\d+)?\z"


def parse_amount(cell: Column) -> Column:
    """Text -> decimal(38,10), sign and decimals kept; NULL when unparsable."""
    return F.when(cell.rlike(AMOUNT_TEXT), cell.try_cast(TYPED_AMOUNT))


def round_whole(amount: Column) -> Column:
    """Round half away from zero to a whole number (decimal(38,0))."""
    return amount.cast(RAW_AMOUNT)
