"""Parsing of the text columns of an export line.

Every parser is a native Spark expression that returns NULL for text it
cannot read, so a bad value never fails a job (ANSI mode stays on).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month-first sale time without zero padding: M/D/YYYY H:MM with optional :SS.
US_DATETIME = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?$"
# ISO sale time: YYYY-MM-DD HH:MM:SS.
ISO_DATETIME = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"
# A plain decimal: optional sign, digits, optional fraction. '1,95', 'NaN' and '' fail.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# A whole number written with or without a zero fraction: '12', '2.0', '17850.0'.
WHOLE_NUMBER = r"^[+-]?[0-9]+(\.0+)?$"

PRICE_TYPE = "decimal(18,4)"


def sale_time_text(text: Column) -> Column:
    """A sale time in either format as year-month-day and clock time; NULL for any other text.

    Cut at its separators without a pattern, as splitting by one compiles it again for each line.
    """
    month, day = F.substring_index(text, "/", 1), F.substring_index(F.substring_index(text, "/", 2), "/", -1)
    year_and_clock = F.substring_index(text, "/", -1)
    iso = F.concat(
        F.substring_index(year_and_clock, " ", 1), F.lit("-"), month, F.lit("-"), day, F.lit(" "), F.substring_index(year_and_clock, " ", -1)
    )
    return F.when(text.rlike(US_DATETIME), iso).when(text.rlike(ISO_DATETIME), text)


def parse_sale_time(text: Column) -> Column:
    """Sale time as ``timestamp_ntz``; NULL for empty, junk or impossible dates.

    The cast checks the calendar and the clock (so 2022-02-30 is NULL), and no session time zone is involved.
    """
    return sale_time_text(text).try_cast("timestamp_ntz")


def parse_price(text: Column) -> Column:
    """Unit price as a 4-place decimal when the text is a plain decimal, else NULL."""
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast(PRICE_TYPE))


def _whole_part(trimmed: Column) -> Column:
    return F.when(trimmed.rlike(WHOLE_NUMBER), F.substring_index(trimmed, ".", 1).try_cast("bigint"))


def parse_quantity(text: Column) -> Column:
    """Quantity: trimmed whole number ('2.0' gives 2, ' 3 ' gives 3), else NULL."""
    return _whole_part(F.trim(text))


def normalize_customer(text: Column) -> Column:
    """Customer code in plain form ('17850.0' gives '17850').

    Missing, empty, zero and unreadable codes give NULL: the sale is anonymous.
    """
    return customer_code(parse_quantity(text))


def customer_code(number: Column) -> Column:
    """Customer code of a whole number, for callers that read the number in an earlier projection."""
    return F.when(number != 0, number.cast("string"))
