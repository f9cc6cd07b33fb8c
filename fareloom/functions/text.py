"""Parse typed values from text and build names from codes. Unparseable text yields null."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    trim,
    upper,
    when,
)

from fareloom.functions import ColumnOrName, as_column
from fareloom.settings import HOME_CURRENCY

ROUTE_ARROW = "→"

_WHITESPACE_PATTERN = r"\p{IsWhite_Space}"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
_DURATION_NUMBER_PATTERN = "[0-9]{1,4}"
_DURATION_PATTERN = f"{_DURATION_NUMBER_PATTERN} hr(?: {_DURATION_NUMBER_PATTERN} min)?|{_DURATION_NUMBER_PATTERN} min|PT{_DURATION_NUMBER_PATTERN}H{_DURATION_NUMBER_PATTERN}M"
_CLOCK_TIME_PATTERN = r"\A(1[0-2]|0?[1-9]):([0-5][0-9]) ([AP])M"


def _matches_fully(text: ColumnOrName, pattern: str) -> Column:
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def _extract_number(text: ColumnOrName, pattern: str, group: int = 1) -> Column:
    """Extract a capture group as an integer, or 0 if the pattern does not match."""
    return concat(lit("0"), regexp_extract(text, pattern, group)).cast("int")


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse a UTC timestamp like ``2024-01-31T05:19:42``, with up to six fractional digits."""
    utc_timestamp = concat(text, lit("Z")).try_cast("timestamp_ltz")
    return when(_matches_fully(text, f"{_DATE_PATTERN}T{_TIME_PATTERN}"), utc_timestamp)


def parse_date(text: ColumnOrName) -> Column:
    """Parse a date like ``2024-01-31``."""
    return when(_matches_fully(text, _DATE_PATTERN), as_column(text).try_cast("date"))


def parse_count(text: ColumnOrName) -> Column:
    """Parse an unsigned integer of one to nine digits."""
    return when(_matches_fully(text, "[0-9]{1,9}"), as_column(text).try_cast("int"))


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse an unsigned number with an optional fractional part."""
    return when(
        _matches_fully(text, r"[0-9]+(?:\.[0-9]+)?"), as_column(text).try_cast("double")
    )


def is_valid_price(price: ColumnOrName) -> Column:
    """Check that a price string contains a digit and at most one dot; null for null input."""
    return _matches_fully(price, r"(?=[^0-9]*+[0-9])[^.]*+\.?+[^.]*+")


def price_amount(price: ColumnOrName) -> Column:
    """Parse the amount from a price string's digits and dot. Signs and commas are ignored."""
    digits = regexp_replace(price, "[^0-9.]+", "")
    return when(is_valid_price(price), digits.try_cast("double"))


def price_currency(price: ColumnOrName) -> Column:
    """Extract a price string's leading three-letter code, defaulting to the home currency."""
    code = regexp_extract(price, rf"\A{_WHITESPACE_PATTERN}*+([A-Z]{{3}})", 1)
    default = when(as_column(price).isNotNull(), HOME_CURRENCY)
    return coalesce(nullif(code, lit("")), default)


def states_currency(price: ColumnOrName) -> Column:
    """Check whether a price string starts with a currency code or a dollar sign."""
    return as_column(price).rlike(rf"\A{_WHITESPACE_PATTERN}*+(?:[A-Z]{{3}}|\$)")


def duration_minutes(duration: ColumnOrName) -> Column:
    """Parse a duration like ``6 hr 30 min``, ``2 hr``, ``55 min`` or ``PT6H30M`` into minutes."""
    hours = _extract_number(duration, f"({_DURATION_NUMBER_PATTERN})(?: hr|H)")
    minutes = _extract_number(duration, f"({_DURATION_NUMBER_PATTERN})(?: min|M)")
    return when(_matches_fully(duration, _DURATION_PATTERN), hours * 60 + minutes)


def clock_minute(text: ColumnOrName) -> Column:
    """Parse a leading 12-hour time like ``7:05 PM`` into minutes since midnight."""
    am_pm = regexp_extract(text, _CLOCK_TIME_PATTERN, 3)
    hour_offset = when(am_pm == "A", 0).when(am_pm == "P", 12)
    hour = hour_offset + _extract_number(text, _CLOCK_TIME_PATTERN, 1) % 12
    return hour * 60 + _extract_number(text, _CLOCK_TIME_PATTERN, 2)


def carrier_name(airline: ColumnOrName) -> Column:
    """Normalize the case and whitespace of an airline name; ``unknown`` if null or blank."""
    name = lower(trim(regexp_replace(airline, f"{_WHITESPACE_PATTERN}+", " ")))
    return when(name != "", name).otherwise("unknown")


def airport_code(code: ColumnOrName) -> Column:
    """Normalize an airport code to uppercase without whitespace."""
    return upper(regexp_replace(code, _WHITESPACE_PATTERN, ""))


def route_name() -> Column:
    """Format a row's route for reports: ``AAA→BBB``."""
    return concat("origin", lit(ROUTE_ARROW), "destination")


def logged_route_name() -> Column:
    """Format a row's route for the fetch log: ``AAA-BBB``."""
    return concat("origin", lit("-"), "destination")
