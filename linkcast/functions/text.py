"""Parsers for numbers, dates and folder paths. Malformed input yields null instead of raising."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    get,
    length,
    lit,
    regexp_replace,
    replace,
    split,
    substr,
    substring_index,
    when,
)

from linkcast.links import LABELLED_LINK_KEYS

# Measurement dates are written zero-padded, generated dates are not. The unpadded format parses both.
PADDED_DATE_FORMAT = "MM/dd/yyyy"
UNPADDED_DATE_FORMAT = "M/d/yyyy"

_DATE_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}"
_DECIMAL_CHARS_PATTERN = r"\A[0123456789.eE +-]+\z"


def is_finite(number: Column) -> Column:
    """Return false for infinities and NaN (ordered above them in Spark). Supports scan pushdown."""
    return (number > -math.inf) & (number < math.inf)


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(number), number)


def parse_decimal(text: Column) -> Column:
    """Parse an ASCII decimal with optional sign, fraction, exponent and surrounding spaces.

    A plain cast would also accept ``NaN``, ``1d`` and hexadecimal. A huge exponent still overflows
    to infinity, so check the result with :func:`is_finite`.
    """
    return when(text.rlike(_DECIMAL_CHARS_PATTERN), text.try_cast("double"))


def parse_date(text: Column) -> Column:
    """Parse the entire string as a valid month/day/year date, with optional zero padding."""
    return when(text.rlike(_DATE_PATTERN + r"\z"), _cast_leading_date(text))


def parse_leading_date(text: Column) -> Column:
    """Parse a valid month/day/year date from the start of the string."""
    return when(text.rlike(_DATE_PATTERN), _cast_leading_date(text))


def strip_leading_date(text: Column) -> Column:
    """Remove the leading date and return the remainder, usually the time of day."""
    return regexp_replace(text, _DATE_PATTERN, "")


def parse_folder_path(folder: Column) -> list[Column]:
    """Split a path into ``cbu``, ``phub``, ``cmts`` and ``macdomain`` (which keeps extra slashes)."""
    segments = split(folder, "/", len(LABELLED_LINK_KEYS))
    return [
        get(segments, index).alias(name)
        for index, name in enumerate(LABELLED_LINK_KEYS)
    ]


def _cast_leading_date(text: Column) -> Column:
    """Rewrite the leading date in ISO order and cast it, which is cheaper than pattern parsing."""
    month_and_day = substring_index(text, "/", 2)
    year = substr(text, length(month_and_day) + 2, lit(4))
    iso_date = concat_ws("-", year, replace(month_and_day, lit("/"), lit("-")))
    return iso_date.try_cast("date")
