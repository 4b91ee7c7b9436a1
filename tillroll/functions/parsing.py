"""Parsers that convert manually entered text to typed values.

Spark's casts accept values that are invalid in a sales export, such as ``NaN``, ``1e3`` or a bare
year, so each parser validates the text against a regex first. Leading and trailing spaces are
allowed; any other malformed input returns null, regardless of the session's ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_replace, trim, when

_INTEGER_PATTERN = "[+-]?[0-9]+"
_AMOUNT_PATTERN = "[+-]?[0-9]{1,15}(?:[.][0-9]+)?"
_YEAR_PATTERN = "(?!0000)[0-9]{4}"
_US_TIMESTAMP_PATTERN = (
    "([0-9]{1,2})/([0-9]{1,2})/(" + _YEAR_PATTERN + ") ([0-9]{1,2}:[0-9]{2})"
)
_ISO_TIMESTAMP_PATTERN = _YEAR_PATTERN + "-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def _matches_pattern(text: Column, pattern: str) -> Column:
    # Anchor with \z because $ would also match before a trailing newline.
    return text.rlike(rf"\A *{pattern} *\z")


def is_not_blank(text: Column) -> Column:
    """Return whether the text contains a non-space character (false for null)."""
    return coalesce(trim(text) != "", lit(False))


def parse_int(text: Column) -> Column:
    """Parse a 32-bit integer with an optional sign."""
    return when(_matches_pattern(text, _INTEGER_PATTERN), text.try_cast("int"))


def parse_double(text: Column) -> Column:
    """Parse a plain decimal number with up to 15 integer digits as an unrounded double."""
    return when(_matches_pattern(text, _AMOUNT_PATTERN), text.try_cast("double"))


def parse_money(text: Column) -> Column:
    """Parse the :func:`parse_double` format as ``decimal(18,2)``, rounding half away from zero."""
    return when(_matches_pattern(text, _AMOUNT_PATTERN), text.try_cast("decimal(18,2)"))


def parse_timestamp(text: Column) -> Column:
    """Parse a valid local timestamp in ``M/d/yyyy H:mm`` or ``yyyy-MM-dd HH:mm:ss`` format.

    The text is cast directly to ``timestamp_ntz``. Parsing with a format string would apply the
    session time zone, which shifts times that fall in a daylight-saving gap.
    """
    normalised = when(
        _matches_pattern(text, _US_TIMESTAMP_PATTERN),
        regexp_replace(text, _US_TIMESTAMP_PATTERN, "$3-$1-$2 $4"),
    ).when(_matches_pattern(text, _ISO_TIMESTAMP_PATTERN), text)
    return normalised.try_cast("timestamp_ntz")
