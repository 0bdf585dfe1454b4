"""Strict parsing of strings into dates and numbers. Malformed values become null."""

from pyspark.sql import Column
from pyspark.sql.functions import when

from innledger.schemas import MONEY

# Spark's casts accept padding, signs, exponents and partial dates, so validate the format
# first. The cast then rejects invalid dates and numbers that overflow their type.
_INTEGER_PATTERN = r"-?[0-9]+"
_TYPE_PATTERNS = {
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "tinyint": _INTEGER_PATTERN,
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    MONEY: _INTEGER_PATTERN + r"(\.[0-9]{1,2})?",
}


def parse(text: Column, data_type: str) -> Column:
    """Parse ``text`` as the Spark type ``data_type``, returning null if it is invalid."""
    if data_type == "string":
        return text
    return when(
        text.rlike(rf"\A{_TYPE_PATTERNS[data_type]}\z"), text.try_cast(data_type)
    )


def is_blank(text: Column) -> Column:
    """Return whether ``text`` is empty or only Unicode whitespace. Null input returns null."""
    return text.rlike(r"\A\p{IsWhite_Space}*\z")
