"""Strict parsers for string columns. Invalid input returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, IntegralType, StringType

# `\z`, unlike `$`, does not match before a trailing newline.
_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
_DAY_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_integer(text: Column, data_type: DataType | str = "bigint") -> Column:
    """Parse ASCII digits with an optional minus sign as an integer within the range of `data_type`."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def parse_day(text: Column) -> Column:
    """Parse a valid calendar date in strict yyyy-MM-dd format."""
    return F.when(text.rlike(_DAY_PATTERN), text.try_cast("date"))


def is_decimal(text: Column) -> Column:
    """Check whether the text consists of digits with an optional minus sign and optional fractional part."""
    return text.rlike(_DECIMAL_PATTERN)


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse text as `data_type`, using strict parsing for integers and dates and Spark's cast rules otherwise."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, IntegralType):
        return parse_integer(text, data_type)
    if isinstance(data_type, DateType):
        return parse_day(text)
    return text.try_cast(data_type)
