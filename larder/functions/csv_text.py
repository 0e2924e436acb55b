"""Split CSV text into records and fields.

Spark's CSV reader applies one column order to all files in a read, pads short records and truncates
long ones. Each bronze file has its own header, and records with the wrong field count must be
detected, so the files are parsed here instead.

Records end with LF or CRLF. A double-quoted field may contain commas and line breaks, and uses a
backslash to escape a quote or a backslash. An unterminated quote is treated as literal text, so
one malformed field cannot consume the rest of the file.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers prevent recursion in the regex engine, regardless of field length.
_QUOTED_FIELD_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_FIELD_PATTERN = rf"(?>{_QUOTED_FIELD_PATTERN}(?=,|\r?\n|\z)|(?:[^,\r\n]++|\r(?!\n))*+)"
_RECORD_PATTERN = rf"(?s)({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"
_FIELD_AND_COMMA_PATTERN = rf"(?s)({_QUOTED_FIELD_PATTERN}|[^,]*+),"
_FIRST_LINE_PATTERN = r"\A(?:\r?\n)*+((?:[^\r\n]++|\r(?!\n))*+)"


def extract_first_line(text: Column) -> Column:
    """Return the first non-empty line without its line ending, or null if there is none."""
    return F.nullif(F.regexp_extract(text, _FIRST_LINE_PATTERN, 1), F.lit(""))


def split_records(text: Column) -> Column:
    """Split CSV text into an array of records, including the header and skipping empty lines."""
    records = F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 1)
    return F.array_remove(
        F.when(text.contains('"'), records).otherwise(F.split(text, r"\r?\n")), ""
    )


def split_lines(text: Column) -> Column:
    """Split CSV text losslessly into an array of records and empty lines, preserving line endings."""
    return F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0)


def strip_line_ending(line: Column) -> Column:
    """Remove the trailing LF or CRLF from a line returned by `split_lines`."""
    return F.regexp_replace(line, r"\r?\n\z", "")


def split_fields(record: Column) -> Column:
    """Split a record into an array of unquoted fields, without trimming whitespace."""
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_AND_COMMA_PATTERN), 1
    )
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def _unquote(field: Column) -> Column:
    content = F.substr(field, F.lit(2), F.length(field) - 2)
    unescaped = F.regexp_replace(content, r'\\(["\\])', "$1")
    return F.when(
        field.rlike(rf"(?s)\A{_QUOTED_FIELD_PATTERN}\z"), unescaped
    ).otherwise(field)
