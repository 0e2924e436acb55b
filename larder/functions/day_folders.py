"""Format and parse bronze date partition paths: `Y/Y_M/Y_M_D`, with no zero padding on month or day."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_FOLDER_FORMAT = "%d/%d_%d/%d_%d_%d"

# Capture groups: table, year, month, day, remaining path. The three date folders must be consistent.
_PATH_PATTERN = (
    r"(?s)\A([^/]+)/((?!0000)[0-9]{4})/\2_([1-9][0-9]?)/\2_\3_([1-9][0-9]?)/(.*)\z"
)


def format_day_folder(day: date) -> str:
    """The folder of one day, such as `2021/2021_9/2021_9_1`."""
    return _FOLDER_FORMAT % (
        day.year,
        day.year,
        day.month,
        day.year,
        day.month,
        day.day,
    )


def parse_folder_day(folder: str) -> date | None:
    """Parse the date from a path ending in `Y_M_D`, or return None if it is invalid."""
    try:
        return datetime.strptime(folder.rpartition("/")[2], "%Y_%m_%d").date()
    except ValueError:
        return None


def format_day_folder_column(day: Column) -> Column:
    """Format a date column as a partition path."""
    year, month = F.year(day), F.month(day)
    folder = F.format_string(
        _FOLDER_FORMAT, year, year, month, year, month, F.dayofmonth(day)
    )
    return F.when(day.isNotNull(), folder)


def extract_table_from_path(path: Column) -> Column:
    """Extract the table name from `TABLE/Y/Y_M/Y_M_D/...`."""
    return F.substring_index(path, "/", 1)


def extract_day_from_path(path: Column) -> Column:
    """Extract the date from `TABLE/Y/Y_M/Y_M_D/...`; null if it is invalid or the folders are inconsistent."""
    return F.when(
        path.rlike(_PATH_PATTERN),
        F.regexp_replace(path, _PATH_PATTERN, "$2-$3-$4").try_cast("date"),
    )


def is_data_file(path: Column) -> Column:
    """Check whether the path is a CSV file directly under its date folder."""
    return path.rlike(r"\A(?:[^/]+/){4}[^/]*\.csv\z")
