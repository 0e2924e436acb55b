"""Export and replay the out-of-stock history as daily files (`Y/Y_M/Y_M_D/DAY.json`) in the feed's format."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions import json_text
from larder.functions.calendar import is_in_days
from larder.functions.day_folders import format_day_folder, format_day_folder_column
from larder.functions.parsing import parse_day
from larder.operators.days import get_distinct_days
from larder.plans.feed_load import FeedLoad
from larder.session import run_in_parallel, get_shuffle_partitions
from larder.sources import feed
from larder.sources.named_tables import read_table
from larder.sources.raw_files import read_raw_files, read_raw_lines
from larder.storage import files
from larder.storage.lake import Lake
from larder.storage.scratch import materialize

# Line types, encoded as integers so that they can be aggregated without sorting the lines.
_OPENING, _FIRST_ELEMENT, _NEXT_ELEMENT, _CLOSING, _OTHER = range(5)


def day_file_path_column(day: Column) -> Column:
    """Return each day's file path, relative to the root."""
    return F.concat(
        format_day_folder_column(day), F.lit("/"), day.cast("string"), F.lit(".json")
    )


def _day_file_path(root: str, day: date) -> str:
    return f"{root}/{format_day_folder(day)}/{day}.json"


def write_day_files(history: DataFrame, root: str) -> None:
    """Write one JSON array of distinct, complete rows per `ds`, overwriting any existing file for that day.

    Arrays are streamed to their files line by line, so their size is not limited by task memory.
    """
    spark = history.sparkSession
    # Dates and integers need no JSON escaping. A row with a null field yields a null element.
    feed_date, product_id = (
        F.col(name).cast("string") for name in ("feed_date", "product_id")
    )
    element = F.concat(
        F.lit('{"date":"'), feed_date, F.lit('","product_id":'), product_id, F.lit("}")
    )
    elements = history.select("ds", element.alias("element")).distinct()

    # Prefix each day's first element with "[" and the rest with ",". One row per day is small enough to broadcast.
    first_elements = materialize(
        elements.groupBy("ds").agg(F.min("element").alias("first"))
    )
    other_elements = elements.join(F.broadcast(first_elements), "ds").filter(
        F.col("element") != F.col("first")
    )
    lines = (
        first_elements.select(
            "ds",
            F.lit(0).alias("place"),
            F.concat_ws("", F.lit("["), "first").alias("line"),
        )
        .union(other_elements.select("ds", F.lit(1), F.concat(F.lit(","), "element")))
        .union(first_elements.select("ds", F.lit(2), F.lit("]")))
        .repartition(get_shuffle_partitions(spark), "ds")
        .sortWithinPartitions("ds", "place", "line")
    )
    with files.temporary_folder(spark, root, "_draft") as staging_dir:
        lines.drop("place").write.option("maxRecordsPerFile", 0).partitionBy("ds").text(
            f"{staging_dir}/days", "none"
        )

        def commit_day_file(day: date) -> None:
            (part_file,) = files.glob_paths(
                spark, f"{staging_dir}/days/ds={day}/part-*"
            )
            files.replace_file(spark, part_file, _day_file_path(root, day))

        run_in_parallel(
            spark,
            [
                partial(commit_day_file, day)
                for day in get_distinct_days(first_elements)
            ],
        )


def replay_day_files(load: FeedLoad, root: str) -> DataFrame:
    """Overwrite the silver rows of every day that has a file under `root`, and return those days' status rows.

    Only files named after their folder's date are read, so `Error_DAY.json` is never treated as data.
    Files in the `write_day_files` layout are read line by line, in parallel. Other files are read whole.
    """
    spark = load.lake.spark
    file_date = parse_day(F.regexp_extract("file_path", r"/([^/]*)\.json\z", 1))
    is_day_file = F.col("file_path") == day_file_path_column(file_date)
    responses = feed.responses_from_files(
        read_raw_files(spark, root, "*.json").filter(is_day_file), feed_id=0
    )
    days = get_distinct_days(responses)

    lines = read_raw_lines(spark, [_day_file_path(root, day) for day in days])
    elements, line_delimited_days = _split_elements_by_line(lines, responses)
    documents = feed.get_current_documents(
        responses.filter(~is_in_days("ds", line_delimited_days))
    )
    load.store_elements(
        responses,
        days,
        feed.read_single_elements(elements).unionByName(feed.read_elements(documents)),
    )
    return load.day_status.read().filter(is_in_days("ds", days))


def _split_elements_by_line(
    lines: DataFrame, responses: DataFrame
) -> tuple[DataFrame, list[date]]:
    """Return the indexed elements and the days of files that are well-formed arrays with one element per line.

    Path metadata is derived once per file, in `responses`, because parsing a path costs far more than reading a line.
    """
    line, position = F.col("line"), F.col("place")
    prefix = F.left(line, F.lit(1))
    value = F.substr(line, F.lit(2))
    has_element = prefix.isin("[", ",") & json_text.is_well_formed_element(value)
    line_type = (
        F.when(line == "[", _OPENING)
        .when(line == "]", _CLOSING)
        .when(
            has_element, F.when(prefix == "[", _FIRST_ELEMENT).otherwise(_NEXT_ELEMENT)
        )
        .otherwise(_OTHER)
    )
    lines = lines.withColumns(
        {"place": F.monotonically_increasing_id(), "shape": line_type}
    )
    body = F.when(F.col("shape").isin(_FIRST_ELEMENT, _NEXT_ELEMENT), value)
    lines = materialize(lines.withColumn("body", body).drop("line"))

    splits = lines.groupBy("file_name", "split", "file_size").agg(
        F.min(position).alias("first_place"),
        F.count("*").alias("lines"),
        F.count_if(F.col("shape") != _NEXT_ELEMENT).alias("ends"),
        F.sum(F.zeroifnull(F.octet_length("body")) + 2).alias("bytes"),
        F.min_by("shape", position).alias("opening"),
        F.max_by("shape", position).alias("closing"),
    )
    running_window = Window.partitionBy("file_name").orderBy("split")
    file_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    first_line_type = F.first("opening").over(file_window)
    is_line_delimited = (
        (
            (first_line_type == _FIRST_ELEMENT)
            | ((first_line_type == _OPENING) & (F.sum("lines").over(file_window) == 2))
        )
        & (F.last("closing").over(file_window) == _CLOSING)
        & (F.sum("ends").over(file_window) == 2)
        # Detect a byte order mark, which the text reader strips but which makes the file invalid JSON.
        & (F.sum("bytes").over(file_window) >= F.col("file_size"))
    )
    offset = F.sum("lines").over(running_window) - F.col("lines") - F.col("first_place")
    splits = splits.select(
        "file_name", "split", offset.alias("shift"), is_line_delimited.alias("lined")
    ).filter("lined")
    file_name = F.concat(F.col("ds").cast("string"), F.lit(".json")).alias("file_name")
    splits = materialize(
        splits.join(responses.select("response_id", "ds", file_name), "file_name")
    )

    elements = lines.filter(F.col("shape") != _CLOSING).join(
        splits, ["file_name", "split"]
    )
    index = F.when(F.col("body").isNotNull(), (position + F.col("shift")).cast("int"))
    return elements.select(
        "response_id", "ds", index.alias("element_index"), "body"
    ), get_distinct_days(splits)


def oos_day_files_replay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the history as day files and rebuild silver from them alone. An empty day yields one row of nulls."""
    load = FeedLoad(Lake.trial(spark))
    root = load.lake.path("export", "oos")
    write_day_files(read_table(spark, sf_dir, "oos_history"), root)
    status = replay_day_files(load, root)
    rows = load.silver.read().unionByName(
        status.filter("silver_rows = 0").select("ds"), allowMissingColumns=True
    )
    return rows.select(
        "ds",
        day_file_path_column(F.col("ds")).alias("file_path"),
        "feed_date",
        "product_id",
    )
