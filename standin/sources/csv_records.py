"""Split CSV files into records in parallel, even when quoted fields contain newlines.

A line with an odd number of quotes *toggles* the state between outside and inside a quoted field. The prefix
sum of a file's toggles therefore gives the initial quote state of each split. Integer-dividing that sum by two
gives an ID for each multiline record, and only splits that contain part of such a record are shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from standin.operators.joins import join_lookup
from standin.operators.ranking import with_prefix_sum
from standin.sources.scratch import materialize

_SPLIT_KEY_COLUMNS = ["file_path", "file_block_start"]


def split_records(
    spark: SparkSession, paths: Sequence[str], separator: str
) -> DataFrame | None:
    """Return ``file_name, record, is_first`` for every non-empty record.

    Returns None if a quote is unclosed or does not enclose an entire field. Quote counts are
    unreliable in that case, so record boundaries can only be found by reading the whole file.
    """
    lines, splits = _read_lines_with_quote_counts(spark, paths)
    toggles_before = F.col("toggles_before")
    toggles = F.col("toggles")
    unclosed_quote_files = (
        splits.groupBy("file_path")
        .agg(F.sum("toggles").alias("toggles"))
        .where(toggles % 2 == 1)
    )
    invalid_lines = lines.where(
        ~_has_valid_quoting(
            F.col("value"),
            toggles_before % 2,
            (toggles_before + toggles) % 2,
            separator,
        )
    )
    if (
        unclosed_quote_files.select("file_path")
        .union(invalid_lines.select("file_path"))
        .count()
    ):
        return None

    is_single_line = (toggles_before % 2 == 0) & (toggles == 0)
    sorted_lines = F.sort_array(
        F.collect_list(F.struct("file_block_start", "line", "value"))
    )
    record_aggs = F.array_join(sorted_lines["value"], "\n").alias("value"), F.max(
        "is_first"
    ).alias("is_first")
    multiline_records = (
        lines.where(~is_single_line)
        .groupBy("file_path", "file_name", F.shiftright(toggles_before, 1))
        .agg(*record_aggs)
    )
    columns = (
        "file_name",
        F.regexp_replace("value", r"\r\z", "").alias("record"),
        "is_first",
    )
    return (
        lines.where(is_single_line)
        .select(*columns)
        .union(multiline_records.select(*columns))
        .where(F.col("record") != "")
    )


def _read_lines_with_quote_counts(
    spark: SparkSession, paths: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the lines with their ``toggles`` and per-file ``toggles_before``, and the toggle totals per split."""
    lines = spark.read.text(list(paths), lineSep="\n").select(
        *(f"_metadata.{name}" for name in ("file_name", *_SPLIT_KEY_COLUMNS)),
        F.monotonically_increasing_id().alias("line"),
        "value",
        (
            (F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"'))))
            % 2
        ).alias("toggles"),
    )
    lines = materialize(lines, "csv-lines")
    is_header_candidate = (F.col("file_block_start") == 0) & ~F.col("value").isin(
        "", "\r"
    )
    split_aggs = F.sum("toggles").alias("toggles"), F.min(
        F.when(is_header_candidate, F.col("line"))
    ).alias("first_line")
    splits = materialize(
        lines.groupBy(*_SPLIT_KEY_COLUMNS).agg(*split_aggs), "csv-splits"
    )
    split_states = with_prefix_sum(
        splits, "toggles_before", F.col("toggles"), ["file_block_start"], ["file_path"]
    )
    all_single_line = (F.col("toggles") == 0) & (F.col("toggles_before") % 2 == 0)
    split_states = materialize(
        split_states.withColumn("is_plain", all_single_line).drop("toggles"),
        "csv-starts",
    )

    lines = join_lookup(lines, split_states, _SPLIT_KEY_COLUMNS, "inner").withColumn(
        "is_first", F.col("line").eqNullSafe(F.col("first_line"))
    )
    split_prefix_sum = F.sum("toggles").over(
        Window.partitionBy(*_SPLIT_KEY_COLUMNS).orderBy("line")
    ) - F.col("toggles")
    mixed_split_lines = lines.where(~F.col("is_plain")).withColumn(
        "toggles_before", F.col("toggles_before") + split_prefix_sum
    )
    return (
        lines.where("is_plain").union(
            materialize(mixed_split_lines, "csv-mixed-lines")
        ),
        splits,
    )


def _has_valid_quoting(
    line: Column, starts_in_quotes: Column, ends_in_quotes: Column, separator: str
) -> Column:
    """Check that every field is fully quoted or has no quotes, after balancing open quotes at either end of the line."""
    escaped_separator = re.escape(separator)
    field_pattern = rf'(?:(?:"[^"]*+")++|[^"\r{escaped_separator}]*+)'
    opening_quote, closing_quote = (
        F.when(in_quotes == 1, '"').otherwise("")
        for in_quotes in (starts_in_quotes, ends_in_quotes)
    )
    return F.concat(opening_quote, line, closing_quote).rlike(
        rf"\A{field_pattern}(?:{escaped_separator}{field_pattern})*+\r?\z"
    )
