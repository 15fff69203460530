"""Read and write CSV files with headers, preserving field values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.functions.text import strip
from reelhouse.sources import csv_text, filesystem

# By default, Spark escapes with backslashes, trims values on write and normalizes line breaks inside quotes.
_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
# Without charToEscapeQuoteEscaping, the reader treats a NUL before a quote as an escape character.
READ_OPTIONS = {**_DIALECT, "multiLine": "true", "charToEscapeQuoteEscaping": '"'}
WRITE_OPTIONS = {**_DIALECT, "emptyValue": "", "maxRecordsPerFile": "1000000"}

# Columns that identify a block, i.e. the file split read by one task.
_BLOCK_KEY_COLUMNS = ["path", "block_start", "block_length"]
# Broadcast the block summaries (one small row each) up to this many blocks.
_MAX_BROADCAST_BLOCKS = 200_000
_EMPTY_LINES = ("", "\r")


def write_csv(df: DataFrame, folder: str) -> None:
    """Write ``df`` to a new folder of CSV files whose names follow row order. Nulls become empty fields."""
    df.write.options(**WRITE_OPTIONS).csv(folder)


def read_csv_text(spark: SparkSession, path: str, headers: Sequence[str]) -> DataFrame:
    """Read a CSV file or folder as strings, mapping each file's columns by its own header.

    The result contains the lowercased ``headers``, ``source_file`` and ``row_no``: the record's starting line
    number, counted across all files in name order. A quote only opens a quoted field at the start of the field, and
    text after the closing quote is part of the value. Only trailing carriage returns are stripped from values.
    Empty fields are read as empty strings, and columns missing from a file as null. An unknown or duplicate header,
    a record with more fields than its header or an unterminated quote raises an error that names the file.

    Files of any size are split on line boundaries. A first pass aggregates each block to one row to determine
    which blocks start inside a quoted field, so the result is independent of the split boundaries.
    """
    value = F.col("value")
    has_quote = value.contains('"')
    lines = spark.read.text(path, lineSep="\n").selectExpr(
        *(f"_metadata.file_{name} as {name}" for name in _BLOCK_KEY_COLUMNS),
        "_metadata.file_name as source_file",
        "monotonically_increasing_id() as tick",
        "value",
    )
    # Flag whether a line ends inside a quoted field when it starts outside one (opens) or inside one (stays).
    lines = lines.withColumns(
        {
            "opens": has_quote & csv_text.ends_inside_quotes(value),
            "stays": ~has_quote
            | csv_text.ends_inside_quotes(F.concat(F.lit('"'), value)),
        }
    )
    blocks = _summarize_blocks(lines, headers)
    if filesystem.estimate_max_splits(spark, path) <= _MAX_BROADCAST_BLOCKS:
        blocks = F.broadcast(blocks)
    records = _assemble_records(lines.join(blocks, _BLOCK_KEY_COLUMNS, "left"))

    def align_to_headers(fields: Column) -> Column:
        values = F.transform(
            "layout.positions",
            lambda pos: csv_text.field_value(csv_text.bound_value(fields, pos)),
        )
        return F.when(F.size(fields) <= F.col("layout.width"), values).otherwise(
            _raise_file_rejected(F.lit("bad_record"))
        )

    parsed = records.withColumn(
        "values",
        F.explode(F.transform(F.array(csv_text.split_fields(value)), align_to_headers)),
    )
    columns = (
        f"values[{index}] as `{header.lower()}`" for index, header in enumerate(headers)
    )
    return parsed.selectExpr("row_no", *columns, "source_file")


def _summarize_blocks(lines: DataFrame, headers: Sequence[str]) -> DataFrame:
    """Return each block's line range, file ``layout`` and the start lines of records that cross its boundaries."""

    def open_record_after_lines(initial_state: Column) -> Column:
        """Return the open record's start line, 1-based within the block, or 0 if it was already open on entry."""
        return F.aggregate(
            "turns",
            initial_state.cast("bigint"),
            lambda acc, line: F.when(
                acc.isNull() & line["opens"], line["tick"] - F.col("first_tick") + 1
            ).when(line["stays"], acc),
        )

    def open_record_after_block(start_line: Column, block: Column) -> Column:
        relative_start = F.when(start_line.isNull(), block["if_closed"]).otherwise(
            block["if_open"]
        )
        return F.when(relative_start == 0, start_line).otherwise(
            block["lines_before"] + relative_start
        )

    quote_transition = F.when(
        F.col("opens") | ~F.col("stays"), F.struct("tick", "opens", "stays")
    )
    global_window = Window.orderBy(
        _natural_sort_key(F.col("path")), "path", "block_start"
    )
    file_window = Window.partitionBy("path").orderBy("block_start")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    block_transition = F.struct("lines_before", "if_closed", "if_open")
    first_line = F.struct(
        F.expr("lines_before + first.tick - first_tick + 1 as number"), "first.value"
    )
    blocks = (
        lines.groupBy(*_BLOCK_KEY_COLUMNS)
        .agg(
            F.count("*").alias("lines"),
            F.min("tick").alias("first_tick"),
            F.expr(
                "coalesce(min(tick) filter (where not stays), max(tick)) as closing_tick"
            ),
            F.min(
                F.when(~F.col("value").isin(*_EMPTY_LINES), F.struct("tick", "value"))
            ).alias("first"),
            F.sort_array(F.collect_list(quote_transition)).alias("turns"),
        )
        .select(
            *(*_BLOCK_KEY_COLUMNS, "lines", "first_tick", "closing_tick", "first"),
            open_record_after_lines(F.lit(None)).alias("if_closed"),
            open_record_after_lines(F.lit(0)).alias("if_open"),
        )
        .withColumn("lines_before", F.sum("lines").over(global_window) - F.col("lines"))
        .withColumns(
            {
                "effects": F.collect_list(block_transition).over(preceding_window),
                "header": F.min(F.when(F.col("first").isNotNull(), first_line)).over(
                    file_window
                ),
            }
        )
        .withColumn(
            "open_at_entry",
            F.aggregate("effects", F.lit(None).cast("bigint"), open_record_after_block),
        )
        .withColumn(
            "open_at_exit",
            open_record_after_block(F.col("open_at_entry"), block_transition),
        )
    )
    expected_names = F.lit(list(headers))
    names = F.transform(
        csv_text.split_fields(F.col("header.value")),
        lambda name: strip(csv_text.field_value(name)),
    )
    has_unclosed_quote = (
        F.lead("path").over(file_window).isNull() & F.col("open_at_exit").isNotNull()
    )
    status = F.when(has_unclosed_quote, "bad_quoting").otherwise(
        csv_text.file_status(names, F.lit(0), expected_names)
    )
    layout = F.struct(
        F.col("header.number").alias("header_line"),
        F.size(names).alias("width"),
        csv_text.header_positions(names, expected_names).alias("positions"),
    )
    validated_layout = F.when(status.isin(csv_text.LOADED, "empty"), layout).otherwise(
        _raise_file_rejected(status)
    )
    position_columns = (
        "lines_before",
        "lines",
        "first_tick",
        "closing_tick",
        "open_at_entry",
        "open_at_exit",
    )
    return blocks.select(
        *_BLOCK_KEY_COLUMNS, *position_columns, validated_layout.alias("layout")
    )


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Return the text and ``row_no`` of each data record, given lines joined to their block summaries.

    Lines are shuffled once on ``stretch``, a key that groups complete records: one group per block, plus one per
    record that spans blocks. Each line preserves the in-quotes state, toggles it or resets it to a fixed value. The
    state before a line is therefore the value of the last reset, inverted once for every toggle since then.
    """
    line_in_block = F.col("tick") - F.col("first_tick") + 1
    line_no = F.when(
        line_in_block.between(1, F.col("lines")), F.col("lines_before") + line_in_block
    )
    partition_key = F.expr(
        """case when open_at_entry is not null and tick <= closing_tick then open_at_entry
        when line >= open_at_exit then open_at_exit else -lines_before end"""
    )
    running_window = Window.partitionBy("stretch").orderBy("line")
    preceding_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
    opens, stays, flipped = map(F.col, ("opens", "stays", "flipped"))
    last_reset = F.last(
        F.when(opens == stays, opens != flipped), ignorenulls=True
    ).over(preceding_window)
    return (
        lines.withColumn(
            "line",
            line_no.otherwise(
                _raise_file_rejected(F.lit("it was split differently when read again"))
            ),
        )
        .withColumn("stretch", partition_key)
        .withColumn(
            "flipped", F.count_if(opens & ~stays).over(preceding_window) % 2 == 1
        )
        .withColumn(
            "start",
            F.when(F.coalesce(last_reset, F.lit(False)) == flipped, F.col("line")),
        )
        .withColumn("row_no", F.max("start").over(running_window))
        .groupBy("stretch", "row_no", "path", "source_file", "layout")
        .agg(
            F.array_join(
                F.sort_array(F.collect_list(F.struct("line", "value")))["value"], "\n"
            ).alias("value")
        )
        .filter(
            F.when(
                ~F.col("value").isin(*_EMPTY_LINES),
                F.col("row_no") > F.col("layout.header_line"),
            )
        )
    )


def _raise_file_rejected(status: Column) -> Column:
    return F.raise_error(F.format_string("Refused %s: %s", "path", status))


def _natural_sort_key(name: Column) -> Column:
    """Return a natural sort key, so that ``part-9`` sorts before ``part-10``."""
    padded = F.regexp_replace(name, r"\d+", "0" * 12 + "$0")
    return F.regexp_replace(padded, r"0*(\d{12,})", "$1")
