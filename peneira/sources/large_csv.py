"""Block-parallel reader for CSV files too large for one task, preserving each record's row number.

Each file is split into blocks. Records are numbered in read order within a block, and the cumulative
record count of the preceding blocks gives the block's row offset in its file. This avoids sorting or
shuffling the records. Only files with line breaks inside quoted fields need a shuffle, to reassemble
their multiline records.

Parsing follows `peneira.sources.csv_files`, but lines must end in LF or CRLF for a file to be splittable.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_and,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    floor,
    isnotnull,
    lag,
    last,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from peneira.functions import delimited, encodings
from peneira.functions.fields import as_column, derive_columns
from peneira.functions.text import has_content
from peneira.operators.scaling import (
    join_file_metadata,
    top_n_per_group,
    check_broadcastable,
    salted_join,
)
from peneira.sources.csv_files import MALFORMED_QUOTE_ERROR, HEADER_ROW
from peneira.workspace import materialize

# Returns `source`, `n_bytes`, `block` and `data` for each line. Each block is read in order by one task.
# Given a DataFrame with `source`, it reads only those files and joins in the other columns. The byte order
# mark is stripped, and an unreadable block yields a single null line.
LineReader = Callable[[DataFrame | None], DataFrame]

_BLOCK_KEYS = ["source", "block"]
_MAX_LINE_GROUPS_PER_BLOCK = 1 << 18


def read_large_csv(
    spark: SparkSession,
    paths: Sequence[str],
    encoding: str | None = None,
    delimiter: str | None = None,
) -> DataFrame:
    """Read CSV files from any Hadoop filesystem with `parse_csv_lines`. `source` holds the file's URI."""
    lines = spark.read.text(list(paths), lineSep="\n").select(
        col("_metadata.file_path").alias("source"),
        col("_metadata.file_size").alias("n_bytes"),
        col("_metadata.file_block_start").alias("block"),
        col("value").cast("binary").alias("data"),
    )

    def read_lines(files: DataFrame | None) -> DataFrame:
        if files is None:
            return lines
        files, is_broadcastable = check_broadcastable(files)
        if is_broadcastable:
            return lines.join(broadcast(files), "source")
        joined = salted_join(_with_read_order(lines), files, ["source"], "block")
        return (
            joined.repartition(*_BLOCK_KEYS)
            .sortWithinPartitions(*_BLOCK_KEYS, "serial")
            .drop("serial")
        )

    return parse_csv_lines(read_lines, encoding, delimiter)


def parse_csv_lines(
    read_lines: LineReader, encoding: str | None = None, delimiter: str | None = None
) -> DataFrame:
    """Parse CSV lines into records with `source`, `row_no` and `cells`. The header is row -1.

    Pass both `encoding` and `delimiter` to skip format detection. Rows are not padded or truncated.
    Each row also includes its file's format and `n_rows`. A file with malformed quoting yields one
    row with `problem` set, and a file with an unreadable block yields no rows.
    """
    has_format = encoding is not None or delimiter is not None
    if has_format and (
        encoding not in encodings.ENCODINGS or delimiter not in delimited.DELIMITERS
    ):
        raise ValueError(
            f"give neither, or one each of {encodings.ENCODINGS} and {delimited.DELIMITERS}"
        )
    format_cols = (
        {"encoding": lit(encoding), "delimiter": lit(delimiter)} if has_format else {}
    )
    formats = None if has_format else detect_formats(read_lines)

    def read_decoded_lines(files: DataFrame | None) -> DataFrame:
        return _decode_lines(read_lines(files).withColumns(format_cols)).select(
            *_BLOCK_KEYS, "delimiter", "text"
        )

    records, blocks = _assign_row_numbers(
        _with_read_order(_split_records(read_decoded_lines(formats)))
    )
    malformed_files = blocks.where("is_broken").select("source").distinct()
    if not malformed_files.isEmpty():
        multiline_records, blocks = _assign_row_numbers(
            _parse_multiline_records(
                read_decoded_lines(
                    malformed_files
                    if has_format
                    else formats.join(malformed_files, "source")
                )
            )
        )
        records = records.unionByName(multiline_records)
        malformed_files = malformed_files.join(
            blocks.where(~col("is_broken")), "source", "left_anti"
        )
    records = records.unionByName(
        malformed_files.withColumn("problem", lit(MALFORMED_QUOTE_ERROR)),
        allowMissingColumns=True,
    )
    return (
        records.withColumns(format_cols)
        if has_format
        else join_file_metadata(records, formats, ["source"], "row_no")
    )


def detect_formats(read_lines: LineReader) -> DataFrame:
    """Detect the `encoding` and `delimiter` of each readable `source` file, with a confidence for each."""
    data = col("data")
    lines_by_file = read_lines(None).groupBy("source", "n_bytes")
    encoding_stats = lines_by_file.agg(
        # The line reader strips the byte order mark, so infer it from the file size exceeding the total line length.
        (col("n_bytes") > F.sum(length(data) + 1)).alias("has_mark"),
        bool_and(encodings.is_utf8(data)).alias("is_utf8"),
        bool_and(encodings.is_utf8(data) & encodings.is_single_byte(data)).alias(
            "is_ascii"
        ),
        F.sum(encodings.count_invalid_cp1252_bytes(data)).alias("n_against_cp1252"),
        F.sum(encodings.count_control_bytes(data)).alias("n_controls"),
        bool_and(data.isNotNull()).alias("is_whole"),
    ).where("is_whole")
    detected = as_column(encodings.choose_encoding)
    file_encodings = encoding_stats.select(
        "source",
        detected.encoding.alias("encoding"),
        detected.confidence.alias("encoding_confidence"),
    )
    file_encodings = materialize(file_encodings, "encodings")

    non_blank_lines = _decode_lines(read_lines(file_encodings)).where(
        has_content(col("text"))
    )
    first_lines = top_n_per_group(
        _with_read_order(non_blank_lines),
        ["source"],
        ["block", "serial"],
        delimited.SNIFF_SAMPLE_LINES,
    )
    samples = file_encodings.join(
        first_lines.groupBy("source").agg(_concat_lines()), "source", "left"
    ).fillna({"text": ""})
    formats = derive_columns(samples, delimited.DELIMITER_FIELDS)
    return materialize(
        formats.select(*file_encodings.columns, "delimiter", "delimiter_confidence"),
        "formats",
    )


def _decode_lines(lines: DataFrame) -> DataFrame:
    return lines.withColumn(
        "text", when(isnotnull("data"), encodings.decode(col("data"), col("encoding")))
    )


def _with_read_order(df: DataFrame) -> DataFrame:
    """Add a `serial` column in read order. Each block is read sequentially by one task, even on retry."""
    return df.withColumn("serial", monotonically_increasing_id())


def _concat_lines() -> Column:
    sorted_lines = sort_array(collect_list(struct("block", "serial", "text")))
    return array_join(sorted_lines.text, "\n").alias("text")


def _split_records(df: DataFrame) -> DataFrame:
    """Explode `text` into one row per record, preserving the single null row of an unreadable block."""
    text = col("text")
    records = when(text.isNull(), array(text)).otherwise(
        delimited.split_records(text, col("delimiter"))
    )
    return df.select("*", posexplode(records).alias("piece", "record")).drop("text")


def _assign_row_numbers(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the numbered records of well-formed files and the block metadata of fully readable files.

    Each block's `is_broken` flag indicates whether its file is malformed.

    The records are materialized first. A second scan might split the files differently, since block
    sizes depend on the number of active executors.
    """
    is_well_formed = delimited.is_well_formed(col("record"), col("delimiter"))
    records = materialize(
        records.select(
            *_BLOCK_KEYS, "serial", "record", "delimiter", is_well_formed.alias("sound")
        ),
        "records",
    )
    block_stats = records.groupBy(*_BLOCK_KEYS).agg(
        F.min("serial").alias("first_serial"),
        count("*").alias("n_records"),
        bool_and("sound").alias("sound"),
        bool_and(isnotnull("record")).alias("was_read"),
    )
    file_window = Window.partitionBy("source")
    row_offset = F.sum("n_records").over(file_window.orderBy("block")) - col(
        "n_records"
    )
    blocks = block_stats.select(
        *_BLOCK_KEYS,
        (row_offset - col("first_serial") + HEADER_ROW).alias("shift"),
        (F.sum("n_records").over(file_window) - 1).alias("n_rows"),
        (~bool_and("sound").over(file_window)).alias("is_broken"),
        bool_and("was_read").over(file_window).alias("is_whole"),
        "n_records",
    )
    blocks = materialize(blocks.where("is_whole"), "blocks")
    numbered_records = (
        join_file_metadata(
            records,
            blocks.where(~col("is_broken")),
            _BLOCK_KEYS,
            "serial",
            n_rows="n_records",
        )
        .withColumn("fields", delimited.split_fields(col("record"), col("delimiter")))
        .select(
            "source",
            (col("serial") + col("shift")).alias("row_no"),
            delimited.to_cells(col("fields")).alias("cells"),
            "n_rows",
            size("fields").alias("n_columns"),
        )
    )
    return numbered_records, blocks


def _propagate_quote_state(segments: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose the quote state transitions of segments (lines or blocks) cumulatively over `window`.

    `if_outside` and `if_inside` indicate whether a segment ends inside quotes when it starts outside or inside.
    A segment therefore preserves, toggles or resets the state, and only toggles after the last reset matter.
    """
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    if_outside = col("if_outside")
    if_inside = col("if_inside")
    flipped = col("flipped")
    reset_state = last(
        when(if_outside == if_inside, if_outside != flipped), ignorenulls=True
    ).over(cumulative_window)
    return (
        segments.withColumn(
            "flipped",
            count_if(if_outside & ~if_inside).over(cumulative_window) % 2 == 1,
        )
        .withColumn("settled", reset_state)
        .withColumns(
            {
                "if_outside": coalesce("settled", lit(False)) != flipped,
                "if_inside": coalesce("settled", lit(True)) != flipped,
            }
        )
        .drop("flipped", "settled")
    )


def _parse_multiline_records(lines: DataFrame) -> DataFrame:
    """Parse files whose quoted fields span lines. A file with an unterminated quote yields no records.

    A line group (`paragraph`) is a run of lines up to one that ends outside quotes. A block's initial
    quote state is not known up front, so its line groups are numbered for both states, and the block
    summaries then determine which numbering applies.
    """
    text = col("text")
    delimiter = col("delimiter")
    block_window = Window.partitionBy(*_BLOCK_KEYS).orderBy("serial")
    preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
    states = {
        "if_outside": delimited.ends_inside_quotes(text, delimiter),
        "if_inside": delimited.ends_inside_quotes(concat(lit('"'), text), delimiter),
    }
    lines = _propagate_quote_state(
        _with_read_order(lines).withColumns(states), block_window
    )
    lines = lines.withColumns(
        {
            f"place_{state}": count_if(~col(state)).over(preceding_window)
            for state in states
        }
    )
    lines = materialize(lines, "lines")

    def select_by_start_state(prefix: str) -> Column:
        return when(col("starts_inside"), col(f"{prefix}_if_inside")).otherwise(
            col(f"{prefix}_if_outside")
        )

    file_window = Window.partitionBy("source")
    ordered_file_window = file_window.orderBy("block")
    block_summaries = lines.groupBy(*_BLOCK_KEYS).agg(
        *(max_by(state, "serial").alias(state) for state in states),
        *(count_if(~col(state)).alias(f"n_{state}") for state in states),
        bool_and(text.isNotNull()).alias("was_read"),
    )
    block_starts = (
        _propagate_quote_state(block_summaries, ordered_file_window)
        .withColumn(
            "starts_inside", lag("if_outside", default=False).over(ordered_file_window)
        )
        .withColumn(
            "offset",
            F.sum(select_by_start_state("n")).over(ordered_file_window)
            - select_by_start_state("n"),
        )
        .withColumn("is_left_open", max_by("if_outside", "block").over(file_window))
        .withColumn("is_whole", bool_and("was_read").over(file_window))
        .where("is_whole AND NOT is_left_open")
        .select(*_BLOCK_KEYS, "starts_inside", "offset")
    )
    line_groups = (
        join_file_metadata(lines, block_starts, _BLOCK_KEYS, "serial")
        .groupBy(
            "source",
            "delimiter",
            (col("offset") + select_by_start_state("place")).alias("paragraph"),
        )
        .agg(_concat_lines())
        .withColumn("block", floor(col("paragraph") / _MAX_LINE_GROUPS_PER_BLOCK))
    )
    serial = row_number().over(
        Window.partitionBy(*_BLOCK_KEYS).orderBy("paragraph", "piece")
    )
    return _split_records(line_groups).withColumn("serial", serial.cast("bigint"))
