"""Read records from CSV files of any size in parallel input splits.

Spark's CSV reader supports one line ending per file, and reads a file with quoted line breaks in
a single task. Here Spark divides files into *splits* (the ``piece`` column) at line feeds, quoted
or not. A split alone does not show whether it starts inside a quoted field, so a first pass computes
each split's quote state transition and chains these few transitions in file order. A second pass
then merges lines into records.

A line or split either *sets* the quote state to a fixed value, *flips* it, or leaves it unchanged.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    lag,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    posexplode_outer,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from veilhouse.operators.joins import lookup_join, estimate_row_bytes
from veilhouse.sources.csv_text import ends_in_quotes, extract_records
from veilhouse.sources.scratch import materialize_measuring

_SPLIT_KEYS = ["file", "piece"]


def read_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read all files under ``path`` as LF-delimited lines of ``text``, with their file and split."""
    return reader.text(path, lineSep="\n", recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("piece"),
        (col("_metadata.file_block_length") < col("_metadata.file_size")).alias(
            "is_cut"
        ),
        col("value").alias("text"),
    )


def assemble_records(lines_df: DataFrame) -> DataFrame:
    """Assemble `read_lines` output, in its original order, into ``file``, ``is_header`` and raw ``record``.

    Records may end in LF, CRLF or CR, even within one file. Quotes inside unquoted fields and
    unclosed quotes are treated as literal text.
    """
    chunks_df = _merge_multiline_records(
        _with_quote_transitions(
            lines_df.withColumn("line", monotonically_increasing_id())
        )
    )
    records_df = chunks_df.select(
        "file", "leads", posexplode_outer(extract_records(col("text")))
    )
    is_header = (col("leads") & (col("pos") == 0)).alias("is_header")
    return records_df.where("col IS NOT NULL").select(
        "file", is_header, col("col").alias("record")
    )


def _with_quote_transitions(lines_df: DataFrame) -> DataFrame:
    text = col("text")
    from_inside = ~text.contains('"') | ends_in_quotes(concat(lit('"'), text))
    end_states_df = lines_df.withColumns(
        {"from_outside": ends_in_quotes(text), "from_inside": from_inside}
    )
    return end_states_df.select(
        *lines_df.columns,
        when(col("from_outside") == col("from_inside"), col("from_inside")).alias(
            "sets"
        ),
        (col("from_outside") & ~col("from_inside")).alias("flips"),
        text.rlike(r"[^\r]").alias("has_text"),
    )


def _with_quote_states(
    transitions_df: DataFrame, window: WindowSpec, initial_state: Column
) -> DataFrame:
    """Add ``starts_open`` and ``ends_open``: whether a line or split starts or ends inside quotes."""
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parity_df = transitions_df.withColumn(
        "flipped", count_if("flips").over(cumulative_window) % 2 == 1
    )
    base_state = last(col("sets") != col("flipped"), ignorenulls=True).over(
        cumulative_window
    )
    end_states_df = parity_df.withColumn(
        "ends_open", coalesce(base_state, initial_state) != col("flipped")
    )
    return end_states_df.withColumn(
        "starts_open", coalesce(lag("ends_open").over(window), initial_state)
    )


def _compute_split_start_states(lines_df: DataFrame) -> DataFrame:
    """Compute whether each split after a file's first starts inside quotes and has text before it."""
    set_at = when(col("sets").isNotNull(), col("line"))
    n_flips_since_set = size(F.filter("flips", lambda line: line > col("set_at")))
    splits_df = (
        lines_df.where("is_cut")
        .groupBy(*_SPLIT_KEYS)
        .agg(
            max_by("sets", set_at).alias("sets"),
            coalesce(F.max(set_at), lit(-1)).alias("set_at"),
            collect_list(when(col("flips"), col("line"))).alias("flips"),
            bool_or("has_text").alias("has_text"),
        )
        .withColumn("flips", n_flips_since_set % 2 == 1)
        .withColumn("sets", col("sets") != col("flips"))
    )
    file_window = Window.partitionBy("file").orderBy("piece")
    has_text_before = bool_or("has_text").over(
        file_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        _with_quote_states(splits_df, file_window, lit(False))
        .select(
            *_SPLIT_KEYS,
            col("starts_open").alias("piece_open"),
            has_text_before.alias("text_before"),
        )
        .where("piece > 0")
    )


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Merge lines into ``text`` chunks of complete records; ``leads`` marks a file's header chunk."""
    splits_df = _compute_split_start_states(lines_df)
    splits_df, n_bytes = materialize_measuring(
        splits_df, F.sum(estimate_row_bytes(splits_df.schema))
    )
    joined_df = lookup_join(
        lines_df, splits_df, _SPLIT_KEYS, "left", n_bytes or 0, n_rows=0
    )
    joined_df = joined_df.fillna(False, ["piece_open", "text_before"])

    split_window = Window.partitionBy(*_SPLIT_KEYS).orderBy("line")
    is_first_text = col("has_text") & (count_if("has_text").over(split_window) == 1)
    chunks_df = (
        _with_quote_states(joined_df, split_window, col("piece_open"))
        .withColumn("run", count_if(~col("starts_open")).over(split_window))
        .withColumn("leads", is_first_text & ~col("text_before"))
        .groupBy(*_SPLIT_KEYS, "run")
        .agg(
            *_build_line_merge_aggs("line"),
            max_by("ends_open", "line").alias("ends_open"),
        )
    )

    # Run 0 continues a record from the previous split. Only records that span splits are reshuffled.
    is_partial = (col("run") == 0) | col("ends_open")
    file_window = Window.partitionBy("file").orderBy("piece", "run")
    reassembled_df = (
        chunks_df.where(is_partial)
        .withColumn("whole", count_if(col("run") > 0).over(file_window))
        .groupBy("file", "whole")
        .agg(*_build_line_merge_aggs("piece"))
        .drop("whole")
    )
    return (
        chunks_df.where(~is_partial)
        .select(reassembled_df.columns)
        .union(reassembled_df)
    )


def _build_line_merge_aggs(order_col: str) -> tuple[Column, Column]:
    sorted_texts = sort_array(collect_list(struct(order_col, "text")))["text"]
    return array_join(sorted_texts, "\n").alias("text"), bool_or("leads").alias("leads")
