"""Reassemble multiline CSV records from lines that are spread across partitions.

In this module, ``lines_df`` has columns ``file_name``, ``line`` and ``at_us`` (the line number).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkflow.functions.csv_text import (
    MAX_CELL_LINES,
    closes_quoted_cell,
    ends_inside_quotes,
)
from linkflow.operators.running import Aggregate, compute_running_aggregates
from linkflow.operators.timeline import AT
from linkflow.runtime import materialise

_LINE_KEYS = [AT, "file_name"]
_LINES_PER_SLICE = 250_000


def concat_lines() -> Column:
    """Return an aggregate that concatenates a small group of lines in line order."""
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(AT, "line")))["line"], "\n"
    )


def join_into_records(lines_df: DataFrame) -> DataFrame:
    """Group lines into CSV records, returning ``file_name``, ``record_no`` and ``record``.

    A line that starts inside quotes continues the previous record. Its final quote state can depend
    on its initial state, so both cases are evaluated. Each line then preserves, toggles or resets
    the state. The state before a line is derived from the last reset and the number of toggles
    since. A line only ends inside quotes if the next quote closes a cell within ``MAX_CELL_LINES``
    lines, which bounds the record size.
    """
    line = F.col("line")
    line_flags = {
        "opens": ends_inside_quotes(line),
        "stays_open": ends_inside_quotes(F.concat(F.lit('"'), line)),
        "closes": closes_quoted_cell(line),
        "blank": line.isin("", "\r"),
    }
    state_df = _ignore_unclosed_quotes(
        lines_df.withColumns(line_flags).select(*_LINE_KEYS, *line_flags)
    )
    state_df = _with_preceding_aggregate(
        state_df, "flips", F.sum, "int(opens AND NOT stays_open)"
    )
    # Markers sort by line number; the lowest bit is the state XOR the parity of earlier toggles.
    reset_marker = f"IF(opens = stays_open, {AT} * 2 + ((int(opens) + flips) & 1), 0)"
    state_df = _with_preceding_aggregate(state_df, "fixed", F.max, reset_marker)

    state_df = state_df.withColumn("starts", F.expr("1 - ((fixed + flips) & 1)"))
    state_df = _with_preceding_aggregate(
        state_df.where("starts = 0 OR NOT blank"), "records", F.sum, "starts"
    )
    return (
        lines_df.join(
            state_df.selectExpr(*_LINE_KEYS, "int(records + starts) AS record_no"),
            _LINE_KEYS,
        )
        .groupBy("file_name", "record_no")
        .agg(F.regexp_replace(concat_lines(), r"\r\z", "").alias("record"))
    )


def _ignore_unclosed_quotes(state_df: DataFrame) -> DataFrame:
    state_df = materialise(state_df)
    quotes_df = state_df.selectExpr(
        *_LINE_KEYS, f"IF(closes IS NULL, NULL, struct({AT}, closes)) AS quote"
    )
    next_quote_df = compute_running_aggregates(
        quotes_df, ["file_name"], {}, {"quote": F.min}, _LINES_PER_SLICE
    )
    is_closed = f"nvl(quote_after.closes AND quote_after.{AT} - {AT} <= {MAX_CELL_LINES}, false)"
    return (
        state_df.join(next_quote_df.select(*_LINE_KEYS, "quote_after"), _LINE_KEYS)
        .withColumns(
            {
                name: F.expr(f"{name} AND {is_closed}")
                for name in ("opens", "stays_open")
            }
        )
        .drop("closes", "quote_after")
    )


def _with_preceding_aggregate(
    df: DataFrame, name: str, aggregate: Aggregate, value_sql: str
) -> DataFrame:
    """Add the aggregate of a SQL expression over the file's earlier lines; 0 if there are none."""
    df = materialise(df)
    values_df = df.selectExpr(*_LINE_KEYS, f"{value_sql} AS {name}")
    running_df = compute_running_aggregates(
        values_df, ["file_name"], {name: aggregate}, slice_width=_LINES_PER_SLICE
    )
    return df.join(
        running_df.selectExpr(*_LINE_KEYS, f"nvl({name}_before, 0) AS {name}"),
        _LINE_KEYS,
    )
