"""Parse the text of extract files into records.

An extract starts with any number of preamble lines, followed by a header whose spelling and column
order vary between files. In this module, ``files_df`` has columns ``file_name`` and ``content``.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkflow import schema, settings
from linkflow.functions import csv_text
from linkflow.functions.formats import read_leading_iso_date
from linkflow.operators.columns import with_column_computed_once
from linkflow.operators.joins import null_safe_join, union_by_name
from linkflow.operators.ranking import with_row_number
from linkflow.operators.timeline import AT
from linkflow.runtime import counting, materialise
from linkflow.sources.lines import join_into_records, concat_lines

OK = "ok"
NO_HEADER = "no_header"
MANY_HEADERS = "many_headers"
NO_DATE = "no_date"

_HEADER_METADATA_COLUMNS = ("file_name", "status", "names", "places")


@dataclass(frozen=True)
class Layout:
    """A sender's header format: its leading cells and any custom column ``headings``."""

    header_start: Sequence[str] = settings.HEADER_START
    headings: Mapping[str, str] = field(default_factory=dict)
    search_lines: int = settings.HEADER_SEARCH_LINES

    def __post_init__(self) -> None:
        if unknown_columns := set(self.headings) - set(schema.EXTRACT):
            raise ValueError(f"an extract has no columns {sorted(unknown_columns)}")

    def names(self) -> list[str]:
        """Return the sender's normalized names for the extract columns, in schema order."""
        return csv_text.normalize_column_names(
            [self.headings.get(name, name) for name in schema.EXTRACT]
        )


STANDARD_LAYOUT = Layout()


def file_date() -> Column:
    """Parse the extract date from the file name prefix; null if it is not a valid date."""
    return read_leading_iso_date("file_name")


def _find_header_lines(content: Column, layout: Layout) -> Column:
    """Return the header lines, each with its ``number``, ``headings`` and normalized ``names``."""

    def with_field(
        lines: Column, name: str, value_fn: Callable[[Column], Column]
    ) -> Column:
        return F.transform(lines, lambda line: line.withField(name, value_fn(line)))

    def with_line_number(text: Column, index: Column) -> Column:
        return F.struct((index + 1).alias("number"), text.alias("text"))

    max_lines = layout.search_lines
    head = csv_text.drop_byte_order_mark(
        F.substring_index(content, "\n", max_lines + 1)
    )
    lines = F.transform(
        F.slice(F.split(head, csv_text.LINE_END), 1, max_lines), with_line_number
    )
    headers = F.filter(
        lines, lambda line: csv_text.starts_with_cells(line.text, layout.header_start)
    )
    headers = with_field(
        headers, "headings", lambda line: csv_text.split_cells(line.text)
    )
    headers = with_field(
        headers, "names", lambda line: F.transform(line.headings, csv_text.uniform_name)
    )
    return with_field(
        headers, "names", lambda line: csv_text.suffix_duplicate_names(line.names)
    )


def read_headers(files_df: DataFrame, layout: Layout = STANDARD_LAYOUT) -> DataFrame:
    """Return one row per file with its header metadata and the ``body`` after the header.

    ``status`` is ``ok`` if exactly one header line was found. Only then are these populated:
    ``header_line``, ``headings`` (raw cells), ``names`` (normalized cells) and ``places`` (the
    1-based position of each extract column in the header, or 0 if it is missing).
    """
    expected_sql = ", ".join(f"'{name}'" for name in layout.names())
    body_start = "octet_length(substring_index(content, chr(10), header.number)) + 2"
    return (
        with_column_computed_once(
            files_df, "found", _find_header_lines(F.col("content"), layout)
        )
        .withColumn("header", F.expr("IF(size(found) = 1, found[0], NULL)"))
        .selectExpr(
            "file_name",
            "size(found) AS header_count",
            f"decode(size(found), 1, '{OK}', 0, '{NO_HEADER}', '{MANY_HEADERS}') AS status",
            "header.number AS header_line",
            "header.headings",
            "header.names",
            f"transform(array({expected_sql}), n -> int(array_position(header.names, n))) AS places",
            f"string(substr(binary(content), {body_start})) AS body",
        )
    )


def header_cells(files_df: DataFrame, layout: Layout = STANDARD_LAYOUT) -> DataFrame:
    """Return one row per cell of each valid header, with its raw and normalized name."""
    cells = F.posexplode(F.arrays_zip("headings", "names")).alias("index", "cell")
    return (
        read_headers(files_df, layout)
        .select("file_name", cells)
        .select(
            "file_name",
            (F.col("index") + 1).alias("position"),
            F.col("cell.headings").alias("raw_name"),
            F.col("cell.names").alias("column_name"),
        )
    )


def detect_column_drift(
    files_df: DataFrame, layout: Layout = STANDARD_LAYOUT
) -> DataFrame:
    """For every file with an accepted header, how its columns differ from the expected ones."""
    expected = F.lit(layout.names())
    missing = F.array_except(expected, "names")
    extra = F.array_except("names", expected)
    positions = F.array_remove("places", 0)
    return (
        read_headers(files_df, layout)
        .where(F.col("status") == OK)
        .select(
            "file_name",
            F.size("names").alias("column_count"),
            F.array_join(F.sort_array(missing), ",").alias("missing"),
            F.array_join(F.sort_array(extra), ",").alias("extra"),
            (positions != F.sort_array(positions)).alias("reordered"),
            (F.size(missing) + F.size(extra) == 0).alias("conforms"),
        )
    )


def compare_batch_headers(
    headers_df: DataFrame, batch_key: Column, layout: Layout
) -> DataFrame:
    """Report schema drift for each valid header and for its batch, grouped by ``batch_key``.

    ``width`` counts the batch's distinct column names. ``missing`` lists expected columns absent
    from all its files, and ``extra`` lists unexpected ones. ``own_missing`` and ``own_extra`` are
    the per-file equivalents. ``is_bad`` flags files that contribute to ``missing`` or ``extra``.
    """
    expected = F.lit(layout.names())

    def to_sorted_csv(names: Column) -> Column:
        return F.array_join(F.sort_array(names), ",")

    valid_df = headers_df.where(F.col("status") == OK).withColumn("batch", batch_key)
    names_by_batch = valid_df.select("batch", F.explode("names").alias("name")).groupBy(
        "batch"
    )
    batch_drift_df = names_by_batch.agg(F.collect_set("name").alias("joint")).select(
        "batch",
        F.size("joint").alias("width"),
        to_sorted_csv(F.array_except(expected, "joint")).alias("missing"),
        to_sorted_csv(F.array_except("joint", expected)).alias("extra"),
    )
    return (
        null_safe_join(valid_df, batch_drift_df, ["batch"])
        .withColumn("own_missing", to_sorted_csv(F.array_except(expected, "names")))
        .withColumn("own_extra", to_sorted_csv(F.array_except("names", expected)))
        .withColumn("is_bad", F.concat("missing", "own_extra") != "")
        .drop("status", "names")
    )


def _keep_names_on_first_record(records_df: DataFrame) -> DataFrame:
    """Keep a file's column ``names`` on record 0 only, and add the column count as ``width``."""
    names = F.expr("IF(record_no = 0, names, NULL)")
    return records_df.withColumns({"names": names, "width": F.array_size("names")})


def _parse_record_columns(records_df: DataFrame) -> DataFrame:
    """Parse each ``record`` into the extract columns, using the positions in ``places``."""
    df = with_column_computed_once(
        records_df, "cells", csv_text.split_cells(F.col("record"))
    )
    df = with_column_computed_once(
        df, "picked", csv_text.select_cell_values(F.col("cells"), F.col("places"))
    )
    return df.selectExpr(
        "file_name",
        "record_no",
        "status",
        "names",
        "width AS header_cells",
        "array_size(cells) AS cells",
        *(
            f"get(picked, {index}) AS {name}"
            for index, name in enumerate(schema.EXTRACT)
        ),
    )


@dataclass(frozen=True)
class Extracts:
    """Parsed extract files. ``rows`` holds each file's records, with its header as record 0.

    Keeping both in one DataFrame lets a job store records, column names and rejects in one scan.
    ``files`` holds only the headers, which can be computed without parsing any records.
    """

    rows: DataFrame
    files: DataFrame
    stored_records: int | None = None

    @classmethod
    def from_texts(
        cls,
        files_df: DataFrame,
        layout: Layout = STANDARD_LAYOUT,
        deal_out: bool = True,
    ) -> "Extracts":
        """Parse files that each fit in a single row.

        If ``deal_out`` is set, records are repartitioned before being split into cells (the most
        expensive step), so a large file is parsed in parallel across tasks.
        """
        records = F.coalesce(csv_text.split_records(F.col("body")), F.array())
        padded_records = F.concat(F.array(F.lit(None)), records)
        indexed_records = F.posexplode(padded_records).alias("record_no", "record")
        headers_df = read_headers(files_df, layout)
        records_df = _keep_names_on_first_record(
            headers_df.select(*_HEADER_METADATA_COLUMNS, indexed_records)
        )
        if deal_out:
            records_df = records_df.repartition("file_name", "record_no")
        return cls(_parse_record_columns(records_df), headers_df)

    @classmethod
    def from_lines(
        cls, lines_df: DataFrame, layout: Layout = STANDARD_LAYOUT
    ) -> "Extracts":
        """Parse files of any size from rows of ``file_name``, a sortable ``order`` and ``line``."""
        lines_df = materialise(
            with_row_number(lines_df, ["file_name"], ["order"], AT).drop("order")
        )
        file_heads_df = (
            lines_df.where(F.col(AT) <= layout.search_lines)
            .groupBy("file_name")
            .agg(F.concat(concat_lines(), F.lit("\n")).alias("content"))
        )
        headers_df = materialise(
            read_headers(file_heads_df, layout).select(
                *_HEADER_METADATA_COLUMNS, "header_line"
            )
        )
        joined_df = null_safe_join(
            lines_df,
            headers_df.select("file_name", "header_line"),
            ["file_name"],
            "inner",
        )
        records_df = join_into_records(
            joined_df.where(F.col(AT) > F.col("header_line"))
        )
        dfs = [
            headers_df.withColumn("record_no", F.lit(0)),
            null_safe_join(records_df, headers_df, ["file_name"]),
        ]
        return cls(
            _parse_record_columns(_keep_names_on_first_record(union_by_name(dfs))),
            headers_df,
        )

    def stored(self, record_filter: Column | None = None) -> "Extracts":
        """Materialise all headers and the records, optionally filtered by ``record_filter``."""
        df = (
            self.rows
            if record_filter is None
            else self.rows.where((F.col("record_no") == 0) | record_filter)
        )
        df, record_count = counting(materialise, df, F.col("record_no") > 0)
        return Extracts(df, df.where("record_no = 0"), record_count)

    def __add__(self, other: "Extracts") -> "Extracts":
        return Extracts(
            union_by_name([self.rows, other.rows]),
            union_by_name([self.headers(), other.headers()]),
        )

    def headers(self) -> DataFrame:
        """Return ``file_name``, ``status`` and column ``names`` for every file that was read."""
        return self.files.select("file_name", "status", "names")

    def records(self) -> DataFrame:
        """Return ``file_name``, ``record_no`` and the extract columns as raw strings."""
        return self.rows.where("record_no > 0").select(
            "file_name", "record_no", *schema.EXTRACT
        )

    def ragged(self) -> DataFrame:
        """Return the records whose cell count differs from their header's."""
        mismatch_type = F.when(
            F.col("cells") < F.col("header_cells"), "short"
        ).otherwise("long")
        columns = ["file_name", "record_no", "cells", "header_cells"]
        ragged_df = self.rows.where("cells <> header_cells")
        return ragged_df.select(*columns, mismatch_type.alias("problem"), "call_number")

    def rejected(self, listing_df: DataFrame) -> DataFrame:
        """Return ``file_name`` and ``reason`` for files in ``listing_df`` without a valid header.

        A listed file that produced no rows is empty, so it is reported as having no header.
        """
        reason = F.coalesce("status", F.lit(NO_HEADER)).alias("reason")
        status_df = listing_df.select("file_name").join(
            self.headers(), "file_name", "left"
        )
        return status_df.select("file_name", reason).where(F.col("reason") != OK)
