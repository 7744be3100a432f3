"""Parse CSV text into arrays of records, cells and column names.

Spark's CSV reader cannot skip a different preamble in each file, handle per-file column order or
report the number of cells in a record, so extracts are parsed with these functions instead.
"""

import re
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

LINE_END = r"\r?\n"
NULL_VALUES = ("", "NA")

# A quoted cell can span lines only if its closing quote ends a cell and appears within this many
# lines. Otherwise the opening quote is treated as a literal, so later records are not consumed.
MAX_CELL_LINES = 10_000

# Possessive quantifiers prevent recursion in the regex engine, regardless of cell length.
_QUOTED_CONTENT = r'(?:[^"\n]++|"")*+'
_QUOTED_PREFIX = rf'[ \t]*+"{_QUOTED_CONTENT}'
_CLOSING_QUOTE = r'"(?=[ \t]*+(?:,|\r?\n|\r?\z))'
_QUOTED_CELL = rf'{_QUOTED_PREFIX}(?:"|(?:\n{_QUOTED_CONTENT}){{1,{MAX_CELL_LINES}}}+{_CLOSING_QUOTE})'
_CELL = rf"(?:{_QUOTED_CELL})?+(?:[^,\r\n]++|\r(?!\n|\z))*+"
_RECORD = rf"(?!{LINE_END}|\r?\z){_CELL}(?:,{_CELL})*+"

# Fast path: most records have no padding or values that need quoting, and can be split on commas.
_PLAIN_VALUE = r'(?![ \t])[^",]*+(?<![ \t])'
_SIMPLE_RECORD = (
    rf'^(?:"{_PLAIN_VALUE}"|{_PLAIN_VALUE})(?:,(?:"{_PLAIN_VALUE}"|{_PLAIN_VALUE}))*+\z'
)

# Applied in order before lower-casing: ARRVtoNTFYmins becomes arr_vto_ntf_ymins.
_NAME_RULES = (
    (r"(?<=[A-Z])(?=[A-Z][a-z])|(?<=[a-z])(?=[A-Z])|[^A-Za-z0-9]+", "_"),
    (r"^_|_$", ""),
    (r"^$", "x"),
)


def drop_byte_order_mark(text: Column) -> Column:
    """Remove the leading byte-order mark (BOM) that spreadsheet exports add."""
    return F.when(
        text.startswith("\N{BYTE ORDER MARK}"), F.substr(text, F.lit(2))
    ).otherwise(text)


def starts_with_cells(line: Column, cells: Sequence[str]) -> Column:
    """Check whether a line starts with the given cells, ignoring padding and quotes."""
    prefix_pattern = ",".join(rf'[ \t"]*\Q{cell}\E[ \t"]*' for cell in cells)
    return line.rlike(rf"^{prefix_pattern}(?:,|\z)")


def split_records(text: Column) -> Column:
    """Split CSV text into records, preserving quoted line breaks and skipping empty lines."""
    return F.regexp_extract_all(text, F.lit(_RECORD), 0)


def ends_inside_quotes(line: Column) -> Column:
    """Check whether a record's first line ends inside a quoted cell. Ignore mid-cell quotes."""
    return line.rlike(
        rf'^(?:(?:{_QUOTED_PREFIX}"|(?![ \t]*+"))[^,]*+,)*+{_QUOTED_PREFIX}\z'
    )


def closes_quoted_cell(line: Column) -> Column:
    """Check whether a line's first unescaped quote can close a multiline cell; null if absent."""
    return F.when(
        line.rlike(f'^{_QUOTED_CONTENT}"'),
        line.rlike(f"^{_QUOTED_CONTENT}{_CLOSING_QUOTE}"),
    )


def split_cells(record: Column) -> Column:
    """Split a record into unquoted, trimmed cells, including empty ones."""

    def unquote(cell: Column) -> Column:
        unescaped = F.replace(
            F.substring(cell, 2, F.length(cell) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(cell.like('"%"'), _strip_padding(unescaped)).otherwise(cell)

    cells = F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(f"({_CELL}),"), 1)
    parsed_cells = F.transform(F.transform(cells, _strip_padding), unquote)
    fast_path_cells = F.split(F.replace(record, F.lit('"')), ",")
    return F.when(record.rlike(_SIMPLE_RECORD), fast_path_cells).otherwise(parsed_cells)


def _strip_padding(cell: Column) -> Column:
    return F.btrim(cell, F.lit(" \t"))


def select_cell_values(cells: Column, positions: Column) -> Column:
    """Select cells by 1-based position, returning null for absent cells and ``NULL_VALUES``."""

    def get_value(position: Column) -> Column:
        cell = F.get(cells, position - 1)
        return F.when(~cell.isin(*NULL_VALUES), cell)

    return F.transform(positions, get_value)


def uniform_name(heading: Column) -> Column:
    """Convert a header cell to snake_case."""
    for pattern, replacement in _NAME_RULES:
        heading = F.regexp_replace(heading, pattern, replacement)
    return F.lower(heading)


def suffix_duplicate_names(names: Column) -> Column:
    """Append ``_2``, ``_3`` and so on to repeated names in an array."""

    def add_suffix(name: Column, index: Column) -> Column:
        occurrence = index + 1 - F.size(F.array_remove(F.slice(names, 1, index), name))
        return F.concat_ws("_", name, F.when(occurrence > 1, occurrence))

    all_unique = F.array_size(F.array_distinct(names)) == F.array_size(names)
    return F.when(all_unique, names).otherwise(F.transform(names, add_suffix))


def normalize_column_names(headers: Sequence[str]) -> list[str]:
    """Convert column names to snake_case and suffix duplicates, as for CSV headers.

    Example: ``df.toDF(*normalize_column_names(df.columns))``.
    """
    seen: Counter[str] = Counter()
    names = []
    for heading in headers:
        for pattern, replacement in _NAME_RULES:
            heading = re.sub(pattern, replacement, heading)
        name = heading.lower()
        seen[name] += 1
        names.append(name if seen[name] == 1 else f"{name}_{seen[name]}")
    return names
