"""Strict parsers for the text formats in an extract. Each takes the name of a string column.

The entire string must match a format. Malformed or out-of-range values return null instead of
raising an error, so a single bad cell never fails a job.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_YEAR = r"(?!0000)\d{4}"

# Day-first date formats used by senders, each mapped to the regex that the input must match.
DATE_FORMATS = {
    "d/M/yyyy": rf"\d\d?/\d\d?/{_YEAR}",
    "d-M-yyyy": rf"\d\d?-\d\d?-{_YEAR}",
    "d.M.yyyy": rf"\d\d?\.\d\d?\.{_YEAR}",
    "d/M/yy": r"\d\d?/\d\d?/\d\d",
    "d-MMM-yyyy": rf"\d\d?-[A-Za-z]{{3}}-{_YEAR}",
}

_HOUR_MINUTE = r"(?:[01]?\d|2[0-3]):[0-5]\d"


def _if_matches_sql(text_sql: str, regex: str, value_sql: str) -> str:
    return rf"IF({text_sql} RLIKE r'^{regex}\z', {value_sql}, NULL)"


def _parse_date_sql(text_sql: str) -> str:
    parse_exprs = (
        _if_matches_sql(text_sql, regex, f"try_to_date({text_sql}, '{date_format}')")
        for date_format, regex in DATE_FORMATS.items()
    )
    return f"coalesce({', '.join(parse_exprs)})"


def _clock_to_seconds_sql(time_sql: str) -> str:
    return f"""
        int(substring_index({time_sql}, ':', 1)) * 3600
        + int(substr({time_sql}, instr({time_sql}, ':') + 1, 2)) * 60
        + IF(length({time_sql}) > 5, int(substr({time_sql}, -2)), 0)
    """


def read_date(name: str) -> Column:
    """Parse a date in any of the ``DATE_FORMATS``. Two-digit years map to 2000-2099."""
    return F.expr(_parse_date_sql(name))


def read_leading_iso_date(name: str) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date from the start of a string."""
    prefix_sql = f"substr({name}, 1, 10)"
    return F.expr(
        _if_matches_sql(
            prefix_sql, rf"{_YEAR}-\d\d-\d\d", f"try_cast({prefix_sql} AS date)"
        )
    )


def read_clock(name: str) -> Column:
    """Parse ``H:mm`` or ``H:mm:ss`` into seconds since midnight."""
    return F.expr(
        _if_matches_sql(
            name, rf"{_HOUR_MINUTE}(?::[0-5]\d)?", _clock_to_seconds_sql(name)
        )
    )


def read_date_time(name: str) -> Column:
    """Parse a date followed by a single space and ``H:mm`` into a ``timestamp_ntz``."""
    # The lambda also makes Spark's codegen emit one small method per column of a record. A single
    # method for all 34 columns exceeds the JVM's JIT size limit and runs four times slower.
    date_sql = f"transform(array(substring_index({name}, ' ', 1)), text -> {_parse_date_sql('text')})[0]"
    seconds_sql = _clock_to_seconds_sql(f"substring_index({name}, ' ', -1)")
    timestamp_sql = (
        f"timestampadd(SECOND, {seconds_sql}, cast({date_sql} AS timestamp_ntz))"
    )
    return F.expr(_if_matches_sql(name, rf"[^ ]+ {_HOUR_MINUTE}", timestamp_sql))


def read_decimal(name: str) -> Column:
    """Parse digits with an optional minus sign and optional fractional part into a double."""
    return F.expr(_if_matches_sql(name, r"-?\d+(?:\.\d+)?", f"double({name})"))


def read_whole_number(name: str) -> Column:
    """Parse one to nine digits with an optional minus sign into an int."""
    return F.expr(_if_matches_sql(name, r"-?\d{1,9}", f"int({name})"))
