"""Build the composite key of call number and callsign, and extract its parts from free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Key format: "10820057 - A312", with NA for a missing part and a numbered suffix for duplicates.
KEY_SEPARATOR = " - "
MISSING = "NA"
DUPLICATE_MARKER = " - dupe "

# Free-text patterns for a call number, a callsign and a callsign without its letter prefix.
CALL_PATTERN = r"\d{4,8}"
CALLSIGN_PATTERN = r"[A-Z]+\d{2,3}"
BARE_CALLSIGN_PATTERN = r"\d{2,3}"
BARE_CALLSIGN_LETTER = "A"
MAX_CALL_DIGITS = 8


def composite_key(*parts: Column | str) -> Column:
    """Concatenate the parts into a non-null key, substituting ``MISSING`` for nulls."""
    return F.concat_ws(
        KEY_SEPARATOR, *(F.coalesce(part, F.lit(MISSING)) for part in parts)
    )


def is_complete_key(key_col: str, missing: str = MISSING) -> Column:
    """Check that the key column does not contain the missing-value placeholder.

    A real callsign such as NA12 also matches the placeholder, so its key counts as incomplete.
    """
    return ~F.col(key_col).contains(missing)


def _extract_first_match(text: Column, pattern: str) -> tuple[Column, Column]:
    """Return the first match (empty if none) and the text with only that match removed."""
    match = F.regexp_extract(text, pattern, 0)
    return match, F.overlay(text, F.lit(""), F.instr(text, match), F.length(match))


def split_identifier(identifier: Column) -> tuple[Column, Column]:
    """Extract the call number and callsign from a free-text identifier, each null if not found.

    Digits that remain after both are removed are parsed as a callsign without its letter prefix,
    and take precedence: ``A123 45 12345678`` resolves to vehicle A45.
    """
    call, remainder = _extract_first_match(identifier, CALL_PATTERN)
    # Match only at the start of a run of letters to keep the search linear on long notes.
    callsign, remainder = _extract_first_match(
        F.upper(remainder), f"(?<![A-Z]){CALLSIGN_PATTERN}"
    )
    digits = F.regexp_extract(remainder, BARE_CALLSIGN_PATTERN, 0)
    inferred_callsign = F.concat(F.lit(BARE_CALLSIGN_LETTER), digits)
    return F.when(call != "", call), F.when(digits != "", inferred_callsign).when(
        callsign != "", callsign
    )


def _char_positions(text: Column) -> Column:
    return F.sequence(F.lit(1), F.length(text))


def deletion_variants(text: Column) -> Column:
    """Return a non-empty string together with its single-character deletions.

    Strings that are one edit apart share at least one variant.
    """
    deletions = F.transform(
        _char_positions(text), lambda pos: F.overlay(text, F.lit(""), pos, 1)
    )
    return F.array_union(F.array(text), deletions)


def is_one_edit_apart(left: Column, right: Column) -> Column:
    """Check for exactly one substitution, insertion, deletion or adjacent transposition."""

    def is_transposed_at(pos: Column) -> Column:
        return F.overlay(left, F.reverse(F.substring(left, pos, 2)), pos, 2) == right

    distance = F.levenshtein(left, right, 2)
    return (distance == 1) | (
        (distance == 2) & F.exists(_char_positions(left), is_transposed_at)
    )
