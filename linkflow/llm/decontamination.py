"""Detect benchmark contamination, including copies with changed numbers, names or units.

Benchmark items and documents are normalized to templates: lowercase tokens with a typed placeholder
in each *slot* (a number, name or unit). Sliding windows over the document templates are joined to
the item windows by hash. Matches at the same offset form an alignment, which is accepted if its
substitutions are consistent: each item value maps to one value, and distinct names stay distinct.

The corpus is scanned once, and only matching windows are shuffled. A benchmark too large to
broadcast adds one pass, which uses window hashes alone to select candidate documents. Slot-only
windows match any list of values, so if the benchmark contains any, a further pass compares them
only at offsets where another window has already aligned the item.

Matching ignores case, punctuation and whitespace. Null or empty texts are treated as clean, and
long texts are not truncated. Null items, items with fewer than :data:`MIN_ITEM_WORDS` words and an
empty benchmark match nothing. Each row is evaluated on its own text, even if its id is null or
duplicated. Columns other than the id and text are ignored.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkflow.llm.corpus import (
    DOCUMENT_KEY,
    bind_once,
    with_document_key,
    document_join_condition,
    text_or_empty,
)
from linkflow.operators.columns import with_column_computed_once
from linkflow.operators.joins import null_safe_join, semi_join
from linkflow.runtime import materialise

MIN_ITEM_WORDS = 5
# An indexed window takes about 300 bytes.
MAX_BROADCAST_WINDOWS = 500_000
# Texts are split into overlapping passages of this many windows to bound the row size.
PASSAGE_WINDOWS = 128

WORD = r"[\p{L}\p{M}]+|[0-9]+(?:[.,][0-9]+){0,6}|[\p{Sc}%]"
NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# Spelled-out numbers, and units that are treated as slots when they follow a number.
NUMBER_WORDS = (
    """zero one two three four five six seven eight nine ten eleven twelve thirteen
    fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy
    eighty ninety hundred thousand million billion dozen""".split()
)
UNIT_WORDS = """% percent mm cm m km ft millimeters centimeters meter meters metre metres kilometer
    kilometers kilometre kilometres inch inches foot feet yard yards mile miles mg g kg lb lbs oz
    gram grams kilogram kilograms ounce ounces pound pounds ton tons ml l liter liters litre litres
    cup cups gallon gallons second seconds minute minutes hour hours day days week weeks month
    months year years cent cents dollar dollars euro euros degree degrees mph kph""".split()
CURRENCY_SIGNS = ["$", "£", "¥", "€", "₹"]

ITEM_COLUMNS = ["item_id", "item_hash", "item_words"]


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for deciding whether a document contains a benchmark item.

    Templates are matched in windows of ``window`` words. A window whose fraction of slots exceeds
    ``slot_share`` is not informative on its own: its alignment must contain as many fixed words as
    a window requires, or span the whole item. An item with no fixed words may have up to that
    fraction of its values changed. At least ``min_consistency`` of an alignment's changed slots
    must be consistent with the rest. Otherwise matching falls back to the informative windows, and
    then to exact matches only. A leak must cover ``min_words`` words of the item, or
    ``min_coverage`` of a short item.
    """

    window: int = 8
    slot_share: float = 0.5
    min_consistency: float = 0.8
    min_words: int = 13
    min_coverage: float = 0.8


def _is_number(lower_word: Column) -> Column:
    return ((lower_word < ":") & (lower_word >= "0")) | lower_word.isin(NUMBER_WORDS)


def _mask_words(words: Column, lower_words: Column) -> Column:
    """Replace numbers, units and names (mixed-case words) with placeholders; lowercase the rest."""

    def mask_word(word: Column, position: Column) -> Column:
        original = words[position]
        return (
            F.when(_is_number(word), NUMBER)
            .when(
                word.isin(*UNIT_WORDS, *CURRENCY_SIGNS)
                & (
                    word.isin(CURRENCY_SIGNS)
                    | _is_number(F.get(lower_words, position - 1))
                ),
                UNIT,
            )
            .when((original != word) & (original != F.upper(original)), NAME)
            .otherwise(word)
        )

    return F.transform(lower_words, mask_word)


def _with_canonical_forms(
    text: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func`` to the text's lowercase words and its template."""

    def with_words(words: Column) -> Column:
        def with_lower_words(lower_words: Column) -> Column:
            return bind_once(
                _mask_words(words, lower_words),
                lambda template: func(lower_words, template),
            )

        return bind_once(
            F.transform(words, lambda word: F.lower(word)), with_lower_words
        )

    return bind_once(F.regexp_extract_all(text, F.lit(WORD), 0), with_words)


def text_to_template(text: Column) -> Column:
    """Return the text's template as an array of words and placeholders."""
    return _with_canonical_forms(text, lambda _, template: template)


def _with_token_hashes(df: DataFrame) -> DataFrame:
    """Add ``codes``: one hash per ``template`` token, with the lowest bit set only for slots."""

    def hash_token(token: Column) -> Column:
        return F.shiftleft(F.xxhash64(token), 1).bitwiseOR(
            token.startswith("<").cast("long")
        )

    return with_column_computed_once(df, "codes", F.transform("template", hash_token))


def _slot_count(start: Column, width: int) -> Column:
    return reduce(add, (F.get("codes", start + i).bitwiseAND(1) for i in range(width)))


def _template_key(start: Column, width: int) -> Column:
    token_hashes = [F.get("codes", start + i) for i in range(width)]
    return F.when(token_hashes[-1].isNotNull(), F.xxhash64(*token_hashes))


def _literal_key(start: Column, width: int) -> Column:
    return F.xxhash64(F.slice("lowered", start + 1, width))


def _build_benchmark_index(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Index each item window by three join keys: template, template with names unmasked, literal.

    A key is a ``seed`` (it can start an alignment) unless it represents only slots. An item that
    consists entirely of slots is seeded by its first window.
    """
    items = benchmark.select("item_id", text_or_empty().alias("text")).distinct()
    variants = items.select(
        "item_id",
        F.xxhash64("text").alias("item_hash"),
        text_to_template(F.col("text")).alias("kinds"),
        F.explode(F.array("text", F.lower("text"))).alias("spelling"),
    )
    lower_words = _with_canonical_forms(F.col("spelling"), lambda words, _: words)
    variants = with_column_computed_once(variants, "lowered", lower_words)
    variants = _with_token_hashes(
        with_column_computed_once(
            variants, "template", text_to_template(F.col("spelling"))
        )
    )
    size, start = F.size("lowered"), F.col("item_at")
    width = F.least(size, F.lit(config.window))
    windows = variants.where(
        (size >= MIN_ITEM_WORDS) & (size == F.size("kinds"))
    ).withColumn("item_at", F.explode(F.sequence(F.lit(0), size - width)))
    is_slot_only = F.forall("template", lambda token: token.startswith("<"))

    def build_keys(n: int) -> Column:
        is_seed = (_slot_count(start, n) < n) | ((start == 0) & is_slot_only)
        return F.array(
            F.struct(_template_key(start, n).alias("key"), is_seed.alias("seed")),
            F.struct(_literal_key(start, n).alias("key"), F.lit(True).alias("seed")),
        )

    widths = range(min(MIN_ITEM_WORDS, config.window), config.window + 1)
    keys = F.coalesce(*(F.when(width == n, build_keys(n)) for n in widths))
    return windows.select(
        "item_id",
        "item_hash",
        size.alias("item_words"),
        "item_at",
        F.slice("lowered", start + 1, width).alias("item_window"),
        F.slice("kinds", start + 1, width).alias("kinds"),
        F.inline(keys),
    ).distinct()


def _document_windows(
    docs: DataFrame, widths: list[int], config: MatchConfig
) -> DataFrame:
    """Explode documents into sliding windows, each with its join ``key``, position and words."""
    passage_length = PASSAGE_WINDOWS + max(widths) - 1

    def split_passages(lower_words: Column, template: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(lower_words), F.lit(PASSAGE_WINDOWS)),
            lambda start: F.struct(
                start.alias("start"),
                F.slice(lower_words, start + 1, passage_length).alias("lowered"),
                F.slice(template, start + 1, passage_length).alias("template"),
            ),
        )

    df = _with_token_hashes(
        docs.select(
            *DOCUMENT_KEY,
            F.inline(_with_canonical_forms(F.col("text"), split_passages)),
        )
    )
    last_pos = F.least(F.size("codes"), F.lit(PASSAGE_WINDOWS - 1))
    df = df.withColumn("at", F.explode(F.sequence(F.lit(0), last_pos)))
    pos = F.col("at")
    keys = [_template_key(pos, width) for width in widths]
    # Capitalized words in a copy are masked as names, in which case only the literal key matches.
    keys += [
        F.when(
            _slot_count(pos, width) > int(width * config.slot_share),
            _literal_key(pos, width),
        )
        for width in widths
    ]
    return df.select(
        *DOCUMENT_KEY,
        (F.col("start") + pos).alias("doc_at"),
        F.slice("lowered", pos + 1, max(widths)).alias("doc_window"),
        F.explode(F.array(*keys)).alias("key"),
    )


def _offset() -> Column:
    return (F.col("doc_at") - F.col("item_at")).alias("offset")


def _find_window_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig,
    max_broadcast_windows: int,
) -> DataFrame:
    index = materialise(_build_benchmark_index(benchmark, config))
    window_counts = index.groupBy(F.size("kinds"), "seed").count().collect()
    widths = sorted({width for width, _, _ in window_counts}) or [config.window]
    seeds, non_seeds = (
        index.where(index.seed == is_seed).drop("seed") for is_seed in (True, False)
    )

    def get_windows(candidates: DataFrame) -> DataFrame:
        return _document_windows(
            semi_join(docs, candidates, DOCUMENT_KEY), widths, config
        )

    windows = _document_windows(docs, widths, config)
    if (
        sum(count for _, is_seed, count in window_counts if is_seed)
        <= max_broadcast_windows
    ):
        matches = windows.join(F.broadcast(seeds), "key")
    else:
        matches = get_windows(windows.join(seeds, "key", "left_semi")).join(
            seeds, "key"
        )
    if all(is_seed for _, is_seed, _ in window_counts):
        return matches

    matches = materialise(matches)
    aligned = (
        matches.select(*DOCUMENT_KEY, "item_hash", _offset())
        .distinct()
        .join(non_seeds, "item_hash")
    )
    expected = aligned.withColumn("doc_at", F.col("offset") + F.col("item_at")).drop(
        "offset"
    )
    extensions = null_safe_join(
        get_windows(expected), expected, [*DOCUMENT_KEY, "doc_at", "key"], "inner"
    )
    return matches.unionByName(extensions)


def _aggregate_alignments(matches: DataFrame, config: MatchConfig) -> DataFrame:
    """Return the accepted item positions and changed slot count per document, item and offset."""
    width = F.size("kinds")
    positions = F.sequence("item_at", F.col("item_at") + width - 1)
    window_slots = F.transform(
        "kinds",
        lambda kind, i: F.struct(
            (F.col("item_at") + i).alias("place"),
            kind.alias("kind"),
            F.col("item_window")[i].alias("was"),
            F.get("doc_window", i).alias("now"),
        ),
    )
    is_exact_match = F.slice("doc_window", 1, width) == F.col("item_window")
    window_slots = F.filter(window_slots, lambda token: token.kind.startswith("<"))

    def collect_union(arrays: Column) -> Column:
        return F.array_distinct(F.flatten(F.collect_set(arrays)))

    def count_fixed_words(positions: Column, slots: Column) -> Column:
        """Count the fixed words, treating unchanged names as fixed."""
        variable_slots = F.filter(
            slots, lambda slot: (slot.kind != NAME) | (slot.was != slot.now)
        )
        return F.size(positions) - F.size(variable_slots)

    min_fixed_words = config.window - int(config.window * config.slot_share)
    matches = matches.withColumn(
        "telling",
        is_exact_match
        | (count_fixed_words(positions, window_slots) >= min_fixed_words),
    )
    # Each group has at most one entry per item window.
    aligned = matches.groupBy(*DOCUMENT_KEY, *ITEM_COLUMNS, _offset()).agg(
        collect_union(positions).alias("all_places"),
        collect_union(window_slots).alias("all_slots"),
        collect_union(F.when(F.col("telling"), positions)).alias("telling_places"),
        collect_union(F.when(F.col("telling"), window_slots)).alias("telling_slots"),
        collect_union(F.when(is_exact_match, positions)).alias("verbatim_places"),
    )

    def count_distinct(slots: Column, *fields: str) -> Column:
        values = F.transform(
            slots, lambda slot: F.array(*(slot[field] for field in fields))
        )
        return F.size(F.array_distinct(values))

    def count_changed(slots: Column) -> Column:
        return F.size(F.filter(slots, lambda slot: slot.was != slot.now))

    def is_consistent(slots: Column) -> Column:
        names = F.filter(slots, lambda slot: slot.kind == NAME)
        one_to_many = count_distinct(slots, "was", "now") - count_distinct(slots, "was")
        many_to_one = count_distinct(names, "was", "now") - count_distinct(names, "now")
        return count_changed(
            slots
        ) - one_to_many - many_to_one >= config.min_consistency * count_changed(slots)

    def build_result(positions: Column, changed_slots: Column) -> Column:
        return F.struct(positions.alias("places"), changed_slots.alias("changed_slots"))

    all_positions = aligned.all_places
    slots = aligned.all_slots
    informative_slots = aligned.telling_slots
    is_full_match = (F.size(all_positions) == aligned.item_words) & (
        (F.size(slots) < aligned.item_words)
        | (count_changed(slots) <= config.slot_share * aligned.item_words)
    )
    has_evidence = is_full_match | (
        count_fixed_words(all_positions, slots) >= min_fixed_words
    )
    result = (
        F.when(
            has_evidence & is_consistent(slots),
            build_result(all_positions, count_changed(slots)),
        )
        .when(
            is_consistent(informative_slots),
            build_result(aligned.telling_places, count_changed(informative_slots)),
        )
        .otherwise(build_result(aligned.verbatim_places, F.lit(0)))
    )
    return aligned.select(
        *DOCUMENT_KEY, *ITEM_COLUMNS, "offset", F.inline(F.array(result))
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    max_broadcast_windows: int = MAX_BROADCAST_WINDOWS,
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) found in it.

    ``matched_words`` and ``coverage`` measure how much of the item matched, ``first_word`` is the
    zero-based start of the match in the document, and ``changed_slots`` counts the replaced values.
    """
    matches = _find_window_matches(
        with_document_key(docs), benchmark, config, max_broadcast_windows
    )
    stats = (
        _aggregate_alignments(matches, config)
        .withColumn("place", F.explode("places"))
        .groupBy(*DOCUMENT_KEY, *ITEM_COLUMNS)
        .agg(
            F.size(F.collect_set("place")).alias("matched_words"),
            F.min(F.col("offset") + F.col("place")).alias("first_word"),
            F.max("changed_slots").alias("changed_slots"),
        )
        .withColumn("coverage", F.col("matched_words") / F.col("item_words"))
    )
    is_leak = (stats.matched_words >= config.min_words) | (
        stats.coverage >= config.min_coverage
    )
    return stats.where(is_leak).drop("item_hash", "item_words")


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Report each row's ``contaminated`` flag, matched item count and highest-coverage item.

    Coverage ties are broken by the smallest item id.
    """
    match_columns = ["item_id", "coverage", "matched_words", "changed_slots"]
    leaks = find_leaks(docs, benchmark, config).groupBy(*DOCUMENT_KEY)
    leaks = leaks.agg(
        F.count("*").alias("n_items"),
        F.min(F.struct(-F.col("coverage"), *match_columns)).alias("best"),
    )
    return null_safe_join(
        with_document_key(docs).drop("text"), leaks, DOCUMENT_KEY
    ).select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        *(F.col("best")[name].alias(name) for name in match_columns),
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows that contain a benchmark item, preserving all columns."""
    leaks = materialise(find_leaks(docs, benchmark, config).select(*DOCUMENT_KEY))
    return docs.join(leaks, document_join_condition(docs, leaks), "left_anti")
