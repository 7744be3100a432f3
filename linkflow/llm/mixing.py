"""Sample a corpus to match target token shares by source, language and topic simultaneously.

Token counts are aggregated into a contingency table with one cell per combination. Iterative
proportional fitting (raking) computes a sampling rate for each cell: the product of one factor per
source, language and topic, capped at 1. Each document is then sampled at its cell's rate using a
hash of its id and text, so the sample is deterministic across runs and retries. Only the cell
totals are shuffled.

Every value gets its own factor, regardless of cardinality. A table with a small row count is raked
in memory and broadcast; a larger one runs the same iterations as aggregations and joins. If a
value's target exceeds its available tokens, it is kept in full and the others cover the shortfall.

A null source, language or topic is treated as the empty string. A null or empty text has no tokens
and is sampled like the rest of its cell, unless the cell has no tokens at all. Long texts are not
truncated, duplicate rows are kept or dropped together, and an empty corpus gives an empty sample.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkflow.llm.batches import iter_chunks, hash_strings, run_start_mask, split_words
from linkflow.llm.corpus import DOCUMENT_KEY, document_key_columns, text_or_empty
from linkflow.operators.joins import null_safe_join
from linkflow.runtime import counting, materialise

TOPICS = 8
# Shorter words are mostly stop words, which carry no topic signal.
TOPIC_WORD_LENGTH = 5
# A cell takes about 100 bytes, as its values are hashed.
MAX_COLLECTED_CELLS = 500_000
MAX_SWEEPS, TOLERANCE = 2_000, 1e-9
# Initial log rate for values kept in full. Starting from 0, their rate would converge to 1 slowly.
HEAD_START = 10.0
PROFILE_COLUMNS = ("n_tokens", "topic")


@dataclass(frozen=True)
class MixtureTarget:
    """Target token shares for the values of a column.

    ``shares`` maps values to shares, and ``rest`` is the combined share of all unlisted values.
    Without ``shares``, each value's share is proportional to its token count raised to
    ``exponent``: 1 preserves the corpus distribution and 0 makes it uniform.
    """

    column: str
    shares: Mapping[str, float] | None = None
    rest: float = 0.0
    exponent: float = 0.5

    def value(self) -> Column:
        """Hash the row's value. All values covered by ``rest`` get the same hash."""
        value = text_or_empty(self.column)
        has_own_share = (
            F.lit(True) if self.shares is None else value.isin(list(self.shares))
        )
        return F.xxhash64(F.when(has_own_share, value))

    def weight(self) -> Column:
        """Return the weight of the row's value, whose share is ``weight * tokens ** power``."""
        if self.shares is None:
            return F.lit(1.0)
        names = F.lit(list(self.shares)).cast("array<string>")
        weights = F.lit([float(share) for share in (self.rest, *self.shares.values())])
        return F.get(
            weights, F.array_position(names, text_or_empty(self.column)).cast("int")
        )

    @property
    def power(self) -> float:
        return float(self.exponent) if self.shares is None else 0.0


DEFAULT_TARGETS = (
    MixtureTarget("source"),
    MixtureTarget("lang"),
    MixtureTarget("topic"),
)
DEFAULT_BUDGET = 0.5


def profile_text(text: Column, num_topics: int = TOPICS) -> Column:
    """Compute a text's word count, ``n_tokens``, and a ``topic`` for corpora without topic labels.

    The vocabulary is hashed into ``num_topics`` buckets. The topic is the bucket with the most of
    the text's distinct longer words, so texts with the same words get the same topic.
    """

    def profile_chunk(texts: pa.Array) -> pa.Array:
        words = split_words(pc.ascii_lower(texts))
        stripped = pc.utf8_trim(words.values, ".,;:!?\"'()")
        is_topic_word = (pc.utf8_length(stripped).to_numpy() >= TOPIC_WORD_LENGTH)[
            words.code
        ]
        word_hash = (hash_strings(stripped) >> np.uint64(24)).view(np.int64)
        pairs = np.sort(
            words.owner[is_topic_word] << 40 | word_hash[words.code[is_topic_word]]
        )
        text_idx, word = np.divmod(pairs[run_start_mask(pairs)], 1 << 40)
        counts = np.bincount(
            text_idx * num_topics + word % num_topics, minlength=len(texts) * num_topics
        )
        topic = pa.array(counts.reshape(-1, num_topics).argmax(axis=1)).cast(
            pa.string()
        )
        token_counts = np.bincount(words.owner, minlength=len(texts))
        return pa.StructArray.from_arrays([token_counts, topic], PROFILE_COLUMNS)

    @F.arrow_udf("n_tokens long, topic string")
    def text_profile(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([profile_chunk(chunk) for chunk in iter_chunks(texts)])

    return text_profile(text_or_empty(text))


def _allocate_with_caps(
    shares: np.ndarray, available: np.ndarray, total: float
) -> np.ndarray:
    """Allocate ``total`` by share, capping at ``available`` and redistributing the excess."""
    is_capped = (shares <= 0) | (available <= 0)
    allocation = np.zeros(len(shares))
    while not is_capped.all():
        allocation[~is_capped] = (
            (total - allocation[is_capped].sum())
            * shares[~is_capped]
            / shares[~is_capped].sum()
        )
        exceeds_cap = ~is_capped & (allocation > available)
        if not exceeds_cap.any():
            break
        allocation[exceeds_cap], is_capped = (
            available[exceeds_cap],
            is_capped | exceeds_cap,
        )
    return allocation


def rake(
    tokens: np.ndarray,
    value_indices: Sequence[np.ndarray],
    shares: Sequence[np.ndarray],
    budget: float,
) -> np.ndarray:
    """Fit per-cell sampling rates so that expected token counts match every dimension's shares.

    ``value_indices`` holds, per dimension, each cell's index into its shares. If the targets cannot
    all be met, fitting stops after :data:`MAX_SWEEPS` iterations, with the first target raked last.
    """
    dimensions = list(zip(value_indices, shares))
    eligible_tokens = tokens * np.prod(
        [share[value_idx] > 0 for value_idx, share in dimensions], axis=0
    )
    total = min(budget * tokens.sum(), eligible_tokens.sum())
    target_marginals = []
    log_rate = np.zeros(len(tokens))
    for value_idx, share in reversed(dimensions):
        available = np.bincount(value_idx, eligible_tokens, len(share))
        target = _allocate_with_caps(share, available, total)
        target_marginals.append((value_idx, target))
        log_rate[(target >= available)[value_idx]] = HEAD_START
    for _ in range(MAX_SWEEPS):
        error = 0.0
        for value_idx, target in target_marginals:
            expected = np.bincount(
                value_idx,
                eligible_tokens * np.exp(np.minimum(log_rate, 0)),
                len(target),
            )
            ratio = np.divide(
                target, expected, out=np.ones(len(target)), where=expected > 0
            )
            log_rate += np.log(np.maximum(ratio, 1e-300))[value_idx]
            error = max(error, np.abs(ratio - 1).max(initial=0))
        if error < TOLERANCE:
            break
    return np.exp(np.minimum(log_rate, 0)) * (eligible_tokens > 0)


def _rake_in_memory(
    cells: DataFrame, targets: Sequence[MixtureTarget], budget: float
) -> DataFrame:
    table = cells.toArrow().sort_by("cell")
    tokens = table["tokens"].to_numpy().astype(float)
    values, weights = (
        pc.list_flatten(table[name]).to_numpy().reshape(-1, len(targets)).T
        for name in ("values", "weights")
    )
    value_indices, shares = [], []
    for target, value, weight in zip(targets, values, weights):
        _, first_idx, value_idx = np.unique(
            value, return_index=True, return_inverse=True
        )
        value_indices.append(value_idx)
        shares.append(
            weight[first_idx] * np.bincount(value_idx, tokens) ** target.power
        )
    rates = pa.array(rake(tokens, value_indices, shares, budget), pa.float64())
    rate_table = table.select(["cell", "tokens"]).append_column("probability", rates)
    return cells.sparkSession.createDataFrame(rate_table)


def _with_marginal(
    cells: DataFrame, axis: int, name: str, aggregate: Column
) -> DataFrame:
    """Add column ``name``, aggregated over all cells with the same value in dimension ``axis``."""
    cells = cells.drop(name).withColumn("value", F.col("values")[axis])
    marginal = cells.groupBy("value").agg(aggregate.alias(name))
    return null_safe_join(cells, marginal, ["value"]).drop("value")


def _with_target_marginal(cells: DataFrame, axis: int, total: float) -> DataFrame:
    """Add the target marginal for ``axis``, as :func:`_allocate_with_caps` would compute it.

    The shares are scaled up until the capped allocations sum to ``total``.
    """
    share = F.max(f"share_{axis}")
    available = F.sum("tokens")
    marginals = cells.groupBy(F.col("values")[axis])
    marginals = marginals.agg(share.alias("share"), available.alias("available"))
    scale, next_scale = -1.0, 0.0
    while next_scale > scale:
        scale = next_scale
        is_capped = (marginals.available <= scale * marginals.share).cast("int")
        sums = marginals.agg(
            F.sum(marginals.available * is_capped),
            F.sum(marginals.share * (1 - is_capped)),
        )
        capped_tokens, uncapped_share = sums.first()
        next_scale = (
            (total - capped_tokens) / uncapped_share if uncapped_share else scale
        )
    target = F.struct(
        F.least(available, scale * share).alias("tokens"),
        (scale * share >= available).alias("whole"),
    )
    return materialise(_with_marginal(cells, axis, f"goal_{axis}", target))


def _rake_distributed(
    cells: DataFrame, targets: Sequence[MixtureTarget], budget: float
) -> DataFrame:
    """Distributed :func:`rake`. Collects only sums and materialises the cells once per step."""

    def sum_tokens(cells: DataFrame) -> int:
        return cells.agg(F.sum("tokens")).first()[0] or 0

    axes = range(len(targets))
    token_budget = budget * sum_tokens(cells)
    for axis, target in enumerate(targets):
        share = F.max(F.col("weights")[axis]) * F.pow(F.sum("tokens"), target.power)
        cells = materialise(_with_marginal(cells, axis, f"share_{axis}", share))
    cells = cells.where(F.array_min("weights") > 0)
    total = min(token_budget, sum_tokens(cells))
    for axis in axes:
        cells = _with_target_marginal(cells, axis, total)
    is_capped = F.array_max(F.array(*(f"goal_{axis}.whole" for axis in axes)))
    cells = cells.withColumn("log_rate", F.when(is_capped, HEAD_START).otherwise(0.0))

    rate = F.exp(F.least("log_rate", F.lit(0.0)))
    next_log_rate = F.col("log_rate") + F.log(F.greatest("ratio", F.lit(1e-300)))
    for _ in range(MAX_SWEEPS):
        total_unconverged = 0
        for axis in reversed(axes):
            ratio = F.try_divide(
                F.max(f"goal_{axis}.tokens"), F.sum(F.col("tokens") * rate)
            )
            cells = _with_marginal(cells, axis, "ratio", F.coalesce(ratio, F.lit(1.0)))
            cells = cells.withColumn("log_rate", next_log_rate)
            cells, num_unconverged = counting(
                materialise, cells, F.abs(F.col("ratio") - 1) >= TOLERANCE
            )
            total_unconverged += num_unconverged
        if not total_unconverged:
            break
    return cells.select("cell", "tokens", rate.alias("probability"))


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates. ``cells`` has the columns ``cell``, ``tokens`` and ``probability``."""

    targets: Sequence[MixtureTarget]
    cells: DataFrame

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        targets: Sequence[MixtureTarget] = DEFAULT_TARGETS,
        budget: float = DEFAULT_BUDGET,
        max_collected_cells: int = MAX_COLLECTED_CELLS,
    ) -> "Mixture":
        """Fit rates that sample the fraction ``budget`` of all ``n_tokens`` in the target mix."""
        cells = df.groupBy(
            _cell(targets).alias("cell"),
            F.array(*(target.value() for target in targets)).alias("values"),
            F.array(*(target.weight() for target in targets)).alias("weights"),
        )
        cells = cells.agg(F.sum(F.greatest("n_tokens", F.lit(0))).alias("tokens"))
        cells, num_cells = counting(materialise, cells.where("tokens > 0"))
        if num_cells <= max_collected_cells:
            return cls(targets, F.broadcast(_rake_in_memory(cells, targets, budget)))
        return cls(targets, _rake_distributed(cells, targets, budget))

    def draw(
        self, df: DataFrame, keys: Sequence[str | Column], seed: int = 0
    ) -> DataFrame:
        """Add or replace each row's sampling ``probability`` and ``selected`` flag."""
        cells = self.cells.select(F.col("cell").alias("_cell"), "probability")
        df = df.drop("probability", "selected")
        joined = df.join(cells, _cell(self.targets) == cells["_cell"], "left")
        probability = F.coalesce(cells.probability, F.lit(0.0))
        uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / float(
            1 << 53
        )
        flagged = joined.withColumns(
            {"probability": probability, "selected": uniform < probability}
        )
        return flagged.drop(cells["_cell"])


def _cell(targets: Sequence[MixtureTarget]) -> Column:
    return F.xxhash64(*(target.value() for target in targets))


def _with_profile(
    docs: DataFrame, targets: Sequence[MixtureTarget], *extra_columns: Column
) -> DataFrame:
    input_columns = [
        target.column for target in targets if target.column not in PROFILE_COLUMNS
    ]
    profiled = docs.select(
        *document_key_columns(),
        *input_columns,
        profile_text(F.col("text")).alias("is"),
        *extra_columns,
    )
    return profiled.select("*", "is.*").drop("is")


def mixing_plan(
    docs: DataFrame,
    targets: Sequence[MixtureTarget] = DEFAULT_TARGETS,
    budget: float = DEFAULT_BUDGET,
    seed: int = 0,
) -> DataFrame:
    """Return each document's cell values, token count, ``probability`` and ``selected`` flag.

    Token counts and topics come from :func:`profile_text`. To supply your own, use :class:`Mixture`
    directly.
    """
    profiled = materialise(_with_profile(docs, targets))
    plan = Mixture.fit(profiled, targets, budget).draw(profiled, DOCUMENT_KEY, seed)
    return plan.drop("text_hash")


def sample_mixture(
    docs: DataFrame,
    targets: Sequence[MixtureTarget] = DEFAULT_TARGETS,
    budget: float = DEFAULT_BUDGET,
    seed: int = 0,
) -> DataFrame:
    """Return the rows that :func:`mixing_plan` selects, with all their columns.

    The corpus is scanned twice and never shuffled.
    """
    mixture = Mixture.fit(_with_profile(docs, targets), targets, budget)
    profiled = _with_profile(docs, targets, F.struct("*").alias("row"))
    return mixture.draw(profiled, DOCUMENT_KEY, seed).where("selected").select("row.*")
