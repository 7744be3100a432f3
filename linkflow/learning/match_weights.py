"""Unsupervised estimation of match weights for agreement on call, vehicle and time.

Implements the Fellegi-Sunter model ("A Theory for Record Linkage", 1969), fitted by
expectation-maximisation. The fit needs only the candidate pair count for each of the eight
agreement patterns, which Spark computes over the timeline without generating the pairs.
"""

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkflow.functions.times import SECOND_US
from linkflow.linkage.pool import Pool
from linkflow.linkage.tiers import TIME_TIER
from linkflow.operators.timeline import AT, Timeline

AGREEMENT_FIELDS = ("call", "vehicle", "time")
CLOSE_IN_TIME_US = 600 * SECOND_US

_AGREEMENT_PATTERNS = np.array(list(product((0, 1), repeat=len(AGREEMENT_FIELDS))))


def count_agreement_patterns(
    pool: Pool, window_us: int = TIME_TIER.window_us
) -> np.ndarray:
    """Count pairs within the window, indexed by ``[call agrees, vehicle agrees, time agrees]``."""

    def explode_blocking_keys(df: DataFrame) -> DataFrame:
        """Emit each row once per applicable blocking rule: no key, call, vehicle or both."""
        blocking_rules = "array((0, 0), (1, 0), (0, 1), (1, 1))"
        return (
            df.selectExpr("*", f"inline({blocking_rules}) AS (on_call, on_vehicle)")
            .withColumn("call", F.expr("IF(on_call = 1, call, '')"))
            .withColumn("vehicle", F.expr("IF(on_vehicle = 1, vehicle, '')"))
            .dropna(subset=["call", "vehicle", AT])
        )

    keys = [*pool.scope, "on_call", "on_vehicle", "call", "vehicle"]
    timeline = Timeline(
        explode_blocking_keys(pool.arrivals),
        explode_blocking_keys(pool.attendances),
        keys,
        window_us,
    )
    pair_counts = {
        name: F.col("left_rows") * timeline.rows_between("right", -distance, distance)
        for name, distance in (
            ("near", window_us),
            ("close", min(CLOSE_IN_TIME_US, window_us)),
        )
    }
    counts_by_rule = (
        timeline.instants.withColumns(pair_counts)
        .groupBy("on_call", "on_vehicle")
        .sum(*pair_counts)
    )

    counts = np.zeros((2, 2, 2), np.int64)
    for on_call, on_vehicle, window_count, close_count in counts_by_rule.collect():
        counts[on_call, on_vehicle] = window_count, close_count
    # Index 0 currently holds the total. Subtract the agreements at index 1 to get disagreements.
    for axis in range(counts.ndim):
        totals, agreements = np.moveaxis(counts, axis, 0)
        totals -= agreements
    return counts


def fit_weights(pool: Pool, iterations: int = 30) -> DataFrame:
    """Estimate each field's agreement probability for matches (``m``) and non-matches (``u``)."""
    pair_counts = count_agreement_patterns(pool).ravel()

    def compute_likelihood(rates: np.ndarray) -> np.ndarray:
        return np.where(_AGREEMENT_PATTERNS, rates, 1 - rates).prod(axis=1)

    def compute_smoothed_rates(weights: np.ndarray) -> np.ndarray:
        return (weights @ _AGREEMENT_PATTERNS + 1) / (weights.sum() + 2)

    match_prior = 0.1
    m = np.full(len(AGREEMENT_FIELDS), 0.9)
    u = np.full(len(AGREEMENT_FIELDS), 0.1)
    for _ in range(iterations):
        joint_match = match_prior * compute_likelihood(m)
        joint_non_match = (1 - match_prior) * compute_likelihood(u)
        expected_matches = pair_counts * joint_match / (joint_match + joint_non_match)
        match_prior = (expected_matches.sum() + 1) / (pair_counts.sum() + 2)
        m = compute_smoothed_rates(expected_matches)
        u = compute_smoothed_rates(pair_counts - expected_matches)

    estimates = {
        "agreement": AGREEMENT_FIELDS,
        "pairs": np.full(len(AGREEMENT_FIELDS), pair_counts.sum()),
        "agreeing": pair_counts @ _AGREEMENT_PATTERNS,
        "m": m,
        "u": u,
        "match_share": np.full(len(AGREEMENT_FIELDS), match_prior),
    }
    return pool.arrivals.sparkSession.createDataFrame(pa.table(estimates))
