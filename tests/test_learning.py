"""Tests for model accuracy on held-out data, data leakage and edge-case handling."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from linkflow.learning import queries
from linkflow.learning.link_scores import score_reviews
from linkflow.learning.long_handover import predict_long_probability
from linkflow.learning.match_weights import CLOSE_IN_TIME_US, fit_weights
from linkflow.records.queries import clean_arrivals
from linkflow.sources.datasets import read_table
from tests.brute_force import NEAR_US, all_pairs, as_pool, random_events
from tests.compare import run_duckdb_query, collect_sorted_rows


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_link_scores_agree_with_held_out_labels(spark, data_dir):
    labels = run_duckdb_query(
        data_dir, "FROM link_reviews WHERE is_match IS NOT NULL"
    ).to_pandas()
    scored = (
        queries.learn_link_scores(spark, data_dir).toArrow().to_pandas().merge(labels)
    )
    assert len(scored) >= 200
    assert area_under_curve(scored.match_probability, scored.is_match) >= 0.92
    assert ((scored.match_probability - scored.is_match) ** 2).mean() <= 0.09


def test_all_held_out_reviews_are_scored_without_label_leakage(spark, odd_dir):
    cutoff = queries.SCORE_REVIEWS_FROM
    reviews_df = read_table(spark, odd_dir, "link_reviews")
    masked_df = reviews_df.withColumn(
        "is_match", F.when(reviews_df.reviewed_on < cutoff, reviews_df.is_match)
    )
    tables = clean_arrivals(spark, odd_dir), read_table(
        spark, odd_dir, "ed_attendances"
    )

    scores = collect_sorted_rows(queries.learn_link_scores(spark, odd_dir))
    assert scores == collect_sorted_rows(score_reviews(masked_df, *tables, cutoff))
    assert len(scores) == reviews_df.where(reviews_df.reviewed_on >= cutoff).count()
    assert all(0 <= probability <= 1 for *_, probability in scores)


def test_long_handover_model_outperforms_base_rate(spark, data_dir):
    sql = """
        SELECT primary_key, date_time_of_handover > date_time_at_hospital + to_minutes(30) AS long
        FROM handover_imports WHERE long IS NOT NULL
    """
    labels = run_duckdb_query(data_dir, sql).to_pandas()
    predictions = (
        queries.predict_long_handover(spark, data_dir)
        .toArrow()
        .to_pandas()
        .merge(labels)
    )
    base_rate = labels.long[~labels.primary_key.isin(predictions.primary_key)].mean()
    assert len(predictions) >= 500
    assert area_under_curve(predictions.long_probability, predictions.long) >= 0.68
    brier_score = ((predictions.long_probability - predictions.long) ** 2).mean()
    assert brier_score < ((base_rate - predictions.long) ** 2).mean()


def test_predictions_do_not_leak_post_arrival_data(spark, odd_dir):
    cutoff = "TIMESTAMP_NTZ '2025-09-28 01:10:00'"
    masked_handover_time = F.expr(
        f"IF(date_time_of_handover < {cutoff}, date_time_of_handover, NULL)"
    )
    snapshot_df = (
        read_table(spark, odd_dir, "handover_imports")
        .where(f"date_time_at_hospital <= {cutoff}")
        .withColumn("date_time_of_handover", masked_handover_time)
    )
    full_predictions = set(
        collect_sorted_rows(queries.predict_long_handover(spark, odd_dir))
    )
    snapshot_predictions = set(
        collect_sorted_rows(
            predict_long_probability(snapshot_df, queries.PREDICT_HANDOVERS_FROM)
        )
    )
    assert set() < snapshot_predictions < full_predictions
    assert all(0 <= probability <= 1 for *_, probability in full_predictions)


def test_match_weights_equal_brute_force_em_fit(spark):
    arrivals, attendances = random_events(8, [10, 80, 80])
    agreements = np.array(
        [
            [
                arrival.call is not None and arrival.call == attendance.call,
                arrival.vehicle is not None and arrival.vehicle == attendance.vehicle,
                gap_us <= CLOSE_IN_TIME_US,
            ]
            for gap_us, _, _, arrival, attendance in all_pairs(
                arrivals, attendances, NEAR_US
            )
        ]
    )
    match_prior = 0.1
    m = np.full(3, 0.9)
    u = np.full(3, 0.1)
    for _ in range(30):
        odds = (
            match_prior
            / (1 - match_prior)
            * np.where(agreements, m / u, (1 - m) / (1 - u)).prod(axis=1)
        )
        posterior = odds / (1 + odds)
        match_prior = (posterior.sum() + 1) / (len(posterior) + 2)
        m, u = (
            (weights @ agreements + 1) / (weights.sum() + 2)
            for weights in (posterior, 1 - posterior)
        )

    fitted = fit_weights(as_pool(spark, arrivals, attendances)).toArrow().to_pydict()
    assert fitted == {
        "agreement": ["call", "vehicle", "time"],
        "pairs": [len(agreements)] * 3,
        "agreeing": agreements.sum(axis=0).tolist(),
        "m": pytest.approx(m.tolist()),
        "u": pytest.approx(u.tolist()),
        "match_share": pytest.approx([match_prior] * 3),
    }


def query_daily_counts(data_dir: str) -> dict[tuple, int]:
    sql = """
        SELECT hospital_name, check_in_date_time::DATE AS day, count(DISTINCT encntr_id) AS n
        FROM ed_attendances
        WHERE arrival_mode_mnemonic = 'Ambulance' AND hospital_name IS NOT NULL AND day IS NOT NULL
        GROUP BY ALL
    """
    return {
        (row["hospital_name"], row["day"]): row["n"]
        for row in run_duckdb_query(data_dir, sql).to_pylist()
    }


def test_forecast_outperforms_seasonal_naive_baseline(spark, data_dir):
    counts = query_daily_counts(data_dir)
    rows = collect_sorted_rows(queries.forecast_ambulance_attendances(spark, data_dir))
    forecast_error, baseline_error = (
        sum(abs(row[i] - counts.get(row[:2], 0)) for row in rows) for i in (2, 3)
    )
    assert forecast_error <= 0.9 * baseline_error


def test_forecast_covers_the_week_for_every_known_hospital(spark, odd_dir):
    counts = query_daily_counts(odd_dir)
    start = queries.FORECAST_FROM
    forecast_df = queries.forecast_ambulance_attendances(spark, odd_dir).where(
        "forecast >= 0"
    )
    assert collect_sorted_rows(
        forecast_df, "hospital_name", "forecast_date", "week_before"
    ) == [
        (
            hospital,
            start + timedelta(day),
            counts.get((hospital, start + timedelta(day - 7)), 0),
        )
        for hospital in sorted({hospital for hospital, day in counts if day < start})
        for day in range(7)
    ]
