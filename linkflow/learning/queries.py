"""Queries that train models on a dataset's earlier records and apply them to later ones."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from linkflow.learning.demand import forecast_week
from linkflow.learning.link_scores import score_reviews
from linkflow.learning.long_handover import predict_long_probability
from linkflow.learning.match_weights import fit_weights
from linkflow.linkage.queries import nearby_pool
from linkflow.records.queries import clean_arrivals
from linkflow.sources.datasets import read_table

SCORE_REVIEWS_FROM = date(2025, 10, 24)
PREDICT_HANDOVERS_FROM = date(2025, 9, 22)
FORECAST_FROM = date(2025, 10, 25)


def learn_link_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict match probabilities for recently reviewed pairs, training on earlier reviews."""
    return score_reviews(
        read_table(spark, data_dir, "link_reviews"),
        clean_arrivals(spark, data_dir),
        read_table(spark, data_dir, "ed_attendances"),
        SCORE_REVIEWS_FROM,
    )


def learn_match_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate match weights for call, vehicle and time agreement without labels."""
    return fit_weights(nearby_pool(spark, data_dir))


def predict_long_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each handover in the target's last week exceeds 30 minutes."""
    return predict_long_probability(
        read_table(spark, data_dir, "handover_imports"), PREDICT_HANDOVERS_FROM
    )


def forecast_ambulance_attendances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast one week of daily ambulance attendances for each hospital."""
    return forecast_week(read_table(spark, data_dir, "ed_attendances"), FORECAST_FROM)
