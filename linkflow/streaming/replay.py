"""Replay stored tables through a streaming job in their original ingestion order.

Rows arrive in several batches. The job stops after each batch and restarts from its checkpoint,
simulating a scheduler that runs it a few times a day.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkflow.runtime import create_scratch_folder, run_concurrently
from linkflow.streaming.job import StreamJob

DEFAULT_BATCH_COUNT = 3


def split_into_batches(
    df: DataFrame, order_by: Column, batch_count: int = DEFAULT_BATCH_COUNT
) -> list[DataFrame]:
    """Split ``df`` into ``batch_count`` roughly equal batches by the numeric column ``order_by``."""
    order_by = order_by.cast("double")
    probabilities = [index / batch_count for index in range(1, batch_count)]
    boundaries = df.select(order_by.alias("landed")).approxQuantile(
        "landed", probabilities, 0.01
    )
    batch_index = sum(
        ((order_by > boundary).cast("int") for boundary in boundaries), F.lit(0)
    )
    return [df.where(batch_index == index) for index in range(batch_count)]


def replay(job: StreamJob, *feeds: Sequence[DataFrame]) -> DataFrame:
    """Stream each feed's batches to the job through a file source and return the final result."""
    spark = job.spark
    batches_by_dir = {
        create_scratch_folder(spark, "inbox"): batches for batches in feeds
    }
    streams = [
        spark.readStream.schema(batches[0].schema).parquet(input_dir)
        for input_dir, batches in batches_by_dir.items()
    ]
    for current_batches in zip(*feeds, strict=True):
        writes = (
            partial(batch_df.write.parquet, input_dir, mode="append")
            for batch_df, input_dir in zip(current_batches, batches_by_dir, strict=True)
        )
        run_concurrently(spark, *writes)
        job.drain(*streams)
    return job.result.read()
