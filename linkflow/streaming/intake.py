"""Streaming jobs that ingest a single source: extract files, extract records or attendances."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkflow import schema, settings
from linkflow.functions.times import (
    MINUTE_US,
    timestamp_at_time,
    day_of,
    micros_between,
)
from linkflow.operators.joins import anti_join, null_safe_join, union_by_name
from linkflow.operators.ranking import top_n_per_group
from linkflow.records.arrivals import parse_records
from linkflow.runtime import few_listing_tasks, run_concurrently
from linkflow.sources.drop_folder import DropFolder
from linkflow.sources.extracts import NO_DATE, NO_HEADER, OK, file_date
from linkflow.sources.schedule import scheduled_run_times
from linkflow.sources.stored_table import StoredTable
from linkflow.sources.warehouse import CHECK_IN
from linkflow.streaming.job import StreamJob


class ExtractPickup(StreamJob):
    """Appends the records of each extract file once and quarantines invalid files.

    Progress is tracked per file rather than per day, so late-arriving files are also ingested.
    """

    columns = {
        "file_name": "string",
        "record_no": "int",
        "file_date": "date",
        **schema.ARRIVAL,
    }

    def __init__(
        self, spark: SparkSession, folder: str, drop_folder: DropFolder
    ) -> None:
        super().__init__(spark, folder)
        self.drop_folder = drop_folder
        self.quarantine = StoredTable(
            spark, f"{folder}/quarantine", {"file_name": "string", "reason": "string"}
        )

    def plan(self) -> DataFrame:
        return self.drop_folder.watch()

    def drain(self) -> None:
        with few_listing_tasks(self.drop_folder.spark):
            super().drain()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        extracts = self.drop_folder.read_landed(batch_df).stored()
        dated_records = (
            extracts.records()
            .withColumn("file_date", file_date())
            .dropna(subset="file_date")
        )
        run_concurrently(
            self.spark,
            lambda: self.result.append(parse_records(dated_records), batch_id),
            lambda: self.quarantine.append(
                self._newly_unusable(extracts.headers()), batch_id
            ),
        )

    def _newly_unusable(self, headers: DataFrame) -> DataFrame:
        empty_files = self.drop_folder.empty_files().withColumn(
            "status", F.lit(NO_HEADER)
        )
        reason = (
            F.when(file_date().isNull(), NO_DATE)
            .otherwise(F.col("status"))
            .alias("reason")
        )
        file_statuses = union_by_name([headers, empty_files]).select(
            "file_name", reason
        )
        return anti_join(
            file_statuses.where(F.col("reason") != OK),
            self.quarantine.read(),
            ["file_name"],
        )


class LatestArrivals(StreamJob):
    """Upserts the latest record (highest ``row_id``) and the received count for each key."""

    columns = {**schema.ARRIVAL, "row_id": "bigint", "received": "bigint"}

    def plan(self, records: DataFrame) -> DataFrame:
        return parse_records(records).withColumn("received", F.lit(1).cast("bigint"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = self.stored(batch_df)
        batch_keys = batch_df.select("primary_key").distinct()
        existing_df = null_safe_join(
            self.result.read(), batch_keys, batch_keys.columns, "left_semi"
        )
        value_columns = [
            name for name in self.columns if name not in ("primary_key", "received")
        ]
        latest = F.max_by(F.struct(*value_columns), "row_id")
        merged_df = (
            batch_df.unionByName(existing_df)
            .groupBy("primary_key")
            .agg(latest.alias("latest"), F.sum("received").alias("received"))
        )
        self.result.replace(
            batch_keys,
            merged_df.select("primary_key", "latest.*", "received"),
            batch_id,
        )


class HourlyWaits(StreamJob):
    """Aggregates arrivals and handover waits by hospital and hour, with one state row per group."""

    columns = {
        "hospital_name": "string",
        "hour_start": "timestamp_ntz",
        "arrivals": "bigint",
        "timed": "bigint",
        "over_30": "bigint",
        "mean_wait_mins": "double",
        "max_wait_mins": "double",
    }
    output_mode = "update"

    def plan(self, records: DataFrame) -> DataFrame:
        arrival_column = "date_time_at_hospital"
        hour_start = timestamp_at_time(
            day_of(arrival_column), F.hour(arrival_column) * 3600
        ).alias("hour_start")
        wait_us = micros_between(arrival_column, "date_time_of_handover")
        return (
            parse_records(records)
            .groupBy("hospital_name", hour_start)
            .agg(
                F.count("*").alias("arrivals"),
                F.count(wait_us).alias("timed"),
                F.count_if(wait_us > 30 * MINUTE_US).alias("over_30"),
                (F.avg(wait_us) / MINUTE_US).alias("mean_wait_mins"),
                (F.max(wait_us) / MINUTE_US).alias("max_wait_mins"),
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        hourly_stats = self.stored(batch_df).dropna(subset="hour_start")
        self.result.upsert(hourly_stats, ["hospital_name", "hour_start"], batch_id)


class AttendanceVersions(StreamJob):
    """Deduplicates and appends attendance versions. State is a 32-byte digest per version."""

    columns = schema.ATTENDANCE

    def plan(self, attendances: DataFrame) -> DataFrame:
        values = F.array(*(F.col(name).cast("string") for name in self.columns))
        digest = F.unhex(F.sha2(F.to_json(values), 256)).alias("digest")
        return (
            attendances.select(*self.columns, digest)
            .dropDuplicates(["digest"])
            .drop("digest")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.result.holds(batch_id):
            # The batch is already written, but it must still run to update the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.result.append(batch_df, batch_id)


class FeedReadiness(StreamJob):
    """Tracks when each check-in day reached the minimum attendance count to start the import.

    Only the earliest ``minimum`` load times per day are retained, in ``first_loads``.
    """

    columns = {
        "check_in_day": "date",
        "attendances": "bigint",
        "ready_at": "timestamp_ntz",
        "in_time": "boolean",
        "first_loads": "array<timestamp_ntz>",
    }

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        minimum: int = settings.MIN_DAILY_ATTENDANCES,
    ) -> None:
        super().__init__(spark, folder)
        self.minimum = minimum

    def plan(self, attendances: DataFrame) -> DataFrame:
        checked_in = attendances.dropna(subset=CHECK_IN)
        return checked_in.select(day_of(CHECK_IN).alias("check_in_day"), "loaded_at")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = self.stored(batch_df)
        day_key = ["check_in_day"]
        batch_days = batch_df.select(*day_key).distinct()
        existing_df = null_safe_join(
            self.result.read(), batch_days, day_key, "left_semi"
        )
        load_times = batch_df.unionByName(
            existing_df.select(*day_key, F.explode("first_loads").alias("loaded_at"))
        )
        first_loads = (
            top_n_per_group(load_times, day_key, ["loaded_at"], self.minimum)
            .groupBy(*day_key)
            .agg(F.sort_array(F.collect_list("loaded_at")).alias("first_loads"))
        )
        partial_counts = [
            batch_df.withColumn("attendances", F.lit(1)),
            existing_df.select(*day_key, "attendances"),
        ]
        counts = (
            union_by_name(partial_counts)
            .groupBy(*day_key)
            .agg(F.sum("attendances").alias("attendances"))
        )

        ready_at = F.get("first_loads", self.minimum - 1)
        first_run, *_ = scheduled_run_times(F.date_add("check_in_day", 1))
        readiness_columns = {
            "ready_at": ready_at,
            "in_time": F.coalesce(ready_at <= first_run, F.lit(False)),
        }
        updated_df = counts.join(first_loads, day_key).withColumns(readiness_columns)
        self.result.replace(batch_days, updated_df.select(*self.columns), batch_id)
