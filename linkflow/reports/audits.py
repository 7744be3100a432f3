"""Target table audits: date gaps, suspect values, invalid links and merge previews."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkflow import schema, settings
from linkflow.functions.times import SECOND_US, day_of, minutes_between, to_micros
from linkflow.operators.joins import null_safe_join, semi_join, union_by_name
from linkflow.operators.ranking import top_n_per_group
from linkflow.operators.timeline import AT, nearest
from linkflow.reports.waits import with_wait
from linkflow.runtime import materialise

_ARRIVED, _NOTIFIED, _HANDED_OVER, _CLEAR = schema.EVENT_CLOCKS

# Duration columns supplied by the source, mapped to their start and end events.
DURATIONS = {
    "overall_turnaround_tim_emins": (_ARRIVED, _CLEAR),
    "arr_vto_ntf_ymins": (_ARRIVED, _NOTIFIED),
    "ntf_yto_hov_rmins": (_NOTIFIED, _HANDED_OVER),
    "hov_rto_cl_rmins": (_HANDED_OVER, _CLEAR),
}

# Wait band flags (0/1) supplied by the source, mapped to their SQL predicates.
WAIT_BANDS = {
    "a2h_0m_15m": "wait_mins <= 15",
    "a2h_15m_30m": "wait_mins > 15 AND wait_mins <= 30",
    "a2h_30m_60m": "wait_mins > 30 AND wait_mins <= 60",
    "a2h_60m_120m": "wait_mins > 60 AND wait_mins <= 120",
    "a2h_over120m": "wait_mins > 120",
    "a2h_over45m1": "wait_mins > 45",
}


def daily_inventory(handovers: DataFrame) -> DataFrame:
    """Summarise the table per hospital and day, in enough detail to validate a restored copy."""
    return handovers.groupBy("hospital_name", "date_at_hospital").agg(
        F.count("*").alias("row_count"),
        F.count("encntr_id").alias("linked"),
        F.min("primary_key").alias("first_key"),
        F.max("primary_key").alias("last_key"),
        F.max("import_datetime").alias("last_import"),
    )


def match_rates(handovers: DataFrame) -> DataFrame:
    """Count arrivals by match type and compute match rates per hospital and day."""
    labels = {
        "by_key": schema.BY_KEY,
        "by_vehicle": schema.BY_VEHICLE,
        "by_call": schema.BY_CALL,
        "by_time": schema.BY_TIME,
        "unmatched": schema.UNMATCHED,
    }
    match_type = F.col("match_type")
    counts = [
        F.count_if(match_type == label).alias(name) for name, label in labels.items()
    ]
    return (
        handovers.groupBy("hospital_name", "date_at_hospital")
        .agg(F.count("*").alias("arrivals"), *counts)
        .selectExpr(
            "*",
            "(by_key + by_vehicle + by_call + by_time) / arrivals AS match_rate",
            "by_key / arrivals AS exact_rate",
        )
    )


def find_missing_days(handovers: DataFrame) -> DataFrame:
    """Find ranges of consecutive missing days per hospital, within the table's full date range."""
    min_date, max_date = handovers.agg(
        F.min("date_at_hospital"), F.max("date_at_hospital")
    ).first()
    start_sentinel = F.date_sub(F.lit(min_date).cast("date"), 1)
    end_sentinel = F.date_add(F.lit(max_date).cast("date"), 1)

    # Sentinel dates just outside the range ensure that leading and trailing gaps are detected.
    day = F.explode(F.array("date_at_hospital", start_sentinel, end_sentinel)).alias(
        "day"
    )
    loaded_days = handovers.select("hospital_name", "date_at_hospital").distinct()
    next_loaded_day = F.lead("day").over(
        Window.partitionBy("hospital_name").orderBy("day")
    )
    return (
        loaded_days.select("hospital_name", day)
        .withColumn("following", next_loaded_day)
        .select(
            "hospital_name",
            F.date_add("day", 1).alias("first_day"),
            F.date_sub("following", 1).alias("last_day"),
            (F.datediff("following", "day") - 1).alias("days"),
        )
        .where("days > 0")
    )


def find_measure_mismatches(handovers: DataFrame, tolerance: float = 0.51) -> DataFrame:
    """Find supplied durations and wait bands that disagree with the timestamps beyond rounding."""
    computed = {name: minutes_between(*events) for name, events in DURATIONS.items()}
    computed |= {
        name: F.expr(predicate).cast("double") for name, predicate in WAIT_BANDS.items()
    }
    comparisons = [
        F.struct(
            F.lit(name).alias("measure"),
            F.col(name).cast("double").alias("supplied"),
            value.alias("computed"),
        )
        for name, value in computed.items()
    ]
    return (
        with_wait(handovers)
        .select("primary_key", "hospital_name", F.inline(F.array(*comparisons)))
        .where(F.abs(F.col("supplied") - F.col("computed")) > tolerance)
        .select("primary_key", "measure", "hospital_name", "supplied", "computed")
    )


def _findings(checks: dict[str, Column], value_col: str) -> Column:
    """Unpivot ``checks`` into one row per ``problem``, with its value in ``value_col``."""
    stack_args = [
        arg for problem, value in checks.items() for arg in (F.lit(problem), value)
    ]
    return F.stack(F.lit(len(checks)), *stack_args).alias("problem", value_col)


def suspect_rollovers(handovers: DataFrame) -> DataFrame:
    """Find rows where midnight rollover has probably put a timestamp on the wrong day."""

    def suspect_rollover_minutes(event: str) -> Column:
        minutes = minutes_between(_ARRIVED, event)
        return F.when((day_of(event) > day_of(_ARRIVED)) & (minutes > 12 * 60), minutes)

    clear_to_handover_mins = minutes_between(_CLEAR, _HANDED_OVER)
    turnaround = F.col("overall_turnaround_tim_emins")
    checks = {
        "notified_rolled": suspect_rollover_minutes(_NOTIFIED),
        "handover_rolled": suspect_rollover_minutes(_HANDED_OVER),
        "clear_rolled": suspect_rollover_minutes(_CLEAR),
        "clear_before_handover": F.when(
            clear_to_handover_mins > 0, clear_to_handover_mins
        ),
        "over_a_day": F.when(turnaround >= 24 * 60, turnaround),
    }
    return (
        handovers.select("primary_key", "hospital_name", _findings(checks, "minutes"))
        .where("minutes IS NOT NULL")
        .select("primary_key", "problem", "hospital_name", "minutes")
    )


def find_invalid_links(handovers: DataFrame, attendances: DataFrame) -> DataFrame:
    """Find links that are shared, orphaned, at another hospital or outside their time window."""
    output_cols = ["hospital_name", "encntr_id", "match_type"]
    arrival_us = to_micros(_ARRIVED)
    check_in_us = to_micros("check_in_date_time")
    links = handovers.dropna(subset="encntr_id").select(
        "primary_key", *output_cols, arrival_us.alias(AT)
    )
    referenced = semi_join(attendances, links, ["encntr_id"])
    visits = materialise(
        referenced.select("encntr_id", "hospital_name", check_in_us.alias(AT))
    )
    link_counts = (
        union_by_name(
            [
                links.selectExpr("encntr_id", "true AS is_link"),
                visits.select("encntr_id"),
            ]
        )
        .groupBy("encntr_id")
        .agg(
            F.count("is_link").alias("links"),
            F.bool_or(F.isnull("is_link")).alias("known"),
        )
    )
    sites = visits.select(
        "encntr_id", "hospital_name", F.lit(True).alias("attended")
    ).distinct()

    exact_us = settings.EXACT_WINDOW_S * SECOND_US
    near_us = settings.NEAR_WINDOW_S * SECOND_US
    check_ins = visits.select("encntr_id", AT, F.col(AT).alias("check_in_us"))
    audited = nearest(links, check_ins, ["encntr_id"], exact_us, "check_in_us", "left")
    audited = null_safe_join(
        null_safe_join(audited, link_counts, ["encntr_id"]),
        sites,
        ["encntr_id", "hospital_name"],
    )

    encounter_exists = F.col("known")
    max_gap_us = F.when(F.col("match_type") == schema.BY_KEY, exact_us).otherwise(
        near_us
    )
    checks = {
        "shared": F.col("links") > 1,
        "orphan": ~encounter_exists,
        "other_hospital": encounter_exists & F.isnull("attended"),
        "outside_window": encounter_exists
        & (F.isnull("gap_us") | (F.col("gap_us") > max_gap_us)),
    }
    return (
        audited.select("primary_key", *output_cols, _findings(checks, "found"))
        .where("found")
        .select("primary_key", "problem", *output_cols)
    )


def preview_merge(stage: DataFrame, target: DataFrame) -> DataFrame:
    """Report the merge action for each staged row, including history overwritten by key reuse."""
    compare_cols = sorted(set(schema.HANDOVER) - {"primary_key", "import_datetime"})
    existing = target.select("primary_key", F.struct(*compare_cols).alias("old"))
    comparisons = ", ".join(
        f"struct('{name}' AS name, {name} <=> old.{name} AS same, {name} IS NULL AS blank)"
        for name in compare_cols
    )
    changed = F.expr(
        f"IF(old IS NULL, NULL, filter(array({comparisons}), cell -> NOT cell.same))"
    )

    joined = stage.join(existing, "primary_key", "left").withColumn("changed", changed)
    changes = joined.select(
        "primary_key",
        F.array_join("changed.name", ",").alias("changed_columns"),
        F.array_size(F.array_remove("changed.blank", False)).alias("values_lost"),
        F.col("old.date_at_hospital").alias("old_date"),
        F.col("date_at_hospital").alias("new_date"),
    )
    action = (
        F.when(F.isnull("changed_columns"), "insert")
        .when(F.col("old_date") != F.col("new_date"), "overwrite_other_day")
        .when(F.col("changed_columns") != "", "update")
        .otherwise("unchanged")
    )
    return changes.select("primary_key", action.alias("action"), *changes.columns[1:])


def review_sample(
    handovers: DataFrame, per_stratum: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a random sample stratified by hospital and match type, with sampling weights.

    Rows are selected by a hash of their key, so the sample is independent of the storage layout.
    """
    strata_cols = ["hospital_name", "match_type"]
    population = handovers.select("primary_key", *strata_cols, "encntr_id")
    key_hash = F.xxhash64(F.lit(seed), "primary_key")
    sample = top_n_per_group(
        population, strata_cols, [key_hash, "primary_key"], per_stratum
    )
    sizes = population.groupBy(*strata_cols).agg(F.count("*").alias("stratum_rows"))
    weight = F.col("stratum_rows") / F.least("stratum_rows", F.lit(per_stratum))
    return null_safe_join(sample.drop("position"), sizes, strata_cols).withColumn(
        "weight", weight
    )
