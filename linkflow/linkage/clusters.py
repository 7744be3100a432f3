"""Connected components of arrivals and attendances that share a call number or vehicle."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkflow.linkage.pool import Pool
from linkflow.linkage.tiers import KEY_TIER, VEHICLE_TIER
from linkflow.operators.components import connected_components, relabel
from linkflow.operators.joins import null_safe_join, union_by_name
from linkflow.operators.timeline import AT, find_connected_instants
from linkflow.runtime import materialise, run_concurrently

# Columns that connect an arrival to an attendance, and the maximum time gap for each.
EDGE_WINDOWS_US = {"call": KEY_TIER.window_us, "vehicle": VEHICLE_TIER.window_us}


def _build_hub_edges(pool: Pool, column: str) -> DataFrame:
    """Map each row connected through ``column`` to its group's representative arrival (``hub``)."""
    keys = [*pool.scope, column]
    arrivals = pool.arrivals.dropna(subset=keys)
    attendances = pool.attendances.dropna(subset=keys)
    connected = find_connected_instants(
        arrivals, attendances, keys, EDGE_WINDOWS_US[column], "row_id"
    )
    members = null_safe_join(
        union_by_name([arrivals, attendances]), connected, [*keys, AT], "inner"
    )
    return materialise(members.select(*pool.scope, "row_id", "encntr_id", "hub"))


def find_clusters(pool: Pool) -> DataFrame:
    """Return each arrival's cluster ID, with the cluster's arrival and encounter counts.

    The cluster ID is the smallest ``row_id`` in the cluster. Rows are connected to a hub rather
    than pairwise, so the graph has only a few edges per row even when call numbers or vehicles are
    heavily skewed.
    """
    encounter_keys = [*pool.scope, "encntr_id"]
    spark = pool.arrivals.sparkSession
    hub_edges = union_by_name(
        run_concurrently(
            spark,
            *(partial(_build_hub_edges, pool, column) for column in EDGE_WINDOWS_US)
        )
    )
    attendance_edges = hub_edges.dropna(subset="encntr_id")
    anchors = attendance_edges.groupBy(*encounter_keys).agg(
        F.min("hub").alias("anchor")
    )
    edge_dfs = [
        hub_edges.select("row_id", "hub").dropna(),
        null_safe_join(attendance_edges, anchors, encounter_keys).select(
            "anchor", "hub"
        ),
    ]
    components = materialise(
        connected_components(union_by_name(df.toDF("a", "b") for df in edge_dfs))
    )

    members = relabel(
        pool.arrivals.selectExpr("row_id", "row_id AS anchor"), "anchor", components
    )
    cluster_sizes = (
        union_by_name([members, relabel(anchors, "anchor", components)])
        .groupBy("anchor")
        .agg(
            F.min("row_id").alias("cluster_id"),
            F.count("row_id").alias("arrivals"),
            F.count("encntr_id").alias("attendances"),
        )
    )
    return null_safe_join(members, cluster_sizes, ["anchor"]).drop("anchor")
