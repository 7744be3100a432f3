"""Group near-duplicate documents using MinHash LSH and star-shaped candidate edges.

1. One scan computes each document's fingerprint and one bucket per band. Identical shingle sets
   are deduplicated to one representative, so exact duplicates add no further cost.
2. A bucket's first member is its centre, and every other member gets one edge to it. A centre and
   the members of all its buckets form a *star*. The edge count is linear in the number of
   documents rather than quadratic.
3. A task verifies a star's edges against the full shingle sets. A member that does not match the
   centre may still match another member, so it becomes a centre in turn. The task emits only edges
   that merge two groups.
4. A star too large for one task is verified in blocks, with the centre replicated to each. If its
   members still span several groups, those outside its main group are compared with every block,
   so splitting loses no edges. When there are many such members, as on a site whose pages share a
   template, shingles are counted first and members that share too few to match are pruned.
5. The connected components of the verified edges are the duplicate groups.

There are no false positives. A pair is missed only if it shares no bucket: see :class:`LSHConfig`.

A null text or one without words has an empty set and matches nothing. Long texts are not
truncated. Every row is a document, even if its id is duplicated, and null ids sort last. Columns
other than the id and the text are ignored.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkflow.llm.batches import iter_chunks, concat_ranges
from linkflow.llm.corpus import (
    DOCUMENT_KEY,
    MAX_BROADCAST_IDS,
    with_document_key,
    document_key_columns,
)
from linkflow.llm.minhash import ShingleSets
from linkflow.operators.components import connected_components, relabel
from linkflow.operators.joins import null_safe_join, split_by_keys, union_by_name
from linkflow.operators.ranking import best_per
from linkflow.runtime import counting, materialise

# Replicating a set to this many blocks costs about as much as counting its shingles' frequencies.
SMALL_BLOCK_COUNT = 4


@dataclass(frozen=True)
class LSHConfig:
    """Parameters for MinHash LSH and candidate verification.

    Documents match if their ``width``-word shingle sets have a Jaccard similarity of at least
    ``percent`` percent. Sets with similarity ``s`` share no bucket with a probability of about
    ``(1 - s**rows) ** bands``: by default one in four million at the threshold, and one in a
    billion at 80%. Each block of a star is limited to roughly ``block_members`` members and
    ``block_shingles`` shingles.
    """

    width: int = 5
    percent: int = 75
    bands: int = 40
    rows: int = 4
    block_members: int = 256
    block_shingles: int = 1_000_000


def _compute_sketches(docs: DataFrame, banding: LSHConfig) -> DataFrame:
    """Compute each row's ``node`` id, shingle count, set fingerprint and LSH buckets."""

    def sketch_chunk(texts: pa.Array) -> pa.Array:
        sets = ShingleSets.of(texts, banding.width)
        buckets = sets.buckets(banding.bands, banding.rows).ravel()
        offsets = np.arange(len(texts) + 1) * banding.bands
        fields = [
            sets.sizes,
            sets.fingerprints(),
            pa.ListArray.from_arrays(offsets, buckets),
        ]
        return pa.StructArray.from_arrays(
            fields, ["n_shingles", "fingerprint", "buckets"]
        )

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fields = pa.concat_arrays(
                [sketch_chunk(texts) for texts in iter_chunks(batch["text"])]
            )
            yield pa.record_batch(
                [batch["doc_id"], batch["text_hash"], fields], column_names
            )

    column_names = ["doc_id", "text_hash", "sketch"]
    schema = (
        "doc_id long, text_hash long,"
        " sketch struct<n_shingles: long, fingerprint: binary, buckets: array<long>>"
    )
    sketches = docs.mapInArrow(sketch_batches, schema).select(
        "doc_id", "text_hash", "sketch.*"
    )
    return materialise(sketches.withColumn("node", F.monotonically_increasing_id()))


def _build_candidate_stars(representatives: DataFrame) -> DataFrame:
    """Return ``centre`` and ``node`` for every member of every star, including the centres."""
    members = representatives.select(
        "node", "n_shingles", F.explode("buckets").alias("bucket")
    )
    centres = (
        members.groupBy("bucket")
        .agg(F.min("node").alias("centre"), F.count("*").alias("members"))
        .where("members > 1")
    )
    edges = null_safe_join(members, centres, ["bucket"], "inner")
    return edges.select("centre", "node", "n_shingles").distinct()


def _shingle_sets(
    docs: DataFrame, candidates: DataFrame, banding: LSHConfig
) -> DataFrame:
    @F.arrow_udf("array<long>")
    def compute_shingles(texts: pa.Array) -> pa.Array:
        parts = [
            ShingleSets.of(chunk, banding.width).to_arrow()
            for chunk in iter_chunks(texts)
        ]
        return pa.concat_arrays(parts)

    texts = null_safe_join(docs, candidates, DOCUMENT_KEY, "inner")
    sets = materialise(texts.select("node", compute_shingles("text").alias("shingles")))
    return sets.dropDuplicates(["node"])


def find_spanning_edges(
    groups: np.ndarray, sets: pa.ListArray, threshold_pct: int
) -> list[tuple[int, int]]:
    """Return the edges of a spanning forest that connects groups with similar sets.

    Each set acts as the centre in turn and is compared with the later sets in other groups.
    """
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    _, shingle_ids, doc_freq = np.unique(
        sets.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    # A shingle that occurs in only one set cannot be in any intersection.
    is_shared = doc_freq[shingle_ids] > 1
    shared_counts = np.add.reduceat(is_shared, np.cumsum(sizes) - sizes, dtype=np.int64)
    shingle_ids = shingle_ids[is_shared]
    starts = np.cumsum(shared_counts) - shared_counts

    def filter_similar(
        centre: int, candidates: np.ndarray, overlap: np.ndarray
    ) -> np.ndarray:
        return candidates[
            100 * overlap
            >= threshold_pct * (sizes[centre] + sizes[candidates] - overlap)
        ]

    groups, edges, in_centre = groups.copy(), [], np.zeros(len(doc_freq), bool)
    for centre in range(len(groups) - 1):
        candidates = centre + 1 + np.flatnonzero(groups[centre + 1 :] != groups[centre])
        candidates = filter_similar(
            centre,
            candidates,
            np.minimum(shared_counts[centre], shared_counts[candidates]),
        )
        if not len(candidates):
            continue
        centre_shingles = shingle_ids[starts[centre] :][: shared_counts[centre]]
        lengths = shared_counts[candidates]
        in_centre[centre_shingles] = True
        hits = in_centre[shingle_ids[concat_ranges(starts[candidates], lengths)]]
        in_centre[centre_shingles] = False
        overlap = np.add.reduceat(hits, np.cumsum(lengths) - lengths, dtype=np.int64)
        matched_groups = np.unique(groups[filter_similar(centre, candidates, overlap)])
        edges += [(int(groups[centre]), int(group)) for group in matched_groups]
        groups[np.isin(groups, matched_groups)] = groups[centre]
    return edges


def _confirmed(cells: DataFrame, sets: DataFrame, banding: LSHConfig) -> DataFrame:
    """Return edges ``a``, ``b`` between the ``group`` values of similar documents in each cell."""
    threshold_pct = banding.percent

    def verify_cell(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by([("settled", "ascending"), ("node", "ascending")])
        edges = find_spanning_edges(
            cell["group"].to_numpy(), cell["shingles"].combine_chunks(), threshold_pct
        )
        return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"])

    grouped = cells.join(sets, "node").groupBy("centre", "block", "other_block")
    return grouped.applyInArrow(verify_cell, "a long, b long")


def _num_blocks(
    num_members: Column, num_shingles: Column, banding: LSHConfig
) -> Column:
    return F.ceil(
        F.greatest(
            num_members / banding.block_members, num_shingles / banding.block_shingles
        )
    )


def _member_block_id(num_blocks_column: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(num_blocks_column))


def _intra_block_cells(members: DataFrame) -> DataFrame:
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    centre_blocks = F.when(F.col("node") == F.col("centre"), all_blocks)
    blocks = centre_blocks.otherwise(F.array(_member_block_id("blocks")))
    return members.select(
        "centre", "node", F.explode(blocks).alias("block")
    ).withColumns(
        {"other_block": F.col("block"), "group": F.col("node"), "settled": F.lit(False)}
    )


def _multi_group_stars(members: DataFrame, banding: LSHConfig) -> DataFrame:
    """Return each multi-group star's largest group, ``main``, and block counts in and outside it."""
    group_sizes = members.groupBy("centre", "group")
    group_sizes = group_sizes.agg(
        F.count("*").alias("members"), F.sum("n_shingles").alias("shingles")
    )
    largest = F.max(F.struct("members", "shingles", "group"))
    remaining_counts = (
        F.sum("members") - largest.members,
        F.sum("shingles") - largest.shingles,
    )
    stars = group_sizes.groupBy("centre").agg(
        largest.group.alias("main"),
        _num_blocks(largest.members, largest.shingles, banding).alias("settled_blocks"),
        _num_blocks(*remaining_counts, banding).alias("open_blocks"),
    )
    return stars.where("open_blocks > 0")


def filter_linkable_members(
    members: DataFrame, sets: DataFrame, threshold_pct: int
) -> DataFrame:
    """Keep the star members that could match a member of another ``group``.

    This applies an upper bound on Jaccard similarity. The intersection can contain only shingles
    that occur in several groups. The union contains all of the member's shingles plus the other
    member's unshared ones, whose count is at least the minimum in the star.
    """
    nodes = members.select("node", "group").distinct()
    postings = sets.join(nodes, "node").select(
        "node", "group", F.explode("shingles").alias("hash")
    )
    shingle_flags = postings.groupBy("hash").agg(
        (F.min("group") < F.max("group")).alias("several")
    )
    shared_postings = null_safe_join(
        postings, shingle_flags.where("several"), ["hash"], "left_semi"
    )
    shared_counts = shared_postings.groupBy("node").agg(F.count("*").alias("shared"))
    member_stats = materialise(members.join(shared_counts, "node"))

    num_shingles = F.col("n_shingles")
    num_shared = F.col("shared")
    min_unshared = member_stats.groupBy("centre").agg(
        F.min(num_shingles - num_shared).alias("unshared")
    )
    can_match = 100 * num_shared >= threshold_pct * (num_shingles + F.col("unshared"))
    return (
        null_safe_join(member_stats, min_unshared, ["centre"], "inner")
        .where(can_match)
        .select(*members.columns)
    )


def _prune_members(
    members: DataFrame, sets: DataFrame, banding: LSHConfig
) -> DataFrame:
    """Apply :func:`filter_linkable_members` to stars where it is cheaper than comparing blocks."""
    large_stars = _multi_group_stars(members, banding).where(
        F.col("open_blocks") > SMALL_BLOCK_COUNT
    )
    large_stars, num_large_stars = counting(materialise, large_stars.select("centre"))
    if not num_large_stars:
        return members
    large_star_members, other_members = split_by_keys(members, large_stars)
    return materialise(
        union_by_name(
            [
                other_members,
                filter_linkable_members(large_star_members, sets, banding.percent),
            ]
        )
    )


def _cross_block_cells(members: DataFrame, banding: LSHConfig) -> DataFrame:
    """Build cells that pair each member outside its star's main ``group`` with every other member.

    The blocks of those members are numbered first, and a cell pairs one with any later block.
    """
    members = null_safe_join(
        members, _multi_group_stars(members, banding), ["centre"], "inner"
    )
    in_main_group = F.col("group") == F.col("main")
    open_blocks = F.col("open_blocks")
    block_id = F.when(in_main_group, open_blocks + _member_block_id("settled_blocks"))
    block_id = block_id.otherwise(_member_block_id("open_blocks"))
    num_paired_blocks = open_blocks + F.when(in_main_group, 0).otherwise(
        F.col("settled_blocks")
    )
    return members.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), num_paired_blocks - 1))
    ).select(
        "centre",
        "node",
        "group",
        in_main_group.alias("settled"),
        F.least(block_id, "partner").alias("block"),
        F.greatest(block_id, "partner").alias("other_block"),
    )


def _find_duplicate_components(
    docs: DataFrame, representatives: DataFrame, banding: LSHConfig
) -> DataFrame:
    """Return ``node`` and ``component`` for each representative that has a near duplicate."""
    stars, num_edges = counting(materialise, _build_candidate_stars(representatives))
    candidates = representatives.select("node", *DOCUMENT_KEY).join(
        stars, "node", "left_semi"
    )
    if num_edges <= MAX_BROADCAST_IDS:
        candidates = F.broadcast(candidates)
    sets = _shingle_sets(docs, candidates, banding)

    num_blocks = _num_blocks(F.count("*"), F.sum("n_shingles"), banding).alias("blocks")
    large_stars, num_large_stars = counting(
        materialise, stars.groupBy("centre").agg(num_blocks).where("blocks > 1")
    )
    members = null_safe_join(stars, large_stars, ["centre"]).fillna(1, "blocks")
    groups = connected_components(
        _confirmed(_intra_block_cells(members), sets, banding)
    )
    if not num_large_stars:
        return groups

    split_members = relabel(
        members.where("blocks > 1").withColumn("group", F.col("node")), "group", groups
    )
    split_members = _prune_members(materialise(split_members), sets, banding)
    merged = connected_components(
        _confirmed(_cross_block_cells(split_members, banding), sets, banding)
    )
    return union_by_name(
        [relabel(groups, "component", merged), merged.join(groups, "node", "left_anti")]
    )


def _assign_groups(docs: DataFrame, banding: LSHConfig) -> DataFrame:
    docs = with_document_key(docs)
    sketches = _compute_sketches(docs, banding)
    non_empty = sketches.where("n_shingles > 0").withColumn(
        "unnamed", F.isnull("doc_id")
    )
    sort_keys = ["unnamed", *DOCUMENT_KEY]
    representatives = materialise(best_per(non_empty, ["fingerprint"], sort_keys))

    grouped = relabel(
        representatives,
        "node",
        _find_duplicate_components(docs, representatives, banding),
    )
    leaders = grouped.groupBy("node").agg(F.min(F.struct(*sort_keys)).alias("leader"))
    leader_by_fingerprint = null_safe_join(grouped, leaders, ["node"]).select(
        "fingerprint", "leader"
    )
    default_leader = F.struct(F.isnull("doc_id").alias("unnamed"), *DOCUMENT_KEY)
    return null_safe_join(sketches, leader_by_fingerprint, ["fingerprint"]).select(
        *DOCUMENT_KEY,
        "n_shingles",
        F.coalesce("leader", default_leader).alias("leader"),
    )


def duplicate_groups(docs: DataFrame, banding: LSHConfig = LSHConfig()) -> DataFrame:
    """Return each row's ``n_shingles``, its group's smallest id, and whether it has that id."""
    component = F.col("leader.doc_id")
    return _assign_groups(docs, banding).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, banding: LSHConfig = LSHConfig()
) -> DataFrame:
    """Keep the full row with the smallest id in each group, breaking ties by smallest text hash."""
    is_leader = "doc_id <=> leader.doc_id AND text_hash = leader.text_hash"
    leaders = (
        _assign_groups(docs, banding)
        .where(is_leader)
        .select(F.struct(*DOCUMENT_KEY).alias("key"))
    )
    keyed_docs = docs.select(
        F.struct(*document_key_columns()).alias("key"), F.struct("*").alias("row")
    )
    return (
        keyed_docs.join(leaders, "key", "left_semi")
        .dropDuplicates(["key"])
        .select("row.*")
    )
