"""Run a sequential computation over a timeline by partitioning it into bounded-size pieces.

All pieces are first solved independently, in parallel. They then exchange messages about their
boundaries, and pieces whose incoming messages changed are solved again, until convergence. Only the
boundary reports are persisted between iterations, each once. A last pass with the converged
messages gives the same result as a single pass over the whole timeline.

Updates stop propagating at the first gap longer than the linking window, so a few iterations are
usually enough.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkflow.operators.joins import null_safe_join, union_by_name
from linkflow.operators.ranking import with_row_number_by_ranges
from linkflow.operators.sizes import find_oversized_groups, task_rows
from linkflow.operators.timeline import AT
from linkflow.runtime import materialise, create_scratch_folder

LEFT = 1
RIGHT = -1

# The direction in which messages propagate between pieces.
ONWARD, BACKWARD, BOTH_WAYS = 1, -1, 0

Solver = Callable[[pa.Table, pa.Table | None], pa.Table]


def as_points(
    left: DataFrame, right: DataFrame, keys: Sequence[str], id_cols: tuple[str, str]
) -> DataFrame:
    """Union both sides as keys, ``at_us``, ``side`` and ``id``, dropping null timestamps."""
    return union_by_name(
        df.select(
            *keys, AT, F.lit(side).alias("side"), F.col(id_col).alias("id")
        ).dropna(subset=AT)
        for df, side, id_col in ((left, LEFT, id_cols[0]), (right, RIGHT, id_cols[1]))
    )


@dataclass(frozen=True)
class Pieces:
    """Points with a ``piece`` number; ``split`` is true if any key has more than one piece."""

    points: DataFrame
    keys: Sequence[str]
    split: bool

    @classmethod
    def cut(cls, points: DataFrame, keys: Sequence[str]) -> "Pieces":
        """Split each key's points, ordered by time, side and id, into pieces that fit in a task."""
        points = materialise(points)
        if find_oversized_groups(points, keys).isEmpty():
            return cls(
                points.withColumn("piece", F.lit(0).cast("bigint")), keys, split=False
            )
        piece_id = F.expr(f"(piece - 1) DIV {task_rows(points.sparkSession)}")
        numbered = with_row_number_by_ranges(points, keys, [AT, "side", "id"], "piece")
        return cls(
            materialise(numbered.withColumn("piece", piece_id)), keys, split=True
        )

    @property
    def address(self) -> list[str]:
        return [*self.keys, "piece"]

    def solve(
        self, solver: Solver, result_schema: str, messages: DataFrame | None
    ) -> DataFrame:
        """Apply ``solver(points, messages)`` to each piece, prepending the keys and ``piece``."""
        piece_keys = self.address
        schema = StructType(
            [
                *self.points.select(*piece_keys).schema,
                *StructType.fromDDL(result_schema),
            ]
        )
        arrow_schema = to_arrow_schema(schema)

        def solve_with_messages(key, points, inbox):
            if not points.num_rows:
                return arrow_schema.empty_table()
            sorted_points = points.sort_by(
                [(name, "ascending") for name in (AT, "side", "id")]
            )
            result = solver(sorted_points, inbox if inbox and inbox.num_rows else None)
            output_columns = [
                pa.repeat(value, result.num_rows) for value in key
            ] + result.columns
            return pa.table(output_columns, names=arrow_schema.names).cast(arrow_schema)

        def solve_without_messages(key, points):
            return solve_with_messages(key, points, None)

        grouped_points = self.points.groupBy(*piece_keys)
        if messages is None:
            return grouped_points.applyInArrow(solve_without_messages, schema)
        # Messages may share lineage with the points, so re-alias their columns to avoid ambiguity.
        grouped_messages = messages.toDF(*messages.columns).groupBy(*piece_keys)
        return grouped_points.cogroup(grouped_messages).applyInArrow(
            solve_with_messages, schema
        )

    def exchange(
        self,
        report_fn: Solver,
        report_schema: str,
        route_fn: Callable[[DataFrame], DataFrame],
        direction: int = BOTH_WAYS,
        fixed_messages: DataFrame | None = None,
    ) -> DataFrame | None:
        """Iterate until reports converge, and return the final messages plus ``fixed_messages``.

        ``report_fn`` produces the rows, in ``report_schema``, that affect other pieces.
        ``route_fn`` turns all reports into messages addressed by keys and piece. When messages flow
        in one ``direction``, a piece is deferred while its upstream neighbour also needs a rerun,
        so a long-range update reruns each piece only once. Returns None if no key was split.
        """
        if not self.split:
            return None
        spark = self.points.sparkSession
        piece_keys = self.address
        reports_path = create_scratch_folder(spark, "borders")
        # Per piece: the iteration of its latest report, and a digest of the messages used for it.
        state = (
            self.points.select(*piece_keys)
            .distinct()
            .selectExpr("*", "0 AS turn", "0L AS heard")
        )
        active_pieces, messages = self, fixed_messages
        for iteration in count():
            reports = active_pieces.solve(
                report_fn, report_schema, messages
            ).withColumn("turn", F.lit(iteration))
            reports.write.mode("append").parquet(reports_path)
            all_reports = spark.read.schema(reports.schema).parquet(reports_path)
            routed_messages = route_fn(
                null_safe_join(
                    all_reports, state, [*piece_keys, "turn"], "left_semi"
                ).drop("turn")
            )
            messages = (
                routed_messages
                if fixed_messages is None
                else union_by_name([fixed_messages, routed_messages])
            )

            state = materialise(
                self._next_turns(state, routed_messages, iteration + 1, direction)
            )
            scheduled = state.where(F.col("turn") == iteration + 1).select(*piece_keys)
            min_piece, max_piece = scheduled.agg(F.min("piece"), F.max("piece")).first()
            if min_piece is None:
                return messages
            # Points are stored in piece order, so this range filter prunes the scan.
            pruned_points = self.points.where(
                F.col("piece").between(min_piece, max_piece)
            )
            active_pieces = Pieces(
                null_safe_join(pruned_points, scheduled, piece_keys, "left_semi"),
                self.keys,
                split=True,
            )
            messages = null_safe_join(messages, scheduled, piece_keys, "left_semi")

    def _next_turns(
        self, state: DataFrame, messages: DataFrame, iteration: int, direction: int
    ) -> DataFrame:
        digest = F.bit_xor(F.xxhash64(*messages.columns)).alias("hears")
        pieces = null_safe_join(
            state, messages.groupBy(*self.address).agg(digest), self.address
        )
        should_rerun = F.col("hears") != F.col("heard")
        if direction:
            window = Window.partitionBy(*self.keys).orderBy(F.col("piece") * direction)
            should_rerun = should_rerun & ~F.lag(should_rerun, 1, False).over(window)
        return pieces.fillna(0, "hears").select(
            *self.address,
            F.when(should_rerun, iteration).otherwise(F.col("turn")).alias("turn"),
            F.when(should_rerun, F.col("hears"))
            .otherwise(F.col("heard"))
            .alias("heard"),
        )
