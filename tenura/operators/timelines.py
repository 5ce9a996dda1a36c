"""Time-ordered, per-key operators for feeds that are skewed towards a few hot keys.

A window partitioned by key would sort all rows of a hot key in one task. `Timeline.measure` detects hot keys
and splits their histories into roughly equal chunks, even if all their rows share one timestamp. The operators
process each chunk independently, then reconcile only the rows at chunk boundaries. Boundary placement affects
load balancing, never the result. A feed without hot keys needs only a single shuffle.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tenura.operators.joins import null_safe_join

MIN_CHUNK_ROWS = 50_000
MAX_CHUNK_BOUNDARIES = 16_384
SAMPLES_PER_CHUNK = 8

_ALL_ROWS = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class Timeline:
    """The row ordering within each `key` (by `time`, then `serial`) and the chunk boundaries (`cuts`) for hot keys.

    `has_hot_copies` indicates skew from a heavily duplicated row, whose duplicates cannot be split across chunks.
    """

    key: str
    time: str
    serial: str
    hot_keys: tuple = ()
    cuts: tuple[tuple[int, int], ...] = ()
    has_hot_copies: bool = False

    @classmethod
    def measure(
        cls,
        df: DataFrame,
        key_col: str,
        time_col: str,
        sequence_col: str,
        chunk_rows: int = MIN_CHUNK_ROWS,
    ) -> "Timeline":
        """Sample the three columns in one pass to find hot keys and up to `MAX_CHUNK_BOUNDARIES` chunk boundaries."""
        sample_df = (
            df.select(key_col, time_col, sequence_col)
            .sample(min(1.0, SAMPLES_PER_CHUNK / chunk_rows), seed=0)
            .dropna()
        )
        sample_df = sample_df.persist()
        try:
            if (sample_count := sample_df.count()) < SAMPLES_PER_CHUNK:
                return cls(key_col, time_col, sequence_col)
            key_window = Window.partitionBy(key_col).orderBy(time_col, sequence_col)
            is_duplicate = F.lag(sequence_col, SAMPLES_PER_CHUNK // 2).over(
                key_window
            ) == F.col(sequence_col)
            boundaries = (
                sample_df.sample(
                    min(1.0, MAX_CHUNK_BOUNDARIES * SAMPLES_PER_CHUNK / sample_count),
                    seed=1,
                )
                .withColumns(
                    {"_nth": F.row_number().over(key_window), "_is_copy": is_duplicate}
                )
                .filter(F.col("_nth") % SAMPLES_PER_CHUNK == 0)
                .select(key_col, F.unix_micros(time_col), sequence_col, "_is_copy")
                .take(MAX_CHUNK_BOUNDARIES)
            )
        finally:
            sample_df.unpersist()
        hot_keys = sorted({row[0] for row in boundaries})
        positions = sorted({(row[1], row[2]) for row in boundaries})
        return cls(
            key_col,
            time_col,
            sequence_col,
            tuple(hot_keys),
            tuple(positions),
            any(row[3] for row in boundaries),
        )

    def window(self, *partition_cols: str) -> WindowSpec:
        """Return a time-ordered window partitioned by the key and any additional `partition_cols`."""
        return Window.partitionBy(self.key, *partition_cols).orderBy(
            self.time, self.serial
        )

    def is_hot(self) -> Column:
        return F.coalesce(F.col(self.key).isin(list(self.hot_keys)), F.lit(False))

    def chunk(self) -> Column:
        """Return a non-decreasing chunk index: the number of boundaries at or before the row, by binary search."""
        boundaries_json = json.dumps(
            [{"time": time, "serial": seq} for time, seq in self.cuts]
        )
        boundaries = F.from_json(
            F.lit(boundaries_json), "array<struct<time: bigint, serial: bigint>>"
        )
        position = F.struct(
            F.unix_micros(self.time).alias("time"),
            F.col(self.serial).cast("bigint").alias("serial"),
        )
        steps = F.lit(
            [1 << power for power in reversed(range(len(self.cuts).bit_length()))]
        )

        def advance(index: Column, step: Column) -> Column:
            return F.when(
                F.get(boundaries, index + step - 1) <= position, index + step
            ).otherwise(index)

        return F.aggregate(steps, F.lit(0), advance)


def collapse_runs(
    df: DataFrame, timeline: Timeline, tracked_cols: Sequence[str]
) -> DataFrame:
    """Keep the first row of each run: a key's consecutive rows with equal `tracked_cols` (null-safe comparison).

    Adds `run_rows`, the run length, and `next_run`, a struct of the time, sequence number and tracked values
    that start the key's next run, or null. Duplicate rows count once. The input is read once.
    """
    state = F.struct(*tracked_cols)
    run_start = F.struct(timeline.time, timeline.serial, *tracked_cols)
    output_cols = [*df.columns, "run_rows", "next_run"]
    if not timeline.hot_keys:
        return _collapse_partition_runs(
            df, timeline.window(), state, run_start
        ).selectExpr(*output_cols)
    df = df.distinct() if timeline.has_hot_copies else df
    chunked_df = df.withColumn("_chunk", F.when(timeline.is_hot(), timeline.chunk()))
    partial_runs_df = _collapse_partition_runs(
        chunked_df, timeline.window("_chunk"), state, run_start
    )
    return _merge_boundary_runs(partial_runs_df, timeline, state, run_start).selectExpr(
        *output_cols
    )


def _collapse_partition_runs(
    df: DataFrame, window: WindowSpec, state: Column, run_start: Column
) -> DataFrame:
    """Collapse runs within each window partition. `_row` is the rank of a run's first row in its partition."""
    marker_cols = {
        "_opens": ~state.eqNullSafe(F.lag(state).over(window)),
        "_row": F.dense_rank().over(window),
    }
    end_rank = F.max("_row").over(window.rowsBetween(*_ALL_ROWS)).cast("bigint") + 1
    run_length = F.coalesce(F.lead("_row").over(window), "_end") - F.col("_row")
    run_starts_df = (
        df.withColumns(marker_cols).withColumn("_end", end_rank).filter("_opens")
    )
    return run_starts_df.withColumns(
        {"run_rows": run_length, "next_run": F.lead(run_start).over(window)}
    )


def _merge_boundary_runs(
    partial_runs_df: DataFrame, timeline: Timeline, state: Column, run_start: Column
) -> DataFrame:
    """Merge runs that were split at chunk boundaries.

    Only a chunk's first and last runs can be part of a longer run. These share a window partition with a null
    `_lane`; interior runs stay partitioned by chunk and pass through unchanged.
    """
    is_interior = (F.col("_row") > 1) & F.col("next_run").isNotNull()
    merge_window = timeline.window("_lane")
    run_window = timeline.window("_lane", "_run").rowsBetween(*_ALL_ROWS)
    continues_run = F.lag("next_run").over(merge_window).isNull() & state.eqNullSafe(
        F.lag(state).over(merge_window)
    )
    return (
        partial_runs_df.withColumn("_lane", F.when(is_interior, F.col("_chunk")))
        .withColumns(
            {
                "_opens": ~continues_run,
                "_next": F.coalesce("next_run", F.lead(run_start).over(merge_window)),
            }
        )
        .withColumn("_run", F.count_if("_opens").over(merge_window))
        .withColumns(
            {
                "run_rows": F.sum("run_rows").over(run_window),
                "next_run": F.last("_next").over(run_window),
            }
        )
        .filter("_opens")
    )


def with_next_event_time(
    df: DataFrame, timeline: Timeline, is_event: Column, output_col: str
) -> DataFrame:
    """Add `output_col` with the time of the key's first event at or after each row's timestamp, or null if none."""
    key_col, time_col = timeline.key, timeline.time
    event_time = F.when(is_event, F.col(time_col))
    if not timeline.hot_keys:
        return df.withColumn(
            output_col,
            F.min(event_time).over(
                Window.partitionBy(key_col).orderBy(F.desc(time_col))
            ),
        )

    # A boundary can split rows with equal timestamps, so an earlier chunk's last event may tie with this chunk's rows.
    chunked_df = df.withColumn("_chunk", F.when(timeline.is_hot(), timeline.chunk()))
    key_window = Window.partitionBy(key_col)
    preceding_frame = (Window.unboundedPreceding, -1)
    adjacent_events_df = (
        chunked_df.filter(timeline.is_hot())
        .groupBy(key_col, "_chunk")
        .agg(F.min(event_time).alias("_first"), F.max(event_time).alias("_last"))
        .select(
            key_col,
            "_chunk",
            F.max("_last")
            .over(key_window.orderBy("_chunk").rowsBetween(*preceding_frame))
            .alias("_earlier"),
            F.min("_first")
            .over(key_window.orderBy(F.desc("_chunk")).rowsBetween(*preceding_frame))
            .alias("_later"),
        )
    )
    descending_window = Window.partitionBy(key_col, "_chunk").orderBy(F.desc(time_col))
    within_chunk_df = chunked_df.withColumn(
        output_col, F.min(event_time).over(descending_window)
    )
    tied_event_time = F.when(F.col("_earlier") == F.col(time_col), F.col(time_col))
    return (
        null_safe_join(within_chunk_df, adjacent_events_df, [key_col, "_chunk"], "left")
        .withColumn(output_col, F.coalesce(tied_event_time, output_col, "_later"))
        .drop("_chunk", "_earlier", "_later")
    )
