"""Exact chronological splits of the send log without a global sort.

Daily row counts identify the day of each split boundary. Valid rows from the first boundary day
onwards (about a fifth of the log) are materialized, and only the boundary days are sorted to find
the exact boundary rows. Each period is then a filter, applied to the materialized rows if the
period starts at a boundary and to the full log otherwise.

An archived log is already stored and counted by day, so only the boundary days are read.
"""

import math
import operator
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from fractions import Fraction
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, lit, struct, when

from clickrank.config import DEFAULTS, Limit, ModelConfig
from clickrank.operators.log import SendLog, send_day
from clickrank.operators.ordering import with_row_number
from clickrank.schemas import SEND_COLUMNS
from clickrank.sources.scratch import materialize

# Sort by timestamp, with tie-breakers so that results never depend on physical row order.
LOG_SORT_COLUMNS = ("ts", "user_id", "item_id", "clicked")
SPLIT_NAMES = ("p1", "p2", "test")
BOUNDARIES_SCHEMA = pa.schema(
    {
        "split": pa.string(),
        "stop": pa.int64(),
        "ts": pa.string(),
        "user_id": pa.string(),
        "item_id": pa.string(),
        "clicked": pa.int32(),
        "first_copy": pa.int64(),
        "copies": pa.int64(),
    }
)


@dataclass(frozen=True)
class SplitBoundary:
    """The first send of a period.

    `copies` is the range of positions occupied by this send and its exact duplicates. `stretch`
    is the partition of the materialized rows that contains them.
    """

    ts: str
    user_id: str
    item_id: str
    clicked: int
    copies: range
    stretch: int | None = None

    @property
    def day(self) -> int:
        """The `send_day` that contains this boundary."""
        return (date.fromisoformat(self.ts[:10]) - date(1970, 1, 1)).days

    def values(self) -> dict[str, Column]:
        literals = {name: lit(getattr(self, name)) for name in LOG_SORT_COLUMNS[1:]}
        return {**literals, "ts": lit(self.ts).cast("timestamp_ntz")}

    def earlier_rows(self) -> Column:
        ts, boundary_key, row_key = self._sides()
        return (col("ts") <= ts) & ((col("ts") < ts) | (row_key < boundary_key))

    def later_rows(self, with_copies: bool) -> Column:
        ts, boundary_key, row_key = self._sides()
        tie_break = row_key >= boundary_key if with_copies else row_key > boundary_key
        return (col("ts") >= ts) & ((col("ts") > ts) | tie_break)

    def _sides(self) -> tuple[Column, Column, Column]:
        values = self.values()
        boundary_key = struct(
            *[values[name].alias(name) for name in LOG_SORT_COLUMNS[1:]]
        )
        return values["ts"], boundary_key, struct(*LOG_SORT_COLUMNS[1:])


@dataclass(frozen=True)
class Splits:
    """A log split into `p1` (statistics), `p2` (classifier training) and `test` (evaluation).

    Attributes:
        log: The send log being split.
        positions: Each period's position range among the valid rows in chronological order.
        cuts: The split boundaries, keyed by position.
        recent: If set, contains at least the valid rows from the first boundary day onwards,
            partitioned by `stretch`, a key that increases with time. Each boundary day has its
            own partition.
    """

    log: SendLog
    positions: dict[str, range]
    cuts: dict[int, SplitBoundary]
    recent: DataFrame | None = None

    @classmethod
    def at(cls, log: SendLog, boundaries: DataFrame) -> "Splits":
        """Apply previously computed `boundaries` to the log without scanning it.

        If the log has grown, existing rows keep their period and new rows are assigned by time.
        """
        boundary_by_split = {row.split: row for row in boundaries.collect()}
        positions, boundary_by_position, start = {}, {}, 0
        for name in SPLIT_NAMES:
            boundary = boundary_by_split[name]
            positions[name], start = range(start, boundary.stop), boundary.stop
            if boundary.copies:
                duplicate_range = range(
                    boundary.first_copy, boundary.first_copy + boundary.copies
                )
                boundary_by_position[boundary.stop] = SplitBoundary(
                    *[boundary[column] for column in LOG_SORT_COLUMNS], duplicate_range
                )
        return cls(_select_send_columns(log), positions, boundary_by_position)

    def boundaries(self) -> DataFrame:
        """Return one row per period with its exclusive end position and boundary send, if any."""
        rows = []
        for name, positions in self.positions.items():
            rows.append({"split": name, "stop": positions.stop})
            if boundary := self.cuts.get(positions.stop):
                rows[-1] |= {
                    column: getattr(boundary, column) for column in LOG_SORT_COLUMNS
                }
                rows[-1] |= {
                    "first_copy": boundary.copies.start,
                    "copies": len(boundary.copies),
                }
        return self.log.spark.createDataFrame(
            pa.Table.from_pylist(rows, BOUNDARIES_SCHEMA)
        )

    @property
    def p1(self) -> SendLog:
        return self._period(self.positions["p1"])

    @property
    def p2(self) -> SendLog:
        return self._period(self.positions["p2"])

    @property
    def test(self) -> SendLog:
        return self._period(self.positions["test"])

    @property
    def history(self) -> SendLog:
        """The union of p1 and p2."""
        return self._period(range(self.positions["test"].start))

    def labelled(self, names: Sequence[str] = SPLIT_NAMES) -> SendLog:
        """Select the named periods in one scan, adding each row's period as a `split` column."""
        filters = {name: self._filter(self.positions[name]) for name in names}
        split_label = coalesce(
            *[when(predicate, name) for name, predicate in filters.items()]
        )
        df = self.log.rows.where(reduce(operator.or_, filters.values()))
        df = df.withColumn("split", split_label)
        for name in names:
            for duplicates_df in self._divided_copies(self.positions[name]):
                df = df.unionByName(duplicates_df.withColumn("split", lit(name)))
        return self.log.with_rows(df)

    def sliced(self, end_positions: Sequence[int]) -> SendLog:
        """Slice the log at ascending `end_positions`, setting `split` to each slice's end position.

        Rows at or after the last position are excluded.
        """
        slices = {
            end: range(start, end)
            for start, end in zip([0, *end_positions], end_positions)
        }
        return replace(self, positions=slices).labelled(end_positions)

    def _period(self, positions: range) -> SendLog:
        log = self.log
        if (start := self.cuts.get(positions.start)) and self.recent is not None:
            pruned_df = self.recent.where(col("stretch") >= start.stretch)
            if stop := self.cuts.get(positions.stop):
                pruned_df = pruned_df.where(col("stretch") <= stop.stretch)
            log = SendLog(
                pruned_df.drop("stretch"), log.users, log.items, validated=True
            )
        df = log.rows.where(self._filter(positions))
        return log.with_rows(
            reduce(DataFrame.unionByName, self._divided_copies(positions), df)
        )

    def _filter(self, positions: range) -> Column:
        """Build the predicate for a period, excluding duplicate rows that span a boundary."""
        predicate = lit(len(positions) > 0)
        if start := self.cuts.get(positions.start):
            predicate &= start.later_rows(
                with_copies=start.copies.start == positions.start
            )
        if stop := self.cuts.get(positions.stop):
            predicate &= stop.earlier_rows()
        return predicate

    def _divided_copies(self, positions: range) -> list[DataFrame]:
        """Generate the period's portion of any duplicate rows that span a boundary.

        A filter cannot distinguish exact duplicates, so the required number is generated instead.
        """
        spark = self.log.spark
        endpoints = [
            pos for pos in (positions.start, positions.stop) if pos in self.cuts
        ]
        duplicate_dfs = []
        for boundary in {
            self.cuts[pos] for pos in endpoints if self.cuts[pos].copies.start < pos
        }:
            num_rows = min(boundary.copies.stop, positions.stop) - max(
                boundary.copies.start, positions.start
            )
            num_partitions = num_rows // Limit.TASK_ROWS.of(spark) + 1
            df = spark.range(num_rows, numPartitions=num_partitions).withColumns(
                boundary.values()
            )
            duplicate_dfs.append(df.select(*SEND_COLUMNS))
        return duplicate_dfs


def split_by_time(log: SendLog, config: ModelConfig = DEFAULTS) -> Splits:
    """Split valid rows chronologically across all users at exact fractions, rounding down."""
    return rolling_splits(log, [(config.history_share, 1)], config.p1_share)[0]


def rolling_splits(
    log: SendLog, test_shares: Sequence[tuple[float, float]], p1_share: float
) -> list[Splits]:
    """Build one fold per (start, end) pair of test fractions, finding all boundaries together."""
    log = _select_send_columns(log)
    day_ranges = _positions_by_day(log)
    num_rows = sum(map(len, day_ranges.values()))
    folds = []
    for shares in test_shares:
        test_range = range(*[_floor_fraction(num_rows, share) for share in shares])
        p2_start = _floor_fraction(test_range.start, p1_share)
        folds.append((range(p2_start), range(p2_start, test_range.start), test_range))
    end_positions = {period.stop for periods in folds for period in periods} - {
        num_rows
    }
    boundaries, recent_df = (
        _find_split_boundaries(log, day_ranges, end_positions)
        if end_positions
        else ({}, None)
    )
    return [
        Splits(log, dict(zip(SPLIT_NAMES, periods)), boundaries, recent_df)
        for periods in folds
    ]


def chronological_position(log: SendLog) -> DataFrame:
    """Return the valid rows with `pos`, a zero-based row number in chronological order."""
    return with_row_number(log.valid(), LOG_SORT_COLUMNS, "pos").select(
        "pos", *SEND_COLUMNS
    )


def _select_send_columns(log: SendLog) -> SendLog:
    return log if log.days else log.with_rows(log.rows.select(*SEND_COLUMNS))


def _floor_fraction(num_rows: int, fraction: float) -> int:
    return math.floor(num_rows * Fraction(str(fraction)))


def _positions_by_day(log: SendLog) -> dict[int, range]:
    """Map each calendar day to its range of row positions in chronological order."""
    daily_counts = (
        log.days.sizes if log.days else log.valid().groupBy(send_day()).count()
    )
    day_ranges, start = {}, 0
    for day, num_rows in sorted(daily_counts.collect()):
        day_ranges[day] = range(start, start + num_rows)
        start += num_rows
    return day_ranges


def _find_split_boundaries(
    log: SendLog, day_ranges: dict[int, range], positions: set[int]
) -> tuple[dict[int, SplitBoundary], DataFrame]:
    """Return the boundary at each position and the recent rows, sorting only the boundary days."""
    day_by_position = {
        p: day for day, span in day_ranges.items() for p in positions if p in span
    }
    boundary_days = sorted(set(day_by_position.values()))
    # For each position, count the preceding rows on days excluded from the sort.
    offsets = {
        position: day_ranges[day].start
        - sum(len(day_ranges[other]) for other in boundary_days if other < day)
        for position, day in day_by_position.items()
    }
    recent_df, partition_by_day = _partition_by_day_range(log, boundary_days)
    sends = recent_df.where(col("stretch").isin(*partition_by_day.values()))
    numbered_df = with_row_number(
        sends.groupBy(*LOG_SORT_COLUMNS).agg(count("*").alias("copies")),
        LOG_SORT_COLUMNS,
        "first",
        at_most=sum(len(day_ranges[day]) for day in boundary_days),
        copies="copies",
    )
    is_boundary = " OR ".join(
        f"{p - offsets[p]} - first BETWEEN 0 AND copies - 1" for p in positions
    )
    boundary_df = numbered_df.where(is_boundary).withColumn(
        "ts", col("ts").cast("string")
    )
    boundaries = {}
    for *send, num_copies, first_position in boundary_df.collect():
        for position, offset in offsets.items():
            duplicate_range = range(
                first_position + offset, first_position + offset + num_copies
            )
            if position in duplicate_range:
                boundaries[position] = SplitBoundary(
                    *send, duplicate_range, partition_by_day[day_by_position[position]]
                )
    return boundaries, recent_df


def _partition_by_day_range(
    log: SendLog, days: list[int]
) -> tuple[DataFrame, dict[int, int]]:
    """Return the recent rows partitioned by `stretch`, and the partition of each given day.

    `days` must be in ascending order.
    """
    if log.days:
        return log.days.rows.withColumnRenamed("day", "stretch"), dict(zip(days, days))
    partition_key = sum(
        _sent_since(bound).cast("int") for day in days for bound in (day, day + 1)
    )
    recent_df = (
        log.where(_sent_since(days[0])).valid().withColumn("stretch", partition_key)
    )
    partition_by_day = {day: 2 * i + 1 for i, day in enumerate(days)}
    return materialize(recent_df, "recent", by="stretch"), partition_by_day


def _sent_since(day: int) -> Column:
    return expr(f"ts >= CAST(date_from_unix_date({day}) AS timestamp_ntz)")
