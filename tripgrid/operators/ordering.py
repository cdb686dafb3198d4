"""Skew-tolerant window functions over groups of any size.

`Window.partitionBy("order_id")` sends a whole trip to one task, and an order that was never closed can hold a
third of the feed. To handle this skew, a bounded random sample identifies oversized groups and selects some of their
rows as split points. These groups are sorted in slices between split points, while all other groups stay unsplit.
Window results that cross a slice boundary are corrected from a lookup table with a few rows per slice, so the input
rows are shuffled only once.

The sample affects only partitioning. Any choice of split points gives the same, exact result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tripgrid.settings import SLICE_ROWS

# Only the sample is collected. There are fewer slices than sampled rows, so this also bounds every broadcast here.
MAX_SAMPLE_ROWS = 1_000_000
SAMPLE_SEED = 1

# Slices are a quarter the size of the largest unsplit group, since many small slices hash more evenly across tasks.
SAMPLES_PER_WHOLE_GROUP = 32
SAMPLES_PER_SLICE = 8


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and ordered by `order` within each group.

    `rows` has a `copies` column with the number of identical input rows each row represents; it exceeds 1 only if
    `has_copies`. If any group is sliced, `slices` holds the slice metadata and `rows` also has a `slice` column, which
    is unique across groups, increases within a group, and is null for unsplit groups. `estimated_rows` is the input
    row count estimated from the sample, or 0 if no sample was taken.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    slices: DataFrame | None = None
    has_copies: bool = False
    estimated_rows: int = 0

    @property
    def is_sliced(self) -> bool:
        return self.slices is not None

    @property
    def part(self) -> tuple[str, ...]:
        """The window partition columns. Grouping by them requires no additional shuffle."""
        return (*self.keys, "slice") if self.is_sliced else self.keys

    @property
    def window(self) -> WindowSpec:
        """The ordered window over one slice or unsplit group."""
        return Window.partitionBy(*self.part).orderBy(*self.order)

    def where(self, condition: Column) -> OrderedGroups:
        return replace(self, rows=self.rows.where(condition))

    def with_columns(self, columns: Mapping[str, Column]) -> OrderedGroups:
        return replace(self, rows=self.rows.withColumns(dict(columns)))

    def with_previous(self) -> OrderedGroups:
        """Add `prev_<column>` for every order column, null on a group's first row, and the flag `is_last`.

        Each slice starts right after a split point, which is itself a row, so no second pass over the data is needed.
        For the same reason, this must be called before any `where`.
        """
        lag_cols = {
            f"prev_{name}": F.lag(name).over(self.window) for name in self.order
        }
        windowed = self.with_columns(
            {**lag_cols, "is_last": F.lead(self.order[0]).over(self.window).isNull()}
        )
        if not self.is_sliced:
            return windowed
        corrected_cols = {
            f"prev_{name}": F.coalesce(f"prev_{name}", f"_cut.{name}")
            for name in self.order
        }
        corrected_cols["is_last"] = F.col("is_last") & F.coalesce(
            "_is_final", F.lit(True)
        )
        return windowed._patch(self.slices, corrected_cols)

    def with_running_total(
        self, name: str, increment: Column, total: str | None = None
    ) -> OrderedGroups:
        """Add the inclusive running sum of the count `increment` as `name`, and optionally the group sum as `total`."""
        increment = increment.cast("bigint")
        sums = {
            name: F.sum(increment).over(
                self.window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            )
        }
        if total:
            unbounded_window = self.window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
            sums[total] = F.sum(increment).over(unbounded_window)
        windowed = self.with_columns(sums)
        if not self.is_sliced:
            return windowed
        group_window = Window.partitionBy(*self.keys)
        offsets = (
            _filter_sliced_groups(windowed.rows, after=name)
            .groupBy(*self.part)
            .agg(F.sum(increment).alias("_sum"))
            .select(
                "slice",
                (
                    F.sum("_sum").over(group_window.orderBy("slice")) - F.col("_sum")
                ).alias("_before"),
                F.sum("_sum").over(group_window).alias("_total"),
            )
        )
        corrected_cols = {name: F.col(name) + F.coalesce("_before", F.lit(0))}
        if total:
            corrected_cols[total] = F.coalesce("_total", total)
        return windowed._patch(offsets, corrected_cols)

    def with_position(
        self, name: str = "pos", total: str | None = None
    ) -> OrderedGroups:
        """Add the zero-based row number within each group as `name`, and optionally the group's row count as `total`."""
        return self.with_running_total(name, F.lit(1), total).with_columns(
            {name: F.col(name) - 1}
        )

    def with_neighbours(self, shifts: Mapping[str, tuple[str, int]]) -> OrderedGroups:
        """For each `name: (column, offset)`, add the column's value `offset` rows later, or earlier if negative.

        Rows where the column is null are skipped when counting the offset and get a null result.
        """

        def shift_column(column: str, offset: int, window: WindowSpec) -> Column:
            shift_expr = F.expr(
                f"{'lead' if offset > 0 else 'lag'}(`{column}`, {abs(offset)}) IGNORE NULLS"
            )
            return F.when(F.col(column).isNotNull(), shift_expr.over(window))

        windowed = self.with_columns(
            {name: shift_column(*shift, self.window) for name, shift in shifts.items()}
        )
        if not self.is_sliced:
            return windowed

        # Only the first and last few rows of a slice read across a boundary, and only from other boundary rows.
        near_boundary = F.lit(False)
        for column in dict(shifts.values()):
            max_offset = max(
                abs(offset)
                for source_col, offset in shifts.values()
                if source_col == column
            )
            at_slice_edge = (
                shift_column(column, max_offset, self.window).isNull()
                | shift_column(column, -max_offset, self.window).isNull()
            )
            near_boundary = near_boundary | (F.col(column).isNotNull() & at_slice_edge)
        position_cols = {"_place": F.row_number().over(self.window)}
        cross_slice_window = Window.partitionBy(*self.keys).orderBy("slice", "_place")
        boundary_rows = (
            _filter_sliced_groups(
                self.rows.withColumns({**position_cols, "_near_cut": near_boundary}),
                after="_place",
            )
            .where("_near_cut")
            .select(
                "slice",
                "_place",
                *(
                    shift_column(*shifts[name], cross_slice_window).alias(f"_{name}")
                    for name in shifts
                ),
            )
        )
        corrected_cols = {name: F.coalesce(name, f"_{name}") for name in shifts}
        return windowed.with_columns(position_cols)._patch(
            boundary_rows, corrected_cols, on=("slice", "_place")
        )

    def _patch(
        self,
        corrections: DataFrame,
        columns: dict[str, Column],
        on: Sequence[str] = ("slice",),
    ) -> OrderedGroups:
        joined = self.rows.join(F.broadcast(corrections), list(on), "left").withColumns(
            columns
        )
        return replace(
            self,
            rows=joined.drop(
                *(name for name in corrections.columns if name != "slice")
            ),
        )


def order_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> OrderedGroups:
    """Prepare `rows` for window functions. The `keys` and `order` columns must not contain nulls.

    Sampling reads the input once, so pass a scan or a materialized table rather than an expensive query plan.
    """
    keys, order = tuple(keys), tuple(order)
    sample = _bounded_sample(rows.select(*keys, *order)).sort_by(
        [(name, "ascending") for name in keys + order]
    )
    split_points, has_copies = _choose_split_points(sample, keys)
    # Split points cannot separate identical rows, so deduplicate heavily repeated input before the shuffle.
    counted = (
        rows.groupBy(*rows.columns).count()
        if has_copies
        else rows.withColumn("count", F.lit(1).cast("bigint"))
    )
    estimated_rows = round(sample.num_rows / _sample_rate(rows))
    unsplit = OrderedGroups(
        counted.withColumnRenamed("count", "copies"),
        keys,
        order,
        None,
        has_copies,
        estimated_rows,
    )
    return _assign_slices(unsplit, split_points) if split_points.num_rows else unsplit


def _filter_sliced_groups(rows: DataFrame, after: str) -> DataFrame:
    """Filter to the rows of sliced groups, only once the window count column `after` has been computed.

    Predicate pushdown would move a plain filter below the shuffle and stop Spark from reusing that exchange.
    """
    always_true = ~F.col(after).eqNullSafe(-1)
    deferred_slice = F.when(always_true, F.col("slice"))
    return rows.withColumn("slice", deferred_slice).where(F.col("slice").isNotNull())


def _sample_rate(rows: DataFrame) -> float:
    return min(1.0, SAMPLES_PER_WHOLE_GROUP / SLICE_ROWS.get(rows.sparkSession))


def _bounded_sample(rows: DataFrame) -> pa.Table:
    """Sample `SAMPLES_PER_WHOLE_GROUP` per `SLICE_ROWS` rows, downsampling uniformly to at most `MAX_SAMPLE_ROWS`."""
    sample = rows.sample(_sample_rate(rows), SAMPLE_SEED).persist()
    try:
        downsample_rate = min(1.0, MAX_SAMPLE_ROWS / max(sample.count(), 1))
        return (
            sample
            if downsample_rate == 1
            else sample.sample(downsample_rate, SAMPLE_SEED).limit(MAX_SAMPLE_ROWS)
        ).toArrow()
    finally:
        sample.unpersist()


def _run_boundaries(table: pa.Table) -> np.ndarray:
    """Return the start index of each run of identical rows, followed by the row count."""
    if not table.num_rows:
        return np.zeros(1, dtype=np.int64)
    has_changed = reduce(
        pc.or_, (pc.not_equal(column[1:], column[:-1]) for column in table.columns)
    )
    return np.concatenate(
        [[0], np.flatnonzero(has_changed.to_numpy()) + 1, [table.num_rows]]
    )


def _choose_split_points(
    sample: pa.Table, keys: tuple[str, ...]
) -> tuple[pa.Table, bool]:
    """Return evenly spaced, distinct split points for oversized groups, and whether any row is heavily duplicated.

    `sample` must be sorted. A group's last sampled row is never a split point, so no slice is empty.
    """
    group_bounds = _run_boundaries(sample.select(keys))
    run_bounds = _run_boundaries(sample)
    group_index = np.searchsorted(group_bounds, run_bounds[:-1], side="right") - 1
    start_offset = run_bounds[:-1] - group_bounds[group_index]
    end_offset = run_bounds[1:] - group_bounds[group_index]
    is_split_point = (
        end_offset // SAMPLES_PER_SLICE > start_offset // SAMPLES_PER_SLICE
    ) & (run_bounds[1:] < group_bounds[group_index + 1])
    is_oversized = np.diff(group_bounds)[group_index] > SAMPLES_PER_WHOLE_GROUP
    return sample.take(run_bounds[:-1][is_split_point & is_oversized]), bool(
        (end_offset - start_offset > SAMPLES_PER_WHOLE_GROUP).any()
    )


def _build_split_tables(
    whole: OrderedGroups, split_points: pa.Table
) -> tuple[DataFrame, DataFrame]:
    """Build lookups per sliced group (first slice ID, split points) and per slice (preceding split point, final flag)."""
    group_bounds = _run_boundaries(split_points.select(whole.keys))
    split_values = pa.StructArray.from_arrays(
        [split_points[name].combine_chunks() for name in whole.order], whole.order
    )
    n_splits = np.diff(group_bounds)
    first_slice = group_bounds[:-1] + np.arange(len(n_splits))
    per_group = {
        name: split_points[name].take(group_bounds[:-1]) for name in whole.keys
    }
    per_group |= {
        "_first_slice": first_slice,
        "_cuts": pa.ListArray.from_arrays(group_bounds, split_values),
    }

    group_index = np.repeat(np.arange(len(n_splits)), n_splits + 1)
    slice_ids = np.arange(len(group_index))
    preceding_split = split_values.take(
        pa.array(
            slice_ids - group_index - 1, mask=slice_ids == first_slice[group_index]
        )
    )
    per_slice = {
        "slice": slice_ids,
        "_cut": preceding_split,
        "_is_final": slice_ids == (first_slice + n_splits)[group_index],
    }

    # Use explicit schemas, or Spark would interpret Arrow's timezone-naive timestamps in the session time zone.
    dtypes = dict(whole.rows.dtypes)
    spark = whole.rows.sparkSession
    keys_ddl, order_ddl = (
        ", ".join(f"`{name}` {dtypes[name]}" for name in names)
        for names in (whole.keys, whole.order)
    )
    return (
        spark.createDataFrame(
            pa.table(per_group),
            f"{keys_ddl}, _first_slice bigint, _cuts array<struct<{order_ddl}>>",
        ),
        spark.createDataFrame(
            pa.table(per_slice),
            f"slice bigint, _cut struct<{order_ddl}>, _is_final boolean",
        ),
    )


def _assign_slices(whole: OrderedGroups, split_points: pa.Table) -> OrderedGroups:
    """Assign slice IDs to the rows of groups with split points. A split point is its slice's inclusive upper bound."""
    per_group, per_slice = _build_split_tables(whole, split_points)
    rows = whole.rows.join(F.broadcast(per_group), list(whole.keys), "left").withColumn(
        "_passed", F.lit(0)
    )
    # Unroll the binary search into one projection per step to keep it within whole-stage codegen.
    for bit in reversed(range(split_points.num_rows.bit_length())):
        is_after_split = F.get("_cuts", F.col("_passed") + (2**bit - 1)) < F.struct(
            *whole.order
        )
        rows = rows.withColumn(
            "_passed", F.col("_passed") + F.when(is_after_split, 2**bit).otherwise(0)
        )
    # Emitting the result through a generator stops the optimizer from inlining the search into downstream filters.
    slice_id = F.explode(F.array(F.col("_first_slice") + F.col("_passed"))).alias(
        "slice"
    )
    return replace(
        whole, rows=rows.select(*whole.rows.columns, slice_id), slices=per_slice
    )
