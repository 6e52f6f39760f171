"""Skew-resistant ordered windows that spread the rows of a hot key across tasks.

``Window.partitionBy(user)`` sorts a shared guest login, with a third of all events, on one core. Here a
fixed-size sample of the rows provides slice boundaries. A key is split at each of its sampled rows, so
a hot key gets many slices and nearly every other key stays unsplit. Windows run per slice, and the small
amount of state needed across boundaries is broadcast. Results are exact regardless of the boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from adtally.scratch import materialize

# Sampled slices vary in size, so use many per shuffle partition to balance the load.
SLICES_PER_PARTITION = 32
MAX_SLICES = 65_536


class RunningAggregate(NamedTuple):
    """An aggregate of ``value`` over preceding rows, with a function to combine two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def sum_before(value: Column) -> RunningAggregate:
    """Define a running sum of ``value`` over preceding rows; 0 for the first row."""
    return RunningAggregate(
        value, F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right)
    )


def max_before(value: Column) -> RunningAggregate:
    """Define a running maximum of ``value`` over preceding rows, ignoring nulls."""
    return RunningAggregate(value, F.max, F.greatest)


def min_before(value: Column) -> RunningAggregate:
    """Define a running minimum of ``value`` over preceding rows, ignoring nulls."""
    return RunningAggregate(value, F.min, F.least)


@dataclass(frozen=True)
class Sequences:
    """Ordered rows per key, split into slices. Create with ``of``, add columns, then call ``rows``."""

    sliced: DataFrame
    key: str
    order: Sequence[str]

    @classmethod
    def of(cls, df: DataFrame, key: str, order: Sequence[str]) -> "Sequences":
        """Split ``df`` into slices. The key must not be null, and the ``order`` columns must be unique within a key.

        The input is read more than once, so materialize it first if it is expensive to compute.
        """
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        num_slices = min(SLICES_PER_PARTITION * num_partitions, MAX_SLICES)
        depth = (2 * num_slices - 1).bit_length()
        boundaries = _sample_slice_boundaries(
            df, key, order, every=max(df.count() // num_slices, 1), at_most=2**depth - 1
        )

        # Binary search for the number of boundaries at or before each row.
        sliced = df.join(F.broadcast(boundaries), key, "left").withColumn(
            "_slice", F.lit(0)
        )
        position = F.struct(*order)
        slice_index = F.col("_slice")
        for step in (2**bit for bit in reversed(range(depth))):
            reached_boundary = (
                F.get("_cut_positions", slice_index + (step - 1)) <= position
            )
            sliced = sliced.withColumn(
                "_slice", slice_index + F.when(reached_boundary, step).otherwise(0)
            )

        boundary_columns = {
            "_is_cut": F.isnotnull("_cut_rows"),
            "_next_cut": F.get("_cut_rows", "_slice"),
        }
        return cls(
            sliced.withColumns(boundary_columns).drop("_cut_positions", "_cut_rows"),
            key,
            order,
        )

    def with_next(self, *columns: str) -> "Sequences":
        """Add ``next_<column>`` from the key's next row. The last row of a slice uses the next boundary row."""
        lead_columns = {
            f"next_{name}": F.call_function(
                "lead", F.col(name), F.lit(1), F.col("_next_cut")[name]
            ).over(self._window)
            for name in columns
        }
        return replace(self, sliced=self.sliced.withColumns(lead_columns))

    def with_running(self, **aggregates: RunningAggregate) -> "Sequences":
        """Add running aggregates over all preceding rows of the key, excluding the current row."""
        preceding_slices = (
            Window.partitionBy(self.key)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        preceding_rows = self._window.rowsBetween(Window.unboundedPreceding, -1)

        slice_aggregates = (
            self.sliced.filter("_is_cut")
            .groupBy(self.key, "_slice")
            .agg(
                *(
                    spec.aggregate(spec.value).alias(name)
                    for name, spec in aggregates.items()
                )
            )
        )
        # Small enough to broadcast: at most two rows per boundary.
        prefix_aggregates = slice_aggregates.select(
            self.key,
            "_slice",
            *(
                spec.aggregate(F.col(name)).over(preceding_slices).alias(name)
                for name, spec in aggregates.items()
            ),
        )
        within_slice = {
            f"_{name}": spec.aggregate(spec.value).over(preceding_rows)
            for name, spec in aggregates.items()
        }
        combined = {
            name: spec.combine(F.col(name), F.col(f"_{name}"))
            for name, spec in aggregates.items()
        }
        joined = self.sliced.withColumns(within_slice).join(
            F.broadcast(materialize(prefix_aggregates)), [self.key, "_slice"], "left"
        )
        return replace(self, sliced=joined.withColumns(combined).drop(*within_slice))

    def rows(self) -> DataFrame:
        """Return the rows with the added columns, dropping the internal slice columns."""
        return self.sliced.drop("_slice", "_is_cut", "_next_cut")

    @property
    def _window(self) -> WindowSpec:
        # Partitioning by _is_cut as well lets Spark push a filter on it below the window.
        return Window.partitionBy(self.key, "_slice", "_is_cut").orderBy(*self.order)


def _sample_slice_boundaries(
    df: DataFrame, key: str, order: Sequence[str], every: int, at_most: int
) -> DataFrame:
    """Return sorted arrays of the boundary rows and their positions for each key in the sample."""
    value_columns = [name for name in df.columns if name != key and name not in order]
    row_hash = F.xxhash64(key, *order)
    sample = (
        df.filter(F.pmod(row_hash, F.lit(every)) == 0).orderBy(row_hash).limit(at_most)
    )
    return materialize(
        sample.groupBy(key).agg(
            F.sort_array(F.collect_list(F.struct(*order))).alias("_cut_positions"),
            F.sort_array(F.collect_list(F.struct(*order, *value_columns))).alias(
                "_cut_rows"
            ),
        )
    )
