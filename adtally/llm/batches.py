"""Helpers for running NumPy code in Spark tasks on Arrow batches that stay small regardless of partition size."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import batched, chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# A slice holds at most SLICE_BYTES of text plus one document. A fixed per-row overhead also bounds the row count.
SLICE_BYTES = 1 << 20
ROW_BYTES = 512
OUTPUT_ROWS = 10_000

Columns = Mapping[str, pa.Array | np.ndarray | list]
Kernel = Callable[[pa.RecordBatch], Columns]


def slice_batches(
    batches: Iterable[pa.RecordBatch], text: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` at row boundaries into slices of about ``SLICE_BYTES`` of text."""
    for batch in filter(len, batches):
        row_sizes = (
            pc.binary_length(batch[text]).fill_null(0).to_numpy().astype(np.int64)
            + ROW_BYTES
        )
        split_indices = np.flatnonzero(np.diff(np.cumsum(row_sizes) // SLICE_BYTES)) + 1
        for start, end in pairwise([0, *split_indices, len(batch)]):
            yield batch.slice(start, end - start)


def map_slices(df: DataFrame, kernel: Kernel, schema: str) -> DataFrame:
    """Apply ``kernel`` to each slice of ``df``. The kernel may return any number of rows."""
    return aggregate_partitions(df, lambda slices: map(kernel, slices), schema)


def aggregate_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Like ``map_slices``, but ``func`` iterates over a partition's slices, so it can pre-aggregate before a shuffle."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pydict(columns, arrow_schema)
            for columns in func(slice_batches(batches))
        )

    return df.withColumn("text", F.col("text").cast("string")).mapInArrow(
        process_partition, schema
    )


def with_batch_columns(
    df: DataFrame, kernel: Kernel, schema: str, text: str = "text"
) -> DataFrame:
    """Add the columns in ``schema``, computed per slice by ``kernel``, replacing any with the same name."""
    df = df.withColumn(text, F.col(text).cast("string"))
    new_fields = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(new_fields)
    input_names = [name.lower() for name in df.columns]
    template_df = df.withColumns(
        {field.name: F.lit(None).cast(field.dataType) for field in new_fields}
    )
    output_names = template_df.columns
    # Use positional aliases because Spark cannot pass duplicate or dotted column names through mapInArrow.
    aliases = [f"_{position}" for position in range(len(output_names))]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch_slice in slice_batches(
            (batch.rename_columns(input_names) for batch in batches), text.lower()
        ):
            computed = pa.RecordBatch.from_pydict(kernel(batch_slice), arrow_schema)
            columns = [
                computed[name] if name in arrow_schema.names else batch_slice[i]
                for i, name in enumerate(output_names)
            ]
            yield pa.record_batch(columns, aliases)

    return (
        df.toDF(*aliases[: len(input_names)])
        .mapInArrow(process_partition, template_df.toDF(*aliases).schema)
        .toDF(*output_names)
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    func: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Group by ``keys`` and call ``func`` with each group's non-key columns, as tuples sorted by ``order_by``.

    Per-group overhead is far lower than with ``applyInPandas``. The caller must bound group sizes and exclude nulls.
    """
    output_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))
    get_key = itemgetter(slice(len(keys)))
    get_values = itemgetter(slice(len(keys), None))

    def iter_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        return zip(
            *(
                column.to_numpy(zero_copy_only=False).tolist()
                for column in batch.columns
            ),
            strict=True,
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        groups = groupby(chain.from_iterable(map(iter_rows, batches)), get_key)
        results = chain.from_iterable(
            func(map(get_values, group)) for _, group in groups
        )
        return (
            pa.RecordBatch.from_struct_array(pa.array(chunk, output_type))
            for chunk in batched(results, OUTPUT_ROWS)
        )

    keyed_df = df.select(*keys, *(name for name in df.columns if name not in keys))
    return (
        keyed_df.repartition(*keys)
        .sortWithinPartitions(*keys, *order_by)
        .mapInArrow(process_partition, schema)
    )


def nest(row: np.ndarray, n_rows: int, **fields: np.ndarray) -> pa.ListArray:
    """Group flat ``fields`` into ``n_rows`` lists of structs. The ``row`` indices must be in ascending order."""
    offsets = np.searchsorted(row, np.arange(n_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(list(fields.values()), list(fields))
    )


def unnest(lists: pa.ListArray) -> tuple[np.ndarray, ...]:
    """Flatten ``lists`` of structs into an array of row indices followed by one array per field."""
    row_indices = np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )
    return row_indices, *(field.to_numpy() for field in lists.flatten().flatten())
