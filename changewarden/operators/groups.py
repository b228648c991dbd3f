"""Stream sorted groups of rows through a Python function."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

RowsFunction = Callable[[Iterator[dict]], Iterable[tuple]]


def _column_to_list(column: pa.Array) -> list:
    """Convert to a list. The NumPy path is several times faster, but lossless only for these types."""
    is_non_null_integer = pa.types.is_integer(column.type) and not column.null_count
    if is_non_null_integer or column.type in (pa.string(), pa.binary()):
        return column.to_numpy(zero_copy_only=False).tolist()
    return column.to_pylist()


def _iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        names = batch.schema.names
        for values in zip(*map(_column_to_list, batch.columns)):
            yield dict(zip(names, values))


def map_rows(
    df: DataFrame, transform: RowsFunction, output_ddl: str, batch_size: int = 10_000
) -> DataFrame:
    """Map each partition's rows to tuples matching ``output_ddl``, transferred as Arrow batches."""
    schema = StructType.fromDDL(output_ddl)
    row_type = pa.struct(to_arrow_schema(schema))

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = iter(transform(_iter_records(batches)))
        while chunk := list(islice(results, batch_size)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    return df.mapInArrow(transform_batches, schema)


def stream_groups(
    df: DataFrame,
    key: str,
    reduce_group: RowsFunction,
    output_ddl: str,
    order_by: Column | None = None,
) -> DataFrame:
    """Reduce each key's sorted rows to tuples matching ``output_ddl``, with the key prepended.

    Unlike ``applyInPandas``, this never loads a whole group and has no fixed per-group overhead.
    """

    def reduce_groups(records: Iterator[dict]) -> Iterator[tuple]:
        for key_value, group in groupby(records, itemgetter(key)):
            for result in reduce_group(group):
                yield key_value, *result

    # Project the sort key so that it is evaluated once per row instead of once per comparison.
    with_sort_key = df.withColumn("_place", F.lit(order_by))
    sorted_df = (
        with_sort_key.repartition(key)
        .sortWithinPartitions(key, "_place")
        .drop("_place")
    )
    return map_rows(
        sorted_df, reduce_groups, f"{key} {dict(df.dtypes)[key]}, {output_ddl}"
    )
