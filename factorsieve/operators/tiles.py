"""Pairwise row comparison in tiles of bounded size, without materialising a cross join.

Rows are hashed into blocks, and each pair of blocks (a tile) is processed by one task. A kernel scores
the tile with one matrix product and returns only the matches. A task holds two blocks regardless of
group size; a larger group just produces more tasks.
"""

import math
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import factorsieve
from factorsieve.folders import materialise

# Pickle kernels by value, so executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(factorsieve)

# Expected number of rows per block. At this size a tile of doubles takes about 70 MB.
BLOCK_ROWS = 3000

Kernel = Callable[[pa.Table, pa.Table], Mapping[str, np.ndarray | pa.ChunkedArray]]


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix with one row per array."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def as_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array. This is the inverse of ``as_matrix``."""
    offsets = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def map_tiles_within(
    df: DataFrame,
    group_cols: Sequence[str],
    id_col: str,
    kernel: Kernel,
    schema: str,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Apply ``kernel`` to the tiles of each group, so every pair of its rows appears in exactly one tile.

    When a block is compared with itself, the kernel's two arguments are the same object.
    """
    group_cols = list(group_cols)
    oversized_df = (
        df.groupBy(group_cols)
        .agg(ceil(count("*") / block_rows).alias("_blocks"))
        .where("_blocks > 1")
    )
    replicated_df = (
        df.join(materialise(oversized_df), group_cols, "left")
        .fillna({"_blocks": 1})
        .withColumn("_block", _assign_block_id(id_col, col("_blocks")))
        .withColumn("_partner", _explode_block_ids(col("_blocks")))
        .withColumns(
            {
                "_low": least("_block", "_partner"),
                "_high": greatest("_block", "_partner"),
            }
        )
    )
    run_kernel = _wrap_kernel(kernel, schema)

    def score_tile(tile: pa.Table) -> pa.Table:
        if tile["_low"][0] == tile["_high"][0]:
            return run_kernel(tile, tile)
        in_low_block = tile["_block"].to_numpy() == tile["_low"].to_numpy()
        return run_kernel(tile.filter(in_low_block), tile.filter(~in_low_block))

    return replicated_df.groupBy(*group_cols, "_low", "_high").applyInArrow(
        score_tile, schema
    )


def map_tiles_between(
    left: DataFrame,
    right: DataFrame,
    kernel: Kernel,
    schema: str,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Apply ``kernel`` to tiles that cover every pair of left and right rows exactly once.

    The first column of each side is its row ID. If one side fits in a block, the other is
    shuffled once and the work is linear in its size.
    """
    left_blocks, right_blocks = (
        lit(max(math.ceil(df.count() / block_rows), 1)) for df in (left, right)
    )

    def group_by_tile(
        df: DataFrame, left_block: Column, right_block: Column
    ) -> GroupedData:
        # Re-alias the columns to avoid ambiguous references when one side is derived from the other.
        aliased_df = df.toDF(*df.columns)
        return aliased_df.select(
            "*", left_block.alias("_left"), right_block.alias("_right")
        ).groupBy("_left", "_right")

    return (
        group_by_tile(
            left,
            _assign_block_id(left.columns[0], left_blocks),
            _explode_block_ids(right_blocks),
        )
        .cogroup(
            group_by_tile(
                right,
                _explode_block_ids(left_blocks),
                _assign_block_id(right.columns[0], right_blocks),
            )
        )
        .applyInArrow(_wrap_kernel(kernel, schema), schema)
    )


def _assign_block_id(id_col: str, num_blocks: Column) -> Column:
    return pmod(xxhash64(id_col), num_blocks)


def _explode_block_ids(num_blocks: Column) -> Column:
    return explode(sequence(lit(0).cast("bigint"), num_blocks - 1))


def _wrap_kernel(
    kernel: Kernel, schema: str
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Wrap a kernel to skip empty blocks and cast its output to ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run_kernel(left: pa.Table, right: pa.Table) -> pa.Table:
        if left.num_rows == 0 or right.num_rows == 0:
            return arrow_schema.empty_table()
        return pa.table(dict(kernel(left, right)), schema=arrow_schema)

    return run_kernel
