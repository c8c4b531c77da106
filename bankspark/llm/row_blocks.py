"""A tall-and-skinny matrix of vectors stored as MLlib blocks, laid out for parallel multiplication.

``BlockMatrix.multiply`` partitions its work by the result's block grid. By default, the scatter matrix
would be one block and so one task, and a projection, which is one column of blocks, would use only the
square root of the task count. To avoid this, the scatter product is split along the rows, and a projection
reshapes the column of blocks into a square grid and multiplies it by a block-diagonal copy of the small matrix.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix, MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    spark_partition_id,
    struct,
    unwrap_udt,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DoubleType, StructType

from bankspark.llm.arrays import to_list_array
from bankspark.llm.frames import stored
from bankspark.llm.vectors import to_matrix
from bankspark.session import session_settings

# Approximate maximum number of values per block. Rows are never split across blocks.
BLOCK_VALUES = 2**20
BLOCKS_PER_TASK = 8

# MLlib plans a multiplication from a list of all block coordinates, so limit each panel to about this many blocks.
PANEL_BLOCKS = 2**16

_DENSE = 1


@dataclass(frozen=True)
class Panel:
    """A subset of the row blocks, each with a ``number`` below ``span``, a ``matrix`` and its source ``rows``."""

    matrices: DataFrame
    rows: DataFrame
    span: int
    height: int
    width: int

    def scatter(self) -> np.ndarray:
        """Compute the scatter matrix ``X.T @ X``."""
        matrix = self._placed(col("number"), lit(0), (self.span, 1))
        transposed = matrix.transpose()
        # The Python wrapper lacks the ``multiply`` overload that splits the inner dimension.
        product = BlockMatrix(
            _to_java_matrix(transposed).multiply(
                _to_java_matrix(matrix), self._tasks()
            ),
            self.width,
            self.width,
        )
        scatter = product.toLocalMatrix().toArray()
        product.blocks.cleanShuffleDependencies(blocking=True)
        return scatter

    def times(self, local_matrix: np.ndarray) -> "Panel":
        """Right-multiply the panel by ``local_matrix``, which must have ``width`` rows."""
        side = math.ceil(math.sqrt(self.span))
        block_id = col("number")
        reshaped = self._placed(floor(block_id / side), block_id % side, (side, side))
        product = reshaped.multiply(self._diagonal(local_matrix, side))
        blocks = callMLlibFunc("getMatrixBlocks", _to_java_matrix(product))
        matrices = _materialize_blocks(
            blocks.selectExpr(f"_1._1 * {side} + _1._2 AS number", "_2 AS matrix")
        )
        product.blocks.cleanShuffleDependencies(blocking=True)
        return replace(self, matrices=matrices, width=local_matrix.shape[1])

    def unpacked(self) -> DataFrame:
        """Return ``row, vector`` for each row of the matrix."""
        matrices = self.matrices.select("number", unwrap_udt("matrix").alias("matrix"))
        blocks = self.rows.join(matrices.hint("merge"), "number").select(
            "rows", "matrix.values", "matrix.isTransposed"
        )
        schema = StructType().add("row", self.rows.schema["rows"].dataType.elementType)
        return blocks.mapInArrow(
            _blocks_to_rows, schema.add("vector", ArrayType(DoubleType()))
        )

    def _tasks(self) -> int:
        parallelism = self.rows.sparkSession.sparkContext.defaultParallelism
        return max(math.ceil(self.span / BLOCKS_PER_TASK), min(self.span, parallelism))

    def _placed(
        self, row: Column, column: Column, grid_shape: tuple[int, int]
    ) -> BlockMatrix:
        """Build a ``BlockMatrix`` from a DataFrame, since the constructor would pass every value through a Python list."""
        blocks = self.matrices.select(
            struct(row.cast("bigint"), column.cast("bigint")), "matrix"
        )
        dims = (
            self.height,
            self.width,
            grid_shape[0] * self.height,
            grid_shape[1] * self.width,
        )
        return BlockMatrix(callMLlibFunc("createBlockMatrix", blocks, *dims), *dims)

    def _diagonal(self, local_matrix: np.ndarray, side: int) -> BlockMatrix:
        """Repeat ``local_matrix`` along a block diagonal. The partition count sets the multiplication's task count."""
        block = DenseMatrix(*local_matrix.shape, local_matrix.ravel(order="F"))
        indices = self.rows.sparkSession.sparkContext.parallelize(
            range(side), self._tasks()
        )
        blocks = indices.map(lambda i: ((i, i), block))
        return BlockMatrix(
            blocks,
            *local_matrix.shape,
            side * local_matrix.shape[0],
            side * local_matrix.shape[1],
        )


def build_centred_panels(vectors: DataFrame, mean: np.ndarray) -> list[Panel]:
    """Subtract ``mean`` from ``row, vector`` rows of the same dimension, and group them into blocks without a shuffle."""
    height = max(1, BLOCK_VALUES // len(mean))
    schema = (
        StructType()
        .add("place", "long")
        .add("rows", ArrayType(vectors.schema["row"].dataType))
    )
    blocks = vectors.mapInArrow(
        partial(_rows_to_blocks, mean=mean, height=height),
        schema.add("matrix", MatrixUDT()),
    )
    blocks = _materialize_blocks(blocks.withColumn("part", spark_partition_id()))
    num_partitions, blocks_per_partition = (
        blocks.agg(F.max("part") + 1, F.max("place") + 1).fillna(1).first()
    )

    panels = []
    partitions_per_panel = max(1, PANEL_BLOCKS // blocks_per_partition)
    for start in range(0, num_partitions, partitions_per_panel):
        panel_blocks = blocks.where(
            col("part").between(start, start + partitions_per_panel - 1)
        )
        panel_blocks = panel_blocks.withColumn(
            "number", (col("part") - start) * blocks_per_partition + col("place")
        )
        span = min(partitions_per_panel, num_partitions - start) * blocks_per_partition
        panels.append(
            Panel(
                panel_blocks.select("number", "matrix"),
                panel_blocks.select("number", "rows"),
                span,
                height,
                len(mean),
            )
        )
    return panels


def _to_java_matrix(matrix: BlockMatrix) -> JavaObject:
    """Return the underlying JVM matrix. The handle is released as soon as its Python wrapper is unreferenced."""
    return matrix._java_matrix_wrapper._java_model


def _materialize_blocks(blocks: DataFrame) -> DataFrame:
    """Write the blocks with only a few per file, because Spark reads thousands of a file's rows at once."""
    with session_settings(
        blocks.sparkSession, {"spark.sql.files.maxRecordsPerFile": str(BLOCKS_PER_TASK)}
    ):
        return stored(blocks)


def _rows_to_blocks(
    batches: Iterator[pa.RecordBatch], mean: np.ndarray, height: int
) -> Iterator[pa.RecordBatch]:
    fields = list(to_arrow_type(MatrixUDT.sqlType()))
    block_ids = itertools.count()
    for batch in batches:
        for start in range(0, len(batch), height):
            rows = batch.slice(start, height)
            centred = to_matrix(rows["vector"]) - mean
            values = to_list_array(
                centred.ravel(order="F"), np.array([0, centred.size])
            )
            field_values = (
                [_DENSE],
                [len(rows)],
                [len(mean)],
                [None],
                [None],
                values,
                [False],
            )
            arrays = [
                pa.array(value, field.type)
                for value, field in zip(field_values, fields)
            ]
            matrix = pa.StructArray.from_arrays(arrays, fields=fields)
            source_rows = to_list_array(rows["row"], np.array([0, len(rows)]))
            yield pa.record_batch(
                {"place": [next(block_ids)], "rows": source_rows, "matrix": matrix}
            )


def _blocks_to_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, values, is_row_major in zip(*batch.columns):
            matrix = values.values.to_numpy().reshape(
                len(rows), -1, order="C" if is_row_major.as_py() else "F"
            )
            vectors = to_list_array(
                matrix.ravel(), np.arange(len(rows) + 1) * matrix.shape[1]
            )
            yield pa.record_batch({"row": rows.values, "vector": vectors})
