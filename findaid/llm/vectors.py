"""Utilities shared by both vector search implementations."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F

from findaid.llm.batches import flat_lists


def filter_finite_vectors(
    df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Return `(vec_id, vector)` for rows with a non-null id and only finite components. Vectors are cast to doubles."""
    vectors = df.select(
        F.col(id_col).cast("bigint").alias("vec_id"),
        F.col(vector_col).cast("ARRAY<DOUBLE>").alias("vector"),
    )
    return vectors.where(
        "vec_id IS NOT NULL AND forall(vector, x -> coalesce(abs(x) < double('inf'), false))"
    )


def deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Deduplicate `(vec_id, vector)` by id, keeping the lexicographically largest vector."""
    return vectors.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def cogroup_by_salted_shard(
    work_items: DataFrame,
    salt_key: str,
    nodes: DataFrame,
    num_shards: int,
    num_salts: int,
) -> PandasCogroupedOps:
    """Cogroup `work_items (shard, ...)` with `nodes`, salting each shard across `num_salts` tasks by `salt_key`.

    A node belongs to shard `node` modulo `num_shards` and is replicated to all of that shard's tasks.
    """
    salted_items = work_items.withColumn(
        "task",
        F.expr(f"int(shard * {num_salts} + pmod(xxhash64({salt_key}), {num_salts}))"),
    ).drop("shard")
    first_task_expr = f"int(pmod(node, {num_shards})) * {num_salts}"
    replicated_nodes = nodes.withColumn(
        "task",
        F.explode(
            F.expr(f"sequence({first_task_expr}, {first_task_expr} + {num_salts - 1})")
        ),
    )
    left, right = (
        df.repartitionById(num_shards * num_salts, "task").groupBy("task")
        for df in (salted_items, replicated_nodes)
    )
    return left.cogroup(right)


def as_matrix(lists: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert an Arrow list array to a matrix, zero-padding or truncating each row to `dimensions`."""
    lengths, values = flat_lists(lists)
    if (lengths == dimensions).all():
        return values.reshape(len(lengths), dimensions)
    matrix = np.zeros((len(lengths), max(dimensions, lengths.max())), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :dimensions]


def cosine_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute cosine distances between unit vectors, using their differences to preserve precision for close vectors."""
    differences = left - right
    return np.einsum("...j,...j->...", differences, differences) / 2
