"""Near-duplicate detection for embeddings, using exact cosine similarity within each label and connected components.

Identical vectors are collapsed into one weighted point before the range join, so exact duplicates add no pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    count,
    isnotnull,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, FloatType

from bankspark.functions.columns import alias_columns
from bankspark.functions.money import zero_if_null
from bankspark.llm.frames import (
    broadcast_if_small,
    cast_id,
    stored,
    materialize_and_clean_up,
)
from bankspark.llm.metric_join import range_join
from bankspark.llm.vectors import is_finite
from bankspark.operators.components import connected_components
from bankspark.operators.joins import join_aggregate, left_join_all

COSINE_THRESHOLD = 0.98


def find_embedding_components(
    df: DataFrame, threshold: float = COSINE_THRESHOLD
) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept`` for each ``vec_id, embedding, label`` row.

    Rows are linked if they share a label and their double-precision cosine similarity is at least ``threshold``.
    ``component_id`` is the minimum ID in the connected component, and ``kept`` flags the rows with that ID.

    Rows with a null label are never linked, nor are vectors that are null, empty, all zero, or contain null or
    non-finite values. Vectors of different lengths are never linked to each other. Duplicate rows are linked and
    returned like any other copy. ``component_id`` is null only if all IDs in the component are null. Other columns
    are ignored, and empty input produces empty output.
    """
    return _assign_components(df, threshold).drop("row")


def drop_similar_embeddings(
    df: DataFrame, threshold: float = COSINE_THRESHOLD
) -> DataFrame:
    """Return the rows that ``find_embedding_components`` flags as ``kept``, preserving all columns."""
    return _assign_components(df, threshold).filter("kept").select("row.*")


def _assign_components(df: DataFrame, threshold: float) -> DataFrame:
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine threshold lies between -1 and 1")
    # Shuffle float32 vectors as is, and upcast them only inside the tasks.
    is_float32 = (
        df.schema["embedding"].dataType.simpleString()
        == ArrayType(FloatType()).simpleString()
    )
    vector = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_valid = (
        isnotnull("label")
        & is_finite(vector)
        & ((array_max(vector) > 0) | (array_min(vector) < 0))
    )
    digest = when(
        is_valid, struct(xxhash64("label", vector), xxhash64(vector, "label"))
    )
    df = df.select(
        cast_id("vec_id"),
        "label",
        *alias_columns(row=struct("*"), vector=vector, digest=digest)
    )

    linked_vectors = materialize_and_clean_up(
        df.sparkSession,
        lambda: _find_linked_vectors(df.dropna(subset="digest"), threshold),
    )
    component_id = coalesce("component_id", "vec_id")
    output_cols = alias_columns(
        n_links=zero_if_null("n_links"),
        component_id=component_id,
        kept=component_id.eqNullSafe(col("vec_id")),
    )
    return df.join(
        broadcast_if_small(linked_vectors, linked_vectors.count()), "digest", "left"
    ).select("row", "vec_id", *output_cols)


def _find_linked_vectors(df: DataFrame, threshold: float) -> DataFrame:
    """Return ``digest, n_links, component_id`` for each distinct vector that has an exact or near duplicate."""
    points = df.groupBy("digest", "label", "vector").agg(
        *alias_columns(weight=count("*"), first_id=F.min("vec_id"))
    )
    points = stored(points.withColumn("point", monotonically_increasing_id()))
    matches = materialize_and_clean_up(
        df.sparkSession, lambda: range_join(points, threshold)
    )
    edges = matches.filter("point <> root").select("point", "root")
    linked_vectors = left_join_all(
        points.select("point", "digest", "weight", "first_id"),
        "point",
        matches.groupBy("point").agg(F.sum("links").alias("links")),
        connected_components(edges, edges.count()).toDF("point", "component"),
    )
    output_cols = alias_columns(
        n_links=zero_if_null("links") + col("weight") - 1,
        component=coalesce("component", "point"),
    )
    linked_vectors = stored(
        linked_vectors.select("digest", "first_id", *output_cols).filter("n_links > 0")
    )
    component_ids = linked_vectors.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return join_aggregate(linked_vectors, component_ids, "component").select(
        "digest", "n_links", "component_id"
    )
