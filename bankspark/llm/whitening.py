"""PCA whitening: project embeddings onto their principal axes and scale each axis to unit variance.

The centred vectors form a distributed block matrix. Its transpose times itself is the scatter matrix,
which is small enough to decompose on the driver. A second block multiplication then projects every row.
Vectors are centred before any multiplication, so a large common offset causes no loss of precision.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    desc,
    lit,
    size,
    sort_array,
    struct,
)

from bankspark.llm.frames import column_named
from bankspark.llm.row_blocks import Panel, build_centred_panels
from bankspark.llm.vectors import is_finite
from bankspark.operators.joins import union_all


@dataclass(frozen=True)
class Centre:
    """The count and per-dimension sums of the valid vectors."""

    count: int
    sums: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, column: str = "embedding") -> "Centre":
        """Aggregate the valid vectors: those that are finite and of the most common length (longest on a tie)."""
        vectors = df.select(column_named(column).cast("array<double>").alias("vector"))
        elements = vectors.filter(is_finite(col("vector"))).selectExpr(
            "size(vector) AS size", "posexplode(vector)"
        )
        sums = elements.groupBy("size", "pos").agg(
            F.count("*").alias("vectors"), F.sum("col").alias("sum")
        )
        sums = sums.groupBy("vectors", "size").agg(
            sort_array(collect_list(struct("pos", "sum")))["sum"]
        )
        count, _, totals = sums.orderBy(desc("vectors"), desc("size")).first() or (
            0,
            0,
            [],
        )
        return cls(count, np.array(totals))

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.count, 1)


@dataclass(frozen=True)
class Whitening:
    """A fitted transform. The columns of ``axes`` are unit eigenvectors of the covariance, by descending ``variances``.

    The largest-magnitude element of each eigenvector is positive.
    """

    centre: Centre
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def of(
        cls, centre: Centre, covariance: np.ndarray, components: int | None
    ) -> "Whitening":
        """Fit from a covariance matrix. Axes with numerically zero variance cannot be scaled and are dropped."""
        variances, axes = np.linalg.eigh(covariance)
        relative_tolerance = np.finfo(float).eps * len(variances)
        stddevs = np.sqrt(variances.clip(0))
        noise_floor = np.sqrt(relative_tolerance) * stddevs.max(
            initial=0
        ) + relative_tolerance * np.abs(centre.mean).max(initial=0)
        selected_idx = np.flatnonzero(stddevs > noise_floor)[::-1][:components]
        signs = [np.sign(max(axes[:, axis], key=abs)) for axis in selected_idx]
        return cls(
            centre,
            axes[:, selected_idx] * signs,
            variances[selected_idx],
            float(np.trace(covariance)),
        )

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def apply(self, df: DataFrame, column: str = "embedding") -> "Whitened":
        """Apply the fitted transform to new rows, such as queries."""
        return _apply_whitening(self, _centre_rows(df, column, self.centre), df, column)


@dataclass(frozen=True)
class Whitened:
    """A whitening result. ``rows`` has the input columns, with whitened vectors replacing the originals."""

    rows: DataFrame
    whitening: Whitening
    panels: list[Panel]

    def identity_error(self) -> float:
        """Return the whitened covariance's maximum absolute error from the identity, measured on the training rows."""
        n_components = len(self.whitening.variances)
        covariance = _covariance(self.panels, n_components, self.whitening.centre.count)
        return float(np.abs(covariance - np.eye(n_components)).max(initial=0))


def whiten(
    df: DataFrame,
    components: int | None = None,
    column: str = "embedding",
    centre: Centre | None = None,
) -> Whitened:
    """Fit a whitening transform with at most ``components`` axes on all rows, and apply it to them.

    Rows are dropped if their vector is null, empty, has a null or non-finite element, or is not of the most
    common length. Duplicate rows are all counted and returned, and other columns pass through regardless of
    name. Axes of equal variance have an arbitrary order that is consistent across rows. If all vectors are identical,
    the whitened vectors are empty. Empty input gives empty output. Pass ``centre`` if it is already computed.
    """
    centre = centre or Centre.of(df, column)
    panels = _centre_rows(df, column, centre)
    whitening = Whitening.of(
        centre, _covariance(panels, len(centre.sums), centre.count), components
    )
    return _apply_whitening(whitening, panels, df, column)


def _select_valid_vectors(df: DataFrame, column: str, centre: Centre) -> DataFrame:
    """Return ``row, vector`` for valid rows. ``row`` has positional field names and a placeholder for the vector."""
    vector = column_named(column).cast("array<double>")
    values = [lit(0) if name == column else column_named(name) for name in df.columns]
    fields = [value.alias(f"c{n}") for n, value in enumerate(values)]
    valid_df = df.filter(is_finite(vector) & (size(vector) == len(centre.sums)))
    return valid_df.select(struct(*fields).alias("row"), vector.alias("vector"))


def _centre_rows(df: DataFrame, column: str, centre: Centre) -> list[Panel]:
    return (
        build_centred_panels(_select_valid_vectors(df, column, centre), centre.mean)
        if centre.count
        else []
    )


def _covariance(panels: list[Panel], n_dims: int, count: int) -> np.ndarray:
    return sum((panel.scatter() for panel in panels), np.zeros((n_dims, n_dims))) / max(
        count, 1
    )


def _apply_whitening(
    whitening: Whitening, panels: list[Panel], df: DataFrame, column: str
) -> Whitened:
    if len(whitening.variances):
        panels = [
            panel.times(whitening.axes / np.sqrt(whitening.variances))
            for panel in panels
        ]
        vectors = union_all(panel.unpacked() for panel in panels)
    else:
        panels, empty_vector = [], array().cast("array<double>")
        vectors = _select_valid_vectors(df, column, whitening.centre).withColumn(
            "vector", empty_vector
        )
    columns = [
        "vector" if name == column else f"row.c{n}" for n, name in enumerate(df.columns)
    ]
    return Whitened(vectors.select(columns).toDF(*df.columns), whitening, panels)
