"""PCA whitening: project embeddings onto their principal components and scale each to unit variance.

Embeddings tend to concentrate along a few directions, which then dominate distances. One pass over the vectors
computes the mean and a second computes the scatter matrix; centering before multiplying avoids precision loss when
the mean is far from zero. Only that matrix is collected, and ``eigen`` decomposes it. Vectors are never shuffled.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, expr, posexplode, size
from pyspark.sql.types import IntegralType

from lumenfold.llm.arrays import lengths_to_offsets
from lumenfold.llm.eigen import compute_eigenpairs
from lumenfold.llm.text import prepare_workers
from lumenfold.llm.vectors import IS_FINITE_SQL, to_matrix
from lumenfold.sources.tables import create_small_df
from lumenfold.sources.versions import resolve_current_path, publish

MODEL_SCHEMA = (
    "origin array<double>, offset array<double>, variances array<double>, components array<double>, "
    "total_variance double"
)


@dataclass(frozen=True, eq=False)
class Moments:
    """Statistics of ``n`` vectors: per-dimension ``sums`` (exact for integers) and the centered ``scatter`` matrix.

    The mean is ``origin + offset``: the nearest double plus its rounding residual.
    """

    n: int
    sums: list[int] | list[float]
    origin: np.ndarray
    offset: np.ndarray
    scatter: np.ndarray

    @property
    def covariance(self) -> np.ndarray:
        return self.scatter / max(self.n, 1)


@dataclass(frozen=True, eq=False)
class Whitening:
    """A fitted whitening transform. ``components`` has one unit vector per row, sorted by descending ``variances``."""

    origin: np.ndarray
    offset: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    total_variance: float

    @classmethod
    def from_moments(
        cls, moments: Moments, n_components: int | None = None
    ) -> "Whitening":
        if n_components is not None and n_components < 1:
            raise ValueError("at least one component must be asked for")
        variances, components = (
            array[:n_components] for array in compute_eigenpairs(moments.covariance)
        )
        return cls(
            moments.origin,
            moments.offset,
            variances,
            components,
            float(moments.covariance.trace()),
        )

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "Whitening":
        *arrays, total_variance = (
            spark.read.schema(MODEL_SCHEMA)
            .parquet(resolve_current_path(spark, location))
            .first()
        )
        origin, offset, variances, components = map(np.array, arrays)
        return cls(
            origin,
            offset,
            variances,
            components.reshape(len(variances), len(origin)),
            total_variance,
        )

    def save(self, spark: SparkSession, location: str) -> None:
        """Save the transform so that new vectors, such as queries, can be projected into the same space."""
        arrays = (
            array.ravel().tolist()
            for array in (self.origin, self.offset, self.variances, self.components)
        )
        publish(
            create_small_df(spark, [(*arrays, self.total_variance)], MODEL_SCHEMA),
            location,
        )

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance


def is_valid_embedding_sql(dim: int) -> str:
    """Return a SQL predicate checking that ``embedding`` has ``dim`` elements, all of them finite."""
    return f"size(embedding) = {dim} AND {IS_FINITE_SQL}"


def has_integral_embeddings(vectors: DataFrame) -> bool:
    return isinstance(vectors.schema["embedding"].dataType.elementType, IntegralType)


def fit(vectors: DataFrame, n_components: int | None = None) -> Whitening:
    """Fit a whitening transform to the vectors that ``compute_moments`` accepts, using the population covariance.

    Zero-variance directions cannot be scaled, so rank-deficient input yields fewer components and an empty table
    yields none. Components with equal variance form an arbitrary orthonormal basis of their eigenspace.
    """
    return Whitening.from_moments(compute_moments(vectors), n_components)


def compute_moments(vectors: DataFrame) -> Moments:
    """Compute the moments of ``embedding``. Rows are not deduplicated, and no other column is read.

    Vectors are skipped if they are null or empty, contain a null or non-finite element, or differ from the most
    common length. If several lengths are equally common, the smallest is used.
    """
    dim_counts = (
        vectors.filter(f"size(embedding) > 0 AND {IS_FINITE_SQL}")
        .groupBy(size("embedding").alias("width"))
        .count()
    )
    dim, n = dim_counts.orderBy(desc("count"), "width").first() or (0, 0)
    if not n:
        return Moments(0, [], np.zeros(0), np.zeros(0), np.zeros((0, 0)))
    valid_df = vectors.select("embedding").filter(is_valid_embedding_sql(dim))
    sql_type, python_type = (
        ("decimal(28, 0)", int)
        if has_integral_embeddings(valid_df)
        else ("double", float)
    )
    sums_df = (
        valid_df.select(posexplode("embedding"))
        .groupBy("pos")
        .agg(F.sum(col("col").cast(sql_type)))
    )
    sums = [python_type(total) for _, total in sorted(sums_df.collect())]
    origin = np.array([total / n for total in sums])

    def accumulate_scatter(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        products = np.zeros((dim, dim))
        residuals = np.zeros(dim)
        for batch in batches:
            centered = to_matrix(batch["embedding"], dim) - origin
            products += centered.T @ centered
            residuals += centered.sum(axis=0)
        totals = np.concatenate([residuals, products[np.triu_indices(dim)]])
        yield pa.record_batch({"entry": np.arange(len(totals)), "total": totals})

    prepare_workers(vectors)
    totals_df = (
        valid_df.mapInArrow(accumulate_scatter, "entry long, total double")
        .groupBy("entry")
        .agg(F.sum("total").alias("total"))
    )
    residuals, upper_triangle = np.split(
        totals_df.toArrow().sort_by("entry")["total"].to_numpy(), [dim]
    )
    scatter = np.zeros((dim, dim))
    offset = residuals / n
    scatter[np.triu_indices(dim)] = upper_triangle
    return Moments(
        n,
        sums,
        origin,
        offset,
        scatter + np.triu(scatter, 1).T - n * np.outer(offset, offset),
    )


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """Add ``whitened``, with one value per component, or null where ``embedding`` fails ``is_valid_embedding_sql``."""
    prepare_workers(vectors)
    dim = len(model.origin)
    origin = model.origin
    offset = model.offset
    projection = model.components.T / np.sqrt(model.variances)

    @arrow_udf("array<double>")
    def project(embeddings: pa.Array) -> pa.Array:
        values = (to_matrix(embeddings.drop_null(), dim) - origin - offset) @ projection
        offsets = lengths_to_offsets(
            embeddings.is_valid().to_numpy(zero_copy_only=False) * values.shape[1]
        )
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), values.ravel(), mask=embeddings.is_null()
        )

    # Mark the UDF as nondeterministic so the optimizer does not re-evaluate it for each use of its result.
    valid_embedding = expr(f"if({is_valid_embedding_sql(dim)}, embedding, NULL)")
    return vectors.withColumn("whitened", project.asNondeterministic()(valid_embedding))


def identity_error(whitened_df: DataFrame) -> float:
    """Return the maximum absolute difference between the covariance of ``whitened`` and the identity, or 0 if empty.

    On the training vectors this measures rounding error. On new vectors it measures drift from the training data.
    """
    covariance = compute_moments(
        whitened_df.selectExpr("whitened AS embedding")
    ).covariance
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))
