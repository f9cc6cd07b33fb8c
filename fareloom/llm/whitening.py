"""PCA whitening: project embeddings onto their principal components and scale to unit variance.

Tasks sum the vectors and then their centred scatter matrices, so the driver only collects a d x d
matrix for d dimensions. ``jacobi`` computes its eigendecomposition, and tasks apply the result.

A vector is *invalid* if it is null or contains a null, NaN or infinite entry. Shorter vectors are
zero-padded to the length of the longest.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_overlap,
    arrow_udf,
    asc_nulls_first,
    col,
    floor,
    get,
    isnotnull,
    lit,
    posexplode,
    posexplode_outer,
    try_add,
    try_multiply,
    try_subtract,
    try_sum,
    zeroifnull,
    zip_with,
)

from fareloom.llm.batches import PortableBroadcast, flatten_list_column, to_list_column
from fareloom.llm.corpus import settle
from fareloom.llm.jacobi import compute_eigenpairs
from fareloom.sources.folders import temporary_folder

# Limits the scatter matrix and the broadcast model to 128 MiB each.
MAX_DIMENSIONS = 4096
# Maximum number of vectors that a task converts to a matrix at a time.
BLOCK_ROWS = 2048
# Default grid resolution and number of output components for ``whiten_on_grid``.
STEPS_PER_UNIT = 256
N_COMPONENTS = 4


class Moments(NamedTuple):
    """The count, mean and population covariance of a set of vectors."""

    n: int
    mean: np.ndarray
    covariance: np.ndarray


class Whitener(NamedTuple):
    """A fitted whitening transform. ``components`` are rows, sorted by descending ``variances``.

    Both are zero-padded if the rank of the data is below the requested number of components.
    """

    n: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def explained(self) -> np.ndarray:
        """Return the explained variance ratio of each component."""
        return self.variances / (self.total_variance or 1)

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Whiten the rows of a matrix. Zero-variance components yield 0."""
        stddevs = np.sqrt(np.where(self.variances > 0, self.variances, 1))
        return (vectors - self.mean) @ self.components.T / stddevs


def is_valid_vector(vector_col: str) -> Column:
    """Return whether the vector is non-null and contains only finite numbers."""
    non_finite = lit([float("nan"), float("inf"), -float("inf")])
    # arrays_overlap returns null, not false, if the vector or one of its entries is null.
    return arrays_overlap(col(vector_col).cast("array<double>"), non_finite).eqNullSafe(
        False
    )


def fit_whitener(
    rows: DataFrame, n_components: int | None = None, vector_col: str = "embedding"
) -> Whitener:
    """Fit on all valid vectors, including duplicates, keeping ``n_components`` (default: all).

    The number of components is capped at the number of dimensions, so an empty table yields none.
    Components with equal variance form an arbitrary orthogonal basis of their eigenspace. Other
    columns are not read.
    """
    n, mean, covariance = _compute_moments(rows, vector_col)
    variances, components = compute_eigenpairs(covariance)
    n_zero_variance = len(mean) - len(variances)
    variances = np.pad(variances, (0, n_zero_variance))[:n_components]
    components = np.pad(components, [(0, n_zero_variance), (0, 0)])[:n_components]
    return Whitener(n, mean, components, variances, covariance.trace())


def whiten(
    rows: DataFrame,
    whitener: Whitener,
    vector_col: str = "embedding",
    name: str = "whitened",
) -> DataFrame:
    """Drop rows with invalid vectors and add or replace column ``name`` with the whitened vector.

    Entries beyond the fitted dimensions are ignored. All other columns are unchanged.
    """
    broadcast_model = PortableBroadcast(rows.sparkSession.sparkContext, whitener)

    @arrow_udf("array<double>")
    def whiten_udf(vectors: pa.Array) -> pa.Array:
        blocks = _iter_matrix_blocks(vectors, len(broadcast_model.value.mean))
        values = np.concatenate(
            [broadcast_model.value.apply(block) for block in blocks]
        )
        return to_list_column(
            values.reshape(-1), np.arange(len(values) + 1) * values.shape[1]
        )

    valid_df = rows.filter(is_valid_vector(vector_col))
    return valid_df.withColumn(name, whiten_udf(col(vector_col).cast("array<double>")))


def save_whitener(spark: SparkSession, whitener: Whitener, path: str) -> None:
    """Save the model to a new Parquet folder, so that later jobs can apply the same transform.

    There is one row per ``dimension``, with its ``mean`` and component ``loadings``. A metadata row
    with a null ``dimension`` holds ``n``, ``variances`` and ``total_variance``.
    """
    width = len(whitener.mean)
    n_components = len(whitener.variances)
    loadings = to_list_column(
        whitener.components.T.reshape(-1), np.arange(width + 1) * n_components
    )
    parts = [
        {
            "n": [whitener.n],
            "variances": to_list_column(
                whitener.variances, np.array([0, n_components])
            ),
            "total_variance": [float(whitener.total_variance)],
        },
        {"dimension": np.arange(width), "mean": whitener.mean, "loadings": loadings},
    ]
    table = pa.concat_tables(map(pa.table, parts), promote_options="default")
    spark.createDataFrame(table).coalesce(1).write.parquet(path)


def load_whitener(spark: SparkSession, path: str) -> Whitener:
    """Load a model written by ``save_whitener``. The round trip is bit-exact."""
    table = spark.read.parquet(path).orderBy(asc_nulls_first("dimension")).toArrow()
    (metadata,), dimensions = table[:1].to_pylist(), table[1:]
    variances = np.array(metadata["variances"], np.float64)
    loadings = flatten_list_column(dimensions["loadings"])[0].reshape(
        len(dimensions), len(variances)
    )
    mean = dimensions["mean"].to_numpy()
    components = np.ascontiguousarray(loadings.T)
    return Whitener(
        metadata["n"], mean, components, variances, metadata["total_variance"]
    )


def identity_error(
    rows: DataFrame, whitener: Whitener, vector_col: str = "embedding"
) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity.

    On the training data this measures numerical error; on other data it measures drift.
    Zero-variance components are excluded.
    """
    broadcast_model = PortableBroadcast(rows.sparkSession.sparkContext, whitener)
    moments = _compute_moments(
        rows,
        vector_col,
        len(whitener.mean),
        lambda block: broadcast_model.value.apply(block),
    )
    has_variance = whitener.variances[: len(moments.mean)] > 0
    return float(np.abs(moments.covariance - np.diag(has_variance)).max(initial=0))


def whiten_on_grid(
    embeddings: DataFrame,
    n_components: int = N_COMPONENTS,
    steps_per_unit: int = STEPS_PER_UNIT,
) -> DataFrame:
    """Floor each ``embedding`` to a grid, fit on the distinct points, and whiten all rows.

    Deduplicating keeps repeated vectors from biasing the components. Each valid row, including
    duplicates and rows with a null ``vec_id``, yields one row per ``component`` with its
    ``whitened`` value and ``explained`` variance ratio; both are 0 for a zero-variance component.
    ``n`` is the number of distinct points, and ``identity_error`` is computed on them.
    ``deviation`` is n * n times the squared distance from their mean, exact in grid steps, or null
    on 64-bit overflow. Grid coordinates are clamped to the 64-bit range. Other columns are ignored,
    and an empty table yields no rows.
    """
    point = F.transform("embedding", lambda x: floor(x.cast("double") * steps_per_unit))
    quantized_df = embeddings.filter(is_valid_vector("embedding")).select(
        "vec_id", point.alias("point")
    )
    with temporary_folder(embeddings.sparkSession) as folder:
        distinct_df = settle(quantized_df.select("point").distinct(), folder)
        whitener = fit_whitener(distinct_df, n_components, "point")
        error = identity_error(distinct_df, whitener, "point")
        sums = (
            distinct_df.select(posexplode("point"))
            .groupBy("pos")
            .agg(try_sum("col"))
            .collect()
        )
    n = lit(whitener.n).cast("long")
    quantized_df = quantized_df.withColumn(
        "deviation", _squared_deviation(n, [total for _, total in sorted(sums)])
    )
    explained = lit(whitener.explained().tolist()).cast("array<double>")
    return (
        whiten(quantized_df, whitener, "point")
        .select(
            "vec_id",
            "deviation",
            posexplode_outer("whitened").alias("place", "whitened"),
        )
        .filter(isnotnull("place"))
        .select(
            "vec_id",
            (col("place") + 1).alias("component"),
            n.alias("n"),
            "deviation",
            "whitened",
            get(explained, "place").alias("explained"),
            lit(error).alias("identity_error"),
        )
    )


def _squared_deviation(n: Column, sums: list[int | None]) -> Column:
    def scaled_difference(value: Column, total: Column) -> Column:
        return try_subtract(try_multiply(n, zeroifnull(value)), total)

    def add_square(acc: Column, x: Column) -> Column:
        return try_add(acc, try_multiply(x, x))

    differences = zip_with("point", lit(sums).cast("array<long>"), scaled_difference)
    return aggregate(differences, lit(0).cast("long"), add_square)


def _compute_moments(
    rows: DataFrame,
    vector_col: str,
    width: int | None = None,
    transform: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> Moments:
    """Compute the moments of the valid vectors in two passes, centring before multiplying."""
    vectors = rows.filter(is_valid_vector(vector_col)).select(
        col(vector_col).cast("array<double>")
    )

    def count_and_sum(block: np.ndarray) -> np.ndarray:
        return np.append(len(block), transform(block).sum(axis=0))

    totals = _added_up(vectors, count_and_sum, width)
    n = int(totals[:1].sum())
    mean = totals[1:] / totals[:1]

    def compute_scatter(block: np.ndarray) -> np.ndarray:
        centred = transform(block) - mean
        return (centred.T @ centred).reshape(-1)

    covariance = _added_up(vectors, compute_scatter, width or len(mean)) / max(n, 1)
    if not np.isfinite(covariance).all():
        raise OverflowError("the vectors' entries are too large to be squared")
    return Moments(n, mean, covariance.reshape(len(mean), len(mean)))


def _iter_matrix_blocks(vectors: pa.Array, width: int | None) -> Iterator[np.ndarray]:
    """Yield blocks of vectors as matrices, sized to ``width`` or else to the longest per block."""
    for start in range(0, max(len(vectors), 1), BLOCK_ROWS):
        entries, lengths = flatten_list_column(vectors.slice(start, BLOCK_ROWS))
        longest = lengths.max(initial=width or 0)
        if longest > MAX_DIMENSIONS:
            raise ValueError(
                f"a vector has {longest} entries; the limit is {MAX_DIMENSIONS}"
            )
        block = np.zeros((len(lengths), longest))
        block[np.arange(longest) < lengths[:, None]] = entries
        yield block[:, :width]


def _added_up(
    vectors: DataFrame,
    block_fn: Callable[[np.ndarray], np.ndarray],
    width: int | None = None,
) -> np.ndarray:
    """Sum ``block_fn`` over all blocks, first within each partition and then across partitions."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0)
        for batch in batches:
            for partial_sum in map(block_fn, _iter_matrix_blocks(batch[0], width)):
                partial_sum, total = sorted([partial_sum, total], key=len)
                total[: len(partial_sum)] += partial_sum
        yield pa.record_batch({"place": np.arange(len(total)), "total": total})

    grouped_sums = vectors.mapInArrow(
        sum_partition, "place long, total double"
    ).groupBy("place")
    return (
        grouped_sums.agg(F.sum("total").alias("total"))
        .toArrow()
        .sort_by("place")["total"]
        .to_numpy()
    )
