"""PCA whitening for embeddings: centre, project onto the principal components, and scale to unit variance.

The covariance matrix is never computed, since that would lose half the precision of the small components.
Instead, each task incrementally reduces its centred rows to a triangular factor R by QR decomposition, and the
factors are combined by tree reduction. R'R is n times the covariance, so the components are the right singular
vectors of the final R, the only matrix collected to the driver. See `bidiagonal` for the SVD.

A vector is valid if it is not null or empty, all its elements are finite, and it has the most common length
among such vectors (the shorter on a tie). Valid rows are not deduplicated.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.sql import aliased_columns
from tillstream.llm.batches import (
    flatten_list_array,
    map_batches,
    apply_slice_udf,
    concat_ranges,
)
from tillstream.llm.bidiagonal import (
    bidiagonalize,
    right_singular_vectors,
    squared_singular_values,
)

# Number of R factors merged per task at each level of the tree reduction.
_FAN_IN = 32
# Approximate rounding error from centring, relative to vector magnitude. Smaller components are dropped as noise.
_NOISE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class WhiteningModel:
    """A whitening model fitted on `count` vectors with per-dimension `sums`. Variances use the divisor `count`.

    The columns of `directions` are unit eigenvectors of the covariance, sorted by descending `variances`.
    The largest-magnitude element of each is positive. `factor` is the R factor of the centred vectors,
    used to merge models.
    """

    count: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float
    factor: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.count, 1)

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / (self.total_variance or 1)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model to a new Parquet folder, so that later vectors and queries are whitened consistently."""
        arrow_table = pa.table(
            {name: [np.ravel(value)] for name, value in asdict(self).items()}
        )
        spark.createDataFrame(arrow_table).write.parquet(folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> WhiteningModel:
        fields = {
            name: np.array(values)
            for name, values in spark.read.parquet(folder).first().asDict().items()
        }
        sums = fields["sums"]
        variances = fields["variances"]
        directions = fields["directions"].reshape(len(sums), len(variances))
        factor = fields["factor"].reshape(len(sums), len(sums))
        return cls(
            fields["count"].item(),
            sums,
            directions,
            variances,
            fields["total_variance"].item(),
            factor,
        )


def _as_double_array(vector: str) -> Column:
    return F.coalesce(
        F.col(vector).cast("array<double>"), F.array().cast("array<double>")
    ).alias("vector")


def _finite_lengths(vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened values, start offsets and lengths. Vectors with a null or non-finite element get length 0."""
    values, offsets = flatten_list_array(vectors)
    values = values.to_numpy(zero_copy_only=False)
    lengths = np.diff(offsets)
    lengths[
        np.searchsorted(offsets, np.flatnonzero(~np.isfinite(values)), "right") - 1
    ] = 0
    return values, offsets[:-1], lengths


def _filter_valid_vectors(
    vectors: pa.ListArray, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a validity mask and a matrix with one row per valid vector."""
    values, starts, lengths = _finite_lengths(vectors)
    is_valid = (lengths == dimensions) & (lengths > 0)
    starts = starts[is_valid]
    return is_valid, values[concat_ranges(starts, starts + dimensions)].reshape(
        len(starts), dimensions
    )


def _matrix_to_list_array(
    matrix: np.ndarray, is_valid: np.ndarray | None = None
) -> pa.ListArray:
    """Convert matrix rows to an Arrow list array, inserting nulls where `is_valid` is false."""
    is_valid = np.ones(len(matrix), bool) if is_valid is None else is_valid
    offsets = pa.array(np.append(0, np.cumsum(is_valid)) * matrix.shape[1], pa.int32())
    return pa.ListArray.from_arrays(offsets, matrix.ravel(), mask=pa.array(~is_valid))


def _partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the count and per-dimension sums of a partition's finite vectors, grouped by vector length."""
    totals_by_length = {}
    for batch in batches:
        for length in set(_finite_lengths(batch["vector"])[2].tolist()) - {0}:
            matrix, (count, sums) = _filter_valid_vectors(batch["vector"], length)[
                1
            ], totals_by_length.get(length, (0, 0.0))
            totals_by_length[length] = count + len(matrix), sums + matrix.sum(axis=0)
    for count, sums in totals_by_length.values():
        yield pa.record_batch(
            {"vectors": [count], "sums": _matrix_to_list_array(sums[None])}
        )


def _partial_qr(
    batches: Iterator[pa.RecordBatch], centre: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the R factor of a partition's valid vectors minus `centre`, as row vectors that can be reduced again."""
    factor = np.zeros((0, len(centre)))
    for batch in batches:
        factor = np.linalg.qr(
            np.vstack(
                [
                    factor,
                    _filter_valid_vectors(batch["vector"], len(centre))[1] - centre,
                ]
            ),
            "r",
        )
    yield pa.record_batch({"vector": _matrix_to_list_array(factor)})


def _centred_r_factor(
    rows: DataFrame, vector: str
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the valid vectors' count, sums, and square R factor after centring. Scans the input twice."""
    vectors_df = rows.select(_as_double_array(vector))
    modal_length_stats = (
        map_batches(vectors_df, _partial_sums, "vectors long, sums array<double>")
        .selectExpr(
            "vectors", "size(sums) AS length", "posexplode(sums) AS (dimension, total)"
        )
        .groupBy("length", "dimension")
        .agg(
            *aliased_columns(
                vectors="sum(vectors)", tasks="count(*)", total="sum(total)"
            )
        )
        .groupBy("length", "vectors", "tasks")
        .agg(
            *aliased_columns(
                sums="sort_array(collect_list(struct(dimension, total))).total"
            )
        )
        .orderBy(F.desc("vectors"), "length")
        .first()
    )
    if modal_length_stats is None:
        return 0, np.zeros(0), np.zeros((0, 0))
    sums = np.array(modal_length_stats.sums)
    num_factors = modal_length_stats.tasks

    def factorize_partitions(rows: DataFrame, centre: np.ndarray) -> DataFrame:
        return map_batches(
            rows, partial(_partial_qr, centre=centre), "vector array<double>"
        )

    factors_df = factorize_partitions(vectors_df, sums / modal_length_stats.vectors)
    while num_factors > _FAN_IN:
        num_factors = -(-num_factors // _FAN_IN)
        factors_df = factorize_partitions(
            factors_df.repartition(num_factors), np.zeros_like(sums)
        )
    factor_rows = (
        factorize_partitions(factors_df.repartition(1), np.zeros_like(sums))
        .toArrow()["vector"]
        .combine_chunks()
    )
    factor = factor_rows.flatten().to_numpy().reshape(-1, len(sums))
    return (
        modal_length_stats.vectors,
        sums,
        np.pad(factor, ((0, len(sums) - len(factor)), (0, 0))),
    )


def fit_whitening(
    rows: DataFrame, components: int | None = None, vector: str = "embedding"
) -> WhiteningModel:
    """Fit a whitening model on all valid vectors, keeping the top `components` (all by default).

    Zero-variance directions cannot be scaled and are dropped, so there are fewer components than vectors,
    and none for an empty table. Components with equal variance get an arbitrary basis of their eigenspace.
    """
    return _solve_whitening(*_centred_r_factor(rows, vector), components)


def merge_whitening_models(
    *models: WhiteningModel, components: int | None = None
) -> WhiteningModel:
    """Merge models without rescanning their input vectors, e.g. when adding a new crawl to a corpus.

    The R factors are stacked with one row per model for its offset from the combined mean. Factors are never
    truncated, however few components were kept. Empty models are ignored, and mismatched vector lengths
    raise `ValueError`.
    """
    models = [model for model in models if model.count]
    if not models:
        return _solve_whitening(0, np.zeros(0), np.zeros((0, 0)), components)
    if len(lengths := {len(model.sums) for model in models}) > 1:
        raise ValueError(
            f"the fits are to vectors of different lengths: {sorted(lengths)}"
        )
    count = sum(model.count for model in models)
    sums = sum(model.sums for model in models)
    mean_offsets = (
        np.sqrt(model.count) * (model.mean - sums / count) for model in models
    )
    return _solve_whitening(
        count,
        sums,
        np.linalg.qr(
            np.vstack([*(model.factor for model in models), *mean_offsets]), "r"
        ),
        components,
    )


def _solve_whitening(
    count: int, sums: np.ndarray, factor: np.ndarray, components: int | None
) -> WhiteningModel:
    if not factor.any():
        return WhiteningModel(
            count, sums, np.zeros((len(sums), 0)), np.zeros(0), 0.0, factor
        )
    scale = np.abs(factor).max()
    diagonal, superdiagonal, basis = bidiagonalize(factor / scale)
    eigenvalues = squared_singular_values(diagonal, superdiagonal)
    uncentred_sq_norm = eigenvalues[0] + np.sum((sums / scale) ** 2) / count
    top_eigenvalues = eigenvalues[
        eigenvalues > _NOISE_TOLERANCE**2 * uncentred_sq_norm
    ][:components]
    directions = basis @ right_singular_vectors(
        diagonal, superdiagonal, top_eigenvalues
    )
    directions *= np.sign(
        directions[np.abs(directions).argmax(axis=0), np.arange(len(top_eigenvalues))]
    )
    variance_scale = scale**2 / count
    return WhiteningModel(
        count,
        sums,
        directions,
        top_eigenvalues * variance_scale,
        float(eigenvalues.sum() * variance_scale),
        factor,
    )


def whiten(
    rows: DataFrame, model: WhiteningModel, vector: str = "embedding"
) -> DataFrame:
    """Add or replace the `whitened` column, with one value per component. It is null for invalid vectors."""
    mean = model.mean
    whitening_matrix = model.directions / np.sqrt(model.variances)

    def project(vectors: pa.Array) -> pa.Array:
        is_valid, matrix = _filter_valid_vectors(vectors, len(mean))
        return _matrix_to_list_array((matrix - mean) @ whitening_matrix, is_valid)

    return rows.withColumn(
        "whitened", apply_slice_udf(project, "array<double>", _as_double_array(vector))
    )


def identity_error(rows: DataFrame, vector: str = "whitened") -> float:
    """Return the maximum absolute difference between the valid vectors' covariance and the identity, or 0 if none are valid."""
    count, _, factor = _centred_r_factor(rows, vector)
    return float(
        np.abs(factor.T @ factor / max(count, 1) - np.eye(len(factor))).max(initial=0)
    )
