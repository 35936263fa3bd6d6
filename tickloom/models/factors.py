"""Principal components of minute returns: the leading eigenvectors of the commodity correlation matrix.

The matrix, X X^T for standardised returns X, is never materialized. Vectors are multiplied by X^T and then by X, which
is stored as one block per commodity tile and day, so each iteration is linear in the data size. The solver is locally
optimal block conjugate gradient (LOBPCG; Knyazev, 2001), which only collects small Gram matrices to the driver.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    flatten,
    lit,
    pandas_udf,
    pmod,
    posexplode,
    row_number,
    sort_array,
    struct,
)

from tickloom.operators.comoments import daily_returns
from tickloom.operators.keyed import materialize_lookup
from tickloom.settings import TILE_COMMODITIES
from tickloom.sources.tables import read_table
from tickloom.workspace import materialize

MAX_ITERATIONS = 200
# Maximum residual norm of each returned eigenvector, relative to its eigenvalue.
TOLERANCE = 2e-4
# Iterating on extra vectors speeds up convergence when eigenvalues are clustered.
_OVERSAMPLING_VECTORS = 13
# Fields stored in a block for each return. Returns are centred and scaled to unit L2 norm per commodity.
_CELL_EXPRS = {
    "places": "array_repeat(place, size(returns))",
    "minutes": "minutes",
    "returns": "transform(returns, r -> (r - mean) / norm)",
}


class _RitzApproximation(NamedTuple):
    """Approximate eigenpairs within the span of a basis. The Ritz vectors are `basis @ mix`."""

    values: np.ndarray
    mix: np.ndarray
    residuals: np.ndarray


def _eligible_commodities(daily_df: DataFrame, min_returns: int) -> DataFrame:
    """Return eligible commodities with the `mean` and `norm` of their returns and their index (`place`) in a `tile`."""
    eligible = materialize(
        daily_df.selectExpr("commodity_id", "explode(returns) AS r")
        .groupBy("commodity_id")
        .agg(
            F.expr(f"count(*) >= {min_returns} AND min(r) < max(r) AS kept"),
            F.expr("avg(r) AS mean"),
            F.expr("sqrt(count(*) * var_pop(r)) AS norm"),
        )
        .where("kept")
    )
    n_tiles = max(
        1, math.ceil(eligible.count() / TILE_COMMODITIES.of(daily_df.sparkSession))
    )
    index = row_number().over(Window.partitionBy("tile").orderBy("commodity_id")) - 1
    return eligible.withColumn(
        "tile", pmod(F.hash("commodity_id"), lit(n_tiles))
    ).withColumn("place", index)


def _build_matrix_blocks(daily_df: DataFrame, commodities: DataFrame) -> DataFrame:
    """Build one sparse block per tile and date: standardised `returns` indexed by `places` and `minutes`."""
    cells = struct(*[F.expr(expr).alias(name) for name, expr in _CELL_EXPRS.items()])
    return (
        daily_df.join(commodities, "commodity_id")
        .groupBy("tile", "bar_date")
        .agg(collect_list(cells).alias("cells"))
        .select(
            "tile",
            "bar_date",
            *[flatten(f"cells.{name}").alias(name) for name in _CELL_EXPRS],
        )
    )


def _multiply_block(
    row_index_col: str, column_index_col: str, vectors_col: str, width: int
) -> Column:
    """Multiply a sparse block by the matrix in `vectors_col`. Trailing empty rows are omitted."""

    def multiply(
        row_indices: np.ndarray,
        col_indices: np.ndarray,
        values: np.ndarray,
        flat: np.ndarray,
    ) -> np.ndarray:
        rhs = flat.reshape(-1, width)
        block = np.zeros((row_indices.max() + 1, len(rhs)))
        block[row_indices, col_indices] = values
        return (block @ rhs).ravel()

    @pandas_udf("array<double>")
    def matmul_udf(
        row_indices: pd.Series,
        col_indices: pd.Series,
        values: pd.Series,
        vectors: pd.Series,
    ) -> pd.Series:
        return pd.Series(map(multiply, row_indices, col_indices, values, vectors))

    return matmul_udf(row_index_col, column_index_col, "returns", vectors_col).alias(
        "product"
    )


def _sum_products_by_key(products: DataFrame, key: str, output_col: str) -> DataFrame:
    """Sum the products element-wise per key, keeping only one batch in memory at a time."""

    def sum_group(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(0)
        for batch in batches:
            for product in batch["product"]:
                total = np.pad(total, (0, max(len(product) - len(total), 0)))
                total[: len(product)] += product
        yield pd.DataFrame({key: [batch[key].iloc[0]], output_col: [total]})

    return products.groupBy(key).applyInPandas(
        sum_group, f"{products.select(key).schema.toDDL()}, {output_col} ARRAY<DOUBLE>"
    )


def _random_basis(width: int) -> Column:
    indices_sql = f"sequence(1, size(ids) * {width})"
    return F.expr(
        f"transform({indices_sql}, cell -> xxhash64(tile, cell) / {float(2**63)}D) AS basis"
    )


def _apply_correlation_matrix(
    blocks: DataFrame, basis: DataFrame, width: int
) -> DataFrame:
    """Return each tile's `vectors`, [B | X X^T B] for the basis B, and their `gram` matrix."""

    def compute_gram(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for tile in (row for batch in batches for row in batch.itertuples()):
            vectors = np.hstack(
                [tile.basis.reshape(-1, width), tile.image.reshape(-1, width)]
            )
            gram = vectors.T @ vectors
            yield pd.DataFrame(
                [
                    {
                        "tile": tile.tile,
                        "ids": tile.ids,
                        "vectors": vectors.ravel(),
                        "gram": gram.ravel(),
                    }
                ]
            )

    by_minute = _multiply_block("minutes", "places", "basis", width)
    series = _sum_products_by_key(
        blocks.join(basis.hint("merge"), "tile").select("bar_date", by_minute),
        "bar_date",
        "series",
    )
    by_commodity = _multiply_block("places", "minutes", "series", width)
    images = _sum_products_by_key(
        blocks.join(series.hint("merge"), "bar_date").select("tile", by_commodity),
        "tile",
        "image",
    )
    return materialize(
        basis.join(images.hint("merge"), "tile").mapInPandas(
            compute_gram,
            "tile INT, ids ARRAY<STRING>, vectors ARRAY<DOUBLE>, gram ARRAY<DOUBLE>",
        )
    )


def _rayleigh_ritz(state: DataFrame, width: int, n_pairs: int) -> _RitzApproximation:
    """Run the Rayleigh-Ritz step, dropping linearly dependent directions from the basis."""
    cells = (
        state.selectExpr("posexplode(gram)")
        .groupBy("pos")
        .agg(F.sum("col").alias("total"))
        .toArrow()
    )
    gram = np.zeros((2 * width, 2 * width))
    gram.flat[cells["pos"].to_numpy()] = cells["total"].to_numpy()
    gram_eigvals, gram_eigvecs = np.linalg.eigh(gram[:width, :width])
    is_independent = gram_eigvals > 1e-7 * gram_eigvals[-1]
    orthonormal = gram_eigvecs[:, is_independent] / np.sqrt(
        gram_eigvals[is_independent]
    )
    eigvals, rotation = np.linalg.eigh(
        orthonormal.T @ gram[:width, width:] @ orthonormal
    )
    eigvals = eigvals[::-1][:n_pairs].clip(0)
    coeffs = (orthonormal @ rotation)[:, ::-1][:, :n_pairs]
    squared_residuals = np.diag(coeffs.T @ gram[width:, width:] @ coeffs) - eigvals**2
    return _RitzApproximation(
        eigvals, coeffs, np.sqrt(np.maximum(squared_residuals, 0))
    )


def _next_basis_coefficients(ritz: _RitzApproximation, width: int) -> np.ndarray:
    """Return the coefficients mapping `vectors` to the next basis: Ritz vectors, residuals and search directions."""
    block_size, n_pairs = width // 3, len(ritz.values)
    search_directions = np.vstack(
        [np.zeros((block_size, n_pairs)), ritz.mix[block_size:]]
    )
    coeffs = np.zeros((2 * width, 3, block_size))
    coeffs[:width, 0, :n_pairs] = ritz.mix
    residual_norms = np.maximum(ritz.residuals, 1e-6 * ritz.values[0])
    coeffs[:, 1, :n_pairs] = (
        np.vstack([-ritz.mix * ritz.values, ritz.mix]) / residual_norms
    )
    coeffs[:width, 2, :n_pairs] = search_directions / np.maximum(
        np.linalg.norm(search_directions, axis=0), 1e-9
    )
    return coeffs.reshape(2 * width, width)


def _multiply_vectors(coeffs: np.ndarray) -> Column:
    @pandas_udf("array<double>")
    def matmul_udf(vectors: pd.Series) -> pd.Series:
        return vectors.map(
            lambda flat: (flat.reshape(-1, len(coeffs)) @ coeffs).ravel()
        )

    return matmul_udf("vectors")


def fit_common_factors(
    history: DataFrame, n_factors: int = 3, min_returns: int = 100
) -> DataFrame:
    """Return each commodity's loading on each leading factor, with its eigenvalue and explained variance ratio."""
    daily_df = daily_returns(history)
    commodities = materialize_lookup(_eligible_commodities(daily_df, min_returns))
    blocks = materialize(_build_matrix_blocks(daily_df, commodities))

    block_size = n_factors + _OVERSAMPLING_VECTORS
    width = 3 * block_size
    tiles = commodities.groupBy("tile").agg(
        sort_array(collect_list("commodity_id")).alias("ids")
    )
    basis = tiles.select("tile", "ids", _random_basis(width))
    for _ in range(MAX_ITERATIONS):
        state = _apply_correlation_matrix(blocks, basis, width)
        ritz = _rayleigh_ritz(state, width, block_size)
        tolerances = np.maximum(
            TOLERANCE * ritz.values, 1e-7 * ritz.values.max(initial=0)
        )
        if np.all((ritz.residuals <= tolerances)[:n_factors]):
            return _compute_loadings(
                state, ritz.values[:n_factors], ritz.mix[:, :n_factors]
            )
        basis = state.select(
            "tile",
            "ids",
            _multiply_vectors(_next_basis_coefficients(ritz, width)).alias("basis"),
        )
    raise RuntimeError(f"the factors did not converge in {MAX_ITERATIONS} iterations")


def _compute_loadings(
    state: DataFrame, eigvals: np.ndarray, coeffs: np.ndarray
) -> DataFrame:
    padded_coeffs = np.vstack([coeffs, np.zeros_like(coeffs)])
    return (
        state.select(
            "ids", posexplode(_multiply_vectors(padded_coeffs)).alias("cell", "loading")
        )
        .withColumn("eigenvalues", lit(eigvals.tolist()).cast("array<double>"))
        .withColumn("commodities", state.selectExpr("sum(size(ids))").scalar())
        .selectExpr(
            "ids[cell div size(eigenvalues)] AS commodity_id",
            "cell % size(eigenvalues) + 1 AS factor_no",
            "eigenvalues[factor_no - 1] AS eigenvalue",
            "eigenvalue / commodities AS explained_share",
            "loading",
        )
    )


def return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top three common factors of minute returns."""
    return fit_common_factors(read_table(spark, data_dir, "txn_history"))
