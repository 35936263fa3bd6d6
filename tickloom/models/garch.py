"""GARCH(1,1) with variance targeting, fitted to each commodity's minute returns by maximum likelihood.

With s the mean squared return, the variance is s * (1 + alpha * e[t]), where e[t] = beta * e[t-1] + r[t-1]^2 / s - 1.
The recurrence is linear, so each day's likelihood contribution can be computed separately and no task needs a full
series. Each pass runs a grid search for all commodities at once, and the next refines the grid around each optimum.
"""

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tickloom.operators.comoments import daily_returns
from tickloom.operators.keyed import broadcast_if_small
from tickloom.operators.lookback import COMMODITY_DAY_KEY
from tickloom.operators.recurrence import propagate_daily_state
from tickloom.sources.tables import read_table
from tickloom.workspace import materialize

MAX_PERSISTENCE = 0.999
GRID_POINTS = 20
# After this many passes the grid is finer than double precision, so further passes cannot help.
MAX_PASSES = 25
# A fit has converged once the log likelihoods around its best grid point agree within this relative tolerance.
TOLERANCE = 1e-3

_SERIES_COLUMNS = ["commodity_id", "n_returns", "long_run_variance"]
_FIT_COLUMNS = [*_SERIES_COLUMNS, "alpha", "beta", "log_likelihood", "next_variance"]
_FIT_SCHEMA = (
    "commodity_id STRING, n_returns BIGINT, long_run_variance DOUBLE, alpha DOUBLE, beta DOUBLE, "
    "log_likelihood DOUBLE, next_variance DOUBLE, settled BOOLEAN, box ARRAY<DOUBLE>"
)


def _grid_axes(bounds: np.ndarray) -> np.ndarray:
    """Return grid coordinates in the unit square. `bounds` holds the two lower bounds, then the two upper bounds."""
    return np.linspace(bounds[:2], bounds[2:], GRID_POINTS).T


def _parameter_grid(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the betas and the alphas for each. Both are denser near their limits, where the likelihood is steepest."""
    beta_axis, alpha_axis = _grid_axes(bounds)
    betas = np.minimum(1 - (1 - MAX_PERSISTENCE) ** beta_axis, MAX_PERSISTENCE - 1e-12)
    alpha_fractions = np.clip(
        0.5 + 0.5 * np.tanh(7 * alpha_axis - 3.5) / np.tanh(3.5), 0, 1
    )
    return betas, np.outer(MAX_PERSISTENCE - 1e-12 - betas, alpha_fractions)


def _scan_excess_variance(
    day: tuple, betas: np.ndarray, initial_state: np.ndarray
) -> np.ndarray:
    """Compute e for each beta, before each of the day's returns and after the last, using a doubling prefix scan."""
    shocks = day.returns**2 / day.long_run_variance - 1
    excess = np.column_stack([initial_state, np.tile(shocks, (len(betas), 1))])
    step = 1
    while step < excess.shape[1]:
        excess[:, step:] += betas[:, None] ** step * excess[:, :-step]
        step *= 2
    return excess


def _daily_recurrence_coefficients(day: tuple) -> dict[str, np.ndarray]:
    betas, _ = _parameter_grid(day.box)
    return {
        "factors": betas ** len(day.returns),
        "offsets": _scan_excess_variance(day, betas, np.zeros_like(betas))[:, -1],
    }


def _daily_likelihoods(day: tuple) -> dict[str, np.ndarray]:
    betas, alphas = _parameter_grid(day.box)
    excess = _scan_excess_variance(day, betas, day.carried)
    variances = day.long_run_variance * (1 + alphas[:, :, None] * excess[:, None, :-1])
    log_likelihoods = -0.5 * (
        np.log(2 * np.pi * variances) + day.returns**2 / variances
    ).sum(axis=2)
    return {"likelihoods": log_likelihoods.ravel(), "final_excess": excess[:, -1]}


def _map_days(
    days: DataFrame,
    func: Callable[[tuple], dict[str, np.ndarray]],
    output_cols: list[str],
) -> DataFrame:
    """Apply `func` to each daily row, replacing its returns with the array columns in `output_cols`."""
    base_schema = days.select(*_SERIES_COLUMNS, "bar_date", "box").schema

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[base_schema.names].join(
                pd.DataFrame(map(func, batch.itertuples()), batch.index, output_cols)
            )

    return days.mapInPandas(
        apply,
        ", ".join(
            [base_schema.toDDL(), *[f"{name} ARRAY<DOUBLE>" for name in output_cols]]
        ),
    )


def _best_grid_point(days: pd.DataFrame) -> pd.DataFrame:
    """Return one commodity's best grid point, with search bounds two grid steps either side for the next pass."""
    last_day = days.sort_values("bar_date").iloc[-1]
    betas, alphas = _parameter_grid(last_day.box)
    log_likelihoods = days["likelihoods"].sum().reshape(alphas.shape)
    best_index = row, column = np.unravel_index(
        log_likelihoods.argmax(), log_likelihoods.shape
    )
    neighbourhood = log_likelihoods[
        max(row - 1, 0) : row + 2, max(column - 1, 0) : column + 2
    ]
    axes = _grid_axes(last_day.box)
    centre = axes[(0, 1), best_index]
    radius = 2 * (axes[:, 1] - axes[:, 0])
    fit = {
        **last_day[_SERIES_COLUMNS],
        "alpha": alphas[best_index],
        "beta": betas[row],
        "log_likelihood": log_likelihoods[best_index],
        "next_variance": last_day.long_run_variance
        * (1 + alphas[best_index] * last_day.final_excess[row]),
        "settled": np.ptp(neighbourhood)
        <= TOLERANCE * abs(log_likelihoods[best_index]),
        "box": np.clip(np.r_[centre - radius, centre + radius], 0, 1),
    }
    return pd.DataFrame([fit])


def fit_garch(history: DataFrame, min_returns: int = 200) -> DataFrame:
    """Return each commodity's fitted parameters, log likelihood and next-minute variance forecast.

    Iterates until every fit converges. Raises RuntimeError if any fails to, e.g. due to an infinite likelihood.
    """
    days = daily_returns(history).drop("minutes")
    pending = materialize(
        days.selectExpr("commodity_id", "explode(returns) AS r")
        .groupBy("commodity_id")
        .agg(expr("count(*) AS n_returns"), expr("avg(r * r) AS long_run_variance"))
        .where(f"n_returns >= {min_returns} AND long_run_variance > 0")
        .withColumn("box", lit([0.0, 0.0, 1.0, 1.0]))
    )
    converged = []
    for _ in range(MAX_PASSES):
        pending_days = days.join(
            broadcast_if_small(pending.select(*_SERIES_COLUMNS, "box")), "commodity_id"
        )
        initial_states = propagate_daily_state(
            _map_days(
                pending_days, _daily_recurrence_coefficients, ["factors", "offsets"]
            )
        ).hint("merge")
        scored = _map_days(
            pending_days.join(initial_states, COMMODITY_DAY_KEY),
            _daily_likelihoods,
            ["likelihoods", "final_excess"],
        )
        fits = materialize(
            scored.groupBy("commodity_id").applyInPandas(_best_grid_point, _FIT_SCHEMA)
        )
        pending = fits.where("NOT settled")
        converged.append(fits.where("settled"))
        if pending.isEmpty():
            return functools.reduce(DataFrame.unionByName, converged).select(
                _FIT_COLUMNS
            )
    raise RuntimeError(
        f"{pending.count()} GARCH fits did not settle, such as {pending.first().commodity_id}'s"
    )


def garch_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit GARCH(1,1) for every commodity with at least 200 returns."""
    return fit_garch(read_table(spark, data_dir, "txn_history"))
