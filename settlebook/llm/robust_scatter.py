"""Minimum covariance determinant (MCD) estimation for any number of groups of any size, without sampling.

A concentration step, or C-step (Rousseeuw and Van Driessen 1999), refits the mean and covariance on the rows
closest to the current fit, which lowers the determinant. Each step is a single aggregation: rows are binned by
distance and moments are summed per bin, so a task receives a few hundred bins per group regardless of row count.
The bin that straddles the support cutoff is weighted proportionally.

Each variance is regularized by adding a floor (Boudt et al. 2020). Otherwise, a feature that is 0 in most rows
would make the covariance matrix singular and give every other value an infinite distance.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    expr,
    floor,
    lit,
    log1p,
    posexplode,
    rint,
    struct,
)

from settlebook.llm.arrays import lengths_to_bounds, run_indices, reduce_runs
from settlebook.llm.frames import stage, stage_with_metric, staged_result
from settlebook.llm.tasks import map_groups_batched
from settlebook.operators.dedupe import keep_first_per_key
from settlebook.operators.joins import lookup

_BINS_PER_LOG_UNIT = 32
_GRID_STEPS_PER_FLOOR = 8
_STANDARD_NORMAL_IQR = 1.349


@dataclass(frozen=True)
class RobustScatter:
    """Robust per-group estimator of mean and covariance.

    ``floors`` maps each feature column to its minimum standard deviation. ``support`` is the fraction of each
    group's rows used in the fit, so the rest may be arbitrary outliers. Iteration stops when every group's log
    determinant changes by less than ``tolerance``, or after ``max_steps``.
    """

    floors: Mapping[str, float]
    support: float = 0.75
    tolerance: float = 0.02
    max_steps: int = 20

    @staged_result
    def fit(self, df: DataFrame) -> DataFrame:
        """Return one row per ``group`` with ``n_rows`` and the parameters for :meth:`squared_distance`.

        ``df`` should already be materialized. Two deterministic initializations, the medians and the classical
        estimate, are refined in parallel, and the one with the lower final determinant is selected.
        """
        estimates = stage(self._around_medians(df))
        df = df.withColumn("start", explode(lit(["medians", "classical"])))
        schema = ", ".join(
            [
                "group string, start string",
                *(f"{name} double" for name in self._estimate_columns),
            ]
        )
        for _ in range(self.max_steps):
            bins = self._binned(lookup(df, estimates, ["group", "start"]))
            refitted_df = map_groups_batched(
                bins, ["group", "start"], self._concentrate, schema
            )
            estimates, n_unconverged = stage_with_metric(
                refitted_df, count_if(col("change") >= self.tolerance)
            )
            if not n_unconverged:
                break
        return keep_first_per_key(
            estimates, ["group"], struct("log_determinant", "start")
        ).drop("start", "change")

    def squared_distance(self) -> Column:
        """Return the squared Mahalanobis distance for feature rows joined with their group's estimate."""
        centred = [f"({feature} - mean_{i})" for i, feature in enumerate(self.floors)]
        terms = (
            f"{1 + (i != j)} * precision_{i}_{j} * {centred[i]} * {centred[j]}"
            for i, j in self._pairs
        )
        return expr(f"greatest({' + '.join(terms)}, 0)")

    @cached_property
    def _pairs(self) -> list[tuple[int, int]]:
        return list(combinations_with_replacement(range(len(self.floors)), 2))

    @cached_property
    def _estimate_columns(self) -> list[str]:
        means = [f"mean_{i}" for i in range(len(self.floors))]
        return [
            "n_rows",
            "log_determinant",
            "change",
            *means,
            *(f"precision_{i}_{j}" for i, j in self._pairs),
        ]

    def _around_medians(self, df: DataFrame) -> DataFrame:
        """Build the median-based and classical initial estimates.

        The classical one has zero precision, so all rows fall into one bin and contribute to its first fit.
        """
        steps = [min_std / _GRID_STEPS_PER_FLOOR for min_std in self.floors.values()]
        quantized = array(
            *(
                rint(col(feature) / step) * step
                for feature, step in zip(self.floors, steps)
            )
        )
        counts = (
            df.select("group", posexplode(quantized))
            .groupBy("group", "pos", "col")
            .count()
        )
        window = Window.partitionBy("group", "pos")
        cdf = counts.withColumn(
            "share",
            F.sum("count").over(window.orderBy("col")) / F.sum("count").over(window),
        )

        def quantile_sql(i: int, probability: float) -> str:
            return f"min(col) FILTER (WHERE pos = {i} AND share >= {probability})"

        def precision_sql(i: int, min_std: float) -> str:
            robust_std = f"({quantile_sql(i, 0.75)} - {quantile_sql(i, 0.25)}) / {_STANDARD_NORMAL_IQR}"
            return f"1 / (pow({robust_std}, 2) + {min_std**2})"

        medians = cdf.groupBy("group").agg(
            *(expr(f"{quantile_sql(i, 0.5)} AS mean_{i}") for i in range(len(steps))),
            *(
                expr(f"{precision_sql(i, min_std)} AS precision_{i}")
                for i, min_std in enumerate(self.floors.values())
            ),
        )
        return medians.withColumn(
            "start", explode(lit(["medians", "classical"]))
        ).selectExpr(
            *("group", "start", "double('inf') AS log_determinant"),
            *(f"mean_{i}" for i in range(len(steps))),
            *(
                f"if(start = 'medians' AND {i} = {j}, precision_{i}, 0) AS precision_{i}_{j}"
                for i, j in self._pairs
            ),
        )

    def _binned(self, df: DataFrame) -> DataFrame:
        features = list(self.floors)
        moments = [
            "1D",
            *features,
            *(f"{features[i]} * {features[j]}" for i, j in self._pairs),
        ]
        distance_bin = floor(log1p(self.squared_distance()) * _BINS_PER_LOG_UNIT).alias(
            "bin"
        )
        return df.groupBy("group", "start", "log_determinant", distance_bin).agg(
            expr(
                f"array({', '.join(f'sum({moment})' for moment in moments)}) AS moments"
            )
        )

    def _concentrate(self, bins: pa.Table, bounds: np.ndarray) -> pa.Table:
        group_ids = run_indices(bounds)
        n_features = len(self.floors)
        moments = np.vstack(bins["moments"].to_numpy())[
            np.lexsort([bins["bin"].to_numpy(), group_ids])
        ]
        row_offsets = lengths_to_bounds(moments[:, 0].astype(np.int64))
        group_sizes = np.diff(row_offsets[bounds])
        remaining_support = (row_offsets[bounds[:-1]] + self.support * group_sizes)[
            group_ids
        ] - row_offsets[:-1]
        sums = reduce_runs(
            np.add,
            moments * (remaining_support / moments[:, 0]).clip(0, 1)[:, None],
            bounds,
        )

        means, second_moments = np.hsplit(sums[:, 1:] / sums[:, :1], [n_features])
        i, j = np.array(self._pairs).T
        covariance = np.zeros((len(group_sizes), n_features, n_features))
        covariance[:, i, j] = covariance[:, j, i] = (
            second_moments - means[:, i] * means[:, j]
        )
        # Apply the consistency correction: truncating a normal distribution shrinks its covariance by a known factor.
        correction = self.support / chi_squared_cdf(
            chi_squared_quantile(self.support, n_features), n_features + 2
        )
        covariance = correction * covariance + np.diag(
            np.square(list(self.floors.values()))
        )

        log_determinant = np.linalg.slogdet(covariance)[1]
        groups = bins.take(bounds[:-1])
        change = np.abs(log_determinant - groups["log_determinant"].to_numpy())
        values = np.column_stack(
            [
                group_sizes,
                log_determinant,
                change,
                means,
                np.linalg.inv(covariance)[:, i, j],
            ]
        )
        return pa.table(
            [groups["group"], groups["start"], *values.T],
            ["group", "start", *self._estimate_columns],
        )


def chi_squared_cdf(value: float, dof: int) -> float:
    """Compute the chi-squared CDF using the series expansion of the incomplete gamma function."""
    shapes = (dof / 2 + term for term in range(int(value) + 100))
    return sum(
        math.exp(shape * math.log(value / 2) - value / 2 - math.lgamma(shape + 1))
        for shape in shapes
    )


def chi_squared_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 10.0 * dof + 100
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_squared_cdf(mid, dof) < probability else (low, mid)
        )
    return high
