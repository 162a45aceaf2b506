"""Linear regressions that are fitted from sums, so that many fits share one pass over the rows.

Spark reduces each group of rows to its moments: how many there are, their means and
covariances, and each feature's extremes. Moments of several groups add up to those of all their
rows. So one aggregate by year serves a fit for every cutoff, and running totals along a
series serve a fit before every day. The small systems are solved with NumPy, many at a time.

Features that are constant over the fitted rows are left out. A fit that isn't unique, because
features move together or rows are too few, has no coefficients.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Least eigenvalue of the features' correlation matrix in a fit that counts as unique.
TOLERANCE = 1e-11


@dataclass
class Moments:
    """Moments of many groups of rows. The first variable is the target, the others are the features."""

    n: np.ndarray
    mean: np.ndarray
    cov: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of_aggregates(cls, found: pd.DataFrame) -> Moments:
        """From rows with the columns of :func:`moment_columns`."""
        stack = lambda c, width: np.array([[np.nan] * width if v is None else v for v in found[c]], float).reshape(len(found), width)
        size = len(found["mean"].iloc[0]) if len(found) else 2
        cov = stack("cov", size * size).reshape(len(found), size, size)
        return cls(found["n"].to_numpy(float), stack("mean", size), cov, stack("low", size - 1), stack("high", size - 1))

    @classmethod
    def of_rows(cls, values: np.ndarray) -> Moments:
        """Every row as a group of its own; rows with a missing value count as empty."""
        n = (~np.isnan(values).any(1)).astype(float)
        return cls(n, values, np.zeros((*values.shape, values.shape[1])), values[:, 1:], values[:, 1:])

    def _around_centre(self) -> tuple[np.ndarray, ...]:
        """Per group the number of rows, and the sums and products of their distances from a common centre.

        Such sums, in extended precision, lose nothing when they are added up and taken apart again.
        """
        some = self.n > 0
        n = self.n.astype(np.longdouble)
        mean = np.where(some[:, None], self.mean, 0).astype(np.longdouble)
        centre = (n @ mean) / max(n.sum(), 1)
        apart = np.where(some[:, None], mean - centre, 0)
        square = np.where(some[:, None, None], self.cov, 0) + apart[:, :, None] * apart[:, None, :]
        low, high = np.where(some[:, None], self.low, np.inf), np.where(some[:, None], self.high, -np.inf)
        return centre, n, n[:, None] * apart, n[:, None, None] * square, low, high

    @classmethod
    def _of_sums(cls, centre, n, first, second, low, high) -> Moments:
        least = np.maximum(n, 1)
        shift = first / least[:, None]
        cov = second / least[:, None, None] - shift[:, :, None] * shift[:, None, :]
        return cls(n.astype(float), (centre + shift).astype(float), cov.astype(float), low, high)

    def before(self) -> Moments:
        """For each group, the moments of all groups ahead of it."""
        centre, *sums, low, high = self._around_centre()
        earlier = lambda x, none=0, over=np.add: np.concatenate([np.full_like(x[:1], none), over.accumulate(x, axis=0)[:-1]])
        return self._of_sums(centre, *map(earlier, sums), earlier(low, np.inf, np.minimum), earlier(high, -np.inf, np.maximum))

    def united(self, members: np.ndarray) -> Moments:
        """The moments of unions of groups; each row of ``members`` tells which groups one of them has."""
        centre, n, first, second, low, high = self._around_centre()
        of = members[:, :, None]
        return self._of_sums(
            centre, members @ n, members @ first, np.einsum("ug,gij->uij", members.astype(np.longdouble), second),
            np.where(of, low, np.inf).min(1, initial=np.inf), np.where(of, high, -np.inf).max(1, initial=-np.inf),
        )

    def fit(self) -> np.ndarray:
        """Per group the constant and the features' coefficients: NaN for features left out, and throughout where no fit is unique."""
        used = self.high > self.low
        cov = np.where(np.isfinite(self.cov), self.cov, 0)
        scale = np.sqrt(np.maximum(np.einsum("gii->gi", cov)[:, 1:], 0))
        scale = np.where(used & (scale > 0), scale, 1)
        system = np.where(used[:, :, None] & used[:, None, :], cov[:, 1:, 1:] / (scale[:, :, None] * scale[:, None, :]), np.eye(used.shape[1]))
        unique = (self.n > used.sum(1)) & (np.linalg.eigvalsh(system)[:, 0] > TOLERANCE)
        system[~unique] = np.eye(used.shape[1])
        slopes = np.linalg.solve(system, np.where(used, cov[:, 1:, 0] / scale, 0)[:, :, None])[:, :, 0] / scale
        constant = self.mean[:, 0] - np.where(used, slopes * self.mean[:, 1:], 0).sum(1)
        return np.where(unique[:, None], np.column_stack([constant, np.where(used, slopes, np.nan)]), np.nan)


def moment_columns(target: str, features: Sequence[str]) -> list[Column]:
    """Aggregates for :class:`Moments` over rows that have all the values."""
    values = [F.col(c).cast("double") for c in (target, *features)]
    places = range(len(values))
    # the same expression on both sides of the diagonal, so that Spark computes it once
    cov = [F.covar_pop(values[min(i, j)], values[max(i, j)]) for i in places for j in places]
    return [
        F.count("*").alias("n"),
        F.array(*map(F.avg, values)).alias("mean"),
        F.array(*cov).alias("cov"),
        F.array(*map(F.min, values[1:])).alias("low"),
        F.array(*map(F.max, values[1:])).alias("high"),
    ]


def complete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows that have a number in all ``columns``."""
    for c in columns:
        df = df.where(F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double")))
    return df


def as_lists(coefficients: np.ndarray) -> list[list[float | None] | None]:
    """Fits as Spark arrays: null for features left out, and for a fit that isn't unique."""
    return [None if np.isnan(c[0]) else [None if np.isnan(v) else float(v) for v in c] for c in coefficients]


def fits(rows: DataFrame, keys: Sequence[str], target: str, features: Sequence[str]) -> DataFrame:
    """(keys, n, mean, coef): a regression of ``target`` per group of ``keys``, with the target's mean."""
    found = complete(rows, [target, *features]).groupBy(*keys).agg(*moment_columns(target, features))
    kinds = [f"`{k}` {found.schema[k].dataType.simpleString()}" for k in keys]

    def solve(batches):
        for batch in batches:
            moments = Moments.of_aggregates(batch)
            yield batch[[*keys, "n"]].assign(mean=moments.mean[:, 0], coef=as_lists(moments.fit()))

    return found.mapInPandas(solve, ", ".join([*kinds, "n bigint", "mean double", "coef array<double>"]))


def predicted(coef: Column, features: Sequence[str]) -> Column:
    """A fit applied to a row; null without a fit, or where the row lacks a feature that is in use."""
    total = F.get(coef, F.lit(0))
    for i, feature in enumerate(features, 1):
        weight = F.get(coef, F.lit(i))
        total = total + F.when(weight.isNull(), 0.0).otherwise(weight * F.col(feature).cast("double"))
    return total
