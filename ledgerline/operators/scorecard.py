"""Scores that people can use: calibrated probabilities, and points to add up by hand."""

from __future__ import annotations

from collections.abc import Iterable
from math import log
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.classify import assembler
from ledgerline.operators.distributions import running_totals
from ledgerline.sources.storage import cut_lineage


def fit_calibration(scored: DataFrame, score: str = "score", label: str = "outcome") -> IsotonicRegressionModel:
    """The non-decreasing function of the score with the least squared error to the 0/1 label.

    The model interpolates between the scores it has seen, and is constant beyond them.
    """
    return IsotonicRegression(featuresCol=score, labelCol=label, predictionCol="probability", isotonic=True).fit(
        scored.select(F.col(score).cast("double"), F.col(label).cast("double")))


class Bin(NamedTuple):
    """A range of a feature, up to and including ``up_to``, from the end of the bin before."""

    up_to: float
    loans: int
    approved: int


def quantile_ranges(rows: DataFrame, feature: str, value: str, label: str, quantiles: int) -> DataFrame:
    """Rows and positive labels in ranges between exact quantiles: ``feature, up_to, loans, approved``.

    The ends are, for each k, the smallest value that k of ``quantiles`` parts of the rows don't exceed. Equal
    ends are one range, so there are at most ``quantiles`` ranges a feature.
    """
    counts = rows.groupBy(feature, value).agg(F.count("*").alias("loans"), F.sum(label).cast("long").alias("approved"))
    placed = running_totals(counts, [feature], value, {"loans": "up_to_here"})
    # Values up to a quantile's end have the same number of quantiles before them.
    passed = F.floor((F.col("up_to_here") - F.col("loans")) * quantiles / F.col("all")).alias("passed")
    return (placed.join(counts.groupBy(feature).agg(F.sum("loans").alias("all")), feature).groupBy(feature, passed)
            .agg(F.max(value).alias("up_to"), F.sum("loans").alias("loans"), F.sum("approved").alias("approved")).drop("passed"))


def monotone_bins(ranges: Iterable[Bin]) -> list[Bin]:
    """Neighbouring ranges joined until approval only rises, or only falls, whichever is closer to the data."""
    ranges = sorted(ranges)
    fits = []
    for sign in (1, -1):
        bins: list[Bin] = []
        for own in ranges:
            while bins and sign * (bins[-1].approved * own.loans - own.approved * bins[-1].loans) >= 0:
                last = bins.pop()
                own = Bin(own.up_to, last.loans + own.loans, last.approved + own.approved)
            bins.append(own)
        # What the means explain; the squared error is a constant less this.
        fits.append((sum(bin.approved**2 / bin.loans for bin in bins), sign, bins))
    return max(fits)[2]


def evidence(bin: Bin, loans: int, approved: int) -> float:
    """Log of the bin's odds of approval over those of all loans."""
    odds = lambda good, n: (good + 0.5) / (n - good + 0.5)
    return log(odds(bin.approved, bin.loans) / odds(approved, loans))


def _lookup(value: str, bins: list[Bin], results: list[float]) -> Column:
    found = F.lit(results[-1])
    for bin, result in reversed(list(zip(bins[:-1], results))):
        found = F.when(F.col(value) <= bin.up_to, result).otherwise(found)
    return found


def build_scorecard(loans: DataFrame, features: dict[str, str], label: str = "outcome", quantiles: int = 20,
                    doubling: float = 20.0, reg_param: float = 0.01) -> DataFrame:
    """Points for each range of each feature: ``feature, up_to, loans, approved, points``.

    ``features`` maps columns to the names they get. An applicant's points, plus those of the row ``base``, rise by
    ``doubling`` when the odds of approval double. They come from a logistic model on the evidence of each bin. Only the
    ranges of the features, at most ``quantiles`` each, come to the driver. There must be loans with either label.
    """
    loans = cut_lineage(loans.select(*features, label))
    long = loans.select(label, F.inline(F.array(*[F.struct(F.lit(name).alias("feature"), F.col(column).cast("double").alias("value"))
                                                  for column, name in features.items()])))
    ranges: dict[str, list[Bin]] = {name: [] for name in features.values()}
    for row in quantile_ranges(long, "feature", "value", label, quantiles).collect():
        ranges[row["feature"]].append(Bin(row["up_to"], row["loans"], row["approved"]))
    bins = {name: monotone_bins(own) for name, own in ranges.items()}
    n, approved = (sum(getattr(bin, part) for bin in next(iter(bins.values()))) for part in ("loans", "approved"))
    weights = {name: [evidence(bin, n, approved) for bin in own] for name, own in bins.items()}
    known = loans.select(F.col(label).cast("double").alias("label"), *[_lookup(column, bins[name], weights[name]).alias(name) for column, name in features.items()])
    model = LogisticRegression(regParam=reg_param, maxIter=1000, tol=1e-10).fit(assembler(tuple(features.values())).transform(known))
    points = doubling / log(2)
    rows = [(name, bin.up_to, bin.loans, bin.approved, float(points * weight * own))
            for name, weight in zip(features.values(), model.coefficients) for bin, own in zip(bins[name], weights[name])]
    return loans.sparkSession.createDataFrame([*rows, ("base", None, n, approved, points * model.intercept)],
                                              "feature string, up_to double, loans long, approved long, points double")
