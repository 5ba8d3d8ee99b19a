"""Association rules that are not chance.

A rule can have a high confidence only because its consequent is common, or because a
simpler rule holds. Each rule is therefore tested against every rule with one item
less: given the baskets that hold the shorter antecedent, how likely would as many of
those with the longer one hold the consequent, were they drawn at random?
"""

from __future__ import annotations

from math import lgamma, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_lgamma = np.vectorize(lgamma, otypes=[float])


def _log_choose(n: np.ndarray, k: np.ndarray) -> np.ndarray:
    return _lgamma(n + 1) - _lgamma(k + 1) - _lgamma(n - k + 1)


def log10_tail(baskets: np.ndarray, holding: np.ndarray, drawn: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Log of the chance that ``drawn`` of the ``baskets`` include ``seen`` or more of those ``holding`` an item.

    Where as many are expected anyway, the chance is half or more, and given as 1. Beyond that, terms shrink one
    after another; they are added until they no longer count.
    """
    baskets, holding, drawn, seen = (np.asarray(x, float) for x in (baskets, holding, drawn, seen))
    result = np.zeros(len(seen))
    rare = np.flatnonzero(seen > np.floor(holding * drawn / np.maximum(baskets, 1)))
    n, k, d, i = baskets[rare], holding[rare], drawn[rare], seen[rare]
    first = _log_choose(k, i) + _log_choose(n - k, d - i) - _log_choose(n, d)
    term, total, active = np.ones(len(rare)), np.ones(len(rare)), np.arange(len(rare))
    while len(active):
        a = active
        term[a] *= (k[a] - i[a]) * (d[a] - i[a]) / ((i[a] + 1) * (n[a] - k[a] - d[a] + i[a] + 1))
        total[a] += term[a]
        i[a] += 1
        active = a[term[a] > 1e-17 * total[a]]
    result[rare] = np.minimum((first + np.log(total)) / log(10), 0)
    return result


@F.pandas_udf(T.DoubleType())
def _log10_chance(baskets: pd.Series, holding: pd.Series, drawn: pd.Series, seen: pd.Series) -> pd.Series:
    return pd.Series(log10_tail(baskets, holding, drawn, seen))


def significant_rules(itemsets: DataFrame, n_baskets: int, level: float = 0.05) -> DataFrame:
    """Rules that stay significant at ``level`` after correction: ``antecedent, consequent, confidence, log10_p``.

    ``itemsets`` are all frequent itemsets with their ``freq``. ``log10_p`` is the log of the greatest chance over all
    simpler rules. It is multiplied by the number of rules that could have been tested, namely pairs of a frequent
    itemset and a frequent item outside it (Bonferroni).
    """
    of = lambda name, freq: counts.select(F.col("items").alias(name), F.col("freq").alias(freq))
    nothing = itemsets.sparkSession.createDataFrame([([], n_baskets)], "items array<string>, freq long")
    counts = itemsets.select("items", "freq").unionByName(nothing)
    singles = itemsets.where(F.size("items") == 1).count()
    tests = itemsets.agg(F.sum(F.lit(singles) - F.size("items"))).first()[0] or 0
    rules = (itemsets.where(F.size("items") > 1).select(F.col("items").alias("whole"), F.col("freq").alias("seen"), F.explode("items").alias("consequent"))
             .withColumn("antecedent", F.array_remove("whole", F.col("consequent"))).join(of("antecedent", "drawn"), "antecedent"))
    simpler = (rules.withColumn("left_out", F.explode("antecedent"))
               .withColumns({"shorter": F.array_remove("antecedent", F.col("left_out")), "with_item": F.array_remove("whole", F.col("left_out"))})
               .join(of("shorter", "population"), "shorter").join(of("with_item", "holding"), "with_item"))
    tested = simpler.withColumn("log10_p", _log10_chance("population", "holding", "drawn", "seen"))
    return (tested.groupBy("antecedent", "consequent").agg((F.first("seen") / F.first("drawn")).alias("confidence"), F.max("log10_p").alias("log10_p"))
            .where(F.col("log10_p") + F.lit(log(max(tests, 1), 10)) <= F.lit(log(level, 10))))
