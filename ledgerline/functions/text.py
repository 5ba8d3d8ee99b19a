"""Text renderings of itemsets, rules and ratios.

The printed formats follow the console output of the original basket job:
a list prints as ``[a, b]``, an itemset line is the list, a tab and its
frequency, and a confidence prints with two decimals rounded half up.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bracketed(items: str | Column) -> Column:
    """``['a', 'b']`` as ``[a, b]``, the way a JVM list prints itself."""
    return F.concat(F.lit("["), F.array_join(_col(items), ", "), F.lit("]"))


def ratio_two_decimals(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator / denominator`` printed with two decimals, rounded half up.

    The rounding is done in integers on the exact ratio of the two counts, so
    a ratio that is exactly ``x.xx5`` always rounds up, whatever its nearest
    double happens to be.
    """
    a = _col(numerator).cast("long")
    b = _col(denominator).cast("long")
    top = F.lit(200) * a + b
    bottom = F.lit(2) * b
    # integer division: the remainder is taken off first, so the quotient is exact
    cents = ((top - F.pmod(top, bottom)) / bottom).cast("long")
    whole = ((cents - F.pmod(cents, F.lit(100))) / 100).cast("long")
    frac = F.lpad(F.pmod(cents, F.lit(100)).cast("string"), 2, "0")
    return F.concat(whole.cast("string"), F.lit("."), frac)


def itemset_line(items: str | Column, freq: str | Column) -> Column:
    """``[a, b]``, a tab, then the frequency in decimal."""
    return F.concat(bracketed(items), F.lit("\t"), _col(freq).cast("string"))


def rule_line_tab(antecedent: str | Column, consequent: str | Column,
                  freq_union: str | Column, freq_antecedent: str | Column) -> Column:
    """``[a]``, tab, ``[b]``, tab, confidence with two decimals."""
    return F.concat(bracketed(antecedent), F.lit("\t"), bracketed(consequent), F.lit("\t"),
                    ratio_two_decimals(freq_union, freq_antecedent))


def rule_line_arrow(antecedent: str | Column, consequent: str | Column,
                    freq_union: str | Column, freq_antecedent: str | Column) -> Column:
    """``[a] => [b] \\t 0.75 `` with the single trailing space of the printed form."""
    return F.concat(bracketed(antecedent), F.lit(" => "), bracketed(consequent), F.lit(" \t "),
                    ratio_two_decimals(freq_union, freq_antecedent), F.lit(" "))
