"""Column expressions that turn raw basket text into item tokens and baskets.

A basket export line separates items with single spaces. The mining jobs
read it the way a JVM ``String.split(" ")`` does: trailing empty tokens are
dropped, leading and inner ones are kept, an empty line is one empty token
and a line of only spaces has no token at all. Only the space character
separates; tabs and other white space stay inside tokens, and no case folding
or Unicode normalisation is applied.

Everything here is a plain Catalyst expression, so it runs inside
whole-stage code generation with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EMPTY_STRING_ARRAY = "CAST(array() AS array<string>)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_tokens(value: str | Column) -> Column:
    """Tokens of a line split on single spaces, trailing empty tokens dropped.

    ``''`` gives ``['']``, ``'   '`` gives ``[]``, ``' a'`` gives ``['', 'a']``
    and ``'a  b'`` gives ``['a', '', 'b']``. Repeats are kept in order.
    """
    v = _col(value)
    trimmed = F.rtrim(v)
    return (
        F.when(v == "", F.array(F.lit("")))
        .when(trimmed == "", F.expr(EMPTY_STRING_ARRAY))
        .otherwise(F.split(trimmed, " ", -1))
    )


def basket_items(tokens: str | Column) -> Column:
    """The basket of a token list: distinct non-empty tokens, ascending by code point.

    Spark compares strings as UTF-8 bytes, which orders them by code point.
    """
    return F.array_sort(F.array_distinct(F.array_remove(_col(tokens), "")))


def clean_basket(value: str | Column) -> Column:
    """Split a raw line and reduce it to a sorted basket of distinct items."""
    return basket_items(split_tokens(value))


def has_repeated_token(tokens: str | Column) -> Column:
    t = _col(tokens)
    return F.size(t) > F.size(F.array_distinct(t))


def has_empty_token(tokens: str | Column) -> Column:
    return F.array_contains(_col(tokens), "")


def has_nonempty_token(tokens: str | Column) -> Column:
    return F.exists(_col(tokens), lambda t: t != "")
