"""Column expressions over the elements of one array."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def runs(items: Column, key: Callable[[Column], Column], use: Callable[[Column], Column]) -> Column:
    """``use(run)`` for each run of elements with one key in a sorted array, in time proportional to its length."""

    def cut(held: Column) -> Column:
        places = F.filter(
            F.sequence(F.lit(0), F.size(held) - 1),
            lambda i: (i == 0) | (key(F.get(held, i)) != key(F.get(held, i - 1))),
        )

        def pieces(starts: Column) -> Column:
            end = lambda n: F.coalesce(F.get(starts, n + 1), F.size(held))
            return F.transform(starts, lambda at, n: use(F.slice(held, at + 1, end(n) - at)))

        return bind(places, pieces)

    return bind(items, lambda held: F.when(F.size(held) > 0, cut(held)))


def counted(items: Column, name: str = "item") -> Column:
    """The distinct elements of an array and how often each occurs: ``array<struct<item, n int>>``; null if empty."""
    return runs(F.sort_array(items), lambda x: x, lambda run: F.struct(run[0].alias(name), F.size(run).alias("n")))
