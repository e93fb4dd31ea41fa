"""Running folds over array columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements that are gathered before they join the result. Appending copies an
#: array, so one long array would take time in its square.
BLOCK = 256


def running(
    items: Column, first: Column, step: Callable[[Column, Column], Column],
    keep: Callable[[Column, Column], Column], kind: str,
) -> Column:
    """An array with ``keep(state, item)`` for each item, where the state
    begins as ``first`` and ``step(state, item)`` is the next one. ``kind`` is
    the SQL type of an element of the result."""

    none, blocks = F.array().cast(f"array<{kind}>"), F.array().cast(f"array<array<{kind}>>")
    pair = lambda state, out: F.struct(state.alias("state"), out.alias("out"))

    def block(state: Column, start: Column) -> Column:
        return F.aggregate(
            F.slice(items, start, F.lit(BLOCK)), pair(state, none),
            lambda a, x: pair(step(a["state"], x), F.array_append(a["out"], keep(a["state"], x))))

    def outer(a: Column, start: Column) -> Column:
        done = F.transform(F.array(block(a["state"], start)), lambda b: pair(
            b["state"], F.array_append(a["out"], b["out"])))
        return F.get(done, F.lit(0))

    starts = F.when(F.size(items) > 0, F.sequence(F.lit(1), F.size(items), F.lit(BLOCK)))
    return F.coalesce(
        F.aggregate(starts, pair(first, blocks), outer, lambda a: F.flatten(a["out"])), none)
