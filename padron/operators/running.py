"""Totals along an order, for groups that may hold a large share of all rows.

A window runs each of its groups in one task. ``running_totals`` cuts large groups into slices of their
order at approximate quantiles, takes the totals within each slice, and adds what all earlier slices
hold, which is one row per slice. ``last_before`` builds an as-of join on it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from padron.operators.joins import HotKeys, find_hot_keys

_SLICE, _CUTS, _STEP, _KEY = "_slice", "_cuts", "_step", "_slice_key"


def _with_slices(rows: DataFrame, key: str, at: str, hot: HotKeys) -> DataFrame:
    """``rows`` with the number of each row's slice, in the order of ``at``; 0 for keys that are not hot."""
    most = max(hot.values())
    quantiles = F.array(*[F.lit(i / most) for i in range(1, most)])
    # A key that needs fewer slices than another takes only every so many of the cuts.
    step = F.coalesce(*[F.when(F.col(_KEY) == value, most // n) for value, n in hot.items()])
    cuts = rows.where(F.col(key).isin(list(hot))).groupBy(F.col(key).alias(_KEY)).agg(F.percentile_approx(at, quantiles).alias(_CUTS))
    cuts = cuts.withColumn(_STEP, step).select(_KEY, F.filter(_CUTS, lambda _, i: (i + 1) % F.col(_STEP) == 0).alias(_CUTS))
    passed = F.when(F.col(at).isNull(), F.size(_CUTS)).otherwise(F.size(F.filter(_CUTS, lambda cut: cut < F.col(at))))
    # One row per hot key, of which there are a few per shuffle partition at most.
    joined = rows.join(F.broadcast(cuts), F.col(key) == F.col(_KEY), "left")
    return joined.withColumn(_SLICE, F.when(F.col(_CUTS).isNull(), 0).otherwise(passed)).drop(_KEY, _CUTS)


def running_totals(
    rows: DataFrame, key: str, at: str, then: Sequence[str] = (), *,
    sums: dict[str, Column] | None = None, maxima: dict[str, Column] | None = None, own: bool = True, hot: HotKeys | None = None,
) -> DataFrame:
    """``rows`` with a column for each of ``sums`` and ``maxima``: the total over all rows of the same key
    up to this one (with ``own=False``: before it) in the order of ``at``, NULL last, and ``then``.

    Totals of no rows, or of NULLs alone, are NULL. ``hot`` has the keys to cut and into how many slices;
    rows with equal ``key`` and ``at`` stay in one task. ``rows`` is read again for each step if there are
    any, so it should be cheap to read.
    """
    totals = [(name, F.sum, column) for name, column in (sums or {}).items()]
    totals += [(name, F.max, column) for name, column in (maxima or {}).items()]
    order = [F.col(at).asc_nulls_last(), *then]
    if hot:
        rows = _with_slices(rows, key, at, hot)
    before = Window.partitionBy(key, *([_SLICE] if hot else [])).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0 if own else -1)
    found = rows.select("*", *[total(column).over(before).alias(name) for name, total, column in totals])
    if not hot:
        return found
    slices = rows.where(F.col(key).isin(list(hot))).groupBy(F.col(key).alias(_KEY), F.col(_SLICE).alias(_CUTS))
    earlier = Window.partitionBy(_KEY).orderBy(_CUTS).rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.agg(*[total(column).alias(f"_{name}") for name, total, column in totals])
    carried = carried.select(_KEY, _CUTS, *[total(f"_{name}").over(earlier).alias(f"_{name}") for name, total, _ in totals])
    # One row per slice, and slices are as few as hot keys are.
    joined = found.join(F.broadcast(carried), (F.col(key) == F.col(_KEY)) & (F.col(_SLICE) == F.col(_CUTS)), "left")
    for name, total, _ in totals:
        both = F.greatest(name, f"_{name}") if total is F.max else F.coalesce(F.col(name) + F.col(f"_{name}"), name, f"_{name}")
        joined = joined.withColumn(name, both).drop(f"_{name}")
    return joined.drop(_KEY, _CUTS, _SLICE)


def last_before(left: DataFrame, right: DataFrame, key: str, at: str, found: str = "last") -> DataFrame:
    """Every row of ``left`` with the latest row of ``right`` that has the same ``key`` and an earlier
    ``at``, as a struct ``found`` of all its columns but ``key``; NULL if there is none.

    Of several such rows at the latest instant, the one with the highest other columns counts, in their
    order. Rows of ``right`` without key or time never count. Keys with very many rows are spread over
    tasks by time.
    """
    known = F.col(key).isNotNull() & F.col(at).isNotNull()
    others = [c for c in right.columns if c not in (key, at)]
    candidates = right.where(known).select(key, at, F.struct(at, *others).alias(found), F.lit(1).alias("_side"))
    # At one instant the rows of the left side come first, so they don't see those of the right side.
    points = left.where(known).withColumn("_side", F.lit(0)).unionByName(candidates, allowMissingColumns=True)
    hot = find_hot_keys(points, [key])[key]
    # The latest candidate is the greatest, as its time comes first in the struct.
    passed = running_totals(points.withColumnRenamed(found, "_candidate"), key, at, ["_side"], maxima={found: F.col("_candidate")}, hot=hot)
    rest = left.where(~known)
    return passed.where("_side = 0").drop("_side", "_candidate").unionByName(rest, allowMissingColumns=True)
