"""Expected sales of an item at a place, learned from how earlier years foretold the year after them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SIGNS = ("own", "share")


def _signs(pairs: DataFrame, sales: DataFrame, years: int, place: str, item: str) -> DataFrame:
    """``pairs`` with ``own``, their own yearly average, and ``share``, the item's yearly average times the place's part of all sales."""
    sold = sales.groupBy(place, item).agg((F.sum("quantity") / years).alias("own"))
    by_item = sales.groupBy(item).agg((F.sum("quantity") / years).alias("_item"))
    by_place = sales.groupBy(place).agg(F.sum("quantity").alias("_place"))
    part = F.try_divide(F.col("_place"), by_place.agg(F.sum("_place")).scalar())
    rated = pairs.join(sold, [place, item], "left").join(by_item, item, "left").join(by_place.select(place, part.alias("_part")), place, "left")
    return rated.select(place, item, F.coalesce("own", F.lit(0.0)).alias("own"), F.coalesce(F.col("_item") * F.col("_part"), F.lit(0.0)).alias("share"))


def forecast_demand(sales: DataFrame, stocked: DataFrame, year: int, place: str = "shop_id", item: str = "isbn") -> DataFrame:
    """``place``, ``item`` and ``prediction``, the quantity expected in ``year``, for all pairs stocked or sold before it.

    ``sales`` has ``place``, ``item``, ``year`` and ``quantity``; rows from ``year`` on are not used.
    Few pairs sell often enough for their own average to say much, so it is weighed
    against what the item sells everywhere and the place sells of everything.  The two
    weights are those that would have foretold the last year before ``year`` best from the
    years before that; with a single year of sales the second sign counts alone.  Only five
    sums reach the driver.  Null quantities count as none; no prediction is null or below 0.
    Without sales before ``year`` it raises a ValueError.
    """
    past = sales.where(F.col("year") < year)
    years = sorted(r[0] for r in past.select("year").distinct().collect())
    if not years:
        raise ValueError(f"no sales before {year} to learn from")
    pairs = lambda seen: stocked.select(place, item).union(seen.select(place, item)).distinct()

    weights = np.array([0.0, 1.0])
    if len(years) > 1:
        before, last = past.where(F.col("year") < years[-1]), past.where(F.col("year") == years[-1])
        came = last.groupBy(place, item).agg(F.sum("quantity").alias("came"))
        known = _signs(pairs(before), before, len(years) - 1, place, item).join(came, [place, item], "left").fillna(0, ["came"])
        products = [F.sum(F.col(a) * F.col(b)) for a, b in (("own", "own"), ("own", "share"), ("share", "share"), ("own", "came"), ("share", "came"))]
        oo, os, ss, oc, sc = (float(v or 0) for v in known.agg(*products).first())
        if ss > 0:
            weights = np.linalg.lstsq(np.array([[oo, os], [os, ss]]), np.array([oc, sc]), rcond=None)[0]
    expected = sum(F.col(s) * float(w) for s, w in zip(SIGNS, weights))
    return _signs(pairs(past), past, len(years), place, item).select(place, item, F.greatest(expected, F.lit(0.0)).alias("prediction"))
