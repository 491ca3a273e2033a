"""Demand forecasts: a level for each product, times what a calendar month usually sells.

The months before the cutoff are reduced to one short row for each product. A level is fitted to each
of these rows, in parallel. How it is fitted (a mean, a median or a trimmed mean, over more or
fewer months) is chosen by a backtest: every way forecasts each month of the last year from the months
before it, and the one with the smallest total error is used.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import checkpointed

#: Months that a forecast looks back; whole years, so that every calendar month counts equally.
HISTORY = 36
BACKTEST = 12


def _trimmed_mean(units: np.ndarray) -> np.ndarray:
    """The mean without the highest and the lowest tenth, where bulk orders and returns are."""
    cut = units.shape[1] // 10
    return np.sort(units, 1)[:, cut:units.shape[1] - cut].mean(1)


LEVELS: dict[str, Callable[[np.ndarray], np.ndarray]] = {
    f"{name}_{months}": lambda units, fit=fit, months=months: fit(units[:, -months:])
    for months in (12, 24, 36)
    for name, fit in (("mean", lambda u: u.mean(1)), ("median", lambda u: np.median(u, 1)), ("trimmed", _trimmed_mean))
}


def monthly_units(sales: DataFrame, products: DataFrame, cutoff: dt.date) -> DataFrame:
    """``product_id, units``: the units sold in each of the ``HISTORY`` months before the cutoff, the
    oldest first, for every product."""
    first = F.add_months(F.lit(cutoff), -HISTORY)
    month = F.months_between(F.trunc("purchase_date", "month"), first).cast("int")
    sold = (sales.where((F.col("purchase_date") >= first) & (F.col("purchase_date") < F.lit(cutoff)))
            .groupBy("product_id", month.alias("month")).agg(F.coalesce(F.sum("quantity_purchased"), F.lit(0)).alias("units"))
            .groupBy("product_id").agg(F.map_from_entries(F.collect_list(F.struct("month", "units"))).alias("sold")))
    every = F.sequence(F.lit(0), F.lit(HISTORY - 1))
    return products.select("product_id").join(sold, "product_id", "left").select(
        "product_id", F.transform(every, lambda m: F.coalesce(F.try_element_at("sold", m), F.lit(0)).cast("double")).alias("units"))


def _seasons(history: DataFrame) -> np.ndarray:
    """What share of an average month each calendar month sells, from the one before ``HISTORY`` on."""
    totals = history.agg(*(F.sum(F.col("units")[month]) for month in range(HISTORY))).first()
    years = np.array([total or 0 for total in totals], float).reshape(-1, 12)
    years = years[years.sum(1) > 0]
    shares = (years / years.mean(1, keepdims=True)).mean(0) if len(years) else np.ones(12)
    return np.maximum(shares, 0.01)


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("units").flatten().to_numpy(zero_copy_only=False).reshape(-1, HISTORY)


def _best_level(history: DataFrame, seasons: np.ndarray) -> str:
    """The way to fit levels whose forecasts of the last year were least wrong in total."""
    def errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = _matrix(batch)
            level = units / np.tile(seasons, HISTORY // 12)
            wrong = [sum(np.abs(np.maximum(fit(level[:, :month]), 0) * seasons[month % 12] - units[:, month]).sum()
                         for month in range(HISTORY - BACKTEST, HISTORY)) for fit in LEVELS.values()]
            yield pa.RecordBatch.from_arrays([pa.array([w], pa.float64()) for w in wrong], list(LEVELS))

    totals = history.mapInArrow(errors, ", ".join(f"{name} double" for name in LEVELS)).agg(
        *(F.round(F.sum(name), 3).alias(name) for name in LEVELS)).first()
    return min(LEVELS, key=lambda name: totals[name] or 0)


def product_demand_forecast(sales: DataFrame, products: DataFrame, cutoff: dt.date, months: int = 3) -> DataFrame:
    """``product_id, forecast_month, forecast_units`` for every product and each of the ``months``
    from ``cutoff``, the first day of a month.

    Only sales dated before the cutoff are read. Products that never sold are forecast 0. Sales
    without a date are left out, and a null quantity adds nothing.
    """
    history = checkpointed(monthly_units(sales, products, cutoff))
    seasons = _seasons(history)
    fit = LEVELS[_best_level(history, seasons)]

    def forecast(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            level = np.maximum(fit(_matrix(batch) / np.tile(seasons, HISTORY // 12)), 0)
            units = level[:, None] * seasons[np.arange(months) % 12]
            yield pa.RecordBatch.from_arrays([batch.column("product_id"), pa.array(list(units), pa.list_(pa.float64()))],
                                             ["product_id", "units"])

    return history.mapInArrow(forecast, "product_id bigint, units array<double>").select(
        "product_id", F.posexplode("units").alias("ahead", "forecast_units")).select(
        "product_id", F.add_months(F.lit(cutoff), F.col("ahead")).alias("forecast_month"), "forecast_units")
