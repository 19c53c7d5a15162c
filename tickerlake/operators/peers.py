"""The symbols whose prices move most closely with a symbol's own.

Every pair of symbols has to be compared, so the work is laid out as blocks of a
matrix.  A hash deals the symbols to blocks, and a block with all its histories is
one row.  The blocks are saved once and paired by a cross join, which reads them
where they lie, so what is shuffled and written grows with the number of symbols and
not with the number of pairs.  A task compares two blocks with a few matrix
products, and each symbol leaves at most `k` rows per block.  A symbol's history is
bounded by the calendar.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.session import checkpoint_root

BLOCK = 512
# Below this share of the sum of squares, a variance may be nothing but rounding.
DOUBTFUL = 1e-6


def log_returns(prices: DataFrame) -> DataFrame:
    """(symbol, recorded_date, log_return) against the symbol's usable price before; first days are left out."""
    value = F.col("value")
    before = F.lag("value").over(Window.partitionBy("symbol").orderBy("recorded_date"))
    return (
        prices.where((value > 0) & (value < float("inf")))
        .select("symbol", "recorded_date", F.ln(value / before).alias("log_return"))
        .where("log_return IS NOT NULL")
    )


def correlations(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pearson correlation of every row of `left` with every row of `right`, and the days both have.

    A missing return is NaN.  Where either side never changes on the common days,
    the correlation is NaN.
    """

    def parts(returns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        held = (~np.isnan(returns)).astype(float)
        mean = np.nansum(returns, axis=1) / np.maximum(held.sum(axis=1), 1)
        return np.where(held > 0, returns - mean[:, None], 0.0), held

    (x, in_x), (y, in_y) = parts(left), parts(right)
    days = in_x @ in_y.T
    sum_x, sum_y = x @ in_y.T, in_x @ y.T
    squares_x, squares_y = days * (x**2 @ in_y.T), days * (in_x @ (y**2).T)
    spread_x, spread_y = squares_x - sum_x**2, squares_y - sum_y**2
    doubtful = (spread_x <= DOUBTFUL * squares_x) | (spread_y <= DOUBTFUL * squares_y)
    with np.errstate(divide="ignore", invalid="ignore"):
        found = (days * (x @ y.T) - sum_x * sum_y) / np.sqrt(spread_x * spread_y)
    for i, j in np.argwhere(doubtful):
        both = (in_x[i] * in_y[j]) > 0
        a, b = left[i, both], right[j, both]
        found[i, j] = np.nan
        if len(a) and np.ptp(a) > 0 and np.ptp(b) > 0:
            a, b = a - a.mean(), b - b.mean()
            found[i, j] = (a @ b) / np.sqrt((a @ a) * (b @ b))
    return np.clip(found, -1, 1), days.astype(np.int64)


def compare_blocks(k: int, min_days: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function that gives each symbol of two blocks its `k` closest symbols in the other block."""

    def best(names: np.ndarray, others: np.ndarray, found: np.ndarray, days: np.ndarray) -> list[tuple]:
        rows = []
        for name, values, common in zip(names, found, days):
            usable = np.flatnonzero(~np.isnan(values) & (common >= min_days))
            # Names are sorted, so a stable sort leaves equal correlations in the order of their names.
            chosen = usable[np.argsort(-values[usable], kind="stable")[:k]]
            rows += [(name, others[j], float(values[j]), int(common[j])) for j in chosen]
        return rows

    def compare(first: pa.Table, second: pa.Table, same: bool) -> list[tuple]:
        sides = [side.sort_by("symbol").combine_chunks() for side in (first, second)]
        names = [np.array(side["symbol"].to_pylist(), object) for side in sides]
        dates = [side["dates"].combine_chunks() for side in sides]
        dated = [held.flatten().cast(pa.int32()).to_numpy() for held in dates]
        days = np.unique(np.concatenate(dated))
        returns = [np.full((len(side), len(days)), np.nan) for side in sides]
        for matrix, side, held, on in zip(returns, sides, dates, dated):
            row = np.repeat(np.arange(len(side)), held.value_lengths().to_numpy())
            matrix[row, np.searchsorted(days, on)] = side["returns"].combine_chunks().flatten().to_numpy()
        found, common = correlations(*returns)
        found = np.round(found, 6) + 0.0  # no negative zero
        if same:
            # One value for both sides of a pair, and none for a symbol with itself.
            found = np.triu(found, 1) + np.triu(found, 1).T
            np.fill_diagonal(found, np.nan)
            return best(*names, found, common)
        return best(*names, found, common) + best(*reversed(names), found.T, common.T)

    def compare_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.string(), pa.string(), pa.float64(), pa.int64()]
        for batch in batches:
            for i in range(batch.num_rows):
                first, second = (pa.Table.from_struct_array(batch[side][i].values) for side in ("first", "second"))
                columns = list(zip(*compare(first, second, batch["same"][i].as_py()))) or [[]] * 4
                yield pa.record_batch(
                    [pa.array(c, t) for c, t in zip(columns, types)], names=["symbol", "peer", "correlation", "days"]
                )

    return compare_all


def symbol_peers(prices: DataFrame, *, k: int = 5, min_days: int = 60) -> DataFrame:
    """Per symbol, the `k` others whose daily log returns correlate most with its own.

    Prices that are not finite numbers above 0 do not count.  A pair counts if
    both have a return on at least `min_days` common dates and neither stands
    still on them.  Correlations are rounded to 6 decimals, and equal ones rank by
    symbol.  A symbol without such a partner has no row.
    """
    returns = log_returns(prices.where("symbol IS NOT NULL"))
    symbols = prices.agg(F.count_distinct("symbol")).first()[0]
    blocks = max(1, -(-symbols // BLOCK))
    block = F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int")
    history = (
        returns.groupBy("symbol")
        .agg(F.collect_list(F.struct("recorded_date", "log_return")).alias("days"))
        .select("symbol", F.col("days.recorded_date").alias("dates"), F.col("days.log_return").alias("returns"))
    )
    checkpoint_root(prices.sparkSession)
    held = (
        history.groupBy(block.alias("block"))
        .agg(F.collect_list(F.struct("symbol", "dates", "returns")).alias("members"))
        .coalesce(blocks)
        .checkpoint()
    )
    first, second = held.toDF("block", "first"), held.toDF("other", "second")
    best = (
        first.join(second, F.col("block") <= F.col("other"))
        .select("first", "second", (F.col("block") == F.col("other")).alias("same"))
        .mapInArrow(compare_blocks(k, min_days), "symbol string, peer string, correlation double, days long")
    )
    order = Window.partitionBy("symbol").orderBy(F.desc("correlation"), "peer")
    return best.select("symbol", F.row_number().over(order).alias("rank"), "peer", "correlation", "days").where(F.col("rank") <= k)
