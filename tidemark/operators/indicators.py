"""Per-ticker technical indicators over daily bars, as Spark window expressions.

All windows are ``partitionBy(ticker).orderBy(date)`` with row frames (windows count bars, not
calendar days), so the whole computation needs one exchange by ticker. A ticker's series holds
at most one bar per trading day (the bars are deduplicated before this step), so the task that
owns a ticker holds a bounded series however many times its prices were downloaded.

Exponential averages use the normalised ("adjusted") form: with decay ``r``,
``D(x)[i] = sum_{k<=i} r^(i-k) x[k]`` and ``ema[i] = D(x)[i] / D(1)[i]``. A null adds nothing to
either sum but still ages older rows. ``D`` is computed in blocks of ``B`` rows so that the
factors ``r^(-j)`` stay finite on series of any length (see ``discounted_sums``). A row that adds
nothing ages both sums alike and leaves their quotient as it was, so quotients are taken only where
a row adds something, which no older block can then outweigh, and are carried forward from there.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark import settings

# Terms weighted below this relative factor are dropped by the blocked sums.
NEGLIGIBLE_WEIGHT = 1e-17


def series_window(key: str = "ticker", order: str = "date") -> Window:
    return Window.partitionBy(key).orderBy(order)


def block_size(decays: Sequence[float]) -> int:
    """Rows per block: old blocks weigh less than ``NEGLIGIBLE_WEIGHT`` and ``r^-B`` is finite."""
    live = [r for r in decays if 0.0 < r < 1.0]
    if not live:
        return 1
    b = max(math.ceil(math.log(NEGLIGIBLE_WEIGHT) / math.log(r)) for r in live)
    if min(live) ** -b > 1e250:
        raise ValueError("spans too far apart for one block size; compute them separately")
    return b


def decay(span: float) -> float:
    """Decay per row of an exponential mean with the given span: ``1 - 2 / (span + 1)``."""
    return 1.0 - 2.0 / (span + 1.0)


def with_block_index(df: DataFrame, w: Window, b: int, key: str = "ticker") -> DataFrame:
    """Add the 0-based row index ``_i``, its block ``_blk`` and the position ``_j`` in the block."""
    return (
        df.withColumn("_i", F.row_number().over(w) - 1)
        .withColumn("_blk", F.floor(F.col("_i") / b))
        .withColumn("_j", (F.col("_i") % b).cast("int"))
    )


def discounted_sums(df: DataFrame, terms: dict[str, tuple[Column, float]], w: Window, b: int,
                    key: str = "ticker", order: str = "date") -> DataFrame:
    """Add one column ``name = D(x)`` per entry ``name: (x, r)``; needs ``with_block_index``.

    Within block ``blk`` the local sum ``r^j * sum_{j' <= j} x * r^(-j')`` is a running sum in
    the window ``(ticker, blk)``; it shares the ticker exchange (hash partitioning on the ticker
    satisfies the finer clustering) and only adds a local sort. The previous block's final
    local sum carries over with weight ``r^(j+1)``; contributions from earlier blocks weigh less
    than ``r^B`` and are dropped.
    """
    wb = (Window.partitionBy(key, "_blk").orderBy(order)
          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # All local sums share one window operator, and all carries another: each step is a
    # single select, so the optimizer keeps one sort per window specification.
    local = []
    for name, (x, r) in terms.items():
        if r == 0.0:
            local.append(F.coalesce(x, F.lit(0.0)).alias(f"_loc_{name}"))
        else:
            scaled = F.coalesce(x, F.lit(0.0)) * F.pow(F.lit(r), -F.col("_j"))
            local.append((F.pow(F.lit(r), F.col("_j")) * F.sum(scaled).over(wb)).alias(f"_loc_{name}"))
    df = df.select("*", *local)
    wc = w.rowsBetween(Window.unboundedPreceding, -1)
    carried = []
    for name, (x, r) in terms.items():
        if r == 0.0:
            carried.append(F.col(f"_loc_{name}").alias(name))
            continue
        carry = F.last(F.when(F.col("_j") == b - 1, F.col(f"_loc_{name}")), ignorenulls=True).over(wc)
        carried.append((F.col(f"_loc_{name}")
                        + F.pow(F.lit(r), F.col("_j") + 1) * F.coalesce(carry, F.lit(0.0))).alias(name))
    df = df.select("*", *carried)
    return df.drop(*[f"_loc_{n}" for n in terms])


def compute_indicators(
    bars: DataFrame,
    sma_lengths: Sequence[int] = settings.SMA_LENGTHS,
    ema_spans: Sequence[int] = settings.EMA_SPANS,
    rsi_length: int = settings.RSI_LENGTH,
    volume_sma_length: int = settings.VOLUME_SMA_LENGTH,
    key: str = "ticker",
    order: str = "date",
) -> DataFrame:
    """Add ``sma_N``, ``ema_N``, ``rsi_N``, ``daily_return`` and ``volume_sma_N`` to every bar.

    * ``sma_N``: mean close of the last N rows including this one; null when fewer rows exist
      or any close in the frame is null. Closes are summed as decimals, then divided as double.
    * ``volume_sma_N``: the same over volume.
    * ``ema_N``: normalised exponential mean of close with ``r = 1 - 2/(N+1)``; null while no
      close exists.
    * ``rsi_N``: ``d = close - previous close``; ``G`` and ``L`` are normalised exponential means
      with ``r = (N-1)/N`` of ``max(d, 0)`` and ``max(-d, 0)``; ``rsi = 100 G / (G + L)``, null
      before N non-null differences and when ``G + L = 0``.
    * ``daily_return``: ``close / previous close - 1``; null when either is null or the previous
      close is 0.
    """
    w = series_window(key, order)
    close_d = F.col("close").cast("double")
    prev = F.lag("close").over(w).cast("double")
    df = bars.withColumn("_prev_close", prev)
    diff = close_d - F.col("_prev_close")

    out = df
    for n in sma_lengths:
        f = w.rowsBetween(1 - n, 0)
        out = out.withColumn(
            f"sma_{n}",
            F.when(F.count("close").over(f) == n, F.sum("close").over(f).cast("double") / n),
        )
    fv = w.rowsBetween(1 - volume_sma_length, 0)
    out = out.withColumn(
        f"volume_sma_{volume_sma_length}",
        F.when(F.count("volume").over(fv) == volume_sma_length,
               F.sum("volume").over(fv).cast("double") / volume_sma_length),
    )
    out = out.withColumn(
        "daily_return",
        F.when(F.col("_prev_close") != 0, F.try_divide(close_d, F.col("_prev_close")) - 1.0),
    )
    out = out.withColumn("_d", diff).withColumn(
        "_nd", F.count("_d").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )

    rr = (rsi_length - 1.0) / rsi_length
    terms: dict[str, tuple[Column, float]] = {}
    for s in ema_spans:
        r = decay(s)
        terms[f"_num_ema_{s}"] = (close_d, r)
        terms[f"_den_ema_{s}"] = (F.when(F.col("close").isNotNull(), F.lit(1.0)), r)
    terms["_gain"] = (F.greatest(F.col("_d"), F.lit(0.0)), rr)
    terms["_loss"] = (F.greatest(-F.col("_d"), F.lit(0.0)), rr)
    b = block_size([r for _, r in terms.values()])

    out = with_block_index(out, w, b, key)
    out = discounted_sums(out, terms, w, b, key, order)
    so_far = w.rowsBetween(Window.unboundedPreceding, 0)
    for s in ema_spans:
        mean = F.try_divide(F.col(f"_num_ema_{s}"), F.col(f"_den_ema_{s}"))
        changed = F.when(F.col("close").isNotNull(), mean)
        out = out.withColumn(f"ema_{s}", F.last(changed, ignorenulls=True).over(so_far))
    share = F.when(F.col("_d") != 0, F.lit(100.0) * (F.col("_gain") / (F.col("_gain") + F.col("_loss"))))
    out = out.withColumn(
        f"rsi_{rsi_length}",
        F.when(F.col("_nd") >= rsi_length, F.last(share, ignorenulls=True).over(so_far)),
    )
    helpers = ["_prev_close", "_d", "_nd", "_i", "_blk", "_j", "_gain", "_loss"]
    helpers += [f"_num_ema_{s}" for s in ema_spans] + [f"_den_ema_{s}" for s in ema_spans]
    return out.drop(*helpers)


def next_day_labels(df: DataFrame, key: str = "ticker", order: str = "date",
                    offset: int = 1) -> DataFrame:
    """Add ``next_close``, ``next_day_return`` and ``next_day_up`` from the ticker's next row.

    ``next_day_return = (next_close - close) / close`` in doubles, null when either close is
    null or the close is 0; ``next_day_up`` is strictly positive return, so a flat day is false.
    """
    w = series_window(key, order)
    nxt = F.lead("close", offset).over(w)
    close_d = F.col("close").cast("double")
    ret = F.when(close_d != 0,
                 F.try_divide(F.col("next_close").cast("double") - close_d, close_d))
    return (
        df.withColumn("next_close", nxt)
        .withColumn("next_day_return", ret)
        .withColumn("next_day_up", F.col("next_day_return") > 0)
    )


def ordered_positions(df: DataFrame, key: str = "ticker", order: str = "date") -> DataFrame:
    """Add ``position`` (1 for the earliest row of the key) and ``n_rows`` (rows of the key)."""
    w = series_window(key, order)
    return (
        df.withColumn("position", F.row_number().over(w).cast("bigint"))
        .withColumn("n_rows", F.count(F.lit(1)).over(Window.partitionBy(key)).cast("bigint"))
    )
