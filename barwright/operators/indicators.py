"""Chart indicators of daily closes.

Exponential averages depend on all earlier values, which window functions can't
express, so each series is worked out as one array.  A de-duplicated series is
bounded by its calendar.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INDICATORS = ("sma_50", "sma_200", "macd", "macd_signal", "rsi_14", "band_low", "band_high")


def _trailing(values: np.ndarray, size: int, figure) -> np.ndarray:
    """``figure`` of the last ``size`` values at each place, NaN until there are that many."""
    out = np.full(len(values), np.nan)
    if len(values) >= size:
        out[size - 1:] = figure(np.lib.stride_tricks.sliding_window_view(values, size), axis=1)
    return out


def _smoothed(values: np.ndarray, step: float) -> np.ndarray:
    """Starts at the first value, then moves towards each new one by ``step`` of the distance."""
    return pd.Series(values).ewm(alpha=step, adjust=False).mean().to_numpy()


def _ema(values: np.ndarray, size: int) -> np.ndarray:
    return _smoothed(values, 2 / (size + 1))


def _relative_strength(closes: np.ndarray, size: int = 14) -> np.ndarray:
    """Average gain as a share of average gain and loss, in percent; 50 where nothing moved."""
    out, changes = np.full(len(closes), np.nan), np.diff(closes)
    if len(changes) >= size:
        gain, loss = (_smoothed(np.append(moves[:size].mean(), moves[size:]), 1 / size)
                      for moves in (np.maximum(changes, 0), np.maximum(-changes, 0)))
        moved = gain + loss
        out[size:] = np.where(moved > 0, 100 * gain / np.where(moved > 0, moved, 1), 50)
    return out


def _chart(series: pa.Table) -> pa.Table:
    series = series.sort_by("date")
    closes = series.column("close").to_numpy()
    macd = _ema(closes, 12) - _ema(closes, 26)
    middle, width = _trailing(closes, 20, np.mean), 2 * _trailing(closes, 20, np.std)
    figures = [_trailing(closes, 50, np.mean), _trailing(closes, 200, np.mean), macd, _ema(macd, 9), _relative_strength(closes),
               middle - width, middle + width]
    for name, values in zip(INDICATORS, figures):
        series = series.append_column(name, pa.array(values, mask=np.isnan(values)))
    return series


def technical_indicators(bars: DataFrame) -> DataFrame:
    """Moving averages, MACD with its signal, relative strength and Bollinger bands for every bar with a close above 0.

    ``bars`` holds one row per symbol and date, on one price basis.  Other bars
    are skipped, never filled.  Averages, bands and ``rsi_14`` are null until
    enough closes exist.
    """
    rows = bars.where(F.col("close") > 0).where(~F.isnan("close")).select("symbol", "date", "close")
    figures = ", ".join(f"{name} double" for name in INDICATORS)
    return rows.groupBy("symbol").applyInArrow(_chart, f"symbol string, date date, close double, {figures}")
