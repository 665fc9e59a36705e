"""Rolling features over ordered per-key series.

All features are defined over the last ``n`` *rows* of a key (this row included) and
never look at later rows.  A window that holds a null or NaN gives null, and so does a
window that is not full yet (warm-up).

* ``sma``      - mean of the window.
* ``ema``      - alpha = 2 / (n + 1); seeded on the n-th valid row of a run by the mean of
                 the run's first n values, then ``alpha * x + (1 - alpha) * previous``.
                 A null or NaN ends the run and starts a new warm-up.
* ``entropy``  - ``-sum p ln p`` over ``bins`` equal-width bins spanning the window's
                 min and max (last bin closed); 0 when all values are equal.
* ``skewness`` - sample-adjusted skewness ``g1 * sqrt(n (n - 1)) / (n - 2)``; null when
                 the window has no spread.
* ``rolling_sum`` - sum of the window.

Every feature is computed in one pass over blocked series (:mod:`tidewater.operators.series`):
the window functions run JVM-side over ``partitionBy(key, block)``; the recursive EMA
runs in a grouped Arrow function over the same partitions, so no extra shuffle is
needed.  Block context is long enough for the EMA memory to decay below double
precision, which makes blocked EMA values equal the whole-series recursion.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators.series import BLOCK, IDX, blocked, own_rows, sequence_index

KINDS = ("sma", "ema", "entropy", "skewness", "rolling_sum")


@dataclass(frozen=True)
class Feature:
    """A named rolling feature: ``kind`` of ``column`` over ``n`` rows."""

    name: str
    kind: str
    column: str
    n: int
    bins: int = 10

    def __post_init__(self):
        if self.kind not in KINDS:
            raise ValueError(f"unknown feature kind {self.kind!r}")
        if self.n < 1:
            raise ValueError("n must be positive")

    @property
    def reach(self) -> int:
        """Rows before the current one that the feature depends on (to double precision)."""
        if self.kind == "ema":
            return max(self.n - 1, ema_memory(self.n))
        return self.n - 1


def sma(column: str, n: int, name: str | None = None) -> Feature:
    return Feature(name or f"{column}_sma_{n}", "sma", column, n)


def ema(column: str, n: int, name: str | None = None) -> Feature:
    return Feature(name or f"{column}_ema_{n}", "ema", column, n)


def entropy(column: str, n: int, bins: int = 10, name: str | None = None) -> Feature:
    return Feature(name or f"{column}_entropy_{n}", "entropy", column, n, bins)


def skewness(column: str, n: int, name: str | None = None) -> Feature:
    return Feature(name or f"{column}_skewness_{n}", "skewness", column, n)


def rolling_sum(column: str, n: int, name: str | None = None) -> Feature:
    return Feature(name or f"{column}_sum_{n}", "rolling_sum", column, n)


def ema_memory(n: int) -> int:
    """Rows after which an EMA's dependence on older state is below 1e-18 of its size."""
    if n <= 1:  # the average is the value itself
        return 1
    decay = 1.0 - 2.0 / (n + 1.0)
    return int(math.ceil(math.log(1e-18) / math.log(decay)))


def _valid(c: str) -> Column:
    x = F.col(c)
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def _window_exprs(f: Feature, w: Window) -> tuple[dict[str, Column], dict[str, Column]]:
    """First-stage (window) and second-stage (row) expressions for a native feature."""
    frame = w.rowsBetween(1 - f.n, 0)
    full = F.sum(F.when(_valid(f.column), 1).otherwise(0)).over(frame) == F.lit(f.n)
    x = F.col(f.column)
    if f.kind == "sma":
        return {f.name: F.when(full, F.avg(x).over(frame))}, {}
    if f.kind == "rolling_sum":
        return {f.name: F.when(full, F.sum(x).over(frame))}, {}
    if f.kind == "skewness":
        n = float(f.n)
        adj = math.sqrt(n * (n - 1.0)) / (n - 2.0) if f.n > 2 else float("nan")
        return {f.name: F.when(full, F.skewness(x).over(frame) * F.lit(adj))}, {}
    if f.kind == "entropy":
        arr, lo, hi, ok = (f"__{f.name}_{s}" for s in ("arr", "lo", "hi", "ok"))
        first = {
            arr: F.collect_list(x).over(frame),
            lo: F.min(x).over(frame),
            hi: F.max(x).over(frame),
            ok: full,
        }
        second = {f.name: F.when(F.col(ok), _entropy_of(F.col(arr), F.col(lo), F.col(hi), f.bins, f.n))}
        return first, second
    raise ValueError(f.kind)


def _entropy_of(arr: Column, lo: Column, hi: Column, bins: int, n: int) -> Column:
    width = (hi - lo) / F.lit(float(bins))

    def bin_of(v):
        raw = F.floor((v - lo) / width)
        return F.when(hi == lo, F.lit(0)).otherwise(F.least(raw, F.lit(bins - 1)))

    counts = F.transform(
        F.sequence(F.lit(0), F.lit(bins - 1)),
        lambda k: F.size(F.filter(arr, lambda v: bin_of(v) == k)),
    )
    total = F.lit(float(n))
    h = F.aggregate(
        counts, F.lit(0.0),
        lambda acc, c: acc + F.when(c > 0, (c / total) * F.log(c / total)).otherwise(F.lit(0.0)),
    )
    return F.when(hi == lo, F.lit(0.0)).otherwise(-h)


def _ema_table(table, specs: list[Feature]):
    """Append EMA columns to one block (an Arrow table); other columns pass through untouched."""
    import pyarrow as pa
    import pyarrow.compute as pc

    if table.num_rows == 0:
        for f in specs:
            table = table.append_column(f.name, pa.array([], pa.float64()))
        return table
    table = table.take(pc.sort_indices(table, sort_keys=[(IDX, "ascending")]))
    started = table.column(IDX)[0].as_py() == 0
    for f in specs:
        x = pc.fill_null(table.column(f.column).cast(pa.float64()), float("nan")).to_numpy()
        values = ema_values(x, f.n, started=started)
        table = table.append_column(f.name, pa.array(values, mask=np.isnan(values)))
    return table


def ema_values(x: np.ndarray, n: int, started: bool = True) -> np.ndarray:
    """EMA of one ordered series (NaN marks a missing value).

    ``started`` tells whether ``x[0]`` is the first row of the series.  When it is not,
    the series is taken to be mid-run: the state starts at ``x[0]`` and its error decays
    by ``(1 - alpha)`` per row, so after :func:`ema_memory` rows it is below double
    precision.

    A step is linear in the state before it, so many steps in a row are one weighted
    running sum; only runs of finite values and their parts are looped over.
    """
    alpha, keep = 2.0 / (n + 1.0), 1.0 - 2.0 / (n + 1.0)
    # so many steps at once that the weight of the state before them stays above 1e-100
    steps = 1 if n == 1 else max(1, min(1024, int(-230 / math.log(keep))))
    weights = keep ** np.arange(1, steps + 1)
    out = np.full(len(x), np.nan)
    edges = np.flatnonzero(np.diff(np.concatenate(([0], np.isfinite(x).astype(np.int8), [0]))))
    for first, end in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
        if first == 0 and not started:
            prev, at = x[0], 1
        elif end - first < n:
            continue
        else:
            at = first + n
            prev = out[at - 1] = x[first:at].sum() / n
        if n == 1:
            out[at:end] = x[at:end]
            continue
        for start in range(at, end, steps):
            part = x[start:min(end, start + steps)]
            w = weights[:len(part)]
            out[start:start + len(part)] = w * (prev + np.cumsum(alpha * part / w))
            prev = out[start + len(part) - 1]
    return out


def add_features(df: DataFrame, specs: list[Feature], keys=("symbol",), time_col: str = "timestamp",
                 block_rows: int | None = None) -> DataFrame:
    """Append one double column per feature spec, per key in ``time_col`` order.

    Every input row is kept (warm-up rows carry nulls) and input columns are unchanged.
    """
    keys = list(keys)
    specs = list(specs)
    if not specs:
        return df
    reach = max(f.reach for f in specs)
    block = block_rows or max(1 << 16, 4 * (reach + 1))
    base_cols = df.columns
    seq = blocked(sequence_index(df, keys, time_col), before=reach, block_rows=block)
    w = Window.partitionBy(*keys, BLOCK).orderBy(IDX)
    first: dict[str, Column] = {}
    second: dict[str, Column] = {}
    for f in specs:
        if f.kind == "ema":
            continue
        a, b = _window_exprs(f, w)
        first.update(a)
        second.update(b)
    out = seq.withColumns(first) if first else seq
    if second:
        out = out.withColumns(second).drop(*[c for c in first if c.startswith("__")])
    emas = [f for f in specs if f.kind == "ema"]
    if emas:
        fields = list(out.schema.fields) + [T.StructField(f.name, T.DoubleType(), True) for f in emas]
        schema = T.StructType(fields)
        out = out.groupBy(*keys, BLOCK).applyInArrow(lambda t: _ema_table(t, emas), schema)
    out = own_rows(out).drop(IDX)
    return out.select(*base_cols, *[f.name for f in specs])


def parse_spec(text: str) -> Feature:
    """Parse ``name=kind(column, n)`` as used by job parameters, e.g. ``close_sma_20=sma(close,20)``."""
    name, rest = text.split("=", 1)
    kind, args = rest.split("(", 1)
    parts = [p.strip() for p in args.rstrip(")").split(",")]
    column, n = parts[0], int(parts[1])
    bins = int(parts[2]) if len(parts) > 2 else 10
    return Feature(name.strip(), kind.strip(), column, n, bins)
