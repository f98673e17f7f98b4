"""Monthly panel operators: newest-row ranking and recent-window roll-ups.

Rows of a key are ranked newest first (month descending with NULL last, then
delivery time descending).  A window of N keeps the N newest *rows*, so gaps
between months are ignored.  The ``rank <= N`` filter lets Spark apply a
per-partition group limit before the shuffle, so a key that holds a large
share of all rows (a placeholder ID, say) still sends only N rows per map task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskfold.functions.numeric import nan_to_null, round_half_even
from riskfold.operators.ordered import global_row_number

WINDOWS = (12, 6, 3)

# Statistics computed per window for each kind of variable.
KIND_STATS = {
    "additive": ("avg", "max", "min", "sum"),
    "peak": ("avg", "max", "min"),
    "one_off": ("first", "last"),
    "flag": ("max",),
    "latest": (),
}


def newest_first(month: str = "month", tiebreak: Sequence[str] = ("loaded_at",)) -> list[Column]:
    return [F.col(month).desc_nulls_last(), *[F.col(t).desc_nulls_last() for t in tiebreak]]


def rank_newest(keys: Sequence[str], month: str = "month",
                tiebreak: Sequence[str] = ("loaded_at",)) -> Column:
    """Row number per key, newest first."""
    w = Window.partitionBy(*keys).orderBy(*newest_first(month, tiebreak))
    return F.row_number().over(w)


def recent_rows(df: DataFrame, keys: Sequence[str] = ("entity",), n: int = 3,
                month: str = "month", tiebreak: Sequence[str] = ("loaded_at",),
                rank_col: str = "rn") -> DataFrame:
    """The ``n`` newest rows of each key, with their rank."""
    ranked = df.withColumn(rank_col, rank_newest(keys, month, tiebreak))
    return ranked.where(F.col(rank_col) <= n)


def latest_snapshot(df: DataFrame, keys: Sequence[str] = ("entity",), month: str = "month",
                    tiebreak: Sequence[str] = ("loaded_at",)) -> DataFrame:
    """Each key's newest row, every column unchanged and NULLs kept."""
    return recent_rows(df, keys, 1, month, tiebreak, "__rn").drop("__rn")


def sort_panel(df: DataFrame, key: str = "entity", month: str = "month",
               tiebreak: Sequence[str] = ("loaded_at",), seq: str = "seq") -> DataFrame:
    """Key ascending, month descending (NULL last), then tie-breaks descending, with ``seq``."""
    order = [F.col(key).asc(), *newest_first(month, tiebreak)]
    return global_row_number(df, order, seq)


@dataclass(frozen=True)
class Variable:
    """One panel variable: its output name, kind and value expression."""

    name: str
    kind: str
    expr: Column = field(compare=False)


def _window_aggs(v: Column, rn: Column, windows: Sequence[int]) -> list[Column]:
    aggs = []
    for n in windows:
        inside = rn <= n
        x = F.when(inside, v)
        order = F.when(inside & v.isNotNull(), rn)
        aggs += [
            F.avg(x).alias(f"avg_{n}"), F.max(x).alias(f"max_{n}"), F.min(x).alias(f"min_{n}"),
            F.sum(x).alias(f"sum_{n}"),
            F.min_by(x, order).alias(f"first_{n}"), F.max_by(x, order).alias(f"last_{n}"),
            F.count(x).alias(f"count_{n}"),
        ]
    aggs.append(F.max(F.when(rn == 1, v)).alias("latest"))
    return aggs


def window_rollup(df: DataFrame, variables: Sequence[Variable], keys: Sequence[str] = ("entity",),
                  windows: Sequence[int] = WINDOWS, month: str = "month",
                  tiebreak: Sequence[str] = ("loaded_at",)) -> DataFrame:
    """Long roll-up: one row per (keys, variable) with every window statistic.

    Columns: keys, ``variable``, ``kind``, and for each window N ``avg_N``,
    ``max_N``, ``min_N`` (rounded half-even to 3 places), ``sum_N``
    (unrounded), ``first_N`` (newest non-NULL), ``last_N`` (oldest non-NULL),
    ``count_N``; plus ``latest``, the newest row's value.  Aggregates skip NULL
    (NaN is turned into NULL first) and are NULL without input.

    Plan: one window with a group limit, one explode into (key, variable)
    rows, one aggregate that reuses the window's partitioning, so the whole
    roll-up has a single exchange whatever the number of variables.
    """
    keys = list(keys)
    top = max(windows)
    ranked = recent_rows(df, keys, top, month, tiebreak, "__rn")
    long = ranked.select(
        *keys, F.col("__rn"),
        F.explode(F.array(*[
            F.struct(F.lit(v.name).alias("variable"), F.lit(v.kind).alias("kind"),
                     nan_to_null(v.expr).alias("value"))
            for v in variables])).alias("__v"))
    long = long.select(*keys, "__rn", "__v.variable", "__v.kind", "__v.value")
    agg = long.groupBy(*keys, "variable", "kind").agg(*_window_aggs(F.col("value"), F.col("__rn"), windows))
    rounded = []
    for c in agg.columns:
        if c.split("_")[0] in ("avg", "max", "min") and c.split("_")[-1].isdigit():
            rounded.append(round_half_even(F.col(c), 3).alias(c))
        else:
            rounded.append(F.col(c))
    return agg.select(*rounded)


def rollup_features(rollup: DataFrame, keys: Sequence[str] = ("entity",),
                    windows: Sequence[int] = WINDOWS, latest_kinds: Sequence[str] | None = None,
                    latest_vars: Sequence[str] | None = None,
                    label_var: str | None = "label", label_name: str = "label") -> DataFrame:
    """Turn a long roll-up into (keys, feature, value) rows named ``w{N}_{stat}_{var}``.

    Each kind contributes the statistics of ``KIND_STATS``; every variable
    (or those in ``latest_vars``) also gives ``w1_{var}``, its newest value;
    ``label_var`` gives a single row named ``label_name``.
    """
    keys = list(keys)
    kind = F.col("kind")
    var = F.col("variable")
    entries = []
    for n in windows:
        for stat in ("avg", "max", "min", "sum", "first", "last"):
            kinds = [k for k, stats in KIND_STATS.items() if stat in stats]
            cond = kind.isin(*kinds) & (var != F.lit(label_var or ""))
            entries.append(F.when(cond, F.struct(
                F.concat(F.lit(f"w{n}_{stat}_"), var).alias("feature"),
                F.col(f"{stat}_{n}").cast("double").alias("value"))))
    latest_cond = var != F.lit(label_var or "")
    if latest_vars is not None:
        latest_cond = latest_cond & var.isin(*latest_vars)
    entries.append(F.when(latest_cond, F.struct(
        F.concat(F.lit("w1_"), var).alias("feature"), F.col("latest").cast("double").alias("value"))))
    if label_var:
        entries.append(F.when(var == F.lit(label_var), F.struct(
            F.lit(label_name).alias("feature"), F.col("latest").cast("double").alias("value"))))
    exploded = rollup.select(*keys, F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("__f"))
    return exploded.select(*keys, F.col("__f.feature").alias("feature"), F.col("__f.value").alias("value"))


def recent_features(df: DataFrame, variables: Sequence[Variable], keys: Sequence[str] = ("entity",),
                    windows: Sequence[int] = WINDOWS, month: str = "month",
                    tiebreak: Sequence[str] = ("loaded_at",)) -> DataFrame:
    """(keys, feature, value) rows of :func:`recent_values`, named ``w{N}_{stat}_{var}`` and ``w1_{var}``."""
    values = recent_values(df, variables, keys, windows, month, tiebreak)
    return feature_rows(values, F.col("values"), [f[0] for f in features_of(variables, windows)], keys)


def feature_rows(table: DataFrame, values: Column, names: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """(keys, feature, value) rows of the array ``values``, whose places have these ``names``."""
    each = table.select(*keys, F.posexplode(values).alias("__at", "value"))
    return each.select(*keys, F.get(F.array(*[F.lit(n) for n in names]), F.col("__at")).alias("feature"), "value")


def recent_values(df: DataFrame, variables: Sequence[Variable], keys: Sequence[str] = ("entity",),
                  windows: Sequence[int] = WINDOWS, month: str = "month",
                  tiebreak: Sequence[str] = ("loaded_at",)) -> DataFrame:
    """One row per key with the array ``values``: its features, in the order of :func:`features_of`.

    Each kind of variable has the statistics of ``KIND_STATS``, averages and
    extremes rounded half-even to 3 places, and its newest row's value; one of
    kind ``label`` gives its newest value alone.  NULL and NaN are skipped; a
    window without a value gives NULL.

    Plan: rows are ranked newest first, with no more of a key than the widest
    window holds.  They leave the ranking key by key and in its order, so all
    statistics of a block of keys are taken from arrays, in one pass and without
    another exchange.
    """
    keys, top = list(keys), max(windows)
    newest = recent_rows(df, keys, top, month, tiebreak, "__rn").select(*keys, "__rn", F.array(*[nan_to_null(v.expr) for v in variables]).alias("__values"))
    features = features_of(variables, windows)

    def of_keys(rows: pa.Table) -> pa.RecordBatch:
        rank = rows["__rn"].to_numpy()
        start = np.flatnonzero(rank == 1)
        key = np.repeat(np.arange(len(start)), np.diff(start, append=len(rank)))
        if not np.array_equal(rank, np.arange(len(rank)) - start[key] + 1):
            raise ValueError("the newest rows of a key are not together")

        def nth(n: int) -> tuple[np.ndarray, np.ndarray]:
            of_rank = np.flatnonzero(rank == n)
            return key[of_rank], of_rank

        return _with_statistics(rows, keys, start, nth, features, windows)

    schema = newest.select(*keys, F.col("__values").alias("values")).schema
    return newest.mapInArrow(lambda batches: map(of_keys, _whole_keys(batches, "__rn")), schema)


def features_of(variables: Sequence[Variable], windows: Sequence[int] = WINDOWS) -> list[tuple[str, str, int, int]]:
    """(name, statistic, window, place of the variable) of every feature."""
    features = []
    for k, v in enumerate(variables):
        if v.kind == "label":
            features.append((v.name, "latest", 1, k))
        else:
            features += [(f"w{n}_{stat}_{v.name}", stat, n, k) for n in windows for stat in KIND_STATS[v.kind]] + [(f"w1_{v.name}", "latest", 1, k)]
    return features


def _whole_keys(batches: Iterator[pa.RecordBatch], number: str) -> Iterator[pa.Table]:
    """The rows in pieces that cut no key; in column ``number`` each key counts its rows from 1 on."""
    held = None
    for batch in (b for b in batches if b.num_rows):
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([held, rows]).combine_chunks() if held else rows
        starts = np.flatnonzero(rows[number].to_numpy() == 1)
        last = int(starts[-1])  # the last key may go on
        if last:
            yield rows.slice(0, last)
        held = rows.slice(last)
    if held:
        yield held


def _with_statistics(rows: pa.Table, columns: Sequence[str], of: np.ndarray, nth: Callable[[int], tuple[np.ndarray, np.ndarray]],
                     features: Sequence[tuple[str, str, int, int]], windows: Sequence[int], oldest_first: bool = False) -> pa.RecordBatch:
    """``columns`` of the rows ``of`` and, as ``values``, the features that :func:`newest_statistics` finds for each."""
    values = rows["__values"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(rows.num_rows, -1)
    found, missing = newest_statistics(values, nth, len(of), features, windows, oldest_first)
    flat = pa.array(found.ravel(), mask=missing.ravel())
    ends = pa.array(np.arange(len(of) + 1, dtype=np.int32) * len(features))
    own = rows.select(columns).take(pa.array(of)).combine_chunks()
    return pa.record_batch({**{c: own[c].chunk(0) if len(of) else pa.array([], own[c].type) for c in columns}, "values": pa.ListArray.from_arrays(ends, flat)})


def newest_statistics(values: np.ndarray, nth: Callable[[int], tuple[np.ndarray, np.ndarray]], n_keys: int, features: Sequence[tuple[str, str, int, int]],
                      windows: Sequence[int], oldest_first: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """``features``, as (name, statistic, window, place), of every key by key and feature, and where they are missing.

    ``values`` are by row and variable, NaN where missing; ``nth(n)`` gives the keys that have an n-th newest row, and those rows.
    The order in which a window is added up, newest or ``oldest_first``, can tip the rounding of an average.
    """
    shape = n_keys, values.shape[1]
    out, missing = np.zeros((n_keys, len(features))), np.ones((n_keys, len(features)), bool)
    count, total, first, last = (np.zeros(shape) for _ in range(4))
    most, least = np.full(shape, -np.inf), np.full(shape, np.inf)
    for n in range(1, max(windows) + 1):
        at, rows = nth(n)
        x = values[rows]
        known = ~np.isnan(x)
        seen = count[at]
        first[at] = np.where(known & (seen == 0), x, first[at])
        last[at] = np.where(known, x, last[at])
        most[at], least[at] = np.fmax(most[at], x), np.fmin(least[at], x)
        total[at] += np.where(known, x, 0.0)
        count[at] = seen + known
        if oldest_first and n in windows:
            total = np.zeros(shape)
            for m in range(n, 0, -1):
                at, rows = nth(m)
                total[at] += np.nan_to_num(values[rows], posinf=np.inf, neginf=-np.inf)
        stats = {"first": first, "last": last, "sum": total, "max": most, "min": least, "latest": first}
        for stat in ("avg", *stats):
            places = [(k, f[3]) for k, f in enumerate(features) if f[1:3] == (stat, n)]
            if places:
                to, of = np.array(places).T
                own = stats[stat][:, of] if stat != "avg" else total[:, of] / np.maximum(count[:, of], 1)
                out[:, to] = np.rint(own * 1000) / 1000 if stat in ("avg", "max", "min") else own
                missing[:, to] = count[:, of] == 0
    return out, missing


def moving_features(df: DataFrame, variables: Sequence[Variable], keys: Sequence[str] = ("entity",),
                    windows: Sequence[int] = WINDOWS, month: str = "month",
                    tiebreak: Sequence[str] = ("loaded_at",), summary: tuple[Callable[[pa.RecordBatch], pa.RecordBatch], str] | None = None) -> DataFrame:
    """The recent-window features of every key as of every month in which it has a row.

    One row per (keys, month) with a column ``w{N}_{stat}_{var}`` or ``w1_{var}``
    for each feature of :func:`rollup_features`, computed from the rows up to
    that month alone; rows without a month take no part.

    With ``summary``, a function of record batches and the schema of what it
    returns, its rows are returned instead.  It gets the keys, the month and
    ``values``, a list in the order of :func:`features_of`, in the task that
    made them, so that none of the many values has to leave it.

    Plan: no month needs more than its newest rows, as many as the widest
    window holds, so a key with a huge history is cut to those before it is
    shuffled by key.  Histories then arrive sorted, and the statistics of all
    months of a block of keys are taken from arrays in one pass.
    """
    keys, top = list(keys), max(windows)
    newest = Window.partitionBy(*keys, month).orderBy(*[F.col(t).desc_nulls_last() for t in tiebreak] or [F.lit(0)])
    rows = df.where(F.col(month).isNotNull()).withColumn("__rn", F.row_number().over(newest)).where(F.col("__rn") <= top)
    values = rows.select(*keys, month, "__rn", F.array(*[nan_to_null(v.expr) for v in variables]).alias("__values"))
    history = Window.partitionBy(*keys).orderBy(F.col(month).asc(), F.col("__rn").desc())
    numbered = values.withColumn("__at", F.row_number().over(history))
    features = features_of(variables, windows)

    def of_months(rows: pa.Table) -> pa.RecordBatch:
        own = np.flatnonzero(rows["__rn"].to_numpy() == 1)  # the newest row of its month
        at = rows["__at"].to_numpy()[own]

        def nth(n: int) -> tuple[np.ndarray, np.ndarray]:
            long_enough = np.flatnonzero(at >= n)
            return long_enough, own[long_enough] - n + 1

        return _with_statistics(rows, [*keys, month], own, nth, features, windows, oldest_first=True)

    if summary:
        return numbered.mapInArrow(lambda batches: (summary[0](of_months(rows)) for rows in _whole_keys(batches, "__at")), summary[1])
    schema = values.select(*keys, month, F.col("__values").alias("values")).schema
    found = numbered.mapInArrow(lambda batches: map(of_months, _whole_keys(batches, "__at")), schema)
    return found.select(*keys, month, *[F.get("values", F.lit(k)).alias(f[0]) for k, f in enumerate(features)])
