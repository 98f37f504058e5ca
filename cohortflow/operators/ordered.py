"""Lag and run numbering over each key's rows in a fixed order, skew-safe.

The move history is read "in person order": all rows of a person sorted by
the move columns. ``LAG`` over that order is the heart of the cohort query
and of most history reports. A plain ``Window.partitionBy(person_id)`` puts
every row of a person into one task, which breaks down when one key (the
"unidentified" placeholder person, say) holds a large share of the table.

``ordered_scan`` therefore splits the input by key size:

* cold keys (at most ``hot_rows`` rows) use one ``Window`` per key;
* hot keys are first reduced to distinct rows with a copy count (a
  map-side combined aggregate, so a pile of exact repeats never reaches one
  task), then windowed per key and value of the first order column (the day
  of a move), so one key spans as many tasks as it has days. The parts are
  stitched together: the first row of each takes its predecessor from the
  previous part's last row, and running counts take the previous parts'
  totals as an offset. A part is named by a value of the row itself, so every
  branch of the plan agrees on it; the stitching table has one row per key
  and day.

Both ways give the same result; finding the hot keys costs one aggregate over
the key column.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortflow.operators.sizing import HOT_ROWS, among, expand_copies

ChangeFn = Callable[[dict[str, Column], dict[str, Column]], Column]


def _orderable(dtype: T.DataType) -> bool:
    if isinstance(dtype, T.MapType):
        return False
    if isinstance(dtype, T.StructType):
        return all(_orderable(f.dataType) for f in dtype.fields)
    if isinstance(dtype, T.ArrayType):
        return _orderable(dtype.elementType)
    return True


def ordered_scan(
    df: DataFrame,
    key: str | Sequence[str],
    order: Sequence[str],
    lag_cols: Sequence[str],
    *,
    prefix: str = "prev_",
    change: ChangeFn | None = None,
    run_col: str = "run_no",
    hot_rows: int = HOT_ROWS,
    crowded: list | None = None,
    descending: bool = False,
) -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``lag_cols``: the value on the row
    just before, in ``key`` then ``order`` (ascending, NULLs first) order,
    with the remaining columns as tie-breakers. A key's first row gets NULL.
    Of two equal rows the second gets the first's values.

    ``has_prev`` (boolean) tells whether a preceding row exists.

    With ``change`` (a function of the current and previous row's ``lag_cols``
    returning a boolean Column that is false for two equal rows), ``run_col``
    numbers the runs of rows: a key's first row starts run 1 and every row for
    which ``change`` is true starts the next run.

    With ``descending`` the order is read from its end, so "just before" means
    the next row.

    ``crowded`` names the hot keys where the caller knows them already (see
    ``crowded_keys``; only for a single ``key``), which saves counting.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = df.columns
    rest = [c for c in cols if c not in keys and c not in order and _orderable(df.schema[c].dataType)]
    sort_cols = list(order) + rest

    scan = lambda rows, by: by(rows, keys, sort_cols, lag_cols, prefix, change, run_col, descending)
    if crowded is not None:
        is_hot = among(keys[0], crowded)
        return scan(df.where(~is_hot), _cold).unionByName(scan(df.where(is_hot), _hot)) if crowded else scan(df, _cold)

    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > hot_rows)
    if counts.isEmpty():
        return scan(df, _cold)

    hot_keys = F.broadcast(counts.select(*keys))  # at most rows / hot_rows keys
    return scan(df.join(hot_keys, keys, "left_anti"), _cold).unionByName(scan(df.join(hot_keys, keys, "left_semi"), _hot))


def _sort(sort_cols: Sequence[str], descending: bool) -> list[Column]:
    return [F.col(c).desc_nulls_last() if descending else F.col(c).asc_nulls_first() for c in sort_cols]


def _flag(change: ChangeFn, lag_cols: Sequence[str], cur: dict[str, Column], prev: Column) -> Column:
    return F.when(prev.isNull(), F.lit(1)).otherwise(
        F.when(change(cur, {c: prev[c] for c in lag_cols}), F.lit(1)).otherwise(F.lit(0))
    )


def _finish(df: DataFrame, prev: Column, lag_cols: Sequence[str], prefix: str) -> DataFrame:
    out = df.withColumn("has_prev", prev.isNotNull())
    for c in lag_cols:
        out = out.withColumn(prefix + c, prev[c])
    return out


def _cold(df, keys, sort_cols, lag_cols, prefix, change, run_col, descending) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*_sort(sort_cols, descending))
    out = df.withColumn("_prev", F.lag(F.struct(*lag_cols)).over(w))
    if change is not None:
        cur = {c: F.col(c) for c in lag_cols}
        out = out.withColumn(
            run_col,
            F.sum(_flag(change, lag_cols, cur, F.col("_prev"))).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        )
    return _finish(out, F.col("_prev"), lag_cols, prefix).drop("_prev")


def _hot(df, keys, sort_cols, lag_cols, prefix, change, run_col, descending) -> DataFrame:
    cols = df.columns
    distinct = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    ranged = distinct.withColumn("_part", F.struct(sort_cols[0]))  # as a struct, a NULL equals a NULL
    w = Window.partitionBy(*keys, "_part").orderBy(*_sort(sort_cols, descending))
    values = F.struct(*lag_cols)
    ranged = ranged.withColumn("_lprev", F.lag(values).over(w))
    cur = {c: F.col(c) for c in lag_cols}
    if change is not None:
        ranged = ranged.withColumn("_lflag", _flag(change, lag_cols, cur, F.col("_lprev")))
        ranged = ranged.withColumn("_lcum", F.sum("_lflag").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))

    ordered_row = F.struct(*[F.col(c) for c in sort_cols], values.alias("_lagged"))
    low, high = F.min(ordered_row), F.max(ordered_row)
    aggs = [(low if descending else high).alias("_last"), (high if descending else low).alias("_first")]
    if change is not None:
        aggs.append(F.sum("_lflag").alias("_flags"))
    edges = ranged.groupBy(*keys, "_part").agg(*aggs)
    wp = Window.partitionBy(*keys).orderBy(F.desc("_part") if descending else F.asc("_part"))
    edges = edges.withColumn("_carry", F.lag(F.col("_last")["_lagged"]).over(wp))
    keep = [*keys, "_part", "_carry"]
    if change is not None:
        first = {c: F.col("_first")["_lagged"][c] for c in lag_cols}
        edges = edges.withColumn("_corr", _flag(change, lag_cols, first, F.col("_carry")) - 1)
        edges = edges.withColumn(
            "_offset",
            F.coalesce(F.sum(F.col("_flags") + F.col("_corr")).over(wp.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        )
        keep += ["_corr", "_offset"]
    stitched = ranged.join(edges.select(*keep), [*keys, "_part"], "left")
    stitched = stitched.withColumn("_prev1", F.coalesce(F.col("_lprev"), F.col("_carry")))
    if change is not None:
        stitched = stitched.withColumn(run_col, F.col("_lcum") + F.col("_corr") + F.col("_offset"))

    copies = expand_copies(stitched, "_copies")
    prev = F.when(F.col("_copy") == 1, F.col("_prev1")).otherwise(values)
    out = _finish(copies, prev, lag_cols, prefix)
    drop = ["_copies", "_copy", "_part", "_lprev", "_carry", "_prev1", "_lflag", "_lcum", "_corr", "_offset"]
    out = out.drop(*[c for c in drop if c in out.columns])
    if change is not None:
        out = out.withColumn(run_col, F.col(run_col).cast("long"))
    return out
