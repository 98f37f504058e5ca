"""Skew-safe row fan-out.

Broadcast joins are left to Spark: Catalyst broadcasts a side whose
estimated size is under ``spark.sql.autoBroadcastJoinThreshold`` and, with
adaptive execution, re-plans a shuffle join as a broadcast join only after
the shuffled side has been measured under
``spark.sql.adaptive.autoBroadcastJoinThreshold``. That is a size check with
a shuffle join beyond it, and costs no extra job. The only explicit
broadcasts in the engine are tables whose size is bounded by construction
(hot keys and range-part edges in ``ordered``, and what ``join_spread`` adds
to the few keys that hold very many rows).

``only_keys`` narrows a large table to the keys of a small one before it
is joined, aggregated or anti-joined: the semi join builds its hash table
from the small side (a broadcast when it is small enough), so only the
matching rows of the large table are shuffled.

``expand_copies`` turns a pre-aggregated ``(row, copies)`` table back into
one row per copy without generating a huge group inside one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows of one key above which the key is split over several tasks.
HOT_ROWS = 1_000_000

#: Copies of one row generated by one task before the rest is spread out.
COPIES_PER_TASK = 1_000_000


def expand_copies(df: DataFrame, copies_col: str, index_col: str = "_copy", chunk: int = COPIES_PER_TASK) -> DataFrame:
    """One output row per copy, numbered 1..copies in ``index_col``.

    One pass: each row becomes ``ceil(copies / chunk)`` chunk rows (one for
    almost every row), the still-distinct chunk rows are spread by a hash
    shuffle on the chunk number and the row, and each chunk expands in its
    own task, so a row with many copies is generated by many tasks."""
    n = F.col(copies_col).cast("long")
    chunks = df.withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / chunk).cast("long"))))
    spread = chunks.repartition(F.xxhash64("_chunk", *[F.col(c) for c in df.columns]))
    lo = F.col("_chunk") * chunk + 1
    hi = F.least(n, (F.col("_chunk") + 1) * chunk)
    return spread.withColumn(index_col, F.explode(F.sequence(lo, hi))).drop("_chunk")


def only_keys(big: DataFrame, small: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``big`` whose ``keys`` occur in ``small``."""
    return big.join(small.select(*keys).where(F.col(keys[0]).isNotNull()).distinct(), keys, "left_semi")


def crowded_keys(df: DataFrame, key: str, hot_rows: int = HOT_ROWS) -> list:
    """The values of ``key`` with more than ``hot_rows`` rows each, hence at
    most rows / ``hot_rows`` of them."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where((F.col("_n") > hot_rows) & F.col(key).isNotNull())
    return [row[0] for row in counts.select(key).collect()]


def among(key: str, crowded: list) -> Column:
    """Whether ``key`` is one of ``crowded`` (false for a NULL)."""
    return F.coalesce(F.col(key).isin(crowded), F.lit(False))


def join_spread(big: DataFrame, small: DataFrame, keys: str | Sequence[str], how: str, crowded: list) -> DataFrame:
    """``big.join(small, keys, how)`` for an inner, left, semi or anti join
    where ``small`` has few rows per key. A shuffle join gathers all rows of a
    key in one task; rows of ``big`` whose first key is ``crowded`` stay where
    they are instead, and meet a broadcast of their part of ``small``."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    if not crowded:
        return big.join(small, keys, how)
    hot = among(keys[0], crowded)
    spread = big.where(hot).join(F.broadcast(small.where(hot)), keys, how)
    return big.where(~hot).join(small.where(~hot), keys, how).unionByName(spread)
