"""Exact top-k search by inner product: Fagin's threshold algorithm.

Vectors are scaled to whole numbers and dealt into blocks. For each dimension
a block keeps its vectors sorted by that component. A query walks down all
lists at once, from the end that its own component favours, and scores every
vector it meets in full. The components at the depth reached bound the score
of any vector not met; once that bound is below the k-th best score, nothing
better can follow and the walk stops. The best of each block are then merged.

Queries and vectors meet as blocks of bounded size, so neither side needs to
fit into one task.

Defined results: vectors that are null, empty or hold null or non-finite
components take no part, neither as query nor as candidate; vectors of
another length than the query's are not compared with it; a query never finds
a row with its own id; ties go to the smaller id; with fewer than k vectors
all are returned. Components must stay below 2**31 in size when scaled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortflow.llm.links import whole_groups


class SortedLists:
    """One list per dimension of the rows of ``values``, ascending."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        by_id = np.argsort(ids, kind="stable")
        self.ids, values = ids[by_id], values[by_id]
        small = len(values) == 0 or float(np.abs(values).max()) ** 2 * values.shape[1] < 2**52
        self.values = values.astype(np.float64) if small else values  # exact either way, and faster as floats
        self.order = np.argsort(values, axis=0, kind="stable").astype(np.int32)

    def top(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids and scores of the k best rows, best first."""
        n = len(self.ids)
        query = query.astype(self.values.dtype)
        dims = np.flatnonzero(query)
        up = query[dims] < 0
        met = self.ids == query_id
        best, scores = np.zeros(0, np.int64), np.zeros(0, self.values.dtype)
        depth, step = 0, 8
        while depth < n:
            to = min(n, depth + step)
            place = np.arange(depth, to)[:, None]
            rows = self.order[np.where(up, place, n - 1 - place), dims] if len(dims) else place
            new = np.zeros(n, bool)
            new[rows.ravel()] = True
            new = np.flatnonzero(new & ~met)
            met[new] = True
            best = np.concatenate([best, new])
            scores = np.concatenate([scores, self.values[new] @ query])
            chosen = np.lexsort((best, -scores))[:k]
            best, scores = best[chosen], scores[chosen]
            if len(best) == k:
                bound = self.values[rows[-1], dims] @ query[dims] if len(dims) else 0
                if bound < scores[-1]:
                    break
            depth, step = to, step * 2
        return self.ids[best], scores.astype(np.int64)


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & finite


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256, block_rows: int = 16384, block_queries: int = 4096) -> DataFrame:
    """For each row of ``queries`` (vec_id, embedding), the ``k`` rows of
    ``vectors`` with the highest inner product of the scaled vectors:
    ``query_id``, ``rank``, ``vec_id``, ``score``."""
    def scaled(rows: DataFrame) -> DataFrame:
        whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("bigint"))
        return rows.where(_usable(F.col("embedding"))).select("vec_id", whole.alias("vector"))

    vectors, queries = scaled(vectors), scaled(queries)
    n_blocks = max(1, math.ceil(vectors.count() / block_rows))
    n_queries = max(1, math.ceil(queries.count() / block_queries))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint")))
    sides = [
        queries.select(F.lit(True).alias("asks"), "vec_id", "vector", own(n_queries).alias("q"), each(n_blocks).alias("v")),
        vectors.select(F.lit(False).alias("asks"), "vec_id", "vector", own(n_blocks).alias("v"), each(n_queries).alias("q")),
    ]
    met = sides[0].unionByName(sides[1])
    met = met.select(F.xxhash64(F.size("vector"), "q", "v").alias("block"), "asks", "vec_id", "vector")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "block"):
            table = table.combine_chunks()
            blocks = table.column("block").to_numpy()
            edges = np.flatnonzero(np.concatenate([[True], blocks[1:] != blocks[:-1], [True]])).tolist()
            for low, high in zip(edges, edges[1:], strict=False):
                part = table.slice(low, high - low).combine_chunks()
                asks = part.column("asks").to_numpy(zero_copy_only=False).astype(bool)
                if asks.all() or not asks.any():
                    continue
                ids = part.column("vec_id").to_numpy()
                values = part.column("vector").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
                lists = SortedLists(ids[~asks], values[~asks])
                found = [lists.top(int(i), q, k) for i, q in zip(ids[asks], values[asks], strict=True)]
                query = np.repeat(ids[asks], [len(f[0]) for f in found])
                yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(np.concatenate([f[0] for f in found])), pa.array(np.concatenate([f[1] for f in found]))], ["query_id", "vec_id", "score"])

    found = met.repartition("block").sortWithinPartitions("block").mapInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 best matches, among all embeddings, of every fiftieth one."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding")
    return top_k(vectors, vectors.where("vec_id % 50 = 0"))
