"""Near-duplicate documents: a chosen-path join on sets of word shingles.

1. Every whole text becomes its set of distinct shingles (``size`` words in
   a row), of which a key and ``HASHES`` minwise hashes are stored. Texts
   with equal sets are one candidate from here on.
2. Chosen paths: in each of ``trees`` independent trees, documents are dealt
   to nodes by the value of one or two chosen minwise hashes; which ones is
   decided by the node's path, so similar documents tend to stay together.
   Nodes of up to ``node_limit`` documents are compared exhaustively on their
   minwise hashes. In larger ones all are compared with one of them first:
   whatever resembles a close copy of it also resembles it, so close copies
   are settled by their link to it, and only the others are branched again. Pairs that look alike
   at all (well below the threshold) put documents into one candidate group.
3. Each document in a candidate group sends its full set there once, and the
   exact similarity decides about every pair not yet connected. A group with
   more shingles than ``block_shingles`` is cut into blocks, and every pair
   of blocks is compared in a task of its own, so nothing is left out.
4. Connected components of the confirmed links name each document's group.

With the default 10 trees a pair at 0.75 is missed by all trees with a
probability under one in a million at the first branching; deeper nodes lose
more, but hold groups that many other links connect.

Defined results: A-Z count as a-z; a text of fewer words than a shingle has
its whole sequence as the only member; null and wordless texts have an empty
set and are linked with nothing, and so are rows without an id; rows that share a document id and text count
as one document, and with different texts as linked ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm.links import components, smallest_reachable, whole_groups
from cohortflow.llm.textarrays import SPACED_LOWER, chunks, find_words, hash_words, mix, short_batches, text_buffer, tidy, windows
from cohortflow.session import new_run_dir, stored

HASHES = 64
#: Documents whose minwise hashes agree less than this are no candidates;
#: for a similarity of 0.75 that is over four standard deviations away.
LOOKS_ALIKE = 0.5
#: Close copies: by the triangle inequality of the Jaccard distance, what is
#: 0.75 similar to one of two documents this close is 0.65 similar to the other.
CLOSE_COPY = 0.9


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of every text in a row, sorted within each
    text, and where each set begins."""
    data, offsets = text_buffer(texts)
    words = find_words(data, offsets, SPACED_LOWER)
    hashes = hash_words(data, words, SPACED_LOWER)
    found, at = windows(hashes, words.first, size)
    row = np.searchsorted(words.first, at, side="right") - 1
    counts = np.diff(words.first)
    for n in range(1, size):  # texts shorter than a shingle
        rows = np.flatnonzero(counts == n)
        if len(rows):
            whole = np.zeros(len(rows), np.uint64)
            for k in range(n):
                whole = mix(whole ^ hashes[words.first[rows] + k], 90 + n)
            found, row = np.concatenate([found, whole]), np.concatenate([row, rows])
    order = np.lexsort((found, row))
    found, row = found[order], row[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (row[1:] != row[:-1])
    return found[new], np.searchsorted(row[new], np.arange(len(texts) + 1))


def _binary(values: np.ndarray, first: np.ndarray) -> pa.Array:
    """One binary value per row from a flat array and where rows begin."""
    width = values.dtype.itemsize
    return pa.Array.from_buffers(pa.binary(), len(first) - 1, [None, pa.py_buffer((first * width).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles, set_key (equal for equal sets) and minwise hashes."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            sets, first = shingle_sets(batch.column(1), size)
            full = np.flatnonzero(np.diff(first))
            key = np.zeros((batch.num_rows, 2), np.uint64)
            least = np.zeros((batch.num_rows, HASHES), np.uint32)
            if len(full):
                starts = first[full]
                key[full, 0] = np.add.reduceat(mix(sets, 2), starts)
                key[full, 1] = np.add.reduceat(mix(sets, 3), starts)
                for k in range(HASHES // 2):  # two hashes from the halves of each mixed value
                    mixed = mix(sets, 10 + k)
                    least[full, 2 * k] = np.minimum.reduceat((mixed >> np.uint64(32)).astype(np.uint32), starts)
                    least[full, 2 * k + 1] = np.minimum.reduceat(mixed.astype(np.uint32), starts)
            rows = np.arange(batch.num_rows + 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(first)), _binary(key.ravel(), 2 * rows), _binary(least.ravel(), HASHES * rows)],
                ["doc_id", "n_shingles", "set_key", "least"],
            )

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(tidy(signed), "doc_id bigint, n_shingles bigint, set_key binary, least binary")


def _branch(rows: DataFrame, trees: int | None) -> DataFrame:
    """(node, doc) for the children of each row's node, or of ``trees`` roots."""

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc = batch.column("doc").to_numpy(zero_copy_only=False)
            least = np.frombuffer(b"".join(batch.column("least").to_pylist()), np.uint32).reshape(-1, HASHES)
            if trees is None:
                nodes = [batch.column("node").to_numpy(zero_copy_only=False).view(np.uint64)]
            else:
                nodes = [np.full(len(doc), tree + 1, np.uint64) for tree in range(trees)]
            for node in nodes:
                for child in (0, 1):
                    chosen = mix(node, 50 + child)
                    # a first child always and a second one in a third of the nodes: 4 / 3 on average, the inverse of 0.75
                    own = np.flatnonzero((mix(node, 60) % np.uint64(3) == 0) | (child == 0))
                    value = least[own, (chosen[own] % np.uint64(HASHES)).astype(np.int64)]
                    path = mix(chosen[own] ^ mix(value.astype(np.uint64), 70))
                    yield pa.RecordBatch.from_arrays([pa.array(path.view(np.int64)), pa.array(doc[own])], ["node", "doc"])

    return rows.mapInArrow(tidy(dealt), "node bigint, doc bigint")


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Within each node, all pairs of minwise hashes; each document is linked
    with the smallest one it is connected to by pairs that look alike."""
    for table in whole_groups(batches, "node"):
        table = table.combine_chunks()
        node, doc = table.column("node").to_numpy(), table.column("doc").to_numpy()
        least = np.frombuffer(b"".join(table.column("least").to_pylist()), np.uint32).reshape(-1, HASHES)
        first = np.flatnonzero(np.concatenate([[True], node[1:] != node[:-1]]))
        left = np.repeat(np.append(first[1:], len(node)), np.diff(np.append(first, len(node)))) - np.arange(len(node)) - 1
        a_all, b_all, at = [], [], 0
        bound = np.cumsum(left)
        while at < len(node):  # about 100,000 pairs at a time
            to = max(at + 1, int(np.searchsorted(bound, (bound[at - 1] if at else 0) + 100_000, side="right")))
            n = left[at:to]
            a = np.repeat(np.arange(at, to), n)
            b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(n) - n, n)
            like = (least[a] == least[b]).sum(1) >= LOOKS_ALIKE * HASHES
            a_all.append(a[like])
            b_all.append(b[like])
            at = to
        a, b = np.concatenate(a_all), np.concatenate(b_all)
        label = smallest_reachable(len(node), a, b)
        linked = np.flatnonzero(label != np.arange(len(node)))
        yield pa.RecordBatch.from_arrays([pa.array(doc[linked]), pa.array(doc[label[linked]])], ["a", "b"])


def _against_pivot(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document with the share of minwise hashes it has in common with
    its node's pivot."""
    for batch in batches:
        own, pivot = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32).reshape(-1, HASHES) for c in ("least", "pivot_least"))
        columns = [batch.column(c) for c in ("node", "doc", "least", "pivot")]
        yield pa.RecordBatch.from_arrays([*columns, pa.array((own == pivot).mean(1))], ["node", "doc", "least", "pivot", "alike"])


def candidate_links(distinct: DataFrame, trees: int, node_limit: int) -> DataFrame:
    """Links (a, b) between documents of ``distinct`` (doc, least) that look
    alike and met in a node of a tree."""
    spark = distinct.sparkSession
    found, level = None, _branch(distinct, trees)
    while True:
        level = stored(spark, level, "tree_level")
        sizes = level.groupBy("node").agg(F.count("*").alias("n")).where("n > 1")
        nodes = stored(spark, level.join(sizes, "node").join(distinct, "doc").select("node", "n", "doc", "least"), "tree_nodes")
        small = nodes.where(F.col("n") <= node_limit).repartition("node").sortWithinPartitions("node")
        links = small.select("node", "doc", "least").mapInArrow(tidy(_alike), "a bigint, b bigint")
        found = links if found is None else found.union(links)
        large = nodes.where(F.col("n") > node_limit)
        if large.isEmpty():
            return found.distinct()
        pivots = large.groupBy("node").agg(F.min(F.struct("doc", "least")).alias("p"))
        pivots = pivots.select("node", F.col("p.doc").alias("pivot"), F.col("p.least").alias("pivot_least"))
        compared = large.join(pivots, "node").mapInArrow(tidy(_against_pivot), "node bigint, doc bigint, least binary, pivot bigint, alike double")
        compared = stored(spark, compared, "tree_pivots")
        found = found.union(compared.where((F.col("alike") >= LOOKS_ALIKE) & (F.col("doc") != F.col("pivot"))).select("doc", "pivot"))
        level = _branch(compared.where(F.col("alike") < CLOSE_COPY).select("node", "doc", "least"), None)


def _confirmed(threshold: int):
    """Links between members of a group whose sets are similar enough:
    100 * intersection >= threshold * union, decided on the full sets."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "block"):
            table = table.combine_chunks()
            block, docs, sets = table.column("block").to_numpy(), table.column("doc").to_numpy(), table.column("shingles").to_pylist()
            first = np.flatnonzero(np.concatenate([[True], block[1:] != block[:-1], [True]]))
            for low, high in zip(first, first[1:], strict=False):
                if high - low > 1:
                    label = _exact_groups([np.frombuffer(s, np.uint64) for s in sets[low:high]], threshold)
                    linked = np.flatnonzero(label != np.arange(high - low))
                    yield pa.RecordBatch.from_arrays([pa.array(docs[low:high][linked]), pa.array(docs[low:high][label[linked]])], ["a", "b"])

    return confirm


def _exact_groups(sets: list[np.ndarray], threshold: int) -> np.ndarray:
    """Labels of the connected groups of sets. The set with the most commonly
    shared members is compared first; only pairs it did not connect follow,
    as products of 0/1 matrices over the shared members."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    values, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(n), sizes)
    shared = counts[column] > 1
    row, column = row[shared], (np.cumsum(counts > 1) - 1)[column[shared]]
    width = int((counts > 1).sum())
    similar = lambda both, size: 100 * both >= threshold * (sizes + size - both)
    hub = int(np.argmax(np.bincount(row, counts[counts > 1][column].astype(float), n) / np.maximum(sizes, 1)))
    in_hub = np.zeros(width, bool)
    in_hub[column[row == hub]] = True
    close = similar(np.bincount(row[in_hub[column]], minlength=n), sizes[hub]) & (np.arange(n) != hub)
    a_all, b_all = [np.flatnonzero(close)], [np.full(int(close.sum()), hub)]
    rest = np.flatnonzero(~close & (np.arange(n) != hub))
    begin = np.searchsorted(row, np.arange(n + 1))
    for low in range(0, len(rest), 256):
        own = rest[low : low + 256]
        both = np.zeros((len(own), n), np.float32)
        picked = np.concatenate([column[begin[r] : begin[r + 1]] for r in own])
        used = np.unique(picked)
        for c in range(0, len(used), 4096):  # the columns that these rows have
            part = used[c : c + 4096]
            place = np.full(width, -1, np.int32)
            place[part] = np.arange(len(part))
            there = place[column]
            matrix = np.zeros((n, len(part)), np.float32)
            inside = there >= 0
            matrix[row[inside], there[inside]] = 1
            both += matrix[own] @ matrix.T
        pairs = np.nonzero(100 * both >= threshold * (sizes[own][:, None] + sizes[None, :] - both))
        a_all.append(own[pairs[0]])
        b_all.append(pairs[1])
    return smallest_reachable(n, np.concatenate(a_all), np.concatenate(b_all))


def near_duplicates(
    docs: DataFrame, size: int = 5, threshold: int = 75, trees: int = 10, node_limit: int = 1000, block_shingles: int = 2_000_000
) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``,
    the smallest document reachable over links of at least ``threshold``
    percent similarity."""
    spark = short_batches(docs).sparkSession
    signed = stored(spark, signatures(docs, size), "signatures")
    full = signed.where("n_shingles > 0 and doc_id is not null")
    # one document per set, then one per row of minwise hashes
    sets = stored(spark, full.groupBy("set_key").agg(F.min("doc_id").alias("doc"), F.first("least").alias("least"), F.first("n_shingles").alias("n_shingles")), "sets")
    leaders = sets.groupBy("least").agg(F.min("doc").alias("leader"))
    same_hashes = sets.join(leaders, "least").where("doc <> leader").select(F.col("doc").alias("a"), F.col("leader").alias("b"))
    candidates = candidate_links(leaders.select(F.col("leader").alias("doc"), "least"), trees, node_limit).union(same_hashes)
    groups = components(candidates).withColumnsRenamed({"node": "doc", "component": "group"})

    groups = stored(spark, groups.join(sets.select("doc", "set_key", "n_shingles"), "doc"), "groups")
    blocks = groups.groupBy("group").agg(F.ceil(F.sum("n_shingles") / block_shingles).cast("int").alias("blocks"))
    # with k blocks, a document goes to the k tasks that compare its block with each
    own = F.pmod(F.xxhash64("doc"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = groups.join(blocks, "group").select("doc", "group", own.alias("own"), other.alias("other"))
    dealt = dealt.select("doc", F.xxhash64("group", F.least("own", "other"), F.greatest("own", "other")).alias("block"))

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            found, first = shingle_sets(batch.column(1), size)
            yield pa.RecordBatch.from_arrays([batch.column(0), _binary(found, first)], ["doc", "shingles"])

    # rows that share a document id are compared by their own sets
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc"), "text").join(groups.select("doc").distinct(), "doc", "left_semi")
    whole = texts.mapInArrow(tidy(sets_of), "doc bigint, shingles binary")
    compared = whole.join(dealt, "doc").select("block", "doc", "shingles").repartition("block").sortWithinPartitions("block")
    links = compared.mapInArrow(tidy(_confirmed(threshold)), "a bigint, b bigint")
    joined = components(links)

    sets = sets.select("set_key", "doc").join(joined, F.col("doc") == F.col("node"), "left")
    named = sets.select("set_key", F.coalesce("component", "doc").alias("component_id"))
    out = signed.join(named, "set_key", "left")
    return out.select("doc_id", "n_shingles", F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's near-duplicate group and whether it is the one to keep."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return near_duplicates(docs).withColumn("kept", F.col("doc_id") == F.col("component_id"))
