"""Each corpus operator against a plain version, on small rows made up for
the tests: copies, near copies, shared lines and passages, repeated rows, and
null, empty, odd and long texts."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORDS = r"[^\x20\x09-\x0D]+"


def _corpus() -> dict[int, str | None]:
    pick = random.Random(5)
    syllables = ["ta", "ri", "no", "é", "ku", "sel", "日", "A", "mo"]
    word = lambda: "".join(pick.choices(syllables, k=pick.randint(1, 4)))
    text = lambda n: "".join(word() + pick.choice([" ", " ", " ", ", ", ".\n"]) for _ in range(n))
    base, passage, line = text(300), text(80), "A line that Many texts share"
    docs: list[str | None] = [None, "", " \n\t", "one", "One", "a " * 300, "a " * 120 + "b " * 70, "x" * 5000, base, base, base.upper(), "short text of six words here"]
    for _ in range(8):  # near copies
        words = base.split(" ")
        words[pick.randrange(len(words))] = word()
        docs.append(" ".join(words))
    docs += [text(pick.randint(1, 200)) + pick.choice(["", passage, "\n" + line + " \n", f"\n {line.upper()}"]) + text(40) for _ in range(25)]
    docs += [text(6000), passage, text(30) + passage[7:-9] + text(30)]
    return dict(enumerate(docs))


CORPUS = _corpus()
SCHEMA = "doc_id bigint, text string, score string, runs string, n_words string"  # some names clash with the operators' own


def _frame(spark, docs):
    rows = [(i, t, "s", "r", "w") for i, t in docs.items()]
    return spark.createDataFrame(rows, SCHEMA) if rows else spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def docs(spark):
    return _frame(spark, CORPUS).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return _frame(spark, {})


def _removed(units: dict[int, list], size: int, within: bool) -> dict[int, list[bool]]:
    """Which units lie in a window that also starts earlier."""
    first: dict = {}
    for i in sorted(units):
        for k in range(len(units[i]) - size + 1):
            first.setdefault(tuple(units[i][k : k + size]), (i, k))
    out = {}
    for i, own in units.items():
        gone = [False] * len(own)
        for k in range(len(own) - size + 1):
            found = first[tuple(own[k : k + size])]
            if (found < (i, k)) if within else found[0] < i:
                gone[k : k + size] = [True] * size
        out[i] = gone
    return out


def test_line_dedup(docs, none):
    from cohortflow.llm.line_dedup import drop_repeated_lines

    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(UPPER)
    owner: dict[str, int] = {}
    for i, text in CORPUS.items():
        for line in (text or "").split("\n"):
            owner.setdefault(key(line), i)
    out = drop_repeated_lines(docs, batches=4, fanout=2)
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in out.collect()}
    for i, text in CORPUS.items():
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key(line)) < 10 or owner[key(line)] == i]
        assert got[i] == ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert drop_repeated_lines(none).count() == 0
    assert out.columns == [*docs.columns, "n_lines", "n_dropped"]


def test_passage_dedup(docs, none):
    from cohortflow.llm.substring_dedup import drop_repeated_passages

    words = {i: re.findall(WORDS, t or "") for i, t in CORPUS.items()}
    gone = _removed(words, 50, within=False)
    got = {r.doc_id: (r.text, r.n_removed) for r in drop_repeated_passages(docs).collect()}
    assert got == {i: (" ".join(w for w, g in zip(own, gone[i], strict=True) if not g), sum(gone[i])) for i, own in words.items()}
    assert sum(map(sum, gone.values())) > 500
    assert drop_repeated_passages(none).count() == 0


def test_repeats_of_a_text_are_few_rows_for_many_buckets(spark, monkeypatch):
    """Its keys are dealt to buckets, of which there are more in larger corpora."""
    from cohortflow.llm import repeats
    from cohortflow.llm.byte_dedup import byte_units

    made = []
    runs = repeats._runs
    monkeypatch.setattr(repeats, "_runs", lambda *given: made.append(runs(*given).cache()) or made[-1])
    monkeypatch.setattr(repeats, "bucket_count", lambda docs: 40)
    texts = {i: CORPUS[8] for i in range(3)}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # one task would see all buckets
    try:
        found = repeats.repeated_windows(_frame(spark, texts), byte_units, repeats.Windows(100, 0, 61), within=True)
        assert {row["doc"] for row in found.collect()} == {1, 2}
        assert made[0].where("not open").groupBy("doc").count().where("count > 1").count() == 0
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_byte_dedup(docs, none):
    from cohortflow.llm.byte_dedup import drop_repeated_bytes

    data = {i: list((t or "").encode()) for i, t in CORPUS.items()}
    gone = _removed(data, 100, within=True)
    got = {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in drop_repeated_bytes(docs).collect()}
    spans = lambda g: sum(a and not b for a, b in zip(g, [False, *g], strict=False))
    assert got == {i: (bytes(b for b, g in zip(own, gone[i], strict=True) if not g), sum(gone[i]), spans(gone[i])) for i, own in data.items()}
    assert drop_repeated_bytes(none).count() == 0


@pytest.mark.parametrize("limits", [{}, {"node_limit": 3, "block_shingles": 500}])
def test_near_duplicates(docs, none, limits):
    """With low limits, nodes are branched and groups compared in blocks."""
    from cohortflow.llm.near_dedup import near_duplicates

    sets = {}
    for i, text in CORPUS.items():
        words = re.findall(WORDS, (text or "").translate(UPPER))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, **limits).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}
    assert near_duplicates(none).count() == 0


def test_benchmark_text(spark, docs, none):
    from cohortflow.llm.decontamination import find_benchmark_text

    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(UPPER))
    items = [("1", CORPUS[8][40:400]), ("2", "TEXT of, six"), ("2", "TEXT of, six"), ("3", None), ("4", " .!"), (None, "one"), ("5", CORPUS[30])]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    expected = {}
    for i, text in CORPUS.items():
        own, hit, found = words(text), set(), set()
        for item, passage in items:
            wanted = words(passage)
            for k in range(max(len(wanted) - 9, 1) if wanted else 0):
                window = wanted[k : k + 10]
                for at in range(len(own) - len(window) + 1):
                    if own[at : at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        found |= {item} - {None}
        expected[i] = (len(own), len(hit), sorted(found))
    for limit in (1 << 18, 400):  # one automaton, and several
        rows = find_benchmark_text(docs, benchmark, automaton_bytes=limit).collect()
        assert {r.doc_id: (r.n_words, sum(h.last_word - h.first_word + 1 for h in r.hits), r["items"]) for r in rows} == expected
        for r in rows:
            for h in r.hits:
                assert words(r.text[h.start : h.end]) == words(r.text)[h.first_word : h.last_word + 1]
    assert find_benchmark_text(none, benchmark).count() == 0
    assert all(not r.hits for r in find_benchmark_text(docs, benchmark.limit(0)).collect())


def test_packing(docs, none):
    from tokenizers import Tokenizer

    from cohortflow.llm.packing import pack_documents
    from cohortflow.llm.subwords import vocabulary_file

    tokenizer = Tokenizer.from_file(vocabulary_file())
    tokenizer.encode_special_tokens = True
    rows = pack_documents(docs, with_ids=True, capacity=256).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: r.piece):
        assert r.start == len(pieces[r.doc_id]) and r.length == len(r.ids)
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        pieces[r.doc_id] += r.ids
        sequences[r.sequence_id].append((r.offset, r.length))
    assert dict(pieces) == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in CORPUS.items()}
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert len(sequences) <= sum(r.length for r in rows) / 256 * 1.05 + 1
    assert pack_documents(none).count() == 0


def test_fullest_combination():
    from itertools import product

    from cohortflow.llm.packing import fullest

    counts = {7: 2, 5: 1, 4: 3, 3: 1}
    for room in range(30):
        best = max(s for s in (sum(n * k for n, k in zip(counts, used, strict=True)) for used in product(*[range(c + 1) for c in counts.values()])) if s <= room)
        chosen = fullest(counts, room)
        assert sum(chosen) == best and not Counter(chosen) - Counter(counts)


def test_quality_on_held_out_labels(spark, data_root, none):
    from cohortflow.llm.quality import fit_quality, quality_scores, score_quality

    tables = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    held = quality_scores(spark, tables).where("held_out").join(labels, "doc_id").toPandas()
    assert (held.predicted == held.quality).mean() > 0.95
    empty = fit_quality(none, labels)
    assert empty.constant == 0.5
    assert {r.score for r in score_quality(_frame(spark, {1: None, 2: ""}), empty).collect()} == {0.5}


def test_chat_round_trip(spark):
    from cohortflow.llm.chat_format import conversation_digests, format_conversations, learned_text, read_turns

    said = [("user", "<|turn|> <\\|x <<|end|>"), ("assistant", ""), ("assistant", " \n<|text|>日本é😀"), ("a<|b", "\\<|\\|"), (None, None), ("assistant", "<|endoftext|> x ")]
    rows = spark.createDataFrame([(c, k, r, t) for c in (1, None) for k, (r, t) in enumerate(said)], "conv_id bigint, turn bigint, role string, text string")
    formatted = format_conversations(rows)
    turns = [(r or "", t or "") for r, t in said]
    for row in formatted.collect():
        assert read_turns(row.formatted) == turns
        learned = learned_text(row.formatted, *(np.array(row[c]) for c in ("starts", "ends", "loss_mask")))
        assert learned == "".join(t for r, t in turns if r == "assistant")
    digest = hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
    assert {r.turns_sha256 for r in conversation_digests(formatted).collect()} == {digest}
    assert format_conversations(rows.limit(0)).count() == 0


def test_top_k(spark):
    from cohortflow.llm.exact_search import top_k

    numbers = np.random.default_rng(3).normal(0, 0.2, (300, 6)).round(2)
    numbers[10:20] = numbers[0]  # ties
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(numbers)] + [(900, None), (901, []), (902, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (903, [float("nan")] * 6), (904, [0.0] * 6)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    whole = {i: np.floor(256 * np.array(v)) for i, v in rows if i < 900 or i == 904}
    expected = set()
    for i in range(0, 300, 20):
        best = sorted((-int(whole[i] @ v), j) for j, v in whole.items() if j != i)[:5]
        expected |= {(i, rank + 1, j, -s) for rank, (s, j) in enumerate(best)}
    for blocks in ({}, {"block_rows": 50, "block_queries": 4}):
        assert {tuple(r) for r in top_k(vectors, vectors.where("vec_id % 20 = 0 and vec_id < 900"), **blocks).collect()} == expected
    assert top_k(vectors.limit(0), vectors).count() == 0


def test_long_words_with_equal_polynomials():
    """Two words that differ, but whose sums of powers are equal modulo 2**64
    for every odd base."""
    import pyarrow as pa

    from cohortflow.llm.textarrays import find_words, hash_words, text_buffer

    words = ["".join("ab"[(i.bit_count() + side) % 2] for i in range(1 << 12)) for side in (0, 1)]
    data, offsets = text_buffer(pa.array(words))
    assert len(set(hash_words(data, find_words(data, offsets)).tolist())) == 2
