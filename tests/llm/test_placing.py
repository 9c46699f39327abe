"""Shards and benchmark passages."""

from __future__ import annotations

import zlib
from collections import Counter
from itertools import combinations

import numpy as np
from texts import ODD, documents, prose

from gridloom.llm.decontaminate import Benchmark, contamination
from gridloom.llm.shards import assign_shards


def test_shards_are_full_gapless_and_mostly_stay(spark):
    texts = [*ODD, *[prose(i % 40, 5) for i in range(1000)]]
    docs = documents(spark, texts)
    rows = assign_shards(docs, 7).collect()
    sizes = Counter(r.shard for r in rows)
    assert len(rows) == len(texts) and set(sizes) == set(range(7)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, size in sizes.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(size))
    for r in rows:
        coded = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(coded) + 1, zlib.crc32(coded))
    grown = {r.doc_id: r.shard for r in assign_shards(docs, 8).collect()}
    assert sum(grown[r.doc_id] != r.shard for r in rows) < 0.35 * len(rows)


def test_shards_of_few_null_and_no_rows(spark):
    same = spark.createDataFrame([(None, "x")] * 5, "doc_id long, text string")
    assert sorted(r.shard for r in assign_shards(same, 3).collect()) == [0, 0, 1, 1, 2]
    assert assign_shards(same.limit(0), 3).count() == 0


def test_short_items_are_found_wherever_up_to_a_fifth_of_their_words_are_replaced():
    for size in range(10, 21):
        item = [f"w{i}" for i in range(size)]
        benchmark = Benchmark([(1, " ".join(item))])
        gone = np.array([[i in chosen for i in range(size)] for n in range(min(3, size // 5) + 1) for chosen in combinations(range(size), n)])
        # One row for each choice, between other words.
        rows = np.arange(1, gone.size + 4 * len(gone) + 1, dtype=np.uint64).reshape(len(gone), size + 4)
        rows[:, 2:-2] = np.where(gone, rows[:, 2:-2], benchmark.words)
        found = benchmark.find(rows.ravel(), np.arange(len(rows) + 1) * (size + 4))
        assert {row for row, *_ in found} == set(range(len(rows)))
        half = np.where(np.arange(size) % 2, benchmark.words, rows[0, 0])
        assert not benchmark.find(half, np.array([0, size]))


def test_benchmark_passages_are_found_with_replaced_words(spark):
    items = [prose(1000 + i, 25) for i in range(6)] + [None, "", "four words are few"]
    replaced = items[1].split()
    replaced[4] = replaced[11] = replaced[19] = "other"
    texts = [f"{prose(1, 40)} {items[0].upper()} {prose(2, 9)}", f"{prose(3, 30)} {' '.join(replaced)}", items[2], prose(4, 200),
             " ".join(items[3].split()[:9]) + " " + prose(5, 50), f"{items[4]} {items[5]}", *ODD]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in contamination(documents(spark, texts), benchmark).collect()}
    assert set(found) == {(0, 0), (1, 1), (2, 2), (5, 4), (5, 5)}
    assert found[0, 0].first_word == 40 and found[0, 0].n_words == found[0, 0].n_equal == 25
    assert found[1, 1].n_equal < found[1, 1].n_words
    assert contamination(documents(spark, texts), benchmark.limit(0)).count() == 0


def test_short_items_are_found_as_exact_copies(spark):
    words = [f"w{i}" for i in range(9)]
    items = [(size, " ".join(words[:size])) for size in range(1, 10)] + [(20, "今天天气很好"), (21, "ไทยแลนด์"), (22, ""), (23, None)]
    texts = [(size, "so " + " ".join(words[:size]).upper() + ", and on " + words[0]) for size in range(1, 10)]
    texts += [(20, "他说今天天气很好。Yes"), (21, "今天天气"), (22, "xไทยแลนด์x"), (23, None), (24, "")]
    found = contamination(spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    got = {(r.doc_id, r.item_id): (r.first_word, r.n_words) for r in found.collect()}
    expected = {(doc, item): (1, item) for doc in range(1, 10) for item in range(1, doc + 1)}
    assert got == expected | {(20, 20): (2, 6), (22, 21): (1, 8)}
