"""Near duplicates, components and repeated passages against brute force."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from texts import ODD, documents, prose

from gridloom.llm.frames import SLICE_BYTES
from gridloom.llm.graph import components
from gridloom.llm.repeats import parts, remove_repeats, spread, window_keys
from gridloom.llm.simhash import _plan, near_duplicates, near_links
from gridloom.llm.tally import send, totals_in_bucket, totals_of


def plain_fingerprint(text, words=4):
    split = (text or "").encode().lower().split()
    grams = [b" ".join(split[i:i + words]) for i in range(max(1, len(split) - words + 1))] if split else []
    hashes = [xxhash.xxh64_intdigest(gram, 42) for gram in grams]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(links, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("segments", [2, 3, 4])
def test_every_pair_within_the_distance_meets_in_a_segment(segments):
    rng = random.Random(segments)
    for _ in range(500):
        flips = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(((flips >> first) & ((1 << bits) - 1)).bit_count() <= radius for first, bits, radius in _plan(4, segments))


def test_near_duplicates_equal_all_pairs(spark):
    base = [prose(i, 120) for i in range(12)]
    near = [t.replace(" ", "  ", 3).upper() if i % 3 == 0 else t + " tail" if i % 3 == 1 else " ".join(t.split()[:-1]) for i, t in enumerate(base)]
    texts = [*base, *near, *ODD, *ODD, *[prose(1, 120)] * 20]
    found = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in near_duplicates(documents(spark, texts)).collect()}
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    groups = plain_groups(links, prints)
    assert found == {i: (prints[i], groups[i]) for i in prints}
    assert len(set(groups.values())) < len(texts) - 20


def test_near_duplicates_of_nothing_and_of_null_ids(spark):
    docs = documents(spark, ["one text", "one text"])
    assert near_duplicates(docs.limit(0)).count() == 0
    with_null = docs.selectExpr("if(doc_id = 0, null, doc_id) as doc_id", "text")
    assert {(r.doc_id, r.component_id) for r in near_duplicates(with_null).collect()} == {(None, 1), (1, 1)}


def test_components_equal_union_find(spark):
    rng = random.Random(5)
    links = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)] + [(i, i + 1) for i in range(500, 560)] + [(900, i) for i in range(600, 700)]
    frame = spark.createDataFrame(links, "a long, b long")
    nodes = {n for a, b in links if a != b for n in (a, b)}
    assert {r.node: r.root for r in components(frame).collect()} == plain_groups([x for x in links if x[0] != x[1]], nodes)


def test_repeats_equal_brute_force(spark):
    shared = prose(99, 50)
    texts = [*ODD, *[prose(i, 60) for i in range(10)], *[f"{prose(i, 20)} {shared} {prose(i + 50, 9)}" for i in range(5)],
             prose(3, 60), prose(200, 34), prose(200, 34), "a b c " * 30]
    size = 35
    split = [(t or "").encode().split() for t in texts]
    times = Counter(tuple(words[i:i + size]) for words in split for i in range(len(words) - size + 1))
    rows = remove_repeats(documents(spark, texts), window=size).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = split[row.doc_id]
        gone = [any(times[tuple(words[k:k + size])] > 1 for k in range(max(0, i - size + 1), min(i, len(words) - size) + 1)) for i in range(len(words))]
        assert (row.text or "").encode().split() == [w for w, g in zip(words, gone) if not g]
        assert (row.n_words, row.n_removed, row.block, row.Row_) == (len(words), sum(gone), "b", 7)
        if not any(gone):
            assert row.text == texts[row.doc_id]


def test_repeats_of_an_empty_table(spark):
    assert remove_repeats(documents(spark, ["x"]).limit(0)).count() == 0


def test_totals_of_many_blocks_are_exact_beyond_32_bits():
    rng = np.random.default_rng(1)
    known = np.sort(rng.integers(2**64, size=3000, dtype=np.uint64))
    for buckets in (1, 7, 100_000):
        sent, blocks = [], []
        for block in range(4):
            keys = np.sort(rng.choice(known, 1000, replace=False))
            counts = rng.integers(1, 3_000_000_000 if block < 3 else 5, size=1000)
            checks = (keys % np.uint64(65536)).astype(np.uint16)
            checks[::50] += np.uint16(block)  # Equal keys that stand for different things.
            blocks.append((keys, counts, checks))
            sent.append(send(lambda table: [(keys, counts, checks)], buckets)(pa.table({"block": [block]})))
            assert sent[-1].num_rows <= min(buckets, 1000)
        sent = pa.concat_tables(sent)
        totals = pa.concat_tables([totals_in_bucket(sent.filter(pa.array(np.asarray(sent.column("bucket")) == b)))
                                   for b in np.unique(sent.column("bucket"))])
        true = Counter()
        for keys, counts, checks in blocks:
            for key, count, check in zip(keys.tolist(), counts.tolist(), checks.tolist()):
                true[key, check] += count
        assert max(true.values()) > 2**32
        for block, (keys, _, checks) in enumerate(blocks):
            own = totals.filter(pa.array(np.asarray(totals.column("block")) == block))
            assert totals_of(own, 0).tolist() == [true[x] for x in zip(keys.tolist(), checks.tolist())]
        assert sum(x or 0 for x in totals.column("distinct").to_pylist()) == len(true)


def test_a_group_of_near_copies_is_not_compared_with_itself(spark):
    near = [sum(1 << b for b in (i % 20, 21 + i // 20)) for i in range(400)]
    rows = [(x, 0) for x in near] + [(x + (1 << 50), 1) for x in near[:3]] + [(7 << 60 >> 1, 2)]
    prints = spark.createDataFrame(rows, "fingerprint long, label long")
    links = near_links(prints, 4, 3)
    assert {(r.a, r.b) for r in links.collect()} <= {(0, 1), (1, 0)} and links.count() > 0


def test_a_block_of_texts_is_hashed_in_small_slices():
    texts = [prose(i % 40, 4000) for i in range(300)]
    table = pa.table({"text": pa.chunked_array([texts[:100], texts[100:]])})
    pieces = list(parts(table))
    assert [x for piece in pieces for x in piece.column("text").to_pylist()] == texts
    assert len(pieces) > 3 and all(piece.num_rows == 1 or sum(map(len, piece.column("text").to_pylist())) <= SLICE_BYTES for piece in pieces)
    keys, checks = window_keys(pa.array(texts), 35)
    sliced = [np.concatenate(x) for x in zip(*[window_keys(piece.column("text"), 35) for piece in pieces])]
    assert (keys == sliced[0]).all() and (checks == sliced[1]).all()
    distinct, counts = np.unique(keys, return_counts=True)
    assert (distinct[np.searchsorted(distinct, keys)] == keys).all()
    assert (spread(keys, counts) == counts[np.searchsorted(distinct, keys)]).all()
