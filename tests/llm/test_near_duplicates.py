import random

import numpy as np
import pyarrow as pa

from finlake.llm.near_duplicates import (
    BUCKETS,
    connected,
    near_duplicate_classes,
    possible_pairs,
    shingle_rarity,
    signatures,
    text_shingles,
    weighted_jaccard,
    weighted_samples,
)


def prose(seed, n=200):
    pick = random.Random(seed)
    return [f"w{pick.randrange(5000)}" for _ in range(n)]


def edited(words, changes, seed):
    words, pick = list(words), random.Random(seed)
    for _ in range(changes):
        words[pick.randrange(len(words))] = f"new{pick.randrange(10**6)}"
    return words


def test_samples_agree_as_often_as_the_weighted_similarity():
    a, b = prose(1, 2000), prose(1, 2000)
    b[1000:] = prose(2, 1000)
    text, hashes, _, _ = text_shingles(pa.array([" ".join(a), " ".join(b)]))
    weight = np.random.default_rng(0).uniform(0.5, 2, BUCKETS).astype(np.float32)[hashes % BUCKETS]
    own = [dict(zip(hashes[text == i].tolist(), weight[text == i].tolist())) for i in (0, 1)]
    shared = sum(w for h, w in own[0].items() if h in own[1])
    expected = shared / (sum(own[0].values()) + sum(own[1].values()) - shared)
    samples = weighted_samples(text, hashes, weight)
    assert abs((samples[0] == samples[1]).mean() - expected) < 0.2


def test_classes(spark):
    base = prose(1)
    rows = [(10 + i, " ".join(edited(base, 2, i))) for i in range(60)]  # a hot group of near copies
    rows += [(100 + i, " ".join(base)) for i in range(60)]  # and of exact copies
    rows += [(200 + i, " ".join(prose(50 + i))) for i in range(40)]
    rows += [(300, "Two words"), (301, "two, WORDS!"), (302, "two others"), (400, None), (401, ""), (402, " ,\n")]
    rows += [(None, " ".join(base)), (200, rows[120][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as class_id", "'x' as id")
    out = near_duplicate_classes(docs.repartition(4)).collect()
    assert len(out) == len(rows)
    found = {r.doc_id: r.class_id for r in out}
    assert {found[i] for i in [*range(10, 70), *range(100, 160)]} == {10}
    assert all(found[i] == i for i in range(200, 240))
    assert [found[i] for i in (300, 301, 302, 400, 401, 402, None)] == [300, 300, 302, 400, 400, 400, None]


def test_copies_are_linked_through_an_original_with_a_middle_id(spark):
    base = prose(7, 300)  # copies are alike to 0.85, but to each other only to 0.73
    rows = [(i, " ".join(base if i == 100 else edited(base, 5, i))) for i in range(200)]
    out = near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.class_id for r in out} == {0}


def test_possible_pairs_hold_all_similar_ones(spark):
    pick, even = random.Random(11), np.random.default_rng(2).uniform(0.8, 1, BUCKETS).astype(np.float32)
    texts = []
    for i in range(60):
        words = prose(i % 6, pick.randrange(200, 260))  # six families of texts cut at different lengths
        texts.append(" ".join(edited(words, pick.randrange(0, 5), i) + words[: pick.choice([0, 0, 30])]))
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    signed = signatures(docs, even)
    own = {r.id: (r.shingles, r.counts) for r in signed.collect()}
    similar = {(a, b) for a in own for b in own if a < b and weighted_jaccard(own[a], own[b], even) >= 0.8}
    found = {tuple(r) for r in possible_pairs(signed.selectExpr("id", "id as root"), signed, even, 0.8).collect()}
    assert 20 < len(similar) and similar <= found and len(found) < 60 * 59 / 4


def test_classes_equal_comparing_every_pair(spark):
    pick = random.Random(12)
    families = [prose(i, 250) for i in range(8)]
    rows = [(i, " ".join(edited(pick.choice(families), pick.choice([0, 1, 2, 12, 60]), i))) for i in range(160)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    named = docs.selectExpr("doc_id as id", "text")
    rarity = shingle_rarity(named)
    own = {r.id: (r.shingles, r.counts) for r in signatures(named, rarity).collect()}
    root = {i: i for i in own}
    for a in own:
        for b in own:
            if a < b and root[a] != root[b] and weighted_jaccard(own[a], own[b], rarity) >= 0.8:
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    assert {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()} == root


def test_long_chains_are_connected(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (103, 101), (7, 7)]
    random.Random(3).shuffle(links)
    found = {r.id: r.root for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, 101: 100, 103: 100}


def test_empty_table(spark):
    assert near_duplicate_classes(spark.createDataFrame([], "doc_id long, text string")).count() == 0
