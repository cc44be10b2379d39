"""Near-duplicate operators against comparisons of all pairs, on rows made up for the test."""

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from paxcast.llm import pivot_index, simhash_trie
from paxcast.llm.components import connected_components
from paxcast.llm.merging import merge_links


def _groups(n, links):
    i, j = (np.array(x, np.int64) for x in zip(*links, strict=True)) if links else (np.zeros(0, np.int64),) * 2
    return merge_links(np.arange(n), i, j)


def test_components_of_a_chain_a_star_and_odd_links(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 140)] + [(7, 7), (None, 3), (100, 101)]
    found = dict(tuple(r) for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {k: 0 for k in range(1, 41)} | {k: 100 for k in range(101, 140)} | {k: k for k in ()}


def test_fingerprint_by_definition():
    text = "Aa bb\tcc  dd ee É"
    words = ["aa", "bb", "cc", "dd", "ee", "É"]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k : k + 4]), 42) for k in range(3)]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > 3)
    assert simhash_trie.text_fingerprint(text.encode()) == want
    assert simhash_trie.text_fingerprint(b" \n") == 0


@pytest.mark.parametrize("block_rows", [20_000, 50])
def test_trie_join_finds_all_components(spark, monkeypatch, block_rows):
    monkeypatch.setattr(simhash_trie, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(3)
    seeds = rng.integers(0, 1 << 63, 60, dtype=np.uint64) << np.uint64(1)
    near = [s ^ np.uint64(sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 7), replace=False))) for s in seeds for _ in range(8)]
    values = np.unique(np.array(near, np.uint64))
    i, j = np.nonzero(np.bitwise_count(values[:, None] ^ values[None, :]) <= 4)
    want = merge_links(np.arange(len(values)), i, j)
    df = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")
    place = {int(v): k for k, v in enumerate(values.view(np.int64))}
    links = [(place[r.a], place[r.b]) for r in simhash_trie.link_fingerprints(df).collect()]
    assert (_groups(len(values), links) == want).all()


def test_texts_with_odd_rows(spark):
    rows = [(5, "a b c d e", 1), (3, "A b  c d e", 2), (None, "a b c d e", 3), (9, None, 4), (8, "", 5), (8, "", 5), (1, "q r s t u v", 6)]
    df = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    found = sorted((r.doc_id or -1, r.component_id) for r in simhash_trie.near_duplicate_groups(df).collect())
    assert found == [(-1, 3), (1, 1), (3, 3), (5, 3), (8, 8), (8, 8), (9, 8)]
    assert simhash_trie.near_duplicate_groups(df.limit(0)).count() == 0


@pytest.mark.parametrize("block_rows", [2_000, 20])
def test_vector_links_match_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(pivot_index, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(4)
    base = rng.normal(size=(40, 64))
    vectors = np.repeat(base, 6, axis=0) + rng.normal(size=(240, 64)) * 0.12
    vectors[:3] = vectors[3]
    rows = [(k, [float(x) for x in v], "x") for k, v in enumerate(vectors)]
    rows += [(900, None, "x"), (901, [0.0] * 64, "x"), (902, [float("nan")] * 64, "x"), (903, [1.0, None], "x"), (904, [], "x")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, n_links string")
    found = {r.vec_id: r for r in pivot_index.near_duplicate_vectors(df).collect()}
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    linked = units @ units.T >= 0.95
    np.fill_diagonal(linked, False)
    assert len(found) == 245 and linked.sum() > 500
    got = np.array([found[k].n_links for k in range(240)])
    assert (got <= linked.sum(1)).all() and got.sum() >= 0.97 * linked.sum()
    assert all(found[k].kept and found[k].n_links == 0 and found[k].component_id == k for k in range(900, 905))
    assert [found[k].component_id for k in range(4)] == [0] * 4


def test_links_by_ids_of_any_sign(spark):
    links = spark.createDataFrame([(-5, 3), (3, 9)], "a long, b long")
    found = connected_components(links).agg(F.min("root"), F.max("root")).first()
    assert tuple(found) == (-5, -5)


def test_components_of_random_links(spark):
    rng = np.random.default_rng(3)
    links = [(int(a), int(b)) for a, b in rng.integers(0, 600, (280, 2))]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    roots = merge_links(np.arange(600), *np.array(links).T)
    linked = {node for a, b in links if a != b for node in (a, b)}
    assert found == {node: roots[node] for node in linked if roots[node] != node}
