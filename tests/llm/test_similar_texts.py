"""Near-duplicate texts against a comparison of all pairs."""

import random

import numpy as np
import pytest
from llm.conftest import prose

from returnlens.llm import minhash
from returnlens.llm.minhash import band_keys, bands_for, group_similar_texts, shingle_set, signature, similar_groups, word_hashes
from returnlens.llm.queries import find_similar_documents


def plain_set(text, size=4):
    words = (text or "").encode().lower().split()
    size = min(size, len(words))
    return {b" ".join(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()


def plain_components(rows, percent=80):
    """Smallest id of every row's component, by comparing all pairs."""
    sets = [(i, plain_set(t)) for i, t in rows]
    parent = list(range(len(rows)))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in range(len(sets)):
        for b in range(a):
            one, other = sets[a][1], sets[b][1]
            if one and other and 100 * len(one & other) >= percent * len(one | other):
                parent[root(a)] = root(b)
    groups = {}
    for k, (i, _) in enumerate(sets):
        groups.setdefault(root(k), []).append(i)
    least = {r: min((i for i in ids if i is not None), default=None) for r, ids in groups.items()}
    return [(i, len(s), least[root(k)]) for k, (i, s) in enumerate(sets)]


def edited(text, changes, rng):
    words = text.split()
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def edited_docs(spark):
    """Copies of a few texts with more or fewer changed words, a third of them of one text."""
    rng = random.Random(3)
    rows = []
    for i in range(400):
        source = 0 if i % 3 == 0 else i % 40
        rows.append((i, edited(prose(source, 60), rng.randrange(6), rng)))
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(5)


def by_id(rows):
    return sorted(rows, key=lambda r: (r[0] is None, r))


def found(docs):
    return by_id(tuple(r) for r in group_similar_texts(docs).collect())


def test_components_match_all_pairs(edited_docs):
    expected = plain_components([tuple(r) for r in edited_docs.collect()])
    assert found(edited_docs) == by_id(expected)
    assert 10 < len({c for *_, c in expected}) < 390


def test_clusters_in_blocks_give_the_same(edited_docs, monkeypatch):
    whole = found(edited_docs)
    monkeypatch.setattr(minhash, "BLOCK_SHINGLES", 1500)
    assert found(edited_docs) == whole


def test_odd_rows(odd_docs, no_docs):
    expected = plain_components([(r.doc_id, r.text) for r in odd_docs.collect()])
    assert found(odd_docs) == by_id(expected)
    assert found(no_docs) == []


def test_query_keeps_one_document_of_a_component(spark, edited_docs, tmp_path):
    edited_docs.withColumnsRenamed({}).selectExpr("*", "'x' AS kept", "1 AS component_id").write.parquet(f"{tmp_path}/documents.parquet")
    rows = find_similar_documents(spark, str(tmp_path)).collect()
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)
    assert by_id((r.doc_id, r.n_shingles, r.component_id) for r in rows) == found(edited_docs)


def test_words_and_shingles(monkeypatch):
    raw = " Ab\tcd\x0b\x0bE É ab cd e é  ".encode()
    whole = word_hashes(raw)
    assert len(whole) == 8 and (whole[:3] == whole[4:7]).all() and whole[3] != whole[7]
    text = prose(1, 5000).encode()
    hashes = word_hashes(text)
    monkeypatch.setattr(minhash, "BYTES", 100)
    assert (word_hashes(text) == hashes).all()
    assert len(shingle_set(text, 4)) == len(plain_set(text.decode()))


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(5)
    for share in (0.5, 0.8, 0.95):
        common, own = int(1000 * share), int(1000 * (1 - share) / 2)
        agreed = []
        for _ in range(20):
            values = rng.integers(0, 1 << 64, common + 2 * own, np.uint64)
            agreed.append((signature(values[: common + own], 490) == signature(np.delete(values, slice(common, common + own)), 490)).mean())
        assert abs(np.mean(agreed) - share) < 0.015


@pytest.mark.parametrize("size", [5, 30, 300])
def test_similar_sets_share_a_band(size):
    """At the limit itself, sets share a band but for one pair in ten million."""
    rng, bands = np.random.default_rng(size), bands_for(80)
    for _ in range(300):
        values = rng.integers(0, 1 << 64, size, np.uint64)
        one, other = values[: size - size // 10], values[size // 10 :]
        if size == 5:
            one, other = values, values[1:]
        assert (band_keys(np.sort(one), bands) == band_keys(np.sort(other), bands)).any()


def test_chains_are_followed():
    sets = [np.arange(i, i + 100, dtype=np.uint64) for i in range(0, 300, 5)] + [np.arange(5000, 5003, dtype=np.uint64)]
    order = np.random.default_rng(1).permutation(len(sets))
    group = similar_groups([sets[i] for i in order], 80)
    assert len(set(group)) == 2 and (group == len(sets) - 1).sum() in (0, 1)
