"""Copies, near copies, packing, token files and sharding against brute force and round trips."""

import os
import random
import string

import numpy as np
import pytest
import xxhash
from llm.conftest import ODD_TEXTS, prose
from tokenizers import Tokenizer

from returnlens.llm import copies
from returnlens.llm.copies import mark_copies
from returnlens.llm.fingerprints import drop_near_copies, fingerprint, group_near_copies, near_links
from returnlens.llm.packing import cross, cut_pieces, evolve, pack_pieces
from returnlens.llm.sharding import permute, row_at, shard_rows
from returnlens.llm.token_files import pack, read_token_files, unpack, write_token_files
from returnlens.llm.tokens import PieceEncoder, read_tokenizer
from returnlens.session import run_folder, stored

MIXED = ["a \n b", "a\t b\x1c\x1cc . \x1c", "I'll 've ' s", "İ Σας ΑΣ", "e ́a é́", "x\r\n\r\n y", "don't stop.,", "가각 각", "1,000.5 ab3"]


def ascii_lower(text):
    return (text or "").encode().lower()


@pytest.fixture(scope="module")
def copied_docs(spark):
    """A third of the rows are one text, in two spellings."""
    rows = [(i, "The Same É" if i % 6 == 0 else "the same É" if i % 6 == 1 else prose(i % 37, 8)) for i in range(600)]
    return spark.createDataFrame([*rows, (None, "the same É"), (None, None), (7000, "")], "doc_id long, text string").repartition(5)


@pytest.mark.parametrize("keep", ["min", "max"])
def test_exact_copies(copied_docs, keep):
    groups = {}
    for row in copied_docs.collect():
        groups.setdefault(ascii_lower(row.text), []).append(row.doc_id)
    marked = mark_copies(copied_docs, keep=keep).collect()
    assert len(marked) == copied_docs.count()
    for row in marked:
        ids = groups[ascii_lower(row.text)]
        best = (min if keep == "min" else max)(i for i in ids if i is not None)
        assert (row.keep_id, row.group_size, row.kept) == (best, len(ids), row.doc_id == best)


def test_exact_copies_of_odd_rows(odd_docs, no_docs):
    marked = mark_copies(odd_docs).collect()
    assert len(marked) == odd_docs.count()
    assert sum(r.kept for r in marked) == len({ascii_lower(r.text) for r in marked})
    assert mark_copies(no_docs).count() == 0


def plain_fingerprint(text, size):
    words = ascii_lower(text).split()
    shingles = [b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_copies_are_found_without_shuffling_texts(spark, monkeypatch):
    sorted_rows = []
    monkeypatch.setattr(copies, "stored", lambda df, name: sorted_rows.append(df) or stored(df, name))
    docs = spark.createDataFrame([(1, "One text"), (2, "one TEXT"), (3, None)], "doc_id long, text string")
    kept = {r["doc_id"]: r["kept"] for r in mark_copies(docs, carry=["doc_id"]).collect()}
    assert kept == {1: True, 2: False, 3: True}
    moved = sorted_rows[0]._jdf.queryExecution().optimizedPlan().children().head().output().mkString(" ")
    assert "text_sha256" in moved and "_text" not in moved


def test_fingerprints():
    for text in [*[t for t in ODD_TEXTS if len(t or "") < 100], "a b", "a b c", prose(1, 50), prose(2, 400, "fr")]:
        assert fingerprint(text, 3) % 2**64 == plain_fingerprint(text, 3)


def components(values, threshold):
    parent = {v: v for v in values}

    def root(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for i, a in enumerate(values):
        for b in values[i + 1 :]:
            if (a ^ b).bit_count() <= threshold:
                parent[root(a)] = root(b)
    return {v: root(v) for v in values}


def test_links_connect_all_near_fingerprints(spark):
    rng = random.Random(3)
    values = set()
    for _ in range(60):  # chains and stars of near values, and one crowd
        value = rng.getrandbits(64)
        for _ in range(rng.randint(1, 6)):
            values.add(value)
            value ^= 1 << rng.randrange(64) | 1 << rng.randrange(64) | rng.choice([0, 1 << rng.randrange(64)])
    centre = rng.getrandbits(64)
    values |= {centre ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(500)}
    values = sorted(values)
    signed = [(v - 2**64 if v >= 2**63 else v,) for v in values]
    links = near_links(spark.createDataFrame(signed, "fingerprint long"), 2).collect()
    assert all(((r.a ^ r.b) % 2**64).bit_count() <= 2 for r in links)
    parent = {v: v for v in values}

    def root(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for r in links:
        parent[root(r.a % 2**64)] = root(r.b % 2**64)
    expected = components(values, 2)
    assert len({(root(v), expected[v]) for v in values}) == len(set(expected.values())) == len({root(v) for v in values})


def test_near_copies_are_grouped(spark, odd_docs, no_docs):
    texts = [prose(i, 300) for i in range(40)]
    texts += [t + " more" for t in texts[:20]] + [texts[3]] * 10 + ODD_TEXTS
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    values = [plain_fingerprint(t, 3) if len(t or "") < 9000 else fingerprint(t, 3) % 2**64 for t in texts]
    roots = components(sorted(set(values)), 2)
    least = {}
    for i, v in enumerate(values):
        least.setdefault(roots[v], i)
    found = {r.doc_id: r.component_id for r in group_near_copies(docs).collect()}
    assert found == {i: least[roots[v]] for i, v in enumerate(values)}
    assert {r.doc_id for r in drop_near_copies(docs).collect()} == set(found.values())
    assert group_near_copies(odd_docs).count() == odd_docs.count()
    assert group_near_copies(no_docs).count() == 0


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def tokenizer_json(request):
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], request.param))


def test_ids_equal_the_tokenizers_own(tokenizer_json):
    whole = Tokenizer.from_str(tokenizer_json)
    whole.encode_special_tokens = True
    rng, ours = random.Random(4), PieceEncoder(tokenizer_json)
    pieces = [*MIXED, *[t for t in ODD_TEXTS if t], " ", "  ", "\n", ". ", "'s", "Ünï", "　", "\x85", "&&&", "Word,"]
    for text in [*MIXED, *ODD_TEXTS, *["".join(rng.choices([p for p in pieces if len(p) < 99], k=12)) for _ in range(400)]]:
        assert ours.encode(text).tolist() == whole.encode(text or "", add_special_tokens=False).ids, repr(text)[:80]


def test_ids_of_words_before_marks(tokenizer_json):
    """Made-up words with runs of marks behind them, some with more letters after."""
    plain = Tokenizer.from_str(tokenizer_json)
    plain.encode_special_tokens = True
    rng, ours = random.Random(5), PieceEncoder(tokenizer_json)
    words = ["the", "Was", "été", "don't", "x1", "<|endoftext|>", "naïve", "日本", "ab_c"]
    for _ in range(2000):
        text = " ".join(rng.choice(words) + "".join(rng.choices(string.punctuation, k=rng.randint(0, 5))) + rng.choice(["", "\n", "x"]) for _ in range(10))
        assert ours.encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("n", [0, 1, 59, 1024, 1025, 20_000])
@pytest.mark.parametrize("bits", [1, 8, 16, 32])
def test_words_hold_all_ids(n, bits):
    rng = np.random.default_rng(n)
    ids = (rng.integers(0, 1 << bits, n, dtype=np.uint64) >> rng.integers(0, bits, n, dtype=np.uint64)).astype(np.uint32)
    words, block_words = pack(ids)
    assert (unpack(words, block_words, n) == ids).all()
    assert block_words.sum() == len(words) <= max(n, 1)


def test_token_files_round_trip(spark, odd_docs, no_docs, tokenizer_json):
    tokenizer = PieceEncoder(tokenizer_json)
    texts = [*ODD_TEXTS, *[prose(i, i % 90) for i in range(300)]]
    docs = spark.createDataFrame([(3 * i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(4)
    path = run_folder(spark, "tokens")
    write_token_files(docs, path, tokenizer_json)
    start = 0
    rows = {r.doc_id: r for r in read_token_files(spark, path).collect()}
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text).tolist(), 0]
        row = rows[3 * i]
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)
    for docs in (odd_docs, no_docs):
        path = run_folder(spark, "tokens")
        write_token_files(docs, path, tokenizer_json)
        assert read_token_files(spark, path).count() == docs.count()


def test_pieces_fill_sequences_without_gaps(spark, odd_docs, no_docs, tokenizer_json):
    for docs, capacity in ((odd_docs, 16), (no_docs, 16)):
        pieces = stored(cut_pieces(docs, tokenizer_json, capacity=capacity), "pieces")
        packed = pack_pieces(pieces, capacity=capacity).collect()
        assert len(packed) == pieces.count()
        ends = {}
        for row in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
            assert row.offset == ends.get(row.sequence_id, 0)
            ends[row.sequence_id] = row.offset + row.length
        assert all(end <= capacity for end in ends.values())
        tokenizer = PieceEncoder(tokenizer_json)
        assert sum(r.length for r in packed) == sum(len(tokenizer.encode(r.text)) + 1 for r in docs.collect())


def test_packing_is_near_the_least_possible(spark):
    rng = random.Random(8)
    lengths = [(i, rng.randint(1, 2048) if i % 2 else rng.randint(1, 300)) for i in range(12_000)]
    pieces = stored(spark.createDataFrame(lengths, "name long, length long"), "lengths")
    used = pack_pieces(pieces).select("sequence_id").distinct().count()
    assert used <= -(-sum(n for _, n in lengths) // 2048) * 1.002 + 3


def test_short_pieces_waste_no_sequence_a_block(spark):
    rng = random.Random(5)
    lengths = [(i, rng.randint(5, 35)) for i in range(60_000)]
    packed = pack_pieces(stored(spark.createDataFrame(lengths, "name long, length long"), "lengths")).toPandas()
    assert sorted(packed.name) == list(range(60_000))
    fill = packed.groupby("sequence_id").length.sum()
    assert fill.max() <= 2048 and len(fill) <= -(-fill.sum() // 2048) + 1
    ordered = packed.sort_values(["sequence_id", "offset"])
    before = ordered.groupby("sequence_id").length.cumsum() - ordered.length
    assert (before == ordered.offset).all()


def least_bins(lengths, capacity):
    """The fewest bins, by trying every place for every piece."""
    best = len(lengths)

    def place(at, free):
        nonlocal best
        if len(free) >= best:
            return
        if at == len(lengths):
            best = len(free)
            return
        for i in range(len(free)):
            if free[i] >= lengths[at] and free[i] not in free[:i]:
                place(at + 1, [*free[:i], free[i] - lengths[at], *free[i + 1 :]])
        place(at + 1, [*free, capacity - lengths[at]])

    place(0, [])
    return best


def test_a_dozen_pieces_take_the_fewest_sequences(spark):
    for seed in range(4):
        rng = random.Random(seed)
        lengths = sorted((rng.randint(200, 1500) for _ in range(12)), reverse=True)
        pieces = stored(spark.createDataFrame(list(enumerate(lengths)), "name long, length long"), "lengths")
        assert pack_pieces(pieces).select("sequence_id").distinct().count() == least_bins(lengths, 2048)


def test_evolution_improves_on_best_fit():
    lengths = np.array([6, 5, 5, 4] * 5 + [7, 7, 3, 3] * 3)  # fits 10 exactly
    poor = np.arange(len(lengths))
    best = min((evolve(lengths, [poor], 20, seed=island) for island in range(1, 4)), key=np.max)  # three islands, as in a block
    assert best.max() + 1 == -(-lengths.sum() // 20)
    child = cross(lengths, best, poor, 20, np.random.default_rng(1))
    assert np.bincount(child, weights=lengths).max() <= 20
    assert set(child) == set(range(child.max() + 1))


@pytest.mark.parametrize("rows", [1, 2, 5, 64, 65, 1000])
def test_permutation_and_inverse(rows):
    numbers = np.arange(rows)
    places = permute(numbers, rows)
    assert sorted(places.tolist()) == numbers.tolist()
    assert (permute(places, rows, inverse=True) == numbers).all()


def test_shards(spark, odd_docs, no_docs):
    docs = spark.range(1003).selectExpr("id as doc_id", "'x' as slot").repartition(7)
    rows = shard_rows(docs, 8, "doc_id").collect()
    slots = {}
    for row in rows:
        slots.setdefault(row.shard, []).append(row.slot)
        assert row_at(row.shard, row.slot, 1003, 8) == row.doc_id
    assert sorted(slots) == list(range(8)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    again = shard_rows(docs.repartition(2), 8, "doc_id").collect()
    assert {(r.doc_id, r.shard, r.slot) for r in rows} == {(r.doc_id, r.shard, r.slot) for r in again}
    assert shard_rows(odd_docs, 8, "doc_id", "text").count() == odd_docs.count()
    assert shard_rows(no_docs, 8, "doc_id").count() == 0
