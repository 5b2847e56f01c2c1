"""The registered corpus queries and the corpus pipeline on small tables, against plain Python.

The documents have columns named like the operators' results, which must come through unchanged."""

import hashlib
import os
import random
import zlib
from array import array

import corpus_pipeline
import pytest
from llm.conftest import ODD_TEXTS, prose
from tokenizers import Tokenizer

from returnlens.llm import queries


def crc(data):
    return zlib.crc32(data)


def fold(doc_id, folds):
    return crc(str(doc_id).encode()) % folds


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Documents in two invented languages: copies, near copies, benchmark passages and odd texts."""
    rng = random.Random(12)
    items = [(i, prose(5000 + i, 15)) for i in range(5)]
    rows = []
    for i in range(400):
        lang = "en" if i % 2 else "fr"
        text = prose(i, rng.choice([20, 60, 200]), lang)
        kind = "plain"
        if i % 20 == 3:
            text, kind = rows[i - 2][1].upper() if rows[i - 2][1].isascii() else rows[i - 2][1], "copy"
        elif i % 20 == 7:
            text, kind = f"{text} {items[i % 5][1]}. {prose(i + 900, 30, lang)}", "leak"
        rows.append((i, text, lang, f"s{i % 3}", kind, 5, "own"))
    rows += [(400 + k, t, None, None, "odd", None, None) for k, t in enumerate(ODD_TEXTS) if t is None or len(t) < 100]
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, kept string, score int, leaks string")
    docs.repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    # Good documents are in one language, so that the label can be learned.
    labels = [(i, int(i % 2), 0) for i in range(400) if i % 5]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, {r[0]: r for r in rows}


def collected(query, spark, folder):
    return [r.asDict() for r in query(spark, folder).collect()]


def test_copies(spark, corpus):
    folder, docs = corpus
    groups = {}
    for i, text, *_ in docs.values():
        groups.setdefault((text or "").encode().lower(), []).append(i)
    for row in collected(queries.find_copies, spark, folder):
        raw = (docs[row["doc_id"]][1] or "").encode().lower()
        ids = groups[raw]
        expected = {"keep_id": max(ids), "group_size": len(ids), "kept": row["doc_id"] == max(ids), "text_sha256": hashlib.sha256(raw).hexdigest()}
        assert row == {"doc_id": row["doc_id"], **expected}


def plain_ids(name):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    tokenizer.encode_special_tokens = True
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def test_token_files(spark, corpus):
    folder, docs = corpus
    encode, start, expected = plain_ids(queries.BYTE_TOKENIZER), 0, []
    for i in sorted(docs):
        ids = encode(docs[i][1])
        expected.append({"doc_id": i, "start": start, "n_tokens": len(ids), "ids_crc32": crc(array("I", ids).tobytes())})
        start += len(ids)
    assert sorted(collected(queries.write_token_ids, spark, folder), key=lambda r: r["doc_id"]) == expected


def check_packing(rows, docs, wanted):
    encode = plain_ids(queries.WORD_TOKENIZER)
    by_doc, sequences = {}, {}
    for r in rows:
        by_doc.setdefault(r["doc_id"], []).append(r)
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert set(by_doc) == set(wanted)
    for i, pieces in by_doc.items():
        ids = encode(docs[i][1])
        pieces.sort(key=lambda r: r["piece"])
        assert [(r["piece"], r["start"], r["length"]) for r in pieces] == [(p, s, min(2048, len(ids) - s)) for p, s in enumerate(range(0, len(ids), 2048))]
        assert all(r["ids_crc32"] == crc(array("I", ids[r["start"] : r["start"] + r["length"]]).tobytes()) for r in pieces)
    for spans in sequences.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= 2048
    total = sum(n for spans in sequences.values() for _, n in spans)
    assert len(sequences) <= -(-total // 2048) + 1


def test_packing(spark, corpus):
    folder, docs = corpus
    check_packing(collected(queries.pack_documents, spark, folder), docs, docs)


def test_sharding(spark, corpus):
    folder, docs = corpus
    rows = collected(queries.shard_documents, spark, folder)
    assert {r["doc_id"] for r in rows} == set(docs) and {r["law"] for r in rows} == {"rows"}
    slots = {}
    for r in rows:
        raw = (docs[r["doc_id"]][1] or "").encode()
        assert (r["size"], r["text_crc32"], r["grown_shard"]) == (len(raw) + 1, crc(raw), None)
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert sorted(slots) == list(range(8)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    counts = [len(s) for s in slots.values()]
    assert max(counts) - min(counts) <= 1


def test_languages(spark, corpus):
    folder, docs = corpus
    for r in collected(queries.identify_languages, spark, folder):
        text, lang = docs[r["doc_id"]][1:3]
        assert r["held_out"] == (fold(r["doc_id"], 3) == 1) and 0 <= r["score"] <= 1
        if lang:
            assert r["lang_pred"] == lang
        elif not any(map(str.isalpha, text or "")):
            assert r["lang_pred"] == "und"


def test_quality(spark, corpus):
    folder, docs = corpus
    rows = collected(queries.score_quality, spark, folder)
    assert {r["doc_id"] for r in rows} == set(docs)
    for r in rows:
        assert r["held_out"] == (fold(r["doc_id"], 4) == 2) and r["predicted"] == int(r["score"] >= 0.7)
    held = [r for r in rows if r["held_out"] and r["doc_id"] < 400]
    assert sum((r["score"] >= 0.5) == bool(r["doc_id"] % 2) for r in held) >= 0.95 * len(held)


def test_leaks_and_secrets(spark, corpus):
    folder, docs = corpus
    leaks = {r["doc_id"]: list(r["item_ids"]) for r in collected(queries.find_benchmark_leaks, spark, folder)}
    assert leaks == {i: [i % 5] for i, d in docs.items() if d[4] == "leak"}
    for r in collected(queries.scan_secrets, spark, folder):
        assert (r["n_assign"], r["n_access"], r["n_hex"]) == (0, 0, 0) and r["base_sha256"] == hashlib.sha256(b"").hexdigest()


def test_pipeline(spark, corpus):
    """Every stage drops what it is for, keeps the rest, and leaves the documents' columns alone."""
    folder, docs = corpus
    table = spark.read.parquet(f"{folder}/documents.parquet")
    names = [name for name, _ in corpus_pipeline.STAGES]
    assert names == ["language ID", "exact dedup", "SimHash near-dedup", "benchmark decontamination", "best-fit packing"]
    kept = set(docs)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, table, folder)
        assert result.columns == table.columns
        rows = {r.doc_id: tuple(r) for r in result.collect()}
        assert all(rows[i] == docs[i] for i in rows) and set(rows) <= kept
        if stage is corpus_pipeline.keep_known_languages:
            assert {i for i in docs if docs[i][2]} <= set(rows) and not {i for i in rows if not any(map(str.isalpha, docs[i][1] or ""))}
        if stage is corpus_pipeline.drop_copies:
            least = {}
            for i in sorted(kept):
                least.setdefault((docs[i][1] or "").encode().lower(), i)
            assert set(rows) == set(least.values())
        if stage is corpus_pipeline.drop_contaminated:
            assert kept - set(rows) == {i for i in kept if docs[i][4] == "leak"}
        kept, table = set(rows), spark.createDataFrame(list(rows.values()), table.schema)
    assert len(kept) > 300
    check_packing(collected(corpus_pipeline.run, spark, folder), docs, kept)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, table.where("false"), folder).count() == 0
