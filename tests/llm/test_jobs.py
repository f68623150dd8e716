"""The ready-made jobs and the pipeline over one small corpus with odd rows, against plain Python."""

import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import sentencepiece
import xxhash
from linkgraph_testdata import tables
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from linkgraph.llm import jobs

# Made-up rows: null and empty texts, one text twice, white space only, and a long text without spaces.
ODD = [(900_001, None), (900_002, ""), (900_003, "Same words here again"), (900_004, "same WORDS\there again"), (900_005, " \n\t "), (900_006, "x" * 30_000)]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder of tables, and its documents' texts by id."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    source = tables("sf0.001")
    docs = spark.read.parquet(os.path.join(source, "documents.parquet"))
    item = spark.read.parquet(os.path.join(source, "benchmark.parquet")).dropna().orderBy("item_id").first()
    odd = spark.createDataFrame([*ODD, (900_007, f"Before. {item.text.upper()} After!")], "doc_id long, text string")
    docs.unionByName(odd, allowMissingColumns=True).write.parquet(os.path.join(folder, "documents.parquet"))
    for name in ("benchmark", "labels", "embeddings"):
        spark.read.parquet(os.path.join(source, f"{name}.parquet")).write.parquet(os.path.join(folder, f"{name}.parquet"))
    rows = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "text").collect()
    return folder, {r.doc_id: r.text for r in rows}


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def fold(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds


def test_contaminated_documents(spark, corpus):
    folder, texts = corpus
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    windows = defaultdict(set)
    for r in jobs.table(spark, folder, "benchmark").collect():
        own = words(r.text)
        size = min(13, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            windows[tuple(own[i : i + size])].add(str(r.item_id))
    sizes, want = {len(w) for w in windows}, {}
    for doc_id, text in texts.items():
        own, hit, items = words(text), set(), set()
        for size in sizes:
            for i in range(len(own) - size + 1):
                found = windows.get(tuple(own[i : i + size]))
                if found:
                    items |= found
                    hit |= set(range(i, i + size))
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        want[doc_id] = (len(own), len(hit), len(items), digest, len(hit) > 0 and 20 * len(hit) >= len(own))
    rows = jobs.contaminated_documents(spark, folder).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in rows} == want
    assert want[900_007][4]


def test_near_duplicates(spark, corpus):
    folder, texts = corpus
    prints = {}
    for doc_id, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[doc_id] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group, changed = {d: d for d in prints}, True
    near = {a: [b for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3] for a in prints}
    while changed:
        changed = False
        for a in prints:
            least = min(group[b] for b in near[a])
            changed, group[a] = changed or least < group[a], least
    rows = jobs.near_duplicates(spark, folder).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {d: (f"{prints[d]:016x}", group[d]) for d in prints}
    assert group[900_004] == 900_003


def test_document_languages(spark, corpus):
    folder, texts = corpus
    known = {r.doc_id: r.lang for r in jobs.table(spark, folder, "documents").collect()}
    rows = jobs.document_languages(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    learnt = {lang for d, lang in known.items() if lang is not None and fold(d, 5)}
    for r in rows:
        assert r.held_out == (fold(r.doc_id, 5) == 0) and 0 <= r.score <= 1
        assert r.lang_pred in learnt if re.search(r"[^\W\d_]", texts[r.doc_id] or "") else r.lang_pred == "und"
    judged = [r.lang_pred == known[r.doc_id] for r in rows if r.held_out and known[r.doc_id] and r.lang_pred != "und"]
    assert np.mean(judged) > 0.9


def test_packed_sequences(spark, corpus):
    folder, texts = corpus
    tokenizer = Tokenizer.from_str(jobs.tokenizer_file("word_bpe_49k.json").decode())
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in jobs.packed_sequences(spark, folder).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert set(pieces) == set(texts)
    for doc_id, text in texts.items():
        ids, at = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], 0
        for r in sorted(pieces[doc_id], key=lambda r: r.start):
            data = np.array(ids[r.start : r.start + r.length], "<u4").tobytes()
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(data))
            at += r.length
        assert at == len(ids)
    for own in sequences.values():
        ends = np.cumsum([length for _, length in sorted(own)])
        assert [offset for offset, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= 4096


def test_token_counts(spark, corpus):
    folder, texts = corpus
    model = sentencepiece.SentencePieceProcessor(model_proto=jobs.tokenizer_file("piece_bpe_32k.model"))
    want = {d: (len((t or "").encode()), len(model.encode(t or ""))) for d, t in texts.items()}
    rows = jobs.token_counts(spark, folder).collect()
    assert {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in rows} == {d: (b, n, n > 4096) for d, (b, n) in want.items()}


def test_document_toxicity(spark, corpus):
    folder, texts = corpus
    rows = jobs.document_toxicity(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    assert all(r.held_out == (fold(r.doc_id, 3) == 1) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows)


def test_similar_vectors(spark, corpus):
    folder, _ = corpus
    table = jobs.table(spark, folder, "embeddings").collect()
    column = next(c for c in table[0].asDict() if isinstance(table[0][c], list))
    usable = {r.vec_id: np.array(r[column], float) for r in table if r[column] and None not in r[column] and np.isfinite(r[column]).all() and any(r[column])}
    found = defaultdict(dict)
    for r in jobs.similar_vectors(spark, folder).collect():
        assert r.score == pytest.approx(np.linalg.norm(usable[r.query_id] - usable[r.vec_id]), rel=1e-12)
        found[r.query_id][r["rank"]] = r.vec_id
    hits = total = 0
    for q in (q for q in usable if q % 100 == 0):
        near = sorted((np.linalg.norm(usable[q] - v), i) for i, v in usable.items() if i != q)[:10]
        assert sorted(found[q]) == list(range(1, len(near) + 1))
        hits, total = hits + len({i for _, i in near} & set(found[q].values())), total + len(near)
    assert hits >= 0.9 * total


def test_quality_lines_and_scores_cover_every_document(spark, corpus):
    folder, texts = corpus
    assert sorted(r.doc_id for r in jobs.document_quality(spark, folder).filter("score between 0 and 1").collect()) == sorted(texts)
    assert sorted(r.doc_id for r in jobs.document_ngram_scores(spark, folder).collect()) == sorted(texts)
    for r in jobs.deduplicated_lines(spark, folder).collect():
        lost = len((texts[r.doc_id] or "").split("\n")) - len((r.text or "").split("\n"))
        assert r.text == texts[r.doc_id] if not r.n_dropped else lost in (r.n_dropped, r.n_dropped - 1)


def test_pipeline(spark, corpus):
    folder, texts = corpus
    docs = jobs.table(spark, folder, "documents")
    # A repeated row, and one whose columns are all null.
    docs = docs.unionByName(docs.filter("doc_id = 900007")).unionByName(docs.limit(1).select(*(F.lit(None).cast(t).alias(c) for c, t in docs.dtypes)))
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, folder)
        empty = stage(spark, docs.limit(0), folder)
        assert empty.count() == 0 and empty.columns == out.columns
        if name != "packing":
            assert out.columns == docs.columns
            assert {r.doc_id for r in out.collect()} <= {*texts, None}
    kept = jobs.table(spark, folder, "documents").select("doc_id", "text")
    packed = {r.doc_id for r in corpus_pipeline.run(spark, folder).select("doc_id").collect()}
    assert len(texts) // 3 < len(packed) < kept.count()
    assert not packed & {900_001, 900_002, 900_004, 900_005, 900_007}
