"""Source audits, source mixes and vector clusters against plain Python on small made-up rows."""

import re
from collections import Counter, defaultdict
from hashlib import sha256
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from linkgraph.llm import source_divergence as sd
from linkgraph.llm.centroid_clusters import centroid_clusters
from linkgraph.llm.source_mixing import mix_sources

# "hits" and "rank" are names that the operators use themselves.
DOCS = "doc_id long, text string, lang string, source string, term int, rank int, size int"


def corpus(spark, rows):
    return spark.createDataFrame([(i, *row, 0, 0, 0) for i, row in enumerate(rows)], DOCS)


def made_up_rows(n, seed=5):
    draw = np.random.default_rng(seed)
    words = ["The", "the", "cat", "caterpillar", "caterpillars", "Élan", "élan", "naïve", "x", "漢字", "co-op", "a1b", "zz"]
    rows = []
    for _ in range(n):
        lang, source = [("en", "en", "de", None)[i] for i in draw.integers(0, 4, 1)][0], ("a", "b", "", None, "ç")[draw.integers(0, 5)]
        rows.append((" ".join(words[i] for i in draw.zipf(1.5, draw.integers(0, 12)) % len(words)), lang, source))
    return rows + [(None, "en", "a"), ("", "fr", "only"), ("!!! 12", "fr", "other"), ("once " * 5000, "en", "long")]


def expected_divergence(rows, least, top):
    pattern = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    documents, uses, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        terms = pattern.findall((text or "").translate(lower))
        documents[lang or ""].update(set(terms))
        uses[lang or "", source or ""].update(terms)
        groups[lang or ""].add(source or "")
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in documents[lang].items() if n >= least]
        whole = sum((uses[lang, s] for s in sources), Counter())

        def share(counts, term):
            return 1 + 10**9 * (counts[term] + 1) // (sum(counts[t] for t in kept) + len(kept))

        def ranked(part, source, values, limit=None):
            order = sorted(values.items(), key=lambda x: (-x[1], x[0].encode()))
            out.update((lang, source, part, item, value, rank) for rank, (item, value) in enumerate(order[:limit], 1))

        for source in sources:
            own = {t: share(uses[lang, source], t) for t in kept}
            pairs = {}
            for other in sources - {source}:
                pairs[other] = sum((own[t] - q) ** 2 // q for t in kept for q in [share(uses[lang, other], t)])
            ranked("pair", source, pairs)
            typical = {t: share(whole, t) for t in kept if uses[lang, source][t]}
            ranked("term", source, {t: (own[t] - q) ** 2 // q for t, q in typical.items() if own[t] > q}, top)
    return out


@pytest.mark.parametrize("least, top, block_terms", [(3, 200, 50_000), (2, 2, 3)])
def test_source_divergence_equals_direct_count(spark, least, top, block_terms):
    rows = made_up_rows(150)
    found = sd.source_divergence(corpus(spark, rows), least, top, block_terms).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == expected_divergence(rows, least, top)


def test_source_divergence_of_no_documents(spark):
    assert sd.source_divergence(corpus(spark, [])).count() == 0


def test_prefixes_and_terms_are_told_apart_by_sorting(monkeypatch):
    calls, unique = [], np.unique
    monkeypatch.setattr(np, "unique", lambda *args, **options: calls.append(options) or unique(*args, **options))
    batch = pa.record_batch([["x", "x"], ["s", "t"], [b"ab abc ab", b"abc"]], names=["lang", "source", "text"])
    [found] = sd.count_prefixes(iter([batch]), 3, None)
    assert found.to_pydict() == {"lang": ["x", "x"], "term": [b"ab", b"abc"], "documents": [1, 2]}
    [found] = sd.count_terms(iter([batch]), SimpleNamespace(may_have=lambda lang, terms: np.ones(len(terms), bool)))
    assert sum(found["n"].to_pylist()) == 4
    # Without counts, numpy would tell numbers apart by a slow hash table.
    assert calls and all(calls)


def test_shares_are_exact_for_large_counts(spark):
    n, total = [0, 7, 10**12, 5 * 10**15], [1, 3, 10**13 + 1, 5 * 10**15 + 9]
    want = [1 + 10**9 * (a + 1) // b for a, b in zip(n, total)]
    assert sd.shares(np.array(n), np.array(total)).tolist() == want
    table = spark.createDataFrame(list(zip(n, total)), "n long, total long")
    assert [r[0] for r in table.select(sd.share(F.col("n"), F.col("total"))).collect()] == want


@pytest.mark.parametrize("sizes", [{"RUN_BYTES": 5}, {"BLOCK_WORDS": 3, "BLOCK_BYTES": 20}, {"BLOCK_DOCUMENTS": 2}])
def test_texts_are_counted_in_parts(monkeypatch, sizes):
    for name, size in sizes.items():
        monkeypatch.setattr(sd, name, size)
    texts = ["Ab é abcdefgh  ab", "", "abcdefxy é", "ab", "abcd1ab", "漢字漢字"] * 2
    langs = ["x", "x", "y", "x", "y", "x"] * 2
    batch = pa.record_batch([langs, ["s"] * 12, pa.array([t.encode() for t in texts])], names=["lang", "source", "text"])
    terms = [re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", t.lower()) for t in texts]

    class All:
        may_have = staticmethod(lambda lang, terms: np.ones(len(terms), bool))

    def total(batches, column):
        return sum((Counter({(r["lang"], r["term"]): r[column]}) for b in batches for r in b.to_pylist()), Counter())

    for length in (3, 6):
        want = Counter((lang, p) for lang, own in zip(langs, terms) for p in {t.encode()[:length] for t in own})
        assert total(sd.count_prefixes(iter([batch]), length, All), "documents") == want
    assert total(sd.count_terms(iter([batch]), All), "documents") == Counter((g, t.encode()) for g, own in zip(langs, terms) for t in set(own))
    assert total(sd.count_terms(iter([batch]), All), "n") == Counter((g, t.encode()) for g, own in zip(langs, terms) for t in own)


def expected_targets(sizes, weights, words, most):
    capped = set()
    while True:
        free = {s: weights[s] for s in sizes if s not in capped}
        room = words - sum(most * sizes[s] for s in capped)
        target = {s: room * w / sum(free.values()) for s, w in free.items()}
        over = {s for s, t in target.items() if t > most * sizes[s] * (1 + 1e-12)}
        if not over:
            return target | {s: most * sizes[s] for s in capped}
        capped |= over


@pytest.mark.parametrize("part_rows", [7, 100_000])
def test_mix_takes_each_source_to_its_target(spark, part_rows):
    rows = [(text, "en", source) for text, _, source in made_up_rows(300)] + [("w " * 900, "en", "b"), ("x\ty\x0bz z", "en", "a")]
    docs = corpus(spark, rows)
    found = mix_sources(docs, part_rows=part_rows).orderBy("doc_id").collect()
    sizes, taken = Counter(), Counter()
    for row, (text, _, source) in zip(found, rows):
        assert row.size == len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) and row.source == source
        assert 0 <= row.taken <= 2 * row.size
        sizes[source] += row.size
        taken[source] += row.taken
    names = sorted((s for s in {r[2] for r in rows} if s is not None), key=str.encode) + [None]
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    targets = expected_targets({s: sizes[s] for s in names}, weights, 1.5 * sum(sizes.values()), 2)
    for row in found:
        assert row.source_size == sizes[row.source] and row.target == pytest.approx(targets[row.source])
    assert all(abs(taken[s] - targets[s]) <= 0.5 for s in names)
    # At most one document of a source is cut; the others come a whole number of times.
    for s in names:
        assert sum(r.taken not in (0, r.size, 2 * r.size) for r in found if r.source == s) <= 1
    assert mix_sources(docs.repartition(5), part_rows=part_rows).orderBy("doc_id").collect() == found


def test_mix_of_empty_tables_and_texts(spark):
    assert mix_sources(corpus(spark, [])).count() == 0
    found = mix_sources(corpus(spark, [(None, None, "a"), ("", None, None)])).collect()
    assert [(r.size, r.target, r.taken) for r in found] == [(0, 0.0, 0)] * 2


def expected_clusters(vectors, k, rounds):
    points = {i: np.floor(256 * np.array(v, float)).astype(int) for i, v in vectors.items()}
    order = sorted(points, key=lambda i: sha256(f"2:{i}".encode()).hexdigest())
    centroids = [points[i] for i in order[:k]]

    def assign():
        return {i: int(np.argmin([((p - c) ** 2).sum() for c in centroids])) for i, p in points.items()}

    for _ in range(rounds):
        found = assign()
        for c in set(found.values()):
            own = [points[i] for i in points if found[i] == c]
            centroids[c] = sum(own) // len(own)
    return {i: (c, int(((points[i] - centroids[c]) ** 2).sum())) for i, c in assign().items()}, centroids


@pytest.mark.parametrize("dimensions, k", [(8, 6), (5, 40), (1, 3)])
def test_clusters_equal_direct_rounds(spark, dimensions, k):
    draw = np.random.default_rng(dimensions)
    good = [*(draw.standard_normal((150, dimensions)) + 4 * draw.integers(0, 3, (150, 1))).tolist(), *[[0.5] * dimensions] * 20, [900.0] * dimensions]
    odd = [None, [], [1.0] * (dimensions + 1), [float("nan")] * dimensions, [float("inf")] * dimensions, [None] * dimensions]
    table = spark.createDataFrame([(i, v, 0) for i, v in enumerate(good + odd)], "vec_id long, embedding array<double>, cluster int")
    members, centroids = centroid_clusters(table, k=k, rounds=3, dimensions=dimensions)
    want, ends = expected_clusters(dict(enumerate(good)), k, 3)
    assert {r.vec_id: (r.cluster, r.distance) for r in members.collect()} == want
    assert {r.cluster: r.centroid for r in centroids.collect()} == {i: c.tolist() for i, c in enumerate(ends)}


def test_clusters_of_few_or_too_large_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert [d.count() for d in centroid_clusters(spark.createDataFrame([], schema))] == [0, 0]
    with pytest.raises(Exception, match="too large"):
        centroid_clusters(spark.createDataFrame([(1, [1e30] * 64)], schema))
