"""The text operators on small made-up rows, against plain Python where a result is exact."""

import os
import weakref
from collections import Counter
from itertools import product
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from linkgraph.llm.decontamination import benchmark_hits, is_contaminated, without_benchmark
from linkgraph.llm.language_id import Cuts, WordScores, language_column, learn_languages, piece_finder, vocabulary
from linkgraph.llm.line_templates import without_recurring_lines
from linkgraph.llm.near_duplicates import close_links, fingerprint, near_duplicate_groups, without_near_duplicates
from linkgraph.llm.nearest_neighbours import chi_square_quantile, nearest_neighbours
from linkgraph.llm.ngram_scores import BACKOFF, add_up, block_ngrams, ngram_scores, number_words
from linkgraph.llm.packing import WordIds, first_fit_decreasing, pack, word_ids
from linkgraph.llm.quality import Shapes, junk_posteriors, learn_quality, quality_column
from linkgraph.llm.texts import letter_words, word_table
from linkgraph.llm.token_counts import count_tokens, token_count_column
from linkgraph.llm.toxicity import learn_toxicity, toxicity_column

DOCS = "doc_id long, text string, lang string, hits int, group int"
# Made-up texts: null, empty, blank, signs only, one word without an end, other scripts, a special token's name.
ODD = [None, "", " \n\t", "!!! ... ???", "a" * 3000, "漢字かな " * 40, "é😀 x\n\n\ny", "<|endoftext|> It's <s>"]


def docs(spark, texts):
    return spark.createDataFrame([(i, t, None, 0, 0) for i, t in enumerate(texts)], DOCS)


def tokenizer_file(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def prose(n, seed=0, words=500):
    draw = np.random.default_rng(seed)
    return [" ".join(f"w{x}" for x in draw.integers(0, words, 60)) for _ in range(n)]


def test_benchmark_hits(spark):
    item = " ".join(f"q{i}" for i in range(15))
    texts = [f"Start, {item.upper()}! end", " ".join(f"q{i}" for i in range(12)), "Yes short Answer.", *ODD]
    items = spark.createDataFrame([(10, item), (9, "short answer"), (None, "yes"), (3, None), (4, "")], "item_id int, text string")
    found = docs(spark, texts).select("doc_id", benchmark_hits(F.col("text"), items).alias("h")).orderBy("doc_id").collect()
    assert [(r.h.n_words, r.h.n_hit, r.h["items"]) for r in found[:3]] == [(17, 15, ["10"]), (12, 0, []), (3, 3, ["9"])]
    span = found[0].h.spans[0]
    assert texts[0][span.start : span.end] == item.upper()
    assert without_benchmark(docs(spark, texts), items).columns == docs(spark, texts).columns
    assert without_benchmark(docs(spark, texts), items.limit(0)).count() == len(texts)


def test_near_duplicates_equal_brute_force(spark):
    texts = prose(30) + ODD
    texts += [texts[0], texts[0].replace(" ", "\t"), texts[1] + " w1"]
    rows = near_duplicate_groups(docs(spark, texts)).collect()
    prints = {r.doc_id: r.fingerprint for r in rows}
    assert prints == {i: fingerprint(t) for i, t in enumerate(texts)}
    group = {i: i for i in prints}
    for _ in texts:
        for a in prints:
            near = [b for b in prints if ((prints[a] ^ prints[b]) & (2**64 - 1)).bit_count() <= 3]
            group[a] = min(group[b] for b in near)
    assert {r.doc_id: r.component_id for r in rows} == group
    left = without_near_duplicates(docs(spark, texts))
    assert sorted(r.doc_id for r in left.collect()) == sorted(set(group.values())) and "hits" in left.columns
    assert near_duplicate_groups(docs(spark, [])).count() == 0


def test_links_join_groups_with_few_rows():
    chain = [0, 7, 63, 511, 0xFFFF << 40]
    assert len(close_links(chain, 3)) == 3 and len(close_links(list(range(256)), 3)) == 255


def test_recurring_lines(spark):
    shared = "one two three four five six seven eight nine ten eleven twelve"
    texts = [f"{shared}\nmine alone here", f"other words there\n{shared}", shared.replace("ten", "10th"), "a b c\na b c", *ODD]
    got = {r.doc_id: r.text for r in without_recurring_lines(docs(spark, texts)).collect()}
    assert got[0] == texts[0] and got[1] == "other words there" and got[2] == "" and got[3] == texts[3]
    assert [got[i + 4] for i in range(len(ODD))] == ODD
    assert without_recurring_lines(docs(spark, [])).count() == 0


def test_long_lines_are_compared_by_single_tokens(spark):
    words = [f"{a}{b}" for a in "abcdefgh" for b in "stuvwxy"]
    other = ["other" if i in (10, 25, 50) else w for i, w in enumerate(words)]
    got = {r.doc_id: r.text for r in without_recurring_lines(docs(spark, [" ".join(words), " ".join(other)])).collect()}
    assert got == {0: " ".join(words), 1: ""}


def test_templates_with_two_variable_places(spark):
    # Each value of a variable place is in two lines, but no two lines have both values in common.
    lines = [f"dear reader of {'abcdef'[i]} this page was last seen by {'abcdef'[j]} and closed" for i in range(6) for j in (i, (i + 1) % 6)]
    got = {r.doc_id: r.text for r in without_recurring_lines(docs(spark, lines)).collect()}
    assert got == {i: "" if i else lines[0] for i in range(12)}


def test_short_lines_recur_too(spark):
    texts = ["Home\nRead more\n\nfirst", "Home\n\nsecond", "Read  more\nthird"]
    got = {r.doc_id: r.text for r in without_recurring_lines(docs(spark, texts)).collect()}
    assert got == {0: texts[0], 1: "\nsecond", 2: "third"}


def test_rows_of_numbers_are_different_lines(spark):
    texts = ["12 15 18\n1 2 3 4 5 6", "7 9 11\n6 5 4 3 2 1", "12 15 18\nlast", "seen 5 times since the page was made", "seen 8 times since the page was made"]
    got = {r.doc_id: r.text for r in without_recurring_lines(docs(spark, texts)).collect()}
    assert got == {0: texts[0], 1: texts[1], 2: "last", 3: texts[3], 4: ""}


def test_token_counts_equal_whole_encoding(spark):
    model = tokenizer_file("piece_bpe_32k.model")
    whole = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = ODD + [" ".join(prose(5)), "a  b   c\n\n" * 200, "x" * 500 + " y" * 100]
    assert [count_tokens(t, model, 60, 3) for t in texts] == [len(whole.encode(t or "")) for t in texts]
    assert sorted(r[0] for r in docs(spark, texts).select(token_count_column(F.col("text"), model)).collect())[0] == 0


def test_packing_is_an_exact_round_trip(spark):
    content = tokenizer_file("word_bpe_49k.json").decode()
    tokenizer, texts = Tokenizer.from_str(content), ODD + prose(40)
    rows = pack(docs(spark, texts), content, 2, capacity=128, group_characters=2000).collect()
    for i, text in enumerate(texts):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    for sequence in {r.sequence_id for r in rows}:
        inside = sorted((r.offset, r.length) for r in rows if r.sequence_id == sequence)
        assert [o for o, _ in inside] == np.cumsum([0, *(n for _, n in inside)])[:-1].tolist() and sum(inside[-1]) <= 128
    assert first_fit_decreasing([5, 4, 3, 6], 9) == ([1, 1, 0, 0], [0, 5, 6, 0])


@settings(max_examples=1500, deadline=None)
@given(st.text(st.one_of(st.characters(exclude_categories=["Cs"]), st.sampled_from("aZİßŉǰΣς'`<|>.!?=~0\n \u0307\u0338"))))
@example("İ> İstanbul. aİ!")
def test_packed_ids_equal_those_of_the_tokenizer(text):
    known = word_table(word_ids, tokenizer_file("word_bpe_49k.json").decode())
    assert np.frombuffer(known.of_text(text), "<u4").tolist() == known.tokenizer.encode(text, add_special_tokens=False).ids


def test_common_words_stay_known_among_many_rare_ones():
    known, asked = WordIds(Tokenizer.from_str(tokenizer_file("word_bpe_49k.json").decode())), Counter()
    model, known.MOST = known.model, 50
    known.model = SimpleNamespace(tokenize=lambda word: asked.update([word]) or model.tokenize(word))
    text = " ".join("common " + "".join(rare) for rare in product("abcdefg", repeat=3))
    assert np.frombuffer(known.of_text(text), "<u4").tolist() == known.tokenizer.encode(text, add_special_tokens=False).ids
    assert asked["common"] == 1 and len(known) + len(known.earlier) <= 100


def test_a_worker_drops_the_last_steps_words():
    tokenizer = tokenizer_file("word_bpe_49k.json").decode()
    scored = weakref.ref(word_table(WordScores, "some model"))
    assert word_table(WordScores, "some model") is scored()
    assert word_table(word_ids, tokenizer) is word_table(word_ids, tokenizer)
    assert scored() is None


def test_forward_pass_sums_all_segmentations():
    pieces, share = {"a": 0, "b": 1, "ab": 2}, np.array([0.5, 0.25, 0.125, 0.0625])
    cuts = Cuts.of(["ab", "aab", "c"], piece_finder(pieces), len(pieces))
    assert np.exp(cuts.log_likelihoods(share)) == pytest.approx([0.25, 0.125, 0.0625])
    rare = Cuts.of(["a" * 32], piece_finder(pieces), len(pieces)).log_likelihoods(np.full(4, 5e-11))
    assert rare == pytest.approx([32 * np.log(5e-11)])


def test_languages(spark):
    # Made-up languages with words of their own.
    rows = [(i, " ".join(w), lang, 0, 0) for i, (w, lang) in enumerate([(["haus", "und", "wieder"], "x"), (["maison", "avec", "encore"], "y")] * 5)]
    model = learn_languages(spark.createDataFrame(rows, DOCS), tokenizer_file("piece_bpe_32k.model"))
    texts = ["wieder haus", "Avec MAISON", *ODD]
    got = [r[0] for r in docs(spark, texts).orderBy("doc_id").select(language_column(F.col("text"), model)).collect()]
    assert [g.lang for g in got[:6]] == ["x", "y", "und", "und", "und", "und"] and all(0 <= g.score <= 1 for g in got)
    none = learn_languages(spark.createDataFrame([], DOCS), tokenizer_file("piece_bpe_32k.model"))
    assert docs(spark, ["a"]).select(language_column(F.col("text"), none)).first()[0].lang == "und"


@pytest.mark.parametrize("order, block_characters", [(1, 8_000_000), (3, 8_000_000), (3, 20), (4, 60)])
def test_ngram_scores_equal_direct_count(spark, order, block_characters):
    texts = ["a b a b c", "a b d", None, "", "a", "b c", "a b c d e a b c a b c", "only here twice, only here", *prose(8, words=9)]
    got = {r.doc_id: (r.n_words, r.log_score) for r in ngram_scores(docs(spark, texts), order, BACKOFF, block_characters).collect()}
    split = [tuple(w.decode() for w in letter_words(t)) for t in texts]
    own = [Counter(s[i:j] for i in range(len(s)) for j in range(i, min(i + order, len(s)) + 1) if j > i) for s in split]
    for s, counts in zip(split, own):
        counts[()] = len(s)
    whole = sum(own, Counter())
    for i, s in enumerate(split):
        logs = []
        for end in range(1, len(s) + 1):
            others = lambda ngram: whole[ngram] - own[i][ngram]
            score = BACKOFF**order / others(())
            for n in range(1, min(order, end) + 1):
                ngram = s[end - n : end]
                if others(ngram):
                    score = BACKOFF ** (order - n) * others(ngram) / others(ngram[:-1])
            logs.append(np.log(score))
        assert got[i] == (len(s), pytest.approx(np.mean(logs)) if s else None)


def test_ngram_sums_return_to_blocks_without_texts_and_hashes():
    letters = str.maketrans("0123456789", "abcdefghij")
    texts = [text.translate(letters) for text in prose(200)]
    block = number_words(pa.table({"block": [0] * 200, "doc_id": range(200), "text": texts}))
    asked = block_ngrams(block, None, range(1, 3), 4)
    sums = add_up(asked)
    assert block.nbytes < sum(map(len, texts)) and sums.nbytes < asked.nbytes / 4


def test_random_letters_score_below_prose(spark):
    draw = np.random.default_rng(9)
    noise = [" ".join("".join(chr(97 + c) for c in draw.integers(0, 26, 7)) for _ in range(60)) for _ in range(5)]
    scores = {r.doc_id: r.log_score for r in ngram_scores(docs(spark, prose(60) + noise)).collect()}
    assert max(scores[i] for i in range(60, 65)) < min(scores[i] for i in range(60))


def test_ngram_scores_of_odd_tables(spark):
    assert ngram_scores(docs(spark, [])).count() == 0
    rows = [(None, "a b", None, 0, 0), (7, "a b", None, 0, 0), (7, "b", None, 0, 0)]
    [row] = ngram_scores(spark.createDataFrame(rows, DOCS)).collect()
    # The rows of document 7 count together; the one without an id is its only model text.
    assert row[:2] == (7, 3) and row.log_score == pytest.approx(np.log([0.16 / 2, 0.4, 0.16 / 2]).mean())


def test_toxicity_on_unseen_documents(spark):
    # Made-up insult; a third of the documents that have it are labelled.
    texts = [t + (" zorgwit" if i % 5 == 0 else "") for i, t in enumerate(prose(300))]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(0, 300, 3)], "doc_id long, toxic int")
    model = learn_toxicity(docs(spark, texts), labels)
    unseen = prose(40, seed=1)
    got = [r[0] for r in docs(spark, unseen + [t + " Zorgwits!" for t in unseen] + ODD).orderBy("doc_id").select(toxicity_column(F.col("text"), model)).collect()]
    assert max(got[:40]) < 0.7 <= min(got[40:80]) and all(0 <= g <= 1 for g in got)
    assert learn_toxicity(docs(spark, texts), labels.limit(0)).score("zorgwit") < 0.01


def test_quality_finds_junk(spark):
    sound = [t.replace("w", "wo").translate(str.maketrans("0123456789", "abcdefghij")) for t in prose(150)]
    junk = ["spam " * 60, "| x | y | z | q " * 20, "BUY!! NOW!! CHEAP!! DEAL!! " * 15] * 10
    table = docs(spark, sound + junk + ODD)
    got = [r[0] for r in table.orderBy("doc_id").select(quality_column(F.col("text"), learn_quality(table))).collect()]
    assert min(got[:150]) > 0.5 > max(got[150:180]) and got[180] == 0
    posterior = junk_posteriors({"jj": 10, "ss": 90, "js": 2, "--": 5})
    assert posterior["jj"] > 0.9 > 0.1 > posterior["ss"]


def test_quality_without_documents(spark):
    model = learn_quality(docs(spark, []))
    assert [model.score(t) for t in ("some words", "", None)] == [0.5, 0.0, 0.0]


def test_shapes_cover_whole_words():
    assert Shapes()["漢字" * 30 + "12。" + "かな" * 30 + "!"] == "a0。a!"


def test_neighbours_against_brute_force(spark):
    draw = np.random.default_rng(3)
    vectors = [*draw.standard_normal((400, 16)).tolist(), *[[1.0] * 16] * 30]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    table = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, table.filter("vec_id % 10 = 0"), k=5, tree_rows=150).collect()
    data, right = np.array(vectors), 0
    for q in range(0, len(vectors), 10):
        distance = np.sqrt(((data - data[q]) ** 2).sum(1))
        distance[q] = np.inf
        best = np.lexsort((np.arange(len(data)), distance))[:5].tolist()
        mine = sorted((r.rank, r.vec_id) for r in found if r.query_id == q)
        assert len(mine) == 5 and (q < 400 or [v for _, v in mine] == best)
        right += len({v for _, v in mine} & set(best))
    assert right >= 0.9 * 5 * len(range(0, len(vectors), 10))
    assert {r.query_id for r in found} == set(range(0, len(vectors), 10))
    assert chi_square_quantile(0.95, 8) == pytest.approx(15.507, abs=0.001)
