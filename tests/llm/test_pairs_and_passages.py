"""Near copies, repeated passages, benchmark leaks and inner products against brute force."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
import small_corpus
from supplylens.llm import leaks, near_copies, passages, top_products, words
from supplylens.llm.components import components

texts, documents, nothing = small_corpus.texts, small_corpus.documents, small_corpus.nothing


def shingles(text: str | None) -> set:
    found = (text or "").lower().split()
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def test_near_copies_equal_brute_force(documents, texts, nothing):
    sets, group = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}
    for _ in texts:
        for a, b in itertools.combinations(sorted(texts), 2):
            if sets[a] and sets[b] and 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.near_copies(documents).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in texts}
    assert got[2][1] == 0 and got[7][1] == 6
    assert near_copies.near_copies(nothing).count() == 0


def test_a_large_group_of_near_copies_is_not_compared_pair_by_pair(spark, monkeypatch):
    # Made-up edits: up to three words of one text are changed, so that only some of the copies are similar to each other.
    base, texts = [f"w{i}" for i in range(146)], []
    for i in range(400):
        draw = random.Random(i)
        edits = {draw.randrange(146): f"x{i}-{k}" for k in range(i % 4)}
        texts.append(" ".join(edits.get(at, w) for at, w in enumerate(base)))
    compared, possible = [], near_copies._possible
    monkeypatch.setattr(near_copies, "_possible", lambda pairs, *rest: compared.append(pairs.count()) or possible(pairs, *rest))
    found = near_copies.near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.component_id for r in found} == {0}
    assert sum(compared) <= 5 * len(texts)


def test_repeated_rows_stay_once(spark):
    one, two = small_corpus.sentence(1, 40), small_corpus.sentence(2, 40)
    docs = spark.createDataFrame([(one, 1), (one, 1), (one, 2), (two, None), (two, None), (one + " end", 3), (two[::-1], 4)], "text string, doc_id long")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert sorted(((r.text, r.doc_id) for r in kept), key=str) == sorted([(one, 1), (two, None), (two[::-1], 4)], key=str)


def test_components_of_a_long_chain(spark):
    links = spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {tuple(r) for r in components(links).collect()} == {(i, 0) for i in range(41)}


def test_shared_passage_is_cut_from_the_later_document(documents, texts, nothing):
    found = {r.doc_id: r for r in passages.repeated_passages(documents).collect()}
    assert {1, 2, 9} <= found.keys() and not found.keys() & {0, 3, 4, 5, 6, 7, 8, *range(10, 31)}
    assert found[9].first_doc_ids == [8]
    left = passages.without_spans(texts[9], [s.asDict() for s in found[9].spans])
    assert left.startswith(" ".join(texts[9].split()[:60])) and len(texts[9].split()) - len(left.split()) >= passages.PARAGRAPH
    assert passages.repeated_passages(nothing).count() == 0


def test_every_similar_paragraph_is_found(spark):
    texts, parts = [], []
    for i in range(200):
        passage = small_corpus.sentence(10_000 + i, 60).split()
        texts += [" ".join(passage), " ".join((small_corpus.sentence(20_000 + i, 30), *passage[20:43], "changed", small_corpus.sentence(30_000 + i, 30)))]
    for i, text in enumerate(texts):
        parts += [(i, shingles(" ".join(text.split()[a : a + passages.PARAGRAPH]))) for a in passages.paragraphs(words.word_hashes(text)[0])]
    similar = {b for (a, x), (b, y) in itertools.combinations(parts, 2) if a < b and 4 * len(x & y) >= 3 * len(x | y)}
    found = passages.repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(similar) > 10 and similar <= {r.doc_id for r in found}


def test_a_passage_is_found_behind_edited_copies_of_it(spark):
    # Made-up edits: each earlier document changes every 22nd word, so it shares phrases with the passage but no 22 words in a row.
    passage = [f"w9-{i}" for i in range(50)]
    edited = [" ".join(f"x{k}-{i}" if i % 22 == k else w for i, w in enumerate(passage)) for k in range(22)]
    sides = [small_corpus.sentence(7000 + i, 60) for i in range(4)]
    copies = [f"{sides[i]} {' '.join(passage)} {sides[i + 2]}" for i in range(2)]
    found = passages.repeated_passages(spark.createDataFrame(list(enumerate(edited + copies)), "doc_id long, text string")).collect()
    assert [(r.doc_id, r.first_doc_ids, r.component_id) for r in found] == [(23, [22], 22)]
    assert [tuple(x) for x in found[0].spans] == [(60, 110)]


def test_a_passage_is_reported_wherever_it_stands(spark):
    passage, *others = (small_corpus.sentence(4000 + i, 60) for i in range(4))
    rows = [(1, passage), (2, " ".join((others[0], passage, others[1], passage, others[2])))]
    (found,) = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [s.start // 60 for s in found.spans] == [1, 3]


def test_removals_are_clustered_and_repeated_ids_have_one_text(spark):
    one, two, *others = (small_corpus.sentence(5000 + i, 60) for i in range(6))
    rows = [(1, one), (2, f"{others[0]} {one} {others[1]} {two}"), (3, f"{two} {others[2]}"), (3, None), (3, f"z {others[3]}"), (None, one), (4, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: (r.first_doc_ids, r.component_id) for r in passages.repeated_passages(table).collect()} == {2: ([1], 1), 3: ([2], 1)}


def test_passages_are_cut_from_documents_with_clashing_columns(spark):
    # Made-up columns that bear the names of the search's own.
    passage, *others = (small_corpus.sentence(6000 + i, 60) for i in range(4))
    rows = [(1, passage, "a", 1), (2, f"{others[0]} {passage}", "b", 2), (2, f"~ {others[1]}", "c", 3), (None, None, "d", 4)]
    table = spark.createDataFrame(rows, "doc_id long, text string, spans string, text_hash int")
    got = corpus_pipeline.cut_repeated_passages(spark, table, "")
    assert got.columns == table.columns
    texts = {r.spans: r.text for r in got.collect()}
    assert texts.keys() == set("abcd") and [texts[x] for x in "acd"] == [rows[0][1], rows[2][1], None]
    assert texts["b"].strip() == others[0]


def test_repeats_are_cut_to_their_ends(spark):
    names = iter(range(10_000))
    sides, shared = ([" ".join(f"w{next(names)}" for _ in range(50)) for _ in range(n)] for n in (80, 20))
    rows = [(i, f"{sides[i]} {shared[i % 20]} {sides[i + 40]}") for i in range(40)]
    found = {r.doc_id: r.spans for r in passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {i: [(50, 100)] for i in range(20, 40)}


def test_any_shared_fifty_words_hold_a_common_paragraph():
    chance = np.random.default_rng(5)
    for _ in range(200):
        shared, *sides = (chance.integers(1, 1 << 62, n, dtype=np.uint64) for n in (50, *chance.integers(0, 90, 4)))
        cut = []
        for first, last in (sides[:2], sides[2:]):
            whole = np.concatenate((first, shared, last))
            starts = passages.paragraphs(whole)
            cut.append({tuple(whole[s : s + passages.PARAGRAPH]) for s in starts})
        assert cut[0] & cut[1]


def test_similar_paragraphs_always_collide_in_a_band():
    chance, start = np.random.default_rng(6), np.zeros(1, np.int64)
    for changed in itertools.product((0, 1, 22, 23, None), repeat=2):
        for _ in range(40):
            one = chance.integers(1, 1 << 62, passages.PARAGRAPH, dtype=np.uint64)
            other = one.copy()
            other[[c for c in changed if c is not None]] = chance.integers(1, 1 << 62)
            x, y = (set(words.shingle_hashes(p, 5).tolist()) for p in (one, other))
            if 4 * len(x & y) >= 3 * len(x | y):
                assert np.isin(passages.bands(one, start)[0], passages.bands(other, start)[0]).any()


def test_texts_hashed_together_give_the_same_bands_as_alone():
    chance = np.random.default_rng(7)
    sizes = [0, 1, 23, 24, 25, 26, 27, 0, 300, 2, 24, 90, 26, 500, 0]
    texts = [chance.integers(1, 1 << 62, n, dtype=np.uint64) for n in sizes]
    together, first = np.concatenate(texts), np.cumsum([0, *sizes])
    starts = passages.paragraphs(together, sizes)
    owner = np.searchsorted(first[1:], starts, side="right")
    keys, owners = passages.bands(together, starts, owner)
    for i, text in enumerate(texts):
        alone = passages.paragraphs(text)
        assert (starts[owner == i] - first[i]).tolist() == alone.tolist()
        assert len(alone) == 0 or sorted(keys[owners == i]) == sorted(passages.bands(text, alone)[0])


def test_leaks_are_found_with_edits(spark, documents, texts, nothing):
    passage = " ".join(texts[10].split()[10:50])
    letters = list(passage)
    letters[30] = letters[90] = "#"
    benchmark = spark.createDataFrame([(1, passage), (2, "".join(letters).upper()), (3, None), (4, "short"), (5, "quite other words " * 5)], "item_id int, text string")
    got = [tuple(r)[:2] + (texts[r.doc_id][r.start : r.end],) for r in leaks.find_leaks(documents, benchmark).where("item_id = 1").collect()]
    assert got == [(10, 1, passage)]
    assert {(r.doc_id, r.item_id) for r in leaks.find_leaks(documents, benchmark).collect()} == {(10, 1), (10, 2)}
    assert leaks.find_leaks(nothing, benchmark).count() == leaks.find_leaks(documents, benchmark.limit(0)).count() == 0


@pytest.mark.parametrize("shard", [64, 1 << 14])
def test_top_products_equal_brute_force(spark, monkeypatch, shard):
    monkeypatch.setattr(top_products, "_SHARD", shard)
    chance = np.random.default_rng(3)
    matrix = chance.integers(-3, 4, (300, 6)).astype(float)
    matrix[40:80] = matrix[40]
    rows = [(i, v.tolist()) for i, v in enumerate(matrix)] + [(900, None), (901, [1.0, None]), (902, [float("nan")] * 6)]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    got = {}
    for r in top_products.top_products(vectors, vectors.where("vec_id % 20 = 0"), 7).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    scores = matrix @ matrix.T
    for query in range(0, 300, 20):
        best = [i for i in np.lexsort((np.arange(300), -scores[query])) if i != query][:7]
        assert got.pop(query) == [(i, scores[query, i]) for i in best]
    assert not got


def test_shards_out_of_reach_are_not_searched():
    queries, bounds = np.array([[1.0, 0.0], [0.0, 2.0]]), np.array([5.0, 5.0])
    centres, radii = np.array([[4.0, 0.0], [4.5, 0.0], [0.0, -9.0], [-3.0, 2.0]]), np.array([0.5, 0.5, 1.0, 0.4])
    assert top_products.within_reach(queries, bounds, centres, radii).tolist() == [False, True, False, False]
    assert top_products.within_reach(queries, bounds - 1, centres, radii).tolist() == [True, True, False, True]


def test_repeated_vectors_count_each_and_no_vectors_give_no_rows(spark):
    # Extra columns of the caller don't matter.
    rows = spark.createDataFrame([(1, [2.0], 7), (1, [2.0], 7), (2, [3.0, 1.0], 7), (3, [], 7)], "vec_id long, vector array<double>, shard int")
    got = top_products.top_products(rows, rows.where("vec_id = 2"), 5).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in got] == [(1, 6), (1, 6), (3, 0)]
    assert top_products.top_products(rows.limit(0), rows, 5).count() == top_products.top_products(rows, rows.limit(0), 5).count() == 0


def test_hashes_follow_the_words():
    one, two = (words.word_hashes(t)[0] for t in ("A b\tc", "x a  B\nc"))
    assert (one == two[1:]).all() and len(words.word_hashes(None)[0]) == 0


def test_short_and_partial_benchmark_passages_are_found():
    question, item = "What is the capital of Burkina Faso?", " ".join(f"word{i} {small_corpus.sentence(i, 3)}" for i in range(60))
    index = leaks.PassageIndex.build(["question", "tiny", "long", "none"], [question, "Is it 7?", item, " ?! "], 0.1, 40)
    assert [(h["item_id"], h["start"], h["end"]) for h in index.search("Hm, what is the CAPITAL of Burkina Faso now")] == [("question", 4, 39)]
    assert [h["item_id"] for h in index.search("so is it 7 or 8")] == ["tiny"]
    assert not index.search("Xwhat is the capital of Burkina Faso") and not index.search("this it 7") and not index.search("") and not index.search(None)
    part = item[300:800]
    (hit,) = index.search(f"{small_corpus.sentence(900, 40)} {part} {small_corpus.sentence(901, 40)}")
    assert hit["item_id"] == "long" and hit["end"] - hit["start"] > 300
    assert [h["edits"] for h in index.search(f"before {item} after")] == [0]
