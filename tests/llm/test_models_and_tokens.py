"""Classifiers on held-out texts, exact token ids, record files, checksums and revisits."""

from __future__ import annotations

import os

import numpy as np
import pytest
from conftest import folder
from pyspark.sql import functions as F

import small_corpus
from supplylens.llm import byte_pairs, checksums, language, quality, queries, revisits, token_records, toxicity

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no folder")

texts, documents, nothing = small_corpus.texts, small_corpus.documents, small_corpus.nothing


@pytest.mark.parametrize("query, column, least", [("document_quality", "quality", 0.95), ("document_toxicity", "toxic", 0.85)])
def test_scores_agree_with_held_out_labels(spark, query, column, least):
    labels = spark.read.parquet(f"{folder('sf0.1')}/labels.parquet")
    scored = getattr(queries, query)(spark, folder("sf0.1")).where("held_out").join(labels, "doc_id")
    assert scored.agg(F.avg((F.col("predicted") == F.col(column)).cast("int"))).first()[0] >= least


def test_languages_of_mixed_text(spark, documents, nothing):
    table = spark.read.parquet(f"{folder('sf0.01')}/documents.parquet")
    model = language.train(table)
    sample = {r.lang: r.text for r in table.where("lang IN ('en', 'de') AND n_chars BETWEEN 800 AND 1500").orderBy("doc_id").collect()}
    mixed = sample["en"] + " " + sample["de"] * 2
    rows = spark.createDataFrame([(1, mixed), (2, None), (3, "12 !"), (4, sample["en"])], "doc_id int, text string")
    got = {r.doc_id: r for r in language.label_languages(rows, model).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3, 4)] == ["de", "und", "und", "en"]
    assert {s.lang for s in got[1].spans} >= {"en", "de"} and len(got[1].spans) < 12
    assert language.train(nothing) is None


def test_models_without_labels(documents, nothing):
    labels = nothing.select("doc_id", F.lit(1).alias("toxic"))
    assert quality.train(documents, nothing) is None and toxicity.train(documents, labels) is None
    assert {r.score for r in quality.score_quality(documents, None).collect()} == {0.5}
    assert {r.score for r in toxicity.score_toxicity(documents, None).collect()} == {0.0}


def test_toxicity_threshold_follows_all_labels_not_the_sample(spark):
    # Made-up words: "vile" is always toxic, "rough" in one of eleven texts.
    kinds = ["vile"] * 100 + ["rough"] * 60 + ["rough"] * 600 + ["calm"] * 2400
    rows = [(i, f"{word} {small_corpus.sentence(i, 6)}", int(i < 160)) for i, word in enumerate(kinds)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(table, table, most=160)
    called = [np.mean([model.score(t) >= toxicity.CUT for _, t, _ in rows[a:b]]) for a, b in ((0, 100), (100, 760), (760, 3160))]
    assert called[0] > 0.8 and max(called[1:]) < 0.2


@needs_tokenizers
def test_byte_pairs_equal_tiktoken():
    import tiktoken

    ranks = byte_pairs.read_ranks(f"{TOKENIZERS}/byte_bpe_50k.tiktoken")
    known = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    chance, parts = np.random.default_rng(1), ["a", "the", " ", "  ", "\n", "é", "中", "'s", "12", "!", "<|endoftext|>", "🙂"]
    texts = ["", "a" * 3000, "中国" * 90, *("".join(chance.choice(parts, 40)) for _ in range(300))]
    coder = byte_pairs.BytePairs(ranks)
    for text, ids in zip(texts, coder.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == known.encode_ordinary(text)
        assert coder.decode(ids) == text.encode()


@needs_tokenizers
def test_records_hold_every_document_in_order(spark, documents, nothing, texts, scratch):
    from tokenizers import Tokenizer

    path = f"{TOKENIZERS}/byte_bpe_50k.json"
    token_records.write_records(documents, path, 2, f"{scratch}/records")
    got, tokenizer, at = token_records.read_records(spark, f"{scratch}/records").orderBy("doc_id").collect(), Tokenizer.from_file(path), 0
    assert [r.doc_id for r in got] == sorted(texts)
    for row in got:
        ids = [*tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 2]
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (at, ids)
        at += len(ids)
    token_records.write_records(nothing, path, 2, f"{scratch}/none")
    assert token_records.read_records(spark, f"{scratch}/none").count() == 0


@needs_tokenizers
def test_records_are_read_in_any_order_by_their_offsets(spark, documents, scratch):
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    twice = documents.union(documents.where("doc_id < 3"))
    token_records.write_records(twice, path, 2, f"{scratch}/records")
    whole = [(r.doc_id, r.ids) for r in token_records.read_records(spark, f"{scratch}/records").collect()]
    one, again, other = ([(r.doc_id, r.ids) for r in token_records.read_shuffled(spark, f"{scratch}/records", seed).collect()] for seed in (1, 1, 2))
    assert sorted(one) == sorted(other) == sorted(whole) and one == again and one != other != sorted(whole)
    some = token_records.read_shuffled(spark, f"{scratch}/records", doc_ids=documents.where("doc_id IN (2, 9)")).collect()
    assert sorted((r.doc_id, r.ids) for r in some) == sorted(x for x in whole if x[0] in (2, 9))


def test_toxicity_sample_is_bounded_by_its_letters(spark):
    rows = [(i, "some calm words here" if i % 2 else "vile awful words here", i % 2 ^ 1) for i in range(60)] + [(60, "vile calm " * 50_000, 1), (61, None, 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    seen = []
    fit, toxicity.fit = toxicity.fit, lambda coded, *rest: seen.append(sorted(map(len, coded))) or fit(coded, *rest)
    try:
        model = toxicity.train(table.select("doc_id", "text"), table.select("doc_id", "toxic"), most_letters=10_000)
    finally:
        toxicity.fit = fit
    assert len(seen[0]) == 61 and seen[0][-1] == 4
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(table, model).collect()}
    assert len(scores) == 62 and all(0 <= x <= 1 for x in scores.values())


def test_damaged_records_are_noticed():
    import io

    data = b"".join(token_records.frame([b"abc", b"", b"x" * 100]))
    assert [x for part in token_records.unframe(io.BytesIO(data)) for x in part] == [b"abc", b"", b"x" * 100]
    for bad in (data[:-1], data[:13] + b"?" + data[14:]):
        with pytest.raises(ValueError):
            list(token_records.unframe(io.BytesIO(bad)))
    assert checksums.crc32c([b"123456789"])[0] == 0xE3069283


def test_revisits_take_the_latest_earlier_response(spark):
    rows = [
        (1, "http://A.org:80/x?b=2&a=1", "2024-01-01 10:00:00", "response", 200, {"ETag": "v1", "Content-Type": "text/html", "Date": "1"}, "one"),
        (2, "http://a.org/x?a=1&b=2", "2024-01-03 10:00:00", "response", 200, {"ETag": "v2"}, "two"),
        (3, "http://a.org/x?a=1&b=2", "2024-01-03 11:00:00", "response", 500, {}, "error"),
        (4, "http://a.org/x?a=1&b=2#top", "2024-01-02 10:00:00", "revisit", 304, {"etag": "W/v1", "content-type": "none", "date": "2"}, None),
        (5, "http://a.org/x?a=1&b=2", "2024-01-04 10:00:00", "revisit", 304, {"etag": "v1"}, None),
        (6, "http://a.org/x?a=1&b=2", "2023-01-04 10:00:00", "revisit", 304, None, None), (7, None, None, "revisit", 304, {}, None),
    ]
    records = spark.createDataFrame(rows, "record_id int, url string, t string, kind string, status int, headers map<string,string>, payload string")
    got = {r.record_id: r for r in revisits.resolve_revisits(records.withColumn("fetched_at", F.to_timestamp("t"))).collect()}
    assert {i: (r.refers_to, r.outcome) for i, r in got.items()} == {4: (1, "resolved"), 5: (2, "changed"), 6: (None, "missing"), 7: (None, "missing")}
    assert got[4].headers == {"etag": "W/v1", "content-type": "text/html", "date": "2"} and got[4].payload_length == 3


def test_quality_scores_do_not_depend_on_how_rows_are_stored(spark):
    # Made-up texts: good ones are sentences, bad ones repeat a mark.
    rows = [(i, small_corpus.sentence(i, 40).capitalize() + "." if i % 4 else "buy $$$ now!! " * (i % 7 + 3)) for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    trusted = docs.where("doc_id % 4 = 1").select("doc_id")
    one, other = (quality.train(docs.repartition(parts), trusted, most=100) for parts in (3, 16))
    assert (one.weights == other.weights).all() and (one.bias, one.prior) == (other.bias, other.prior)


def test_code_points_beyond_all_letters_have_no_language(spark):
    docs = spark.createDataFrame([(1, "the house on the river", "en"), (2, "das Haus an dem Fluss", "de")] * 2, "doc_id int, text string, lang string")
    flags = spark.createDataFrame([(1, "\U0001F3F4\U000E0067\U000E0062\U000E007F 12"), (2, "\U000F0001"), (3, "das Haus")], "doc_id int, text string")
    found = language.label_languages(flags, language.train(docs)).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == ["und", "und", "de"]


def test_recurring_words_are_encoded_once(monkeypatch):
    from collections import Counter

    from supplylens.llm import byte_pairs

    monkeypatch.setattr(byte_pairs, "_REMEMBERED", 8)
    encoded = Counter()
    memory = byte_pairs.WordMemory(lambda words: encoded.update(words) or [w.encode() for w in words])
    for i in range(20):
        text = f"start often new{i} newer{i}"
        assert memory([text]) == [text.encode()]
    assert encoded[" often"] == 1


def test_new_words_are_encoded_in_one_text():
    import numpy as np

    from supplylens.llm import token_records

    asked = []

    def encode(texts):
        asked.append(texts)
        return [np.frombuffer(t.encode(), np.uint8).astype("<u4") for t in texts]

    words = [" one", " ", " tw\u00f6", " x\n", " three"]
    found = token_records._in_one_text(words, encode, np.ones(256, np.int64))
    assert found == [np.frombuffer(w.encode(), np.uint8).astype("<u4").tobytes() for w in words]
    assert asked == [[" ", " x\n"], [" one tw\u00f6 three"]]


def test_each_distinct_word_is_looked_up_once():
    class Counted(dict):
        lookups = 0

        def __getitem__(self, word):
            self.lookups += 1
            return super().__getitem__(word)

    memory = byte_pairs.WordMemory(lambda words: [w.encode() for w in words])
    memory.known = known = Counted()
    texts = ["start" + " often tw\u00f6  more" * 50, None, "", " ", "one", "often often ", "a \n b"]
    assert memory(texts) == [(t or "").encode() for t in texts]
    assert known.lookups == len(known)


def test_workers_free_the_encoder_with_its_last_use(spark):
    import gc

    def encoders(batches):
        for batch in batches:
            found = sum(type(x).__name__ == "BytePairs" for x in gc.get_objects())
            yield batch.from_pydict({"found": [found]})

    ranks = {bytes([b]): b for b in range(256)}
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(40)], "doc_id long, text string").repartition(4)
    assert byte_pairs.encode_documents(docs, ranks).where("length(ids) = 4 * length(concat('text ', doc_id))").count() == 40
    assert {r.found for r in docs.mapInArrow(encoders, "found long").collect()} == {0}
