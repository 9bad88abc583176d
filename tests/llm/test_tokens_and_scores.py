"""Token ids, language-model scores, toxicity and fingerprints against plain versions."""
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quayside.llm.bpe import encode_documents
from quayside.llm.class_lm import exchange, score_texts, tokens, train_class_model
from quayside.llm.fingerprints import Marked, compare_with_next, fingerprint, fingerprint_documents, likeness
from quayside.llm.toxicity import sample_labelled, score_toxicity, train_toxicity


def test_ids_and_decoded_text_equal_the_tokenizers_library(odd_docs, no_docs, definition):
    library = Tokenizer.from_str(definition)
    rows = encode_documents(odd_docs, definition).collect()
    assert len(rows) == odd_docs.count()
    for row in rows:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids
        assert row.n_tokens == len(ids) and row.decoded == library.decode(ids, skip_special_tokens=False)
    assert encode_documents(no_docs, definition).count() == 0


def test_base_scores_equal_a_count_of_the_whole_corpus(odd_docs, no_docs):
    texts = odd_docs.select("doc_id", "text")
    model, counts = train_class_model(texts.where("doc_id <> 5"))
    rows = score_texts(texts, model, counts).collect()
    seen = Counter(word for row in texts.collect() if row.doc_id not in (5, None) for word in tokens(row.text))
    n, v = sum(seen.values()), len(seen)
    assert (model.n_tokens, model.n_words, len(rows)) == (n, v, texts.count())
    expected = sorted((len(tokens(row.text)), sum(seen[word] > 0 for word in tokens(row.text)),
                       round(sum(math.log10((seen[word] + 0.1) / (n + 0.1 * (v + 1))) for word in tokens(row.text)), 6)) for row in texts.collect())
    assert sorted((row.n_tokens, row.n_known, round(row.base_score, 6)) for row in rows) == expected
    assert all(row.score < 0 for row in rows)

    model, counts = train_class_model(no_docs.select("doc_id", "text"))
    assert score_texts(no_docs.select("doc_id", "text"), model, counts).count() == 0
    assert all(math.isfinite(row.score) for row in score_texts(texts, model, counts).collect())


def test_next_word_probabilities_sum_to_one_and_classes_beat_single_words(spark):
    random = np.random.default_rng(3)
    # Two made-up languages that never mix within a text.
    texts = [" ".join(f"{'ab'[at % 2]}{place}" for place in random.zipf(1.4, 60) % 300) for at in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    model, counts = train_class_model(docs.where("doc_id < 300"))
    held_out = score_texts(docs.where("doc_id >= 300"), model, counts).agg({"score": "sum", "base_score": "sum"}).first()
    assert held_out["sum(score)"] > held_out["sum(base_score)"]
    assert next_word_total(model, counts) == pytest.approx([1.0] * len(model.moves))


def next_word_total(model, others):
    """The probability of all words after each class: those of the lexicon, those beyond it and one never seen."""
    rows = [(own, 10 ** emission) for own, emission in zip(model.classes, model.emissions)]
    rows += [(row.own, 10 ** row.emission) for row in others.collect()] + [(model.rare_class, 0.1 / 10 ** model.rare_mass)]
    within = np.bincount([own for own, _ in rows], [share for _, share in rows], len(model.moves))
    return (10 ** model.moves @ np.where(within > 0, within, 1.0)).tolist()


def test_words_beyond_the_lexicon_get_classes_counts_and_scores(spark):
    random = np.random.default_rng(4)
    # Two made-up languages that never mix within a text, and a long word that always stands in one of them.
    texts = [" ".join([*(f"{'ab'[at % 2]}{place}" for place in random.zipf(1.3, 80) % 400), *["b" * 90] * (at % 2)]) for at in range(600)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    whole, nothing = train_class_model(docs.where("doc_id < 500"))
    assert [row.word for row in nothing.collect()] == [b"b" * 90]
    model, others = train_class_model(docs.where("doc_id < 500"), carried=200, clustered=60)
    assert len(model.words) <= 201 and others.count() > 200
    assert next_word_total(model, others) == pytest.approx([1.0] * len(model.moves))
    language = {own: Counter() for own in range(model.width)}
    for own, word, n in [*zip(model.classes, model.words, model.counts), *((row.own, row.word, row.n) for row in others.collect())]:
        language[own][word[:1]] += n
    apart = sum(max(found.values()) for own, found in language.items() if found and own < model.end_class)
    assert apart > 0.95 * sum(found.total() for own, found in language.items() if own < model.end_class)
    held_out = docs.where("doc_id >= 500")
    few, all_words = score_texts(held_out, model, others), score_texts(held_out, whole, nothing)
    columns = ["doc_id", "n_tokens", "n_known", F.round("base_score", 6)]
    assert sorted(few.select(*columns).collect()) == sorted(all_words.select(*columns).collect())
    sums = few.agg(F.sum("score"), F.sum("base_score")).first()
    assert sums[0] > sums[1] + 0.15 * few.agg(F.sum("n_tokens")).first()[0]


def test_exchange_parts_words_by_their_neighbours():
    words = np.array([[90, 0, 5, 0], [0, 80, 0, 5], [40, 1, 4, 0], [0, 40, 0, 4], [9, 0, 1, 0], [0, 9, 0, 1]], float)
    classes = exchange(words, classes=2)
    assert len({*classes[::2]}) == len({*classes[1::2]}) == 1 and classes[0] != classes[1]


def test_toxicity_is_learnt_from_labels_and_held_out_texts_are_told_apart(spark, odd_docs):
    random = np.random.default_rng(5)
    plain = [" ".join(f"w{place}" for place in random.integers(0, 400, 40)) for _ in range(1200)]
    rows = [(at, text + (" grumble snarl" if at % 5 == 0 else ""), int(at % 5 == 0)) for at, text in enumerate(plain)]
    docs = spark.createDataFrame([row[:2] for row in rows], "doc_id bigint, text string")
    labels = spark.createDataFrame([(row[0], row[2]) for row in rows if row[0] < 900] + [(None, 1), (1, None)], "doc_id bigint, toxic int")
    weights = train_toxicity(sample_labelled(docs, labels, rows=800))
    assert 0 < len(weights) < 200
    scores = {row.doc_id: row.score for row in score_toxicity(docs, weights).collect()}
    assert all((scores[at] >= 0.3) == (at % 5 == 0) for at in range(900, 1200))
    odd = score_toxicity(odd_docs, weights).collect()
    assert len(odd) == odd_docs.count() and all(0 <= row.score <= 1 for row in odd)
    nothing = train_toxicity(sample_labelled(docs, labels.limit(0)))
    assert nothing == {} and {row.score for row in score_toxicity(odd_docs, nothing).collect()} == {0.5}


def test_fingerprints_estimate_the_weighted_jaccard_similarity():
    random = np.random.default_rng(7)
    errors = []
    for _ in range(60):
        words = [f"w{place}" for place in random.zipf(1.3, 300) % 500]
        other = words[:random.integers(100, 300)] + [f"v{place}" for place in random.integers(0, 99, 60)]
        pairs = [Counter(zip(["", *text], text)) for text in (words, other)]
        truth = (pairs[0] & pairs[1]).total() / (pairs[0] | pairs[1]).total()
        errors.append(likeness(fingerprint(" ".join(words)), fingerprint(" ".join(other))) - truth)
    assert abs(np.mean(errors)) < 0.03 and np.std(errors) < 0.07


def test_long_unrelated_texts_are_not_alike():
    one, other = (fingerprint(" ".join(f"{name}{place}" for place in range(150_000))) for name in "ab")
    assert likeness(one, other) < 0.03


def test_each_document_meets_the_next_in_key_order(spark, odd_docs, no_docs):
    docs = spark.createDataFrame([(at * 37 % 1001, f"text {at * 37 % 1001}") for at in range(1001)], "doc_id bigint, text string").repartition(5)
    pairs = compare_with_next(docs, lambda own, following: (own.text + "|" + following.text,), {"both": "string"}).collect()
    assert {(row.doc_id, row.both) for row in pairs} == {(at, f"text {at}|text {(at + 1) % 1001}") for at in range(1001)}
    odd = compare_with_next(odd_docs, lambda own, following: (following.text,), {"both": "string"})
    assert odd.count() == odd_docs.count()
    assert [row.both for row in odd.collect() if row.doc_id is None] == [""]
    one = compare_with_next(docs.where("doc_id = 5"), lambda own, following: (following.text,), {"both": "string"}).collect()
    assert [row.both for row in one] == ["text 5"]
    assert compare_with_next(no_docs, lambda own, following: ("",), {"both": "string"}).count() == 0
    marks = {row.text: row.fingerprint for row in fingerprint_documents(odd_docs).collect()}
    assert marks[None] == marks[""] == "0" * 512 != marks["one"] and isinstance(Marked("a").text, str)


def test_neighbours_are_told_apart_among_very_large_keys(spark):
    docs = spark.createDataFrame([((1 << 60) + at * 3, str(at)) for at in range(300)], "doc_id bigint, text string").repartition(7)
    pairs = compare_with_next(docs, lambda own, following: (int(own.text), int(following.text)), {"own": "long", "following": "long"}).collect()
    assert sorted((row.own, row.following) for row in pairs) == [(at, (at + 1) % 300) for at in range(300)]
