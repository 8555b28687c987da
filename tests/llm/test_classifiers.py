"""Test language ID and toxicity on held-out synthetic text and against pure-Python references."""

import math
import random
import re
from collections import Counter
from math import prod

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    SYLLABLES,
    create_documents_df,
    generate_words,
    generate_text,
)
from tests.llm.plain import normalise_text, plain_hash, reference_tokenize, splitmix64
from tests.support.tables import assert_rows_equal, table, to_tuples
from wardlake.llm.language_id import fit_language_model, identify_languages
from wardlake.llm.toxicity import (
    ToxicityModel,
    _SentenceBags,
    fit_toxicity_model,
    score_toxicity,
)

LABELLED_SCHEMA = "doc_id BIGINT, text STRING, lang STRING"
# Synthetic placeholders for toxic words.
INSULTS = ["grobnak", "grobnaks", "vexwit", "vexwitted"]


@pytest.fixture(scope="module")
def languages(spark):
    """Fit a language model in which the language "two" has two unrelated scripts."""
    rng = random.Random(17)
    lang_by_script = {"aa": "one", "bb": "two", "cc": "two"}
    rows = [
        (0, generate_text(rng, rng.randint(1, 9), script), lang_by_script[script])
        for script in [*SYLLABLES] * 80
    ]
    rows += [(0, "unlabelled text", None), (0, None, "ghost"), (0, "123", "ghost")]
    return fit_language_model(
        table(spark, LABELLED_SCHEMA, rows), sample_per_language=100
    )


def test_predicts_language_of_nearest_centroid(spark, languages):
    rng = random.Random(18)
    scripts = dict(enumerate([*SYLLABLES] * 30))
    texts = {
        doc_id: generate_text(rng, 1 + doc_id % 7, script)
        for doc_id, script in scripts.items()
    }
    result = identify_languages(create_documents_df(spark, texts), languages)
    expected = [
        (doc_id, "one" if script == "aa" else "two")
        for doc_id, script in scripts.items()
    ]
    assert_rows_equal(result.select("doc_id", "language"), expected)
    centroid_counts = dict(to_tuples(languages.centroids.groupBy("lang").count()))
    assert set(centroid_counts) == {"one", "two"} and centroid_counts["two"] > 1
    # A single centroid cannot exceed a cosine similarity of 0.71 with both unrelated scripts.
    assert result.filter("language = 'two'").agg({"score": "avg"}).first()[0] > 0.72


def test_dissimilar_and_letterless_texts_are_rejected_as_undetermined(spark, languages):
    texts = {
        1: None,
        2: "",
        3: "12 + 3 😀",
        4: "ξένη γλώσσα " * 9,
        5: "quick jaw, dizzy fox; " * 9,
    }
    result = identify_languages(create_documents_df(spark, texts), languages)
    assert_rows_equal(
        result.selectExpr(
            "doc_id", "nearest = 'und'", "score = 0", "rejected", "language"
        ),
        [(doc_id, doc_id < 4, doc_id < 4, True, "und") for doc_id in texts],
    )


def test_language_id_does_not_truncate_long_text(spark, languages):
    rng = random.Random(19)
    texts = {
        1: generate_text(rng, 2, "aa") + " 0" * 50_000 + generate_text(rng, 500, "bb")
    }
    result = identify_languages(create_documents_df(spark, texts), languages)
    assert_rows_equal(result.select("nearest"), [("two",)])


def reference_ngrams(text):
    padded = f" {' '.join(normalise_text(text).replace('0', ' ').split())} "
    ngram_counts = Counter()
    for start in range(len(padded)):
        ngram_hash = 0
        for char in padded[start : start + 4]:
            ngram_hash = (ngram_hash ^ ord(char)) * 2654435761 % 2**32
            ngram_counts[ngram_hash >> 16] += 1
    return ngram_counts


def l2_normalise(weights):
    norm = math.hypot(*weights.values())
    return Counter({ngram: weight / norm for ngram, weight in weights.items()})


def fit_reference_vectoriser(train_texts):
    doc_freq = Counter(
        ngram for text in train_texts for ngram in reference_ngrams(text)
    )

    def tf_idf(ngram, count):
        return (1 + math.log(count)) * (
            1 + math.log((1 + len(train_texts)) / (1 + doc_freq[ngram]))
        )

    return lambda text: l2_normalise(
        {ngram: tf_idf(ngram, n) for ngram, n in reference_ngrams(text).items()}
    )


@pytest.mark.parametrize("per_pass", [128, 1])
def test_scores_match_reference_tf_idf_cosine_and_ties_pick_first_language(
    spark, per_pass
):
    rng = random.Random(26)
    train_by_lang = {
        script: [generate_text(rng, rng.randint(1, 5), script) for _ in range(9)]
        for script in SYLLABLES
    }
    train_by_lang |= {
        "Twin of bb": train_by_lang["bb"],
        "twin of cc": train_by_lang["cc"],
    }
    rows = [(0, text, lang) for lang, texts in train_by_lang.items() for text in texts]
    rows += rows[:3]
    vectorise = fit_reference_vectoriser([text for _, text, _ in rows])
    centroids = {
        lang: l2_normalise(sum(map(vectorise, samples), Counter()))
        for lang, samples in train_by_lang.items()
    }

    texts = [
        generate_text(rng, 2, a) + " 42 " + generate_text(rng, 1, b)
        for a in SYLLABLES
        for b in SYLLABLES
    ]
    docs = table(
        spark, LABELLED_SCHEMA, [(n, text, None) for n, text in enumerate(texts)] * 2
    )
    model = fit_language_model(table(spark, LABELLED_SCHEMA, rows), centroids=1)
    result = identify_languages(docs, model, centroids_per_pass=per_pass).collect()
    assert sorted(row.doc_id for row in result) == sorted([*range(len(texts))] * 2)
    assert {row.nearest for row in result} == {"aa", "Twin of bb", "cc"}
    for row in result:
        vector = vectorise(texts[row.doc_id])
        similarities = {
            lang: sum(
                weight * centroids[lang][ngram] for ngram, weight in vector.items()
            )
            for lang in sorted(centroids)
        }
        assert row.nearest == max(similarities, key=similarities.get)
        assert row.score == pytest.approx(similarities[row.nearest], abs=1e-5)


def test_supports_hundreds_of_languages(spark):
    rng = random.Random(27)
    rows = [
        (n, "".join(rng.choices("abcdefgh ", k=60)), f"label {n}") for n in range(300)
    ]
    docs = table(spark, LABELLED_SCHEMA, [*rows, (None, None, None)])
    result = identify_languages(docs, fit_language_model(docs)).select(
        "doc_id", "nearest"
    )
    assert_rows_equal(
        result, [*((doc_id, lang) for doc_id, _, lang in rows), (None, "und")]
    )


@pytest.mark.parametrize(("sample_bytes", "sampled"), [(1, 1), (2500, 3)])
def test_language_sample_respects_byte_limit(spark, sample_bytes, sampled):
    docs = table(
        spark, LABELLED_SCHEMA, [(0, letter * 1000, "one") for letter in "abcdefghij"]
    )
    result = identify_languages(
        docs, fit_language_model(docs, sample_bytes=sample_bytes)
    )
    assert result.filter("score > 0.4").count() == sampled


def generate_toxic_sentence(rng):
    words = [*generate_words(rng, 7), rng.choice(INSULTS)]
    return " ".join(rng.sample(words, len(words))) + "! "


@pytest.fixture(scope="module")
def toxicity(spark):
    rng = random.Random(20)
    texts = {
        n: f"{generate_text(rng, 4)} {generate_toxic_sentence(rng) * (n % 4 == 0)}{generate_text(rng, 3)}"
        for n in range(400)
    }
    labels = [(n, int(n % 4 == 0)) for n in texts] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    labels = table(spark, "doc_id BIGINT, toxic INT", labels)
    return fit_toxicity_model(
        create_documents_df(spark, texts | {999: None}), labels, sample_per_label=250
    )


def test_locates_toxic_sentence_from_document_level_labels(spark, toxicity):
    rng = random.Random(21)
    parts = {
        n: (
            f"É {generate_text(rng, 1 + 5 * n)}\n",
            generate_toxic_sentence(rng),
            generate_text(rng, 3),
        )
        for n in range(30)
    }
    texts = {n: "".join(doc_parts) for n, doc_parts in parts.items()}
    texts |= {-1 - n: prefix + suffix for n, (prefix, _, suffix) in parts.items()}
    for doc_id, score, toxic_sentences in to_tuples(
        score_toxicity(create_documents_df(spark, texts), toxicity)
    ):
        expected = (
            [(len(parts[doc_id][0]), parts[doc_id][1])] if doc_id in parts else []
        )
        assert [(start, text) for start, text, _ in toxic_sentences] == expected
        assert (score >= 0.5) == (doc_id in parts)


def test_document_score_is_noisy_or_of_sentences_regardless_of_length(spark, toxicity):
    long_text = generate_text(random.Random(24), 20_000)
    texts = {
        1: "Grobnest to. A vexwit!\nMunsa le?",
        2: None,
        3: "",
        4: "?! ...",
        5: long_text,
    }
    result = sorted(
        to_tuples(
            score_toxicity(create_documents_df(spark, texts), toxicity, least_score=0)
        )
    )
    (_, score, sentences), *non_toxic_rows = result
    (leak_prob,) = {score for _, score, _ in non_toxic_rows}
    assert len(sentences) == 3 and leak_prob < 0.05
    assert 1 - score == pytest.approx(
        (1 - leak_prob) * prod(1 - p for *_, p in sentences), abs=1e-8
    )


def test_sample_byte_limit_preserves_minority_class(spark):
    rng = random.Random(25)
    # Each toxic text has a unique synthetic insult, which is learned only if that text is sampled.
    insults = {n: "".join(rng.choices("bdfgjqvwxz", k=8)) for n in range(0, 2000, 100)}
    texts = {n: f"{insults.get(n, 'fine')}! " * 3 for n in range(2000)}
    labels = table(
        spark, "doc_id BIGINT, toxic INT", [(n, int(n in insults)) for n in texts]
    )
    docs = create_documents_df(spark, texts).selectExpr(
        "doc_id", "rpad(text, 20000, ' ') AS text"
    )
    model = fit_toxicity_model(
        docs, labels, sample_per_label=400, sample_bytes=1_000_000
    )
    result = score_toxicity(
        create_documents_df(spark, {n: texts[n] for n in [1, *insults]}), model
    )
    assert_rows_equal(
        result.filter("score >= 0.5").select("doc_id"), [(n,) for n in insults]
    )


def reference_features(word):
    prefix_hashes = (
        splitmix64(plain_hash(word[:size]) + size) for size in (4, 5, 6, 7)
    )
    return [feature_hash % 2**22 for feature_hash in (plain_hash(word), *prefix_hashes)]


def reference_sentence_scores(text, weights):
    """Yield each sentence's logistic probability, rescaled so that zero evidence scores 0."""
    non_toxic_prior = 1 / (1 + math.exp(-5))
    for sentence in filter(None, re.split(r"(?<=\n)|(?<=[.!?]\s)", text)):
        features = (
            f for word in reference_tokenize(sentence) for f in reference_features(word)
        )
        evidence = sum(weights.get(feature, 0) for feature in features)
        yield 1 - 1 / (1 + math.exp(evidence - 5)) / non_toxic_prior


def reference_toxicity_score(text, weights):
    return 1 - math.exp(-0.02) * prod(
        1 - p for p in reference_sentence_scores(text, weights)
    )


def test_toxicity_scores_match_reference(spark):
    rng = random.Random(28)
    texts = {
        n: f"{generate_text(rng, n)} {generate_toxic_sentence(rng) * (n % 3)}É?\n"
        for n in range(12)
    }
    words = {word for text in texts.values() for word in reference_tokenize(text)}
    weights = {
        f: rng.random() / 8 for word in sorted(words) for f in reference_features(word)
    }
    model = ToxicityModel(np.array([*weights]), np.array([*weights.values()]))
    for doc_id, score, sentences in to_tuples(
        score_toxicity(create_documents_df(spark, texts), model, 0)
    ):
        expected = list(reference_sentence_scores(texts[doc_id], weights))
        assert [p for *_, p in sentences] == pytest.approx(expected, abs=1e-8)
        assert score == pytest.approx(
            reference_toxicity_score(texts[doc_id], weights), abs=1e-8
        )


def test_gradient_matches_finite_difference_of_log_loss():
    rng = random.Random(29)
    labels = {
        f"{generate_text(rng, 2)} {generate_toxic_sentence(rng) * (n % 2)}": n % 2
        for n in range(6)
    }
    bags = _SentenceBags(
        [pa.record_batch({"text": [*labels], "toxic": [*labels.values()]})]
    )
    weights = {feature: rng.random() / 8 for feature in bags.features.tolist()}

    def log_loss(feature, delta):
        perturbed = weights | {feature: weights[feature] + delta}
        return -sum(
            math.log(abs(1 - y - reference_toxicity_score(text, perturbed)))
            for text, y in labels.items()
        )

    analytic_grads = dict(zip(weights, bags.gradient(np.array([*weights.values()]))))
    for feature in rng.sample([*weights], 40):
        numerical_grad = (log_loss(feature, 1e-5) - log_loss(feature, -1e-5)) / 2e-5
        assert analytic_grads[feature] == pytest.approx(numerical_grad, abs=1e-6)
