"""Tests for toxicity training and scoring. All insults are made-up words."""

import math
import random
import re

import numpy as np
import pytest

from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_random_words,
    create_numbered_documents,
    read_sample_rows,
)
from tillstream.llm import queries, toxicity
from tillstream.llm.letters import TokenizedTexts
from tillstream.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity

pytestmark = pytest.mark.side_by_side

LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on a corpus where every fourth document has one insult in a random sentence."""
    rng = random.Random(5)
    vocabulary = generate_random_words(300, 5)
    texts = []
    for doc_id in range(400):
        sentences = [rng.choices(vocabulary, k=8) for _ in range(rng.randint(1, 20))]
        if doc_id % 4 == 0:
            rng.choice(sentences).insert(
                3, rng.choice(["zorkwit", "zorkwits", "quuxface"])
            )
        texts.append(". ".join(map(" ".join, sentences)))
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)] + [
        (None, 1),
        (1, None),
        (2, 7),
        (4, 0),
        (999, 1),
    ]
    labels = spark.createDataFrame(labels, LABEL_SCHEMA)
    return train_toxicity(
        create_numbered_documents(spark, texts),
        labels,
        max_documents=300,
        max_occurrences=250,
    )


def test_returns_toxic_sentence_spans(spark, model):
    text = "😀 All is well. You Zorkwitted fool! Good day\nquuxface\n\nThe end"
    (row,) = (
        score_toxicity(create_numbered_documents(spark, ["calm words", text]), model)
        .filter("doc_id = 1")
        .collect()
    )
    assert [text[span.start : span.end] for span in row.toxic_sentences] == [
        "You Zorkwitted fool!",
        "quuxface",
    ]


def test_benign_words_in_duplicated_toxic_text_are_not_flagged(spark):
    rng = random.Random(6)
    vocabulary = generate_random_words(50, 6)
    texts = [
        " ".join(rng.choices(vocabulary, k=9)) + " zorkwit" * (doc_id % 5 == 0)
        for doc_id in range(200)
    ]
    texts += [f"Copy {doc_id}: your marmalade is a zorkwit" for doc_id in range(30)]
    labels_df = spark.createDataFrame(
        [(doc_id, int("zorkwit" in text)) for doc_id, text in enumerate(texts)],
        LABEL_SCHEMA,
    )
    scored_df = score_toxicity(
        create_numbered_documents(spark, ["marmalade", "zorkwit"]),
        train_toxicity(create_numbered_documents(spark, texts), labels_df),
    )
    assert [
        score >= 0.5 for _, score in collect_sorted_rows(scored_df, "doc_id", "score")
    ] == [False, True]


def test_sentence_scores_combine_by_noisy_or(spark, model):
    rows = collect_by_id(
        score_toxicity(
            create_numbered_documents(spark, ["", "zorkwit here. and there. quuxface"]),
            model,
            threshold=0,
        )
    )
    non_toxic_probability = 1 - rows[0]["score"]
    for span in rows[1]["toxic_sentences"]:
        non_toxic_probability *= 1 - span["score"]
    assert len(rows[1]["toxic_sentences"]) == 3 and rows[1]["score"] == pytest.approx(
        1 - non_toxic_probability
    )


def reference_toxicity_probability(sentences, bias, leak):
    """Return the noisy-OR probability over sentences, each given as a list of feature weights."""
    return 1 - math.exp(-leak) * math.prod(
        1 / (1 + math.exp(bias + sum(weights))) for weights in sentences if weights
    )


def test_scores_match_python_reference(spark):
    rng = random.Random(7)
    vocabulary = generate_random_words(40, 7)
    hashes = toxicity._extract_features(TokenizedTexts([" ".join(vocabulary[:8])]))
    features = {
        (prefix_len, word[:prefix_len]): (hashes[feature_type, i], rng.uniform(0, 1.5))
        for feature_type, prefix_len in enumerate((None, 4, 5, 6))
        for i, word in enumerate(vocabulary[:8])
    }
    model = ToxicityModel(
        *map(np.array, zip(*sorted(features.values()), strict=True)),
        bias=-5.0,
        leak=0.02,
    )
    word_forms = [*vocabulary, *(f"{word.upper()}s" for word in vocabulary)]
    separators = [" ", " ", ", ", ".", ". ", "? ", "\n"]
    texts = [
        "".join(
            rng.choice(word_forms) + rng.choice(separators) for _ in range(num_words)
        )
        for num_words in range(80)
    ]

    def get_feature_weights(sentence):
        stems = (
            (prefix_len, word[:prefix_len])
            for word in re.findall("[a-z]+", sentence)
            for prefix_len in (None, 4, 5, 6)
        )
        return [features[stem][1] for stem in stems if stem in features]

    expected = [
        reference_toxicity_probability(
            map(get_feature_weights, re.split(r"\n|[.!?] ", text.lower())), -5.0, 0.02
        )
        for text in texts
    ]
    assert [
        row[1]
        for row in collect_sorted_rows(
            score_toxicity(create_numbered_documents(spark, texts), model),
            "doc_id",
            "score",
        )
    ] == pytest.approx(expected)


def test_gradient_matches_finite_differences_of_reference_loss():
    docs = [[[0, 1], [2]], [[1, 1]], [], [[0], [2, 3], [3]], []]
    labels = [True, False, True, True, False]
    sentences = [
        (doc_id, features) for doc_id, doc in enumerate(docs) for features in doc
    ]
    occurrences = np.array(
        [
            (sentence_id, feature)
            for sentence_id, (_, features) in enumerate(sentences)
            for feature in features
        ]
    )
    training_set = toxicity._TrainingSet(
        np.array(labels), np.array([doc_id for doc_id, _ in sentences]), *occurrences.T
    )

    def compute_loss(params):
        probabilities = (
            reference_toxicity_probability(
                [list(params[features]) for features in doc],
                toxicity._BIAS,
                math.exp(params[-1]),
            )
            for doc in docs
        )
        return -sum(
            math.log(probability if label else 1 - probability)
            for probability, label in zip(probabilities, labels, strict=True)
        )

    params = np.array([3.0, 4.5, 7.0, 0.5, -3.0])
    numerical_gradient = [
        (compute_loss(params + step) - compute_loss(params - step)) / 2e-6
        for step in 1e-6 * np.eye(5)
    ]
    assert training_set.gradient(params[:-1], math.exp(params[-1])) == pytest.approx(
        numerical_gradient, rel=1e-5
    )


def test_retains_all_terms_of_large_toxic_vocabulary(spark):
    rng = random.Random(8)
    insults = [f"z{word}" for word in generate_random_words(4000, 8)]
    vocabulary = generate_random_words(99, 9)
    occurrences = [
        insult for _ in range(12) for insult in rng.sample(insults, len(insults))
    ]
    texts = [
        " ".join(
            f"{insult} {rng.choice(vocabulary)}." for insult in occurrences[start::600]
        )
        for start in range(600)
    ]
    texts += [" ".join(rng.choices(vocabulary, k=80)) for _ in range(3000)]
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id < 600)) for doc_id in range(len(texts))], LABEL_SCHEMA
    )
    trained_model = train_toxicity(create_numbered_documents(spark, texts), labels_df)
    assert len(trained_model.features) > 12_000
    assert (
        score_toxicity(create_numbered_documents(spark, insults), trained_model)
        .filter("score < 0.5")
        .count()
        == 0
    )


def test_edge_case_texts_are_non_toxic_and_long_texts_are_not_truncated(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "Nothing here. " * 100_000,
        "Nothing here. " * 100_000 + "zorkwit",
    ]
    rows = collect_by_id(
        score_toxicity(
            create_numbered_documents(spark, texts).selectExpr("*", "'x' AS score"),
            model,
        )
    )
    assert [rows[doc_id]["score"] >= 0.5 for doc_id in range(len(texts))] == [False] * (
        len(texts) - 1
    ) + [True]
    assert rows[0]["score"] == rows[1]["score"] > 0 and rows[0]["toxic_sentences"] == []


@pytest.mark.parametrize(
    ("labels", "toxic"),
    [([], False), ([(0, 0), (1, 0)], False), ([(0, 1), (1, 1)], True)],
)
def test_handles_empty_or_single_class_labels(spark, labels, toxic):
    docs_df = documents(spark, [(0, "one text"), (1, None), (1, None), (None, "other")])
    trained_model = train_toxicity(docs_df, spark.createDataFrame(labels, LABEL_SCHEMA))
    assert [
        score >= 0.5
        for (score,) in collect_sorted_rows(
            score_toxicity(docs_df, trained_model), "score"
        )
    ] == [toxic] * 4
    assert (
        score_toxicity(create_numbered_documents(spark, []), trained_model).collect()
        == []
    )


def test_held_out_precision_and_recall(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows = collect_by_id(queries.toxicity_scores(spark, data_dir))
    held_out = [
        (rows[row["doc_id"]], row["toxic"])
        for row in read_sample_rows(data_dir, "labels")
        if rows[row["doc_id"]]["held_out"]
    ]
    true_positives = sum(row["predicted"] and toxic for row, toxic in held_out)
    predicted_positives = sum(row["predicted"] for row, _ in held_out)
    assert true_positives >= 0.9 * predicted_positives and true_positives >= 0.9 * sum(
        toxic for _, toxic in held_out
    )
