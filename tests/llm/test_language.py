from collections import Counter

import pytest
import regex

from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    collect_by_id,
    documents,
    create_numbered_documents,
    read_sample_rows,
)
from tillstream.llm import queries
from tillstream.llm.language import identify_languages, train_language_profiles

pytestmark = pytest.mark.side_by_side

TRAINING_SAMPLES = [
    (
        "en",
        "the quick brown fox jumps over the lazy dog and then they think of nothing",
    ),
    ("en", "There is another thing that the others would rather have."),
    (
        "de",
        "der schnelle braune Fuchs springt über den faulen Hund und schläft nicht ein",
    ),
    ("ru", "съешь же ещё этих мягких французских булок да выпей чаю"),
    (None, "zzz zzz zzz"),
    ("xx", None),
]
PROFILE_SIZE = 60


def rank_ngrams(text):
    counts = Counter(
        padded[start : start + size]
        for padded in (f" {word} " for word in regex.findall(r"\p{L}+", text.lower()))
        for size in (1, 2, 3)
        for start in range(len(padded) - size + 1)
    )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[
        :PROFILE_SIZE
    ]


def closest(text):
    ngrams, scores = rank_ngrams(text), {}
    for language in ("de", "en", "ru"):
        profile = rank_ngrams(
            " ".join(text for label, text in TRAINING_SAMPLES if label == language)
        )
        distance = sum(
            abs(profile.index(ngram) - rank) if ngram in profile else PROFILE_SIZE
            for rank, ngram in enumerate(ngrams)
        )
        scores[language] = 1 - distance / (len(ngrams) * PROFILE_SIZE)
    best_language = max(scores, key=scores.get)
    return best_language, pytest.approx(scores[best_language])


@pytest.fixture(scope="module")
def profiles(spark):
    return train_language_profiles(
        spark.createDataFrame(TRAINING_SAMPLES, "lang string, text string"),
        PROFILE_SIZE,
    )


def test_scores_match_reference_out_of_place_distance(spark, profiles):
    texts = [
        "THE other thing",
        "nicht schnell, über den",
        "этих булок",
        "a",
        "日本語",
        "x" * 50_000 + " the" * 90_000,
    ]
    rows = collect_by_id(
        identify_languages(create_numbered_documents(spark, texts), profiles)
    )
    assert [
        (rows[doc_id]["lang_pred"], rows[doc_id]["score"])
        for doc_id in range(len(texts))
    ] == [*map(closest, texts)]
    assert [rows[doc_id]["lang_pred"] for doc_id in range(3)] == ["en", "de", "ru"]


def test_handles_texts_without_letters_duplicate_rows_and_column_collisions(
    spark, profiles
):
    docs_df = documents(
        spark, [(None, None), (1, ""), (2, "12 ½ !? 😀"), (2, "12 ½ !? 😀")]
    ).selectExpr("*", "'x' AS SCORE")
    assert (
        collect_sorted_rows(identify_languages(docs_df, profiles), "lang_pred", "score")
        == [("und", 0.0)] * 4
    )


def test_handles_empty_inputs(spark, profiles):
    assert (
        identify_languages(create_numbered_documents(spark, []), profiles).collect()
        == []
    )
    empty_profiles = train_language_profiles(
        spark.createDataFrame([], "lang string, text string")
    )
    assert collect_sorted_rows(
        identify_languages(create_numbered_documents(spark, ["words"]), empty_profiles),
        "lang_pred",
    ) == [("und",)]


def test_held_out_accuracy(spark, sample_dir):
    rows = collect_by_id(queries.document_languages(spark, sample_dir))
    is_correct = [
        rows[row["doc_id"]]["lang_pred"] == row["lang"]
        for row in read_sample_rows(sample_dir, "documents")
        if rows[row["doc_id"]]["held_out"]
    ]
    assert len(is_correct) > 100 and sum(is_correct) >= 0.98 * len(is_correct)
