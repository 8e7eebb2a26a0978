import random
from collections import Counter

import pytest
import regex
from pyspark.sql import functions as F

from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_random_words,
    brute_force_components,
    create_numbered_documents,
    read_sample_texts,
)
from tillstream.llm.blocks import with_cyclic_lead
from tillstream.llm.queries import compare_fingerprints, same_prose_groups
from tillstream.llm.spotsigs import (
    DEFAULT_ANCHORS,
    cluster_fingerprints,
    learn_anchors,
    jaccard_similarity,
    spot_signatures,
)

pytestmark = pytest.mark.side_by_side


def chains(text, chain=2, distance=1, anchors=DEFAULT_ANCHORS):
    words = regex.findall(r"\p{L}+", (text or "").lower())
    signatures = set()
    for position in (i for i, word in enumerate(words) if word in anchors):
        signature = [words[position]]
        for _ in range(chain):
            position += distance
            while position < len(words) and words[position] in anchors:
                position += 1
            signature += words[position : position + 1]
        if len(signature) > 1:
            signatures.add(tuple(signature))
    return signatures or {text} - {None, ""}


def generate_prose(seed, num_words):
    rng = random.Random(seed)
    return [
        rng.choice(DEFAULT_ANCHORS[:9]) if rng.random() < 0.4 else word
        for word in generate_random_words(num_words, seed)
    ]


def generate_text_variants():
    rng, texts = random.Random(4), []
    for group_id in range(12):
        for _ in range(12):
            words = generate_prose(group_id, 10 + 25 * group_id)
            start = rng.randrange(len(words))
            words[start : start + rng.randint(0, 20)] = generate_prose(
                rng.random(), rng.randint(0, 20)
            )
            texts.append(" ".join(words))
    return [*texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "the", "end of the"]


@pytest.mark.parametrize(("chain", "distance"), [(2, 1), (3, 2)])
def test_fingerprint_overlaps_match_reference_chains(spark, chain, distance):
    texts = generate_text_variants()
    rows = collect_by_id(
        create_numbered_documents(spark, texts).withColumn(
            "found", spot_signatures("text", chain=chain, distance=distance)
        )
    )
    actual = [set(rows[doc_id]["found"]) for doc_id in range(len(texts))]
    expected = [chains(text, chain, distance) for text in texts]
    assert [[len(left & right) for right in actual] for left in actual] == [
        [len(left & right) for right in expected] for left in expected
    ]


def test_signatures_ignore_case_punctuation_and_boilerplate(spark):
    texts = [
        "the quick fox ran to the old barn",
        "Home | News | Login\nTHE quick, fox ran to the old barn! Imprint",
    ]
    (left,), (right,) = collect_sorted_rows(
        create_numbered_documents(spark, texts).select(spot_signatures("text"))
    )
    assert left == right and len(left) == 3


def test_jaccard_similarity_prunes_pairs_by_length(spark):
    pairs = [
        (0, [1, 2, 3], [2, 3, 4]),
        (1, [], []),
        (2, [], [1]),
        (3, [1], [1, 2, 3, 4]),
        (4, [1], [2]),
    ]
    pairs = spark.createDataFrame(pairs, "id int, one array<long>, other array<long>")
    left, right = F.col("one"), F.col("other")
    result_df = pairs.select(
        "id",
        jaccard_similarity(left, right).alias("exact"),
        jaccard_similarity(left, right, 0.5).alias("pruned"),
    )
    assert collect_sorted_rows(result_df) == [
        (0, 0.5, 0.5),
        (1, 1, 1),
        (2, 0, 0),
        (3, 0.25, 0),
        (4, 0, 0),
    ]


@pytest.mark.parametrize("percent", [80, 44])
def test_clusters_match_brute_force(spark, percent):
    texts = generate_text_variants()
    clusters_df = cluster_fingerprints(
        create_numbered_documents(spark, texts).withColumn(
            "fingerprint", spot_signatures("text")
        ),
        percent,
    )
    assert collect_sorted_rows(clusters_df) == sorted(
        brute_force_components(dict(enumerate(map(chains, texts))), percent).items()
    )


def test_sample_clusters_match_brute_force(spark, sample_dir):
    texts = read_sample_texts(sample_dir)
    votes = Counter()
    for text in texts.values():
        votes.update(
            word
            for word, count in Counter(
                regex.findall(r"\p{L}+", text.lower())
            ).most_common(3)
            if count > 3
        )
    anchors = {
        *DEFAULT_ANCHORS,
        *sorted(votes, key=lambda word: (-votes[word], word))[:200],
    }
    expected = brute_force_components(
        {doc_id: chains(text, anchors=anchors) for doc_id, text in texts.items()}, 80
    )
    assert collect_sorted_rows(same_prose_groups(spark, sample_dir)) == sorted(
        expected.items()
    )
    assert len(set(expected.values())) < len(expected)


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], []),
        (
            [(None, "the end"), (2, "The end"), (2, "The end"), (3, None)],
            [(None, 2), (2, 2), (2, 2), (3, 3)],
        ),
    ],
)
def test_handles_empty_input_null_and_duplicate_ids_and_column_collisions(
    spark, rows, expected
):
    docs_df = documents(spark, rows).select(
        "*", spot_signatures("text").alias("fingerprint"), F.lit(0).alias("tokens")
    )
    assert collect_sorted_rows(cluster_fingerprints(docs_df)) == expected


def test_compare_fingerprints_matches_reference_chains(spark):
    texts = generate_text_variants()
    rows = [
        (i % 50 or None, text, texts[i - 1], texts[i - 2])
        for i, text in enumerate(texts)
    ]
    schema = "doc_id long, text string, edited string, next_text string"
    actual = compare_fingerprints(
        spark.createDataFrame(rows, schema), DEFAULT_ANCHORS
    ).collect()
    for row, (doc_id, text, *other_texts) in zip(actual, rows, strict=True):
        signatures = chains(text)
        similarities = [
            (
                len(signatures & other) / len(signatures | other)
                if signatures | other
                else 1
            )
            for other in map(chains, other_texts)
        ]
        assert (row.doc_id, row.n_chars, row.near_edited, row.near_next) == (
            doc_id,
            len(text or ""),
            *similarities,
        )
        assert [row.matches_edited, row.matches_next] == [
            bool(signatures) and similarity >= 0.8 for similarity in similarities
        ]
    assert 10 < sum(row.matches_next for row in actual) < len(actual) - 10
    assert (
        compare_fingerprints(spark.createDataFrame([], schema), DEFAULT_ANCHORS).count()
        == 0
    )


def test_learns_anchors_for_rare_language(spark):
    # Synthetic Cyrillic words interleaved with Russian stop words.
    to_cyrillic = str.maketrans("bcdfghklmnprstvaeiou", "бцдфгхклмнпрстваеиоу")
    words = [
        word.translate(to_cyrillic) if i % 3 else "ив"[i % 2]
        for i, word in enumerate(generate_random_words(360, 1))
    ]
    anchors = learn_anchors(
        create_numbered_documents(spark, [*generate_text_variants(), " ".join(words)]),
        count=20,
    )
    assert {"и", "в"} <= set(anchors) and learn_anchors(
        create_numbered_documents(spark, [])
    ) == tuple(sorted(set(DEFAULT_ANCHORS)))
    texts_df = spark.createDataFrame(
        [(1, " ".join(words), " ".join(words[5:]) + "!", "")],
        ["doc_id", "text", "edited", "next_text"],
    )
    assert compare_fingerprints(texts_df, anchors).first().near_edited > 0.95


@pytest.mark.parametrize(
    "keys",
    [[], [7], [None, None], [*range(0, 900, 3), *range(0, 900, 5), None]],
    ids=len,
)
def test_cyclic_lead_returns_next_value_with_wraparound(spark, keys):
    rows = [(key, f"text {i:04d}") for i, key in enumerate(keys)]
    sorted_rows = sorted(row for row in rows if row[0] is not None)
    expected = [(*row, row[1]) for row in rows if row[0] is None]
    expected += [
        (*row, next_row[1])
        for row, next_row in zip(
            sorted_rows, sorted_rows[1:] + sorted_rows[:1], strict=True
        )
    ]
    assert (
        collect_sorted_rows(with_cyclic_lead(documents(spark, rows), "doc_id", "text"))
        == expected
    )
