"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import random
import re
from collections import Counter
from hashlib import sha256

import pytest
import regex

from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    create_numbered_documents,
    uses_python_workers,
    read_sample_texts,
)
from tillstream.llm import queries
from tillstream.llm.pii import CANDIDATE_PATTERN, detect_pii, redact_pii

pytestmark = pytest.mark.side_by_side

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def is_valid_pii(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(reversed(digits))
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    return {
        "email": True,
        "card": 14 <= len(digits) <= 19 and luhn_sum % 10 == 0,
        "phone": 10 <= len(digits) <= 15,
    }[kind]


def find_seed_spans(text):
    matches = [
        (match.start(), priority, kind, match.end())
        for priority, (kind, pattern) in enumerate(REFERENCE_PATTERNS.items())
        for match in re.finditer(pattern, text)
        if is_valid_pii(kind, match[0])
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def collect_pii_spans(spark, texts, **options):
    rows = collect_by_id(detect_pii(create_numbered_documents(spark, texts), **options))
    return [
        [(span["kind"], span["start"], span["end"]) for span in rows[doc_id]["pii"]]
        for doc_id in range(len(texts))
    ]


def test_seed_spans_match_reference_patterns(spark):
    rng = random.Random(3)
    fragments = [
        "a@b.co",
        "_x",
        "@",
        ".",
        "-",
        " ",
        "1",
        "25",
        "256",
        "1.2.3.4",
        "+1 (555) ",
        "4111 1111 1111 1111",
        "😀",
        "é",
        "\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(400)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.256.1.2.3",
        "+4111111111111111",
        "+378282246310005",
        "0000000001.2.3.4",
    ]
    actual = [
        [span for span in spans if span[0] in REFERENCE_PATTERNS]
        for spans in collect_pii_spans(spark, texts)
    ]
    assert actual == [find_seed_spans(text) for text in texts]
    assert {kind for spans in actual for kind, _, _ in spans} == set(REFERENCE_PATTERNS)


def test_handles_edge_case_and_very_long_texts(spark):
    long_runs = [
        "1" * 200_000,
        "1 " * 100_000 + "a",
        "x" * 200_000 + " @",
        "(" * 200_000 + "1",
        "+1" + "." * 200_000,
    ]
    many_ips_text = "é 10.0.0.1 " * 5000
    actual = collect_pii_spans(
        spark, [*EDGE_CASE_TEXTS, *long_runs, "a@b" + ".c" * 50_000, many_ips_text]
    )
    assert actual[:-2] == [[]] * (len(EDGE_CASE_TEXTS) + len(long_runs))
    assert actual[-2:] == [[("email", 0, 100_003)], find_seed_spans(many_ips_text)]


@pytest.fixture(scope="module")
def bootstrap_texts():
    """Return texts where "hotline" precedes both seed and local phone numbers, and "dial" only local ones."""
    texts = [f"Our hotline: +1 202 555 01{number:02d} today" for number in range(60)]
    texts += [
        f"Our hotline: 555-02{number:02d} today. Just dial 555-02{number:02d} now"
        for number in range(14)
    ]
    return [
        *texts,
        "Or dial 555-0999 now",
        "See order 555-0777 now",
        "Anyway, 555-0203 it is",
    ]


def test_labels_propagate_to_unseen_identifiers_one_hop_per_pass(
    spark, bootstrap_texts
):
    one_pass = collect_pii_spans(spark, bootstrap_texts, passes=1)
    three_passes = collect_pii_spans(spark, bootstrap_texts, min_confidence=0.6)
    assert (
        one_pass[60]
        == three_passes[60]
        == [("likely_phone", 13, 21), ("likely_phone", 39, 47)]
    )
    assert one_pass[-3:] == [[], [], [("likely_phone", 8, 16)]]
    assert three_passes[-3:] == [
        [("likely_phone", 8, 16)],
        [],
        [("likely_phone", 8, 16)],
    ]
    assert three_passes[0] == [("phone", 13, 28)]


def reference_bootstrap(texts, min_score):
    """Return each text's learned (kind, start, end, score) spans and the number of passes that raised a score."""
    identifiers_by_pattern, candidates = {}, []
    for text in texts:
        seeds = find_seed_spans(text)
        spans = [
            match.span()
            for match in regex.finditer(CANDIDATE_PATTERN, text)
            if len(match[0]) >= 6
        ]
        candidates.append(
            [
                (a, b)
                for a, b in spans
                if all(b <= start or end <= a for _, start, end in seeds)
            ]
        )
        for kind, start, end in [*seeds, *((None, *span) for span in candidates[-1])]:
            left_context = regex.search(
                r"(\p{L}+\P{L}{1,4})?(\p{L}+\P{L}{0,4})\Z", text[:start].lower()
            )
            right_context = regex.match(r"\P{L}{1,4}\p{L}+", text[end:].lower())
            for pattern in (
                {
                    left_context[0],
                    left_context[2],
                    right_context and f"{left_context[2]}\t{right_context[0]}",
                }
                - {None}
                if left_context
                else ()
            ):
                identifiers_by_pattern.setdefault(pattern, {})[text[start:end]] = kind
    learned, passes = {}, 0
    while True:
        updates = {}
        for identifiers in identifiers_by_pattern.values():
            votes = Counter()
            for value, seed_kind in identifiers.items():
                score, kind = (
                    (100, seed_kind) if seed_kind else learned.get(value, (0, ""))
                )
                votes[kind] += score
            total, kind = max((total, kind) for kind, total in votes.items())
            score = total // (len(identifiers) + 2)
            for value, seed_kind in identifiers.items():
                if (
                    not seed_kind
                    and score >= min_score
                    and score > learned.get(value, (0,))[0]
                ):
                    updates[value] = max(updates.get(value, (0,)), (score, kind))
        if not updates:
            break
        learned, passes = learned | updates, passes + 1
    scored_spans = (
        ((learned.get(text[a:b]), a, b) for a, b in spans)
        for text, spans in zip(texts, candidates, strict=True)
    )
    return [
        [(f"likely_{best[1]}", a, b, best[0] / 100) for best, a, b in spans if best]
        for spans in scored_spans
    ], passes


def test_bootstrap_converges_to_reference_fixed_point(spark):
    """Each cue word precedes all the numbers of one hop and those of the next hop, which has a third as many."""
    numbers_by_hop = [[f"+1 202 555 {number:04d}" for number in range(729)]]
    numbers_by_hop += [
        [f"55{hop}-{number:04d}" for number in range(3 ** (6 - hop))]
        for hop in range(1, 5)
    ]
    cues = ["Hotline", "dial", "ring", "Durchwahl" * 8]
    texts = [
        f"{cue}: {value} now"
        for hop, cue in enumerate(cues)
        for value in numbers_by_hop[hop] + numbers_by_hop[hop + 1]
    ]
    texts += [
        "invoice 559-0000 is due",
        *(
            f"write to é{number}@intranet, x{number}@mail.example"
            for number in range(9)
        ),
    ]
    expected, passes = reference_bootstrap(texts, 60)
    rows = collect_by_id(
        detect_pii(create_numbered_documents(spark, texts), min_confidence=0.6)
    )
    actual = [
        [tuple(span.values()) for span in rows[doc_id]["pii"] if span["score"] < 1]
        for doc_id in range(len(texts))
    ]
    assert (
        actual == expected
        and passes > 4
        and actual[texts.index(f"{cues[3]}: {numbers_by_hop[4][0]} now")]
    )


def test_redacts_secrets_but_not_keyword_mentions(spark):
    # These credentials are fake.
    secrets = [
        f'token = "{"0a" * 20}"',
        "API_KEY=abcd1234abcd1234",
        "password: 'correcthorse'",
        "AKIA" + "X" * 16,
    ]
    secrets += ["-----BEGIN RSA PRIVATE KEY-----\nAAAA\n-----END RSA PRIVATE KEY-----"]
    non_secrets = [
        "The secret: perseverance",
        'token = ""',
        "a token of 12345 thanks",
        "token=" * 50_000,
    ]
    texts = [f"use {secret} here" for secret in secrets] + non_secrets
    redacted = collect_sorted_rows(redact_pii(create_numbered_documents(spark, texts)))
    assert [text for _, text in redacted] == ["use [SECRET] here"] * len(
        secrets
    ) + non_secrets


def test_duplicates_do_not_increase_confidence(spark):
    assert (
        collect_pii_spans(
            spark, ["hotline: +1 202 555 0100"] * 50 + ["hotline: 555-0200"]
        )[-1]
        == []
    )


def test_redaction_handles_overlaps_duplicate_rows_and_column_collisions(spark):
    rows = [
        (1, "😀 a@b.co,\ufeff1.2.3.4"),
        (1, "call +378282246310005 now"),
        (None, "a@b.co"),
        (None, "a@b.co"),
        (2, None),
        (3, "ok"),
    ]
    docs_df = documents(spark, rows).selectExpr("*", "7 AS document", "8 AS pii")
    redacted_df = redact_pii(docs_df)
    assert redacted_df.columns == docs_df.columns and not uses_python_workers(
        redacted_df
    )
    assert collect_sorted_rows(redacted_df, "doc_id", "text", "pii") == [
        (None, "[EMAIL]", 8),
        (None, "[EMAIL]", 8),
        (1, "call [PHONE] now", 8),
        (1, "😀 [EMAIL],\ufeff[IP]", 8),
        (2, None, 8),
        (3, "ok", 8),
    ]


def test_handles_empty_input(spark):
    assert collect_pii_spans(spark, []) == []


def test_sample_documents_match_reference(spark, sample_dir):
    result_df = queries.personal_data(spark, sample_dir)
    rows = collect_by_id(result_df)
    texts = read_sample_texts(sample_dir)
    assert rows.keys() == texts.keys() and not uses_python_workers(result_df)
    for doc_id, text in texts.items():
        seeds, row = find_seed_spans(text), rows[doc_id]
        serialized_seeds = [f"{kind}:{start}:{end}" for kind, start, end in seeds]
        assert (
            row["base_sha256"]
            == sha256(",".join(serialized_seeds).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in REFERENCE_PATTERNS] == [
            sum(seed[0] == kind for seed in seeds) for kind in REFERENCE_PATTERNS
        ]
        assert set(serialized_seeds) <= set(row["spans"].split(","))
