"""All names, addresses and numbers in these tests are synthetic."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import queries
from skyledger.llm.pii import estimate_reliabilities, fit_pii
from skyledger.llm.pii_labelers import find_candidate_spans
from tests.comparing import to_sorted_records
from tests.llm.corpus import documents, run_sql


def digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_luhn_valid(value):
    return (
        sum(
            sum(digits(str(digit * (1 + index % 2))))
            for index, digit in enumerate(digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 13 <= len(digits(value)) <= 19 and is_luhn_valid(value),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 9 <= len(digits(value)) <= 15),
}


def find_valid_pii_spans(text):
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@given(
    st.lists(
        st.sampled_from(
            [
                *"@@..+- (_aé019",
                "a@b.c",
                "1.2.",
                "255.0",
                "4111 1111 ",
                "11111111",
                "+1 555",
            ]
        )
    )
)
@settings(deadline=None, max_examples=2000)
def test_linear_time_searches_match_reference_regexes(parts):
    text = "".join(parts)
    assert [
        span[:3] for span in find_candidate_spans(text) if span.certain
    ] == find_valid_pii_spans(text)


def test_reliabilities_are_recovered_from_votes_alone():
    rng = np.random.default_rng(0)
    reliabilities = [0.95, 0.85, 0.75, 0.65]
    true_labels = rng.choice([-1, 1], (50_000, 1))
    votes = np.where(
        rng.random((50_000, 4)) < reliabilities, true_labels, -true_labels
    ) * (rng.random((50_000, 4)) < 0.7)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    assert estimate_reliabilities(patterns, counts) == pytest.approx(
        reliabilities, abs=0.02
    )


def test_labeler_votes_redact_ambiguous_pii_without_false_positives(spark):
    redactions = {
        "Yesterday we met Maria Garcia there.": "Yesterday we met [NAME] there.",
        "Ask Dr. Xolani Qwabe about it.": "Ask Dr. [NAME] about it.",
        "Dear Tamsin, hello.": "Dear [NAME], hello.",
        "Please call (212) 555-0147 today.": "Please call [TELEPHONE] today.",
        "Her ssn is 219-09-9999.": "Her ssn is [SSN].",
        "He was born 1980-02-03 here.": "He was born [BIRTHDATE] here.",
        "She lives at 12 Quince Street now.": "She lives at [ADDRESS] now.",
        "Try kim [at] example [dot] org soon.": "Try [MAILBOX] soon.",
        "It was published 1980-02-03 here.": None,
        "See the General Public License for more.": None,
        "Your order 4111 1111 1111 1112 is here.": None,
        "The years 1990-1995 were calm in New Zealand.": None,
        "Der Der Der Der Der": None,
    }
    model = fit_pii(documents(spark, [*redactions] * 3))
    held_out = {
        "Ask Mrs. Ilse Varga, or fax 415-555-0199.": "Ask Mrs. [NAME], or fax [TELEPHONE]."
    }
    expected = [redacted or text for text, redacted in (redactions | held_out).items()]
    assert to_sorted_records(
        model.redact(documents(spark, redactions | held_out)), "doc_id", "text"
    ) == list(enumerate(expected))


def test_handles_edge_case_rows(spark):
    long_prefix = "a" * 500_000 + " " + "1" * 500_000 + " 😀 "
    texts = [
        None,
        "",
        f"{long_prefix}x@example.org",
        "10.0.0.1@example.org",
        "10.0.0.1@example.org",
        "+44 20 7946 0000",
    ]
    docs = documents(spark, texts, [0, 1, 2, 3, 3, None])
    for model in (fit_pii(docs), fit_pii(documents(spark, []))):
        spans_by_doc = {
            row.doc_id: [span[:3] for span in row.spans]
            for row in model.find(docs).collect()
        }
        trailing_spans = [("email", len(long_prefix), len(long_prefix) + 13)]
        overlapping_spans = [("email", 0, 20), ("ip", 0, 8)]
        assert spans_by_doc == {
            0: [],
            1: [],
            2: trailing_spans,
            3: overlapping_spans,
            None: [("phone", 0, 16)],
        }
    redacted = model.redact(docs)
    assert redacted.columns == docs.columns
    assert [text for _, text in to_sorted_records(redacted, "doc_id", "text")] == [
        *("[PHONE]", None, "", f"{long_prefix}[EMAIL]", "[EMAIL]", "[EMAIL]")
    ]


def test_query_reports_all_well_formed_pii_without_false_positives(
    spark, medium_sample
):
    expected = []
    for doc_id, text in to_sorted_records(
        run_sql("SELECT doc_id, text FROM documents", medium_sample)
    ):
        serialized_spans = ",".join(
            f"{pii_type}:{start}:{end}"
            for pii_type, start, end in find_valid_pii_spans(text)
        )
        expected.append(
            (
                doc_id,
                *map(serialized_spans.count, REFERENCE_PII_RULES),
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert to_sorted_records(queries.personal_data(spark, medium_sample)) == expected
