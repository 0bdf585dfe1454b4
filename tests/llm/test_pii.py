"""Tests for PII detection and sanitisation.

All addresses, numbers and names are synthetic; the card number is a published test number.
"""

import hashlib
import random
import re
from collections import Counter
from math import log

import pytest
from pyspark.sql.functions import when

from innledger.llm import pii, queries
from tests.llm.building import assert_runs_in_the_jvm, collect_by_id, documents, prose

CARD = "4111 1111-1111 1111"
REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_sum = sum(
            sum(divmod(digit << i % 2, 10)) for i, digit in enumerate(digits[::-1])
        )
        return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def reference_spans(text: str) -> list[tuple]:
    return [
        (*match.span(), kind)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]


def test_detected_entities_match_reference_patterns(spark):
    rng = random.Random(8)
    fragments = [
        *"a_@.+- (😀\n",
        "1",
        "25",
        "007",
        "256",
        "1.2.3.4",
        "b@c.d",
        "+1 (555) 010",
        CARD,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(1500)]
    result_df = pii.sanitize(documents(spark, texts), max_disclosure=1.0)
    assert_runs_in_the_jvm(result_df)
    for doc_id, row in collect_by_id(result_df).items():
        assert [span[:3] for span in row.spans] == sorted(
            reference_spans(texts[doc_id])
        )


CLINIC_DOCS = [
    "Qwyx the harpist: write to ann@example.com or to the desk. "
    + "so " * 20
    + "Ask QWYX.",
    "the harpist qwyx is at ANN@example.com",
    *["once bob@example.com"] * 5,
    *[f"the harbour is open to {word}" for word in "abcdefghijklm"],
]


def test_generalises_or_removes_quasi_identifiers_throughout_document(spark):
    results = collect_by_id(pii.sanitize(documents(spark, CLINIC_DOCS), min_support=2))
    assert results[0].sanitized == (
        "[REMOVED] the har*: write to [EMAIL] or to the desk. "
        + "so " * 20
        + "Ask [REMOVED]."
    )
    assert [span.kind for span in results[1].spans] == [
        "generalised",
        "removed",
        "email",
    ]
    assert results[2].sanitized == "once [EMAIL]"
    assert [results[n][1:] for n in range(7, 20)] == [
        (text, []) for text in CLINIC_DOCS[7:]
    ]


@pytest.mark.parametrize(("margin", "term"), [(-0.01, "musician"), (0.01, "harpist")])
def test_disclosure_threshold_applies_to_ratio_of_pmi_to_information_content(
    spark, margin, term
):
    texts = [*CLINIC_DOCS, "a harpist played"]
    disclosure = log((2 / 21) / (2 / 21 * 3 / 21)) / -log(2 / 21)

    def generalise_term(word):
        return when(word.isin("harpist", "harbour"), "musician")

    results = collect_by_id(
        pii.sanitize(
            documents(spark, texts), disclosure + margin, generalise=generalise_term
        )
    )
    assert results[1].sanitized == f"the {term} [REMOVED] is [REMOVED] [EMAIL]"
    assert results[20].sanitized == "a harpist played"


def test_removes_quasi_identifiers_regardless_of_distance_from_entity(spark):
    filler = "so " * 30
    texts = [
        f"Qwyx {filler}ann@example.com",
        "Zorv bob@example.com",
        f"bob@example.com {filler}Zorv",
        f"Jyx 12 so {CARD}",
        *["so 12"] * 20,
    ]
    results = collect_by_id(pii.sanitize(documents(spark, texts)))
    assert [results[n].sanitized for n in range(4)] == [
        f"[REMOVED] {filler}[EMAIL]",
        "[REMOVED] [EMAIL]",
        f"[EMAIL] {filler}[REMOVED]",
        "[REMOVED] 12 so [CARD]",
    ]


def test_spans_match_brute_force_cooccurrence_reference(spark):
    rng = random.Random(3)
    addresses = [f"u{n}@x.yz" for n in range(25)] + ["a@x.yz b@x.yz"]
    texts = [
        " ".join([prose(rng, 30), *rng.sample(addresses, n % 3)]) for n in range(60)
    ]
    texts += texts[:10]
    results = collect_by_id(pii.sanitize(documents(spark, texts)))

    words = [set(re.findall(r"\w+", text)) for text in texts]
    terms = [doc_words | {f"{word[:3]}*" for word in doc_words} for doc_words in words]
    entities = [
        {text[start:end] for start, end, _ in reference_spans(text)} for text in texts
    ]
    doc_freq = Counter(value for doc_values in terms + entities for value in doc_values)
    pair_freq = Counter(
        (e, t)
        for doc_entities, doc_terms in zip(entities, terms)
        for e in doc_entities
        for t in doc_terms
    )

    def discloses(term, entity):
        return (
            1
            + log(pair_freq[entity, term] / doc_freq[term])
            / log(len(texts) / doc_freq[entity])
            > 0.8
        )

    for doc_id, text in enumerate(texts):
        entity_spans, term_spans = reference_spans(text), []
        for match in re.finditer(r"\w+", text):
            disclosed = [
                entity for entity in entities[doc_id] if discloses(match[0], entity)
            ]
            if disclosed and not any(
                start <= match.start() < end for start, end, _ in entity_spans
            ):
                prefix_discloses = any(
                    discloses(f"{match[0][:3]}*", entity) for entity in disclosed
                )
                term_spans.append(
                    (*match.span(), "removed" if prefix_discloses else "generalised")
                )
        assert [span[:3] for span in results[doc_id].spans] == sorted(
            entity_spans + term_spans
        )


def test_handles_edge_case_rows_overlapping_spans_and_long_tokens(spark):
    long_text = "a" * 300_000 + " " + "1" * 300_000 + " x@" + "y." * 100_000 + "z"
    repeated_ips = "see 10.0.0.1, " * 20_000
    texts = [
        None,
        "",
        long_text,
        repeated_ips,
        "+1 234 567.8.9.10@x.yz!",
        "Flu, or FLU? fluid",
    ]
    texts += [(None, CARD)] * 2
    df = documents(spark, texts)
    rows = pii.sanitize(df, min_support=2, protected_terms=["flu", ""]).collect()
    sanitized_by_id = {row.doc_id: row.sanitized for row in rows}
    assert len(rows) == 8
    assert sanitized_by_id == {
        0: "",
        1: "",
        2: long_text[:600_002] + "[EMAIL]",
        3: "see [IP], " * 20_000,
        4: "[PHONE]!",
        5: "[PROTECTED], or [PROTECTED]? fluid",
        None: "[CARD]",
    }


def test_handles_empty_input_and_entity_present_in_every_document(spark):
    assert pii.sanitize(documents(spark, [])).collect() == []
    results = collect_by_id(
        pii.sanitize(documents(spark, ["mail a@b.c", "mail a@b.c now"]))
    )
    assert results[1].sanitized == "mail [EMAIL] now"


def test_report_entity_counts_and_digests_match_reference(spark, data_dir):
    report = collect_by_id(queries.personal_data_report(spark, data_dir))
    assert any("generalised" in row.spans for row in report.values())
    for document in queries.read_table(spark, data_dir, "documents").collect():
        spans, row = reference_spans(document.text), report.pop(document.doc_id)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for start, end, kind in spans
        )
        assert row[1:5] == tuple(
            serialized_spans.count(kind) for kind in REFERENCE_PATTERNS
        )
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row.spans.startswith(serialized_spans) and bool(row.spans) == bool(
            serialized_spans
        )
    assert not report
