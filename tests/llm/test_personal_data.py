"""All names, addresses and numbers in these tests are synthetic."""

import random
import re

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    create_documents_df,
    generate_text,
)
from tillbook.llm import label_model
from tillbook.llm.personal_data import (
    find_personal_data,
    redact,
    train_classifier,
    apply_labeling_functions,
)


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit << position % 2, 10))
            for position, digit in enumerate(reversed(extract_digits(value)))
        )
        % 10
        == 0
    )


def reference_pii_spans(text):
    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: all(int(octet) <= 255 for octet in value.split(".")),
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 16 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_certain_spans(docs_df):
    rows = collect_sorted(find_personal_data(docs_df))
    return [
        [
            (span["kind"], span["start"], span["end"])
            for span in row["personal_data"]
            if span["certain"]
        ]
        for row in rows
    ]


def generate_labelled_sentences(count, seed):
    """Sentences whose candidates no validator can decide, and whether each holds personal data."""
    rng = random.Random(seed)
    pii_templates = [
        "Please call {phone} today",
        "Tel: {phone}",
        "my SSN is {id}",
        "Dear {rare} {rare},",
        "we met Maria {rare} there",
        "said Dr. {rare} Smith",
        "she lives at {house} {rare} Street, Apt 4",
    ]
    non_pii_templates = [
        "order 1{serial} shipped",
        "part 900-{serial_id}",
        "under the General Public License",
        "see {rare} {rare} again",
        "at the John {rare} Museum",
        "in {house} {rare} {rare} opened",
    ]

    def render_template(template):
        with_names = re.sub(
            "{rare}", lambda _: generate_text(1, rng.random()).title(), template
        )
        return with_names.format(
            phone=f"({rng.randint(200, 999)}) 555-01{rng.randint(10, 99)}",
            id=f"{rng.randint(200, 600)}-{rng.randint(10, 99)}-{rng.randint(1000, 9999)}",
            house=rng.randint(1, 1999),
            serial=f"{rng.randint(1000, 9999)}-{rng.randint(1000, 9999)}-{rng.randint(1000, 9999)}",
            serial_id=f"{rng.randint(10, 99)}-{rng.randint(1000, 9999)}",
        )

    return [
        (render_template(template), template in pii_templates)
        for template in rng.choices(pii_templates + non_pii_templates, k=count)
    ]


def test_certain_spans_match_brute_force(spark):
    rng = random.Random(1)
    fragments = [
        *"a _ @x.y @ . .1 .255 .256 .007 +4 4111 1111".split(),
        "1111 ",
        "-",
        "(0)",
        "😀\x00",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=size)) for size in [*range(150), 30_000]
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "4111 1111 1111 1111",
        "4111 1111 1111 1111 1111",
        "1.2.3.4.5.6.7.8",
        *random_texts,
    ]
    actual = collect_certain_spans(create_documents_df(spark, texts))
    assert actual == [reference_pii_spans(text) for text in texts]
    assert {span[0] for spans in actual for span in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }


def test_long_repetitive_input_does_not_hang_or_overflow_matcher(spark):
    texts = [
        "a" * 300_000 + " @",
        "1" * 300_000,
        "1 " * 150_000,
        "Aa " * 100_000,
        "a@b" + ".c" * 100_000,
    ]
    assert collect_certain_spans(create_documents_df(spark, texts)) == [
        [],
        [],
        [],
        [],
        [("email", 0, 200_003)],
    ]


def test_classifier_is_accurate_on_held_out_sentences(spark):
    train_df = create_documents_df(
        spark, [text for text, _ in generate_labelled_sentences(1500, seed=1)]
    )
    classifier = train_classifier(apply_labeling_functions(train_df))
    texts, labels = zip(*generate_labelled_sentences(400, seed=2))
    predictions = [
        bool(row["personal_data"])
        for row in collect_sorted(
            find_personal_data(create_documents_df(spark, texts), classifier)
        )
    ]
    assert np.mean(np.equal(predictions, labels)) > 0.95


def test_label_model_estimates_reliabilities_without_ground_truth():
    rng = np.random.default_rng(1)
    reliabilities = np.array([0.95, 0.85, 0.7, 0.6])
    labels = rng.choice([-1, 1], (20_000, 1))
    votes = np.where(rng.random((20_000, 4)) < reliabilities, labels, -labels) * (
        rng.random((20_000, 4)) < 0.7
    )
    estimates = label_model.estimate_reliabilities(
        *np.unique(votes, axis=0, return_counts=True)
    )
    assert estimates == pytest.approx(reliabilities, abs=0.02)


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    texts = [
        "\ufeff😀 write 10.1.2.3@mail.example.com\ufeff or +1 (212) 555-0100",
        "a@example.com",
        generate_text(30, 1),
        None,
    ]
    redacted = [
        row["text"]
        for row in collect_sorted(redact(create_documents_df(spark, texts), "[x]"))
    ]
    assert redacted == [
        "\ufeff😀 write [x]\ufeff or [x]",
        "[x]",
        generate_text(30, 1),
        None,
    ]
