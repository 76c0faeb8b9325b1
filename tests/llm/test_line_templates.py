import random
import re
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    create_documents_df,
    generate_words,
    generate_text,
    split_words,
)
from tillbook.llm import line_templates
from tillbook.llm.line_templates import (
    drop_boilerplate,
    find_recurring_lines,
    remove_recurring_lines,
)


def get_leaf_and_tokens(line):
    masked = [
        "<*>" if re.search("[0-9@]|://", token) else token
        for token in split_words(line)
    ]
    return (len(masked), *masked[:2]), (
        split_words(line) if set(masked) == {"<*>"} else masked
    )


def reference_drop_boilerplate(texts):
    lines = [
        (text, line)
        for text in texts
        for line in (text or "").split("\n")
        if split_words(line)
    ]
    parsed_lines = [get_leaf_and_tokens(line) for _, line in lines]
    support = Counter(
        (leaf, *field) for leaf, tokens in parsed_lines for field in enumerate(tokens)
    )
    texts_by_template = defaultdict(set)
    texts_by_words = defaultdict(set)
    templates = {}
    for (text, line), (leaf, tokens) in zip(lines, parsed_lines):
        token_support = [support[(leaf, *field)] for field in enumerate(tokens)]
        min_support = sorted(token_support, reverse=True)[
            (70 * len(token_support) + 99) // 100 - 1
        ]
        templates[line] = tuple(
            token if count >= min_support else "<*>"
            for token, count in zip(tokens, token_support)
        )
        texts_by_template[templates[line]].add(text)
        texts_by_words[tuple(split_words(line))].add(text)

    def is_recurring(line):
        template = templates.get(line, ())
        words = tuple(split_words(line))
        min_texts = 2 if len(template) - template.count("<*>") >= 13 else 5
        return len(texts_by_template[template]) >= min_texts or (
            len(words) >= 13 and len(texts_by_words[words]) >= 2
        )

    return [
        text and "\n".join(line for line in text.split("\n") if not is_recurring(line))
        for text in texts
    ]


def test_cleaned_texts_match_brute_force(spark):
    rng = random.Random(1)
    tokens = ["a", "a", "a", "b", "é😀", "7", "x9", "u@v"]

    def generate_line():
        return "".join(
            rng.choice(tokens) + rng.choice([" ", " ", "\t", " \r"])
            for _ in range(rng.randint(0, 7))
        )

    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "\n".join(generate_line() for _ in range(n_lines))
            for n_lines in [*[6] * 200, 5_000]
        ),
        generate_text(50_000, 1),
    ]
    cleaned = collect_sorted(remove_recurring_lines(create_documents_df(spark, texts)))
    assert [row["text"] for row in cleaned] == reference_drop_boilerplate(texts)
    assert (
        0.1
        < sum(row["n_dropped_lines"] for row in cleaned)
        / sum(row["n_lines"] for row in cleaned)
        < 0.9
    )
    assert [(row["n_lines"], row["n_dropped_lines"]) for row in cleaned[:2]] == [
        (0, 0),
        (0, 0),
    ]


@pytest.mark.parametrize("small_leaf_lines", [0, 8, 1000])
def test_long_lines_match_brute_force_regardless_of_small_leaf_threshold(
    spark, monkeypatch, small_leaf_lines
):
    monkeypatch.setattr(line_templates, "_SMALL_LEAF_LINES", small_leaf_lines)
    rng = random.Random(2)

    def generate_line():
        seed = rng.randrange(200)
        edit_rate = rng.choice([0, 0.1, 0.4])
        words = generate_words(8 + seed % 50, seed)
        return "So the " + " ".join(
            rng.choice(["é", "7", "8"]) if rng.random() < edit_rate else word
            for word in words
        )

    texts = ["\n".join(generate_line() for _ in range(3)) for _ in range(150)]
    texts += texts[:10]
    cleaned = collect_sorted(remove_recurring_lines(create_documents_df(spark, texts)))
    assert [row["text"] for row in cleaned] == reference_drop_boilerplate(texts)
    assert (
        0.1
        < sum(row["n_dropped_lines"] for row in cleaned)
        / sum(row["n_lines"] for row in cleaned)
        < 0.9
    )


def test_long_line_in_two_distinct_texts_is_boilerplate(spark):
    short_line = generate_text(12, 1)
    long_lines = f"{generate_text(13, 2)}\n{generate_text(51, 3)}"
    bodies = [f"{generate_text(60, seed)}\n{short_line}" for seed in (4, 5, 5, 5)]
    docs = create_documents_df(spark, [f"{body}\n{long_lines}" for body in bodies])
    assert [
        row["text"] for row in collect_sorted(remove_recurring_lines(docs))
    ] == bodies
    assert [row["text"] for row in collect_sorted(drop_boilerplate(docs))] == [
        f"{bodies[0]}\n{long_lines}",
        *bodies[1:],
    ]


def test_long_numeric_line_in_two_texts_is_boilerplate_only_on_exact_match(spark):
    numeric_lines = [
        "Total " + " ".join(map(str, range(start, start + 60))) for start in (0, 0, 100)
    ]
    texts = [
        f"{generate_text(9, seed)}\n{line}" for seed, line in enumerate(numeric_lines)
    ]
    cleaned = collect_sorted(remove_recurring_lines(create_documents_df(spark, texts)))
    assert [row["text"] for row in cleaned] == [
        generate_text(9, 0),
        generate_text(9, 1),
        texts[2],
    ]


def test_variable_words_and_numbers_become_wildcards(spark):
    names = generate_words(12, 1)
    days = ["Monday", "Friday"] * 6
    bylines = [
        f"Posted by {name} on {day} in the news section, 1{len(name)} views"
        for name, day in zip(names, days)
    ]
    texts = [
        f"{generate_text(20, seed)}\n{byline}\n\n {seed} 4.5"
        for seed, byline in enumerate(bylines)
    ]
    recurring_lines = (
        find_recurring_lines(create_documents_df(spark, texts))
        .select("line_no", "template", "n_documents")
        .collect()
    )
    assert (
        recurring_lines
        == [(1, "Posted by <*> on <*> in the news section, <*> views", 12)] * 12
    )


def test_repeats_within_one_text_or_its_exact_duplicates_are_not_boilerplate(spark):
    texts = [
        *["chorus of the song\n" * 9] * 9,
        *(f"only four have this\n{generate_text(9, seed)}" for seed in range(4)),
    ]
    assert [
        row["text"]
        for row in collect_sorted(
            remove_recurring_lines(create_documents_df(spark, texts))
        )
    ] == texts


def test_keeps_boilerplate_in_first_document_and_drops_emptied_documents(spark):
    texts = [
        *(f"{generate_text(9, seed)}\nAll rights reserved." for seed in range(4)),
        "All rights reserved.\n ",
        None,
    ]
    cleaned = collect_sorted(drop_boilerplate(create_documents_df(spark, texts)))
    assert [row["text"] for row in cleaned] == [
        texts[0],
        generate_text(9, 1),
        generate_text(9, 2),
        generate_text(9, 3),
        None,
    ]


def test_template_matching_ignores_ascii_whitespace_differences(spark):
    separators = [" ", "  ", "\t", "\v", "\f", "\r", " \t "]
    blank_line = " \t\v\f\r"
    texts = [
        f"{sep}{sep.join('all rights are reserved'.split())}{sep}\n{blank_line}"
        for sep in separators
    ]
    nbsp_text = "all\u00a0rights are reserved"
    cleaned = collect_sorted(
        remove_recurring_lines(create_documents_df(spark, [*texts, nbsp_text]))
    )
    assert [row["text"] for row in cleaned] == [blank_line] * len(separators) + [
        nbsp_text
    ]
