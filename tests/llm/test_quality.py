import random
from collections import Counter

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    create_documents_df,
    generate_words,
    generate_text,
    split_words,
)
from tillbook.llm import quality
from tillbook.llm.tables import read_table


def generate_lines(count, template="{}"):
    return "\n".join(template.format(generate_text(12, seed)) for seed in range(count))


# Synthetic low-quality texts: each fails only the rule named by its key.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(49, 1),
    "repetitive": f"{generate_text(30, 1)} {generate_text(30, 1)}",
    "odd_word_length": " ".join(word * 4 for word in generate_words(60, 1)),
    "symbol_heavy": "### ".join(generate_words(60, 1)),
    "few_letters": " ".join(map(str, range(1000, 1060))),
    "repeated_lines": "\nmore\n".join(generate_text(12, seed) for seed in range(8)),
    "bullet_list": generate_lines(6, "• {}"),
    "cut_off_lines": generate_lines(6, "{}..."),
    "shouting": generate_text(60, 1).upper(),
    "garbled": generate_text(60, 1).replace("e", "\ufffd"),
    "abusive": f"Idiot! {generate_text(60, 1)} moron.",
}


def reference_quality_metrics(text):
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    non_blank_lines = [line for line in (text or "").split("\n") if split_words(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": sum(count - 1 for count in Counter(non_blank_lines).values()),
        "n_repeat_words": len(repeated_positions),
    }


def test_quality_metrics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "A",
        "é😀",
        "<#>",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "\u00a0",
        "\x1c",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=size)) for size in [*range(0, 300, 3), 900_000]
    ]
    texts = [*EDGE_CASE_TEXTS, "x y", "x y", "a a a a", *random_texts]
    for text, row in zip(
        texts,
        collect_sorted(
            quality.write_quality_metrics(create_documents_df(spark, texts))
        ),
        strict=True,
    ):
        assert reference_quality_metrics(text).items() <= row.items()


def test_each_rule_sets_distinct_failure_bit(spark):
    metrics = collect_sorted(
        quality.write_quality_metrics(
            create_documents_df(
                spark, [*LOW_QUALITY_TEXTS.values(), None, "", generate_text(50, 1)]
            )
        )
    )
    assert list(LOW_QUALITY_TEXTS) == list(quality.RULES)
    assert [row["failures"] for row in metrics] == [
        *(1 << bit for bit in range(len(LOW_QUALITY_TEXTS))),
        1,
        1,
        0,
    ]


def test_header_repeated_as_footer_passes_all_rules(spark):
    header = "Home About\nLog in"
    assert (
        quality.evaluate_rules(
            create_documents_df(spark, [f"{header}\n{generate_text(60, 1)}\n{header}"])
        )
        .first()
        .failures
        == 0
    )


def test_policies_and_ablations_require_only_stored_metrics(spark, tmp_path):
    texts = [
        *LOW_QUALITY_TEXTS.values(),
        generate_text(60, 2),
        generate_text(10, 1).upper(),
    ]
    quality.write_quality_metrics(
        create_documents_df(spark, texts), str(tmp_path / "ledger")
    )
    metrics_df = spark.read.parquet(str(tmp_path / "ledger"))
    assert [
        quality.apply_policy(metrics_df, policy).filter("kept").count()
        for policy in quality.POLICIES
    ] == [10, 2, 1]
    ablations = {
        (row.policy, row.rule): tuple(row)[2:]
        for row in quality.compute_ablations(metrics_df).collect()
    }
    assert ablations["v3", "shouting"] == (1, 2, 1, 60)
    assert ablations["v1", "too_short"] == (10, 2, 2, 59)


def test_structural_rules_agree_with_held_out_labels(spark, sample):
    metrics_df = quality.write_quality_metrics(read_table(spark, sample, "documents"))
    labelled_df = quality.apply_policy(metrics_df, quality.STRUCTURAL_POLICY).join(
        read_table(spark, sample, "labels"), "doc_id"
    )
    long_docs_df = labelled_df.filter("n_words >= 50").selectExpr(
        "quality", "int(kept)"
    )
    retention_by_label = dict(long_docs_df.groupBy("quality").avg("kept").collect())
    assert retention_by_label[1] > 0.95 and retention_by_label[0] < 0.1
