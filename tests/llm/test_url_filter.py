import random
import re

import numpy as np
import pytest

from tests.llm.corpus import collect_sorted, lowercase_ascii, table
from tillbook.llm import url_filter
from tillbook.llm.url_filter import build_index, classify_urls
from tillbook.sinks.files import TaskFolder

RULES_SCHEMA = "host string, path string, verdict string"


def collect_verdicts(spark, rules, urls, **options):
    pages_df = table(spark, "page_id bigint, url string", enumerate(urls))
    rows = collect_sorted(
        classify_urls(
            pages_df, build_index(table(spark, RULES_SCHEMA, rules), **options)
        ),
        "page_id",
    )
    return [(row["host"], row["path"], row["rule"], row["verdict"]) for row in rows]


def reference_verdict(rules, url):
    parts = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (lowercase_ascii(parts[1]), parts[2]) if parts else ("", "")
    matching_rules = [
        (len(domain + prefix), verdict, domain + prefix)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    _, verdict, rule = max(matching_rules, default=(0, "allow", None))
    return host, path, rule, verdict


@pytest.mark.parametrize("collide", [False, True], ids=["xxhash", "colliding digests"])
def test_verdicts_match_brute_force(spark, monkeypatch, collide):
    if collide:
        monkeypatch.setattr(
            url_filter,
            "_digests",
            lambda keys: np.array([len(key) % 5 for key in keys], np.int64),
        )
    rng = random.Random(1)

    def generate_host(labels):
        return ".".join(rng.choices(labels, k=rng.randint(1, 4)))

    def generate_path():
        return "".join(rng.choices(["/", "/x", "/é", "/xy"], k=rng.randint(0, 3)))

    rules = [
        (
            generate_host(["a", "b", "ab", "é"]),
            generate_path(),
            rng.choice(["allow", "block"]),
        )
        for _ in range(80)
    ]
    suffixes = ["", "?next=http://b/", "#x/y"]
    urls = [
        f"http://{generate_host(['a', 'B', 'ab', 'É', 'é', ''])}{generate_path()}{rng.choice(suffixes)}"
        for _ in range(800)
    ]
    urls += [
        None,
        "",
        "a/x",
        "://",
        "http://a:80/x",
        "http://a/\n/x",
        f"http://{'a.' * 100_000}b/{'x' * 100_000}",
    ] * 2
    actual = collect_verdicts(spark, rules, urls, rules_per_shard=10)
    assert actual == [reference_verdict(rules, url) for url in urls]
    assert 100 < sum(verdict == "block" for *_, verdict in actual) < 700


def test_incomplete_and_conflicting_rules(spark):
    rules = [
        ("A.example", None, None),
        (None, "/", "block"),
        ("b.example", "x", "allow"),
        ("b.example", "/x", "block"),
    ]
    actual = collect_verdicts(
        spark, rules, ["http://a.example", "http:///", "http://b.example/xy"]
    )
    assert [row[2:] for row in actual] == [
        ("a.example", "block"),
        (None, "allow"),
        ("b.example/x", "block"),
    ]


def test_empty_rule_set_allows_all_urls(spark):
    assert collect_verdicts(spark, [], ["http://a.example/"]) == [
        ("a.example", "/", None, "allow")
    ]


def test_remote_index_is_cached_and_memory_mapped(spark, monkeypatch):
    index = build_index(table(spark, RULES_SCHEMA, [("example", "/x", "block")]))
    mounted_path = TaskFolder.mounted_path
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")

    def fake_mounted_path(folder, name):
        return (
            None
            if checkpoint_dir in mounted_path(folder, name)
            else mounted_path(folder, name)
        )

    monkeypatch.setattr(TaskFolder, "mounted_path", fake_mounted_path)
    assert index.judge(["a.example", "a.example"], ["/xy", "/y"]) == [
        ("example/x", True),
        None,
    ]
