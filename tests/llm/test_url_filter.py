"""Tests for the URL filter. All hostnames are fictitious."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import collect_row_counts, with_conflicting_columns
from tillwatch.llm.queries import URL_RULES
from tillwatch.llm.url_filter import DigestArray, UrlFilter, create_rules_df
from tillwatch.sources.scratch import create_local_dataframe

CASES = [
    (
        "https://WWW.Example.NET/en/a?b=/c#d",
        "www.example.net",
        "/en/a",
        "example.net/en/",
        "allow",
    ),
    ("https://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("https://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
    ("http://net/", "net", "/", "net/", "block"),
    ("http://example.net", "example.net", "", None, "allow"),
    ("http://example.net?x=/en/", "example.net", "", None, "allow"),
    ("http://example.net:80/", "example.net:80", "/", None, "allow"),
    (
        "http://É.example.com/de/\nx",
        "É.example.com",
        "/de/\nx",
        "example.com/de/",
        "block",
    ),
    ("http://example.com/de", "example.com", "/de", None, "allow"),
    ("a://b.org/fr/c://d.net/", "b.org", "/fr/c://d.net/", "org/fr/", "allow"),
    ("http://" + "a." * 20_000 + "net/", "a." * 20_000 + "net", "/", "net/", "block"),
    ("example.net/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def create_pages_df(spark, urls):
    return create_local_dataframe(
        spark,
        [{"page_id": None, "url": url} for url in urls],
        "page_id long, url string",
    )


def test_known_urls_get_expected_verdicts_without_shuffle(spark):
    pages_df = with_conflicting_columns(
        create_pages_df(spark, [case[0] for case in CASES * 2]),
        "host",
        "match",
        "candidates",
    )
    verdicts_df = UrlFilter.build(create_rules_df(spark, URL_RULES)).judge(pages_df)
    assert collect_row_counts(
        verdicts_df.where("match = 'mine'").select(
            "url", "host", "path", "rule", "verdict"
        )
    ) == Counter(CASES * 2)
    assert "Exchange" not in verdicts_df._jdf.queryExecution().executedPlan().toString()


def test_sharded_index_matches_brute_force(spark):
    rng = random.Random(0)

    def generate_host_and_path(depth):
        host = ".".join(rng.choices(["a", "b", "cc", "d"], k=depth))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randrange(5)))

    rules = {
        generate_host_and_path(rng.randint(2, 4)): rng.choice(["allow", "block"])
        for _ in range(300)
    }
    url_parts = [generate_host_and_path(rng.randint(1, 6)) for _ in range(2000)]
    expected = Counter()
    for host, path in url_parts:
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        longest_match = max(
            matching_rules,
            key=lambda rule: (len("".join(rule)), len(rule[0])),
            default=None,
        )
        expected[
            host,
            path,
            longest_match and "".join(longest_match),
            rules.get(longest_match, "block"),
        ] += 1
    url_filter = UrlFilter.build(
        create_rules_df(spark, [(rules[rule], "".join(rule)) for rule in rules]),
        file_bytes=2000,
    )
    verdicts_df = url_filter.judge(
        create_pages_df(spark, [f"http://{host}{path}" for host, path in url_parts]),
        default="block",
    )
    assert (
        len(url_filter.files) > 2
        and collect_row_counts(verdicts_df.select("host", "path", "rule", "verdict"))
        == expected
    )


def test_build_writes_index_without_collecting_rules_to_driver(spark, monkeypatch):
    hosts = [f"host{i}.test" for i in range(30)]
    rules_df = create_rules_df(spark, [("block", host) for host in hosts])
    with monkeypatch.context() as patch:
        for method_name in ("toArrow", "toPandas", "toLocalIterator"):
            patch.setattr(
                type(rules_df),
                method_name,
                lambda *_: pytest.fail("the rules were collected"),
            )
        url_filter = UrlFilter.build(rules_df, file_bytes=40)
    verdicts_df = url_filter.judge(
        create_pages_df(spark, [f"http://{host}/" for host in hosts])
    )
    assert 1 < len(url_filter.files) <= url_filter.shards
    assert collect_row_counts(verdicts_df.select("rule", "verdict")) == Counter(
        (host, "block") for host in hosts
    )


def test_digest_collisions_are_resolved_by_string_comparison(tmp_path):
    entries = pa.table(
        {
            "digest": [-3, 7, 7, 9],
            "rule": ["a/", "b/", "c/", "d/"],
            "allows": [True, False] * 2,
        }
    )
    with pa.ipc.new_file(str(tmp_path / "index"), entries.schema) as writer:
        writer.write_table(entries)
    keys = pa.array(["c/", "other/", "b/", "d/", "d/"])
    matched_indices, allows = DigestArray(str(tmp_path / "index")).find(
        np.array([7, 7, 7, 9, 10]), keys
    )
    assert (matched_indices.tolist(), allows.tolist()) == (
        [0, 2, 3],
        [True, False, False],
    )


def test_handles_conflicting_invalid_and_empty_rules(spark):
    rules = [("allow", "A.test"), ("block", "a.test"), ("block", None), ("block", "/x")]
    url_filter = UrlFilter.build(create_rules_df(spark, rules))
    assert [
        row.verdict
        for row in url_filter.judge(
            create_pages_df(spark, ["x://a.test", "x:///x"])
        ).collect()
    ] == ["block", "allow"]
    assert url_filter.judge(create_pages_df(spark, [])).count() == 0
    assert (
        UrlFilter.build(create_rules_df(spark, []))
        .judge(create_pages_df(spark, ["x://a.test"]))
        .first()
        .verdict
        == "allow"
    )
    with pytest.raises(Exception, match="allow or block"):
        UrlFilter.build(create_rules_df(spark, [("perhaps", "a.test")]))
