"""Tests for URL rule matching against a brute-force reference. All URLs are synthetic."""

import random
import re

import pytest

from baitwise.llm.digest_index import IndexLayout
from baitwise.llm.queries import URL_RULES
from baitwise.llm.url_filter import index_rules, apply_url_rules
from tests.building import make_df
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns

RULES_SCHEMA = "host string, path string, verdict string"
RESULT_COLUMNS = ("url", "host", "path", "rule", "verdict")


def make_urls_df(spark, urls):
    return make_df(spark, [(url,) for url in urls], "url string")


def brute_force_match_url(url, rules):
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = host.encode().lower().decode(), slash + path
    matches = [
        (len(rule_host + path_prefix), len(rule_host), verdict, rule_host + path_prefix)
        for rule_host, path_prefix, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix)
    ]
    *_, verdict, rule = max(matches, default=("allow", None))
    return url, host, path, rule, verdict


def test_returns_expected_verdicts_without_shuffle(spark, capsys):
    cases = [
        (
            "http://A.Example.COM/en/1?x",
            "a.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "x://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/#/en/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?to=http://b.net/es/", "example.com", "", None, "block"),
        ("http://É.net:80/es/", "É.net:80", "/es/", None, "block"),
        ("example.com/en/", "", "", None, "block"),
        (None, "", "", None, "block"),
    ]
    pages_df = with_conflicting_columns(
        make_urls_df(spark, [url for url, *_ in cases]), "host", "Verdict", "rules"
    )
    result_df = apply_url_rules(
        pages_df, index_rules(make_df(spark, URL_RULES, RULES_SCHEMA)), default="block"
    )
    assert_same_rows(result_df.select(*RESULT_COLUMNS), cases)
    assert set(collect_rows(result_df, "rules", "row", "key")) == {("extra",) * 3}
    result_df.explain()
    assert "Exchange" not in capsys.readouterr().out


@pytest.mark.parametrize(
    "layout",
    [
        IndexLayout(shard_bytes=1500, digest_bits=4),
        IndexLayout(0, shard_bytes=1500, digest_bits=3),
    ],
    ids=["shipped", "shuffled"],
)
def test_hash_collisions_in_sharded_index_do_not_affect_verdicts(
    spark, as_at_scale, layout
):
    rng = random.Random(0)

    def generate_host_and_path(max_depth):
        labels, segments = (
            rng.choices(["a", "b", "ab", "é"], k=rng.randrange(max_depth)) for _ in "ab"
        )
        return ".".join([*labels, rng.choice("xyz")]), "/".join(["", *segments])

    rules = [
        (*generate_host_and_path(3), rng.choice(["allow", "block"])) for _ in range(150)
    ]
    rules = [rule for rule in rules if rule[:2] != ("z", "")]
    urls = ["http://" + "".join(generate_host_and_path(5)) for _ in range(1500)] + [
        "s://a.x/a"
    ] * 700
    urls += [
        *EDGE_CASE_TEXTS,
        "://",
        "://.x/",
        f"s://{'a.' * 100_000}x{'/a' * 100_000}",
        "s://Q.w",
    ]
    invalid_rules = [
        (None, "/", "block"),
        ("", "", "block"),
        ("x/a", "", "block"),
        ("a.", "x", "block"),
    ]
    rules_df = make_df(
        spark,
        [*rules, *invalid_rules, ("z", "/", None), ("W", None, "block")],
        RULES_SCHEMA,
    )
    indexed_rules = index_rules(with_conflicting_columns(rules_df, "length"), layout)
    assert indexed_rules.index.n_shards > 2
    result_df = apply_url_rules(
        with_conflicting_columns(make_urls_df(spark, urls), "hosts"), indexed_rules
    ).select(*RESULT_COLUMNS)
    assert_same_rows(
        result_df,
        [brute_force_match_url(url, [*rules, ("w", "", "block")]) for url in urls],
    )


def test_handles_empty_inputs_and_rejects_unknown_verdicts(spark):
    empty_index = index_rules(make_df(spark, [], RULES_SCHEMA))
    result_df = apply_url_rules(make_urls_df(spark, ["s://a/"]), empty_index)
    assert collect_rows(result_df) == [("s://a/", "a", "/", None, "allow")]
    assert apply_url_rules(make_urls_df(spark, []), empty_index).count() == 0
    with pytest.raises(ValueError, match="not 'deny'"):
        index_rules(make_df(spark, [("a", "/", "deny")], RULES_SCHEMA))
