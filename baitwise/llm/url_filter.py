"""URL filtering by host and path, with allowlists and blocklists of any size.

Rules are never scanned linearly. The suffixes of a URL's host are looked up in a digest index that
stores the rule path lengths for each host. The URL's path prefixes of those lengths are then looked
up as well. Each URL thus takes a few binary searches, regardless of how many rules its host has.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_set,
    expr,
    isnotnull,
    least,
    lit,
    regexp_extract,
    sequence,
    struct,
    transform,
    translate,
    when,
)

from baitwise.distributed.checkpoints import materialize_with_metrics
from baitwise.llm.batches import to_valid_utf8
from baitwise.llm.digest_index import DigestIndex, IndexLayout

VERDICTS = ("allow", "block")
URL_PATTERN = r"://([^/?#]*)([^?#]*)"
OUTPUT_COLUMNS = ("host", "path", "rule", "verdict")


@dataclass(frozen=True)
class UrlRules:
    """The rule index and the maximum number of domain labels in any rule's host."""

    index: DigestIndex
    max_labels: int


def index_rules(rules: DataFrame, layout: IndexLayout = IndexLayout()) -> UrlRules:
    """Build an index from rows of ``host``, ``path`` and ``verdict`` (``allow`` or ``block``).

    A null or empty path matches all paths. For rules with the same host and path, ``block`` takes
    precedence. Rules that can never match are dropped: those whose host is null, empty or contains
    a slash, and those whose non-empty path does not start with a slash. Rules with a null verdict
    are ignored; any other unrecognized verdict raises an error.
    """
    valid_rules, metrics = materialize_with_metrics(
        rules.select(
            _ascii_lower(to_valid_utf8("host")), to_valid_utf8("path"), "verdict"
        )
        .toDF("host", "path", "verdict")
        .filter("verdict IS NOT NULL AND host != '' AND NOT contains(host, '/')")
        .filter("left(path, 1) IN ('', '/')"),
        max_labels=F.max(_count_host_labels()),
        unknown=F.max(when(~col("verdict").isin(*VERDICTS), col("verdict"))),
    )
    if metrics["unknown"] is not None:
        raise ValueError(
            f"a verdict must be allow or block, not {metrics['unknown']!r}"
        )
    entries_sql = """inline(array(struct(host AS key, length(path) AS length, NULL AS verdict),
                           struct(host || path AS key, NULL AS length, verdict)))"""
    entries = (
        valid_rules.selectExpr(entries_sql)
        .groupBy("key")
        .agg(
            collect_set("length").alias("path_lengths"),
            F.max("verdict").alias("verdict"),
        )
    )
    return UrlRules(DigestIndex.build(entries, layout), metrics["max_labels"] or 1)


def apply_url_rules(
    pages: DataFrame, rules: UrlRules, default: str = "allow", url: str = "url"
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, its best matching ``rule``, and the ``verdict``.

    The host runs from the first ``://`` up to any of ``/?#``, with A-Z lowercased, and the path
    from there up to ``?`` or ``#``. A rule matches its host and all subdomains if its path is a
    prefix of the URL's. The longest match (host plus path) wins; ties go to the longer host.
    If no rule matches, ``rule`` is null and the verdict is ``default``.

    A URL that is null or lacks ``://`` has an empty host and path. Long URLs are not truncated.
    Duplicate rows are preserved, existing columns with these names are overwritten, and empty
    input gives empty output. Does not shuffle unless the rules are too large to ship to executors.
    """
    if default not in VERDICTS:
        raise ValueError("the default must be allow or block")
    host, path = (
        regexp_extract(to_valid_utf8(url), URL_PATTERN, group) for group in (1, 2)
    )
    urls = pages.select(struct("*"), _ascii_lower(host), path).toDF(
        "row", "host", "path"
    )
    host_suffixes = transform(
        sequence(lit(1), least(_count_host_labels(), lit(rules.max_labels))),
        lambda n: call_function("substring_index", col("host"), lit("."), -n),
    )
    rule_keys_sql = """flatten(transform(hosts, listed -> transform(
        filter(listed.path_lengths, n -> n <= length(path)), n -> listed.key || left(path, n))))"""
    with_hosts = rules.index.look_up(urls, host_suffixes, "hosts")
    with_rules = rules.index.look_up(with_hosts, expr(rule_keys_sql), "rules")
    longest_match_sql = """array_max(transform(rules, rule -> struct(
        length(rule.key), length(substring_index(rule.key, '/', 1)), rule AS rule))).rule"""
    with_verdicts = with_rules.withColumn(
        "rules", F.filter("rules", lambda rule: isnotnull(rule.verdict))
    )
    return with_verdicts.withColumn("longest", expr(longest_match_sql)).select(
        *(col("row")[name].alias(name) for name in pages.drop(*OUTPUT_COLUMNS).columns),
        "host",
        "path",
        col("longest.key").alias("rule"),
        coalesce("longest.verdict", lit(default)).alias("verdict"),
    )


def _ascii_lower(host: Column) -> Column:
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _count_host_labels() -> Column:
    return expr("length(host) - length(replace(host, '.')) + 1")
