"""Allow or block pages by URL, using explicit rules first and then the host link graph.

Trust propagates forward along links from trusted hosts, as in Gyöngyi et al., "Combating Web Spam
with TrustRank" (2004). Distrust propagates backward from blocked hosts, since a host controls its
outbound links but not its inbound ones. Both are personalised PageRank, computed together.

Distrust is split across a blocked host's inbound links, so hosts linking to a hub receive little.
Exposure also propagates backward, but is normalised by the source's total outbound weight. It is
the probability that a random walk from a host ends at a blocked one, regardless of other inlinks.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    transform,
    translate,
    when,
    zeroifnull,
)

from registrail.llm.corpus import sanitize_text
from registrail.operators.keyed import join_lookup
from registrail.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
# Captures the host of an anchor's href, if it has one.
ANCHOR_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)
STEPS_PER_CHECKPOINT = 5
SCORES = ("trust", "distrust", "exposure")
TRANSITION_SCHEMA = (
    "struct<score: string, host: string, onward: string, weight: double>"
)


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching the prefix ``path``."""

    verdict: str
    host: str
    path: str


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return _lower_ascii(regexp_extract(url, "://([^/?#]*)", 1))


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(url, "://[^/?#]*([^?#]*)", 1)


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each page's page_id, host and path, with the longest matching ``rule`` and verdict."""
    host, path = col("host"), col("path")
    matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(lit(rule.host + rule.path), lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    longest_match = coalesce(*matches, lit(None)).cast(
        "struct<rule: string, verdict: string>"
    )
    url = sanitize_text("url")
    return (
        pages.select(
            "page_id", extract_host(url).alias("host"), extract_path(url).alias("path")
        )
        .withColumn("longest", longest_match)
        .select("page_id", "host", "path", "longest.*")
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract (source, target) host edges from ``html``; ``weight`` counts the linking pages."""
    targets = transform(
        regexp_extract_all(sanitize_text("html"), lit(ANCHOR_HOST_PATTERN)),
        _lower_ascii,
    )
    return (
        pages.select(
            extract_host(sanitize_text("url")).alias("source"),
            explode(array_distinct(targets)).alias("target"),
        )
        .filter("source != '' AND source != target")
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )


def propagate_trust(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, steps: int = 20
) -> DataFrame:
    """Compute ``trust``, ``distrust`` and ``exposure`` for hosts reachable from the seeds.

    Each seed (host, trusted) contributes one unit of rank, so scores are comparable across graph
    sizes. Rank that reaches a dangling node is not redistributed.
    """
    bidirectional_edges = array(
        struct(lit("trust"), "source", "target", "weight").cast(TRANSITION_SCHEMA),
        struct(lit("distrust"), "target", "source", "weight").cast(TRANSITION_SCHEMA),
    )
    keys, score = ["score", "host"], col("score")
    edges = materialize(
        links.select(inline(bidirectional_edges)).dropna().filter("weight > 0")
    )
    edges = join_lookup(
        edges, edges.groupBy(*keys).agg(F.sum("weight").alias("total")), keys
    ).select(*keys, "onward", (damping * col("weight") / col("total")).alias("share"))
    exposure_edges = edges.filter(score == "trust").select(
        lit("exposure"), "onward", "host", "share"
    )
    edges = materialize(edges.union(exposure_edges))
    seed_scores = when(col("trusted"), lit(["trust"])).otherwise(
        lit(["distrust", "exposure"])
    )
    ranks = restart = materialize(
        seeds.select("trusted", "host")
        .dropna()
        .distinct()
        .select(
            explode(seed_scores).alias("score"), "host", lit(1 - damping).alias("rank")
        )
    )
    for step in range(1, steps + 1):
        contributions = join_lookup(edges, ranks, keys).select(
            "score", "onward", col("rank") * col("share")
        )
        ranks = (
            restart.union(contributions).groupBy(*keys).agg(F.sum("rank").alias("rank"))
        )
        if step % STEPS_PER_CHECKPOINT == 0:
            ranks = materialize(ranks)
    return ranks.groupBy("host").agg(
        *[
            F.sum(when(score == name, col("rank")).otherwise(0.0)).alias(name)
            for name in SCORES
        ]
    )


def choose_seeds(rule_results: DataFrame, blocked_words: Sequence[str]) -> DataFrame:
    """Select seeds (host, trusted) from the output of ``apply_rules``.

    A host is a blocked seed if its name contains a blocked word, or if rules block all its pages.
    Otherwise it is a trusted seed if rules allow more of its pages than they block.
    """
    pattern = "|".join(map(re.escape, blocked_words)) or "(?!)"
    allowed, blocked = (
        count_if(col("verdict") == verdict) for verdict in (ALLOW, BLOCK)
    )
    is_blocked = col("host").rlike(f"(?<![a-z])(?:{pattern})(?![a-z])") | (
        blocked == count("*")
    )
    return (
        rule_results.filter("host != ''")
        .groupBy("host")
        .agg(when(is_blocked, False).when(allowed > blocked, True).alias("trusted"))
        .dropna()
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    blocked_words: Sequence[str] = (),
    links: DataFrame | None = None,
    min_distrust: float = 0.01,
) -> DataFrame:
    """Return page_id, host, path, rule, verdict, and the host's trust and distrust for each page.

    The longest matching rule applies, with ties broken by rule order. Unmatched pages take their
    host's verdict: seeds keep their label, and any other host is blocked if its distrust exceeds
    its trust and either its distrust or its exposure is at least ``min_distrust``. ``links``
    defaults to ``extract_host_links(pages)``; pass it to use a larger graph.

    A null URL, or one without ``://``, has an empty host and path and is allowed, as are hosts
    unreachable from any seed. Null or empty HTML has no links, and long HTML is not truncated.
    Duplicate rows are preserved. Empty input returns no rows, and other columns are ignored.
    """
    rule_results = apply_rules(pages, rules)
    seeds = materialize(choose_seeds(rule_results, blocked_words))
    ranks = propagate_trust(
        extract_host_links(pages) if links is None else links, seeds
    )
    trust = zeroifnull("trust")
    distrust = zeroifnull("distrust")
    is_suspect = greatest(distrust, "exposure") >= min_distrust
    is_blocked = coalesce(~col("trusted"), is_suspect & (distrust > trust))
    hosts = materialize(ranks.join(seeds, "host", "left"))
    return rule_results.join(hosts, "host", "left").select(
        "page_id",
        "host",
        "path",
        "rule",
        coalesce("verdict", when(is_blocked, BLOCK).otherwise(ALLOW)).alias("verdict"),
        trust.alias("trust"),
        distrust.alias("distrust"),
    )


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
