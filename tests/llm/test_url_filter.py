"""Tests for URL rules, link extraction and trust propagation. Pages and hosts are synthetic."""

import numpy as np
import pytest

from registrail.llm.queries import BLOCKED_HOST_WORDS, URL_RULES, url_verdicts
from registrail.llm.url_filter import (
    apply_rules,
    extract_host_links,
    classify_urls,
    propagate_trust,
)
from registrail.schemas import BIGINT, BOOLEAN, TEXT, columns
from tests.llm.corpora import with_conflicting_columns
from tests.support import to_multiset, create_df, read_table_rows

PAGE_SCHEMA = columns(page_id=BIGINT, url=TEXT, html=TEXT)
URL_CASES = {
    "http://A.Example.NET/en/x?y#z": (
        "a.example.net",
        "/en/x",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
    "ftp://net/": ("net", "/", "net/", "block"),
    "http://example.net?to=/en/": ("example.net", "", None, None),
    "http://example.com/de": ("example.com", "/de", None, None),
    "http://example.com/de/http://x": (
        "example.com",
        "/de/http://x",
        "example.com/de/",
        "block",
    ),
    "://É.org/fr/\n": ("É.org", "/fr/\n", "org/fr/", "allow"),
    "http://a.net:80/": ("a.net:80", "/", None, None),
    "file:///fr/": ("", "/fr/", None, None),
    "example.net/en/": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


def make_page(page_id, url, *target_hosts):
    anchors = "".join(f'<a href="https://{host}/">more</a>' for host in target_hosts)
    return {"page_id": page_id, "url": url, "html": anchors or None}


def test_applies_longest_matching_rule(spark):
    pages_df = create_df(
        spark,
        [make_page(*id_and_url) for id_and_url in enumerate(URL_CASES)],
        PAGE_SCHEMA,
    )
    rows = apply_rules(pages_df, URL_RULES).orderBy("page_id").drop("page_id").collect()
    assert list(map(tuple, rows)) == list(URL_CASES.values())
    assert apply_rules(pages_df, []).filter("rule IS NOT NULL").isEmpty()


def test_extracts_only_anchor_links_to_external_hosts(spark):
    html = (
        "<p>filler</p>" * 50_000
        + "<A class='x' HREF = 'HTTP://B.test/1'><a href=//b.test>"
        '<a href="/local"><a href="http://a.test/"><a href="mailto:x@d.test">'
        '<img src="http://d.test/"><a data-href="http://d.test/"><a\nhref="https://c.test?q">'
    )
    pages_df = create_df(
        spark,
        [{"url": url, "html": html} for url in ("http://a.test", None)] * 2,
        PAGE_SCHEMA,
    )
    assert set(extract_host_links(pages_df).collect()) == {
        ("a.test", "b.test", 2),
        ("a.test", "c.test", 2),
    }


def test_trust_propagation_matches_power_iteration(spark):
    rng, num_hosts = np.random.default_rng(3), 40
    weights = rng.integers(1, 4, (num_hosts, num_hosts)) * (
        rng.random((num_hosts, num_hosts)) < 0.06
    )
    weights[1:, 0] = 1
    edges = [
        (str(src), str(dst), int(weights[src, dst]))
        for src, dst in zip(*np.nonzero(weights))
    ]
    seeds = {True: [1, 2, 3], False: [3, 4]}
    ranks = propagate_trust(
        spark.createDataFrame(edges, "source string, target string, weight long"),
        create_df(
            spark,
            [
                {"host": str(host), "trusted": is_trusted}
                for is_trusted in seeds
                for host in seeds[is_trusted]
            ],
            columns(host=TEXT, trusted=BOOLEAN),
        ),
        steps=7,
    ).collect()
    for is_trusted, score_col, matrix in (
        (True, "trust", weights),
        (False, "distrust", weights.T),
    ):
        expected = restart = 0.15 * np.isin(np.arange(num_hosts), seeds[is_trusted])
        for _ in range(7):
            expected = (
                restart + 0.85 * (expected / np.maximum(matrix.sum(axis=1), 1)) @ matrix
            )
        actual = {int(row.host): row[score_col] for row in ranks}
        assert [actual.get(host, 0) for host in range(num_hosts)] == pytest.approx(
            expected
        )


def test_distrust_propagates_to_linking_hosts(spark):
    cases = [
        (make_page(1, "http://big-casino.test/", "victim.test"), "block"),
        (make_page(2, "http://feeder.test/", "big-casino.test"), "block"),
        (make_page(3, "http://second-feeder.test/", "feeder.test"), "block"),
        (make_page(4, "http://victim.test/"), "allow"),
        (make_page(5, "http://good.org/fr/", "vouched.test"), "allow"),
        (
            make_page(6, "http://vouched.test/", "second-feeder.test", "victim.test"),
            "allow",
        ),
        (make_page(7, "http://roads.test/"), "allow"),
        (make_page(8, "http://spam.org/fr/"), "allow"),
        (make_page(9, "http://spam.org/en/"), "block"),
        (make_page(9, "http://spam.org/en/"), "block"),
        (make_page(None, None, "big-casino.test"), "allow"),
    ]
    pages_df = with_conflicting_columns(
        create_df(spark, [row for row, _ in cases], PAGE_SCHEMA), "host", "rule"
    )
    classified_df = classify_urls(pages_df, URL_RULES, BLOCKED_HOST_WORDS)
    expected = [
        {"page_id": row["page_id"], "verdict": verdict} for row, verdict in cases
    ]
    assert to_multiset(classified_df, ["page_id", "verdict"]) == to_multiset(expected)


def test_blocks_all_hosts_in_link_farm(spark):
    link_farm_pages = [
        make_page(0, "http://big-casino.test/"),
        *[
            make_page(n, f"http://feeder{n}.test/", "big-casino.test")
            for n in range(1, 301)
        ],
        *[
            make_page(n, f"http://feeder{n}.test/", "feeder1.test")
            for n in range(301, 601)
        ],
    ]
    directory_links = ["big-casino.test", *[f"shop{n}.test" for n in range(200)]]
    pages_df = create_df(
        spark,
        [*link_farm_pages, make_page(601, "http://directory.test/", *directory_links)],
        PAGE_SCHEMA,
    )
    allowed_df = classify_urls(pages_df, URL_RULES, BLOCKED_HOST_WORDS).filter(
        "verdict = 'allow'"
    )
    assert [row.host for row in allowed_df.collect()] == ["directory.test"]


def test_classifies_every_sample_page(spark, sample_dir):
    verdicts = url_verdicts(spark, sample_dir).toArrow()
    assert to_multiset(verdicts, ["page_id"]) == to_multiset(
        read_table_rows(sample_dir, "pages"), ["page_id"]
    )
    assert {(None, "allow"), (None, "block")} <= to_multiset(
        verdicts, ["rule", "verdict"]
    ).keys()


def test_handles_empty_input(spark):
    assert classify_urls(create_df(spark, [], PAGE_SCHEMA), URL_RULES).isEmpty()
