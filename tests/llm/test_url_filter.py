"""Test URL rules against hand-labeled cases, and trust propagation against a direct solution of its linear system."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import table
from tests.support import assert_rows_equal, get_physical_plan
from tripgrid.llm import url_filter
from tripgrid.llm.queries import URL_RULES, url_verdicts
from tripgrid.llm.settings import MAX_HOST_LINKS
from tripgrid.llm.url_filter import classify_urls, propagate_trust

# Synthetic URLs with their expected host, path, matching rule and verdict.
URL_CASES = [
    (
        "https://Blog.Example.ORG/es/1?x=/",
        "blog.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    (
        "http://example.org/en/17#/es/",
        "example.org",
        "/en/17",
        "example.org/en/1",
        "block",
    ),
    ("http://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://myexample.org/es/", "myexample.org", "/es/", "org/", "allow"),
    ("ftp://org/", "org", "/", "org/", "allow"),
    ("http://bare.org?to=http://a.com/de/", "bare.org", "", None, "allow"),
    ("http://a.com/de/x\ny", "a.com", "/de/x\ny", "com/de/", "block"),
    ("http://a.com/de", "a.com", "/de", None, "block"),
    ("http://b.com/fr/", "b.com", "/fr/", "com/fr/", "allow"),
    ("http://É.com:80/de/", "É.com:80", "/de/", None, "allow"),
    ("file:///de/", "", "/de/", None, "allow"),
    ("example.org/es/", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def run_url_filter(spark, rows, rules=URL_RULES, **options):
    pages_df = table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())
    return classify_urls(
        pages_df,
        table(spark, rules, verdict=pa.string(), host=pa.string(), path=pa.string()),
        **options,
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = [*enumerate(URL_CASES), (0, URL_CASES[0]), (None, URL_CASES[2])]
    verdicts_df = run_url_filter(
        spark,
        [(page_id, case[0], None) for page_id, case in cases],
        [*URL_RULES, (None, "com", "/")],
    )
    assert "Python" not in get_physical_plan(
        verdicts_df
    ) and "Arrow" not in get_physical_plan(verdicts_df)
    assert_rows_equal(
        verdicts_df.drop("trust", "distrust"),
        [(page_id, *case[1:]) for page_id, case in cases],
    )


def test_host_linking_to_blocked_host_is_blocked_unless_linked_from_trusted_host(spark):
    sites = {
        "bad.com/de/": ("<a href='http://victim.net/'>", "block"),
        "good.org/": ('<A class="x" HREF="HTTPS://Vouched.net/a">', "allow"),
        "shill.net/": ("<a href=//bad.com>" * 2000, "block"),
        "behind.net/": ('<a href="http://shill.net/">', "block"),
        "vouched.net/": ('<a href="http://bad.com/">', "allow"),
        "victim.net/": (
            '<a href="/bad.com"><!-- <a href="http://bad.com/"> --><a href="//victim.net">',
            "allow",
        ),
    }
    verdicts_df = run_url_filter(
        spark,
        [
            (page_id, f"http://{site}", html)
            for page_id, (site, (html, _)) in enumerate(sites.items())
        ],
    )
    assert_rows_equal(
        verdicts_df.select("page_id", "verdict"),
        enumerate(verdict for _, verdict in sites.values()),
    )


@pytest.mark.parametrize("n_unrelated", [0, 5000])
def test_link_chain_verdicts_are_independent_of_unrelated_hosts(spark, n_unrelated):
    # Synthetic hosts, each linking to the previous one.
    chain = ["bad.com", "shill.net", "behind.net", "further.net"]
    links = [None, *(f'<a href="http://{host}/">' for host in chain)]
    rows = [
        (hops, f"http://{host}/de/", links[hops]) for hops, host in enumerate(chain)
    ]
    unrelated_rows = [(None, f"http://site{n}.org/", None) for n in range(n_unrelated)]
    results = (
        run_url_filter(spark, rows + unrelated_rows)
        .dropna(subset="page_id")
        .orderBy("page_id")
        .collect()
    )
    assert [row.distrust for row in results] == pytest.approx(
        [0.85**hops for hops in range(len(chain))]
    )
    assert [row.verdict for row in results] == ["block"] * len(chain)


def test_scores_solve_the_pagerank_equations(spark):
    rng = np.random.default_rng(1)
    adjacency = rng.random((12, 12)) < 0.25
    seeds = rng.random((2, 12)) * (rng.random((2, 12)) < 0.4)
    links_df = table(
        spark,
        np.argwhere(adjacency).astype(str).tolist(),
        source=pa.string(),
        target=pa.string(),
    )
    rows = list(zip(map(str, range(12)), *seeds))
    seeds_df = table(
        spark, rows, host=pa.string(), trust=pa.float64(), distrust=pa.float64()
    )
    actual = np.zeros((2, 12))
    for host, *scores in propagate_trust(links_df, seeds_df, damping=0.4).collect():
        actual[:, int(host)] = scores
    for scores, seed, edges in zip(actual, seeds, (adjacency, adjacency.T)):
        transition_matrix = edges / np.maximum(edges.sum(axis=1, keepdims=True), 1)
        assert scores == pytest.approx(
            np.linalg.solve(np.eye(12) - 0.4 * transition_matrix.T, seed), abs=2e-3
        )


def test_url_verdicts_end_to_end_on_cyclic_graph_with_hub(spark, configure, tmp_path):
    # Synthetic hosts that link to each other at random. All of them also link to the first host (the hub).
    configure({MAX_HOST_LINKS: 4})
    rng = np.random.default_rng(2)
    hosts = [f"h{n}.{('com', 'net', 'com', 'net', 'org')[n % 5]}" for n in range(25)]
    adjacency = ((rng.random((25, 25)) < 0.04) | (np.arange(25) == 0)) & ~np.eye(
        25, dtype=bool
    )
    htmls = [
        "".join(f'<a href="http://{hosts[target]}/">' for target in np.flatnonzero(row))
        for row in adjacency
    ]
    sites = [(n, path) for n in range(25) for path in ("/de/", "/x")]
    rows = [
        (page_id, f"http://{hosts[n]}{path}", htmls[n])
        for page_id, (n, path) in enumerate(sites)
    ]
    pages_df = table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())
    pq.write_table(pages_df.toArrow(), tmp_path / "pages.parquet")

    def solve_pagerank(edges, seed_tld, seed_score):
        transition_matrix = edges / np.maximum(edges.sum(axis=1, keepdims=True), 1)
        return np.linalg.solve(
            np.eye(25) - 0.85 * transition_matrix.T,
            [seed_score * host.endswith(seed_tld) for host in hosts],
        )

    margins = solve_pagerank(adjacency.T, "com", 0.5) - solve_pagerank(
        adjacency, "org", 1.0
    )
    expected = []
    for page_id, (n, path) in enumerate(sites):
        rule_verdicts = {
            "org/de/": ("org/", "allow"),
            "org/x": ("org/", "allow"),
            "com/de/": ("com/de/", "block"),
        }
        graph_verdict = None, "block" if margins[n] >= 0.25 else "allow"
        expected.append(
            (
                page_id,
                hosts[n],
                path,
                *rule_verdicts.get(hosts[n][-3:] + path, graph_verdict),
            )
        )
    results = sorted(url_verdicts(spark, str(tmp_path)).collect())
    assert [row[:5] for row in results] == expected and {
        (None, "block"),
        (None, "allow"),
    } < {r[3:] for r in expected}
    assert [row.distrust - row.trust for row in results[::2]] == pytest.approx(
        margins, abs=1e-3
    )


def test_propagation_step_does_not_reshuffle_links(spark, configure):
    configure({MAX_HOST_LINKS: 10})
    links_df = spark.range(1, 100).selectExpr("string(id) AS source", "'hub' AS target")
    adjacency_df, hubs = url_filter._build_adjacency(links_df, damping=0.5)
    assert adjacency_df.persist().where("host = 'hub'").count() == 10
    seed_df = spark.range(1).selectExpr(
        "'distrust' AS kind", "'hub' AS host", "1d AS gain", "1d AS arrived"
    )
    propagated_df = url_filter._propagate_step(
        url_filter.settle(seed_df), adjacency_df, hubs
    )
    assert_rows_equal(
        propagated_df.drop("kind"),
        [("hub", 1.0, 0.0), *((str(n), 0.5 / 99, 0.5 / 99) for n in range(1, 100))],
    )
    plan_lines_above_cache = (
        get_physical_plan(propagated_df)
        .split("TableCacheQueryStage")[0]
        .splitlines()[-3:]
    )
    adjacency_df.unpersist()
    assert not any(
        "Exchange" in line and "shard" in line for line in plan_lines_above_cache
    )


def test_blocks_link_farm_but_allows_same_number_of_independent_hosts(spark):
    # Synthetic hosts: two groups of four, each linking to one blocked host. The link farm's hosts also link to each other.
    format_link = '<a href="http://{}/">'.format
    rows = [(None, "http://bad.com/de/", None), (None, "http://worse.com/de/", None)]
    rows += [(n, f"http://lone{n}.net/", format_link("bad.com")) for n in range(4)]
    rows += [
        (
            4 + n,
            f"http://farm{n}.net/",
            format_link("worse.com") + format_link(f"farm{n ^ 1}.net"),
        )
        for n in range(4)
    ]
    verdicts_df = run_url_filter(spark, rows, tolerance=0.9).dropna(subset="page_id")
    assert_rows_equal(
        verdicts_df.select("page_id", "verdict"),
        enumerate(["allow"] * 4 + ["block"] * 4),
    )


def test_rule_length_ties_prefer_block_then_longer_path(spark):
    rules = [
        ("allow", "a.net", "/"),
        ("block", "net", "/xy"),
        ("allow", "net", "/ab"),
        ("block", "b.net", "/"),
    ]
    rows = [
        (page_id, f"http://{site}", None)
        for page_id, site in enumerate(["a.net/xy", "a.net/ab", "b.net/ab"])
    ]
    assert_rows_equal(
        run_url_filter(spark, rows, rules).select("page_id", "rule"),
        enumerate(["net/xy", "net/ab", "b.net/"]),
    )


def test_empty_input_returns_no_rows(spark):
    assert run_url_filter(spark, []).collect() == []
