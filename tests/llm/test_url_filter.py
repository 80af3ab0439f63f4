from collections import defaultdict

import duckdb
import numpy as np
import pytest

from lumenfold.llm import queries
from lumenfold.llm.url_filter import (
    ReputationSettings,
    UrlRule,
    label_abusive_pages,
    beta_lower_bound_sql,
    host_reputation,
    classify_urls,
    parse_public_suffixes,
)
from tests.support.rows import assert_same_rows, collect_by_key


def pages(spark, urls):
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    return df.selectExpr("*", "1 AS host", "2 AS site", "3 AS verdict", "4 AS bad")


def make_labelled_pages(spark, counts):
    """Build labelled pages from synthetic (bad, total) page counts per host."""
    rows = [
        (f"http://{host}/{page}", page < n_bad)
        for host, (n_bad, n) in counts.items()
        for page in range(n)
    ]
    return spark.createDataFrame(
        [*rows, ("http://unrated.com/", None)], "url string, bad boolean"
    )


def test_url_parsing_and_rule_matching(spark):
    expected = {
        "https://WWW.Example.ORG/es/1?x=/en/": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/19#top": (
            "example.org",
            "/en/19",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/EN/1": ("example.org", "/EN/1", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "x://a.com/de/\nhttp://b.org/": (
            "a.com",
            "/de/\nhttp://b.org/",
            "com/de/",
            "block",
        ),
        "http://telecom/de/": ("telecom", "/de/", None, "allow"),
        "http://Ä.com/fr/": ("Ä.com", "/fr/", "com/fr/", "allow"),
        "http://tie.net/": ("tie.net", "/", "tie.net/", "block"),
        "file:///es/": ("", "/es/", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "http://"
        + "a." * 50_000
        + "org/": ("a." * 50_000 + "org", "/", "org/", "allow"),
    }
    rules = [
        *queries.URL_RULES,
        UrlRule("allow", "tie.net"),
        UrlRule("block", "tie.net"),
    ]
    pages_df = pages(spark, expected)
    pages_df = pages_df.union(pages_df).union(
        pages_df.selectExpr("NULL", "* EXCEPT (page_id)")
    )
    classified_df = classify_urls(
        pages_df, make_labelled_pages(spark, {}), rules
    ).select("host", "path", "rule", "verdict")
    assert_same_rows(classified_df.collect(), 3 * list(expected.values()))


def test_reputation_propagates_down_domain_hierarchy(spark, join_mode):
    counts = {
        f"{subdomain}.good{i}.com": (i % 3, 40)
        for i in range(12)
        for subdomain in ("www", "blog")
    }
    counts |= {f"h{i}.spam.co.uk": (27, 30) for i in range(4)}
    counts |= {
        "www.fine.co.uk": (0, 90),
        "once.good1.com": (1, 1),
        "hacked.good2.com": (190, 200),
        "10.0.0.1": (0, 5),
    }
    expected = {
        "new.spam.co.uk": ("spam.co.uk", "block"),
        "user@H1.spam.co.uk.:8080": ("spam.co.uk", "block"),
        "new.fine.co.uk": ("fine.co.uk", "allow"),
        "once.good1.com": ("good1.com", "allow"),
        "hacked.good2.com": ("good2.com", "block"),
        "www.good2.com": ("good2.com", "allow"),
        "never.seen.example": ("seen.example", "allow"),
        "10.0.0.1": ("10.0.0.1", "allow"),
        "h2.spam.co.uk/excused/": ("spam.co.uk", "allow"),
    }
    urls = [f"https://{host}" for host in expected]
    rules = [UrlRule("allow", "uk", "/excused/")]
    classified = (
        classify_urls(pages(spark, urls), make_labelled_pages(spark, counts), rules)
        .orderBy("page_id")
        .collect()
    )
    assert [(row.domain, row.verdict) for row in classified] == list(expected.values())


def reference_reputation(counts):
    """Compute the posterior bad-page rate of each three-label hostname, one hierarchy level at a time."""
    totals = defaultdict(lambda: np.zeros(2))
    for host, host_counts in counts.items():
        for depth in range(4):
            totals[tuple(host.split(".")[::-1][:depth])] += host_counts
    posteriors = {(): totals[()] + (0.5, 1)}
    for depth in (1, 2, 3):
        nodes, excess_dispersion, scale = (
            [node for node in totals if len(node) == depth],
            0,
            0,
        )
        for parent in {node[:-1] for node in nodes}:
            n_bad, n = np.array(
                [totals[node] for node in nodes if node[:-1] == parent]
            ).T
            rate = np.divide(*posteriors[parent])
            if len(n) > 1:
                excess_dispersion += sum(
                    (n_bad - n * rate) ** 2 / (n * rate * (1 - rate))
                ) - (len(n) - 1)
                scale += n.sum() - n @ n / n.sum() - (len(n) - 1)
        prior_strength = np.clip(scale / max(excess_dispersion, 1e-9) - 1, 2, 10_000)
        for node in nodes:
            prior_mean = np.divide(*(posteriors[node[:-1]] - totals[node]))
            posteriors[node] = totals[node] + (
                prior_strength * prior_mean,
                prior_strength,
            )
    return {
        ".".join(node[::-1]): np.divide(*posterior)
        for node, posterior in posteriors.items()
        if len(node) == 3
    }


def test_three_level_reputation_matches_reference(spark):
    rng, counts = np.random.default_rng(2), {}
    for suffix, suffix_rate in (("com", 0.1), ("org", 0.2), ("biz", 0.5)):
        for domain, rate in enumerate(
            rng.beta(8 * suffix_rate, 8 * (1 - suffix_rate), 8)
        ):
            for host, n in enumerate(rng.integers(1, 40, rng.integers(1, 6)).tolist()):
                counts[f"h{host}.d{domain}.{suffix}"] = (
                    int(rng.binomial(n, rate * rng.uniform(0.4, 1))),
                    n,
                )
    reputation_df = host_reputation(
        pages(spark, []), make_labelled_pages(spark, counts)
    ).filter("n > 0")
    assert dict(reputation_df.select("site", "bad_rate").collect()) == pytest.approx(
        reference_reputation(counts)
    )


@pytest.mark.parametrize("others", [{}, {"good.com": (0, 50), "bad.net": (40, 50)}])
def test_single_bad_page_does_not_block_host(spark, others):
    (row,) = classify_urls(
        pages(spark, ["http://one.dev/"]),
        make_labelled_pages(spark, {"one.dev": (1, 1), **others}),
    ).collect()
    assert row.verdict == "allow"


def test_public_suffixes_with_wildcards_and_exceptions(spark):
    def get_domains(hosts, **options):
        pages_df = pages(spark, [f"http://{host}/" for host in hosts])
        reputation = collect_by_key(
            host_reputation(
                pages_df, make_labelled_pages(spark, {}), ReputationSettings(**options)
            ),
            "site",
        )
        return [reputation[host].domain for host in hosts]

    assert get_domains(["www.school.com.sg", "a.b.example.sg"]) == [
        "school.com.sg",
        "example.sg",
    ]
    rules = parse_public_suffixes(
        ["// a comment", "", "ck", "*.ck", "!www.ck", "k12.ca.us  remark", "公司.cn"]
    )
    expected = ["b.c.ck", "www.ck", "b.k12.ca.us", "ca.us", "b.xn--55qx5d.cn", "co.uk"]
    assert (
        get_domains([f"a.{domain}" for domain in expected], public_suffixes=rules)
        == expected
    )


def test_recovers_prior_strength_and_shrinkage_reduces_error(spark):
    rng = np.random.default_rng(5)
    true_rates = {f"h{i}.one.com": rate for i, rate in enumerate(rng.beta(4, 16, 600))}
    counts = {
        host: (int(rng.binomial(15, rate)), 15) for host, rate in true_rates.items()
    }
    reputation = collect_by_key(
        host_reputation(pages(spark, []), make_labelled_pages(spark, counts)), "site"
    )
    assert reputation["h0.one.com"].weight - 15 == pytest.approx(20, rel=0.3)
    squared_error = sum(
        (reputation[host].bad_rate - rate) ** 2 for host, rate in true_rates.items()
    )
    assert squared_error < 0.6 * sum(
        (counts[host][0] / 15 - rate) ** 2 for host, rate in true_rates.items()
    )


@pytest.mark.parametrize(
    ("betas", "error"), [((1.0, 2.0, 30.0, 9_000.0), 0.01), ((0.2, 0.5), 0.03)]
)
def test_beta_lower_bound_approximates_quantile(spark, betas, error):
    shapes = [(a, b) for a in (0.01, 0.5, 1.0, 3.0, 40.0, 5_000.0) for b in betas]
    bounds = (
        spark.createDataFrame(shapes, "a double, b double")
        .selectExpr(beta_lower_bound_sql("a", "b", 0.95))
        .collect()
    )
    sample_quantiles = [
        np.quantile(np.random.default_rng(1).beta(a, b, 200_000), 0.05)
        for a, b in shapes
    ]
    assert [bound for (bound,) in bounds] == pytest.approx(sample_quantiles, abs=error)


def test_abuse_labelling_uses_only_visible_text(spark):
    # The abusive text is synthetic test data.
    hidden_abuse_html = (
        "<a href='idiot/moron'>x</a><script>scum<p>scum</script><!-- trash trash"
    )
    htmls = ["<p>stupid<b>idiot</b>", hidden_abuse_html, "", None]
    labelled_df = label_abusive_pages(
        spark.createDataFrame(
            [("u", html) for html in htmls], "url string, html string"
        )
    )
    assert [row.bad for row in labelled_df.collect()] == [True, False, False]


def test_query_matches_reference_sql(spark, medium):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium}/pages.parquet").create_view("pages")
        expected = connection.sql(queries.URL_PARTS_AND_RULES_SQL).fetchall()
    assert_same_rows(
        queries.url_verdicts(spark, medium)
        .select("page_id", "host", "path", "rule")
        .collect(),
        expected,
    )


def test_empty_tables(spark):
    assert (
        classify_urls(
            pages(spark, []), make_labelled_pages(spark, {}).limit(0)
        ).collect()
        == []
    )
