"""URL filtering with explicit allow/block rules, falling back to empirical-Bayes host reputation.

A host's bad-page count is modeled as binomial, with a rate drawn from a beta distribution centered on the rate of its
registered domain. Domains vary in the same way around their public suffix, and suffixes around the global rate. The
shrinkage strength at each level is estimated from the variance among its members. Each prior excludes the pages used
to update it, which avoids double counting. A host is blocked only if the lower bound of its posterior rate exceeds
the threshold, so one bad page is not enough, while a new host on a consistently bad domain is blocked immediately.
"""

import string
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_extract,
    regexp_replace,
    translate,
)

from lumenfold.functions.sql import exprs, to_sql_literals, string_literal
from lumenfold.llm.cues import LabelingFunctions, count_cues
from lumenfold.llm.staging import ScratchSpace, stage
from lumenfold.llm.text import map_text_column
from lumenfold.operators.distribution import lookup_join

HOST_LEVELS = ("suffix", "domain", "site")
MIN_STRENGTH, MAX_STRENGTH = 2.0, 10_000.0

# Common multi-label public suffixes, where ?? matches any country code. Every TLD is implicitly a suffix too.
PUBLIC_SUFFIXES = (
    *("ac.??", "co.??", "com.??", "edu.??", "gov.??", "net.??", "org.??"),
    *("blogspot.com", "github.io", "herokuapp.com", "netlify.app"),
)
HTML_MARKUP_PATTERN = (
    r"(?is)<(?:(script|style)\b.*?(?:</\1\s*>|\z)|!--.*?(?:-->|\z)|[^<>]*+>)"
)


class UrlRule(NamedTuple):
    """An allow or block rule that matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class ReputationSettings:
    """A host is blocked if its bad-page rate exceeds ``max_bad_rate`` with posterior probability ``confidence``.

    ``public_suffixes`` uses the format returned by ``parse_public_suffixes``, including wildcards and exceptions.
    """

    max_bad_rate: float = 0.25
    confidence: float = 0.95
    public_suffixes: Sequence[str] = PUBLIC_SUFFIXES

    def __post_init__(self):
        if not 0.5 <= self.confidence < 1:
            raise ValueError("the confidence must be at least a half and below 1")


def classify_urls(
    pages: DataFrame,
    labeled_pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    settings: ReputationSettings = ReputationSettings(),
) -> DataFrame:
    """Classify each ``page_id, url`` row as allow or block.

    Returns ``page_id, host, path, rule, verdict, domain, bad_rate, lower_bound``. ``labeled_pages`` has the columns
    ``url, bad``; every row with a non-null label is counted. The longest matching rule sets the verdict and is
    reported in ``rule``, with block taking precedence on ties. If no rule matches, the host's ``lower_bound`` is used.

    URLs that are null or lack ``://`` get an empty host and path and share one reputation. User info, ports and a
    trailing dot are preserved in ``host`` but ignored when computing reputation. URLs are never truncated, and rows
    with a null or duplicate ``page_id`` are classified like any other.
    """
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("the verdict of a rule is allow or block")
    parsed = _with_url_parts(pages.select("page_id", "url"))
    with_reputation = lookup_join(
        parsed, host_reputation(pages, labeled_pages, settings), "site", ["page_id"]
    )
    with_rule = with_reputation.withColumn(
        "fitting", F.expr(_longest_matching_rule_sql(rules))
    )
    verdict_sql = f"coalesce(fitting.verdict, if(lower_bound > {settings.max_bad_rate}, 'block', 'allow')) AS verdict"
    return with_rule.selectExpr(
        "page_id",
        "host",
        "path",
        "fitting.rule",
        verdict_sql,
        "domain",
        "bad_rate",
        "lower_bound",
    )


def host_reputation(
    pages: DataFrame,
    labeled_pages: DataFrame,
    settings: ReputationSettings = ReputationSettings(),
) -> DataFrame:
    """Compute and materialize the reputation of each ``site`` in either input.

    Each row has the site's suffix, domain, counts, posterior ``bad_rate`` and ``lower_bound``. If there are no
    labels, all bounds are near zero.
    """
    urls = labeled_pages.selectExpr("url", "int(boolean(bad)) AS bad").union(
        pages.selectExpr("url", "NULL")
    )
    site_counts = (
        _with_url_parts(urls)
        .groupBy("site")
        .agg(*exprs("count(bad) AS n", "coalesce(sum(bad), 0) AS n_bad"))
    )
    with ScratchSpace(pages.sparkSession, "reputation") as scratch:
        sites = scratch.stage(
            _with_domain_and_suffix(site_counts, settings.public_suffixes)
        )
        n, n_bad = sites.selectExpr(
            "coalesce(sum(n), 0) + 1", "coalesce(sum(n_bad), 0) + 0.5D"
        ).first()
        posteriors = None
        for depth in range(1, len(HOST_LEVELS) + 1):
            nodes = sites.groupBy(*HOST_LEVELS[:depth]).agg(
                *exprs("sum(n) AS n", "sum(n_bad) AS n_bad")
            )
            if posteriors is None:
                nodes = nodes.selectExpr(
                    "*",
                    "'' AS parent",
                    f"{n_bad / n}D AS parent_rate",
                    f"{n}D AS parent_weight",
                )
            else:
                parent_sql = f"{HOST_LEVELS[depth - 2]} AS parent"
                parents = posteriors.selectExpr(
                    parent_sql, "bad_rate AS parent_rate", "weight AS parent_weight"
                )
                nodes = lookup_join(
                    nodes.selectExpr("*", parent_sql),
                    parents,
                    "parent",
                    HOST_LEVELS[:depth],
                )
            posteriors = _apply_shrinkage(scratch.stage(nodes))
        bound_sql = beta_lower_bound_sql(
            "bad_rate * weight", "(1 - bad_rate) * weight", settings.confidence
        )
        reputation = posteriors.selectExpr(
            "* EXCEPT (parent, parent_rate, parent_weight)",
            f"{bound_sql} AS lower_bound",
        )
        return stage(reputation, "reputation")


def parse_public_suffixes(lines: Iterable[str]) -> list[str]:
    """Parse a Public Suffix List into plain (``co.uk``), wildcard (``*.ck``) and exception (``!www.ck``) rules.

    Non-ASCII rules are also returned in their Punycode form.
    """
    rules = [
        line.split()[0].lower()
        for line in lines
        if line.strip() and not line.lstrip().startswith("//")
    ]

    def to_punycode(label: str) -> str:
        return label if label.isascii() else f"xn--{label.encode('punycode').decode()}"

    return sorted(
        {*rules, *(".".join(map(to_punycode, rule.split("."))) for rule in rules)}
    )


def label_abusive_pages(
    pages: DataFrame, lfs: LabelingFunctions = LabelingFunctions(), min_hits: int = 2
) -> DataFrame:
    """Label a page as ``bad`` if its visible text has at least ``min_hits`` matches of abusive terms or patterns.

    Pages with null ``html`` are skipped.
    """
    terms = lfs.terms
    patterns = list(lfs.patterns.values())

    def is_abusive(texts: pa.Array) -> pa.Array:
        hits = count_cues(texts, terms, patterns)
        return pa.array(np.bincount(hits.texts, hits.counts, len(texts)) >= min_hits)

    page_texts = pages.filter("html IS NOT NULL").select(
        "url", regexp_replace("html", HTML_MARKUP_PATTERN, " ").alias("text")
    )
    return page_texts.select(
        "url", map_text_column(page_texts, is_abusive, "boolean").alias("bad")
    )


def beta_lower_bound_sql(alpha: str, beta: str, confidence: float) -> str:
    """Build SQL for the ``1 - confidence`` quantile of a beta distribution, using Paulson's cube-root approximation.

    At 95% confidence, the error is below 0.01 for ``beta >= 1`` and below 0.03 for ``beta >= 0.2``.
    """
    z = NormalDist().inv_cdf(confidence)
    # The approximation requires beta > 1/9. Clamping it upward is conservative, as it can only lower the bound.
    alpha = f"({alpha})"
    beta = f"greatest({beta}, 0.125D)"
    var_a = f"(1 / (9 * {alpha}))"
    var_b = f"(1 / (9 * {beta}))"
    mean_a = f"(1 - {var_a})"
    mean_b = f"(1 - {var_b})"
    numerator = f"({mean_a} * {mean_a} - {z * z}D * {var_a})"
    root = f"{numerator} / ({mean_a} * {mean_b} + {z}D * sqrt({numerator} * {var_b} + {mean_b} * {mean_b} * {var_a}))"
    return f"if({mean_a} > 0 AND {numerator} > 0, 1 - {beta} / ({beta} + {alpha} * pow({root}, 3)), 0D)"


def _with_url_parts(df: DataFrame) -> DataFrame:
    url, pattern = coalesce("url", lit("")), "://([^/?#]*+)([^?#]*+)"
    host = translate(
        regexp_extract(url, pattern, 1), string.ascii_uppercase, string.ascii_lowercase
    )
    parsed = df.withColumns({"host": host, "path": regexp_extract(url, pattern, 2)})
    return parsed.withColumn(
        "site",
        F.expr(r"regexp_replace(substring_index(host, '@', -1), r'\.?(:\d*+)?\z', '')"),
    )


def _with_domain_and_suffix(
    sites: DataFrame, public_suffixes: Sequence[str]
) -> DataFrame:
    """Add the public ``suffix`` and registered ``domain``. Each IP address is its own domain under a shared suffix."""
    # Exception rules take precedence and yield a suffix one label shorter than the rule. Otherwise use the longest match.
    rule_groups = defaultdict(list)
    for rule in public_suffixes:
        rule_groups[rule.startswith("!"), rule.count(".") + 1].append(
            rule.removeprefix("!")
        )
    n_labels_sql = "1"
    for (is_exception, depth), rules in sorted(rule_groups.items()):
        suffix_sql = f"substring_index(site, '.', -{depth})"
        rules_by_expr = {
            suffix_sql: [rule for rule in rules if "*" not in rule and "?" not in rule],
            f"regexp_replace({suffix_sql}, '^[^.]++', '*')": [
                rule for rule in rules if "*" in rule
            ],
            rf"regexp_replace({suffix_sql}, r'\.[a-z]{{2}}\z', '.??')": [
                rule for rule in rules if "?" in rule
            ],
        }
        match_sql = " OR ".join(
            f"{expr} IN ({to_sql_literals(values)})"
            for expr, values in rules_by_expr.items()
            if values
        )
        n_labels_sql = f"if({match_sql}, {depth - is_exception}, {n_labels_sql})"
    is_ip_address = r"site RLIKE r'^(\[.*\]|[0-9.]++)\z'"
    return sites.withColumn("n_labels", F.expr(n_labels_sql)).selectExpr(
        "* EXCEPT (n_labels)",
        f"if({is_ip_address}, '(address)', substring_index(site, '.', -n_labels)) AS suffix",
        f"if({is_ip_address}, site, substring_index(site, '.', -1 - n_labels)) AS domain",
    )


def _apply_shrinkage(nodes: DataFrame) -> DataFrame:
    """Add the leave-one-out ``prior`` (the parent's rate excluding the node), posterior ``bad_rate`` and ``weight``.

    The prior strength ``s``, a pseudo-count of pages, is estimated by the method of moments: a node's squared
    standardized residual has expectation ``1 + (n - 1) / (s + 1)``. Since a parent's rate is fitted to its own
    children, each sibling group loses one degree of freedom, and single-child groups carry no information. If there
    are only such groups, the strength is ``MIN_STRENGTH``.
    """
    squared_residuals = (
        "sum(pow(n_bad - n * parent_rate, 2) / (n * parent_rate * (1 - parent_rate)))"
    )
    aggregates = exprs(
        f"{squared_residuals} - (count(*) - 1) AS excess",
        "sum(n) - sum(pow(n, 2)) / sum(n) - (count(*) - 1) AS scale",
        "count(*) AS n_children",
    )
    parent_stats = (
        nodes.filter("n > 0")
        .groupBy("parent")
        .agg(*aggregates)
        .filter("n_children > 1")
    )
    excess, scale = parent_stats.selectExpr(
        "coalesce(sum(excess), 0)", "coalesce(sum(scale), 0)"
    ).first()
    strength = min(max(scale / max(excess, 1e-9) - 1, MIN_STRENGTH), MAX_STRENGTH)
    prior = "greatest(parent_rate * parent_weight - n_bad, 1e-12) / (parent_weight - n) AS prior"
    posterior = f"(n_bad + {strength}D * prior) / (n + {strength}D) AS bad_rate"
    return nodes.selectExpr("*", prior, posterior, f"n + {strength}D AS weight")


def _longest_matching_rule_sql(rules: Sequence[UrlRule]) -> str:
    """Build SQL that returns the ``rule`` and ``verdict`` of the longest matching rule, or null if none matches."""
    cases = ["WHEN false THEN named_struct('rule', '', 'verdict', '')"]
    for verdict, host, path in sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
    ):
        host_matches = f"(host = {string_literal(host.lower())} OR endswith(host, {string_literal('.' + host.lower())}))"
        result = f"named_struct('rule', {string_literal(host + path)}, 'verdict', '{verdict}')"
        cases.append(
            f"WHEN {host_matches} AND startswith(path, {string_literal(path)}) THEN {result}"
        )
    return f"CASE {' '.join(cases)} END"
