"""URL filtering by curated rules and host reputation, using built-in Spark functions only.

Reputation is an empirical-Bayes estimate of a host's bad-page rate. Labelled pages are counted per
host, and the estimate is propagated down a hierarchy: crawl, public suffix, registered domain,
host. Each group gets a beta prior from the rest of its parent's data, and the prior is stronger
when the groups at that level are more similar. A host with few labels therefore shrinks towards
its domain's rate, while a host with many is scored mostly on its own pages.
"""

from collections.abc import Collection, Iterable
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studbook.functions.sql import aliased_columns
from studbook.llm.beta_bound import beta_lower_bound
from studbook.llm.frames import quoted_col, get_unused_column_name, text_or_empty
from studbook.operators.joins import lookup_join
from studbook.scratch import checkpoint, checkpoint_with_metrics

ALLOW, BLOCK = "allow", "block"

# Common multi-label public suffixes. Pass the full Public Suffix List for a real crawl.
COMPOUND_SUFFIXES = (
    *(
        "ac.uk",
        "co.uk",
        "gov.uk",
        "org.uk",
        "co.in",
        "co.jp",
        "co.kr",
        "co.nz",
        "co.za",
    ),
    *(
        "com.ar",
        "com.au",
        "com.br",
        "com.cn",
        "com.mx",
        "com.tr",
        "blogspot.com",
        "github.io",
    ),
)

# Bounds on the estimated intraclass correlation between pages in a group. Keeping it above zero
# lets enough labels outweigh the prior; keeping it below one stops a single label from doing so.
CORRELATION_RANGE = (0.01, 0.5)
# Cap on the effective sample size that one group contributes to its parent, however large it is.
MAX_EFFECTIVE_SAMPLES = 20
_SAMPLE_WEIGHT_EXPR = f"{MAX_EFFECTIVE_SAMPLES} / ({MAX_EFFECTIVE_SAMPLES} + n)"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, matching ``path`` as a prefix."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


def extract_host(url: Column) -> Column:
    """Extract the text after the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing ASCII."""
    return F.translate(
        F.regexp_extract(url, _HOST_AND_PATH, 1), ascii_uppercase, ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Extract the text after the host up to ``?`` or ``#``."""
    return F.regexp_extract(url, _HOST_AND_PATH, 2)


def extract_host_levels(
    host: Column, suffixes: Collection[str] = COMPOUND_SUFFIXES
) -> dict[str, Column]:
    """Extract the public ``suffix`` and registered ``domain``. An IP address is its own domain."""
    hostname = F.regexp_replace(host, r"^.*@|\.?(:[0-9]*)?$", "")
    suffix, domain = (
        F.substring_index(hostname, ".", -n_labels) for n_labels in (1, 2)
    )
    for n_labels in sorted({known_suffix.count(".") + 1 for known_suffix in suffixes}):
        candidate_suffix = F.substring_index(hostname, ".", -n_labels)
        is_known_suffix = candidate_suffix.isin(*suffixes)
        suffix = F.when(is_known_suffix, candidate_suffix).otherwise(suffix)
        domain = F.when(
            is_known_suffix, F.substring_index(hostname, ".", -n_labels - 1)
        ).otherwise(domain)
    is_ip_address = hostname.rlike(r"^([0-9.]+|\[.*\])$")
    return {
        "suffix": F.when(is_ip_address, "").otherwise(suffix),
        "domain": F.when(is_ip_address, hostname).otherwise(domain),
    }


def compute_host_reputation(
    outcomes: DataFrame,
    confidence: float = 0.95,
    suffixes: Collection[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Compute the posterior mean ``bad_rate`` and its lower bound ``bad_rate_bound`` per ``host``.

    ``outcomes`` has a ``host`` and a boolean ``bad`` per page, null if the page is unlabelled. The
    bound is one-sided, and ``confidence`` must be in [0.5, 1).
    """
    if not 0.5 <= confidence < 1:
        raise ValueError("The confidence must be at least 0.5 and less than 1")
    host_counts = outcomes.groupBy("host").agg(
        *aliased_columns(n="count(bad)", k="count_if(bad)")
    )
    with_levels = host_counts.withColumns(extract_host_levels(F.col("host"), suffixes))
    hosts = checkpoint(with_levels)
    weighted_sums = {
        name: f"sum({name} * {_SAMPLE_WEIGHT_EXPR})" for name in ("n", "k")
    }
    domains = hosts.groupBy("suffix", "domain").agg(*aliased_columns(**weighted_sums))
    suffix_counts, totals = checkpoint_with_metrics(
        domains.groupBy("suffix").agg(*aliased_columns(**weighted_sums)),
        **weighted_sums,
    )

    n, k = totals["n"] or 0.0, totals["k"] or 0.0
    global_posterior = {"alpha": F.lit(k + 1), "beta": F.lit(n - k + 1)}
    posteriors = _apply_shrinkage(suffix_counts.withColumns(global_posterior), "suffix")
    for groups, parent, level in (
        (domains, "suffix", "domain"),
        (hosts, "domain", "host"),
    ):
        posteriors = _apply_shrinkage(
            lookup_join(groups, posteriors, [parent], spread_by=[level]), level
        )

    alpha, beta = F.col("alpha"), F.col("beta")
    mean = alpha / (alpha + beta)
    lower_bound = beta_lower_bound(alpha, beta, confidence)
    return posteriors.select(
        "host", mean.alias("bad_rate"), lower_bound.alias("bad_rate_bound")
    )


def _apply_shrinkage(groups: DataFrame, level: str) -> DataFrame:
    """Compute each group's posterior ``alpha`` and ``beta`` from its parent's and its own counts."""
    n = F.col("n").cast("double")
    k = F.col("k").cast("double")
    # Subtract the group's own contribution from its parent to avoid double counting.
    parent_strength = F.col("alpha") + F.col("beta") - n * F.expr(_SAMPLE_WEIGHT_EXPR)
    mean = (F.col("alpha") - k * F.expr(_SAMPLE_WEIGHT_EXPR)) / parent_strength
    uncertainty = 1 / (parent_strength + 1)

    # Method of moments: the correlation is the variance unexplained by sampling noise and parent
    # uncertainty, divided by its maximum possible value.
    variance = mean * (1 - mean)
    excess_variance = (k / n - mean) ** 2 - variance * (1 + (n - 1) * uncertainty) / n
    max_excess = variance * (1 - uncertainty) * (n - 1) / n
    with_variance = groups.withColumns(
        {"excess": F.when(n > 1, excess_variance), "room": F.when(n > 1, max_excess)}
    )
    ratio = "round(try_divide(sum(excess), sum(room)), 6)"
    groups, metrics = checkpoint_with_metrics(with_variance, ratio=ratio)
    min_corr, max_corr = CORRELATION_RANGE
    correlation = (
        max_corr
        if metrics["ratio"] is None
        else min(max(metrics["ratio"], min_corr), max_corr)
    )

    prior_strength = 1 / (correlation + (1 - correlation) * uncertainty) - 1
    alpha = prior_strength * mean + k
    beta = prior_strength * (1 - mean) + n - k
    return groups.select(level, alpha.alias("alpha"), beta.alias("beta"))


def filter_urls(
    pages: DataFrame,
    labelled_pages: DataFrame,
    rules: Iterable[UrlRule] = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    suffixes: Collection[str] = COMPOUND_SUFFIXES,
    url_col: str = "url",
) -> DataFrame:
    """Add each page's ``host``, ``path``, ``rule``, ``verdict`` and its host's reputation.

    The longest matching rule applies, with ties broken by input order. If none matches, a page is
    blocked when its host's bad-page rate exceeds ``max_bad_rate`` with the given confidence.
    ``labelled_pages`` has a ``url`` and a boolean ``bad`` per page; null means unlabelled.

    A URL that is null or lacks ``://`` has an empty host and path, and the empty host is scored
    like any other. Without any labels, only rules block. Duplicate pages get the same verdict.
    """
    host = extract_host(text_or_empty(url_col))
    path = extract_path(text_or_empty(url_col))
    outcomes = labelled_pages.select(
        extract_host(text_or_empty("url")).alias("host"), "bad"
    )
    outcomes = outcomes.unionByName(
        pages.select(host.alias("host")), allowMissingColumns=True
    )

    join_key = get_unused_column_name(pages)
    keyed_pages = pages.withColumn(join_key, host)
    reputation_col = get_unused_column_name(keyed_pages)
    reputation = compute_host_reputation(outcomes, confidence, suffixes)
    reputation_lookup = reputation.select(
        F.col("host").alias(join_key), F.struct("*").alias(reputation_col)
    )
    scored_pages = lookup_join(
        keyed_pages, reputation_lookup, [join_key], "left", spread_by=[url_col]
    )

    lower_bound = quoted_col(reputation_col).bad_rate_bound
    matched_rule = F.lit(None).cast("string")
    verdict = F.when(lower_bound > max_bad_rate, BLOCK).otherwise(ALLOW)
    for rule in reversed(sorted(rules, key=lambda rule: -len(str(rule)))):
        matches_host = F.concat(F.lit("."), quoted_col(join_key)).endswith(
            f".{rule.host}"
        )
        is_match = matches_host & path.startswith(rule.path)
        matched_rule = F.when(is_match, str(rule)).otherwise(matched_rule)
        verdict = F.when(is_match, rule.verdict).otherwise(verdict)
    columns = {
        "host": quoted_col(join_key),
        "path": path,
        "rule": matched_rule,
        "verdict": verdict,
    }
    estimates = {
        "bad_rate": quoted_col(reputation_col).bad_rate,
        "bad_rate_bound": lower_bound,
    }
    return scored_pages.withColumns(columns | estimates).drop(join_key, reputation_col)
