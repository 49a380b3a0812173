"""URL filtering using explicit rules and empirical Bayes host reputation.

The model is hierarchical: a host's bad-page rate is beta-distributed around its registered domain's rate, the
domain's around its public suffix's, and the suffix's around the overall rate. The prior strength at each level
is estimated from the labels. As a result, two bad pages are not enough to block a host, while a new host in a
bad domain starts with a high estimated rate. Uses only the DataFrame API.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.documents import ascii_lower
from skyledger.operators.joins import join_evenly
from skyledger.sources.scratch import materialize

# Common second-level labels under country-code TLDs, as in co.uk or com.au.
COUNTRY_SECOND_LEVEL_DOMAINS = (
    "ac",
    "co",
    "com",
    "edu",
    "go",
    "gov",
    "ne",
    "net",
    "or",
    "org",
)

_HOST_LEVELS = ("suffix", "domain", "site")
_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_IP_ADDRESS_PATTERN = r"^([0-9.]+|\[.*\])$"

# Minimum and maximum prior strength, as a pseudo-count of pages.
_PRIOR_STRENGTH_RANGE = (2.0, 200.0)
# Cap on a group's weight when estimating prior strength, so that one very large host cannot dominate.
_FULL_WEIGHT_PAGES = 20


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, applied to paths starting with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The rule name reported in the output, such as ``example.org/ads/``."""
        return self.host + self.path


@dataclass(frozen=True)
class ReputationPolicy:
    """Thresholds for blocking a host by reputation.

    A host is blocked if its bad-page rate exceeds ``max_bad_rate`` with probability ``confidence``.
    ``suffixes`` lists additional multi-label public suffixes, such as those of hosting services.
    """

    max_bad_rate: float = 0.5
    confidence: float = 0.95
    suffixes: Sequence[str] = ()


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    policy: ReputationPolicy = ReputationPolicy(),
) -> DataFrame:
    """Assign an allow or block ``verdict`` to each ``(page_id, url, bad)`` row; ``bad`` is null if unlabelled.

    Returns ``page_id, host, path, rule, verdict, domain, bad_rate, bad_rate_low``. The longest matching rule
    applies, with block rules winning ties. If no rule matches, the host's reputation determines the verdict.

    URLs that are null or lack ``://`` get an empty host and path, and share one reputation. Duplicate rows are
    classified and counted individually. ``page_id`` is passed through and may be null. URLs are never truncated.
    Other columns are ignored, and empty input produces empty output.
    """
    host, path = (
        F.coalesce(F.regexp_extract("url", _URL_PATTERN, group), F.lit(""))
        for group in (1, 2)
    )
    parsed_df = pages.select(
        "page_id", ascii_lower(host).alias("host"), path.alias("path"), "bad"
    )
    parsed_df = materialize(
        parsed_df.withColumn("site", _normalize_host(F.col("host")))
    )
    scored_df = join_evenly(
        parsed_df, compute_site_reputations(parsed_df, policy), ["site"], "inner"
    )
    reputation_verdict = F.when(
        F.col("bad_rate_low") > policy.max_bad_rate, "block"
    ).otherwise("allow")
    return scored_df.withColumn("rule", _match_longest_rule(rules)).select(
        "page_id",
        "host",
        "path",
        F.col("rule.name").alias("rule"),
        F.coalesce("rule.verdict", reputation_verdict).alias("verdict"),
        "domain",
        "bad_rate",
        "bad_rate_low",
    )


def compute_site_reputations(
    pages: DataFrame, policy: ReputationPolicy = ReputationPolicy()
) -> DataFrame:
    """Compute per-site counts, posterior ``bad_rate`` and lower bound ``bad_rate_low`` from ``(site, bad)`` rows.

    A site is a host without user info, port or trailing dot. Each group's prior uses only the *other* pages of
    its parent, to avoid double counting across levels. With no labels, every rate is 0.5 with high uncertainty.
    """
    counts_df = pages.groupBy("site").agg(
        F.count("bad").alias("labelled"), F.count_if("bad").alias("bad")
    )
    sites_df = materialize(
        counts_df.withColumns(
            _extract_suffix_and_domain(F.col("site"), policy.suffixes)
        )
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("labelled", "bad")]
    labelled_count, bad_count = sites_df.agg(*sum_exprs).first()
    overall_rate = ((bad_count or 0) + 1) / ((labelled_count or 0) + 2)

    groups_df = materialize(
        sites_df.groupBy("suffix")
        .agg(*sum_exprs)
        .withColumn("prior", F.lit(overall_rate))
    )
    for depth, parent_level in enumerate(_HOST_LEVELS[:-1]):
        posterior_df = _with_beta_posterior(groups_df).select(
            parent_level, "alpha", "weight"
        )
        children_df = sites_df.groupBy(*_HOST_LEVELS[: depth + 2]).agg(*sum_exprs)
        leave_one_out_prior = (F.col("alpha") - F.col("bad")) / (
            F.col("weight") - F.col("labelled")
        )
        joined_df = join_evenly(children_df, posterior_df, [parent_level], "inner")
        groups_df = materialize(
            joined_df.select(*children_df.columns, leave_one_out_prior.alias("prior"))
        )

    rate = F.col("alpha") / F.col("weight")
    lower_bound = _wilson_lower_bound(rate, F.col("weight"), policy.confidence)
    return _with_beta_posterior(groups_df).select(
        *_HOST_LEVELS,
        "labelled",
        "bad",
        rate.alias("bad_rate"),
        lower_bound.alias("bad_rate_low"),
    )


def _normalize_host(host: Column) -> Column:
    return F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:[0-9]*)?$", "")


def _extract_suffix_and_domain(
    site: Column, suffixes: Sequence[str]
) -> dict[str, Column]:
    """Extract the public suffix and registered domain. An IP address is its own domain, with an empty suffix."""
    suffix_patterns = [
        *map(re.escape, suffixes),
        rf"(?:{'|'.join(COUNTRY_SECOND_LEVEL_DOMAINS)})\.[a-z]{{2}}",
        r"[^.]*",
    ]
    suffix = F.regexp_extract(site, rf"\.({'|'.join(suffix_patterns)})$", 1)
    num_labels = F.size(F.split(suffix, r"\.")) + 1
    domain = F.call_function("substring_index", site, F.lit("."), -num_labels)
    is_ip_address = site.rlike(_IP_ADDRESS_PATTERN)
    return {
        "suffix": F.when(is_ip_address, "").otherwise(suffix),
        "domain": F.when(is_ip_address, site).otherwise(domain),
    }


def _with_beta_posterior(groups_df: DataFrame) -> DataFrame:
    """Add each group's beta posterior parameters as ``alpha`` and ``weight`` (alpha + beta)."""
    prior_strength = _estimate_prior_strength(groups_df)
    return groups_df.withColumns(
        {
            "alpha": F.col("bad") + prior_strength * F.col("prior"),
            "weight": F.col("labelled") + prior_strength,
        }
    )


def _estimate_prior_strength(groups_df: DataFrame) -> float:
    """Estimate prior strength ``s`` by the method of moments, given an intra-group correlation of ``1 / (s + 1)``."""
    num_pages = F.col("labelled").cast("double")
    num_bad = F.col("bad")
    prior = F.col("prior")
    sum_of_squares = num_bad * (1 - prior) ** 2 + (num_pages - num_bad) * prior**2
    covariance = ((num_bad - num_pages * prior) ** 2 - sum_of_squares) / (
        num_pages * (num_pages - 1)
    )
    weight = F.least(num_pages - 1, F.lit(_FULL_WEIGHT_PAGES))
    covariance_sum, variance_sum = (
        groups_df.filter(num_pages > 1)
        .agg(F.sum(weight * covariance), F.sum(weight * prior * (1 - prior)))
        .first()
    )
    min_strength, max_strength = _PRIOR_STRENGTH_RANGE
    if covariance_sum is None:
        return min_strength
    return (
        max_strength
        if covariance_sum <= 0
        else min(
            max(round(variance_sum / covariance_sum - 1, 6), min_strength), max_strength
        )
    )


def _wilson_lower_bound(rate: Column, weight: Column, confidence: float) -> Column:
    """Approximate the lower beta quantile with the Wilson score bound, which captures the skew near 0 and 1."""
    z = NormalDist().inv_cdf(confidence)
    half_width = z * F.sqrt(weight * rate * (1 - rate) + z * z / 4)
    return (weight * rate + z * z / 2 - half_width) / (weight + z * z)


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    dotted_host = F.concat(F.lit("."), "host")
    rule_matches = [
        F.when(
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (-len(rule.name), rule.verdict == "allow", rule.name),
        )
    ]
    return F.coalesce(
        *rule_matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )
