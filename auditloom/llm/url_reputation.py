"""URL filtering by explicit rules, falling back to an empirical Bayes host reputation when no rule matches.

The model is hierarchical: a host's bad-page rate has a beta prior centred on its registered domain's rate, the domain's
on its suffix's rate, and the suffix's on the global rate. The prior strength at each level is estimated from the
outcomes. Hosts with few labelled pages shrink towards their parent's rate, while those with many rely on their own.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from statistics import NormalDist
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditloom.llm.staging import staging
from auditloom.operators.skew import find_hot_keys, salted_join
from auditloom.sources.workspace import materialize

# Common two-label public suffixes. Pass a complete list if accuracy matters; top-level domains always count as suffixes.
COMMON_SUFFIXES = (
    "ac.uk",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "gov.uk",
    "net.au",
    "org.au",
    "org.uk",
)

LEVELS = ("suffix", "domain", "site")

# Prior strength is a pseudo-count of pages. The default applies when a level has too little data to estimate it.
MIN_STRENGTH = 1.0
DEFAULT_STRENGTH = 10.0
MAX_STRENGTH = 1000.0

_MAX_SUFFIX_LABELS = 5
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Policy:
    """Block a host when its bad-page rate exceeds ``max_bad_rate`` with posterior probability ``confidence``."""

    max_bad_rate: float = 0.5
    confidence: float = 0.95
    public_suffixes: Collection[str] = COMMON_SUFFIXES

    def __post_init__(self):
        if not 0.5 <= self.confidence < 1:
            raise ValueError("confidence must be at least 0.5 and below 1")


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Mapping[str, str] | None = None,
    policy: Policy = Policy(),
) -> DataFrame:
    """Classify each page's ``url`` as allowed or blocked.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased. The path runs
    from there to ``?`` or ``#``. Both are empty for a null URL or one without ``://``; such pages share one reputation.
    Duplicate rows get the same result, and empty input produces empty output. Without outcomes, only rules can block.

    Args:
        outcomes: labelled pages with ``url`` and a boolean ``bad``. Every row with a non-null ``bad`` is counted.
        rules: maps rules such as ``example.net/en/`` to ``allow`` or ``block``. A rule matches its host and all
            subdomains by path prefix. The longest rule takes precedence, with ties broken by the longer host.

    Returns:
        The input with these columns added or replaced: ``host``, ``path``, the matching ``rule`` (null if none),
        the ``verdict``, and the host's posterior mean ``bad_rate`` with its lower bound ``bad_rate_bound``.
    """
    rules = rules or {}
    if any(
        "/" not in rule or verdict not in ("allow", "block")
        for rule, verdict in rules.items()
    ):
        raise ValueError("a rule needs a host and a path, and must allow or block")
    host = url_host(F.col("url"))
    path = url_path(F.col("url"))
    parsed = pages.select(
        F.struct("*").alias("page"), "url", host.alias("host"), path.alias("path")
    )
    parsed = parsed.withColumn("site", _normalize_host(F.col("host")))
    reputations = site_reputations(parsed.select("site"), outcomes, policy)
    scored = salted_join(parsed, reputations, ["site"], "left", salt_by=["url"])
    scored = scored.withColumn(
        "match", _longest_matching_rule(F.col("host"), F.col("path"), rules)
    )
    reputation_verdict = F.when(
        F.col("bad_rate_bound") > policy.max_bad_rate, "block"
    ).otherwise("allow")
    added_columns = ["host", "path", "rule", "verdict", "bad_rate", "bad_rate_bound"]
    passthrough_columns = [
        F.col("page")[name].alias(name) for name in pages.drop(*added_columns).columns
    ]
    classified = scored.withColumns(
        {
            "rule": F.col("match.rule"),
            "verdict": F.coalesce("match.verdict", reputation_verdict),
        }
    )
    return classified.select(*passthrough_columns, *added_columns)


def site_reputations(
    sites: DataFrame, outcomes: DataFrame, policy: Policy = Policy()
) -> DataFrame:
    """Compute ``bad_rate`` and ``bad_rate_bound`` for each ``site`` (normalized host) in ``sites`` or ``outcomes``.

    A group's prior uses only the other pages under its parent, to avoid double counting.
    """
    labelled = outcomes.filter(F.isnotnull("bad")).select(
        _normalize_host(url_host(F.col("url"))).alias("site"),
        F.lit(1).alias("pages"),
        F.col("bad").cast("int").alias("bad"),
    )
    requested_sites = sites.select(
        "site", F.lit(0).alias("pages"), F.lit(0).alias("bad")
    )
    counts = (
        labelled.unionByName(requested_sites).groupBy("site").agg(*_sum_page_counts())
    )
    with staging(sites.sparkSession, "reputations") as scratch:
        counts = scratch.materialize(
            counts.withColumns(
                _domain_and_suffix(F.col("site"), policy.public_suffixes)
            )
        )
        total_pages, total_bad = (
            total or 0 for total in counts.agg(*_sum_page_counts()).first()
        )
        site_stats = counts.withColumnsRenamed(
            {"pages": "site_pages", "bad": "site_bad"}
        )
        for level in LEVELS[:-1]:
            totals = counts.groupBy(level).agg(*_sum_page_counts(f"{level}_"))
            site_stats = salted_join(
                site_stats,
                totals,
                [level],
                salt_by=["site"],
                hot=find_hot_keys(counts, [level]),
            )
        mean = (total_bad - F.col("suffix_bad") + 1) / (
            total_pages - F.col("suffix_pages") + 2
        )
        for depth, level in enumerate(LEVELS, 1):
            page_count, bad_count = F.col(f"{level}_pages"), F.col(f"{level}_bad")
            if depth < len(LEVELS):
                page_count, bad_count = page_count - F.col(
                    f"{LEVELS[depth]}_pages"
                ), bad_count - F.col(f"{LEVELS[depth]}_bad")
            strength = estimate_prior_strength(
                counts.groupBy(*LEVELS[:depth]).agg(*_sum_page_counts()),
                LEVELS[: depth - 1],
            )
            weight = page_count + strength
            mean = (bad_count + strength * mean) / weight
        site_stats = site_stats.select(
            "site", mean.alias("bad_rate"), weight.alias("weight")
        )
        bad_count, good_count = F.col("bad_rate") * F.col("weight"), (
            1 - F.col("bad_rate")
        ) * F.col("weight")
        lower_bound = beta_lower_bound(bad_count, good_count, policy.confidence)
        return materialize(
            site_stats.select("site", "bad_rate", lower_bound.alias("bad_rate_bound")),
            "reputations",
        )


def estimate_prior_strength(groups: DataFrame, parent_keys: Collection[str]) -> float:
    """Estimate the beta prior strength from the ``pages`` and ``bad`` counts of groups that share a parent.

    Uses the method of moments: the between-group variance in excess of sampling variance estimates the beta-binomial
    intraclass correlation, which is 1 / (strength + 1).
    """
    page_count = F.col("pages").cast("double")
    bad_count = F.col("bad").cast("double")
    total = F.sum(page_count)
    degrees_of_freedom = F.count("*") - 1
    variance = F.try_divide(
        F.sum(bad_count) * (total - F.sum(bad_count)), total * (total - 1)
    )
    per_parent = (
        groups.filter(page_count > 0)
        .groupBy(*parent_keys)
        .agg(
            (
                F.sum(bad_count * bad_count / page_count)
                - F.sum(bad_count) ** 2 / total
                - variance * degrees_of_freedom
            ).alias("excess"),
            (
                variance
                * (total - F.sum(page_count * page_count) / total - degrees_of_freedom)
            ).alias("greatest_excess"),
        )
    )
    excess, max_excess = per_parent.agg(
        F.sum("excess"), F.sum("greatest_excess")
    ).first()
    if not max_excess or max_excess < 0:
        return DEFAULT_STRENGTH
    return (
        min(max(max_excess / excess - 1, MIN_STRENGTH), MAX_STRENGTH)
        if excess > 0
        else MAX_STRENGTH
    )


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Return the ``1 - confidence`` quantile of a beta distribution, using Paulson's cube-root approximation.

    ``beta`` is clamped to at least 0.5, where the approximation still holds; this can only lower the bound.
    """
    z = NormalDist().inv_cdf(confidence)
    beta = F.greatest(beta, F.lit(0.5))
    variance_a = 1 / (9 * alpha)
    variance_b = 1 / (9 * beta)
    mean_a, mean_b = 1 - variance_a, 1 - variance_b
    margin = mean_a**2 - z**2 * variance_a
    root = margin / (
        mean_a * mean_b + z * F.sqrt(variance_a * mean_b**2 + variance_b * margin)
    )
    odds = alpha / beta * root**3
    return F.when((mean_a > 0) & (margin > 0), 1 - 1 / (1 + odds)).otherwise(0.0)


def url_host(url: Column) -> Column:
    """Extract the host from a URL, keeping any userinfo and port and lowercasing ASCII letters."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path from a URL, excluding the query string and fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 2)


def _normalize_host(host: Column) -> Column:
    """Strip the userinfo, port and trailing dot so they cannot be used to evade a host's reputation."""
    return F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:\d*)?\z", "")


def _domain_and_suffix(
    site: Column, public_suffixes: Collection[str]
) -> dict[str, Column]:
    """Extract a site's registered domain and public suffix. An IP address is its own domain, with an empty suffix."""
    suffix = F.substring_index(site, ".", -1)
    domain = F.substring_index(site, ".", -2)
    for num_labels in range(2, _MAX_SUFFIX_LABELS + 1):
        if known_suffixes := [
            name for name in public_suffixes if name.count(".") == num_labels - 1
        ]:
            candidate = F.substring_index(site, ".", -num_labels)
            suffix = F.when(candidate.isin(known_suffixes), candidate).otherwise(suffix)
            domain = F.when(
                candidate.isin(known_suffixes),
                F.substring_index(site, ".", -num_labels - 1),
            ).otherwise(domain)
    is_ip_address = site.rlike(r"^(\[.*\]|[\d.]+)\z")
    return {
        "domain": F.when(is_ip_address, site).otherwise(domain),
        "suffix": F.when(is_ip_address, "").otherwise(suffix),
    }


def _longest_matching_rule(
    host: Column, path: Column, rules: Mapping[str, str]
) -> Column:
    matches = []
    for rule in sorted(rules, key=lambda rule: (-len(rule), -rule.index("/"), rule)):
        rule_host = rule[: rule.index("/")].lower()
        path_prefix = rule[rule.index("/") :]
        is_match = (
            (host == rule_host) | host.endswith(f".{rule_host}")
        ) & path.startswith(path_prefix)
        matches.append(
            F.when(
                is_match,
                F.struct(
                    F.lit(rule).alias("rule"), F.lit(rules[rule]).alias("verdict")
                ),
            )
        )
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _sum_page_counts(prefix: str = "") -> list[Column]:
    return [F.sum(name).alias(prefix + name) for name in ("pages", "bad")]
