import numpy as np
import pytest
from pyspark.sql import functions as F

from auditloom.llm.jobs import URL_RULES
from auditloom.llm.url_reputation import (
    beta_lower_bound,
    classify_urls,
    estimate_prior_strength,
)
from tests.llm.support import with_conflicting_columns
from tests.support import make_df, collect_in_order, values


def make_pages_df(spark, *urls):
    return make_df(
        spark,
        "page_id long, url string",
        [{"page_id": page_id, "url": url} for page_id, url in enumerate(urls)],
    )


def make_labelled_pages_df(spark, host_counts: dict[str, tuple[int, int]]):
    """Build labelled pages from a mapping of host to (bad page count, total page count)."""
    rows = [
        {"url": f"https://{host}/{n}", "bad": n < bad}
        for host, (bad, total) in host_counts.items()
        for n in range(total)
    ]
    return make_df(
        spark,
        "url string, bad boolean",
        [*rows, {"url": "https://unlabelled.example/"}],
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "http://A.Example.NET/en/x?q=/de/#f",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://example.net?/", "example.net", "", None, "allow"),
        ("http://example.com/de", "example.com", "/de", None, "allow"),
        (
            "x://org/fr/http://example.com/de/",
            "org",
            "/fr/http://example.com/de/",
            "org/fr/",
            "allow",
        ),
        ("http://É.planet/", "É.planet", "/", None, "allow"),
        ("example.net/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    classified_df = classify_urls(
        make_pages_df(spark, *(case[0] for case in cases)),
        make_labelled_pages_df(spark, {}),
        URL_RULES,
    )
    assert (
        collect_in_order(
            classified_df.orderBy("page_id"), "url", "host", "path", "rule", "verdict"
        )
        == cases
    )


@pytest.mark.usefixtures("small_keys_are_hot")
def test_hosts_with_few_labels_shrink_towards_parent_domain_prior(spark):
    host_counts = {
        f"h{host}.site{site}.co.uk": (host % 3, 20)
        for site in range(12)
        for host in range(4)
    }
    host_counts |= {f"h{host}.spam.co.uk": (19, 20) for host in range(12)}
    host_counts |= {f"site{site}.junk": (19, 20) for site in range(12)}
    host_counts |= {
        "unlucky.site0.co.uk": (1, 1),
        "hacked.site1.co.uk": (38, 40),
        "honest.spam.co.uk": (2, 40),
    }
    expected = {
        "unlucky.site0.co.uk/": "allow",
        "hacked.site1.co.uk/": "block",
        "user@hacked.site1.co.uk.:8080/": "block",
        "hacked.site1.co.uk/safe/": "allow",
        "honest.spam.co.uk/": "allow",
        "h0.spam.co.uk/": "block",
        "unseen.co.uk/": "allow",
    }
    hosts = [*expected, "unseen.spam.co.uk/", "unseen.junk/"]
    pages_df = make_pages_df(spark, *(f"https://{host}" for host in hosts))
    result = (
        classify_urls(
            pages_df, make_labelled_pages_df(spark, host_counts), {"uk/safe/": "allow"}
        )
        .orderBy("page_id")
        .toArrow()
        .to_pydict()
    )
    assert result["verdict"][:-2] == list(expected.values())
    assert result["bad_rate"][-3] < 0.4 and min(result["bad_rate"][-2:]) > 0.75


@pytest.mark.parametrize("strength", [4, 40])
def test_estimate_recovers_prior_strength(spark, strength):
    rng = np.random.default_rng(strength)
    parents = np.arange(3_000) % 10
    page_counts = rng.integers(1, 200, 3_000)
    means = 0.1 + 0.05 * parents
    bad_counts = rng.binomial(
        page_counts, rng.beta(means * strength, (1 - means) * strength)
    )
    groups_df = spark.createDataFrame(
        np.column_stack([parents, page_counts, bad_counts]), ["parent", "pages", "bad"]
    )
    assert estimate_prior_strength(groups_df, ["parent"]) == pytest.approx(
        strength, rel=0.15
    )


def test_lower_bound_matches_posterior_quantile(spark):
    shape_params = [(0.05, 3), (1, 1), (2, 8), (9, 0.5), (40, 12), (3e6, 1e6)]
    bounds = (
        spark.range(1)
        .select(*(beta_lower_bound(F.lit(a), F.lit(b), 0.95) for a, b in shape_params))
        .first()
    )
    sample_quantiles = [
        np.quantile(np.random.default_rng(1).beta(a, b, 400_000), 0.05)
        for a, b in shape_params
    ]
    assert list(bounds) == pytest.approx(sample_quantiles, abs=0.01)


def test_handles_edge_case_rows_and_empty_input(spark):
    pages_df = with_conflicting_columns(
        make_pages_df(spark, None, "", "://", "http://" + "a." * 100_000 + "net/")
    )
    classified_df = classify_urls(
        pages_df.union(pages_df),
        make_labelled_pages_df(spark, {"a.example": (1, 2)}),
        URL_RULES,
    )
    expected = [
        (page_id, "block" if page_id == 3 else "allow", "extra")
        for page_id in range(4)
        for _ in range(2)
    ]
    assert values(classified_df, "page_id", "verdict", "site") == expected
    assert classify_urls(
        make_pages_df(spark), make_labelled_pages_df(spark, {})
    ).isEmpty()
