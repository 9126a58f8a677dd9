"""URL verdicts. Hosts and rules are made up for the test."""

from ballotlens.llm.url_rules import SITE_RULES, filter_urls


def test_longest_rule_decides(spark):
    cases = {
        "http://a.example.net/en/x": ("example.net/en/", "allow"),
        "https://EXAMPLE.net/de/#/en/": ("net/", "block"),
        "https://notexample.com/de/": (None, "allow"),
        "https://www.example.com/de/a?b": ("example.com/de/", "block"),
        "https://example.net": (None, "allow"),
        "https://x.org?/fr/": (None, "allow"),
        "https://x.org/fr/": ("org/fr/", "allow"),
        "no scheme": (None, "allow"),
        "": (None, "allow"),
        None: (None, "allow"),
    }
    urls = spark.createDataFrame([(i, u, "x") for i, u in enumerate(cases)], "page_id long, url string, host string")
    found = {r.page_id: r for r in filter_urls(urls, SITE_RULES, "page_id", "url").collect()}
    assert [(found[i].rule, found[i].verdict) for i in range(len(cases))] == list(cases.values())
    assert (found[1].host, found[1].path, found[5].host, found[5].path) == ("example.net", "/de/", "x.org", "")
    assert filter_urls(urls, [], "page_id", "url").where("verdict = 'block'").count() == 0
    assert filter_urls(urls.limit(0), SITE_RULES, "page_id", "url").count() == 0
