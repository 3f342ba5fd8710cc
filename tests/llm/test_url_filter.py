from breachlake.llm import url_filter

SCHEMA = "page_id long, url string, html string, host string, verdict int"


def test_listed_rules(spark, stored):
    cases = {
        "http://Www.Example.ORG/en/2?x=/es/": ("www.example.org", "/en/2", "org/", "allow"),
        "http://example.org/es/1": ("example.org", "/es/1", "example.org/es/", "block"),
        "https://a.example.org/en/17#top": ("a.example.org", "/en/17", "example.org/en/1", "block"),
        "https://notexample.org/es/1": ("notexample.org", "/es/1", "org/", "allow"),
        "https://x.com/fr/1": ("x.com", "/fr/1", "com/fr/", "allow"), "https://x.com/de/": ("x.com", "/de/", "com/de/", "block"),
        "https://x.com/de": ("x.com", "/de", None, None), "https://org": ("org", "", None, None), "https://org/": ("org", "/", "org/", "allow"),
        "example.org/es/1": ("", "", None, None), None: ("", "", None, None), "": ("", "", None, None), "x://y?://z.org/": ("y", "", None, None),
    }
    data = stored(pages=([(i, url, None, "h", 1) for i, url in enumerate(cases)] * 2, SCHEMA))
    found = url_filter.judged_pages(spark, data).collect()
    assert len(found) == 2 * len(cases)
    for r, (host, path, rule, verdict) in ((r, list(cases.values())[r.page_id]) for r in found):
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict if rule else r.verdict in ("allow", "block")


def test_mined_rules_judge_the_rest(spark, stored):
    urls = [f"http://{h}.example.{top}/{lang}/{n}" for n in range(8) for h in ("bets", "news") for top in ("com", "org", "net") for lang in ("de", "fr", "en")]
    rules = [("block", "bets.example.com/"), ("block", "bets.example.org/"), ("allow", "news.example.com/"), ("allow", "news.example.org/")]
    pages = spark.read.parquet(stored(pages=([(i, u, None, None, None) for i, u in enumerate(urls)], SCHEMA)) + "/pages.parquet")
    found = url_filter.judge(pages, rules, support=0.05, confidence=0.9).collect()
    assert all(r.verdict == ("block" if "bets" in r.url else "allow") for r in found) and len(found) == len(urls)
    assert {r.reason for r in found if ".net" in r.url} == {".bets", ".news"}


def test_no_pages(spark, stored):
    assert url_filter.judged_pages(spark, stored(pages=([], SCHEMA))).collect() == []
