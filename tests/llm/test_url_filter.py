from finlake.llm.url_filter import UrlRule, domain_of, host_reputation, judge_urls, page_is_bad, suffix_of

RULES = [UrlRule("allow", "com", "/"), UrlRule("block", "example.com", "/en/"), UrlRule("allow", "www.example.com", "/en/")]


def test_rules_then_reputation(spark):
    outcomes = [("bad.site.org", True)] * 40 + [("good.site.org", False)] * 40 + [("few.other.net", True)] * 2
    outcomes += [("many.other.net", False)] * 60 + [("null.org", None)]
    reputation = host_reputation(spark.createDataFrame(outcomes, "host string, bad boolean"))
    rates = {r.host: r for r in reputation.collect()}
    # Two bad pages alone say little; the domain's record pulls the rate down.
    assert rates["bad.site.org"].rate > 0.9 > rates["few.other.net"].rate and "null.org" not in rates

    expected = {
        "HTTP://A.Example.COM/en/x?q#f": ("a.example.com", "/en/x", "example.com/en/", "block"),
        "http://www.example.com/en/x": ("www.example.com", "/en/x", "www.example.com/en/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://a.com": ("a.com", "", None, "allow"),
        "http://bad.site.org#x://y/": ("bad.site.org", "", None, "block"),
        "http://good.site.org/?a": ("good.site.org", "/", None, "allow"),
        "http://few.other.net/": ("few.other.net", "/", None, "allow"),
        "É://É.ORG/a\nb": ("É.org", "/a\nb", None, "allow"),
        "no host": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(url, "x") for url in expected] * 2
    judged = judge_urls(spark.createDataFrame(rows, "url string, host string"), reputation, RULES).collect()
    assert len(judged) == len(rows)
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in judged} == expected


def test_registered_domains(spark):
    expected = {
        "a.b.shop.co.uk": ("shop.co.uk", "co.uk"),
        "shop.co.uk": ("shop.co.uk", "co.uk"),
        "co.uk": ("co.uk", "co.uk"),
        "www.site.org": ("site.org", "org"),
        "site.org": ("site.org", "org"),
        "localhost": ("localhost", "localhost"),
        "a..b": ("a..b", "b"),
        "": ("", ""),
    }
    hosts = spark.createDataFrame([(h,) for h in expected], "host string")
    assert {r[0]: (r[1], r[2]) for r in hosts.select("host", domain_of(hosts.host), suffix_of(hosts.host)).collect()} == expected


def test_posterior_equals_a_plain_computation(spark):
    pages = {"a.x.org": (9, 30), "b.x.org": (1, 2), "y.org": (0, 50), "c.z.co.uk": (20, 21), "w.co.uk": (1, 40), "v.net": (3, 3)}
    above = {"host": lambda h: domain[h], "domain": lambda d: suffix[d]}
    domain = {"a.x.org": "x.org", "b.x.org": "x.org", "y.org": "y.org", "c.z.co.uk": "z.co.uk", "w.co.uk": "w.co.uk", "v.net": "v.net"}
    suffix = {"x.org": "org", "y.org": "org", "z.co.uk": "co.uk", "w.co.uk": "co.uk", "v.net": "net"}
    overall = sum(b for b, _ in pages.values()) / sum(n for _, n in pages.values())
    rates = {}
    for level, key in (("suffix", lambda h: suffix[domain[h]]), ("domain", domain.get), ("host", lambda h: h)):
        counts = {}
        for h, (b, n) in pages.items():
            bad, total = counts.get(key(h), (0, 0))
            counts[key(h)] = (bad + b, total + n)
        prior = {g: rates[above[level](g)] if level in above else overall for g in counts}
        n_all = sum(n for _, n in counts.values())
        moved = sum(n * (b / n - prior[g]) ** 2 / (prior[g] * (1 - prior[g])) for g, (b, n) in counts.items())
        overlap = min(max((moved - len(counts)) / (n_all - len(counts)), 1e-3), 0.999)
        strength = max((1 - overlap) / overlap, 2.0)
        rates = {g: (prior[g] * strength + b) / (strength + n) for g, (b, n) in counts.items()}
    rows = [(h, i < b) for h, (b, n) in pages.items() for i in range(n)]
    found = host_reputation(spark.createDataFrame(rows, "host string, bad boolean")).collect()
    assert {r.host: round(r.rate, 9) for r in found} == {h: round(rate, 9) for h, rate in rates.items()}


def test_decorated_pages_are_bad(spark):
    rows = [("<p>plain text &amp; more</p><script>a|b|c|d</script>",), ("<p>win%%% cash$$$ now###</p>",), (None,), ("",), ("<p>" + "buy now " * 9 + "</p>",)]
    pages = spark.createDataFrame(rows, "html string")
    assert [r[0] for r in pages.select(page_is_bad(pages.html)).collect()] == [False, True, False, False, True]


def test_empty_tables(spark):
    reputation = host_reputation(spark.createDataFrame([], "host string, bad boolean"))
    assert judge_urls(spark.createDataFrame([], "url string"), reputation, RULES).count() == 0
