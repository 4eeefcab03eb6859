"""Url rules by hand-written cases, templates against brute force, and verdicts learned from ruled urls."""

import random
from collections import Counter

from vulnlens.llm.urls import MANY_CHILDREN, judge_urls


def judged(spark, urls):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr("*", "'x' AS host", "1 AS segments")
    return {r.page_id: r for r in judge_urls(pages).collect()}


def test_longest_rule_wins(spark):
    cases = {
        None: ("", "", None, "allow"), "no scheme": ("", "", None, "allow"), "": ("", "", None, "allow"),
        "http://A.Example.ORG/es/1?x#y": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "http://x.com?a=://b/de/": ("x.com", "", None, "allow"),
        "http://x.com/de/#z": ("x.com", "/de/", "com/de/", "block"),
        "http://x.com/DE/": ("x.com", "/DE/", None, "allow"),
        "http://com/fr/": ("com", "/fr/", "com/fr/", "allow"),
    }
    rows = judged(spark, list(cases))
    assert [(r.host, r.path, r.rule, r.verdict) for _, r in sorted(rows.items())] == list(cases.values())


def test_templates_learn_from_ruled_urls(spark):
    """On a host whose ``/en/<number>`` urls are mostly blocked by rule, the rest of that template is blocked too."""
    urls = [f"https://a.b.com/x/{i}" for i in range(30)]
    rows = judged(spark, urls)
    assert {r.template for r in rows.values()} == {"/x/{number}"} and {r.verdict for r in rows.values()} == {"allow"}
    from vulnlens.llm import urls as module

    rules = (("b.com", "/x/1", "block"), ("b.com", "/x/2", "block"), ("b.com", "/y/", "allow"))
    pages = spark.createDataFrame(list(enumerate([*(f"http://b.com/x/{i}" for i in range(100, 300)), "http://b.com/x/7", "http://b.com/z/7",
                                                  *(f"http://b.com/y/{i}" for i in range(90))])), "page_id long, url string")
    verdicts = {r.page_id: r.verdict for r in module.judge_urls(pages, rules).collect()}
    assert verdicts[200] == "block" and verdicts[201] == "allow" and len(verdicts) == 292


def test_new_and_deep_branches_follow_their_directory(spark):
    """A page without a rule is blocked in a blocked directory, and not in its allowed neighbour, however deep they are."""
    from vulnlens.llm import urls as module

    rules = (("b.com", "/a/b/c/d/ads/old", "block"), ("b.com", "/a/b/c/d/news/old", "allow"))
    urls = [f"http://b.com/a/b/c/d/{name}/old{i % 3}" for name in ("ads", "news") for i in range(60)]
    urls += ["http://b.com/a/b/c/d/ads/new", "http://b.com/a/b/c/d/news/new"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    verdicts = {r.page_id: r.verdict for r in module.judge_urls(pages, rules).collect()}
    assert (verdicts[120], verdicts[121]) == ("block", "allow") and len(verdicts) == 122


def brute_force_templates(paths):
    """The template of each distinct path, found by walking all of them down together, one segment at a time."""
    counts, template = Counter(paths), {p: "" for p in paths}
    for level in range(max(len(p) for p in counts)):
        urls = {}
        for p, n in counts.items():
            if len(p) > level:
                urls.setdefault(template[p], Counter())[p[level]] += n
        for p in counts:
            if len(p) > level:
                children = urls[template[p]]
                fixed = len(children) < MANY_CHILDREN or children[p[level]] * MANY_CHILDREN >= children.total()
                template[p] += "/" + (p[level] if fixed else "*")
    return template


def test_templates_equal_brute_force(spark):
    """Paths of every depth, with names that are one of many at some levels, and one of 1,000 segments."""
    rng = random.Random(3)

    def name(level):
        return rng.choice("abc") if rng.random() < 0.6 else f"n{'xyz'[level % 3]}{chr(97 + rng.randrange(26))}{chr(97 + rng.randrange(26))}"

    paths = [tuple(name(level) for level in range(rng.randrange(6))) for _ in range(3000)] + [("a",) * 1000, ("b", *"x" * 300)]
    expected = brute_force_templates(paths)
    rows = judged(spark, ["http://h.net/" + "/".join(p) for p in paths])
    assert [rows[i].template for i in range(len(paths))] == [expected[p] for p in paths]
    assert any("*/" in t for t in expected.values())


def test_no_urls(spark):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0
