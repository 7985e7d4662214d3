from __future__ import annotations

import random
import re

import numpy as np

from phrasescope.llm import urls

URLS = [None, "", "no scheme", "http://", "http://net", "http://a.net/", "HTTP://WWW.A.NET/x?y", "https://example.net/en/1",
        "https://example.net/en", "http://notexample.net/en/2", "http://m.example.com/de/3#a", "http://example.com/x.net/",
        "http://org/fr/", "http://b.org/fr/x", "http://b.org/de/x", "http://spam-farm.example.org/en/1", "a://b://c/d",
        "http://é.net/ü", "http://x.org/" + "y" * 70_000, "http://x\n.net/"]


def plain(url: str | None) -> tuple:
    after = (url or "").partition("://")
    host = re.split(r"[/?#]", after[2])[0]
    path = re.split(r"[?#]", after[2][len(host):])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(v, r) for v, r in urls.SITE_RULES if (f".{host}").endswith("." + r.partition("/")[0])
            and path.startswith("/" + r.partition("/")[2])]
    return host, path, *(max(fits, key=lambda x: len(x[1]))[::-1] if fits else (None, None))


def test_longest_site_rule_decides(spark):
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(URLS)], "page_id long, url string, host string")
    rows = {r.page_id: r for r in urls.judge_urls(pages).collect()}
    for i, url in enumerate(URLS):
        host, path, rule, verdict = plain(url)
        assert (rows[i].host, rows[i].path, rows[i].rule) == (host, path, rule)
        assert rows[i].verdict == (verdict or ("block" if "spam-" in host else "allow"))
    assert urls.judge_urls(pages.limit(0)).count() == 0


def test_automaton_equals_regular_expressions():
    draw = random.Random(3)
    globs = ["".join(draw.choice(["a", "b", "/", "*", "**", "ab"]) for _ in range(draw.randint(1, 9))) for _ in range(60)]
    texts = ["".join(draw.choice("ab/") for _ in range(draw.randint(0, 12))) for _ in range(400)]
    data = np.frombuffer("".join(texts).encode(), dtype=np.uint8)
    bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    own = [re.compile("".join({"**": ".*", "*": "[^/]*"}.get(p, p) for p in re.split(r"(\*\*|\*)", g))) for g in globs]
    wanted = [next((i for i, p in enumerate(own) if p.fullmatch(t)), -1) for t in texts]
    assert urls.UrlAutomaton(globs).first_match(data, bounds).tolist() == wanted
