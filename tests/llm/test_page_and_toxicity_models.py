import random
import string

import numpy as np

from codebook.llm import jobs, language, toxicity, url_filters

#: Pages made up for the tests.
PAGES = [
    (1, "https://www.a.example.com/x.html", '<link rel="canonical" href="http://bad.example.net/y">'),
    (2, "http://bad.example.net/y?q=1", None), (3, "http://a.example.com/x/", ""), (4, None, "<p>"), (5, "no address", None),
    (6, "HTTP://Good.Example.NET/en/1", '<link href="http://other.example.com/z" rel=canonical>'), (7, "http://other.example.com/z", None),
    (7, "http://other.example.com/z", None),
]


def test_blocks_and_allows_reach_aliases(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    got = {r.page_id: (r.host, r.rule, r.verdict) for r in url_filters.judge_urls(pages, jobs.URL_RULES).collect()}
    assert got == {1: ("www.a.example.com", None, "block"), 2: ("bad.example.net", "net/", "block"),
                   3: ("a.example.com", None, "block"), 4: ("", None, "allow"), 5: ("", None, "allow"),
                   6: ("good.example.net", "example.net/en/", "allow"), 7: ("other.example.com", None, "allow")}
    assert url_filters.judge_urls(pages.limit(0), jobs.URL_RULES).count() == 0


def test_rules_reach_pages_through_addresses_outside_the_table(spark):
    pages = spark.createDataFrame([  # made up for the test
        (1, "http://a.example.com/1", '<link rel="canonical" href="http://bad.example.net/y">'),
        (2, "http://b.example.com/2", '<link rel="canonical" href="http://bad.example.net/2">'
                                      '<meta http-equiv="refresh" content="0; url=http://example.net/en/2">'),
        (3, "http://c.example.com/3", None), (4, "http://d.example.com/4", None)], "page_id long, url string, html string")
    redirects = spark.createDataFrame([("http://bad.example.net/z", "http://c.example.com/3")], "start string, target string")
    got = {r.page_id: r.verdict for r in url_filters.judge_urls(pages, jobs.URL_RULES, redirects).collect()}
    assert got == {1: "block", 2: "allow", 3: "block", 4: "allow"}


def test_pages_told_apart_by_their_query_are_judged_apart(spark):
    pages = spark.createDataFrame([  # made up for the test
        (1, "http://a.example.com/view?id=1", '<link rel="canonical" href="http://bad.example.net/y">'),
        (2, "http://a.example.com/view?id=2", None), (3, "http://www.a.example.com/view?utm_source=x&id=1#top", None),
        (4, "http://b.example.com/", '<link rel="canonical" href="http://a.example.com/view?id=1&amp;utm_medium=y">'),
        (5, "http://a.example.com/view", None)], "page_id long, url string, html string")
    got = {r.page_id: r.verdict for r in url_filters.judge_urls(pages, jobs.URL_RULES).collect()}
    assert got == {1: "block", 2: "allow", 3: "block", 4: "block", 5: "allow"}


def plain_verdict(url, links, rules):
    """Verdict of an address by its own rule, else by those of all addresses that links lead to or come from."""
    def ruled(address):
        host, _, path = address.partition("://")[2].partition("/")
        fits = [(len(r), d) for r, d in rules if ("." + host).endswith("." + r.partition("/")[0]) and ("/" + path).startswith("/" + r.partition("/")[2])]
        return max(fits)[1] if fits else None

    reached, todo = {url}, [url]
    while todo:
        at = todo.pop()
        for a, b in links:
            for other in {a: {b}, b: {a}}.get(at, ()):
                if other not in reached:
                    reached.add(other)
                    todo.append(other)
    inherited = {ruled(address) for address in reached}
    return ruled(url) or ("allow" if "allow" in inherited else "block" if "block" in inherited else "allow")


def test_verdicts_equal_a_walk_along_all_links(spark):
    draw = random.Random(7)
    urls = [f"http://{h}/{p}{i}" for i in range(60) for h in ("a.example.com", "b.example.org", "c.example.net") for p in ("", "de/", "en/", "fr/")]
    links = [(draw.choice(urls), draw.choice(urls)) for _ in range(300)]
    pages = spark.createDataFrame([(i, url, None) for i, url in enumerate(urls)], "page_id long, url string, html string")
    got = url_filters.judge_urls(pages, jobs.URL_RULES, spark.createDataFrame(links, "start string, target string"))
    assert {r.page_id: r.verdict for r in got.collect()} == {i: plain_verdict(url, links, jobs.URL_RULES) for i, url in enumerate(urls)}


def test_sites_and_relative_links(spark):
    pages = spark.createDataFrame([  # made up for the test
        (1, "http://www.com/", '<link rel="canonical" href="http://bad.example.net/y">'), (2, "http://m.com/", None),
        (3, "http://s.example.com/a/b/start?x=1", '<meta http-equiv="refresh" content="0; url=next.html">'),
        (4, "http://s.example.com/a/b/next", '<link rel="canonical" href="../top">'),
        (5, "http://s.example.com/a/top", '<link rel="canonical" href="http://bad.example.net/z">'),
        (6, "http://s.example.com/next", None)], "page_id long, url string, html string")
    got = {r.page_id: r.verdict for r in url_filters.judge_urls(pages, jobs.URL_RULES).collect()}
    assert got == {1: "block", 2: "allow", 3: "block", 4: "block", 5: "block", 6: "allow"}


def test_languages_by_text(spark):
    # Made-up languages with letters of their own, more of them than any fixed number.
    draw = random.Random(9)
    names = [f"l{i:03}" for i in range(260)]
    letters = {name: draw.sample(string.ascii_lowercase + "äöüéèñçßøåþ", 5) for name in names}

    def text(name, words):
        return " ".join("".join(draw.choices(letters[name], k=draw.randint(3, 8))) for _ in range(words))

    documents = spark.createDataFrame([(name, text(name, 300)) for name in names], "lang string, text string")
    pages = spark.createDataFrame([(i, f"http://{i}.example.com", f"<p>{text(name, 200)}</p>") for i, name in enumerate(names)],
                                  "page_id long, url string, html string")
    got = {r.page_id: r.language for r in language.page_languages(pages, documents).collect()}
    assert sum(got[i] == name for i, name in enumerate(names)) >= 0.97 * len(names)


def test_languages_of_odd_pages(spark, data_root):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    documents = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    assert language.page_languages(pages, documents).count() == len(PAGES)
    assert language.page_languages(pages, documents.limit(0)).where("language is null").count() == len(PAGES)


def test_toxicity_of_held_out_texts(spark):
    # Made-up texts: label 1 goes with two invented insults, written in any case and beside any sign.
    draw = random.Random(5)
    rude, plain = ["Éclurg", "éclurg’", "ÉCLURG", "brazzok!", "Brazzok"], [f"word{c}" for c in string.ascii_lowercase]

    def text(toxic):
        return " ".join(draw.choices(plain, k=40) + (draw.sample(rude, 2) + ["you"] if toxic else []))

    rows = [(i, text(i % 3 == 0), int(i % 3 == 0)) for i in range(900)]
    documents = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i < 600], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(documents, toxicity.fit_toxicity(documents, labels)).collect()}
    assert all((scores[i] >= 0.3) == bool(y) for i, _, y in rows if i >= 600)


def test_toxicity_of_odd_texts(spark, odd_documents):
    model = toxicity.fit_toxicity(odd_documents, spark.createDataFrame([], "doc_id long, toxic int"))
    scores = [r.score for r in toxicity.score_toxicity(odd_documents, model).collect()]
    assert len(scores) == odd_documents.count() and np.allclose(scores, 0.5)
