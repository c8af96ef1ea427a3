"""Quality rules and URL verdicts against plain Python versions."""

import re
from collections import Counter

from texts import ODD, noise, prose

import corpus_pipeline
from bondtape.llm import quality_rules, url_filter
from bondtape.llm.url_filter import Rule, UrlModel


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def test_counts_equal_plain_python(spark):
    half = prose(1, words=(60, 60))[0]
    texts = ODD + noise(200) + prose(20) + [half + "\n" + half + "\n" + prose(1, seed=9, words=(200, 200))[0], half + " " + half]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_words int, rules string")
    rows = quality_rules.judged(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert tuple(r.rules)[:5] + (r.rules.base_failed,) == counts(texts[r.doc_id]), texts[r.doc_id]
        assert (r.text, r.n_words) == (texts[r.doc_id], 1)


def test_lines_decide_what_is_kept(spark):
    good = prose(1, words=(120, 120))[0]
    menu = "\n".join(f"Home {n} | News {n} | Sport {n} | Contact page {n}" for n in range(40))
    texts = [good, menu, good + "\n" + "Home | News | Sport | Contact", "\n".join(f"{w}!!" for w in good.split()), None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = {r.doc_id: r.rules.kept for r in quality_rules.judged(docs).collect()}
    assert kept == {0: True, 1: False, 2: True, 3: False, 4: False}
    cleaned = docs.select("doc_id", quality_rules.clean_lines(docs["text"]).alias("t")).orderBy("doc_id").collect()
    assert [r.t for r in cleaned][::2] == [good, good, None]
    assert quality_rules.judged(docs.where("false")).count() == 0


def test_url_parts_and_rules(spark):
    urls = {
        "http://Shop.Example.NET/en/x?q=1#t": ("shop.example.net", "/en/x", "example.net/en/", "allow"),
        "https://a.net/": ("a.net", "/", "net/", "block"), "https://a.net": ("a.net", "", None, None),
        "http://example.com/de/1": ("example.com", "/de/1", "example.com/de/", "block"),
        "http://notexample.com/de/1": ("notexample.com", "/de/1", None, None),
        "x://y.org/fr/?://z.net/": ("y.org", "/fr/", "org/fr/", "allow"), "mailto:a@b.net": ("", "", None, None),
        None: ("", "", None, None), "": ("", "", None, None), "http://ÀB.org/fr": ("Àb.org", "/fr", None, None),
        "http://h.com/" + "long/" * 20000: ("h.com", "/" + "long/" * 20000, None, None),
    }
    rows = [(i, u, "x", "y") for i, u in enumerate(urls)] * 2
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, rule string")
    model = UrlModel([0.0] * 16, -1.0)
    got = url_filter.judge_urls(pages, url_filter.RULES, model).collect()
    assert len(got) == 2 * len(urls)
    for r in got:
        host, path, rule, verdict = list(urls.values())[r.page_id]
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, rule, verdict or "allow")
    assert url_filter.judge_urls(pages.where("false"), (Rule("net/", "block"),), model).count() == 0


def test_model_learns_hosts(spark):
    model = url_filter.fit(url_filter.labelled_urls(spark))
    unseen = ["https://my-casino-bets.example.com/en/4", "http://cheap-pills-shop.example.com/", "https://village-library.example.com/en/9", "https://rivers.example.com/posts/2"]
    pages = spark.createDataFrame(list(enumerate(unseen)), "page_id long, url string")
    got = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, (), model).collect()}
    assert got == {0: "block", 1: "block", 2: "allow", 3: "allow"}
    one_label = url_filter.labelled_urls(spark).where("label = 1")
    assert set(url_filter.fit(one_label).weights) == {0.0}


def test_pipeline_drops_failed_lines_of_kept_documents(spark):
    text = prose(1)[0]
    docs = spark.createDataFrame([(1, f"{text}\nAll rights reserved.", 0)], "doc_id long, text string, n_chars int")
    assert [tuple(r) for r in corpus_pipeline.clean_documents(spark, docs, "").collect()] == [(1, text, len(text))]
