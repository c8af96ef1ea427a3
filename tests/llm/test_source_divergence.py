"""The divergence of sources against a plain count over all terms of made-up texts."""

import random
import re
from collections import Counter, defaultdict

import pytest
from texts import ODD, noise

from bondtape.llm.source_divergence import frequent_terms, source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def documents():
    """Documents with frequent and rare terms that share beginnings, blank and null langs and sources."""
    rng = random.Random(2)
    stems = ["a", "an", "anti", "antique", "antiquity", "antiquities", "über", "übermorgen", "x" * 40, "x" * 39 + "y", "中文", "zeta", "zebra"]
    weights = [2 ** (k % 5) for k in range(len(stems))]
    rows = [(rng.choice(["en", "de"]), f"s{rng.randint(0, 3)}", " ".join(rng.choices(stems, weights, k=rng.randint(0, 9))).upper()) for _ in range(300)]
    rows += [(None, "s0", "zeta"), ("", None, "zeta"), ("", "", None), ("en", "only empty", ""), ("fr", "s1", "rare"), ("fr", "s2", "")]
    return rows + [("xx", "odd", t) for t in ODD + noise(40)] + rows[:5]


def expected(rows, min_docs, top):
    docs, counts, groups = defaultdict(Counter), defaultdict(Counter), set()
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        terms = [re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]
        groups.add((lang, source))
        docs[lang].update(set(terms))
        counts[lang, source].update(terms)
        counts[lang].update(terms)
    kept = {lang: sorted(t for t, n in docs[lang].items() if n >= min_docs) for lang, _ in groups}

    def shares(key, terms):
        total = sum(counts[key][t] for t in terms)
        return {t: 1 + 10**9 * (counts[key][t] + 5) // (total + 5 * len(terms)) for t in terms}

    out = []
    for lang, source in groups:
        terms, mine, every = kept[lang], shares((lang, source), kept[lang]), shares(lang, kept[lang])
        pairs = [(sum(abs(mine[t] - p) for t, p in shares((lang, s), terms).items()), s) for g, s in groups if g == lang and s != source]
        more = [(mine[t] - every[t], t) for t in terms if counts[lang, source][t] and mine[t] > every[t]]
        for part, found in (("pair", pairs), ("term", more)):
            order = sorted(found, key=lambda f: (-f[0], f[1].encode()))
            out += [(lang, source, part, item, value, k + 1) for k, (value, item) in enumerate(order) if part == "pair" or k < top]
    return sorted(out), {(lang, t) for lang in kept for t in kept[lang]}


@pytest.mark.parametrize("min_docs,top,cells", [(1, 3, 10), (30, 50, 1 << 22), (10**6, 5, 7)])
def test_equals_a_plain_count(spark, min_docs, top, cells):
    rows = documents()
    docs = spark.createDataFrame([(*r, 9, "x") for r in rows], "lang string, source string, text string, n int, start string").repartition(5)
    found, kept = expected(rows, min_docs, top)
    assert {(r.lang, term) for r in frequent_terms(docs, min_docs, first=3).collect() for term in r.terms} == kept
    assert sorted(map(tuple, source_divergence(docs, min_docs, top, cells).collect())) == found


def test_an_empty_table_gives_no_rows(spark):
    assert source_divergence(spark.createDataFrame([], "lang string, source string, text string")).count() == 0
