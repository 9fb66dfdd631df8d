"""URL filters, spelling variants and the source audit against plain computations over small
invented rows, odd ones included."""

import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from depotflow.llm import source_audit, spelling_variants, url_filters

UP = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def rows_of(df):
    return [tuple(row) for row in df.collect()]


# URL filters ------------------------------------------------------------------------


@pytest.fixture(scope="module")
def rules(spark):
    return spark.createDataFrame(list(url_filters.RULES), "rule string, verdict string")


def test_blocks_reach_every_name_of_a_page(spark, rules):
    """Invented links: a chain that ends at a blocked URL, a cycle without one, and an allowed alias."""
    chain = [f"http://a.test/{i}" for i in range(9)] + ["https://shop.example.com/de/1"]
    cycle = ["http://b.test/1", "http://b.test/2", "http://b.test/3"]
    links = list(zip(chain, chain[1:])) + list(zip(cycle, cycle[1:] + cycle[:1]))
    links += [("http://x.org/ok", chain[3]), ("http://elsewhere.test/", chain[5]), (None, chain[0]), (chain[0], None)]
    urls = [*chain, *cycle, "http://x.org/ok", "http://www.a.test/7/?utm_source=x#top", "", "no address", None, chain[0]]
    found = url_filters.judge_urls(
        spark.createDataFrame([(url, 1) for url in urls], "url string, component int"),
        spark.createDataFrame(links, "url string, target string"),
        rules,
    )
    found = {url: (rule, verdict) for url, rule, verdict in rows_of(found)}
    assert found == {
        **{url: (None, "block") for url in chain[:-1]},
        chain[-1]: ("com/de/", "block"),
        **{url: (None, "allow") for url in [*cycle, "", "no address"]},
        "http://x.org/ok": ("org/", "allow"),
        "http://www.a.test/7/?utm_source=x#top": (None, "block"),
    }


def test_the_longest_rule_decides_and_html_is_read_for_links(spark, rules):
    pages = [  # invented pages
        (1, "HTTP://News.Example.ORG/es/1?x=/en/1", None),
        (2, "http://example.org/en/12#a", ""),
        (3, "http://example.org/en/2", "<p>canonical</p>"),
        (4, "http://badexample.org/es/", "x"),
        (5, "http://example.org", "x"),
        (6, "http://com/de/", "x"),
        (7, "http://x.net/a", "<link href='//example.com/de/b' rel='Canonical'>"),
        (8, "http://x.net/c", '<META HTTP-EQUIV=refresh content="0; URL=/a">'),
        (9, None, '<link rel="canonical" href="http://example.com/de/b">'),
        (10, "http://x.net/d\n?#", '<link rel="canonical" href="http://[bad">'),
        (10, "http://x.net/d\n?#", '<link rel="canonical" href="http://[bad">'),
        (None, "x://y", ""),
    ]
    df = spark.createDataFrame([(*page, "r", "v") for page in pages], "page_id long, url string, html string, rule string, verdict string")
    found = sorted(rows_of(url_filters.filter_pages(df, rules)), key=str)
    assert found == sorted([
        (1, "news.example.org", "/es/1", "example.org/es/", "block"),
        (2, "example.org", "/en/12", "example.org/en/1", "block"),
        (3, "example.org", "/en/2", "org/", "allow"),
        (4, "badexample.org", "/es/", "org/", "allow"),
        (5, "example.org", "", None, "allow"),
        (6, "com", "/de/", "com/de/", "block"),
        (7, "x.net", "/a", None, "block"),
        (8, "x.net", "/c", None, "block"),
        (9, "", "", None, "allow"),
        (10, "x.net", "/d\n", None, "allow"),
        (10, "x.net", "/d\n", None, "allow"),
        (None, "y", "", None, "allow"),
    ], key=str)
    assert rows_of(url_filters.filter_pages(df.limit(0), rules)) == []


# Spelling variants ------------------------------------------------------------------


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def grouped_plainly(n, ratio=10):
    result = {}
    for word in n:
        near = sorted((-n[other], other) for other in n if one_apart(word, other))
        form = near[0][1] if near and -near[0][0] >= ratio * n[word] else None
        result[word] = [form, n[word], len(near), n[form] if form else None]
    rows = []
    for word, (form, times, n_near, form_n) in result.items():
        root = word
        while result[root][0]:
            root = result[root][0]
        rows.append((word, form, root, times, n_near, form_n))
    return sorted(rows)


@pytest.fixture(scope="module")
def vocabulary():
    """Invented words with many neighbours: few letters, repeated letters, chains of ever rarer forms."""
    draw = random.Random(5)
    words = {"".join(draw.choice("abéÿi") for _ in range(draw.choice((7, 7, 8, 8, 9)))) for _ in range(700)}
    words |= {"a" * size for size in range(7, 14)} | {"abcdefgh" * 40, "abcdefgh" * 40 + "i", "x" + "abcdefgh" * 40}
    words |= {"haaaaaa", "iaaaaaa", "qaaaaaa"}  # h and p fall into one group of letters
    return {word: draw.choice((2, 3, 30, 400, 5000)) for word in words}


@pytest.mark.parametrize("trie_chars", [1 << 22, 400])
def test_variants_equal_those_found_by_comparing_all_words(spark, vocabulary, trie_chars, monkeypatch):
    """Small tries divide nearly every block, which may not change the result."""
    search, size = spelling_variants.search_blocks, trie_chars

    def with_small_tries(batches, divisible=True):
        spelling_variants.TRIE_CHARS = size
        return search(batches, divisible)

    monkeypatch.setattr(spelling_variants, "TRIE_CHARS", trie_chars)
    monkeypatch.setattr(spelling_variants, "search_blocks", with_small_tries)
    words = spark.createDataFrame(list(vocabulary.items()), "word string, n long")
    assert sorted(rows_of(spelling_variants.group_variants(words))) == grouped_plainly(vocabulary)


def test_no_words_have_no_variants(spark):
    assert rows_of(spelling_variants.group_variants(spark.createDataFrame([], "word string, n long"))) == []


def test_words_are_counted_over_whole_texts(spark):
    draw = random.Random(3)
    some = ["Éternité", "WordWord", "abcdefg", "abcdef", "naïveté", "x" * 5000, "日本語文字列", "don't", "a1b2"]
    texts = [None, "", "12 34", " ".join(some), *[" ".join(draw.choices(some, k=300)) for _ in range(60)]]
    expected = Counter()
    for doc_id, text in enumerate(texts):
        for run in re.findall("[A-Za-z\u00c0-\u00ff]+", text or ""):
            run = run.translate(UP)
            h = zlib.crc32(f"{doc_id}:{run}".encode())
            if h % 31 == 0:
                run = run[: h % len(run)] + run[h % len(run) + 1 :]
            if len(run) >= 7:
                expected[run] += 1
    documents = spark.createDataFrame([(i, text, 1) for i, text in enumerate(texts)], "doc_id long, text string, n int")
    assert dict(rows_of(spelling_variants.word_counts(documents))) == expected


# Source audit -----------------------------------------------------------------------


def audited_plainly(documents, most=200):
    n, docs, groups = defaultdict(Counter), Counter(), set()
    for lang, source, text in documents:
        lang, source = lang or "", source or ""
        groups.add((lang, source))
        terms = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", (text or "").translate(UP))
        n[lang, source].update(terms)
        n[lang].update(terms)
        docs.update((lang, term) for term in set(terms))
    result = []
    for lang, source in groups:
        kept = {term for of, term in docs if of == lang and docs[lang, term] >= 3}

        def share(group, term):
            total = sum(n[group][t] for t in kept)
            return 1 + 1_000_000_000 * (n[group][term] + 1) // (total + len(kept))

        def apart(term, other):
            p, q = share((lang, source), term), share(other, term)
            return (p - q) ** 2 // q

        pairs = [(-sum(apart(t, other) for t in kept), other[1]) for other in groups if other[0] == lang and other[1] != source]
        terms = [(-apart(t, lang), t) for t in kept if n[lang, source][t] and share((lang, source), t) > share(lang, t)]
        for part, found in (("pair", pairs), ("term", terms)):
            found = sorted(found, key=lambda row: (row[0], row[1].encode()))[: most if part == "term" else None]
            result += [(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return sorted(result)


@pytest.mark.parametrize("block_terms, groups_a_task", [(1 << 14, 256), (5, 2)])
def test_audit_equals_a_plain_computation(spark, monkeypatch, block_terms, groups_a_task):
    monkeypatch.setattr(source_audit, "BLOCK_TERMS", block_terms)
    monkeypatch.setattr(source_audit, "GROUPS_A_TASK", groups_a_task)
    draw = random.Random(1)
    words = [f"Wort{chr(97 + i)}" for i in range(20)] + ["é", "日本", "a.b", "𝒳𝒴", "\uffee"]
    documents = [("de", f"s{draw.randrange(5)}", " ".join(draw.choices(words, range(1, 26), k=draw.randrange(60)))) for _ in range(60)]
    documents += [("fr", "only", "un deux trois")] * 3 + [("es", "a", "uno"), ("es", "b", ""), ("es", "b", None)]
    documents += [(None, None, "x y"), (None, "s1", "x x"), ("", "s2", "x " * 5000), ("de", "none", "1 2 3")]
    df = spark.createDataFrame([(*row, 1, 2) for row in documents], "lang string, source string, text string, term int, rank int")
    assert sorted(rows_of(source_audit.audit_sources(df, most_terms=7))) == audited_plainly(documents, 7)


def test_an_empty_table_has_no_sources(spark):
    df = spark.createDataFrame([], "lang string, source string, text string")
    assert rows_of(source_audit.audit_sources(df)) == []
