"""Phrases, web addresses and spelling variants against brute force, on small made-up rows."""

import random
import re
from collections import Counter

import pytest

from cirrus.llm import phrases, spelling, url_filters
from cirrus.llm.url_filters import Rule


def phrases_by_hand(rows, least, limit):
    """The same result from plain counters over (lang, text)."""
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            counts.update((lang, tuple(words[i:i + k])) for k in range(1, 6) for i in range(len(words) - k + 1))
    frequent = {key: n for key, n in counts.items() if n >= least and len(key[1]) > 1}
    covered = {(lang, words[s:e]) for (lang, words), n in frequent.items() for s in range(len(words)) for e in range(s + 2, len(words) + 1)
               if e - s < len(words) and n >= counts[lang, words[s:e]]}
    out = []
    for (lang, words), a in frequent.items():
        if (lang, words) not in covered:
            cuts = [(1000 * a * totals[lang] // (counts[lang, words[:k]] * counts[lang, words[k:]]), k) for k in range(1, len(words))]
            score, k = min(cuts)
            out.append((lang, " ".join(words), a, counts[lang, words[:k]], counts[lang, words[k:]], totals[lang], score))
    out.sort(key=lambda r: (r[0].encode(), -r[6], -r[2], r[1].encode()))
    ranked = []
    for row in out:
        rank = ranked[-1][1] + 1 if ranked and ranked[-1][0] == row[0] else 1
        ranked.append((row[0], rank, *row[1:]))
    return [r for r in ranked if r[1] <= limit]


@pytest.mark.parametrize("held", [phrases.HELD, 40])
def test_phrases_match_plain_counts(spark, monkeypatch, held):
    # With few windows held, containers burst and spill all the time.
    if held == 40:
        monkeypatch.setattr(phrases, "BURST", 8)
        monkeypatch.setattr(phrases, "WORDS", 60)
        monkeypatch.setattr(phrases, "BLOCK", 64)
    monkeypatch.setattr(phrases, "HELD", held)
    rng = random.Random(11)
    words = "the The red river\tbank of of a\x01 a \x00b é 日本 x- \x1f New York".split(" ")
    rows = [(rng.choice(["en", "de", None, "und", ""]), " ".join(rng.choice(words) + rng.choice(["", "", "", ".", ",", "\n"])
                                                               for _ in range(rng.randint(0, 60)))) for _ in range(400)]
    rows += [("en", None), ("en", ""), ("en", "of the " * 500), *rows[:40]]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, n long, phrase string").repartition(5)
    found = phrases.top_per_language(phrases.collocations(docs, least=12), 30)
    got = sorted(tuple(r) for r in found.select("lang", "rank", "phrase", "a", "l", "r", "n", "score").collect())
    assert got == sorted(phrases_by_hand(rows, 12, 30)) and len(got) > 60


def test_windows_leave_the_trie_a_few_at_a_time(monkeypatch):
    monkeypatch.setattr(phrases, "BURST", 8)
    monkeypatch.setattr(phrases, "SPILLED", 20)
    windows = {bytes([0, 0, 0, a, 0, 0, 0, b]): a + b for a in range(20) for b in range(20)}
    trie = phrases.PhraseTrie()
    trie.add(windows)
    spilled = list(trie.spill(0))
    assert max(map(len, spilled)) <= 40 and trie.size == 0
    assert sum(map(len, spilled)) == len(windows) and {k: n for part in spilled for k, n in part.items()} == windows


def test_phrases_without_frequent_words(spark):
    docs = spark.createDataFrame([("en", "one two three")], "lang string, text string")
    assert phrases.collocations(docs).count() == 0
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_scores_do_not_overflow(spark):
    score = spark.sql("SELECT (cast(1000 * a as decimal(19,0)) * cast(n as decimal(19,0))) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0))) s "
                      "FROM VALUES (900000000001L, 90000000000007L, 1000000000003L, 2000000000003L) t(a, n, l, r)").first().s
    assert score == 1000 * 900000000001 * 90000000000007 // (1000000000003 * 2000000000003)


RULES = [Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "com", "/de/"), Rule("allow", "com", "/fr/")]


def test_hosts_paths_and_rules(spark):
    urls = {"http://A.Example.ORG/es/1?x=/de/": ("a.example.org", "/es/1", "example.org/es/", "block"),
            "https://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
            "x://com/de/#a": ("com", "/de/", "com/de/", "block"), "x://org?a=b/c": ("org", "", None, "allow"),
            "x://É.org": ("É.org", "", None, "allow"), "no address": ("", "", None, "allow"), "a://b://c": ("b:", "//c", None, "allow"),
            "://": ("", "", None, "allow"), None: ("", "", None, "allow")}
    pages = spark.createDataFrame([(u, "x", 3) for u in [*urls, None]], "url string, verdict string, pages int")
    got = url_filters.judge_urls(pages, RULES).collect()
    assert len(got) == len(urls) + 1
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in got} == urls
    assert {r.pages for r in got} == {3}
    assert url_filters.judge_urls(pages.limit(0), RULES).count() == 0


def test_templates_learn_from_labelled_branches(spark):
    # Shop pages are blocked and blog pages allowed by rules on some numbers; other numbers follow.
    rules = [Rule("block", "a.net", f"/shop/{d}") for d in range(5)] + [Rule("allow", "a.net", f"/blog/{d}") for d in range(5)]
    urls = [f"http://a.net/{kind}/{i}/{'x/' * (i % 12)}" for kind in ("shop", "blog") for i in range(600)]
    judged = url_filters.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules).filter("rule is null").collect()
    assert len(judged) > 300
    assert all((r.verdict == "block") == r.path.startswith("/shop/") for r in judged)
    assert {r.template.split("/")[1] for r in judged} == {"shop", "blog"} and {r.template.split("/")[2] for r in judged} == {"*"}


def near_by_hand(words):
    def one_edit(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    return {a: [b for b in words if one_edit(a, b)] for a in words}


def test_variants_match_all_pairs(spark):
    rng = random.Random(6)
    made = {"".join(rng.choice("abé") for _ in range(rng.randint(3, 8))) for _ in range(160)}
    long = ["".join(rng.choice("xyz") for _ in range(rng.randint(46, 52))) for _ in range(12)]
    made |= {w for base in long for i in (0, 20, len(base) - 1) for w in (base, base[:i] + base[i + 1:], base[:i] + "q" + base[i + 1:])}
    made |= {"a" * n for n in (5, 6, 7, 47, 48, 49, 50, 3000, 3001)}
    counts = {w: rng.choice([1, 2, 3, 4, 8, 9, 30]) for w in sorted(made)}
    rows = [(w, 1) for w, n in counts.items() for _ in range(n)] + [(None, 1)] * 5 + [("", 1)] * 5
    got = {r.word: tuple(r)[1:] for r in spelling.group_variants(spark.createDataFrame(rows, "word string, n int")).collect()}
    counts = {w: n for w, n in counts.items() if n >= 3 and len(w) >= 5}
    near, forms = near_by_hand(counts), {}
    for word, others in near.items():
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= 2 * counts[word] else None

    def root(word):
        return root(forms[word]) if forms[word] else word

    assert got == {w: (forms[w], root(w), n, len(near[w]), counts.get(forms[w])) for w, n in counts.items()}
    assert sum(f is not None for f in forms.values()) > 20


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Été d'OR, Straße 12x"), (2, None), (3, "日本")], "doc_id long, text string")
    assert [tuple(r) for r in spelling.words_of(docs).collect()] == [(1, "Été"), (1, "d"), (1, "or"), (1, "straße"), (1, "x")]
    assert spelling.group_variants(spelling.words_of(docs).drop("doc_id").limit(0)).count() == 0


def test_known_words_and_pairs_are_all_found(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(300)]
    docs = spark.createDataFrame([("en", " ".join(rng.choices(words, k=200))) for _ in range(100)], "lang string, text string").repartition(3)
    counts, pairs = Counter(), Counter()
    for r in docs.collect():
        own = r.text.split()
        counts.update(own)
        pairs.update(zip(own, own[1:]))
    one = phrases.known_hashes(docs, None, 60)
    two = phrases.known_hashes(docs, one, 2)
    reader = phrases.Words()
    hash_of = lambda *ws: (lambda ids: reader.hashes[ids] if len(ws) == 1 else phrases.pair_hashes(ids, reader.hashes))(
        reader.read([b"en"], [" ".join(ws).encode()])[0][:-1])
    assert {w for w in words if one.has(hash_of(w))[0]} == {w for w, n in counts.items() if n >= 60}
    frequent = {pair for pair, n in pairs.items() if n >= 2 and min(counts[w] for w in pair) >= 60}
    found = {pair for pair in pairs if two.has(hash_of(*pair))[0]}
    assert frequent and frequent <= found and len(found - frequent) < 20
