"""Corpus operators against brute force, library results and exact round trips, on small made-up texts."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cirrus.llm import (decontamination, disclosure, fingerprints, licences, line_dedup, pieces, repeats, simhash, token_counts,
                        toxicity)
from cirrus.llm.shared import components
from cirrus.llm.suffixes import order_suffixes

SCHEMA = "doc_id long, text string, score double, component_id string"


def rows_of(texts):
    """Documents with columns that clash with results."""
    return [(i, t, 7.5, "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    made = [" ".join(rng.choice("the of red river stone and under café 日本 ran, far. 12".split()) for _ in range(rng.randint(1, 120)))
            for _ in range(60)]
    made += made[:10] + [t.replace("stone", "rock", 1) for t in made[10:25]]
    return [None, "", " ", "\n\n", "a" * 3000, "word " * 2000, *made]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(rows_of(texts), SCHEMA).repartition(3)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_components_are_the_smallest_reachable_node(spark):
    edges = [(5, 4), (4, 3), (3, 9), (20, 21), (21, 20), (7, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {4: 3, 5: 3, 9: 3, 21: 20}


def test_passages(spark):
    item = "one two three four five six seven eight nine ten eleven"
    docs = spark.createDataFrame([(1, f"A {item.upper()}, z"), (2, "one two three four"), (3, "short ITEM!"), (4, None)], "doc_id long, text string")
    bench = spark.createDataFrame([(1, item), (1, item), (2, "short item"), (3, None), (None, "")], "item_id long, text string")
    for block in (10, 1 << 20):
        got = {r.doc_id: (r.n_words, [tuple(h) for h in r.hits], r.items)
               for r in decontamination.find_passages(docs, bench, block_bytes=block).collect()}
        assert got == {1: (13, [(1, 12)], ["1"]), 2: (4, [], []), 3: (2, [(0, 2)], ["2"]), 4: (0, [], [])}
    clean = {r.doc_id: r.text for r in decontamination.remove_passages(docs, bench).collect()}
    assert clean == {1: "A , z", 2: "one two three four", 3: "!", 4: None}
    assert decontamination.find_passages(docs, bench.limit(0)).filter("size(hits) > 0").count() == 0


def test_near_duplicates_match_all_pairs(docs, texts):
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    own = {i: simhash.fingerprint((t or "").encode(), 3) for i, t in enumerate(texts)}
    group = {i: i for i in own}
    for _ in own:
        for a in own:
            for b in own:
                if ((own[a] ^ own[b]) & (1 << 64) - 1).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    assert {i: (r.fingerprint, r.component_id) for i, r in got.items()} == {i: (own[i], group[i]) for i in own}
    kept = simhash.keep_first(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))


def test_shingle_hash_is_sparks(spark):
    value = spark.sql("SELECT xxhash64('a b c')").first()[0]
    assert simhash.fingerprint(b" A  b\nC ", 3) == value


def test_suffix_order():
    rng = random.Random(5)
    for _ in range(60):
        data = np.array([rng.choice(b"ab\0\xff") for _ in range(rng.randint(1, 40))] * rng.randint(3, 9), np.uint8)
        depth = rng.choice([3, 24, 28, 50])
        if len(data) > depth:
            order, head = order_suffixes(data, np.arange(len(data) - depth + 1), depth)
            strings = [data.tobytes()[i:i + depth] for i in order]
            assert strings == sorted(strings)
            assert head.tolist() == [True] + [a != b for a, b in zip(strings, strings[1:])]


def test_repeated_strings(docs, texts):
    first, want = {}, {}
    for i, t in enumerate((t or "").encode() for t in texts):
        gone = set()
        for s in range(len(t) - 49):
            if first.setdefault(t[s:s + 50], i) < i:
                gone.update(range(s, s + 50))
        want[i] = bytes(c for n, c in enumerate(t) if n not in gone)
    assert {r.doc_id: bytes(r.kept) for r in repeats.remove_repeats(docs).collect()} == want


def test_repeated_lines(spark):
    line = "the quick brown fox jumps over the lazy dog while the cat sleeps all day long in the warm sun"
    docs = spark.createDataFrame([(1, f"{line}\n\nx"), (2, line.replace("lazy", "hazy") + "\nown line of its own"), (3, "x"), (4, None), (5, "")],
                                 "doc_id long, text string")
    assert {(r.doc_id, r.text) for r in line_dedup.drop_repeated_lines(docs).collect()} == {
        (1, f"{line}\n\nx"), (2, "own line of its own"), (4, None), (5, "")}


def test_pieces_equal_the_library(docs, texts):
    import sentencepiece

    path = tokenizer("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    encoded = pieces.encode_texts(docs, path).drop("text")
    for r in pieces.decode_ids(encoded, path).collect():
        text = texts[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == [1, *library.encode(text), 2]
        assert r.decoded == text
    encoder, rng = pieces.Encoder(pieces.read_model(path)), random.Random(8)
    for _ in range(2000):
        text = "".join(rng.choice("abeinrst   \n.,=-_*09éß日🙂ꙮ▁") for _ in range(rng.randint(0, 40)))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == [1, *library.encode(text), 2]


def test_encoder_forgets_parts_that_do_not_come_back(monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED", 2000)
    monkeypatch.setattr(pieces, "FITS", 50)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoder, rng = pieces.Encoder(pieces.read_model(path)), random.Random(4)
    made = [" ".join("".join(rng.choice("abeinrst") for _ in range(6)) for _ in range(20)) for _ in range(100)]
    first = [encoder.encode(text) for text in made]
    assert sum(map(len, [*encoder.known, *encoder.before])) < 5000
    assert [encoder.encode(text) for text in made] == first


def line_variants(count):
    """Made-up variants of one line with up to 30 words of their own."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefghijkl") for _ in range(6))
    line = [word() for _ in range(120)]
    made = []
    for _ in range(count):
        own = set(rng.sample(range(120), rng.randint(0, 30)))
        made.append(" ".join(word() if i in own else w for i, w in enumerate(line)))
    return made


def test_variants_of_a_line_are_joined_like_by_comparing_all():
    made = [line_dedup.shingles_of(line, 8) for line in line_variants(150)]
    sets = [set(m.tolist()) for m in made]

    def groups(links):
        of = list(range(len(made)))
        for a, b in links:
            of = [of[a] if g == of[b] else g for g in of]
        return {frozenset(i for i, g in enumerate(of) if g == one) for one in of}

    every = [(a, b) for a in range(len(made)) for b in range(a) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    assert 1 < len(groups(every)) < len(made)
    assert groups(line_dedup.similar_pairs(list(enumerate(made)), 0.8)) == groups(every)


def test_shared_shingles_of_two_lines():
    one, other = (line_dedup.shingles_of(line, 3) for line in ("abcabcabcd", "xabcab"))
    assert len(one) == 4 and len(other) == 4
    assert line_dedup.in_both(one, other) == 3


def test_variants_with_many_changes_are_hardly_compared():
    made = [line_dedup.shingles_of(line, 8) for line in line_variants(400)]
    sizes = np.array([len(m) for m in made])
    _, ids, often = np.unique(np.concatenate(made), return_inverse=True, return_counts=True)
    compared = sum(len(others) - 1 for _, others in line_dedup.possible_matches(np.arange(len(made)), ids, often, sizes, 0.8))
    assert compared < 0.25 * len(made) ** 2


def test_pipeline_checks_that_pieces_decode_to_the_text(spark, docs, texts):
    made = corpus_pipeline.encode(spark, docs, "").collect()
    assert len(made) == len(texts) and all(r.round_trip for r in made)


def test_token_counts_equal_the_library(spark):
    from tokenizers import Tokenizer

    path, rng = tokenizer("byte_bpe_50k.json"), random.Random(9)
    made = ["", "<|endoftext|>x<|endoftext|>", " " * 50] + [
        "".join(rng.choice(["a", "b ", " ", "\n", "'s", "1", "½", "é", "日", "ก", "\x1c", "<|endoftext|>"]) for _ in range(30)) for _ in range(300)]
    library = Tokenizer.from_file(path)
    for r in token_counts.count_tokens(spark.createDataFrame(rows_of([*made, None]), SCHEMA), path).collect():
        assert r.n_tokens == len(library.encode([*made, ""][r.doc_id], add_special_tokens=False))


def test_licences(spark):
    notice = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    docs = spark.createDataFrame(rows_of(["Released under the MIT License.", "x CC-BY y", notice, "the license of the river", None]), SCHEMA)
    got = {r.doc_id: ([tuple(p) for p in r.phrases], {n.label for n in r.notices}, r.score) for r in licences.find_licences(docs).collect()}
    assert got[0] == ([], {"mit"}, 1.0) and got[1] == ([("cc-by", 1)], set(), 1.0)
    assert 0.3 < got[2][2] < 0.85 and got[3][2] < 0.6 and got[4] == ([], set(), 0.0)


def test_the_closest_licence_counts(spark):
    notices = dict(sorted(licences.TEMPLATES, key=lambda t: len(t[1])))
    # Made-up surroundings; one notice has a word too many, one lacks its first word.
    made = {"agpl-3.0": "river " + notices["agpl-3.0"], "lgpl-2.1": notices["lgpl-2.1"] + " stone",
            "gpl-3.0": "Bridge is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as "
                       "published by the Free Software Foundation, either version 3 of the License, or (at your own option) any later version.",
            "cc0-1.0": "Licensed under CC0 1.0 Universal.", "cc-by-nc-sa-4.0": "x Licensed under CC BY-NC-SA 4.0. y", "cc-by-4.0": "Licensed under CC BY 4.0."}
    docs = spark.createDataFrame(rows_of([f"{text} river stone {text}" for text in made.values()]), SCHEMA)
    got = [[n.label for n in r.notices] for r in licences.find_licences(docs).orderBy("doc_id").collect()]
    assert got == [[label] * 2 for label in made]
    # Skipped words lower the share.
    texts = [f"Released under {'very ' * n}the MIT License" for n in (0, 5)]
    near, far = (r.score for r in licences.find_licences(spark.createDataFrame(rows_of(texts), SCHEMA)).orderBy("doc_id").collect())
    assert near == 1 and far <= 0.6


def test_toxicity_on_held_out_texts(spark):
    rng, plain = random.Random(2), "river stone under bridge walks slowly home again today".split()
    rows = [(i, " ".join(rng.choice(plain + ["nasty", "vile"] * (i % 4 == 0)) for _ in range(40)), i % 4 == 0) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic boolean")
    model = toxicity.train(docs.filter("doc_id < 300"), docs.select("doc_id", "toxic").filter("doc_id < 300"))
    scored = toxicity.score(docs, model).filter("doc_id >= 300").collect()
    assert sum((r.score >= 0.5) == r.toxic for r in scored) >= 98
    empty = toxicity.train(docs, docs.select("doc_id", "toxic").limit(0))
    assert toxicity.score(spark.createDataFrame([(1, None)], "doc_id long, text string"), empty).first().score == 0.5


def test_personal_data(spark):
    # Made-up addresses and numbers.
    text = "é Mail a.b@x.org or +1 (555) 010-9999, host 10.0.0.1 not 300.1.1.1, card 4111 1111 1111 1111."
    docs = spark.createDataFrame(rows_of([text, text + "!", "nothing here", None, "1" * 20000 + "@"]), SCHEMA)
    got = {r.doc_id: r for r in disclosure.find_disclosures(docs.withColumn("copy", F.col("text"))).collect()}
    assert [(s.kind, text[s.start:s.end]) for s in got[0].personal] == [
        ("email", "a.b@x.org"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert got[2].personal == got[3].personal == got[4].personal == []
    assert "Mail" in {text[s.start:s.end] for s in got[0].revealing} and got[2].revealing == []


def test_revealing_words_are_marked_everywhere(spark):
    # Made-up names and addresses.  Exact copies of a text are no further evidence.
    beside, far = "Kim kim@x.org", " 1" * 60
    made = [beside + far + " Kim", beside, "Ask Kim at [EMAIL]", "river stone " * 400, "Ana ana@x.org", "Ana ana@x.org"]
    got = {r.doc_id: r for r in disclosure.find_disclosures(spark.createDataFrame(rows_of(made), SCHEMA)).collect()}
    assert {i: [(s.start, s.end) for s in r.revealing] for i, r in got.items()} == {
        0: [(0, 3), (len(made[0]) - 3, len(made[0]))], 1: [(0, 3)], 2: [(4, 7)], 3: [], 4: [], 5: []}


def test_shares_of_texts_are_not_sent_to_every_task(spark, capsys):
    disclosure.find_disclosures(spark.createDataFrame(rows_of(["Kim kim@x.org", "Kim kim@x.org 1"]), SCHEMA)).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_sanitised_text(spark):
    # A made-up address.
    docs = spark.createDataFrame([("Kim (kim@x.org) lives in Rome.",)], "text string")
    span = lambda kind, start, end: F.struct(F.lit(kind).alias("kind"), F.lit(start).alias("start"), F.lit(end).alias("end"))
    clean = disclosure.sanitise(F.col("text"), F.array(span("email", 5, 14)), F.array(span("generalise", 25, 29), span("remove", 0, 3)))
    assert docs.select(clean.alias("t")).first().t == " ([EMAIL]) lives in [WORD]."


def test_fingerprints_estimate_generalised_jaccard(docs, texts):
    made = {r.doc_id: r.fingerprint for r in fingerprints.fingerprints(docs, keys=["doc_id"], samples=128).collect()}
    assert set(made) == set(range(len(texts))) and made[0] == made[1] == made[2]
    weights: dict[int, Counter] = {}
    for r in fingerprints.weighted_words(docs, ["doc_id"], "text").collect():
        weights.setdefault(r.doc_id, Counter())[r["__word"]] = r["__weight"]
    errors = []
    for a in range(6, 40):
        for b in range(66, 90):
            share = sum((weights[a] & weights[b]).values()) / sum((weights[a] | weights[b]).values())
            errors.append(np.mean([x == y for x, y in zip(made[a], made[b])]) - share)
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.06
    assert all(made[i] == made[j] for i in made for j in made if texts[i] == texts[j])


def test_fingerprints_of_near_copies(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("aeioulmnrst", k=6)) for _ in range(200)]
    chinese, thai = ("".join(chr(rng.randrange(*r)) for _ in range(200)) for r in ((0x4E00, 0x9FA5), (0x0E01, 0x0E2E)))
    pairs = [(" ".join(words), " ".join("other" + w if i % 20 == 0 else w for i, w in enumerate(words))),
             (chinese, chinese[:90] + "x" + chinese[91:]), (thai, thai[:90] + "x" + thai[91:]), ("?!", "...")]
    made = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "doc_id long, a string, b string")
    a, b = (fingerprints.fingerprints(made, keys=["doc_id"], text_col=c, samples=100).withColumnRenamed("fingerprint", c) for c in "ab")
    near = {r.doc_id: r.near for r in a.join(b, "doc_id").select("doc_id", fingerprints.likeness("a", "b").alias("near")).collect()}
    assert min(near[0], near[1], near[2]) > 0.75 and near[3] == 0


def test_empty_tables(docs):
    none = docs.limit(0)
    assert simhash.near_duplicates(none).count() == 0
    assert repeats.remove_repeats(none).count() == 0
    assert line_dedup.group_lines(none).count() == 0
    assert disclosure.find_disclosures(none).count() == 0
    assert fingerprints.fingerprints(none, keys=["doc_id"]).count() == 0
