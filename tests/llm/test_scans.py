"""License notices, URL verdicts, nearest vectors and text scores against plain versions."""

import itertools
import math
import random
from collections import Counter

import numpy as np

from featureline.llm import license_scan as L
from featureline.llm import nearest_vectors as V
from featureline.llm import suffix_tree as S
from featureline.llm import url_filter as U
from tests.llm.samples import ODD_TEXTS, alnum_words, approx, by_id, documents, prose, spaced_words


def test_phrases_are_found_at_every_place(spark):
    texts = [*ODD_TEXTS, "The MIT License. mit\nlicense", "general public GENERAL-public_license", "Apache License mit license", "mit licenses"]
    found = by_id(L.license_scan(documents(spark, texts)), "n_words", "n_base", "first_word", "last_word", "base_labels")
    for k, text in enumerate(texts):
        words = alnum_words(text)
        places = [(i, label) for i in range(len(words)) for phrase, label in L.PHRASES.items()
                  if words[i:i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        assert found[k] == (len(words), len(places), min(starts, default=None), max(starts, default=None),
                            ",".join(sorted({label for _, label in places})))


def test_lines_that_hold_a_template_are_all_found(spark):
    rng = random.Random(12)
    lines = [text for _, text in L.TEMPLATES] + [prose(rng, 12) for _ in range(10)]
    texts = []
    for _ in range(60):
        words = rng.choice(lines).split(" ")
        for _ in range(rng.randint(0, 3)):
            words.pop(rng.randrange(len(words))) if len(words) > 1 and rng.random() < 0.6 else words.insert(0, "word")
        rng.shuffle(words)
        texts.append(f"{prose(rng, 8)}\n{' '.join(words)}\n")
    docs = documents(spark, texts).select("text", "doc_id").withColumn("doc_key", L.F.col("doc_id"))
    for share in (0.6, 0.9):
        found = {(r.doc_key, r.line, r.label): r.contained for r in L.template_matches(docs, L.TEMPLATES, share).collect()}
        wanted = {}
        for k, text in enumerate(texts):
            for n, line in enumerate(text.split("\n")):
                for label, template in L.TEMPLATES:
                    all_words = set(alnum_words(template))
                    held = len(all_words & set(alnum_words(line))) / len(all_words)
                    if held >= share - 1e-9:
                        wanted[k, n, label] = max(held, wanted.get((k, n, label), 0))
        assert found == approx(wanted)


def test_a_notice_has_the_license_of_the_fullest_template(spark):
    found = by_id(L.license_scan(documents(spark, ["x\nLicensed under CC BY-NC 4.0.", "Released under the MIT License."])), "labels", "score")
    assert found == {0: ("cc-by-nc", 1.0), 1: ("mit", 1.0)}
    assert L.license_scan(documents(spark, [])).count() == 0


def test_wrapped_notices_are_found_wherever_they_stand(spark):
    rng = random.Random(15)
    wrapped = {
        "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files",
        "bsd": "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that",
        "gpl": " * This program is free software: you can redistribute it and/or modify\n * it under the terms of the GNU General\n * Public License as published",
        "cc-by-nc": "Licensed under CC\nBY-NC 4.0",
    }
    texts, wanted = [], {}
    for label, notice in wrapped.items():
        for before in (0, 3, 300, 330, 345, 352, 360, 395, 704, 1000):
            wanted[len(texts)] = (label,)
            texts.append(f"{prose(rng, before)}\n{notice}\n{prose(rng, 50)}")
    assert by_id(L.license_scan(documents(spark, texts)), "labels") == wanted


def test_each_notice_of_a_line_keeps_its_license(spark):
    texts = {
        "Licensed under the Apache License, Version 2.0; text is Licensed under CC BY 4.0": "apache,cc-by",
        "Licensed under the Apache License, Version 2.0, or CC BY 4.0": "apache,cc-by",
        "Licensed under CC BY-NC 4.0. Licensed under CC BY 4.0.": "cc-by,cc-by-nc",
        "Licensed under CC BY 4.0. Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc",
        "Licensed under CC BY-NC 4.0. Licensed under CC BY-NC 4.0.": "cc-by-nc",
        "Licensed under CC BY-NC 4.0, images are Licensed under CC BY-SA 4.0.": "cc-by-nc,cc-by-sa",
    }
    assert by_id(L.license_scan(documents(spark, list(texts))), "labels") == {k: (v,) for k, v in enumerate(texts.values())}


def test_similar_licenses_and_scattered_words(spark):
    work = "This work is licensed under a Creative Commons {} 4.0 International License."
    texts = {
        work.format("Attribution"): "cc-by",
        work.format("Attribution-NonCommercial"): "cc-by-nc",
        work.format("Attribution-ShareAlike"): "cc-by-sa",
        work.format("Attribution-NonCommercial") + " " + work.format("Attribution"): "cc-by,cc-by-nc",
        # Made up: has all words of a notice, but isn't one.
        "The museum released its new catalogue last week, with rooms under the old roof open to all, and a talk "
        "by two guests from MIT on how to get a driving license.": "",
    }
    assert by_id(L.license_scan(documents(spark, list(texts))), "labels") == {k: (v,) for k, v in enumerate(texts.values())}


def test_curated_rules_and_mined_ones(spark):
    urls = [None, "", "no address", "http://", "http://NET/x", "http://a.net", "http://a.b.net/en/1?q#f", "https://example.net/en/1", "x://example.com/de/9",
            "http://example.com/fr/9", "http://knet/", "http://w.org/fr/", "http://w.org/FR/", "http://a.net?/en/"]
    pages = spark.createDataFrame([(k, u, "own") for k, u in enumerate(urls)], "page_id long, url string, tokens string")
    found = {r.page_id: (r.host, r.path, r.rule) for r in U.filter_urls(pages).collect()}
    assert found == {0: ("", "", None), 1: ("", "", None), 2: ("", "", None), 3: ("", "", None), 4: ("net", "/x", "net/"), 5: ("a.net", "", None),
                     6: ("a.b.net", "/en/1", "net/"), 7: ("example.net", "/en/1", "example.net/en/"), 8: ("example.com", "/de/9", "example.com/de/"),
                     9: ("example.com", "/fr/9", None), 10: ("knet", "/", None), 11: ("w.org", "/fr/", "org/fr/"), 12: ("w.org", "/FR/", None),
                     13: ("a.net", "", None)}
    assert U.filter_urls(pages.limit(0)).count() == 0


def test_mined_rules_follow_the_labels(spark):
    urls = [f"http://s{k % 7}.net/ads/{k}" for k in range(40)] + [f"http://s{k % 7}.org/fr/{k}" for k in range(40)] + ["http://new.com/ads/1", "http://new.com/fr/2"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r.verdict for r in U.filter_urls(pages).collect()}
    assert (found[80], found[81]) == ("block", "allow")


def plain_verdicts(pages, support, confidence):
    """The best rule of every combination of tokens, counted one by one."""
    labelled = [(frozenset(r.tokens), r.ruled) for r in pages if r.ruled]
    counts = Counter()
    for tokens, verdict in labelled:
        for size in range(1, len(tokens) + 1):
            for part in map(frozenset, itertools.combinations(sorted(tokens), size)):
                counts[part] += 1
                counts[part, verdict] += 1
    rules = {}
    for key, n in counts.items():
        if isinstance(key, tuple) and n >= support * len(labelled) and n >= confidence * counts[key[0]]:
            rules[key] = (n / counts[key[0]], n / len(labelled), key[1])
    found = {}
    for r in pages:
        fits = [rule for (part, _), rule in rules.items() if part <= set(r.tokens)]
        found[r.page_id] = r.ruled or (max(fits)[2] if fits else U.DEFAULT)
    return found


def test_mined_verdicts_equal_those_of_all_combinations(spark):
    rng = random.Random(8)
    hosts = ["a.net", "b.net", "example.net", "example.com", "w.org", "new.io"]
    urls = [f"http://{rng.choice(hosts)}/{rng.choice(['en', 'de', 'fr'])}/{'/'.join(rng.choices(['x', 'ads', 'news', 'top', 'shop'], k=rng.randint(0, 2)))}"
            for _ in range(300)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = U.with_tokens(U.with_rule(U.with_address(pages))).collect()
    expected = plain_verdicts(rows, 0.02, 0.7)
    assert set(expected.values()) == {"allow", "block"}
    assert {r.page_id: r.verdict for r in U.filter_urls(pages, support=0.02, confidence=0.7).collect()} == expected


def test_long_paths_do_not_multiply_rules(spark):
    long = "/".join(f"part{chr(97 + k)}" for k in range(26)) + "/" + "/".join("abcd")
    urls = [f"http://s.net/{long}" if k % 2 else f"http://w.org/fr/{long if k % 4 else 'x'}" for k in range(100)] + [f"http://new.io/{long}"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r.verdict for r in U.filter_urls(pages).collect()}
    assert found[1] == "block" and found[0] == "allow" and len(found) == 101


def test_rows_that_share_an_id_are_all_candidates(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.0, 1.0]), (1, [1.0, 0.1]), (2, [1.0, 1.0]), (0, [0.9, 0.1])]
    for order in (rows, rows[::-1]):
        found = V.nearest(spark.createDataFrame(order, "vec_id long, vector array<double>"), V.F.col("vec_id") == 0, k=2).collect()
        assert [(r.vec_id, round(r.score, 3)) for r in sorted(found, key=lambda r: r["rank"])] == [(1, 1.0), (2, 0.781)]


def test_text_scores_do_not_depend_on_partitions(spark):
    rng = random.Random(9)
    docs = documents(spark, [prose(rng, rng.randint(1, 60)) for _ in range(60)])
    one, many = (by_id(S.score_texts(d, d), "score") for d in (docs.repartition(1), docs.repartition(7, "doc_id")))
    assert {k: v[0] for k, v in one.items()} == approx({k: v[0] for k, v in many.items()}, rel=1e-6)


def test_nearest_vectors_against_all_rows(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(5, 16))
    x = centres[rng.integers(0, 5, 1500)] + rng.normal(size=(1500, 16))
    x[300:900] = x[300]  # many copies of one vector
    rows = [(k, v.tolist(), "own") for k, v in enumerate(x)]
    rows += [(2000, None, ""), (2050, [0.0] * 16, ""), (2100, [math.nan] + [1.0] * 15, ""), (2150, [None] + [1.0] * 15, ""), (2200, [1.0], ""), rows[50]]
    found = V.nearest(spark.createDataFrame(rows, "vec_id long, vector array<double>, rank string"), V.F.col("vec_id") % 50 == 0).collect()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 1500, 50):
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == q)
        scores = unit @ unit[q]
        scores[q] = -9
        best = np.lexsort((np.arange(1500), -scores.round(12)))[:5]
        assert [r[0] for r in own] == [1, 2, 3, 4, 5] and [r[2] for r in own] == approx([scores[r[1]] for r in own])
        hits += len(set(best.tolist()) & {r[1] for r in own})
    assert hits >= 0.9 * 5 * 30 and {r.query_id for r in found} == set(range(0, 1500, 50))


def test_text_scores(spark):
    rng = random.Random(14)
    texts = ODD_TEXTS + [prose(rng, rng.randint(1, 80)) for _ in range(80)]
    docs = documents(spark, texts)
    counts = Counter(w for t in texts[:60] for w in spaced_words(t))
    total, distinct = sum(counts.values()) + 60, len(counts) + 1
    found = by_id(S.score_texts(docs, docs.where("doc_id < 60")), "n_tokens", "n_known", "train_tokens", "base_score", "score")
    for k, text in enumerate(texts):
        words = spaced_words(text)
        base = sum(math.log10((n + 1) / (total + distinct + 1)) for n in [*(counts[w] for w in words), 60])
        assert found[k][:3] == (len(words) + 1, sum(counts[w] > 0 for w in words) + 1, total) and found[k][3] == approx(base)
        assert found[k][4] < 0
    assert S.score_texts(docs.limit(0), docs.limit(0)).count() == 0


def test_next_symbols_of_every_node_add_up_to_one():
    tree = S.grow([(0, 0, [1, 2, 0], [50, 30, 20]), (1, 1, [2, 0], [49, 1]), (2, 65, [0], [9])])
    assert len(tree.orders) == 3 and (10.0 ** tree.log10 * S.SYMBOL_SIZE).sum(axis=1) == approx(np.ones(3), rel=1e-5)
    table = tree.lookup()
    assert [tree.orders[table[c]] for c in (0, 1, 65, 64 * 65 + 2)] == [0, 1, 2, 0]


def test_text_scores_equal_a_plain_model_wherever_pairs_are_looked_up(spark, monkeypatch):
    rng = random.Random(21)
    texts = [prose(rng, rng.randint(1, 60)) for _ in range(60)] * 2  # every word is seen twice or more
    docs = documents(spark, texts)
    split = [spaced_words(t) for t in texts]
    n, pairs = Counter(w for t in split for w in t), Counter(p for t in split for p in zip(t, t[1:]))
    total = sum(n.values()) + len(texts)
    seen = 1 - 1 / (total + 1)
    share = {w: seen * c / total for w, c in n.items()}
    rest, kept = {}, set()
    for b in n:
        after = {w: c for (a, w), c in pairs.items() if a == b and c >= S.LEAST_PAIRS}
        rest[b] = left = max(1 - sum(after.values()) / n[b], 0)
        apart = sum(c / n[b] * math.log(c / n[b] / share[w]) for w, c in after.items())
        if after and apart + left * math.log(max(left, 1e-12) / max(1 - sum(share[w] for w in after), 1e-12)) >= S.LEAST_DIVERGENCE:
            kept.add(b)

    def chance(b, w):
        """Of a word, or of an end (None), after b."""
        own = share[w] if w else seen * len(texts) / total
        if b not in kept:
            return own
        return ((pairs[b, w] if w else 0) + (n[b] * rest[b] + S.PAIR_SMOOTHING) * own) / (n[b] + S.PAIR_SMOOTHING)

    plain = {k: sum(math.log10(chance(b, w)) for b, w in zip([None, *t], [*t, None])) for k, t in enumerate(split)}
    assert kept
    for sent in (S.SENT_SHARE, 0.002, 2):
        monkeypatch.setattr(S, "SENT_SHARE", sent)
        found = by_id(S.score_texts(docs, docs), "score")
        assert {k: v[0] for k, v in found.items()} == approx(plain, rel=1e-6)


def test_text_scores_are_the_same_with_many_buckets_and_blocks(spark, monkeypatch):
    rng = random.Random(22)
    docs = documents(spark, ODD_TEXTS + [prose(rng, rng.randint(1, 60)) for _ in range(60)])
    monkeypatch.setattr(S, "SENT_SHARE", 2)  # all pairs are looked up

    def scores():
        scored = S.score_texts(docs, docs.where("doc_id % 3 > 0"))
        # Lookups travel in lists: no step makes a row of each.
        assert "explode" not in scored._jdf.queryExecution().toString()
        return {(k, i): x for k, row in by_id(scored, "n_tokens", "n_known", "base_score", "score").items() for i, x in enumerate(row)}

    one = scores()
    monkeypatch.setattr(S, "BUCKET_WORDS", 100)
    monkeypatch.setattr(S, "BLOCK_WORDS", 50)
    assert scores() == approx(one, rel=1e-6)
