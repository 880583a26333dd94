"""Filter audit, quality classifier and ranked search against plain versions of themselves.

All texts are made up for these tests.
"""

import math
import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from airsentinel.llm import filter_audit, lexical_search, quality_classifier

DOCS = "doc_id long, text string, lang string, item int, n long, good boolean"
LABELS = "doc_id long, quality int, toxic int, text string"


def frame(spark, rows, partitions=3):
    return spark.createDataFrame([(i, t, lang, 1, 2, True) for i, t, lang in rows], DOCS).repartition(partitions)


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


# Filter audit ----------------------------------------------------------------------------

def audit_rows():
    rng = random.Random(1)
    texts = [" ".join(f"w{rng.randrange(k)}" for _ in range(n)) for n in (50, 199, 200, 260) for k in (40, 90, 5000)]
    texts += [t.upper() for t in texts[:6]] + [t + " #" for t in texts[3:9]] + [None, "", " \n ", "A" * 3 + "b" * 97]
    rows = [(i, t, rng.choice(["en", "de", None, ""])) for i, t in enumerate(texts)]
    copies = [(100 + i, rng.choice(texts), rng.choice(["en", "fr"])) for i in range(60)]
    return [*rows, *copies, (3, texts[3], "en"), (3, texts[3], "en"), (4, "another text", "de"), (None, texts[8], "en"),
            (None, texts[8], "en")]


def audit_by_hand(rows, labels):
    """One document at a time through every order."""
    smallest = {}
    for i, t, _ in rows:
        if i is not None:
            smallest[t or ""] = min(i, smallest.get(t or "", i))
    table = Counter()
    for i, text, lang in rows:
        t, w = text or "", split(text)
        fails = {"A": len(w) < 200, "B": 100 * len(set(w)) < 50 * len(w),
                 "C": 100 * len(re.findall("[A-Z]", t)) > 3 * len(t), "D": bool(re.search(r"[#$%&*|]", t)),
                 "E": i is not None and i > smallest[t]}
        quality, toxic = labels.get(i, (None, None))
        for order in map("".join, permutations("ABCDE")):
            there = True
            for step, name in enumerate(order, 1):
                removed = there and fails[name]
                there = there and not fails[name]
                for counter, counts in (("kept", there), ("removed", removed), ("redundant", fails[name] and not removed),
                                        ("unique_fails", fails[name] and sum(fails.values()) == 1),
                                        ("good_lost", removed and quality == 1), ("toxic_lost", removed and toxic == 1)):
                    table[lang or "", order, step, counter] += counts
                table[lang or "", name, "shapley"] += removed
    return table


def test_filter_audit(spark):
    rows = audit_rows()
    known = {i: (i % 3 == 0 or None, int(i % 4 == 0)) for i in range(0, 150, 2)}
    labels = [(i, q and int(q), t, "x") for i, (q, t) in known.items()] + [(0, None, None, None), (None, 1, 1, None)]
    got = filter_audit.audit_filters(frame(spark, rows), spark.createDataFrame(labels, LABELS)).collect()
    want = audit_by_hand(rows, known)
    assert len(got) == 600 * len({lang or "" for _, _, lang in rows})
    assert len({(r.part, r.filter_order, r.step) for r in got}) == len(got)
    for r in got:
        assert [r[c] for c in filter_audit.COUNTERS] == [want[r.part, r.filter_order, r.step, c] for c in filter_audit.COUNTERS]
        assert r.shapley == want[r.part, r.filter_order[r.step - 1], "shapley"]
    assert filter_audit.audit_filters(frame(spark, []), spark.createDataFrame(labels, LABELS)).count() == 0


def test_counters_do_not_run_over():
    many = (1 << 62) - 1
    total = many * filter_audit.step_outcomes(31, True, True) + many * filter_audit.step_outcomes(0, False, False)
    fields = filter_audit.unpack(total)
    removed, kept = (filter_audit.COUNTERS.index(c) for c in ("removed", "kept"))
    assert (fields[:, 0, removed] == many).all() and (fields[:, 1:, removed] == 0).all() and (fields[:, :, kept] == many).all()


# Quality classifier ----------------------------------------------------------------------

def quality_rows(n=600):
    """Good texts are plain words; bad ones have some words with signs, or say one over and over."""
    rng = random.Random(2)
    rows = []
    for i in range(n):
        w = [f"{rng.choice('bcdfg')}{rng.choice('aeiou')}{rng.choice('lmnrst')}{rng.choice('aeiou')}" for _ in range(rng.randrange(20, 90))]
        good = rng.random() < 0.7
        at = rng.randrange(len(w) - 10)
        if not good:
            w[at:at + 8] = [x + "##" for x in w[at:at + 8]] if i % 2 else [w[at]] * 8
        rows.append((i, " ".join(w), int(good)))
    return rows


def test_quality_classifier_tells_unseen_texts(spark):
    rows = quality_rows()
    docs = frame(spark, [(i, t, "en") for i, t, _ in rows])
    labels = spark.createDataFrame([(i, q, 0, "x") for i, _, q in rows if i < 400] + [(401, None, 0, ""), (9999, 1, 0, "")], LABELS)
    model = quality_classifier.fit_quality(docs, labels)
    odd = frame(spark, [(1, None, None), (1, None, None), (None, "", "en"), (2, "word " * 50_000, "en")], 1)
    scored = quality_classifier.score_quality(docs, model).where("doc_id >= 400").collect()
    right = sum((r.score >= 0.5) == bool(rows[r.doc_id][2]) for r in scored)
    assert len(scored) == 200 and right >= 190
    scores = [r.score for r in quality_classifier.score_quality(odd, model).collect()]
    assert len(scores) == 4 and all(0 <= s <= 1 for s in scores) and scores[0] == scores[1] == scores[2]
    again = quality_classifier.score_quality(docs.repartition(7), model).where("doc_id >= 400").collect()
    assert {(r.doc_id, r.score) for r in again} == {(r.doc_id, r.score) for r in scored}


def test_quality_classifier_without_labels(spark):
    docs = frame(spark, [(1, "some text", "en")])
    for labels in ([], [(1, 1, 0, "")]):
        model = quality_classifier.fit_quality(docs, spark.createDataFrame(labels, LABELS))
        assert [r.score for r in quality_classifier.score_quality(docs, model).collect()] == [0.5]
    assert quality_classifier.score_quality(frame(spark, []), model).count() == 0


def test_hinge_weights_reach_the_optimum():
    """No small step away from the found weights lowers the objective."""
    rng = np.random.default_rng(3)
    x = rng.normal(size=(40, 4))
    x /= np.linalg.norm(x, axis=1)[:, None]
    y = np.where(x[:, 0] + 0.3 * rng.normal(size=40) > 0, 1.0, -1.0)
    loss = lambda w: w @ w / 2 + np.maximum(0, 1 - y * (x @ w)).sum()
    w = quality_classifier.hinge_weights([(np.arange(4), row) for row in x], y, np.ones(40), 4, passes=2000)
    assert all(loss(w + 0.05 * rng.normal(size=4)) > loss(w) - 1e-3 for _ in range(300))


# Ranked search ---------------------------------------------------------------------------

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def search_by_hand(docs, items, k):
    counted = [(i, Counter(terms(t))) for i, t in docs]
    having = Counter(t for _, c in counted for t in c)
    n_docs, n_terms = sum(bool(c) for _, c in counted), sum(sum(c.values()) for _, c in counted)
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(terms(text))
    rows = []
    for item, asked in wanted.items():
        scores = []
        for i, c in counted:
            m = 100 - 90 + (90 * sum(c.values()) * n_docs) // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * having[t] + 1))) *
                        ((1000000000 * c[t]) // (1000 * c[t] + 8 * m)) for t in asked if t in c)
            if score > 0:
                scores.append((-score, i is not None, i or 0, i))
        rows += [(item, rank, i, -s) for rank, (s, _, _, i) in enumerate(sorted(scores)[:k], 1)]
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_search_equals_scoring_all_documents(spark, seed, monkeypatch):
    rng = random.Random(seed)
    said = lambda n: " ".join(rng.choice(["Ä", "x-", "", "É2"]) + f"t{int(rng.paretovariate(0.6)) % 900}" for _ in range(n))
    texts = [said(rng.choice([3, 30, 200])) for _ in range(700)]
    items = [(i, said(30)) for i in range(25)]
    texts += [f"{said(20)} {items[i % 25][1].upper()} {said(9)}" for i in range(60)] + [texts[5]] * 40
    texts += [None, "", "...", said(20_000)]
    docs = [*enumerate(texts), (None, texts[700]), (7, texts[700])]
    items += [(3, said(5)), (30, None), (31, "nowhere"), (None, texts[2]), (32, "")]
    monkeypatch.setattr(lexical_search, "BUCKET", 16)
    monkeypatch.setattr(lexical_search, "SEEDS", 50)
    monkeypatch.setattr(lexical_search, "BLOCK_CHARS", 1500)
    got = lexical_search.search_documents(frame(spark, [(i, t, "en") for i, t in docs]), spark.createDataFrame(items, "item_id int, text string"), k=5)
    assert Counter(map(tuple, got.collect())) == Counter(search_by_hand(docs, items, 5))


def test_search_without_rows(spark):
    items = spark.createDataFrame([(1, "some words")], "item_id int, text string")
    assert lexical_search.search_documents(frame(spark, []), items).count() == 0
    assert lexical_search.search_documents(frame(spark, [(1, "some words", "en")]), items.where("false")).count() == 0
