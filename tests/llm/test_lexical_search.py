"""Lexical search against scores computed row by row, on texts made up for these tests."""

import math
import random
import re
from collections import Counter

from keelson.llm import lexical_search

LOWER = {c: c + 32 for c in range(65, 91)}


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def ranked(docs, queries, k):
    counts = [(i, Counter(terms(text))) for i, text in docs if i is not None]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    found = []
    for name in {i for i, _ in queries if i is not None}:
        asked = {t for i, text in queries if i == name for t in terms(text)}
        scores = []
        for i, c in counts:
            m = 10 + 90 * c.total() * n_docs // n_terms if n_terms else 0
            weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in d for _, d in counts) + 1))) for t in asked & set(c)}
            score = sum(w * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t, w in weight.items())
            if score:
                scores.append((-score, i))
        found += [(name, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


def held(spark, docs, queries, k=10):
    docs_table = spark.createDataFrame([(*r, 7, "x") for r in docs], "doc_id long, text string, m int, term string")
    queries_table = spark.createDataFrame([(*r, 7, "x") for r in queries], "item_id int, text string, n int, doc_id string")
    return sorted(map(tuple, lexical_search.search(docs_table, queries_table, k).collect()))


def test_scores_and_ties_match_a_plain_count(spark):
    rng = random.Random(3)
    words = ["Fluß", "river", "River", "stone's", "x1", "東京", "bridge", "a", "of", "rare"] + [f"w{i}" for i in range(40)]
    docs = [(i, " ".join(rng.choices(words, k=rng.choice([0, 1, 5, 60, 400])))) for i in range(300)]
    docs += [(1000 + i, "river bridge, river-stone") for i in range(40)]  # ties
    docs += [(2000, None), (2001, ""), (2002, "river " * 30_000), (None, "river"), (5, "river bridge"), (5, "river bridge")]
    queries = [(i, " ".join(rng.choices(words, k=12))) for i in range(12)]
    queries += [(20, None), (21, "!?"), (22, "unseen"), (23, "river"), (23, "bridge"), (23, "river"), (None, "river")]
    assert held(spark, docs, queries) == ranked(docs, queries, 10)
    assert held(spark, docs, queries, 3) == ranked(docs, queries, 3)


def test_queries_in_several_blocks_find_the_same(spark, monkeypatch):
    docs = [(i, f"word{i % 7} word{i % 5} word{i % 3}") for i in range(50)]
    queries = [(i, f"word{i} word{i + 1}") for i in range(9)]
    monkeypatch.setattr(lexical_search, "_QUERY_TERMS", 5)
    monkeypatch.setattr(lexical_search, "_GROUP", 2)
    monkeypatch.setattr(lexical_search, "_ENTRIES", 10)
    assert held(spark, docs, queries) == ranked(docs, queries, 10)


def test_empty_tables(spark):
    assert held(spark, [], [(1, "river")]) == held(spark, [(1, "river")], []) == held(spark, [], []) == []
