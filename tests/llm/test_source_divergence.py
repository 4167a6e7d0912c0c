"""Distances and typical terms of sources against brute force, on texts made up for the test."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from contrail.llm import source_divergence

TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}
SCHEMA = "doc_id long, text string, lang string, source string, term string, value string"


def _rows():
    rng = np.random.default_rng(6)
    words = ["Alpha", "beta", "gamma", "délta", "ÉTÉ", "a1b", "of", "The", "the", "x-y", "\U0001f600"] + [f"w{'abcdefghij'[i % 10]}{'abc' [i % 3]}" for i in range(30)]
    texts = [" ".join(rng.choice(words, int(n), p=rng.dirichlet(np.full(len(words), 0.3)))) for n in rng.integers(0, 60, 120)]
    rows = [(i, t, ("en", "de")[i % 5 == 0], f"s{i % 7}") for i, t in enumerate(texts)]
    rows += [(None, None, None, None), (1, "12 34", None, "s1"), (1, "", "en", ""), (1, "12", "en", "no terms"), (5, "seldom", "fr", "only")]
    return [(*r, "clash", "clash") for r in rows]


def _brute_force(rows, min_documents, most_terms):
    times, docs, everywhere = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        found = Counter(TERM.findall((text or "").translate(LOWER)))
        times[lang or "", source or ""].update(found)
        everywhere[lang or ""].update(found)
        docs[lang or ""].update(found.keys())
    out = []
    for (lang, source), own in times.items():
        terms = [t for t, n in docs[lang].items() if n >= min_documents]

        def share(counts):
            size = sum(counts[t] for t in terms) + 5 * len(terms)
            return {t: 1 + 10**9 * (counts[t] + 5) // size for t in terms}

        p, q = share(own), share(everywhere[lang])
        pairs = [(sum(abs(p[t] - r[t]) for t in terms), other) for (l, other), counts in times.items()
                 if l == lang and other != source for r in [share(counts)]]
        more = [(p[t] - q[t], t) for t in terms if own[t] and p[t] > q[t]]
        for part, items, limit in (("pair", pairs, None), ("term", more, most_terms)):
            items.sort(key=lambda x: (-x[0], x[1].encode()))
            out += [(lang, source, part, item, value, i + 1) for i, (value, item) in enumerate(items[:limit])]
    return sorted(out)


@pytest.mark.parametrize("block_terms, tile_sources, most_terms", [(source_divergence.BLOCK_TERMS, source_divergence.TILE_SOURCES, 50), (9, 3, 4)])
def test_divergence_matches_brute_force(spark, monkeypatch, block_terms, tile_sources, most_terms):
    monkeypatch.setattr(source_divergence, "BLOCK_TERMS", block_terms)
    monkeypatch.setattr(source_divergence, "TILE_SOURCES", tile_sources)
    rows = _rows()
    found = source_divergence.source_divergence(spark.createDataFrame(rows, SCHEMA).repartition(3), 4, most_terms).collect()
    assert sorted(tuple(r) for r in found) == _brute_force(rows, 4, most_terms)


def test_empty_table_and_language_without_common_terms(spark):
    rows = spark.createDataFrame([(1, "some words", "en", "a"), (2, "other words", "en", "b")], "doc_id long, text string, lang string, source string")
    assert source_divergence.source_divergence(rows.limit(0)).count() == 0
    assert sorted(tuple(r) for r in source_divergence.source_divergence(rows).collect()) == [("en", "a", "pair", "b", 0, 1), ("en", "b", "pair", "a", 0, 1)]


def test_shares_of_very_large_counts():
    times, size = np.array([0, 7, 4 * 10**15], np.int64), 8 * 10**15
    assert source_divergence.shares(times, size).tolist() == [1 + 10**9 * (int(t) + 5) // size for t in times]
