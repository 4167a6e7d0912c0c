"""Packing against the tokenizer itself and the least possible number of sequences, on texts made up for the test."""

import os
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from contrail.llm import packing

SCHEMA = "doc_id long, text string, length string, place string"


@pytest.fixture(scope="module")
def tokenizer():
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")


def _rows():
    rng = np.random.default_rng(4)
    texts = [None, "", " \n", "one", "one", "word " * 700, "<|endoftext|> a"] + ["the " * int(n) for n in rng.integers(1, 90, 300)]
    return [(i, t, "clash", "clash") for i, t in enumerate(texts)] + [(3, "one", "a", "b"), (None, "no id", None, None)]


@pytest.mark.parametrize("task_items", [packing.TASK_ITEMS, 20])
def test_every_token_has_one_place(spark, tokenizer, monkeypatch, task_items):
    monkeypatch.setattr(packing, "TASK_ITEMS", task_items)
    rows, capacity = _rows(), 64
    packed = packing.pack_documents(spark.createDataFrame(rows, SCHEMA).repartition(5), tokenizer, capacity)
    pieces = packed.collect()
    encoder = Tokenizer.from_str(tokenizer)
    want = []
    for doc_id, text, *_ in rows:
        ids = encoder.encode(text or "", add_special_tokens=False).ids + [0]
        want += [(str(doc_id), i // capacity, i, tuple(ids[i:i + capacity])) for i in range(0, len(ids), capacity)]
    assert sorted((str(p.doc_id), p.piece, p.start, tuple(np.frombuffer(p.ids, "<u4").tolist())) for p in pieces) == sorted(want)
    held = defaultdict(list)
    for p in pieces:
        held[p.sequence_id].append((p.offset, p.length, p.ids))
    for parts in held.values():
        parts.sort()
        assert [offset for offset, _, _ in parts] == np.cumsum([0, *(n for _, n, _ in parts[:-1])]).tolist()
        assert sum(n for _, n, _ in parts) <= capacity
    least = -(-sum(p.length for p in pieces) // capacity)
    assert len(held) <= least * 1.02 + 1
    whole = {s.sequence_id: (s.length, s.ids) for s in packing.token_sequences(packed).collect()}
    assert whole == {k: (sum(n for _, n, _ in parts), b"".join(i for *_, i in parts)) for k, parts in held.items()}


def test_pieces_that_fit_nowhere_together(spark, tokenizer):
    """Texts of just over half a sequence each need one of their own."""
    rows = [(i, "the " * 39) for i in range(50)]
    packed = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), tokenizer, 64)
    assert packed.select("sequence_id").distinct().count() == 50


def test_ids_keep_their_type_and_empty_tables_stay_empty(spark, tokenizer):
    texts = spark.createDataFrame([("a", "one two")], "doc_id string, text string")
    assert [r.doc_id for r in packing.pack_documents(texts, tokenizer).collect()] == ["a"]
    assert packing.pack_documents(texts.limit(0), tokenizer).count() == 0


def test_best_fit_takes_the_fullest_bin():
    bins = packing.best_fit(np.array([6, 5, 4, 3, 2]), 10)
    assert bins[0] == bins[2] and bins[1] == bins[3] == bins[4]
    assert len(packing.best_fit(np.zeros(0, np.int64), 10)) == 0
