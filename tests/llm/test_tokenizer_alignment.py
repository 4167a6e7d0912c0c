"""Token alignments against a plain statement of the rules, on texts made up for the test."""

import os
import re
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from contrail.llm import tokenizer_alignment

FOLDER = Path(os.environ["TOKENIZER_DIR"])
SCHEMA = "doc_id long, text string, times string, groups string"


@pytest.fixture(scope="module")
def files():
    return (FOLDER / "byte_bpe_50k.json").read_text(encoding="utf-8"), (FOLDER / "piece_bpe_32k.model").read_bytes()


def _rows():
    rng = np.random.default_rng(8)
    words = ["alignment", "the", "Tokenizers", "naïve", "42nd", "don't", "!!", "\n", "  ", "\t", "数据", "\U0001f600", "x" * 40, "ﬁ", "unbelievable,"]
    texts = [" ".join(rng.choice(words, int(n))) for n in rng.integers(1, 40, 60)]
    texts += [None, "", " ", "\n", "▁ a piece sign", "<|endoftext|> <s> <0x41> </s>", "\x00﻿", "word " * 5_000, "z" * 3_000]
    rows = [(i, t, "clash", "clash") for i, t in enumerate(texts)]
    return rows + [(100 + i, texts[3], None, None) for i in range(40)] + [(3, "other text", "", ""), (None, texts[5], "", "")]


def _aligned(files):
    """A function that gives the A and B tokens of a text as (id, first byte, end)."""
    a_model, b_model = Tokenizer.from_str(files[0]), sentencepiece.SentencePieceProcessor(model_proto=files[1])
    a_model.encode_special_tokens = True
    alphabet = tokenizer_alignment.byte_level_alphabet()

    def piece_bytes(piece):
        return bytes([int(piece[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", piece) else piece.replace("▁", " ").encode()

    def tokens(text):
        a = [(i, bytes(alphabet[c] for c in a_model.id_to_token(i))) for i in a_model.encode(" " + text, add_special_tokens=False).ids]
        b = [(i, piece_bytes(b_model.id_to_piece(i))) for i in b_model.encode(text)]
        if not text or any(b"".join(t for _, t in side) != (" " + text).encode() for side in (a, b)):
            return [], []
        out = []
        for side in (a, b):
            ends = np.cumsum([len(t) for _, t in side]).tolist()
            out.append([(i, end - len(t), end) for (i, t), end in zip(side, ends)])
        return out

    return tokens


def _brute_force(rows, files):
    tokens, known, docs = _aligned(files), {}, Counter()
    for _, text, *_ in rows:
        if text not in known:
            a, b = tokens(text or "")
            links, j = Counter(), 0
            for i, start, end in a:
                while b[j][2] <= start:
                    j += 1
                k = j
                while k < len(b) and b[k][1] < end:
                    links[i, b[k][0]] += 1
                    k += 1
            shared = sorted({t[2] for t in a} & {t[2] for t in b})
            sides = [defaultdict(list), defaultdict(list)]
            for side, found in zip((a, b), sides):
                for i, _, end in side:
                    found[int(np.searchsorted(shared, end))].append(str(i))
            groups = ";".join(",".join(sides[0][g]) + "|" + ",".join(sides[1][g]) for g in range(len(shared)))
            known[text] = len(a), len(b), len(shared), links, groups
        docs.update(known[text][3].keys())
    highest = Counter()
    for (a, _), n in docs.items():
        highest[a] = max(highest[a], n)
    return [(doc_id, n_a, n_b, n_groups, sum(links.values()), sum(n for p, n in links.items() if docs[p] == highest[p[0]]),
             sum(n * docs[p] for p, n in links.items()), groups)
            for doc_id, text, *_ in rows for n_a, n_b, n_groups, links, groups in [known[text]]], docs, highest


@pytest.mark.parametrize("chunk_links, aligned_bytes", [(tokenizer_alignment.CHUNK_LINKS, tokenizer_alignment.ALIGNED_BYTES), (50, 400)])
def test_alignment_matches_brute_force(spark, files, monkeypatch, chunk_links, aligned_bytes):
    monkeypatch.setattr(tokenizer_alignment, "CHUNK_LINKS", chunk_links)
    monkeypatch.setattr(tokenizer_alignment, "ALIGNED_BYTES", aligned_bytes)
    monkeypatch.setattr(tokenizer_alignment, "COMMON_SHARE", 0.2)
    rows = _rows()
    want, docs, highest = _brute_force(rows, files)
    found = tokenizer_alignment.align_tokenizers(spark.createDataFrame(rows, SCHEMA).repartition(3), *files)
    assert sorted((tuple(r) for r in found.documents.collect()), key=repr) == sorted(want, key=repr)
    assert {(r.a, r.b): (r.n_docs, r.best) for r in found.pairs.collect()} == {p: (n, n == highest[p[0]]) for p, n in docs.items()}


def test_groups_can_be_shortened_and_empty_tables_stay_empty(spark, files):
    texts = spark.createDataFrame([("a", "some text"), ("b", None)], "doc_id string, text string")
    whole, short = (tokenizer_alignment.align_tokenizers(texts, *files, **choice).documents.collect() for choice in ({}, {"groups": F.length("groups")}))
    assert {r.doc_id: int(r.groups) for r in short} == {r.doc_id: len(r.groups) for r in whole}
    assert {r.doc_id for r in whole if r.groups} == {"a"}
    assert tokenizer_alignment.align_tokenizers(texts.limit(0), *files).documents.count() == 0
