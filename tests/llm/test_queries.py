"""The queries over stored tables, with their rules, thresholds and digests, against brute force.

All texts, labels and addresses are made up for the test.
"""

import os
import re
import tempfile
import zlib
from collections import Counter, defaultdict
from hashlib import sha256
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from contrail.llm import queries, tokenizer_alignment

WORD = re.compile("[^\x20\x09-\x0D]+")
PLAIN = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PASSAGE = "seven small boats left the quiet harbour before the first light came over hills"
PAGES = ["https://a.example.org/es/x", "https://example.org/en/12", "http://Example.org/en/2", "http://x.com/fr/?a", "http://x.com/de/a", "http://x.com/df/", "ftp", None]


def _texts():
    rng = np.random.default_rng(12)
    words = [f"{a}{b}{c}" for a in ("ka", "lo", "mi", "nu") for b in ("ra", "se", "ti") for c in ("", "n", "s")]
    texts = []
    for i in range(160):
        junk = "$#| " if i % 4 == 0 else ""
        lines = [" ".join(junk + w for w in rng.choice(words, 30)) + "." for _ in range(int(rng.integers(1, 5)))]
        texts.append("\n".join([*lines, "This closing line is shared."] if i % 3 else lines))
    texts += [texts[5], texts[5] + " more", f"{texts[6]} {PASSAGE}", "same word " * 40, "under the MIT license", "", None]
    return texts


@pytest.fixture(scope="module")
def rows():
    return [(i, t, "en", None if i % 11 == 0 else f"s{i % 4}") for i, t in enumerate(_texts())]


@pytest.fixture(scope="module")
def folder(spark, rows):
    base = tempfile.mkdtemp(prefix="corpus-")
    tables = {"documents": (rows, "doc_id long, text string, lang string, source string"),
              "labels": ([(i, int(i % 4 != 0)) for i in range(160)], "doc_id long, quality int"),
              "benchmark": ([(3, PASSAGE), (10, PASSAGE + " and more"), (4, "never seen")], "item_id long, text string"),
              "pages": (list(enumerate(PAGES)), "page_id long, url string")}
    for name, (content, schema) in tables.items():
        spark.createDataFrame(content, schema).coalesce(2).write.parquet(f"{base}/{name}.parquet")
    return base


def _by_id(query, spark, folder):
    found = {r[0]: r for r in query(spark, folder).collect()}
    return [found[i] for i in sorted(found)]


def _lower(text):
    return (text or "").translate({i: i + 32 for i in range(65, 91)})


def test_quality_scores(spark, folder, rows):
    found = _by_id(queries.quality_scores, spark, folder)
    assert [r.held_out for r in found] == [zlib.crc32(str(i).encode()) % 5 == 0 for i, *_ in rows]
    assert all(r.predicted == int(r.score >= 0.3) and 0 <= r.score <= 1 for r in found)
    unseen = [r.predicted == int(r.doc_id % 4 != 0) for r in found[:160] if r.held_out]
    assert sum(unseen) > 0.9 * len(unseen)
    learned = {r.doc_id for r in queries.training_labels(spark, folder).collect()}
    assert learned == {r.doc_id for r in found[:160] if not r.held_out}


def test_deduplicated_lines(spark, folder, rows):
    key, least, want = lambda line: _lower(line.strip(" \t\n\v\f\r")), {}, []
    for i, text, *_ in rows:
        for line in (text or "").split("\n"):
            least.setdefault(key(line), i)
    for i, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key(line)) < 10 or least[key(line)] == i]
        want.append((i, len(lines), len(lines) - len(kept), sha256("\n".join(kept).encode()).hexdigest()))
    assert list(map(tuple, _by_id(queries.deduplicated_lines, spark, folder))) == want


def test_cleaning_verdicts_and_licences(spark, folder, rows):
    found = _by_id(queries.cleaning_verdicts, spark, folder)
    failed = []
    for _, text, *_ in rows:
        words = WORD.findall(text or "")
        runs, covered = Counter(zip(words, words[1:], words[2:])), set()
        for i in range(len(words) - 2):
            if runs[tuple(words[i:i + 3])] > 1:
                covered |= {i, i + 1, i + 2}
        failed.append(len(words) < 50 or 100 * len(covered) > 50 * len(words))
    assert [r.base_failed for r in found] == failed
    assert not any(r.kept for r in found if r.base_failed) and any(r.kept for r in found)
    assert {r.base_labels for r in queries.licence_labels(spark, folder).collect()} == {"", "mit"}


def test_source_mix_words(spark, folder, rows):
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(WORD.findall(text or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    target, left, rest = {}, 1.5 * sum(sizes.values()), set(sizes)
    while over := {s for s in rest if left * weight[s] / sum(weight[r] for r in rest) > 2 * sizes[s]}:
        target |= {s: 2 * sizes[s] for s in over}
        left, rest = left - sum(2 * sizes[s] for s in over), rest - over
    target |= {s: left * weight[s] / sum(weight[r] for r in rest) for s in rest}
    taken = Counter()
    for r, (_, text, _, source) in zip(_by_id(queries.source_mix_words, spark, folder), rows):
        assert (r.size, r.source_size) == (len(WORD.findall(text or "")), sizes[source])
        assert r.target == pytest.approx(target[source]) and r.taken <= 2 * r.size
        taken[source] += r.taken
    assert all(abs(taken[s] - target[s]) <= 1 for s in sizes)


def test_token_digests(spark, folder, rows):
    encoder = Tokenizer.from_str(queries.word_tokenizer())
    ids = [encoder.encode(text or "", add_special_tokens=False).ids for _, text, *_ in rows]
    digest = lambda tokens: zlib.crc32(np.array(tokens, "<u4").tobytes())
    starts = np.cumsum([0, *(len(i) + 1 for i in ids)])
    assert [tuple(r)[:4] for r in _by_id(queries.token_file_digests, spark, folder)] == [
        (n, starts[n], len(i) + 1, digest([*i, 1])) for n, i in enumerate(ids)]
    packed = _by_id(queries.packed_documents, spark, folder)
    assert [tuple(r)[:5] for r in packed] == [(n, 0, 0, len(i) + 1, digest([*i, 0])) for n, i in enumerate(ids)]
    held = Counter()
    for r in packed:
        held[r.sequence_id] += r.length
    assert max(held.values()) <= 2048 and len(held) <= sum(held.values()) // 2048 + 2


def test_url_verdicts(spark, folder):
    found = _by_id(queries.url_verdicts, spark, folder)
    assert [(r.rule, r.verdict) for r in found[:5]] == [
        ("example.org/es/", "block"), ("example.org/en/1", "block"), ("org/", "allow"), ("com/fr/", "allow"), ("com/de/", "block")]
    assert [r.rule for r in found[5:]] == [None] * 3 and {r.verdict for r in found} == {"allow", "block"}


def test_near_duplicates_and_contamination(spark, folder, rows):
    sets = [set(zip(w, w[1:])) or {tuple(w)} - {()} for _, text, *_ in rows for w in [WORD.findall(_lower(text))]]
    least = list(range(len(rows)))
    for _ in range(3):
        for i, one in enumerate(sets):
            for j in range(i):
                if one and 100 * len(one & sets[j]) >= 80 * len(one | sets[j]):
                    least[i] = least[j] = min(least[i], least[j])
    assert [tuple(r)[:4] for r in _by_id(queries.near_duplicate_documents, spark, folder)] == [
        (i, len(s), least[i], least[i] == i) for i, s in enumerate(sets)]
    digest = lambda items: sha256(",".join(items).encode()).hexdigest()
    for r, (_, text, *_) in zip(_by_id(queries.contaminated_documents, spark, folder), rows):
        hit = PASSAGE in (text or "")
        assert tuple(r)[1:6] == (len(PLAIN.findall(_lower(text))), 14 * hit, 2 * hit, digest(["10", "3"] if hit else []), hit)


def test_terms_and_token_alignment(spark, folder, rows):
    terms, docs = defaultdict(set), Counter()
    for r in queries.source_term_divergence(spark, folder).collect():
        terms[r.part].add(r.item)
        assert r.part == "pair" or r.rank <= 50
    for _, text, *_ in rows:
        docs.update(set(re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", _lower(text))))
    assert terms["pair"] == {"", "s0", "s1", "s2", "s3"} and all(docs[t] >= 30 for t in terms["term"])
    tokenizers = Path(os.environ["TOKENIZER_DIR"])
    whole = tokenizer_alignment.align_tokenizers(
        spark.read.parquet(f"{folder}/documents.parquet"), (tokenizers / "byte_bpe_50k.json").read_text(encoding="utf-8"),
        (tokenizers / "piece_bpe_32k.model").read_bytes()).documents
    want = {r.doc_id: sha256(r.groups.encode()).hexdigest() if r.groups else "" for r in whole.collect()}
    assert {r.doc_id: r.groups_sha256 for r in queries.token_alignment(spark, folder).collect()} == want


def test_whole_pipeline(spark, folder, rows):
    found = corpus_pipeline.run(spark, folder).collect()
    kept = {r.doc_id for r in found}
    junk = [i for i in range(160) if i % 4 == 0]
    assert len(kept & set(junk)) < 0.1 * len(junk)
    assert len(kept & {5, 160, 161}) == 1 and 162 not in kept
    assert len(kept & set(range(160))) > 0.8 * 120
    assert sorted(r.start for r in found) == np.cumsum([0, *(r.n_tokens for r in sorted(found, key=lambda r: r.start))])[:-1].tolist()
    assert len(found) > len(kept)
