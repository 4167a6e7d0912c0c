"""The corpus operators against brute force, on small rows made up for the test."""

import hashlib
import os
import re
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from contrail.llm import (
    components, decontamination, license_scan, line_dedup, masked_lm, near_duplicates, quality_classifier,
    quality_rules, source_mix, token_files, url_filter)
from contrail.session import fresh_folder

WORD = re.compile("[^\x20\x09-\x0D]+")
PLAIN = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copy string, size string, score string"
PASSAGE = "the quick brown fox jumps over one lazy dog and then runs far away"


def _texts():
    rng = np.random.default_rng(5)
    vocabulary = ["alpha", "Beta", "gamma,", "délta", "of", "the", "The", "zeta's", "x"]
    prose = [" ".join(rng.choice(vocabulary, 80)) + ".\nA shared closing line.\n" for _ in range(12)]
    near = prose[0].replace("alpha", "alpha", 1) + " one more word"
    return [None, "", " \n\t ", "one", "one", "under the MIT License", *prose, prose[0], near, near + " and",
            "start " + PASSAGE + " end", PASSAGE, "word " * 30_000, "a  shared closing LINE. \nother line here", "<|endoftext|> B,c"]


@pytest.fixture(scope="module")
def rows():
    texts = _texts()
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", 0, "clash", "clash", "clash") for i, t in enumerate(texts)]
    return rows + [rows[8], (8, "another text with an id seen before", "en", "s1", 0, *["clash"] * 3), (None, texts[7], None, "s0", None, *["clash"] * 3)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


def _shingles(text, n):
    words = WORD.findall((text or "").translate(LOWER))
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


@pytest.mark.parametrize("words", [2, 5])
def test_near_duplicates_match_all_pairs(docs, rows, empty, words):
    parent = {r[0]: r[0] for r in rows if r[0] is not None}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    sets = [(r[0], _shingles(r[1], words)) for r in rows]
    for i, (a, one) in enumerate(sets):
        for b, two in sets[:i]:
            if a is not None and b is not None and one and two and 100 * len(one & two) >= 80 * len(one | two):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    want = [(a, len(s), None if a is None else root(a)) for a, s in sets]
    assert _sorted(near_duplicates.near_duplicate_groups(docs, words=words).collect()) == _sorted(want)
    assert near_duplicates.near_duplicate_groups(empty).count() == 0
    kept = near_duplicates.drop_near_duplicates(docs, words=words)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {w[2] for w in want}


def test_row_kept_of_a_repeated_id_does_not_depend_on_order(spark):
    rows = [(1, None), (1, "one text"), (1, "quite another text"), (2, "a third text here")]
    kept = [near_duplicates.drop_near_duplicates(spark.createDataFrame(r, "doc_id long, text string").coalesce(1)).collect()
            for r in (rows, rows[::-1])]
    assert _sorted(kept[0]) == _sorted(kept[1])
    assert sorted(r.doc_id for r in kept[0]) == [1, 2] and all(r.text for r in kept[0])


def test_column_names_of_the_operator_may_be_taken(spark):
    rows = spark.createDataFrame([(1, "some text", 7), (2, "some text", 8)], "doc_id long, text string, near_duplicate_id long")
    assert list(map(tuple, near_duplicates.drop_near_duplicates(rows).collect())) == [(1, "some text", 7)]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 99), (7, 7), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in components.connected_components(links).collect()}
    assert found == {i: 0 for i in range(41)} | {99: 99, 100: 99}


def test_joining_links_of_a_bucket_without_centre(spark):
    """Copies that resemble their neighbours only still form one component."""
    words = [f"w{i}" for i in range(160)]
    rows = [(i, " ".join(words[3 * i:3 * i + 100])) for i in range(20)]
    groups = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), words=2)
    assert {r.component_id for r in groups.collect()} == {0}


def test_benchmark_overlap_matches_brute_force(spark, docs, rows, empty):
    items = [(1, PASSAGE.upper()), (2, "one"), (3, ""), (4, None), (10, PASSAGE), (None, "never seen words")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    runs = defaultdict(set)
    for item, text in items:
        words = PLAIN.findall((text or "").translate(LOWER))
        for i in range(max(1, len(words) - 9) if words else 0):
            runs[tuple(words[i:i + 10])].add(str(item))
    want = []
    for r in rows:
        words, hit, found = PLAIN.findall((r[1] or "").translate(LOWER)), set(), set()
        for run, ids in runs.items():
            for i in range(len(words) - len(run) + 1):
                if tuple(words[i:i + len(run)]) == run:
                    hit |= set(range(i, i + len(run)))
                    found |= ids
        want.append((r[0], len(words), len(hit), sorted(found)))
    got = decontamination.benchmark_overlap(docs, benchmark).select("doc_id", "n_words", "n_hit", "items")
    assert _sorted(got.collect()) == _sorted(want)
    assert decontamination.benchmark_overlap(empty, benchmark).count() == 0
    assert decontamination.benchmark_overlap(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0
    clean = decontamination.drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == sum(w[2] == 0 for w in want)


def test_proximity_matches(spark):
    benchmark = spark.createDataFrame([(1, "red green blue")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "red very green blue"), (2, "red green blue"), (3, "blue")], "doc_id long, text string")
    found = {r.doc_id: (r.n_hit, r.n_near > 0) for r in decontamination.benchmark_overlap(docs, benchmark).collect()}
    assert found == {1: (0, True), 2: (3, False), 3: (0, False)}


def test_kept_lines_match_brute_force(docs, rows, empty):
    key = lambda line: line.strip(" \t\n\v\f\r").translate(LOWER)
    rank = lambda doc_id: 2**63 if doc_id is None else doc_id
    least = {}
    for r in rows:
        for line in (r[1] or "").split("\n"):
            least[key(line)] = min(rank(r[0]), least.get(key(line), 2**64))
    want = []
    for r in rows:
        lines = (r[1] or "").split("\n")
        kept = [line for line in lines if len(key(line)) < 10 or least[key(line)] == rank(r[0])]
        want.append((r[0], len(lines), len(lines) - len(kept), "\n".join(kept)))
    assert _sorted(line_dedup.drop_repeated_lines(docs).collect()) == _sorted(want)
    assert line_dedup.drop_repeated_lines(empty).count() == 0


def test_token_files_round_trip(spark, docs, rows, empty):
    from tokenizers import Tokenizer

    path = Path(os.environ["TOKENIZER_DIR"])
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        definition = (path / name).read_text(encoding="utf-8")
        folder = fresh_folder(spark, "token-files")
        token_files.write_token_files(docs, definition, folder)
        stored = token_files.read_token_files(spark, folder).orderBy("start").collect()
        encoder = Tokenizer.from_str(definition)
        want = [(r[0], tuple(encoder.encode(r[1] or "", add_special_tokens=False).ids) + (1,)) for r in rows]
        assert _sorted((r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in stored) == _sorted(want)
        assert [r.start for r in stored] == np.cumsum([0, *(r.n_tokens for r in stored[:-1])]).tolist()
        ids = [r.doc_id for r in stored if r.doc_id is not None]
        assert ids == sorted(ids)
    folder = fresh_folder(spark, "token-files")
    token_files.write_token_files(empty, definition, folder)
    assert token_files.read_token_files(spark, folder).count() == 0


def test_pieces_are_learned_once_per_process(monkeypatch):
    definition = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")
    texts = pa.array(["Some words, 12 of them", None, "some words"])
    first = [ids.tolist() for ids in token_files._process_encoder(definition).encode(texts)]
    again = token_files._process_encoder(definition)
    monkeypatch.setattr(again, "_learn", lambda *_: pytest.fail("learned again"))
    assert [ids.tolist() for ids in again.encode(texts)] == first


def test_packed_ranks_of_every_length():
    ranks = np.array([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1, 7], np.uint32)
    for count in range(len(ranks) + 1):
        assert (token_files.unpack(*token_files.pack(ranks[:count]), count) == ranks[:count]).all()


def test_mix_meets_its_targets(docs, rows, empty):
    mix = source_mix.mix_sources(docs, block_words=64)
    taken = mix.documents.collect()
    assert _sorted((r.doc_id, r.size) for r in taken) == _sorted((r[0], len(WORD.findall(r[1] or ""))) for r in rows)
    totals = Counter()
    for r in taken:
        assert 0 <= r.taken <= 2 * r.size
        totals[r.source_size, r.target] += r.taken
    assert all(abs(total - target) <= 0.5 for (_, target), total in totals.items())
    assert sum(target for _, target in totals) == pytest.approx(1.5 * sum(r.size for r in taken))
    assert _sorted(taken) == _sorted(source_mix.mix_sources(docs, block_words=64).documents.collect())
    traced = Counter()
    for slot in mix.schedule.collect():
        first, last = slot.block * 64, slot.block * 64 + slot.words
        inside = {(r.doc_id, r.start, r.source_no): min(last, r.start + r.size) - max(first, r.start) for r in taken
                  if r.size and r.source_no == slot.source_no and r.start < last and r.start + r.size > first}
        assert sum(inside.values()) == slot.words
        traced.update(inside)
    assert traced == Counter({(r.doc_id, r.start, r.source_no): r.taken for r in taken if r.taken})
    slots = [r.source_no for r in mix.schedule.orderBy("slot").collect()]
    main = Counter(slots).most_common(1)[0][0]
    half = slots[:len(slots) // 2].count(main) / slots.count(main)
    assert abs(half - 0.5) < 0.05
    assert source_mix.mix_sources(empty).documents.count() == 0
    assert source_mix.mixed_documents(docs).columns == docs.columns


def test_url_verdicts(spark):
    rules = (url_filter.Rule("allow", "org"), url_filter.Rule("block", "bad.org", "/x"))
    urls = [None, "", "no scheme", "HTTP://Sub.BAD.org/x1?q#f", "http://bad.org/y", "http://notbad.org/x", "http://bad.org?x", "http://a.net/p?q=1"]
    found = {r.page_id: r for r in url_filter.judge_urls(
        spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()}
    assert [found[i].rule for i in range(8)] == [None, None, None, "bad.org/x", "org/", "org/", None, None]
    assert (found[3].host, found[3].path, found[3].verdict) == ("sub.bad.org", "/x1", "block")
    assert found[0].host == found[2].path == "" and all(r.verdict in ("allow", "block") for r in found.values())
    assert url_filter.judge_urls(spark.createDataFrame([(1, "x")], "page_id long, url string"), rules).first().verdict == "allow"


def test_url_model_learns_the_shape_of_urls(spark):
    rows = [(f"http://site{i}.net/{'a/' * (i % 2 * 5)}{i}", "block" if i % 2 else "allow") for i in range(200)]
    host, path = url_filter.host_and_path(url_filter.F.col("url"))
    urls = spark.createDataFrame(rows, "url string, verdict string").select("url", "verdict", host.alias("host"), path.alias("path"))
    scored = url_filter.fit_url_model(urls.limit(150)).score(urls).collect()
    assert sum((r.block_score > 0.5) == (r.verdict == "block") for r in scored) > 190


def test_quality_model_on_held_out_texts(spark, docs, empty):
    rng = np.random.default_rng(1)
    word = lambda: "".join(rng.choice(list("abcdefgh"), 5))
    texts = [" ".join(word() + ("$$" if i % 4 == 0 else "") for _ in range(60)) for i in range(200)]
    labels = [int(i % 4 != 0) for i in range(200)]
    model = quality_classifier.fit_quality_model(texts[:150], labels[:150])
    assert ((model.probabilities(texts[150:]) >= 0.5) == labels[150:]).mean() > 0.95
    scores = [r.score for r in quality_classifier.score_quality(docs, model).collect()]
    assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores)
    assert quality_classifier.keep_good_documents(empty, model).count() == 0
    none = quality_classifier.train_quality_model(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert none.probabilities(["", "text"]).tolist() == [0.5, 0.5]


def test_licence_places_match_brute_force(docs, rows, empty):
    phrases = (license_scan.Template("mit", "under the mit license", exact=True), license_scan.Template("w", "word word word", exact=True))
    want = []
    for r in rows:
        words = PLAIN.findall((r[1] or "").translate(LOWER))
        at = [(i, p.label) for p in phrases for i in range(len(words)) if words[i:i + len(p.text.split())] == p.text.split()]
        places = [i for i, _ in at]
        want.append((r[0], len(words), len(at), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in at}))))
    got = license_scan.scan_licences(docs, phrases).select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")
    assert _sorted(got.collect()) == _sorted(want)
    assert license_scan.scan_licences(empty, phrases).count() == 0


def test_altered_licence_text_is_found(spark):
    notice = license_scan.NOTICES[0].text
    rows = [(1, "intro words " + notice.replace("free of charge", "free of any charge")), (2, notice[:60])]
    found = {r.doc_id: r.labels for r in license_scan.scan_licences(spark.createDataFrame(rows, "doc_id long, text string"), ()).collect()}
    assert found == {1: "mit", 2: ""}


def test_measures_match_brute_force(docs, rows, empty):
    want = []
    for r in rows:
        text, covered, seen, repeated = r[1] or "", set(), set(), 0
        words = WORD.findall(text)
        runs = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
        for i in range(len(words) - 2):
            if runs[tuple(words[i:i + 3])] > 1:
                covered |= {i, i + 1, i + 2}
        for line in text.split("\n"):
            if WORD.search(line):
                repeated += line in seen
                seen.add(line)
        want.append((r[0], len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered)))
    got = quality_rules.judge_documents(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert _sorted(got.collect()) == _sorted(want)
    assert quality_rules.judge_documents(empty).count() == 0


def test_line_cleaning(spark):
    good = " ".join(f"word{i}" for i in range(60)) + "."
    bad = " | ".join(f"Menu{i}" for i in range(80))
    docs = spark.createDataFrame([(1, good + "\nHome | News | About | Help\nAll rights reserved."), (2, good + "\n" + bad)], "doc_id long, text string")
    assert [(r.doc_id, r.text) for r in quality_rules.clean_documents(docs).collect()] == [(1, good)]


def test_masked_model_beats_word_frequencies(spark, docs, empty):
    rng = np.random.default_rng(2)
    languages = [[f"{p}{i}" for i in range(50)] for p in "ab"]
    rows = [(i, " ".join(rng.choice(languages[i % 2], 300))) for i in range(200)]
    corpus = spark.createDataFrame(rows, "doc_id long, text string")
    untrained, trained = (masked_lm.train_masked_model(corpus, rounds=r) for r in (0, 3))
    mean = lambda model: masked_lm.score_documents(corpus, model).agg({"score": "avg"}).first()[0]
    assert mean(trained) > mean(untrained) + 0.3
    scored = masked_lm.score_documents(docs, trained).collect()
    assert all((r.score is None) == (r.n_words == 0) for r in scored) and len(scored) == docs.count()
    assert masked_lm.score_documents(empty, masked_lm.train_masked_model(empty)).count() == 0


def test_training_reaches_every_place_of_short_texts(spark):
    rows = [(i, f"one two three four five {'a x' if i % 2 else 'b y'} end") for i in range(8000)]
    corpus = spark.createDataFrame(rows, "doc_id long, text string")
    untrained, trained = (masked_lm.score_documents(corpus, m).agg({"score": "avg"}).first()[0] for m in (
        masked_lm.train_masked_model(corpus, rounds=0), masked_lm.train_masked_model(corpus)))
    assert trained > untrained + 1


def test_every_word_is_scored_by_its_own_frequency(spark):
    rng = np.random.default_rng(3)
    times = {f"w{i}": 40 for i in range(masked_lm.OWN_IDS)} | {f"m{i}": 20 for i in range(800)} | {f"r{i}": 1 for i in range(4000)}
    words = rng.permutation(np.repeat(list(times), list(times.values())))
    corpus = spark.createDataFrame([(i, " ".join(part)) for i, part in enumerate(np.array_split(words, 50))], "doc_id long, text string")
    model = masked_lm.train_masked_model(corpus, rounds=0)
    asked = ["w5", "m5", "r5", "never-seen", "r5 m5 m5", None]
    texts = spark.createDataFrame([(7, t) for t in asked], "doc_id long, text string")
    got = sorted((r.log_likelihood for r in masked_lm.score_documents(texts, model).collect()), reverse=True)
    log = [np.log(n / len(words)) for n in (40, 20, 1, 0.5)]
    assert got == pytest.approx([0, *log, log[2] + 2 * log[1]], abs=0.05)


def test_documents_that_share_a_hash_stay_apart(spark, monkeypatch):
    rows = [(i, f"a line that all texts share\nbut line {i} is its own" + "\nmore" * i, f"s{i % 2}") for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    lines, mixed = line_dedup.drop_repeated_lines(docs), source_mix.mixed_documents(docs, share=2.0)
    want = [(i, 2 + i, int(i > 0), text if i == 0 else text.split("\n", 1)[1]) for i, text, _ in rows]
    assert _sorted(lines.collect()) == _sorted(want)
    assert _sorted(mixed.collect()) == _sorted(rows * 2)
    monkeypatch.setattr(F, "xxhash64", lambda *columns: F.lit(1).cast("long"))
    assert _sorted(line_dedup.drop_repeated_lines(docs).collect()) == _sorted(want)
    assert _sorted(source_mix.mixed_documents(docs, share=2.0).collect()) == _sorted(rows * 2)


def test_hashes_of_equal_lines_are_equal():
    assert line_dedup.line_key(b"  A Shared Line\t") == b"a shared line"
    assert line_dedup.line_key("éééééééé".encode()) is None
    assert hashlib.sha256(b"").hexdigest().startswith("e3b0")
