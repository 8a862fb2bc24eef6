"""Operators on texts against plain versions, on small made-up texts with odd rows among them."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from poststream.llm import byte_pairs, license_scan, quality_rules, repeated_passages, simhash, suffix_dedup

SCHEMA = "doc_id long, text string, lang string, n_words long, text_hash string, starts int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts() -> list[str | None]:
    """Invented words; some texts copy others whole, in part, or with a word changed."""
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdeéß漢😀", k=rng.randint(1, 6))) for _ in range(400)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    base = [text(rng.randint(30, 300)) for _ in range(12)]
    passage = text(70)
    changed = base[0].split()
    changed[5] = "changed"
    return [
        *base,
        None,
        "",
        " \t\n\x0b",
        "one",
        "Two words",
        base[3],
        base[3].upper(),
        " ".join(changed),
        base[1] + "\n" + passage,
        passage + " " + base[2][:400],
        "x " * 300,
        "ab" * 2000,
        base[4] + "\x1c\xa0" + base[5],
        text(4000),
        "",
    ]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, t, None, i, "x", 1) for i, t in texts.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_tokens_are_those_of_the_library_and_decode_to_the_text(documents, empty, texts):
    ranks = byte_pairs.read_ranks()
    coder = byte_pairs.encoding(ranks)
    rows = byte_pairs.token_digests(documents, ranks).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        ids = np.array(coder.encode_ordinary(text), "<u4")
        assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert byte_pairs.token_digests(empty, ranks).count() == 0


@pytest.mark.parametrize("text", ["it's 12 'll\x1c  a" * 5000, "ab1" * 30000, "\n \n" * 20000, "word " * 20000, "<|endoftext|>" * 4000])
def test_long_texts_are_cut_only_between_tokens(text):
    coder = byte_pairs.encoding(byte_pairs.read_ranks())
    assert np.concatenate(list(byte_pairs.token_ids(coder, text))).tolist() == coder.encode_ordinary(text)


def test_very_long_blank_runs_decode_again():
    coder = byte_pairs.encoding(byte_pairs.read_ranks())
    for text in (" " * 300_000 + "x", "x" + "\n" * 300_000, "a" + "\x85" * 5000 + "　 b"):
        ids = np.concatenate(list(byte_pairs.token_ids(coder, text))).tolist()
        assert coder.decode_bytes(ids) == text.encode()


def test_fingerprints_and_groups(documents, empty, texts):
    def plain(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: plain(t) for i, t in texts.items()}
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
    rows = simhash.near_duplicates(documents).collect()
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in rows} == {i: (prints[i], group[i]) for i in prints}
    assert simhash.near_duplicates(empty).count() == 0


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_links_join_exactly_the_near_fingerprints(spark, distance):
    from poststream.llm.components import connected_components

    rng = random.Random(distance)
    start = rng.getrandbits(64)
    crowd = {start ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for _ in range(250)}
    values = sorted(v - 2**64 if v >> 63 else v for v in crowd | {rng.getrandbits(64) for _ in range(50)})
    near = lambda a, b: ((a ^ b) % 2**64).bit_count() <= distance
    label = {v: v for v in values}
    while (lower := {v: min(label[w] for w in values if near(v, w)) for v in values}) != label:
        label = lower
    frame = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    for found in (simhash.links(frame, distance), simhash.links_through_values(frame, distance)):
        rows = connected_components(found).collect()
        root = {r.node: r.root for r in rows}
        groups = lambda of: {frozenset(v for v in values if of(v) == k) for k in map(of, values)}
        assert groups(lambda v: root.get(v, v)) == groups(label.get)


def test_passages_of_earlier_documents_are_removed(documents, empty, texts):
    words = {i: (t or "").encode().split() for i, t in texts.items()}
    first = {}
    for i, own in words.items():
        for k in range(len(own) - 49):
            first.setdefault(tuple(own[k : k + 50]), i)
    rows = {r.doc_id: r for r in repeated_passages.without_repeats(documents).collect()}
    assert rows.keys() == texts.keys()
    for i, own in words.items():
        gone = {k + j for k in range(len(own) - 49) if first[tuple(own[k : k + 50])] < i for j in range(50)}
        kept = b" ".join(w for k, w in enumerate(own) if k not in gone).decode()
        assert (rows[i].n_words, rows[i].n_removed, rows[i].kept) == (len(own), len(gone), kept)
    assert repeated_passages.without_repeats(empty).count() == 0


@pytest.mark.parametrize("crowded", [0, suffix_dedup.CROWDED])
def test_repeated_byte_strings_are_removed(documents, empty, texts, crowded, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "CROWDED", crowded)
    data = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(t[k : k + 200] for t in data.values() for k in range(len(t) - 199))
    rows = {r.doc_id: r for r in suffix_dedup.without_repeated_bytes(documents).collect()}
    for i, text in data.items():
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - 199):
            if seen[text[k : k + 200]] > 1:
                gone[k : k + 200] = True
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        kept = bytes(b for b, g in zip(text, gone, strict=True) if not g)
        assert (rows[i].n_bytes, rows[i].n_removed, rows[i].n_spans, bytes(rows[i].kept)) == (len(text), gone.sum(), spans, kept)
    assert suffix_dedup.without_repeated_bytes(empty).count() == 0


def test_quality_measures(documents, empty, texts):
    labeller = quality_rules.fit([], [])
    rows = {r.doc_id: r for r in quality_rules.assess(documents, labeller).collect()}
    for i, text in texts.items():
        words = WORD.findall(text or "")
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        often = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(8)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        row = rows[i]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected
        assert not (row.base_failed and row.kept)
        assert row.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
    assert quality_rules.assess(empty, labeller).count() == 0


def test_labeller_holds_on_unseen_documents(spark, data_root):
    root = f"{data_root}/sf0.1"
    documents, labels = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "labels"))
    labeller = quality_rules.fit_labeller(documents.where("doc_id % 2 = 0"), labels)
    judged = quality_rules.assess(documents.where("doc_id % 2 = 1"), labeller).join(labels, "doc_id").where("not base_failed")
    right, total = judged.selectExpr("count_if(kept = (quality = 1))", "count(*)").first()
    assert right / total > 0.95


def test_license_phrases_and_notices(spark, empty):
    cases = {
        0: ("All rights reserved. CC-BY cc by!", (7, 3, 0, 5, "cc-by,reserved", "cc-by,reserved")),
        1: ("x\nReleased under the MIT License.\ny", (7, 0, None, None, "", "mit")),
        2: ("Released under\nthe MIT License.", (5, 0, None, None, "", "mit")),
        3: ("GNU General  Public\nLicense, écc by", (6, 1, 1, 1, "gpl", "gpl")),
        4: (None, (0, 0, None, None, "", "")),
        5: ("", (0, 0, None, None, "", "")),
        6: ("accc by all rights reservedly", (5, 0, None, None, "", "")),
    }
    frame = spark.createDataFrame([(i, text) for i, (text, _) in cases.items()], "doc_id long, text string")
    places = {r.doc_id: r for r in license_scan.phrase_places(frame).collect()}
    notices = {i: {r.label for r in license_scan.similar_blocks(frame).where(f"doc_id = {i}").collect()} for i in (0, 1, 2)}
    for i, (_, expected) in cases.items():
        row = places[i]
        assert (row.n_words, row.n_base, row.first_word, row.last_word, ",".join(row.base_labels)) == expected[:5]
    assert notices == {0: set(), 1: {"mit"}, 2: {"mit"}}
    assert license_scan.similar_blocks(empty).count() == 0


def test_notices_wrapped_over_lines_are_found(spark):
    cases = {
        "bsd": "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that",
        "gpl": "This program is free software: you can redistribute it and/or modify\r\nit under the terms of the GNU General Public License as published",
        "mit": "é 漢 😀 Permission is\nhereby granted, free\n *\n * of charge, to any\n * person obtaining\na copy of this\nsoftware and",
        "": "the license of the\n" + "word " * 40 + "\nreleased under mit",
    }
    frame = spark.createDataFrame(list(enumerate(cases.values())), "doc_id long, text string")
    rows = license_scan.similar_blocks(frame).select("doc_id", "label", "line", "containment").distinct().collect()
    assert {(r.doc_id, r.label) for r in rows} == {(0, "bsd"), (1, "gpl"), (2, "mit")}
    assert all(max(r.containment for r in rows if r.doc_id == i) == 1 for i in range(3))


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("Released under the Apache License.", {"apache"}),
        ("Released under the BSD license", {"bsd"}),
        ("Licensed under CC BY 4.0", {"cc-by"}),
        ("Licensed under CC BY-SA 4.0", {"cc-by-sa"}),
        ("Licensed under CC BY-NC 4.0", {"cc-by-nc"}),
        ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License", {"cc-by-sa"}),
        ("Released under the MIT\n# License", {"mit"}),
        ("released under the license", set()),
    ],
)
def test_notices_of_one_license_are_not_anothers(spark, text, labels):
    frame = spark.createDataFrame([(1, text), (1, text), (None, None)], "doc_id long, text string")
    assert {r.label for r in license_scan.similar_blocks(frame).collect()} == labels


def test_similar_blocks_against_every_line_and_notice(spark):
    rng = random.Random(11)
    words = sorted({word for _, notice, _ in license_scan.NOTICES for word in notice.split()}) + ["other", "é"]
    lines = []
    for _ in range(400):
        own = rng.choice(license_scan.NOTICES)[1].split()
        for _ in range(rng.randint(0, 4)):
            own[rng.randrange(len(own))] = rng.choice(words)
        lines.append(" ".join(own))
    frame = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string").repartition(3)
    expected = set()
    for i, line in enumerate(lines):
        for number, (_, notice, name) in enumerate(license_scan.NOTICES):
            wanted = set(notice.split())
            if f" {name} " in f" {line} " and len(wanted & set(line.split())) >= license_scan.THRESHOLD * len(wanted):
                expected.add((i, number))
    assert len(expected) > 100
    assert {(r.doc_id, r.notice) for r in license_scan.similar_blocks(frame).collect()} == expected


def test_phrase_counts_without_ansi_mode(spark):
    frame = spark.createDataFrame([(1, "no phrase"), (2, "cc by")], "doc_id long, text string")
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            assert {r.doc_id: r.n_base for r in license_scan.phrase_places(frame).collect()} == {1: 0, 2: 1}
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
