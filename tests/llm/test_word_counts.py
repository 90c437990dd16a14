"""Licence scan, importance resampling and source comparison against brute-force versions.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from genetally.llm import importance_resampling, licences, source_divergence

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
WORDS = "The of and river stone Cloud paper green quiet window Café north signal straße copper".split()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def prose(seed: int, size: int) -> str:
    rng = random.Random(seed)
    return "".join(rng.choice(WORDS) + rng.choice([" ", " ", ", ", ".\n", "-", "  ", " ", "s "]) for _ in range(size))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(4)
    langs, sources = ["en", "de", None], ["a", "b", "c", None]
    found = [(n, prose(n, rng.randrange(1, 90)), rng.choice(langs), rng.choice(sources)) for n in range(150)]
    odd = [None, "", " \n\t", "...", "x" * 40_000, "w" * 70 + " and " + "v" * 90 + "\x00the", "a.b,c;" * 3000, found[0][1], found[0][1], "Licensed under the Apache License"]
    return found + [(200 + n, text, "en", "a") for n, text in enumerate(odd)] + [(300, "lonely words", "fr", "z"), (301, None, "fr", "y")]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame([(*row, "clash", 1) for row in rows], "doc_id long, text string, lang string, source string, term string, n_words int")


def test_notices_are_found_wherever_their_words_stand_together(spark, rows):
    notices = ["GNU General\nPublic-License", "the MIT  License.", "apache license apache LICENSE", "CC BY-NC 4.0", "xmit license", "mit licenses", "cc.by", "gnu general public"]
    rng = random.Random(1)
    texts = {n: " ".join(rng.sample(notices, rng.randrange(4)) + [text or ""]) + rng.choice(["", " mit", " MIT license"]) for n, text, *_ in rows}
    texts |= {900: None, 901: ""}
    found = licences.find_licences(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), licences.NOTICES).collect()
    want = {}
    for n, text in texts.items():
        words = words_of(text)
        places = {(label, at) for phrase, label in licences.NOTICES.items() for at in range(len(words)) if words[at:at + len(phrase.split())] == phrase.split()}
        want[n] = (len(words), places, sorted({label for label, _ in places}))
    assert {r.doc_id: (r.n_words, {(p.label, p.word) for p in r.places}, r["labels"]) for r in found} == want
    assert all(len(r.places) == len(want[r.doc_id][1]) for r in found)


@pytest.mark.parametrize("expression, labels, strictness", [
    ("MIT", {"mit"}, 0.1),
    ("Apache-2.0 OR GPL-2.0-only", {"apache", "gpl"}, 0.2),
    ("Apache-2.0 AND GPL-2.0-only", {"apache", "gpl"}, 0.8),
    ("MIT OR Apache-2.0 AND GPL-3.0+", {"mit", "apache", "gpl"}, 0.1),
    ("(MIT OR Apache-2.0) AND GPL-3.0+", {"mit", "apache", "gpl"}, 0.8),
    ("GPL-2.0-only WITH Classpath-exception-2.0 AND MIT", {"gpl", "mit"}, 0.4),
    ("mit and (gpl-2.0 or (lgpl-2.1 and bsd-3-clause)) */", {"mit", "gpl", "lgpl", "bsd"}, 0.5),
    ("MIT for all of these files", {"mit"}, 0.1),
    ("MIT AND (", {"mit"}, 0.1),
    ("(MIT AND GPL-2.0", {"mit", "gpl"}, 0.8),
    ("MIT) OR GPL-2.0", {"mit"}, 0.1),
    ("LicenseRef-own", {"licenseref-own"}, 0.5),
    ("AND MIT", set(), 0.0),
    ("", set(), 0.0),
])
def test_licence_expressions(expression, labels, strictness):
    found = licences.evaluate(expression)
    assert found[0] == labels and math.isclose(found[1], strictness)


def test_tagged_expressions_are_read_from_the_text(spark):
    texts = ["// SPDX-License-Identifier: (MIT OR GPL-2.0-only)\ncode é\n# spdx-license-identifier:BSD-3-Clause", "an SPDX license identifier is a tag", "SPDX-License-Identifier:"]
    found = {r.doc_id: r for r in licences.find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()}
    assert found[0].expressions == ["(MIT OR GPL-2.0-only)", "BSD-3-Clause"] and found[0]["labels"] == ["bsd", "gpl", "mit"] and found[0].strictness == 0.1
    assert found[1].expressions == found[2].expressions == [] and found[1].strictness == 0


def resampled(rows, target, run, buckets, least, percent, seed):
    def features(text):
        words = words_of(text)
        return [zlib.crc32(" ".join(words[at:at + size]).encode()) % buckets for size in range(1, run + 1) for at in range(len(words) - size + 1)]

    corpus, aim = Counter(), Counter()
    for _, text, *_ in rows:
        corpus.update(features(text))
    for text in target:
        aim.update(features(text))
    all_corpus, all_aim = sum(corpus.values()), sum(aim.values())
    gain = lambda b: math.floor(1000 * math.log((aim[b] + 1) * (all_corpus + buckets) / ((corpus[b] + 1) * (all_aim + buckets))))
    found, eligible = {}, []
    for n, text, *_ in rows:
        own = features(text)
        weight = sum(map(gain, own)) // len(own) if own else 0
        noise = int(hashlib.sha256(f"{seed}:{n}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((noise + 0.5) / 4294967296)))
        found[n] = [len(own), weight, score, None]
        if len(words_of(text)) >= least:
            eligible.append((-score, n))
    for place, (_, n) in enumerate(sorted(eligible)[:percent * len(eligible) // 100], 1):
        found[n][3] = place
    return found


@pytest.mark.parametrize("run, buckets, percent", [(1, 10_000, 10), (3, 500, 60)])
def test_resampling_draws_what_single_counts_give(spark, documents, rows, run, buckets, percent):
    target = [prose(7, 200), "north signal copper", None, "", "z" * 100]
    found = importance_resampling.resample(documents, spark.createDataFrame([(t,) for t in target], "text string"), run, buckets, 20, percent, 2024).collect()
    assert {r.doc_id: [r.n_features, r.weight, r.score, r.rank] for r in found} == resampled(rows, target, run, buckets, 20, percent, 2024)


def test_ranks_follow_the_order_over_many_parts(spark):
    numbers = spark.range(5000, numPartitions=13).selectExpr("id", "id * 7919 % 97 as key")
    found = {r.id: r.place for r in importance_resampling.ranked(numbers, "key", "id").collect()}
    assert found == {n: place for place, (_, n) in enumerate(sorted((n * 7919 % 97, n) for n in range(5000)), 1)}


def compared(rows, least, top):
    terms_of = lambda text: re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    held, counts, groups = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source in rows:
        group = (lang or "", source or "")
        groups.add(group)
        held[group[0]].update(set(terms_of(text)))
        counts[group].update(terms_of(text))
    found = set()
    for lang in {lang for lang, _ in groups}:
        kept = [t for t, n in held[lang].items() if n >= least]
        own = {s: [counts[lang, s][t] for t in kept] for l, s in groups if l == lang}
        share = lambda count: [1 + 1_000_000_000 * (n + 5) // (sum(count) + 5 * len(kept)) for n in count]
        whole, shares = share([sum(c) for c in zip(*own.values())]), {s: share(c) for s, c in own.items()}
        for source, mine in shares.items():
            pairs = [(-sum(abs(p - q) for p, q in zip(mine, other)), s.encode()) for s, other in shares.items() if s != source]
            marks = [(q - p, t.encode()) for t, n, p, q in zip(kept, own[source], mine, whole) if n and p > q]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(marks)[:top])):
                found |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)}
    return found


@pytest.mark.parametrize("least, top", [(30, 50), (12, 3), (1, 50)])
def test_source_comparison_equals_single_counts(documents, rows, least, top, monkeypatch):
    monkeypatch.setattr(source_divergence, "_BLOCK_TERMS", 7)
    monkeypatch.setattr(source_divergence, "_BLOCK_BYTES", 5000)
    found = source_divergence.compare_sources(documents, least, top).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == compared(rows, least, top)


def test_term_counts_are_shuffled_once(documents, capsys):
    source_divergence.term_counts(documents).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1


def test_empty_tables(documents):
    none = documents.where("false")
    assert licences.find_licences(none).count() == 0
    assert importance_resampling.resample(none, none).count() == 0
    assert importance_resampling.resample(documents, none).where("rank > 0").count() > 0
    assert source_divergence.compare_sources(none).count() == 0


def test_joined_checksums():
    parts = [b"", b"a", b"some words", b"x" * 300]
    first, second = np.array([[zlib.crc32(a), zlib.crc32(b)] for a in parts for b in parts], dtype=np.uint32).T
    found = importance_resampling.followed_by(first, second, np.array([len(b) for _ in parts for b in parts]))
    assert found.tolist() == [zlib.crc32(a + b) for a in parts for b in parts]
