"""Corpus operators against brute-force versions on small texts, all made up for the tests."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from genetally.llm import (decontamination, language_id, masked_scoring, near_duplicates, secrets, site_lines,
                           spot_signatures, token_files, toxicity, tree_bpe)
from genetally.llm.words import WHITE_SPACE, word_hashes

WORDS = "the of and river stone cloud paper green quiet window north signal copper garden winter engine".split()
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def prose(seed: int, size: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", "ing"]) for _ in range(size))


def edited(text: str, seed: int, changes: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for at in rng.sample(range(len(words)), changes):
        words[at] = f"new{rng.randrange(99)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    base = [prose(n, 60) for n in range(12)]
    near = [edited(base[n % 4], n, 1 + n % 6) for n in range(24)]
    return [*base, *near, base[0], base[0].upper(), None, "", "one", "One", " \n\t", "x" * 50_000, "a\x00b c\x0bd"]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i + 1, text, "clash", i) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, n_shingles int")


@pytest.fixture(scope="module")
def vocabularies() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicate_groups_are_those_of_all_pairs(documents, texts, size):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()

    sets = [shingles(t) for t in texts]
    group = list(range(1, len(sets) + 1))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(documents, size).collect()}
    assert found == {i + 1: (len(s), g, g == i + 1) for i, (s, g) in enumerate(zip(sets, group))}
    assert len(set(group)) < len(group) - 5


def test_copies_alike_only_through_their_source_stay_together(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "NODE_SETS", 40)
    source, rng = [f"w{n}" for n in range(200)], random.Random(3)
    rows = [(0, " ".join(source))]
    for n in range(1, 600):
        copy = list(source)
        for at in rng.sample(range(1, 199, 2), 9):  # 181 of 217 word pairs shared with the source, about 160 of 236 with a copy
            copy[at] = f"new{n}x{at}"
        rows.append((n, " ".join(copy)))
    far = prose(1, 200)
    found = near_duplicates.near_duplicates(spark.createDataFrame([*rows, (1000, far)], "doc_id long, text string"), 2).collect()
    assert {r.doc_id: r.component_id for r in found} == {**{n: 0 for n, _ in rows}, 1000: 1000}


def test_copies_leave_the_trees_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "NODE_SETS", 40)
    rng, written, stored = random.Random(3), [], near_duplicates.stored

    def counted(df, name):
        table = stored(df, name)
        written.extend([table.count()] if name == "paths" else [])
        return table

    def changed(text, places):
        return [f"new{rng.randrange(10**9)}" if at in places else word for at, word in enumerate(text)]

    monkeypatch.setattr(near_duplicates, "stored", counted)
    source = [f"w{n}" for n in range(200)]
    texts = {0: source} | {n: changed(source, rng.sample(range(1, 99, 2), 9)) for n in range(1, 400)}
    texts |= {1000 + n: changed(texts[n], rng.sample(range(101, 199, 2), 9)) for n in range(1, 9)}  # like one copy, 0.69 with the source
    texts |= {2000 + n: changed(source, rng.sample(range(1, 199, 2), 18)) for n in range(8)}        # 0.69 with the source, like no copy
    data = spark.createDataFrame([(n, " ".join(words)) for n, words in texts.items()], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(data, 2).collect()}
    assert found == {n: n if n >= 2000 else 0 for n in texts}
    assert sum(written[1:]) < len(texts)


def test_similar_pairs_still_meet_deep_in_the_trees():
    rng, levels, pairs = np.random.default_rng(0), 9, 2000
    one = rng.integers(0, 1 << 16, (pairs, near_duplicates.SIGNATURE), dtype=np.uint16)
    two = np.where(rng.random(one.shape) < 0.8, one, one + np.uint16(1))
    trees = near_duplicates.trees_for(levels, 80)
    ends = [near_duplicates._branch(np.repeat(np.arange(1, trees + 1, dtype=np.uint64), pairs), np.tile(np.arange(pairs), trees), tokens, levels) for tokens in (one, two)]
    met = set(zip(*map(np.ndarray.tolist, ends[0]))) & set(zip(*map(np.ndarray.tolist, ends[1])))
    assert len({row for _, row in met}) >= pairs - 4


def test_sets_outside_the_largest_component_meet_their_whole_node(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "NODE_SETS", 20)
    group = {n: 0 if n < 60 else n for n in range(90)}
    rest = spark.createDataFrame([(7, n, 5, component) for n, component in group.items()], "path long, set_id long, n_shingles long, component long")
    lists = [r.members for r in near_duplicates._blocks(rest).collect()]
    met = {(a, b) for members in lists for a in members for b in members}
    assert all((a, b) in met for a in range(60, 90) for b in range(90)) and max(map(len, lists)) < 40


def test_contamination_marks_every_word_of_every_window(spark, documents, texts):
    items = [("7", " ".join(texts[1].split()[5:30])), ("30", "one"), ("4", texts[2].upper()), ("4", "north!"), ("5", None), (None, "river"), ("6", "...")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    want = {}
    for i, text in enumerate(texts):
        words, hit, named = split(text), set(), set()
        for item, passage in items:
            pattern = split(passage)
            size = min(10, len(pattern))
            windows = {tuple(pattern[k:k + size]) for k in range(len(pattern) - size + 1)} if item and size else ()
            for at in range(len(words)):
                if tuple(words[at:at + size]) in windows:
                    hit.update(range(at, at + size))
                    named.add(item)
        want[i + 1] = (len(words), len(hit), sorted(named))
    found = decontamination.contamination(documents, benchmark).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, list(r["items"])) for r in found} == want
    kept = decontamination.without_contamination(documents, benchmark)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, (_, hits, _) in want.items() if not hits}


def test_tree_encoding_equals_the_whole_text(vocabularies):
    from tokenizers import Tokenizer

    path = os.path.join(vocabularies, "byte_bpe_50k.json")
    whole, tree, rng = Tokenizer.from_file(path), tree_bpe.TreeEncoder(path, leaf=24), random.Random(1)
    parts = ["a", "the", "tion", " ", "  ", "\n", "'", "'s", "'ll", "12", "!", "é", "日本", "<|endoftext|>", "aaaa", "́"]
    for _ in range(2000):
        text = "".join(rng.choices(rng.sample(parts, 5), k=rng.randrange(90)))
        ids = whole.encode(text, add_special_tokens=False).ids
        assert tree.encode(text) == ids
        assert tree.decode(ids).decode() == text


def test_words_share_the_ids_of_their_parts(vocabularies):
    from tokenizers import Tokenizer

    path, rng = os.path.join(vocabularies, "word_bpe_49k.json"), random.Random(2)
    whole, words = Tokenizer.from_file(path), token_files.WordTokenizer(path)
    words.encode("Stone stone, (stone) STONE.")
    assert sorted(words.parts) == ["(", ")", ",", ".", "stone"]
    parts = ["Stone", "tion", " ", "\n", ",", "...", "'s", "12", "é", "ÿ", "İ", "日本", "\t", "-", "<|endoftext|>", "́"]
    for _ in range(2000):
        text = "".join(rng.choices(rng.sample(parts, 5), k=rng.randrange(40)))
        assert words.encode(text) == np.array(whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_token_files_hold_every_document(spark, documents, texts, vocabularies, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(vocabularies, "word_bpe_49k.json")
    tokenizer, at, want = Tokenizer.from_file(path), 0, {}

    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        want[i + 1] = (at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)
    files = token_files.write_token_files(documents, path, str(tmp_path / "files"), length=16)
    found = token_files.read_token_files(files, str(tmp_path / "files")).collect()
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in found} == want
    batch = next(token_files.open_sequences(str(tmp_path / "files"), files.first().path))
    assert batch.schema.field("tokens").type.list_size == 16


def test_secrets_are_scanned_once_and_joined_to_all_paths(spark, tmp_path):
    # Credentials made up for the test.
    rows = [("a", "password = 'hunter2hunter2'"), ("b", "password = 'hunter2hunter2'"), ("c", "é token: secret: abcdefghijk"), ("d", None), ("e", "0" * 40)]
    versions, ledger = spark.createDataFrame(rows, "path string, text string"), str(tmp_path / "ledger")
    first = {r.path: [(s.kind, s.start, s.end) for s in r.spans] for r in secrets.scan_versions(versions, ledger).collect()}
    assert first == {"a": [("assign", 0, 26)], "b": [("assign", 0, 26)], "c": [], "d": [], "e": [("hex", 0, 40)]}
    assert spark.read.parquet(ledger).count() == 4
    secrets.scan_versions(versions.union(spark.createDataFrame([("f", "new")], versions.schema)), ledger).collect()
    assert spark.read.parquet(ledger).count() == 5


def test_site_lines_drop_only_what_most_pages_share(spark):
    rows = [(n, f"menu\nown line {n}\n\n menu ", "host") for n in range(20)] + [(99, "menu\nelse", "other"), (100, None, "host"), (101, "menu", None)]
    pages = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: (r.text, r.n_dropped) for r in site_lines.without_site_lines(pages).collect()}
    assert found == {**{n: (f"own line {n}\n", 2) for n in range(20)}, 99: ("menu\nelse", 0), 100: (None, 0), 101: ("menu", 0)}


def test_site_lines_leave_copies_of_a_document_whole(spark):
    lines = [f"{prose(n, 8)} {n}" for n in range(10)]
    near = ["\n".join(["menu", *lines[:n % 10], f"changed {n}", *lines[n % 10 + 1:]]) for n in range(20)]
    texts = [*[f"menu\n{prose(n, 20)} {n}" for n in range(100, 140)], *["first part\nsecond part"] * 30, *near, "menu"]
    pages = spark.createDataFrame([(n, text, "host") for n, text in enumerate(texts)], "doc_id long, text string, source string")
    found = {r.doc_id: r.text for r in site_lines.without_site_lines(pages).collect()}
    assert found == {n: text.removeprefix("menu\n") for n, text in enumerate(texts)}


def test_site_lines_drop_rarer_lines_if_they_are_long(spark):
    notice = "all rights to this page are kept by its makers"
    texts = [f"{prose(n, 20)} {n}" + (f"\n{notice}\nyes" if n % 20 == 0 else "") for n in range(200)]
    pages = spark.createDataFrame([(n, text, "host") for n, text in enumerate(texts)], "doc_id long, text string, source string")
    found = {r.doc_id: r.text for r in site_lines.without_site_lines(pages).collect()}
    assert found == {n: text.replace(f"\n{notice}", "") for n, text in enumerate(texts)}


def test_fingerprints_follow_the_edit(documents, texts):
    rows = {r.doc_id: r for r in spot_signatures.compare_edited(documents).collect()}
    assert len(rows) == len(texts) and rows[1].fingerprint == rows[37].fingerprint
    assert 0.1 < rows[2].near_edited < 0.9 and all(0 <= r.near_next <= 1 for r in rows.values())
    assert rows[39].n_chars == 0


def test_fingerprints_of_texts_with_few_anchors_survive_an_edit(spark):
    plain = "stone river cloud the paper green quiet window north signal copper garden winter engine"
    rows = [(2, plain), (1, "to the a of in is that of maple harbour lantern meadow bridge and the orchard of the valley in the summer")]
    found = {r.doc_id: r for r in spot_signatures.compare_edited(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[2].near_edited > 0.15 and found[2].near_next < 0.1


def test_toxicity_of_held_out_documents(spark):
    rng = random.Random(5)
    insults = ["blockhead", "nincompoop", "dimwit"]
    rows = [(n, prose(n, 40) + (" " + " ".join(rng.sample(insults, 2)) if n % 4 == 0 else ""), int(n % 4 == 0)) for n in range(400)]
    data = spark.createDataFrame([*rows, (1000, None, None), (1001, "", 0)], "doc_id long, text string, toxic int")
    model = toxicity.train(data, data.select("doc_id", "toxic"), F.col("doc_id") % 5 != 0)
    scores = {r.doc_id: r.score for r in toxicity.toxicity(data, model).collect()}
    assert all((scores[n] >= 0.5) == bool(label) for n, _, label in rows if n % 5 == 0)
    assert scores[1000] < 0.5 and toxicity.without_toxic(data, model).count() == 302


def test_languages_of_held_out_documents(spark, vocabularies):
    speech = {"en": "the quick house and that water with these things", "de": "und der schnelle hund nicht mit einer strasse", "es": "la casa rápida que los perros con una ciudad"}
    rows = [(n, lang, " ".join(random.Random(n).choices(words.split(), k=8))) for n in range(120) for lang, words in [list(speech.items())[n % 3]]]
    data = spark.createDataFrame([*rows, (500, "en", None), (501, None, "123 !"), (502, "en", "½ ² Ⅷ _")], "doc_id long, lang string, text string")
    model = language_id.learn(data, os.path.join(vocabularies, "piece_bpe_32k.model"), F.col("doc_id") % 5 != 0)
    found = {r.doc_id: r.lang_pred for r in language_id.identify(data, model).collect()}
    assert found == {**{n: lang for n, lang, _ in rows}, 500: "und", 501: "und", 502: "und"}


def test_masked_scores_prefer_the_learned_order(spark):
    line = "one two three four five six seven eight " * 12
    data = spark.createDataFrame([(n, line) for n in range(60)] + [(90, " ".join(sorted(line.split()))), (91, None)], "doc_id long, text string")
    scores = {r.doc_id: r for r in masked_scoring.pseudo_likelihood(data, *masked_scoring.train(data)).collect()}
    assert scores[0].per_token > scores[90].per_token and (scores[91].n_tokens, scores[91].per_token) == (0, None)


def test_probabilities_of_all_words_sum_to_one(spark, monkeypatch):
    monkeypatch.setattr(masked_scoring, "KNOWN", 100)  # so that some counts go with the tasks and others are joined
    words = [f"w{n}" for n in range(400)]
    data = spark.createDataFrame([(n, " ".join([w] * (1 + n % 9))) for n, w in enumerate(words)], "doc_id long, text string")
    model = masked_scoring.train(data)
    others = [f"x{n}" for n in range(2000)]
    buckets = word_hashes(pa.array(others), WHITE_SPACE)[0] % np.uint64(masked_scoring.BUCKETS)
    unknown = [others[at] for at in np.unique(buckets, return_index=True)[1]]
    single = spark.createDataFrame(list(enumerate(words + unknown)), "doc_id long, text string")
    scores = [r.log_likelihood for r in masked_scoring.pseudo_likelihood(single, *model).collect()]
    assert len(unknown) == masked_scoring.BUCKETS and np.isclose(np.exp(scores).sum(), 1, rtol=1e-4)


def test_gradient_matches_differences():
    rng = np.random.default_rng(0)
    weights = masked_scoring.initial_weights(np.ones(masked_scoring.CLASSES)).astype(np.float64)
    words, around = rng.integers(0, masked_scoring.CLASSES, 6), rng.integers(0, masked_scoring.CLASSES, (6, 4))
    loss = lambda w: -masked_scoring.predict(w, around)[1][np.arange(6), words].mean()
    moved = weights.copy()
    masked_scoring.train_step(moved, words, around)
    for at in np.argsort(-np.abs(moved - weights))[:5]:
        up, down = weights.copy(), weights.copy()
        up[at], down[at] = up[at] + 1e-4, down[at] - 1e-4
        assert np.isclose((weights - moved)[at] / masked_scoring.STEP, (loss(up) - loss(down)) / 2e-4, rtol=1e-2)


def test_empty_tables(spark, documents, vocabularies):
    none = documents.where("false")
    assert near_duplicates.near_duplicates(none).count() == 0
    assert spot_signatures.compare_edited(none).count() == 0
    assert site_lines.without_site_lines(none.withColumn("source", F.lit("s"))).count() == 0
    assert masked_scoring.pseudo_likelihood(none, *masked_scoring.train(none)).count() == 0
    assert tree_bpe.round_trip(none, os.path.join(vocabularies, "byte_bpe_50k.json")).count() == 0
    assert decontamination.contamination(documents, none.withColumnRenamed("doc_id", "item_id")).where("n_hit > 0").count() == 0
