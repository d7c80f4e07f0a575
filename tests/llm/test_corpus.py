"""The corpus operators against brute force, exact round trips and held-out labels.

All texts are made up for the tests: runs of invented words.
"""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketstats.llm import (
    chunks,
    components,
    contamination,
    duplicates,
    elias_fano,
    language,
    language_model,
    licenses,
    mixing,
    quality,
    queries,
    repeats,
    rules,
    token_files,
    tokens,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, source string, size string"  # ``size`` clashes with a result's name


def prose(seed, words):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefgh", k=pick.randint(2, 6))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    base = prose(1, 300)
    edited = base.split()
    edited[150] = "changed"
    return {
        1: base,
        2: base.upper(),
        3: " ".join(edited),
        4: prose(2, 400) + "\n" + " ".join(base.split()[40:90]),
        5: None,
        6: "",
        7: "one\x85two three",
        8: "again and again " * 30,
        9: prose(3, 20_000),
        10: " \t\n",
    }


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, t, "abc"[i % 3] if i > 2 else None, "x") for i, t in texts.items()], SCHEMA)


@pytest.fixture
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_rule_measurements(documents, texts, empty):
    found = {r.doc_id: r for r in rules.ledger(documents).collect()}
    for i, text in texts.items():
        words = WORD.findall(text or "")
        windows = [tuple(words[j : j + 5]) for j in range(len(words) - 4)]
        counts = Counter(windows)
        repeated = {j + k for j, w in enumerate(windows) if counts[w] > 1 for k in range(5)}
        assert (found[i].n_words, found[i].word_chars) == (len(words), sum(map(len, words)))
        assert found[i].n_repeat_words == len(repeated)
    lost = {r.rule: r.only_this_rule for r in rules.ablation(rules.ledger(documents), "base").collect()}
    assert lost == {"few_words": 4, "repeated_windows": 1}
    assert rules.ledger(empty).count() == 0


def test_near_duplicates_are_grouped_and_one_is_kept(documents, empty):
    found = {r.doc_id: (r.component_id, r.kept) for r in duplicates.near_duplicates(documents).collect()}
    assert {i for i, (_, kept) in found.items() if not kept} == {2, 3}
    assert found[3] == (1, False) and found[5] == (5, True)
    assert duplicates.without_duplicates(empty).count() == 0


def test_a_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 91)], "a bigint, b bigint")
    found = {r.node: r.component for r in components.components(links).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {91: 90}


def test_items_are_found_inside_long_documents(spark, documents, texts, empty):
    words = texts[9].split()
    items = [(1, " ".join(words[9000:9030]).upper()), (2, prose(77, 30)), (3, None), (4, ""), (5, texts[7])]
    items = spark.createDataFrame(items, "item_id bigint, text string")
    found = contamination.with_matches(documents, items).select("doc_id", F.explode("benchmark_matches.item_id"))
    assert sorted(map(tuple, found.collect())) == [(7, 5), (9, 1)]
    assert contamination.with_matches(documents, items.limit(0)).where("size(benchmark_matches) > 0").count() == 0
    assert contamination.with_matches(empty, items).count() == 0


def test_short_items_are_found_inside_long_documents(spark):
    words = [f"{w}{i}" for i, w in enumerate(prose(8, 6000).split())]
    items = [(i, " ".join(words[i * 9 : i * 9 + 1 + i % 6])) for i in range(600)]
    documents = spark.createDataFrame([(1, " ".join(words)), (2, prose(9, 50))], "doc_id bigint, text string")
    found = contamination.with_matches(documents, spark.createDataFrame(items, "item_id bigint, text string"))
    rows = found.select("doc_id", F.explode("benchmark_matches.item_id")).collect()
    assert sorted(map(tuple, rows)) == [(1, i) for i, _ in items]


def test_targets_are_shared_by_weight_up_to_the_cap():
    assert mixing.source_targets({"a": 10, "b": 100, None: 10}) == {"a": 30.0, None: 30.0, "b": 60.0}


def test_mix_comes_near_its_targets(spark, empty):
    rows = [(i, prose(i, 5 + i % 60), f"s{i % 4}" if i % 5 else None, "x") for i in range(400)]
    mixed = mixing.mix(spark.createDataFrame(rows, SCHEMA))
    for r in mixed.groupBy("source").agg(F.sum(F.expr("copies * size")).alias("taken"), F.max("target").alias("t")).collect():
        assert abs(r.taken - r.t) < 0.02 * r.t
    assert mixed.agg(F.max("copies")).first()[0] <= 3
    assert mixing.mixed_documents(empty).count() == 0


def test_mixed_documents_keep_columns_of_any_name(spark):
    names = ["size", "place", "size_class", "target", "source_size", "copies", "threshold", "whole", "document"]
    rows = [(i, prose(i, 20), "ab"[i % 2], *(f"{n} {i}" for n in names)) for i in range(20)]
    documents = spark.createDataFrame(rows, ["doc_id", "text", "source", *names])
    mixed = mixing.mixed_documents(documents)
    assert mixed.columns == documents.columns
    taken = set(map(tuple, mixed.collect()))
    assert taken and taken <= set(rows)


def test_licence_notices(spark, empty):
    rows = [
        (1, prose(1, 30) + "\nReleased under the MIT License.\n" + prose(2, 30), "", ""),
        (2, licenses.TEMPLATES["MIT (text)"].replace(". ", ".\n"), "", ""),
        (3, prose(4, 100) + " license", "", ""),
        (4, None, "", ""),
    ]
    found = licenses.notices(spark.createDataFrame(rows, SCHEMA)).select("doc_id", "license").collect()
    assert sorted(map(tuple, found)) == [(1, "MIT"), (2, "MIT (text)")]
    assert licenses.notices(empty).count() == 0


def test_licences_are_found_inside_longer_texts(spark):
    code, known = "\n\ndef twice(x):\n    return x + x\n" * 30, licenses.TEMPLATES
    mit = known["MIT (text)"].replace("conditions: ", "conditions:\n\n").replace("Software. THE", "Software.\n\nTHE")
    rows = [
        (1, f"MIT License\n\nCopyright (c) A. Nyone\n\n{mit}{code}", ["MIT (text)"]),
        (2, f"{prose(1, 20)}. Released under the MIT License. {prose(2, 20)}", ["MIT"]),
        (3, code + known["BSD-3-Clause (text)"] + code + known["ISC (text)"], ["BSD-3-Clause (text)", "ISC (text)"]),
        (4, code + known["GPL-3.0 (text)"] + code, ["GPL-3.0 (text)"]),
        (5, f"{known['GPL-2.0 (header)']} {known['AGPL-3.0 (header)']}", ["AGPL-3.0 (header)", "GPL-2.0 (header)"]),
    ]
    found = licenses.notices(spark.createDataFrame(rows, "doc_id int, text string, expected array<string>"))
    assert sorted(map(tuple, found.select("doc_id", "license").collect())) == [(i, x) for i, _, own in rows for x in own]


def test_elias_fano_round_trip():
    for values in ([], [7], [-3, -3, 0, 2**40], sorted(random.Random(1).choices(range(10**6), k=3000))):
        coded = elias_fano.encode(np.array(values, dtype=np.int64))
        back, size = elias_fano.decode(coded.to_bytes())
        assert back.values().tolist() == values and size == len(coded.to_bytes())
        assert [back.select(i) for i in range(len(values))] == values


def test_token_files_hold_what_the_tokenizer_gives(spark, documents, texts, scratch):
    settings = queries.read_tokenizer()
    token_files.write_token_files(documents, f"{scratch}/tokens", settings)
    plain, start = Tokenizer.from_str(settings), 0
    for row in token_files.read_token_files(spark, f"{scratch}/tokens").orderBy("doc_id").collect():
        ids = [*plain.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 0]
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_new_pieces_are_encoded_many_at_a_time():
    pick = random.Random(4)
    parts = ["ab", "Z", "19", ".", "'s", " ", "  ", "\n", "\u3000", "\x85", "é", "漢", "<|", "end of"]  # made up
    texts = [prose(i, 300) for i in range(20)] + ["".join(pick.choices(parts, k=40)) for _ in range(500)]
    encoder = tokens.Encoder(queries.read_tokenizer())
    given, encode = [], encoder._encode
    encoder._encode = lambda some: given.extend(some) or encode(some)
    raw = [t.encode() for t in texts]
    offsets = np.concatenate(([0], np.cumsum([len(t) for t in raw])))
    ids, sizes = encoder.encode(np.frombuffer(b"".join(raw), np.uint8), offsets)
    expected = [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == expected
    words = {w for t in texts[:20] for w in t.split()}
    assert len(words) > 3000 and len(given) < len(words) / 2


def test_repeated_passages_are_removed(documents, texts, empty):
    seen, expected = set(), {}
    for i, text in sorted(texts.items()):
        words = WORD.findall(text or "")
        gone = set()
        for j in range(len(words) - 19):
            window = tuple(words[j : j + 20])
            if window in seen:
                gone.update(range(j, j + 20))
            seen.add(window)
        expected[i] = " ".join(w for j, w in enumerate(words) if j not in gone)
    assert {r.doc_id: r.text for r in repeats.without_repeats(documents).collect()} == expected
    assert repeats.without_repeats(empty).count() == 0


def test_rows_without_an_id_are_spread_and_still_lose_their_repeats(spark, monkeypatch):
    monkeypatch.setattr(chunks, "CHUNK_BYTES", 1 << 10)
    passage, known = prose(5, 25), prose(6, 25)
    texts = [f"{prose(100 + i, 30)} {passage} {known}" for i in range(40)]
    documents = spark.createDataFrame([(None, t) for t in texts] + [(2**62, known)], "doc_id bigint, text string")
    dealt, _, _ = chunks.deal(documents)
    assert dealt.where("doc_id IS NULL").select("chunk").distinct().count() > 5
    left = repeats.without_repeats(documents).collect()
    assert len(left) == 41 and sum(passage in r.text for r in left) == 1
    assert [r.doc_id for r in left if known in r.text] == [2**62]


@pytest.mark.parametrize(("fan_out", "steps"), [(256, 1), (8, 2), (2, 6)])
def test_repeats_are_found_in_any_number_of_steps(spark, monkeypatch, fan_out, steps):
    monkeypatch.setattr(chunks, "CHUNK_BYTES", 1 << 10)
    monkeypatch.setattr(chunks, "FAN_OUT", fan_out)
    passages = [prose(i, 25) for i in range(12)]
    texts = {i: f"{prose(100 + i, 60)} {passages[i % 12]} {passages[i * i % 7]}" for i in range(90)}
    documents = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    _, dealt, _ = chunks.deal(documents)
    assert chunks.route(dealt, 64).steps == steps
    seen, expected = set(), {}
    for i, text in texts.items():
        words, gone = text.split(), set()
        for j in range(len(words) - 19):
            gone.update(range(j, j + 20) if tuple(words[j : j + 20]) in seen else ())
            seen.add(tuple(words[j : j + 20]))
        expected[i] = " ".join(w for j, w in enumerate(words) if j not in gone)
    assert {r.doc_id: r.text for r in repeats.without_repeats(documents).collect()} == expected


def test_questions_grow_with_the_chunks():
    hashes = np.sort(np.random.default_rng(1).integers(0, 2**63, 5000, dtype=np.uint64) * np.uint64(2))
    details = np.zeros((hashes.size, 2), dtype=bool)
    for count in (100, 1000, 10_000, 100_000):
        way = chunks.route(count, 64)
        rows = chunks.questions(way, repeats.PROBES, 1, 0, hashes, details).num_rows
        assert rows <= chunks.FAN_OUT and count <= 2 ** (way.split * way.steps)


def test_language_is_told_from_bytes(spark):
    def made_up(seed, letters):
        pick = random.Random(seed)
        return " ".join("".join(pick.choices(letters, k=5)) for _ in range(30))

    rows = [(made_up(i, "aeiou") if i % 2 else made_up(i, "bcdfö"), "v" if i % 2 else "c") for i in range(60)]
    model = language.train(spark.createDataFrame([*rows, (None, "v"), ("x", None)], "text string, lang string"))
    asked = [(made_up(99, "aeiou"),), (made_up(98, "bcdfö"),), (None,), ("12 !",), ("",)]
    found = spark.createDataFrame(asked, "text string").select(language.predict("text", model).alias("p"))
    assert [r.p.lang for r in found.collect()] == ["v", "c", "und", "und", "und"]


def test_quality_is_told_from_statistics(spark):
    rows = [(prose(i, 50), 1) if i % 2 else (prose(i, 50).upper().replace(" ", "!! "), 0) for i in range(80)]
    trees = quality.train(spark.createDataFrame(rows, "text string, quality int"))
    asked = spark.createDataFrame([(prose(500, 60),), (prose(501, 60).upper().replace(" ", "!! "),), (None,)], "text string")
    good, bad, none = (r[0] for r in asked.select(quality.score("text", trees)).collect())
    assert good > 0.7 and bad < 0.3 and 0 <= none <= 1
    assert quality.train(spark.createDataFrame([("a", 1)], "text string, quality int")) == 1.0


def test_base_scores_follow_word_counts(documents, texts, empty):
    taught = F.col("doc_id") != 4
    tokens = {i: [w.lower() for w in WORD.findall(t or "")] + [None] for i, t in texts.items()}
    counts = Counter(w for i, own in tokens.items() if i != 4 for w in own)
    total = sum(counts.values()) + len(counts) + 1
    found = language_model.score(documents, taught).collect()
    assert len(found) == len(texts)
    for row in found:
        own = tokens[row.doc_id]
        assert row.base_score == pytest.approx(sum(np.log10((counts[w] + 1) / total) for w in own))
        assert (row.n_tokens, row.n_known) == (len(own), sum(counts[w] > 0 for w in own)) and row.score < 0
        assert row.train_tokens == sum(counts.values())
    assert language_model.score(empty, taught).count() == 0
    untaught = language_model.score(documents, F.lit(None).cast("boolean")).collect()
    assert all(r.n_known == r.train_tokens == r.base_score == 0 and r.score < 0 for r in untaught)


def test_token_probabilities_sum_to_one(spark):
    known = prose(11, 60).split()
    taught = [" ".join(random.Random(i).choices(known, k=12)) for i in range(300)]
    model = language_model.train_classes(spark.createDataFrame([(t,) for t in taught], "text string"))
    weights, way = np.random.default_rng(1).normal(size=(3, 64)), chunks.route(1, 64)

    def chunk(texts):
        return language_model.Chunk(pa.table({"text": texts}), way)

    seen = chunk(taught)
    totals = dict(zip(seen.distinct.tolist(), np.bincount(seen.which.ravel()).tolist(), strict=True))
    unseen, classes = [], set()
    for word in prose(12, 5000).upper().replace("A", "Z").split():  # one new word for each class
        own = int(chunk([word]).keys[0]) % language_model.CLASSES
        if word.lower() not in known and own not in classes:
            unseen.append(word)
            classes.add(own)
    start = taught[5].split()[:2]
    for before in ([], start[:1], start, ["neverseen", start[0]], [start[0], "neverseen"]):
        asked = chunk([" ".join([*before, w]) for w in [*sorted(set(known)), *unseen, ""]])
        counts = np.array([totals.get(h, 0) for h in asked.distinct.tolist()])[asked.which]
        firsts = np.cumsum(asked.sizes) - asked.sizes
        total = asked.probabilities(model, weights, counts)[firsts + len(before)].sum()
        # Classes without any word here, and the place for unseen words among end marks, keep a little.
        assert 0.95 < total <= 1 + 1e-9


def test_word_features_tell_familiar_texts(spark):
    phrases = [prose(i, 8) for i in range(40)]
    rows = [(i, " ".join(random.Random(i).choices(phrases, k=6))) for i in range(200)]
    shuffled = rows[0][1].split()
    random.Random(3).shuffle(shuffled)
    documents = spark.createDataFrame([*rows, (1000, " ".join(shuffled))], "doc_id bigint, text string")
    found = {r.doc_id: r for r in language_model.score(documents, F.col("doc_id") % 10 != 0).collect()}
    assert found[0].base_score == pytest.approx(found[1000].base_score)
    assert found[0].score > found[1000].score + 40


def test_word_features_are_weighed_by_all_texts(spark, monkeypatch):
    monkeypatch.setattr(chunks, "CHUNK_BYTES", 2000)
    phrases, words = [prose(i, 8) for i in range(40)], prose(99, 400).split()
    ids = [r.id for r in spark.range(1500).where("pmod(xxhash64(id), 40) >= 8").limit(300).collect()]
    others = [r.id for r in spark.range(1500).where("pmod(xxhash64(id), 40) < 8").limit(60).collect()]
    # Only texts outside the first eight of 40 chunks repeat phrases.
    rows = [(i, " ".join(random.Random(i).choices(phrases, k=6))[:250].ljust(250, "x")) for i in ids]
    rows += [(i, " ".join(random.Random(i).choices(words, k=60))[:80].ljust(80, "x")) for i in others]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert chunks.deal(documents)[1] == 40
    found = {r.doc_id: r for r in language_model.score(documents, F.lit(True)).collect()}
    assert sum(found[i].score / found[i].n_tokens for i in ids) / len(ids) > -0.7


def test_a_text_is_left_out_of_its_own_counts():
    texts = ["a b a b c", "a b", None, "b b b"]
    chunk = language_model.Chunk(pa.table({"text": pa.chunked_array([texts])}), chunks.route(1, 40), 36)
    counts = np.bincount(chunk.which.ravel())[chunk.which]
    chunk.leave_out_own_text(counts)
    words = [[*(t or "").split(), None] for t in texts]
    others = [sum(o.count(w) for o in words if o is not own) for own in words for w in own]
    assert counts[0].tolist() == others


def test_counts_are_asked_for_in_few_bytes():
    texts = [prose(i, 400) for i in range(50)]
    documents = pa.table({"text": pa.chunked_array([texts]), "taught": [True] * 50, "chunk": [0] * 50})
    way = chunks.route(8, 50)
    asked = language_model._ask(way, 20)(documents)
    chunk = language_model.Chunk(documents, way, 20)
    assert (chunk.distinct[1:] > chunk.distinct[:-1]).all()
    met = [chunks.unpack_sorted(chunks.unsqueeze(x)) for x in asked["hashes"].to_pylist()]
    assert np.concatenate(met).tolist() == chunk.distinct.tolist()
    assert asked["hashes"].nbytes + asked["detail"].nbytes < 4 * chunk.distinct.size


def test_held_out_documents_follow_the_checksum(spark):
    found = spark.range(50).withColumnRenamed("id", "doc_id").select("doc_id", queries.held_out(7, 2)).collect()
    assert all(held == (zlib.crc32(str(i).encode()) % 7 == 2) for i, held in found)
