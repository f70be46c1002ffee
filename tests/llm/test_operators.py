"""Training-data operators against brute force, on small made-up texts with odd rows."""

from __future__ import annotations

import random
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm import decontamination, language_model, license_scan, outliers, packing, quality_net, repeats
from tillroll.llm import shingle_join, toxicity, web_archive
from tillroll.llm.tokens import TextEncoder, vocabulary_path

SCHEMA = "doc_id long, text string, lang string, source string, score string, row string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_documents() -> list[tuple]:
    """Random texts, near copies, a passage that many share, and odd rows; score and row only clash by name."""
    pick = random.Random(11)
    words = [f"w{i}" for i in range(400)]
    passage = " ".join(pick.choices(words, k=60))
    texts = [" ".join(pick.choices(words, k=pick.randint(1, 120))) for _ in range(60)]
    for text in texts[:15]:
        changed = text.split(" ")
        changed[pick.randrange(len(changed))] = "changed"
        texts.append(" ".join(changed))
    texts += [f"{text} {passage}" for text in texts[20:30]] + texts[3:5]
    texts += [None, "", " \n\t", "é", "One  two\n\nthree ", "a b c", "A b C", "x " * 3000, "ab" * 400]
    rows = [(i, text, "en", f"s{i % 3}", "7", None) for i, text in enumerate(texts)]
    return rows + [rows[2], (None, "no id here", None, None, None, None)]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(made_up_documents(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text: str | None) -> frozenset:
    words = WORD.findall((text or "").lower())
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_similar_documents_match_all_pairs(documents, nothing):
    sets = {row.doc_id: shingles(row.text) for row in documents.collect() if row.doc_id is not None}
    group = {doc: doc for doc in sets}
    for a in sorted(sets):
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {doc: low if root == high else root for doc, root in group.items()}
    found = shingle_join.link_similar(documents).collect()
    assert len(found) == documents.count()
    for row in found:
        if row.doc_id is None:
            assert row.component_id is None
        else:
            assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), group[row.doc_id])
    assert len(set(group.values())) < len(group) - 10
    assert shingle_join.link_similar(nothing).count() == 0


@pytest.mark.parametrize("part_shingles, bucket_keys", [(40, 50), (2_048, 2_000_000)])
def test_long_texts_are_joined_by_parts(spark, monkeypatch, part_shingles, bucket_keys):
    monkeypatch.setattr(shingle_join, "PART_SHINGLES", part_shingles)
    monkeypatch.setattr(shingle_join, "BUCKET_KEYS", bucket_keys)
    pick = random.Random(5)
    rows = []
    for group in range(30):
        base = [f"g{group}w{i}" for i in range(pick.choice([30, 45, 300, 400, 2_500]))]
        for _ in range(3):
            # Cut at one end, copies lie on both sides of the similarity and of the sizes that divide texts.
            rows.append((len(rows), " ".join(base[: int(len(base) * pick.uniform(0.6, 1))])))
    sets = [shingles(text) for _, text in rows]
    links = [{b for b in range(len(rows)) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])} for a in range(len(rows))]
    found = shingle_join.link_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    different = [{sets[b] for b in links[a]} - {sets[a]} for a in range(len(rows))]
    assert {row.doc_id: row.n_links for row in found} == {a: len(different[a]) for a in range(len(rows))}


def test_links_within_a_group_are_counted(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "BLOCK_SETS", 12)
    pick = random.Random(8)
    rows = []
    for group in range(3):
        base = [f"g{group}w{i}" for i in range(90)]
        for _ in range((2, 9, 40)[group]):
            changed = list(base)
            for at in pick.sample(range(90), pick.randint(0, 3)):
                changed[at] = f"x{pick.random()}"
            rows.append((len(rows), " ".join(changed)))
    rows.append((len(rows), rows[0][1]))
    sets = {doc: shingles(text) for doc, text in rows}
    links = {a: sum(a != b and 100 * len(a & b) >= 75 * len(a | b) for b in set(sets.values())) for a in set(sets.values())}
    found = shingle_join.link_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {row.doc_id: row.n_links for row in found} == {doc: links[own] for doc, own in sets.items()}


def test_tree_finds_every_close_pair():
    random_ = np.random.default_rng(3)
    base = random_.poisson(3, (40, shingle_join.GROUPS))
    points = np.concatenate([base, base + random_.integers(0, 2, base.shape)]).clip(0, 255).astype(np.uint8)
    sizes = points.sum(1).astype(np.int64)
    cells = np.repeat([1, 2], 40)
    found = {(a, b) for x, y in shingle_join.tree_pairs(cells, np.arange(80), sizes, points) for a, b in zip(x, y)}
    expected = set()
    for a in range(80):
        for b in range(a + 1, 80):
            shared = np.minimum(points[a], points[b]).sum(dtype=np.int64)
            close = 175 * shared >= 75 * (sizes[a] + sizes[b]) and 100 * min(sizes[a], sizes[b]) >= 75 * max(sizes[a], sizes[b])
            if cells[a] == cells[b] and close:
                expected.add((a, b))
    assert found == expected


@pytest.mark.parametrize("threshold", [20, 200])
def test_repeats_match_a_scan_of_all_strings(documents, nothing, threshold):
    texts = [(row.doc_id, (row.text or "").encode()) for row in documents.collect()]
    seen = Counter(text[i : i + threshold] for _, text in texts for i in range(len(text) - threshold + 1))
    expected = Counter()
    for doc, text in texts:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - threshold + 1):
            gone[i : i + threshold] |= seen[text[i : i + threshold]] > 1
        left = np.frombuffer(text, np.uint8)[~gone].tobytes().decode("utf-8", "ignore")
        expected[(doc, len(text), int(gone.sum()), left)] += 1
    found = repeats.remove_repeats(documents, threshold)
    assert found.columns[:6] == documents.columns
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.text or "") for r in found.collect()) == expected
    assert repeats.remove_repeats(nothing).count() == 0


def test_text_statistics_match_plain_counting(documents, nothing):
    found = outliers.judge_documents(documents).collect()
    texts = defaultdict(str, {row.doc_id: row.text or "" for row in documents.collect()})
    assert len(found) == documents.count()
    for row in found:
        words, lines = WORD.findall(texts[row.doc_id]), [x for x in texts[row.doc_id].split("\n") if WORD.search(x)]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        covered = {i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(5)}
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert (row.n_dup_lines, row.n_repeat_words) == (len(lines) - len(set(lines)), len(covered))
        assert row.base_failed == (len(words) < 10 or 5 * len(covered) > len(words)) and not (row.base_failed and row.kept)
    assert outliers.judge_documents(nothing).count() == 0


def test_outliers_are_told_by_group(spark):
    pick = random.Random(2)
    plain = [" ".join(pick.choices("river stone cloud window garden paper".split(), k=4) + [f"n{i}x{k}" for k in range(60)]) for i in range(300)]
    rows = [(i, text, "en", "a") for i, text in enumerate(plain)]
    rows += [(1000 + i, text.replace(" ", "&&& ").upper(), "en", "a") for i, text in enumerate(plain[:8])]
    kept = {row.doc_id: row.kept for row in outliers.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert all(kept[i] for i in range(300)) and not any(kept[1000 + i] for i in range(8))


def test_leaks_are_found_with_other_values(spark, documents, nothing):
    question = "Tom has 12 apples and gives Anna 5 apples after 3 days. How many apples does he have left?"
    items = spark.createDataFrame([(1, question), (2, None), (3, "too short")], "item_id long, text string")
    other = question.replace("12", "40").replace("Anna", "Lucy").replace("days", "weeks")
    rows = [(1, f"intro {question} end", None), (2, other.upper() + "!!", None), (3, other, None), (4, "how many apples are there", None), (5, None, None)]
    found = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string, item_id string"), items).collect()
    assert {row.doc_id: row.changed for row in found if row.item_id == 1} .items() >= {1: False, 3: True}.items()
    assert {row.doc_id for row in found} <= {1, 2, 3}
    assert decontamination.find_leaks(documents, items).count() == 0 == decontamination.find_leaks(nothing, items).count()


def test_leaks_with_a_renamed_subject_or_unequal_numbers(spark):
    clips = "Mia sold clips to 48 of her friends in April. Mia sold half as many in May. How many clips did Mia sell altogether?"
    pens = "A shop has 3 shelves of red pens beside the door, and in the back room it keeps another 3 boxes of blue ink that nobody has opened since the old owner left."
    items = spark.createDataFrame([(1, clips), (2, pens)], "item_id long, text string")
    texts = [clips, clips.replace("Mia", "Lucy"), pens.replace("3 shelves", "5 shelves").replace("3 boxes", "8 boxes")]
    found = decontamination.find_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), items).collect()
    assert {(row.doc_id, row.item_id, row.changed) for row in found} == {(0, 1, False), (1, 1, True), (2, 2, True)}
    assert {row.doc_id: row.coverage for row in found if row.item_id == 1} == {0: 1.0, 1: 1.0}


def test_leaks_keep_the_order_of_an_item_and_ignore_number_tables(spark):
    first = "A gardener plants 14 rows of tulips along the northern wall before the first frost."
    second = "Every row needs 3 bags of soil and he already owns 9 bags from last autumn."
    listed = "The totals were 5 8 13 21 34 55 89 and 144, so which number comes next?"
    items = spark.createDataFrame([(1, f"{first} {second}"), (2, listed), (3, "name every moon"), (4, "3 5 7 11 13 17 19 23")], "item_id long, text string")
    numbers = " ".join(str(n * 7919 % 1000) for n in range(20_000))
    texts = [f"{second} {first}", f"{first} Really. {second}", numbers, "please name every moon of Mars", "every moon", "so 3 5 7 11 13 17 19 23 it is"]
    found = decontamination.find_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), items).collect()
    assert {(row.doc_id, row.item_id, row.changed) for row in found} == {(1, 1, False), (3, 3, False), (5, 4, False)}


def test_license_notices(spark, documents, nothing):
    rows = [(1, "text before. Licensed under CC BY-NC 4.0. more"), (2, "é licensed under the apache licence, version 2.0"), (3, "under the license of birds"), (4, None)]
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(row.doc_id, row.license, row.matched_words) for row in found} == {(1, "CC-BY-NC-4.0", 5), (2, "Apache-2.0", 6)}
    assert all(rows[row.doc_id - 1][1].encode()[row.start : row.end].decode() == row.notice for row in found)
    assert license_scan.scan_licenses(documents).count() == 0 == license_scan.scan_licenses(nothing).count()


def test_related_licenses_are_told_apart(spark):
    free = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    start, conditions, _, third = license_scan._BSD
    end = "THIS SOFTWARE IS PROVIDED BY THE AUTHORS"
    cases = [
        ("LGPL-2.1-or-later", free.format("Lesser General", "2.1")),
        ("AGPL-3.0-or-later", free.format("Affero General", "3")),
        ("GPL-2.0-or-later", free.format("General", "2")),
        ("LGPL-3.0", "Licensed under the GNU Lesser General Public License v3.0."),
        ("GPL-2.0-or-later", "This work is licensed under the GNU General Public License, version 2 or later."),
        ("BSD-2-Clause", f"{start} {conditions} {end}"),
        ("BSD-3-Clause", f"{start} {conditions} 3. {third.replace('the copyright holder', 'Example Works')}. {end}"),
        ("Apache-1.1", "Licensed under the Apache License, Version 1.1"),
        ("(MIT OR Apache-2.0)", "/* SPDX-License-Identifier: (MIT OR Apache-2.0) */"),
        ("GPL-2.0-only WITH Classpath-exception-2.0", "# SPDX-License-Identifier: GPL-2.0-only WITH Classpath-exception-2.0"),
    ]
    rows = [(i, text) for i, (_, text) in enumerate(cases)]
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    assert sorted((row.doc_id, row.license) for row in found) == [(i, name) for i, (name, _) in enumerate(cases)]


def test_pages_with_unclosed_tags():
    page = "<head><title>A &amp; B</title></head><body>one<script>x</script><!-- y --> two<p>three</p><style>never closed"
    assert web_archive.plain_text(page) == "one two\nthree\nnever closed" and web_archive._title(page) == "A & B"
    begun = time.process_time()
    for tag in ("<script>", "<script", "<head>", "<!--", "<p ", "<title>", "<title", "<b"):
        assert web_archive.plain_text(tag * 100_000) is not None and web_archive._title(tag * 100_000) == ""
    assert time.process_time() - begun < 20


def test_archive_round_trip(spark, tmp_path):
    pages = [(1, "http://a.example/x", "<title>T &amp; U</title><p>one<br>two &lt;b&gt;</p><script>no()</script>", "Server: made-up"), (2, None, None, None), (2, None, None, None)]
    records = web_archive.derive_records(spark.createDataFrame(pages, "page_id long, url string, html string, headers string")).cache()
    first = {row.type: row for row in records.where("page_id = 1").collect()}
    assert first["conversion"].content == "one\ntwo <b>" and "source-header-server: made-up" in first["metadata"].content
    assert first["conversion"].refers_to == first["metadata"].refers_to
    assert all(f"\r\nSource-Payload-Digest: {row.source_digest}\r\n" in row.record for row in first.values())
    web_archive.write_archive(records, f"{tmp_path}/archive")
    back = web_archive.read_archive(spark, f"{tmp_path}/archive").collect()
    assert Counter((r.fields["WARC-Record-ID"], r.content) for r in back) == Counter((r.record_id, r.content) for r in records.collect())


def test_ids_equal_those_of_the_whole_tokenizer():
    tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    encoder, pick = TextEncoder(vocabulary_path()), random.Random(1)
    texts = ["", "<|endoftext|> x", "x" * 100_000, " " * 100_000 + "a", "é" * 50_000]
    texts += ["".join(pick.choices(" \n\t\r'sdtlvrem!.,a1é漢\u3000\xa0\x0b\x1c\x85\u200b", k=pick.randint(1, 40))) for _ in range(5_000)]
    for text in texts:
        assert np.frombuffer(encoder.ids(text), "<u2").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_packing_places_every_token_once(documents, nothing, monkeypatch):
    monkeypatch.setattr(packing, "BUCKET_TOKENS", 9_000)
    encoder = TextEncoder(vocabulary_path())
    texts = {row.doc_id: np.frombuffer(encoder.ids(row.text or "") + b"\1\0", "<u2").astype("<u4") for row in documents.collect()}
    pieces = packing.pack_documents(documents, vocabulary_path()).toPandas()
    for piece in pieces.itertuples():
        ids = texts[None if np.isnan(piece.doc_id) else int(piece.doc_id)]
        assert (piece.doc_tokens, piece.ids_crc32) == (len(ids), zlib.crc32(ids[piece.start : piece.start + piece.length]))
    assert pieces["length"].sum() == sum(map(len, texts.values())) + len(texts[2])
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum()[:-1]]
        total = int(sequence["length"].sum())
        assert total <= 2048 and total & (total - 1) == 0
    assert packing.pack_documents(nothing, vocabulary_path()).count() == 0


def _kneser_ney(texts, order):
    """Probability of a word after a context, by the definition, from plain counts of all runs."""
    runs = defaultdict(Counter)
    sequences = [["<s>"] * (order - 1) + (text or "").split() + ["</s>"] for text in texts]
    for words in sequences:
        for end in range(order - 1, len(words)):
            runs[order][tuple(words[end - order + 1 : end + 1])] += 1
    for length in range(order - 1, 0, -1):
        runs[length] = Counter(run[1:] for run in runs[length + 1])
    discounts = {k: language_model._discounts(*(sum(n == i for n in runs[k].values()) for i in range(1, 5))) for k in runs}

    def chance(word, context):
        if context and not any(run[:-1] == context for run in runs[len(context) + 1]):
            return chance(word, context[1:])
        found = {run[-1]: n for run, n in runs[len(context) + 1].items() if run[:-1] == context}
        cut = discounts[len(context) + 1]
        shorter = chance(word, context[1:]) if context else 1 / (len(runs[1]) + 1)
        own = found.get(word, 0)
        return (own - cut[min(own, 3)] + sum(cut[min(n, 3)] for n in found.values()) * shorter) / sum(found.values())

    return lambda text: sum(
        np.log10(chance(words[end], tuple(words[end - order + 1 : end])))
        for words in [["<s>"] * (order - 1) + (text or "").split() + ["</s>"]]
        for end in range(order - 1, len(words))
    )


@pytest.mark.parametrize("order", [2, 3, 4])
def test_language_model_against_plain_counts(spark, order):
    pick = random.Random(order)
    texts = [" ".join(pick.choices("abcdef", [9, 5, 3, 2, 1, 1], k=pick.randrange(12))) for _ in range(200)] + ["", None, "a b a b"]
    model = language_model.train(spark.createDataFrame([(text,) for text in texts], "text string"), order)
    new = [*texts, "z", "a z b a", "f f f f"]
    scored = language_model.score(spark.createDataFrame(list(enumerate(new)), "doc_id long, text string"), model, F.lit(False)).collect()
    probability = _kneser_ney(texts, order)
    counts = Counter(word for text in texts for word in [*(text or "").split(), "</s>"])
    for row in scored:
        words = [*(new[row.doc_id] or "").split(), "</s>"]
        base = sum(np.log10((counts[word] + 1) / (counts.total() + len(counts) + 1)) for word in words)
        assert row.score == pytest.approx(probability(new[row.doc_id]))
        assert (row.n_tokens, row.n_known) == (len(words), sum(word in counts for word in words))
        assert row.base_score == pytest.approx(base)


def test_language_model_of_odd_tables(spark, documents, nothing):
    model = language_model.train(documents)
    scored = language_model.score(documents, model, F.lit(False)).collect()
    words = sum(len(WORD.findall(row.text or "")) + 1 for row in documents.collect())
    assert {row.train_tokens for row in scored} == {words} == {sum(row.n_tokens for row in scored)}
    assert language_model.score(documents, language_model.train(nothing), F.lit(True)).count() == len(scored)


def test_stems_leave_out_any_number_of_marks():
    names = toxicity._names_of("fiend fiend!!!!! ((((fiend))))... !!!!")  # a made-up insult
    assert len(names) == 4 and len(set(names.tolist())) == 2


def test_classifiers_learn_and_take_odd_rows(spark, documents, nothing):
    pick = random.Random(5)
    words = "river stone cloud window garden paper lamp road".split()
    rows = []
    for i in range(900):
        text = pick.choices(words, k=30)
        bad = i % 3 == 0
        if bad:
            text[::3] = ["fiend"] * 10  # a made-up insult
        rows.append((i, ("%%% " if bad else " ").join(text), int(bad), int(not bad)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic long, quality long").repartition(4)
    held_out = F.col("doc_id") % 5 == 0
    truth = {row[0]: row for row in rows}
    toxic = toxicity.score_toxicity(frame.drop("toxic", "quality"), frame.select("doc_id", "toxic"), held_out).collect()
    good = quality_net.score_quality(frame.drop("toxic", "quality"), frame.select("doc_id", "quality"), held_out).collect()
    for found, column in ((toxic, 2), (good, 3)):
        hits = [row.predicted == truth[row.doc_id][column] for row in found if row.held_out]
        assert len(found) == 900 and sum(hits) >= 0.95 * len(hits)
    labels = frame.select("doc_id", "toxic", "quality")
    for score in (toxicity.score_toxicity, quality_net.score_quality):
        odd = score(documents, labels.limit(0), F.lit(False)).collect()
        assert len(odd) == documents.count() and all(0 <= row.score <= 1 for row in odd)
        assert score(nothing, labels, F.lit(False)).count() == 0
