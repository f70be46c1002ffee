"""Phrases, conversation beginnings and shared lines against brute force, on small made-up rows with odd ones."""

from __future__ import annotations

import hashlib
import random
import re
import time
import zlib
from collections import Counter, defaultdict

import pytest

from tillroll.llm import shingle_join, storage
from tillroll.llm.conversation_tree import prefix_tree
from tillroll.llm.phrases import mine_phrases
from tillroll.llm.shared_lines import cut_shared_lines

LOWER = {code: code + 32 for code in range(65, 91)}
# score, rank and name only clash with names that the operators use themselves.
DOCUMENTS = "doc_id long, text string, lang string, score string, rank string, name string"


def rows_with(texts: list, langs: list) -> list[tuple]:
    return [(i, text, langs[i % len(langs)], "x", None, "y") for i, text in enumerate(texts)]


def best_phrases(rows: list[tuple], top: int) -> list[tuple]:
    counts, n = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, count in counts.items():
        candidates = {phrase: a for phrase, a in count.items() if len(phrase) > 1 and a >= 10}
        found = []
        for phrase, a in candidates.items():
            longer = [b for other, b in candidates.items() if len(other) > len(phrase) and phrase in (other[:2], other[1:])]
            if any(100 * b >= 50 * a for b in longer):
                continue
            cuts = [(count[phrase[:k]], count[phrase[k:]]) for k in range(1, len(phrase))]
            score, _, l, r = min((10**6 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            found.append((-score, -a, " ".join(phrase).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, n[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("top", [3, 2000])
def test_phrases_match_all_counts(spark, top):
    pick = random.Random(5)
    words = ["New", "york", "the", "é", "of", "a", "x1", "deal"]
    texts = ["".join(pick.choice(words) + pick.choice([" ", " ", "\t ", ", ", "\n"]) for _ in range(150)) for _ in range(30)]
    texts += ["in New York city"] * 12 + ["one two three four " * 15, None, "", " .,\n", "word", "long " * 40_000]
    rows = rows_with(texts, ["en", None, "de"])
    rows.append(rows[0])
    found = mine_phrases(spark.createDataFrame(rows, DOCUMENTS).repartition(3), top)
    assert sorted(tuple(row) for row in found.collect()) == best_phrases(rows, top)


def all_beginnings(rows: list[tuple]) -> list[tuple]:
    own = defaultdict(list)
    for conversation, turn, role, text in rows:
        if conversation is not None:
            own[conversation].append((turn is not None, turn or 0, role or "", text or ""))
    own = {conversation: [turn[2:] for turn in sorted(turns, key=lambda x: x[:2])] for conversation, turns in own.items()}
    members = defaultdict(list)
    whole = {}
    for conversation, turns in own.items():
        h = zlib.crc32(str(conversation).encode()) % 6
        whole[conversation] = tuple(own.get(conversation - conversation % 100, [])[:h] + turns[h:])
        for depth in range(len(whole[conversation]) + 1):
            members[whole[conversation][:depth]].append(conversation)
    out = []
    for node, inside in members.items():
        below = [other for other in members if other[: len(node)] == node]
        leaves = [x for x in below if not any(len(y) == len(x) + 1 and y[: len(x)] == x for y in below)]
        saved = sum((len(members[x]) - 1) * len(x[-1][1]) for x in below if x)
        ends = ",".join(str(x) for x in sorted(inside) if whole[x] == node)
        parent = min(members[node[:-1]]) if node else None
        children = sum(len(x) == len(node) + 1 for x in below)
        digest = hashlib.sha256(ends.encode()).hexdigest()
        out.append((min(inside), len(node), parent, len(inside), children, len(leaves), saved, digest))
    return sorted(out, key=str)


def test_conversation_beginnings_match_all_prefixes(spark):
    # Made-up chat turns.
    pick = random.Random(3)
    rows = []
    for conversation in [*range(0, 25), *range(100, 130), *range(205, 230)]:
        length = pick.randint(1, 8)
        rows += [(conversation, turn, pick.choice(["user", "tool"]), pick.choice(["hi", "ho é"])) for turn in range(length)]
    rows += [(300 + k, turn, "user", f"same {turn}") for k in range(40) for turn in range(7)]
    rows += [(7, None, None, None), (8, 90, "", "user"), (None, 1, "user", "no conversation"), (9, 50, "user", "long " * 20_000)]
    rows += [(500, 1, "user", "twice"), (500, 1, "user", "twice")]
    schema = "conv_id long, turn int, role string, text string"
    found = prefix_tree(spark.createDataFrame(rows, schema).repartition(3))
    assert sorted((tuple(row) for row in found.collect()), key=str) == all_beginnings(rows)


def without_shared_lines(rows: list[tuple]) -> list[tuple]:
    def key(line: str) -> str:
        return line.strip(" \t\n\x0b\x0c\r").translate(LOWER)

    holders = defaultdict(list)
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            for line in {key(line) for line in (text or "").split("\n")}:
                holders[line].append(doc_id)
    out = []
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        shared = [len(key(x)) >= 40 and len(holders[key(x)]) >= 5 and doc_id != max(holders[key(x)]) for x in lines]
        kept = [line for line, drop in zip(lines, shared) if not drop or doc_id is None]
        out.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


def test_shared_lines_match_all_counts(spark):
    pick = random.Random(9)
    shared = [f"{'é' * (36 + k)} {k} B" for k in range(8)]
    texts = []
    for i in range(60):
        lines = pick.choices(shared, k=pick.randint(0, 4)) + [f"a line of its own that only document {i} has", "short", ""]
        pick.shuffle(lines)
        texts.append("\n".join(pick.choice(["", " ", "\t"]) + pick.choice([line, line.lower()]) + pick.choice(["", "\r"]) for line in lines))
    texts += [None, "", "\n", " \n ", shared[0], "\n".join([shared[1]] * 30_000), "word " * 50_000]
    rows = rows_with(texts, ["en"])
    rows += [rows[3], (None, texts[4], None, None, None, None)]
    found = cut_shared_lines(spark.createDataFrame(rows, DOCUMENTS).repartition(3))
    assert sorted((tuple(row) for row in found.collect()), key=str) == without_shared_lines(rows)


def test_empty_tables_give_no_rows(spark):
    documents = spark.createDataFrame([], DOCUMENTS)
    conversations = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert mine_phrases(documents).isEmpty() and cut_shared_lines(documents).isEmpty() and prefix_tree(conversations).isEmpty()


def test_stored_tables_leave_no_shuffle_files(spark):
    def shuffle_files() -> set[str]:
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n")
        return {path for path in files.split("\n") if "/shuffle_" in path}

    before = shuffle_files()
    assert len(storage.stored(spark.range(1000).repartition(3, "id"), "numbers").collect()) == 1000
    waiting = time.monotonic() + 20
    while shuffle_files() - before and time.monotonic() < waiting:
        time.sleep(0.2)
    assert not shuffle_files() - before


def test_phrases_of_some_texts_make_no_cells(spark):
    # Made-up texts: each has words of its own and a phrase that twelve of them share.
    phrase = " ".join(f"shared{n}" for n in range(12))
    rows = [(i, " ".join(f"own{i}x{n}" for n in range(60)) + " " + phrase) for i in range(12)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    profiles = shingle_join._profiles(texts, shingle_join._shingle_levels(texts))
    nodes = profiles.select("node", "doc_id")
    assert shingle_join._cells(profiles, nodes).count() == 0
