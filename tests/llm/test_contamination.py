"""Passages of test items in texts, against a plain search over small made-up rows."""

from __future__ import annotations

import random
import re

import pytest

from tidecast.llm import contamination
from tidecast.llm.contamination import find_contamination, remove_contamination


def words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [(m.group(), m.start(), m.end()) for m in re.finditer(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)]


def brute_force(text, items, size=10):
    doc, hit, found = [w for w, _, _ in words(text)], set(), set()
    for name, item in items:
        test = [w for w, _, _ in words(item)]
        n = min(size, len(test))
        windows = {tuple(test[i : i + n]) for i in range(len(test) - n + 1)} if n else set()
        for i in range(len(doc) - n + 1):
            if tuple(doc[i : i + n]) in windows:
                hit.update(range(i, i + n))
                found |= {str(name)} if name is not None else set()
    return len(doc), len(hit), sorted(found)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts over few words, so that passages repeat; some hold whole items."""
    rng = random.Random(5)
    vocabulary = ["Año", "the", "THE", "x1", "çedilla", "a", "b", "日本", "end"]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "-", "_", "\x00"]) for _ in range(n))
    items = [(i, text(rng.randint(10, 40))) for i in range(30)]
    items += [(100, "only three words"), (101, ""), (102, None), (None, text(12)), (3, items[5][1]), (5, items[5][1])]
    docs = [text(rng.randint(0, 60)) for _ in range(150)]
    docs += [text(7) + items[i][1].upper() + text(9) for i in range(12)] + [items[33][1], "x only THREE, words", None, "", "...", "a" * 400_000]
    docs += [" ".join(["b"] * 30_000) + items[7][1], docs[0], "only three", "words only"]
    return [(i % 170, d, "clash") for i, d in enumerate(docs)], items


@pytest.mark.parametrize("block", [contamination.BLOCK_BYTES, 900])
def test_overlaps_equal_plain_search(spark, rows, monkeypatch, block):
    monkeypatch.setattr(contamination, "BLOCK_BYTES", block)
    docs = spark.createDataFrame(rows[0], "doc_id long, text string, n_hit string")
    found = find_contamination(docs, spark.createDataFrame(rows[1], "item_id long, text string")).collect()
    assert len(found) == len(rows[0])
    expected = {d: brute_force(d, rows[1]) for _, d, _ in rows[0]}
    for row in found:
        got = row.overlap
        assert (got.n_words, got.n_hit, got["items"]) == expected[row.text]
        places = words(row.text)
        assert sum(s.words for s in got.spans) == got.n_hit
        for s in got.spans:
            assert (s.start, s.end) == (places[s.word][1], places[s.word + s.words - 1][2])


def test_long_items_are_found_across_their_parts(spark, monkeypatch):
    monkeypatch.setattr(contamination, "PART_WORDS", 7)
    item = " ".join(f"w{i}" for i in range(60))
    docs = [(i, " ".join(f"w{j}" for j in range(i, i + 10))) for i in range(55)]
    found = find_contamination(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(1, item)], "item_id long, text string")
    )
    assert {r.doc_id for r in found.where("overlap.n_hit = 10").collect()} == set(range(51))


def test_removal_of_passages_and_documents(spark):
    item = "One two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(1, f"ä before, {item}! after"), (2, "clean text"), (3, None)], "doc_id long, text string")
    tests = spark.createDataFrame([(1, item)], "item_id long, text string")
    cut = {r.doc_id: r.text for r in remove_contamination(docs, tests).collect()}
    assert cut == {1: "ä before, ! after", 2: "clean text", 3: None}
    assert {r.doc_id for r in remove_contamination(docs, tests, whole=True).collect()} == {2, 3}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    tests = spark.createDataFrame([], "item_id long, text string")
    assert find_contamination(docs, tests).count() == 0
    one = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    assert find_contamination(one, tests).first().overlap.n_words == 2
