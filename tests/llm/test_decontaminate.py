"""Benchmark passages in texts, against brute force over small made-up rows."""

import random
import re

import pytest

from shelfwise.llm import decontaminate

ITEMS = [
    (1, "one two three four five six seven eight nine ten eleven twelve"),
    (10, "Short item é1"),
    (2, "a b c d e f g h i j"),
    (2, "a b c d e f g h i j"),
    (None, "no id for these words at all but still eleven of them"),
    (3, None),
    (4, " .,! "),
    (5, "five SIX seven eight nine ten eleven twelve, thirteen fourteen fifteen"),
]


def _words(text):
    lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def _brute(text, items, size=10):
    own, hit, names = _words(text), set(), set()
    for name, item in items:
        test = _words(item)
        for at in range(max(1, len(test) - size + 1)) if test else ():
            window = test[at : at + size]
            for i in range(len(own) - len(window) + 1):
                if own[i : i + len(window)] == window:
                    hit.update(range(i, i + len(window)))
                    names |= {str(name)} - {"None"}
    return len(own), sorted(hit), sorted(names)


def _texts():
    rng = random.Random(3)
    pool = [t for _, t in ITEMS if t] + ["filler", "one two three", "x" * 5000, "\n\n", "ÉCOLE", "\x00", "a b c d e f g h i j k"]
    texts = [None, "", " \n", "short ITEM é1!", "short item", "a b c d e f g h i", "😀 short-item_é1 end"]
    return texts + [" ".join(rng.choices(pool, k=rng.randrange(1, 9))) for _ in range(60)]


@pytest.mark.parametrize("held", [250_000, 4])
def test_passages_equal_brute_force(spark, monkeypatch, held):
    monkeypatch.setattr(decontaminate, "SET_WINDOWS", held)
    texts = _texts()
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'old' as found")
    got = {r.doc_id: r.found for r in decontaminate.find_test_passages(documents, items).collect()}
    for i, text in enumerate(texts):
        runs = [k for r in got[i].runs for k in range(r.start, r.end)]
        assert (got[i].n_words, runs, got[i]["items"]) == _brute(text, ITEMS)


def test_passages_or_documents_are_removed(spark):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    rows = [(1, "Before: A b c d e f g h i J, after."), (2, "clean text stays\n as it is"), (3, None), (4, "short item é1 short item é1")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    clean = {r.doc_id: r.text for r in decontaminate.without_test_passages(documents, items).collect()}
    assert clean == {1: "Before: , after.", 2: rows[1][1], 3: None, 4: ""}
    assert {r.doc_id for r in decontaminate.without_contaminated(documents, items).collect()} == {2, 3}
    assert decontaminate.find_test_passages(documents.where("false"), items).isEmpty()
    none = decontaminate.find_test_passages(documents, items.where("false")).collect()
    assert len(none) == 4 and all(r.found.runs == [] for r in none)
