"""Spelling forms against all pairs of words compared. All words are made up."""

import random

import pytest
from playmart.llm import spelling


def near(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:k] + a[k + 1 :] == b for k in range(len(a)))


def plain(words: dict[str, int], factor: float = 2) -> set[tuple]:
    form, count = {}, {}
    for w, n in words.items():
        found = [v for v in words if near(v, w)]
        best = min(found, key=lambda v: (-words[v], v), default=None)
        form[w], count[w] = best if best and words[best] >= factor * n else None, len(found)

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, count[w], words.get(form[w])) for w, n in words.items()}


def made_words() -> dict[str, int]:
    rng = random.Random(6)
    words = {}
    for _ in range(60):
        word = "".join(rng.choices("abcdeéÿ×", k=rng.randint(1, 9)))
        for n in (900, 100, 100, 30, 7, 3, 3):
            words[word] = n
            at = rng.randrange(len(word) + 1)
            word = word[:at] + rng.choice(["", "a", "é"]) + word[at + rng.randint(0, 1) :] or "b"
    return words | {"x" * 5000: 3, "x" * 5001: 9, "abcde": 5, "abced": 5, "baced": 5, "日本語": 4, "日本": 9}


@pytest.mark.parametrize(("cell", "block"), [(20_000, 400_000), (5, 12)])
def test_forms_are_those_of_all_pairs(spark, monkeypatch, cell, block):
    monkeypatch.setattr(spelling, "CELL_WORDS", cell)
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block)
    words = made_words()
    rows = spark.createDataFrame([(n, w, 1) for w, n in words.items()], "n int, word string, form int").repartition(3)
    found = spelling.spelling_forms(rows).collect()
    assert len(found) == len(words) and set(map(tuple, found)) == plain(words)


def test_words_of_whole_texts_are_counted(spark):
    texts = ["Éclair ÉCLAIR éclair, naïve NAÏVE", None, "", "a1b2 hello-hello_Hello\nworlds", "hellO" + " worlds" * 2, "straße" * 2000]
    found = spelling.count_words(spark.createDataFrame([(k, t, k) for k, t in enumerate(texts)], "word long, text string, n int"), least_count=1)
    want = {"Éclair": 2, "éclair": 1, "naïve": 1, "naÏve": 1, "hello": 4, "worlds": 3, "straße" * 2000: 1}
    assert {r.word: r.n for r in found.collect()} == want


def test_no_words_give_no_forms(spark):
    words = spelling.count_words(spark.createDataFrame([(None,), ("a b",)], "text string"))
    assert not spelling.spelling_forms(words).collect()
