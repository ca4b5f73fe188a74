"""Words grouped with the more usual word that they are probably a variant of.

Two words are near if one inserted, deleted or replaced character parts them.

1. Tasks count the words of whole texts; rare and short words are left out.
2. A word is a point: its letters' counts. An edit moves it by two at most: a replacement
   takes one letter and adds another, a deletion takes one.
3. For each length, a k-d tree over a sample of the points parts them into cells. A word goes
   to its own cell, and to those cells of its length and of the length below whose box an
   edit can reach.
4. Each cell grows a k-d tree over its own words and searches it for all that came, by length
   pairs. The words found are compared letter by letter.
5. Each word's form is its most usual near word, if that is far more usual; forms are
   followed to the last one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.tables import dealt, stored
from playmart.llm.words import slices

#: Words of a length that make a cell, words sampled for the cells, and distinct words that a
#: task counts before it gives them out.
CELL_WORDS, SAMPLE_WORDS, TASK_WORDS = 20_000, 100_000, 500_000
#: Words in a cell, with those that came to be compared, that a task holds at once.
BLOCK_WORDS = 400_000

_DIMENSIONS = 32
_WORD = re.compile("[a-zÀ-ÿ]+")


def count_words(docs: DataFrame, text: str = "text", least_length: int = 5, least_count: int = 3) -> DataFrame:
    """(word, n) for runs of Latin letters, A-Z lower-cased, in all texts together.

    Letters are A-Z, a-z and U+00C0 to U+00FF. A missing text has none.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in slices(batches, "text"):
            for x in batch.column("text").to_pylist():
                if x:
                    counts.update(_WORD.findall(x.encode().lower().decode()))
            if len(counts) > TASK_WORDS:
                yield pa.RecordBatch.from_pydict({"word": list(counts), "n": list(counts.values())})
                counts.clear()
        if counts:
            yield pa.RecordBatch.from_pydict({"word": list(counts), "n": list(counts.values())})

    words = docs.select(F.col(text).alias("text")).mapInArrow(count, "word string, n long").where(F.length("word") >= least_length)
    return words.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def letters_of(words: list[str]) -> np.ndarray:
    """Code points of words of one length, a row each."""
    return np.array(words, f"<U{len(words[0])}").view(np.uint32).reshape(len(words), -1)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """Each word's counts of letters, some of which share a count; 255 stands for more."""
    at = np.arange(len(letters))[:, None] * _DIMENSIONS + letters % _DIMENSIONS
    return np.minimum(np.bincount(at.ravel(), minlength=len(letters) * _DIMENSIONS), 255).astype(np.uint8).reshape(-1, _DIMENSIONS)


class LetterTree:
    """K-d tree over letter counts. A leaf holds up to `most` points, or points all alike."""

    def __init__(self, points: np.ndarray, most: int) -> None:
        self.splits: list[tuple[int, int, int, int] | None] = []
        self.leaves: dict[int, np.ndarray] = {}
        waiting = [(np.arange(len(points)), None)]
        while waiting:
            rows, side = waiting.pop()
            node = len(self.splits)
            self.splits.append(None)
            if side is not None:
                parent, left = side
                dimension, least, a, b = self.splits[parent]
                self.splits[parent] = (dimension, least, node, b) if left else (dimension, least, a, node)
            held = points[rows]
            least = held.mean(0).astype(np.uint8) + np.array([[0], [1]], np.uint8)
            share = np.abs((held >= least[:, None]).mean(1) - 0.5) if len(rows) > most else np.full(least.shape, 0.5)
            which, dimension = np.unravel_index(share.argmin(), share.shape)
            if share[which, dimension] == 0.5:
                self.leaves[node] = rows
                continue
            self.splits[node] = (int(dimension), int(least[which, dimension]), -1, -1)
            right = held[:, dimension] >= least[which, dimension]
            waiting += [(rows[~right], (node, True)), (rows[right], (node, False))]

    def reach(self, points: np.ndarray, more: int, fewer: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Leaves, each with the points that may have a partner there of up to `more` letters
        added and `fewer` taken, and whether a point lies in the leaf's own box."""
        waiting = [(0, np.arange(len(points)), points, np.full(len(points), more), np.full(len(points), fewer))]
        while waiting:
            node, rows, held, up, down = waiting.pop()
            if not len(rows):
                continue
            if self.splits[node] is None:
                yield node, rows, (up == more) & (down == fewer)
                continue
            dimension, least, left, right = self.splits[node]
            count = held[:, dimension].astype(np.int64)
            for child, edge, rise, fall in ((left, least - 1, 0, np.maximum(count - least + 1, 0)), (right, least, np.maximum(least - count, 0), 0)):
                fits = np.flatnonzero((rise <= up) & (fall <= down))
                moved = held[fits]
                outside = (moved[:, dimension] >= least) if child == left else (moved[:, dimension] < least)
                moved[outside, dimension] = edge
                waiting.append((child, rows[fits], moved, (up - rise)[fits], (down - fall)[fits]))


def _marks(points: np.ndarray) -> np.ndarray:
    """A bit for each letter held once, and one for each held twice."""
    return np.packbits(np.concatenate([points > 0, points > 1], 1), axis=1).view(np.uint64).ravel()


def one_replaced(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a != b).sum(1) == 1


def one_deleted(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether `a`, of one letter more, is `b` with a letter inserted."""
    ahead = a[:, :-1] != b
    first = np.where(ahead.any(1), ahead.argmax(1), b.shape[1])
    return ~((a[:, 1:] != b) & (np.arange(b.shape[1]) >= first[:, None])).any(1)


def near_pairs(words: list[str], own: np.ndarray, size: int, part: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Near words a and b, where b is one of the cell's own words, of length `size`, and a is a
    later one of them or one that came. If dealt in parts, only pairs across these count."""
    lengths = np.array([len(w) for w in words])
    index = np.flatnonzero(own)
    if not len(index):
        return
    letters = letters_of([words[k] for k in index])
    points = letter_counts(letters)
    tree, marks = LetterTree(points, 64), _marks(points)
    for length, more, test in ((size, 1, one_replaced), (size + 1, 0, one_deleted)):
        asked = np.flatnonzero(lengths == length)
        if not len(asked):
            continue
        asked_letters = letters_of([words[k] for k in asked])
        asked_points = letter_counts(asked_letters)
        asked_marks = _marks(asked_points)
        for leaf, rows, _ in tree.reach(asked_points, more, 1):
            held = tree.leaves[leaf]
            for at in range(0, len(rows), max(1, 2_000_000 // (len(held) * (size + 1)))):
                some = rows[at : at + max(1, 2_000_000 // (len(held) * (size + 1)))]
                a, b = np.nonzero(np.bitwise_count(asked_marks[some][:, None] ^ marks[held]) <= 1 + more)
                a, b = some[a], held[b]
                fits = ~own[asked[a]] | (asked[a] > index[b])
                if part is not None:
                    fits &= part[asked[a]] != part[index[b]]
                a, b = a[fits], b[fits]
                near = test(asked_letters[a], letters[b])
                yield asked[a[near]], index[b[near]]


def _near_of_block(rows: pa.Table) -> pa.Table:
    """Each word's number of near words in a block, and the most usual of them."""
    words, n = rows["word"].to_pylist(), rows["n"].to_numpy()
    part = rows["part"].to_numpy() if rows["low"][0] != rows["high"][0] else None
    order = sorted(range(len(words)), key=lambda k: (-n[k], words[k]))
    rank = np.empty(len(words), np.int64)
    rank[order] = np.arange(len(words))
    near, best = np.zeros(len(words), np.int64), np.full(len(words), len(words))
    for a, b in near_pairs(words, rows["own"].to_numpy(), rows["size"][0].as_py(), part):
        for x, y in ((a, b), (b, a)):
            np.add.at(near, x, 1)
            np.minimum.at(best, x, rank[y])
    found = np.flatnonzero(near)
    form = [order[k] for k in best[found]]
    return pa.table({"word": [words[k] for k in found], "near": near[found], "form": pa.array([words[k] for k in form], pa.string()), "form_n": n[form].astype(np.int64) if form else np.zeros(0, np.int64)}, pa.schema([("word", pa.string()), ("near", pa.int64()), ("form", pa.string()), ("form_n", pa.int64())]))


def _cell_trees(words: DataFrame) -> dict[int, LetterTree]:
    """For each length of many words, a tree whose leaves are its cells."""
    sizes = {r.size: r.n for r in words.groupBy(F.length("word").alias("size")).agg(F.count("*").alias("n")).where(F.col("n") > CELL_WORDS).collect()}
    if not sizes:
        return {}
    share = SAMPLE_WORDS / sum(sizes.values())
    sample = [r.word for r in words.where(F.length("word").isin(*sizes) & (F.pmod(F.xxhash64("word"), F.lit(1 << 40)) < share * (1 << 40))).select("word").collect()]
    trees = {}
    for size, n in sizes.items():
        if own := [w for w in sample if len(w) == size]:
            trees[size] = LetterTree(letter_counts(letters_of(own)), max(1, len(own) * CELL_WORDS // n))
    return trees


def spelling_forms(words: DataFrame, factor: float = 2) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every row of `words` (word, n), each word once.

    `form` is the near word of largest n (of several, the first in code-point order), if its n
    is at least `factor` times the word's own, else NULL; `root` is where forms lead at last,
    the word itself if it has none. `n_near` counts all near words. Use a `factor` over 1.
    """
    words = stored(words.where("word != ''").select("word", F.col("n").cast("long").alias("n")), "words")
    trees = _cell_trees(words)

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "word", most_rows=10_000):
            texts, n = batch.column("word").to_pylist(), batch.column("n").to_numpy()
            lengths = np.array([len(w) for w in texts])
            for length in np.unique(lengths).tolist():
                rows = np.flatnonzero(lengths == length)
                points = letter_counts(letters_of([texts[k] for k in rows]))
                home, sent = np.zeros(len(rows), np.int64), []
                if length in trees:
                    found = list(trees[length].reach(points, 1, 1))
                    for leaf, some, inside in found:
                        home[some[inside]] = leaf
                    sent += [(length, leaf, some[home[some] < leaf], False) for leaf, some, _ in found]
                sent += [(length, leaf, np.flatnonzero(home == leaf), True) for leaf in np.unique(home).tolist()]
                if length > 1:
                    below = trees[length - 1].reach(points, 0, 1) if length - 1 in trees else [(0, np.arange(len(rows)), None)]
                    sent += [(length - 1, leaf, some, False) for leaf, some, _ in below]
                for size, cell, some, own in sent:
                    if len(some):
                        yield pa.RecordBatch.from_pydict({"size": np.full(len(some), size, np.int32), "cell": np.full(len(some), cell, np.int32), "own": np.full(len(some), own), "word": [texts[k] for k in rows[some]], "n": n[rows[some]]})

    members = stored(words.mapInArrow(cells, "size int, cell int, own boolean, word string, n long"), "word-cells")
    blocks = dealt(members, ["size", "cell"], "word", BLOCK_WORDS)
    near = blocks.groupBy("size", "cell", "low", "high").applyInArrow(_near_of_block, "word string, near long, form string, form_n long")
    best = near.groupBy("word").agg(F.sum("near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best"))
    usual = -F.col("best.less") >= factor * F.col("n")
    forms = stored(words.join(best, "word", "left").select("word", F.when(usual, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, -F.col("best.less")).alias("form_n")), "forms")

    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = step.select("word", "root")
        if not step.where("moved").limit(1).count():
            break
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
