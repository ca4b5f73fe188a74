"""Each text operator against a plain version, an exact round trip or held-out accuracy.

All texts here are made up for the tests.
"""


import os
import random
import re
import time
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from playmart.llm import chat, decontamination, jaccard_join, language_id, line_dedup, packing, quality_model, quality_rules, token_store
from playmart.llm.encoding import default_tokenizer
from playmart.llm.html_text import visible_text
from playmart.session import new_work_dir
from pyspark.sql import functions as F

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
KIND = "source string, doc_id long, text string, lang string, key string, length string"


def made_texts(seed: int = 5) -> list[str | None]:
    """Prose, copies with a few words changed, shared lines, and odd texts."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 8))) for _ in range(300)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(60)]
    for base in texts[:12]:
        for edits in range(6):
            copy = base.split(" ")
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    texts += [f"{x}\n  Shared LINE of all {chr(9)}\n{x[:20]}" for x in texts[20:45]]
    return [*texts, None, "", " \n\t", "...", "A", "É é", "x" * 30_000, " ".join(words * 30), texts[0].upper()]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [("s", k, x, None if k % 9 == 0 else "xx", "k", "l") for k, x in enumerate(made_texts())]
    return spark.createDataFrame(rows, KIND).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], KIND)


def texts_of(docs) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in docs.collect()}


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80), (1, 50)])
def test_near_copies_are_the_components_of_all_links(docs, size, percent):
    sets = {}
    for k, text in texts_of(docs).items():
        w = WORDS.findall(text.translate(LOWER))
        sets[k] = {tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()
    label = {k: k for k in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and label[a] != label[b]:
            low, high = sorted((label[a], label[b]))
            label = {k: low if v == high else v for k, v in label.items()}
    found = {tuple(r) for r in jaccard_join.near_copies(docs, size, percent).collect()}
    assert found == {(k, len(s), label[k]) for k, s in sets.items()}


def test_blocks_in_parts_lose_no_link(docs, monkeypatch):
    whole = sorted(jaccard_join.near_copies(docs, 3, 80).collect())
    monkeypatch.setattr(jaccard_join, "BLOCK_POINTS", 4)
    monkeypatch.setattr(jaccard_join, "BLOCK_GRAMS", 300)
    assert sorted(jaccard_join.near_copies(docs, 3, 80).collect()) == whole


def test_copies_without_an_id_cut_no_link(spark):
    words = [f"w{k}" for k in range(60)]
    rows = [(None, " ".join(words)), (5, " ".join(words)), (2, " ".join(words[1:]))]
    found = jaccard_join.near_copies(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), 3, 90)
    assert {r.doc_id: r.component_id for r in found.collect()} == {None: 2, 5: 2, 2: 2}


def test_sets_of_millions_are_still_compared():
    size, parts = 2_400_000, np.zeros(3, np.int64)
    grams = np.concatenate([np.arange(k, k + size, dtype=np.uint64) for k in (0, 9_000, 2 * size)])
    first = np.arange(4) * size
    assert jaccard_join.connect(grams, first, parts, 90).tolist() == [0, 0, 2]
    points, ends = np.full(3 * 128, 255, np.uint8), np.arange(4) * 128
    assert jaccard_join.candidates(points, ends, np.array([900, 909, 1023]), parts, 95).tolist() == [0, 0, 2]


@pytest.mark.parametrize("percent", [30, 80])
def test_points_of_any_two_sizes_bound_their_overlap(percent):
    rng = np.random.default_rng(percent)
    sets = [np.unique(rng.integers(0, 2**50, n, dtype=np.uint64)) for n in (3, 200, 1000, 1023, 4000, 9000)]
    sets += [np.unique(np.r_[x[: int(len(x) * share)], rng.integers(0, 2**50, int(len(x) * more), dtype=np.uint64)]) for x in sets for share, more in ((0.9, 0), (1, 0.2), (0.5, 0), (1, 1.5), (0.8, 0.1))]
    first = np.r_[0, np.cumsum([len(x) for x in sets])]
    label = np.arange(len(sets))
    for a, b in combinations(range(len(sets)), 2):
        both = len(np.intersect1d(sets[a], sets[b]))
        if both * 100 >= percent * (len(sets[a]) + len(sets[b]) - both):
            label[label == label[b]] = label[a]
    found = jaccard_join.connect(np.concatenate(sets), first, np.zeros(len(sets), int), percent)
    assert {tuple(np.flatnonzero(found == k)) for k in found} == {tuple(np.flatnonzero(label == k)) for k in label}


def test_common_lines_go_whatever_the_batches(docs):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    texts = texts_of(docs)
    count = Counter(k for x in texts.values() for k in {key(line) for line in x.split("\n")})
    want = {}
    for k, x in texts.items():
        lines = x.split("\n")
        left = [line for line in lines if not key(line) or count[key(line)] < 10]
        want[k] = ("\n".join(left), len(lines), len(lines) - len(left))
    assert sum(x[2] for x in want.values()) >= 25
    for parts in (1, 6):
        batches = [docs.where(F.col("doc_id") % parts == k) for k in range(parts)]
        kept = line_dedup.drop_common_lines(batches, report="key").collect()
        assert {r.doc_id: (r.text, *r.key) for r in kept} == want


def test_later_batches_skip_what_merged_runs_know(spark):
    runs = line_dedup.LineRuns(spark, least=2, fan_in=2)
    for k in range(3):
        runs.add(spark.createDataFrame([(1,), (1,), (10 + k,)], "key long"))
    assert sorted(r.key for r in runs.levels[0][0].collect()) == [12]
    assert [r.key for r in runs.common().collect()] == [1]


def test_documents_of_many_common_lines(spark):
    lines = [f"line {k}" for k in range(8000)]
    docs = spark.createDataFrame([(k, "\n".join([*lines, f"own {k}"])) for k in range(10)], "doc_id long, text string")
    assert {r.text for r in line_dedup.drop_common_lines([docs]).collect()} == {f"own {k}" for k in range(10)}


def test_tokens_come_back_from_the_store(spark, docs):
    from tokenizers import Tokenizer

    path = new_work_dir(spark, "test-tokens")
    token_store.write_tokens(docs, path, default_tokenizer())
    tokenizer, at = Tokenizer.from_file(default_tokenizer()), 0
    texts = texts_of(docs)
    rows = sorted(token_store.read_tokens(spark, path).collect())
    assert [r.doc_id for r in rows] == sorted(texts)
    for r in rows:
        ids = [*tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids, 1]
        assert (r.start, r.n_tokens, r.ids) == (at, len(ids), b"".join(i.to_bytes(4, "little") for i in ids))
        at += len(ids)
    assert sorted(token_store.read_tokens(spark, path, [3, 70, -1]).collect()) == [r for r in rows if r.doc_id in (3, 70)]


def test_no_frequent_pair_is_left():
    rng = np.random.default_rng(3)
    passage = rng.integers(0, 49_000, 700)
    docs = [*[np.r_[rng.integers(0, 49_000, 5), passage] for _ in range(8)], np.full(5000, 7), np.zeros(0, int), rng.integers(0, 9, 3000)]
    ids, first = np.concatenate(docs), np.r_[0, np.cumsum([len(x) for x in docs])]
    symbols, ranges, rules = token_store.compress(ids, first)
    lengths = token_store.expansion_lengths(rules)
    assert (token_store.expand(symbols, rules, lengths) == ids).all() and lengths.max() >= 350
    pairs = Counter()
    for a, b in zip(ranges[:-1], ranges[1:]):
        pairs.update({(x, y) for x, y in zip(symbols[a : b - 1].tolist(), symbols[a + 1 : b].tolist())})
    assert max(pairs.values()) < 6


def test_matches_are_all_runs_of_benchmark_words(spark, docs):
    texts = texts_of(docs)
    items = spark.createDataFrame([(1, texts[3]), (2, "nowhere to be found " * 4), (3, None), (4, ""), (5, "É é"), (6, " ".join(texts[4].split()[2:16]))], "item_id long, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = lambda x: word.findall((x or "").translate(LOWER))
    windows = {tuple(w[k : k + 10]) for r in items.collect() if (w := split(r.text)) for k in range(max(1, len(w) - 9))}
    for r in decontamination.find_matches(docs, items, report="source").collect():
        w = split(texts[r.doc_id])
        hit = {k + i for n in (2, 10) for k in range(len(w) - n + 1) if tuple(w[k : k + n]) in windows for i in range(n)}
        assert (r.source.words, r.source.hit) == (len(w), len(hit)), r.doc_id
        assert {k for m in r.source.matches for k in range(m["at"], m["at"] + m["length"])} == hit


def test_packing_fills_sequences_without_gaps(docs):
    pieces = packing.cut_pieces(docs, default_tokenizer(), capacity=256)
    rows = packing.best_fit(pieces, 256).collect()
    fill = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == fill[r.sequence_id] and len(r.ids) == 4 * r.length
        fill[r.sequence_id] += r.length
    assert max(fill.values()) <= 256 and len(fill) <= 1.05 * sum(fill.values()) / 256 + 1
    assert {r.doc_id for r in rows} == set(texts_of(docs))


def test_quality_rules_count_like_plain_code(docs):
    texts = texts_of(docs)
    rows = docs.select("doc_id", quality_rules.judge(quality_rules.learn_references(docs), F.col("text")).alias("x")).collect()
    for k, x in ((r.doc_id, r.x) for r in rows):
        text = texts[k]
        words, seen, again = WORDS.findall(text), set(), 0
        for line in text.split("\n"):
            if WORDS.search(line):
                again += line in seen
                seen.add(line)
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        repeated = {i + j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(8)}
        assert tuple(x)[:5] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(repeated))
        assert x.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (x.base_failed and x.kept)


def test_models_hold_on_documents_they_have_not_seen(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    train, test = docs.where("doc_id % 3 > 0"), docs.where("doc_id % 3 = 0")
    found = test.select("lang", language_id.identify(language_id.learn(train), F.col("text"))["language"].alias("found"))
    assert found.where("lang = found").count() >= 0.97 * found.count()
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    described = docs.select(F.col("doc_id").alias("id"), quality_model.features(F.col("text")).alias("features")).join(labels, F.col("id") == F.col("doc_id"))
    model = quality_model.train(described.where("id % 3 > 0"))
    scored = described.where("id % 3 = 0").select("label", quality_model.score(model, F.col("features")).alias("score"))
    assert scored.where("(score >= 0.5) = (label = 1)").count() >= 0.95 * scored.count()


def test_each_speaker_is_the_assistant_once(spark):
    turns = [(1, 0, "system", "be kind"), (1, 1, "ann", "hi"), (1, 2, "bob", "hello"), (1, 3, "ann", None), (None, 1, "cy", "alone"), (2, 0, "system", "x"), (3, 0, None, "who")]
    rows = chat.rotate(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert sorted((str(r.conv_id), r.speaker) for r in rows) == [("1", "ann"), ("1", "bob"), ("3", "unknown"), ("None", "cy")]
    for r in rows:
        at, trained = 0, []
        for run in r.mask:
            if run.trained:
                trained.append(r.text[at : at + run.length])
            at += run.length
        assert at == len(r.text)
        if r.conv_id == 1:
            assert trained == (["hi<|end|>", "<|end|>"] if r.speaker == "ann" else ["hello<|end|>"])


@pytest.mark.parametrize(("html", "text"), [
    (None, ""), ("", ""), ("plain", "plain"), ("<p>a <b>b</b>\n c<p>d<br>e", "a b c\n\nd\ne"),
    ("<ul><li>a<li>b<ol><li>x<li>y</ol></ul>z", "- a\n- b\n  1. x\n  2. y\n\nz"),
    ("<table><tr><th>Name<th>N<tr><td>Long name<td>1</table>", "Name       N\nLong name  1"),
    ("<head><title>t</title></head><div hidden>x<p>y</div><script>'</p>'</script>a &lt; b", "a < b"),
    ("<pre>\n a\n  b</pre>", " a\n  b"), ("</p></td>a<td>b</table>", "a\nb"), ("<div>" * 5000 + "deep", "deep"),
])
def test_pages_read_as_they_look(html, text):
    assert visible_text(html) == text


@pytest.mark.parametrize(("html", "text"), [
    ("<head><title>t</title><p>Hello", "Hello"), ("<html><head><meta charset=x>\n<title>t</title>\nHello <b>you</b>", "Hello you"),
    ("<head><noframes>n</noframes><style>s</style><img src=x>a</head>b", "ab"), ("a<head> b", "a b"),
])
def test_head_ends_where_content_begins(html, text):
    assert visible_text(html) == text


@pytest.mark.parametrize(("attributes", "shown"), [
    ('class="flex hidden md:block"', True), ('title="The hidden valley"', True), ("data-hidden=1 alt='display:none'", True),
    ('style="--display:none; color:red"', True), ('hidden style="display:block"', True),
    ("hidden", False), ("class=x HIDDEN=''", False), ("id=a hidden/", False), ('style="color:red; Display : none"', False), ("style=visibility:hidden", False),
])
def test_only_attributes_that_hide_do(attributes, shown):
    assert visible_text(f"a<div {attributes}>b</div>") == ("a\nb" if shown else "a")


@pytest.mark.parametrize(("html", "text"), [
    ("<div>a <svg/>b</div>c", "a b\nc"), ("a<svg class='i' />b", "ab"), ("a<svg><title/><path d='M0'/><svg/>x</svg>b", "ab"), ("a<svg width=1/>x</svg>b", "ab"),
])
def test_closed_drawings_hide_nothing_else(html, text):
    assert visible_text(html) == text


@pytest.mark.parametrize(("html", "text"), [
    ("<pre><span>x = 1</span>\n<span>y = 2</span></pre>z", "x = 1\ny = 2\n\nz"), ("a<pre>\r\n\r\n b\r\n\r\n  c\r\n</pre>", "a\n\n b\n\n  c"),
    ("<pre>a<br>b\n\n<b>c</b></pre>", "a\nb\n\nc"),
])
def test_lines_of_code_stay_apart(html, text):
    assert visible_text(html) == text


@pytest.mark.parametrize(("html", "text"), [
    ("<div data-x=it's>Hello</div><p>World</p>", "Hello\n\nWorld"), ("<div it's>a</div>b", "a\nb"), ('<a href=/q?x="y>link</a> b', "link b"),
    ("<a title = 'x > y'>link</a>", "link"), ('<a title="', ""),
])
def test_a_quote_opens_a_value_only_after_an_equals_sign(html, text):
    assert visible_text(html) == text


@pytest.mark.parametrize(("rows", "text"), [
    ("<tr><td rowspan=2>a<td>b<td>c<tr><td>d<td>e", "a  b  c\n   d  e"), ("<tr><td rowspan=0>a<td>b<tr><td>c<tr><td>d", "a  b\n   c\n   d"),
    ("<tr><td colspan=2>wide<td>x<tr><td>a<td>b<td>c", "wide  x\na  b  c"), ("<tr><td colspan='900'>a<td>b", "a  b"),
    ("<tr><td>a<td rowspan=2>b<td>c<tr><td>d<td>e<tr><td>f<td>g<td>h", "a  b  c\nd     e\nf  g  h"), ("<tr><td colspan=x rowspan=-1>a<td>b", "a  b"),
])
def test_cells_stand_under_their_columns(rows, text):
    assert visible_text(f"<table>{rows}</table>") == text


@pytest.mark.parametrize("html", ["<div>" * 100_000 + "deep", "<p><button>" + "<div>" * 100_000 + "deep", "<b><table><td>" + "<i>" * 50_000 + "</b>" * 50_000 + "deep"])
def test_deep_pages_take_time_in_proportion(html):
    start = time.process_time()
    assert visible_text(html) == "deep"
    assert time.process_time() - start < 20  # about a second; a scan of all open elements for each tag takes minutes


def test_empty_tables_give_empty_results(spark, empty):
    assert not jaccard_join.near_copies(empty).collect()
    assert not line_dedup.drop_common_lines([empty]).collect()
    assert not decontamination.find_matches(empty, spark.createDataFrame([], "item_id long, text string")).collect()
    assert not packing.best_fit(packing.cut_pieces(empty, default_tokenizer(), 8), 8).collect()
    assert language_id.learn(empty).languages == []
    assert not empty.select(quality_rules.judge(quality_rules.learn_references(empty), F.col("text"))).collect()
    path = new_work_dir(spark, "test-tokens")
    token_store.write_tokens(empty, path, default_tokenizer())
    assert not token_store.read_tokens(spark, path).collect()
    assert not chat.rotate(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect()


def test_nothing_learned_is_still_defined(spark, docs, empty):
    found = docs.select(language_id.identify(language_id.learn(empty), F.col("text")).alias("x")).select("x.*").distinct().collect()
    assert [tuple(r) for r in found] == [("und", 0.0)]
    model = quality_model.fit(np.zeros((0, len(quality_model.FEATURES))), np.zeros(0))
    scores = docs.select(quality_model.score(model, quality_model.features(F.col("text"))).alias("x")).distinct().collect()
    assert [r.x for r in scores] == [0.5]
