"""Alignment of two tokenizers against whole texts encoded at once. All texts are made up."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from playmart.llm import token_alignment
from playmart.llm.token_alignment import align_tokens

ODD = [None, "", " ", "a", "a  b", "  x\n y\t", "it's <|endoftext|> or </s>", "▁ underline", "x▁y z", "　wide　 blank", "é́ ß ﬁ x   y", "👩‍👩‍👧 日本語 text", "a\x1c b\x00c", "n" * 9000, "<0x0A> \r\n\r\n  end ", "tail "]


def paths() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def plain(texts: dict[int, str | None]) -> dict[int, tuple]:
    aligner, found, count = token_alignment.Aligner(*paths()), {}, Counter()
    for k, text in texts.items():
        a = aligner.a.encode(" " + (text or ""), add_special_tokens=False).ids
        b = aligner.b.encode(text or "")
        x, y = [aligner.bytes_a[i] for i in a], [aligner.bytes_b[i] for i in b]
        if not text or not b"".join(x) == b"".join(y) == (" " + text).encode():
            found[k] = ([], [], [], [])
            continue
        ends_a, ends_b = np.cumsum([len(t) for t in x]).tolist(), np.cumsum([len(t) for t in y]).tolist()
        links = [(i, j) for j in range(len(b)) for i in range(max(0, np.searchsorted(ends_a, ends_b[j - 1] if j else 0, "right")), len(a)) if ends_a[i] - len(x[i]) < ends_b[j]]
        groups, i, j = [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            p, q = ends_a.index(end) + 1, ends_b.index(end) + 1
            groups.append(",".join(map(str, a[i:p])) + "|" + ",".join(map(str, b[j:q])))
            i, j = p, q
        found[k] = (a, b, groups, [(b[j], a[i]) for i, j in links])
        count.update(found[k][3])
    highest = Counter()
    for (b, _), n in count.items():
        highest[b] = max(highest[b], n)
    return {k: (len(a), len(b), len(g), len(n), sum(count[p] == highest[p[0]] for p in n), sum(count[p] for p in n), ";".join(g)) for k, (a, b, g, n) in found.items()}


@pytest.mark.parametrize(("records", "fan_in", "words"), [(2_000_000, 64, 200_000), (500, 2, 50)])
def test_alignment_is_that_of_whole_texts(spark, monkeypatch, records, fan_in, words):
    rng = random.Random(1)
    some = ["the", "of", "tokenization", "Straße", "don't", "(x+1)", "re-use,", "1234567", "ÀÉ", "\n", "  ", "🙂"]
    texts = dict(enumerate([*ODD, *[" ".join(rng.choices(some, k=rng.randint(1, 60))) for _ in range(60)]]))
    for name, value in (("RUN_RECORDS", records), ("FAN_IN", fan_in), ("WORDS", words)):
        monkeypatch.setattr(token_alignment, name, value)
    docs = spark.createDataFrame([(t, k, "x") for k, t in texts.items()], "text string, doc_id long, groups string").repartition(4)
    rows = align_tokens(docs, *paths()).collect()
    assert {r.doc_id: tuple(r)[1:] for r in rows} == plain(texts)


def test_merged_runs_hold_each_pair_once():
    rng = np.random.default_rng(2)
    runs, want = [], Counter()
    for size in (1, 200_000, 70_000, 3):
        rows = np.zeros(size, token_alignment._TOTAL)
        rows["pair"], rows["links"] = np.sort(rng.choice(1_000_000, size, replace=False)), rng.integers(1, 9, size)
        runs.append(token_alignment._packed(rows))
        want.update(dict(zip(rows["pair"].tolist(), rows["links"].tolist())))
    merged = np.concatenate(list(token_alignment.merge_runs(runs)))
    assert (np.diff(merged["pair"].astype(int)) > 0).all()
    assert dict(zip(merged["pair"].tolist(), merged["links"].tolist())) == want


def test_empty_table_and_repeated_rows(spark):
    kind = "doc_id long, text string"
    assert not align_tokens(spark.createDataFrame([], kind), *paths()).collect()
    rows = align_tokens(spark.createDataFrame([(1, "one word"), (1, "one word"), (None, "word")], kind), *paths(), digest=True).collect()
    assert sorted((str(r.doc_id), r.n_links, r.count_sum, len(r.groups)) for r in rows) == [("1", 2, 5, 64), ("1", 2, 5, 64), ("None", 1, 3, 64)]
