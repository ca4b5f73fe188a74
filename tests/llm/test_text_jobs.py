"""The jobs over a data folder, and the pipeline, against plain versions on small tables.

All texts here are made up for the tests.
"""

import hashlib
import os
import random
from zlib import crc32

import corpus_pipeline
import pytest
from playmart.llm import jobs
from tokenizers import Tokenizer

ENGLISH = "the of and to in that was his with as for had you not be her on at by which have or from this him but all she they were are".split()
GERMAN = "der die und das ich nicht ein zu mit auf sich den von ist es sie dem eine auch als an nach wie im war noch aber so hat über".split()
PASSAGE = "seven grey herons stood near our old mill while rain fell over quiet fields beyond town"
SHARED = "Subscribe to our weekly letter"


def made_documents() -> dict[int, tuple[str | None, str | None]]:
    """Prose in two languages by id; from 100 on, the cases that the jobs look for."""
    rng = random.Random(11)
    prose = lambda words, n: " ".join(w + rng.choice(["", "", "s", "en"]) for w in rng.choices(words, k=n))
    docs = {k: (prose(ENGLISH if k % 2 else GERMAN, 80), "en" if k % 2 else "de") for k in range(60)}
    docs |= {100 + k: (f"{prose(ENGLISH, 60)}\n {SHARED.upper()} \n{prose(ENGLISH, 30)}", "en") for k in range(12)}
    docs |= {200: docs[1], 201: (docs[3][0] + " ending", "en"), 202: (f"{prose(ENGLISH, 40)} {PASSAGE} {prose(ENGLISH, 40)}", "en")}
    return docs | {300: (None, None), 301: ("", "en"), 302: ("12 345 --- 67", "en"), 303: (prose(GERMAN, 5000), "de")}


DOCS = made_documents()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("texts"))
    rows = [(k, text, lang, "s") for k, (text, lang) in DOCS.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(k, k % 2) for k in DOCS], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("b", PASSAGE), ("a", f"{PASSAGE} again"), ("c", "not there at all"), ("d", None)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def by_id(rows) -> dict[int, tuple]:
    found = {r[0]: tuple(r)[1:] for r in rows.collect()}
    assert set(found) == set(DOCS)
    return found


def token_ids(text: str | None, end: int) -> list[int]:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end]


def checksum(ids: list[int]) -> int:
    return crc32(b"".join(x.to_bytes(4, "little") for x in ids))


def test_lines_of_ten_documents_go(spark, folder):
    want = {}
    for k, (text, _) in DOCS.items():
        lines = (text or "").split("\n")
        left = [x for x in lines if x.strip() != SHARED.upper()]
        want[k] = (len(lines), len(lines) - len(left), hashlib.sha256("\n".join(left).encode()).hexdigest())
    assert by_id(jobs.documents_without_common_lines(spark, folder)) == want


def test_benchmark_items_are_named_in_order(spark, folder):
    found = by_id(jobs.benchmark_passages_in_documents(spark, folder))
    none = hashlib.sha256(b"").hexdigest()
    for k, (words, hit, items, digest, contaminated) in found.items():
        assert (hit, items, digest, contaminated) == ((len(PASSAGE.split()), 2, hashlib.sha256(b"a,b").hexdigest(), True) if k == 202 else (0, 0, none, False))


def test_stored_tokens_follow_the_ids(spark, folder):
    found, at = by_id(jobs.stored_document_tokens(spark, folder)), 0
    for k in sorted(DOCS):
        ids = token_ids(DOCS[k][0], end=1)
        assert found[k] == (at, len(ids), checksum(ids))
        at += len(ids)


def test_packed_pieces_hold_all_tokens(spark, folder):
    rows = jobs.packed_documents(spark, folder).select("doc_id", "piece", "start", "length", "ids_crc32").collect()
    want = set()
    for k, (text, _) in DOCS.items():
        ids = token_ids(text, end=0)
        want |= {(k, n, at, len(ids[at : at + 2048]), checksum(ids[at : at + 2048])) for n, at in enumerate(range(0, len(ids), 2048))}
    assert sorted(map(tuple, rows)) == sorted(want) and any(r.piece for r in rows)


def test_held_out_documents_are_told_by_their_ids(spark, folder):
    for k, (held_out, language, score) in by_id(jobs.document_languages(spark, folder)).items():
        text, lang = DOCS[k]
        assert held_out == (crc32(str(k).encode()) % 4 == 2) and 0 <= score <= 1
        assert language == (lang if text and any(map(str.isalpha, text)) else "und")
    for k, (held_out, score, predicted) in by_id(jobs.document_quality_scores(spark, folder)).items():
        assert held_out == (crc32(str(k).encode()) % 3 == 1) and 0 <= score <= 1 and predicted == (score >= 0.5)


def test_copies_and_rules_cover_every_document(spark, folder):
    leaders = {k: component for k, (_, component) in by_id(jobs.near_copies_of_documents(spark, folder)).items()}
    assert leaders == {k: {200: 1, 201: 3}.get(k, k) for k in DOCS}
    assert {k for k, x in by_id(jobs.document_quality_rules(spark, folder)).items() if x[0] < 20} == {300, 301, 302}


def test_the_first_vector_of_a_group_is_kept(spark, tmp_path):
    vectors = [(4, [1.0, 0.0]), (2, [1.0, 0.1]), (9, [0.0, 1.0]), (1, None)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in jobs.links_of_embeddings(spark, str(tmp_path)).collect()}
    assert found == {4: (1, 2, False), 2: (1, 2, True), 9: (0, 9, True), 1: (0, 1, True)}


def test_conversations_count_what_is_trained(spark, tmp_path):
    turns = [(1, 0, "ann", "hi"), (1, 1, "bob", "hello")]
    spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").write.parquet(f"{tmp_path}/conversations.parquet")
    found = {r.speaker: r.trained_chars for r in jobs.conversations_by_participant(spark, str(tmp_path)).collect()}
    assert found == {"ann": len("hi<|end|>"), "bob": len("hello<|end|>")}


def test_pages_keep_their_ids(spark, tmp_path):
    spark.createDataFrame([(1, "u", "<p>a<p>b"), (2, None, None)], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    assert sorted(map(tuple, jobs.texts_of_pages(spark, str(tmp_path)).collect())) == [(1, "u", "a\n\nb"), (2, None, "")]


def test_pipeline_packs_clean_documents_once(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    gone = {200, 201, 202, 300, 301, 302}  # copies, a benchmark passage, and texts without letters
    assert {r.doc_id for r in rows} == set(DOCS) - gone
    text = DOCS[100][0].replace(f"\n {SHARED.upper()} ", "")
    assert [r.length for r in rows if r.doc_id == 100] == [len(token_ids(text, end=0))]


def test_stages_keep_columns_and_accept_empty_tables(spark, folder, tmp_path):
    docs = jobs.read(spark, folder, "documents")
    docs.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    jobs.read(spark, folder, "benchmark").limit(0).write.parquet(f"{tmp_path}/benchmark.parquet")
    assert not corpus_pipeline.run(spark, str(tmp_path)).collect()
    odd = docs.where("doc_id >= 200").selectExpr("*", "'x' AS _report", "1 AS hit")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, odd, folder).columns == odd.columns, name
