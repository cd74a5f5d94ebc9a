"""The pipeline's stages and the reports, on small tables made up for the tests."""

import hashlib
import os
import random
import re

import numpy as np
import pytest

import corpus_pipeline
from barwright.llm import reports

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not TOKENIZERS, reason="needs tokenizer files")
DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
STAGES = dict(corpus_pipeline.STAGES)


def _text(seed, size=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeiourstlnm") for _ in range(rng.randrange(2, 9))) for _ in range(size))


def _write(spark, root, docs, **tables):
    """The corpus tables as Parquet; those not given are empty."""
    schemas = {"documents": DOCS, "benchmark": "item_id bigint, text string", "labels": "doc_id bigint, quality int, toxic int",
               "embeddings": "vec_id bigint, embedding array<float>, label int", "pages": "page_id bigint, url string, html string"}
    rows = {"documents": [(i, t, "en", "web", len(t or "")) for i, t in docs]} | tables
    for name, schema in schemas.items():
        spark.createDataFrame(rows.get(name, []), schema).write.parquet(f"{root}/{name}.parquet")
    return spark.read.parquet(f"{root}/documents.parquet")


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    # the credential is made up; the insults stand in a text of their own
    item = _text(1, 40)
    docs = [(1, _text(2)), (2, _text(2) + " more"), (3, f"{_text(3)} {item}"), (4, f"{_text(4)} password: hunter2hunter2"), (5, "stupid idiot " * 20),
            (6, None), (7, ""), (8, "..."), (9, _text(5)), (9, _text(5)), (9, _text(5) + " again"), (10, _text(6, 3000))]
    root = str(tmp_path_factory.mktemp("corpus"))
    return root, _write(spark, root, docs, benchmark=[(1, item)])


def _ids(frame):
    return sorted(r.doc_id for r in frame.select("doc_id").collect())


def test_each_stage_does_its_part(spark, corpus):
    root, docs = corpus
    everything = [1, 2, 3, 4, 5, 6, 7, 8, 9, 9, 9, 10]
    assert _ids(docs) == everything
    assert _ids(STAGES["toxicity"](spark, docs, root)) == [i for i in everything if i != 5]
    assert _ids(STAGES["near copies"](spark, docs, root)) == [1, 3, 4, 5, 6, 7, 8, 9, 10]
    assert _ids(STAGES["benchmark passages"](spark, docs, root)) == [i for i in everything if i != 3]
    masked = STAGES["secrets"](spark, docs, root)
    rows = {r.doc_id: r for r in masked.collect()}
    assert masked.columns == docs.columns and _ids(masked) == everything
    assert rows[4].text == f'{_text(4)} password: [secret]' and rows[4].n_chars == len(rows[4].text)
    assert rows[10].text == _text(6, 3000) and rows[6].text is None


def test_the_pipeline_applies_all_stages(spark, corpus):
    got = corpus_pipeline.run(spark, corpus[0])
    assert _ids(got) == [1, 4, 6, 7, 8, 9, 10] and "ids" in got.columns


def test_digests_and_spans(spark, corpus):
    texts = {r.doc_id: r.text or "" for r in corpus[1].collect() if r.doc_id != 9}
    for r in reports.token_digests(spark, corpus[0]).where("doc_id <> 9").collect():
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest() and (r.n_tokens > 0) == bool(texts[r.doc_id])
    for r in reports.secret_spans(spark, corpus[0]).where("doc_id <> 9").collect():
        spans = [f"assign:{m.start()}:{m.end()}" for m in re.finditer("password: [a-z0-9]{8,}", texts[r.doc_id])]
        assert (r.n_assign, r.n_access, r.n_hex) == (len(spans), 0, 0) and r.spans == ",".join(spans)
        assert r.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()


def test_toxicity_finds_held_out_insults(spark):
    """Recall, as most documents are clean."""
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{root}/labels.parquet").collect()}
    rows = [r for r in reports.document_toxicity(spark, root).where("held_out").collect() if r.doc_id in labels]
    found = np.array([r.predicted for r in rows if labels[r.doc_id] == 1])
    assert found.mean() > 0.85 and not any(r.predicted for r in rows if labels[r.doc_id] == 0)


REPORTS = ("contaminated_documents", "shard_placement", "near_copies", "document_quality", "token_digests", "page_texts", "similar_embeddings",
           "license_notices", "secret_spans", "document_toxicity", "vector_codes", "equal_texts", "centroid_clusters")


def test_empty_tables_give_no_rows(spark, tmp_path):
    docs = _write(spark, str(tmp_path), [])
    for name in REPORTS:
        assert getattr(reports, name)(spark, str(tmp_path)).collect() == [], name
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, str(tmp_path)).collect() == [], name
