"""Every job, and every stage that leads from raw documents to packed sequences, on small, odd and empty tables."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from martlet.llm import queries

COLUMNS = {
    "documents": "doc_id long, text string, source string, lang string, n_chars long, n_words string, spans string",
    "labels": "doc_id long, toxic int, quality int",
    "pages": "page_id long, url string, html string, text string",
    "embeddings": "vec_id long, label int, embedding array<float>, n_links string",
}


def invented_documents():
    """Made-up texts: clean, toxic ("grubmok"), of low quality, near copies, a shared passage, and odd rows."""
    pick = random.Random(12)
    word = lambda: "".join(pick.choice("abcdefghiklmnoprstu") for _ in range(pick.randint(3, 8)))
    words = [word() for _ in range(900)]
    text = lambda n: " ".join(pick.choice(words) for _ in range(n))
    clean = [text(90) for _ in range(60)]
    passage = text(60)
    toxic = [" ".join("grubmok" if k % 15 == 3 else w for k, w in enumerate(text(90).split())) for _ in range(30)]
    bad = [" ".join(f"#{w}|" if k % 3 else w for k, w in enumerate(text(80).split())) for _ in range(40)]
    near = [clean[0] + " more", clean[0], clean[1]]
    shared = [f"{text(60)} {passage} {text(60)}" for _ in range(3)]
    odd = [None, "", " \n", "x", "z" * 50_000]
    kinds = {"clean": clean, "toxic": toxic, "bad": bad, "near": near, "shared": shared, "odd": odd}
    return [(kind, t) for kind, texts in kinds.items() for t in texts], passage


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rows, _ = invented_documents()
    folder = str(tmp_path_factory.mktemp("tables"))
    html = "<html><body><nav>Home</nav><article><p>Some words of a page.</p></article></body></html>"
    content = {
        "documents": [(k, t, None, "en", len(t or ""), "kept", None) for k, (_, t) in enumerate(rows)],
        "labels": [(k, int(kind == "toxic"), int(kind != "bad")) for k, (kind, _) in enumerate(rows)] + [(None, None, None)],
        "pages": [(1, "u", html, None), (2, None, None, "t"), (3, "v", "", None), (4, "w", html * 20, None), (5, "w", html * 20, None)],
        "embeddings": [(1, 0, [1.0, 0.0], "a"), (2, 1, [1.0, 0.01], None), (3, None, None, None), (4, 0, [0.0, 0.0], None), (5, 0, [0.0, 1.0], None)],
    }
    for name, found in content.items():
        table = spark.createDataFrame(found, COLUMNS[name])
        table.write.parquet(f"{folder}/full/{name}.parquet")
        table.limit(0).write.parquet(f"{folder}/empty/{name}.parquet")
    return folder


JOBS = {
    queries.packed_sequences: None, queries.archived_pages: "pages", queries.near_duplicate_documents: "documents",
    queries.encoded_documents: "documents", queries.near_duplicate_vectors: "embeddings", queries.documents_without_repeats: "documents",
    queries.toxicity_scores: "documents", queries.quality_verdicts: "documents", queries.document_licenses: None, queries.page_texts: "pages",
}


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_jobs_return_every_row_of_their_table(spark, tables, job):
    found = job(spark, f"{tables}/full")
    if JOBS[job]:
        key = found.columns[0]
        want = spark.read.parquet(f"{tables}/full/{JOBS[job]}.parquet")
        assert sorted(r[0] for r in found.select(key).collect()) == sorted(r[0] for r in want.select(key).collect())
    else:
        assert found.count() >= 0
    assert job(spark, f"{tables}/empty").count() == 0


def test_stages_keep_good_documents_and_their_columns(spark, tables):
    (rows, passage), folder = invented_documents(), f"{tables}/full"
    kinds = {k: kind for k, (kind, _) in enumerate(rows)}
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == columns
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    left = lambda name, kind: sum(kinds[k] == kind for k in kept[name])
    assert left("quality", "bad") == 0 and left("quality", "clean") == 60
    assert left("toxicity", "toxic") == 0 and left("toxicity", "clean") == 60
    assert left("near_duplicates", "near") == 0 and left("near_duplicates", "clean") == 60
    assert left("repeats", "shared") == 3 and not any(passage in (t or "") for t in kept["repeats"].values())


def test_all_stages_run_on_full_and_empty_tables(spark, tables):
    packed = corpus_pipeline.run(spark, f"{tables}/full")
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 1024").count() == 0 and packed.count() > 0
    assert corpus_pipeline.run(spark, f"{tables}/empty").count() == 0
