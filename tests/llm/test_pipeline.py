"""The whole way from documents to token files on made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline
from starloom.llm.token_files import TokenFile
from texts import sentence


def test_stages_keep_clean_documents_and_write_tokens(spark, tmp_path):
    rng = random.Random(11)
    items = [f"{sentence(rng, 30)}\n{sentence(rng, 3)}" for _ in range(5)]
    clean = {k: sentence(rng, rng.randint(30, 300)) for k in range(100)}
    texts = clean | {100 + k: clean[k] + " more" for k in range(10) if len(clean[k].split()) > 60}
    texts |= {200 + k: f"{sentence(rng, 50)} {item} {sentence(rng, 50)}" for k, item in enumerate(items)}
    texts |= {300: None, 301: "", 302: "12 34 !"}
    rows = [(k, t, "aa", "web", len(t or "")) for k, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(k, 1, 0) for k in range(0, 100, 2)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    tokens = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in tokens) == sorted(clean)
    files = {path: TokenFile(path) for path in {r.path for r in tokens}}
    assert sum(f.documents.num_rows for f in files.values()) == len(clean)
    assert sum(r.n_tokens for r in tokens) == sum(mask.sum() for f in files.values() for k in range(f.batches) for mask in [f.batch(k)[1]])
