"""The whole pipeline on small made-up documents, and operators on tables with clashing column names."""

import hashlib
import random

import corpus_pipeline
from lotflow.llm import exact_dedup, pii, quality, url_filter


def _prose(seed, n=120):
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(3000)}" for _ in range(n))


def test_pipeline_drops_bad_and_repeated_documents(documents, spark, tmp_path):
    near = _prose(0).split()
    near[60] = "changed"
    texts = [_prose(0), _prose(0).replace(" ", "  "), " ".join(near), "too short", None, "again and again " * 40] + [_prose(i) for i in range(1, 30)]
    documents(*enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    found = {r.doc_id for r in rows}
    assert found == set(range(6, 35)) | (found & {0, 1, 2}) and len(found & {0, 1, 2}) == 1
    assert all(r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest() and len(r.token_ids) > 100 for r in rows)


def test_columns_with_names_used_inside_survive(documents, spark):
    names = ["n_words", "_words", "_sha256", "_spans", "_row", "mined", "tokens", "keep_id", "slice", "bare"]
    docs = documents((1, _prose(1)), (2, _prose(1)), (3, _prose(3)))
    for name in names:
        docs = docs.withColumn(name, docs["doc_id"] * 10)
    for kept in (quality.keep_good(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")), exact_dedup.drop_exact_copies(docs), pii.redacted(docs)):
        assert kept.columns == docs.columns
        assert all(r[name] == r.doc_id * 10 for r in kept.collect() for name in names)
    judged = url_filter.judge_urls(docs.withColumnRenamed("text", "url"))
    assert all(r[name] == r.doc_id * 10 for r in judged.collect() for name in names) and judged.count() == 3


def test_many_spans_take_no_long_time():
    import time

    text = "a@b.cd 12.1.1.1 tel 030 1234 5678 " * 30000  # invented
    start = time.perf_counter()
    spans = pii.scored_spans(text, pii.base_spans(text))
    assert len(spans) == 30000 and time.perf_counter() - start < 10
