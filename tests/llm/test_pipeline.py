"""The corpus pipeline on small made-up tables with odd rows."""

from __future__ import annotations

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_keep_clean_documents_and_columns(spark, tmp_path):
    schema = "doc_id long, text string, lang string, source string, n_chars long, size int, copies int"
    text = lambda i: " ".join(f"w{(i * 31 + j * j) % 997}x{i}" for j in range(40))
    rows = [(i, text(i) + (" blorg" if i % 5 == 0 else ""), "en", f"s{i % 2}", 1, 7, 7) for i in range(100)]
    rows += [(200 + i, text(3), "en", "s0", 1, 7, 7) for i in range(5)]  # copies of document 3
    rows += [(300, None, None, None, None, None, None), (301, "", "", "", 0, 0, 0), (None, "mail me at a@b.example.com", "en", "s1", 1, 7, 7)]
    rows += [rows[4]]
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(80)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs, seen = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.staged(stage(spark, docs, str(tmp_path)), "stage")
        seen[name] = docs
        assert name == "packing" or docs.columns == [c.split()[0] for c in schema.split(", ")]
    clean = {i for i in range(100) if i % 5} | {300, 301, None}
    assert {r.doc_id for r in seen["toxicity"].collect()} == clean | set(range(200, 205))
    assert sorted(map(str, (r.doc_id for r in seen["near copies"].collect()))) == sorted(map(str, clean))
    assert seen["personal data"].where("doc_id is null").first().text == "mail me at <EMAIL>"
    assert seen["source mix"].groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 3
    assert {r.doc_id for r in seen["packing"].collect()} == {r.doc_id for r in seen["source mix"].collect()}


def test_columns_of_documents_never_clash(spark, tmp_path):
    extra = ["_doc", "_key", "_nth", "_k", "_n", "_d", "_spans", "toxic_score", "terms", "probability", "_mix", "_mine", "_copy", "d", "k", "s", "key"]
    text = lambda i: f"{' '.join(f'w{(i * 31 + j * j) % 97}x{i}' for j in range(20))} me{i}@mail.example.com"  # made-up addresses
    rows = [(i, text(i), "en", "s", len(text(i)), *[i] * len(extra)) for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} int" for c in extra))
    spark.createDataFrame([(i, i % 2) for i in range(4)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs, columns = corpus_pipeline.staged(stage(spark, docs, str(tmp_path)), "stage"), docs.columns
        assert docs.columns == columns and docs.count() and all(set(r[5:]) == {r.doc_id} for r in docs.collect())


def test_empty_tables_give_empty_results(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
