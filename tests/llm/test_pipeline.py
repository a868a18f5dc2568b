from pyspark.sql import functions as F

import corpus_pipeline
from zonelens.tables import load


def test_stages_keep_the_documents_columns_and_run_to_token_ids(spark, small_root):
    docs = load(spark, small_root, "documents")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_root)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    ids = {r.doc_id for r in docs.select("doc_id").collect()}
    assert 0.5 * before < len(ids) < before
    done = corpus_pipeline.run(spark, small_root).collect()
    assert {r.doc_id for r in done} == ids
    assert all(r.exact and 4 * r.n_tokens == len(r.token_ids) for r in done)


def test_token_ids_keep_the_order_of_the_mix(spark, small_root, tmp_path):
    # The later file is much larger, so a reader takes it first.
    rows = [(i, "word " * (1 if i < 20 else 500), "en", "a", 5) for i in range(60)]
    for name, part in (("part-00000-a", rows[:20]), ("part-00001-a", rows[20:])):
        spark.createDataFrame(part, "doc_id long, text string, lang string, source string, n_chars long").toPandas().to_parquet(tmp_path / f"{name}.parquet")
    corpus_pipeline.encode(spark, spark.read.parquet(str(tmp_path)), small_root).write.parquet(str(tmp_path / "out"))
    done = spark.read.parquet(str(tmp_path / "out"))
    assert [r.doc_id for r in done.orderBy("position").collect()] == list(range(60))
    written = done.select("doc_id", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row")).collect()
    assert [r.doc_id for r in sorted(written, key=lambda r: (r.file, r.row))] == list(range(60))
