"""The corpus pipeline as a whole on made-up documents."""

import corpus_pipeline
from tests.llm.conftest import prose


def test_stages_keep_one_of_each_text(spark, tmp_path, docs, texts):
    rows = [(i, text, "en", "s", len(text or "")) for i, text in texts.items()]
    rows += [(i, prose(i, 50 + i % 40), "en", "s", 0) for i in range(100, 200)] + [(i, " | ".join(prose(i, 60).upper().split()), "en", "s", 0) for i in range(200, 260)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 200), 0) for i in range(100, 260)], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    table = spark.read.parquet(f"{tmp_path}/documents.parquet")
    left = table
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, str(tmp_path))
        assert left.schema.names == table.schema.names, name
        left.write.parquet(f"{tmp_path}/{name}")
        left = spark.read.parquet(f"{tmp_path}/{name}")
    ids = {row.doc_id for row in left.collect()}
    assert set(range(100, 200)) <= ids and not ids & {2, 4, *range(200, 260)} and len(ids & {1, 3}) == 1
    assert {row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().collect()} == ids
