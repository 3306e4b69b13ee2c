"""All stages of the corpus pipeline over a few made-up documents."""

import corpus_pipeline
from corpus import ODD, prose


def test_stages(spark, tmp_path):
    item = prose(50, 40)
    rows = [*ODD, (20, prose(1, 80)), (21, prose(1, 80)), (22, f"{prose(2, 60)} {item}"), (23, f"{prose(3, 80)} ann@x.org")]
    spark.createDataFrame([(*row, "en", "s", 1) for row in rows], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    columns, kept = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == columns
        kept.append(sorted(r.doc_id for r in docs.collect()))
    assert kept == [[20, 21, 22, 23], [20, 22, 23], [20, 23], [20, 23]]
    assert [r.text[-7:] for r in docs.where("doc_id = 23").collect()] == ["[EMAIL]"]
    assert sorted(r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()) == [20, 23]
