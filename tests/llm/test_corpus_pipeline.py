"""The stages of corpus preparation, each on what the one before kept."""

import corpus_pipeline
from demandcast.llm.staging import new_folder, staged


def test_stages_keep_columns_and_take_effect(spark, data_root):
    """Null and empty texts, a repeated row and copies under new ids are added to the given documents."""
    data = f"{data_root}/sf0.001"
    given = spark.read.parquet(f"{data}/documents.parquet")
    first = given.where("length(text) > 500").orderBy("doc_id").limit(20)
    copies = first.withColumn("doc_id", first.doc_id + 10_000_000)
    odd = first.limit(2).selectExpr(*["doc_id + 20000000 as doc_id" if c == "doc_id" else "if(doc_id % 2 = 0, null, '') as text" if c == "text" else c for c in given.columns])
    docs, folder = given.unionByName(copies).unionByName(odd).unionByName(first.limit(1)), new_folder(spark)
    kept = []
    for name, stage in corpus_pipeline.STAGES:
        ids = {r["doc_id"] for r in docs.select("doc_id").collect()}
        kept.append(ids)
        new = staged(stage(spark, docs, data), folder, name.replace(" ", "-"))
        if name != "packing":
            assert new.columns == given.columns
        if name == "line dedup":
            assert new.count() == docs.count()
        docs = new
    packed = {r["doc_id"] for r in docs.select("doc_id").collect()}
    assert packed == kept[-1]
    assert all(after <= before for before, after in zip(kept, kept[1:]))
    assert len(kept[1]) < len(kept[0]) and len(packed) > len(kept[0]) / 4


def test_stages_accept_no_documents(spark, data_root):
    data = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{data}/documents.parquet").where("false")
    for name, stage in corpus_pipeline.STAGES[1:]:
        assert stage(spark, docs, data).count() == 0, name
