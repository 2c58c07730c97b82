from pyspark.sql import functions as F

import corpus_pipeline
from barrelhouse.llm.storage import stored


def test_stages_hand_on_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = stored(stage(spark, docs, folder), "stage")
        counts.append(docs.count())
    assert 0 < counts[2] < counts[1] <= counts[0]
    assert counts[4] == counts[3]
    assert docs.where("n_tokens < 3").count() == 0


def test_odd_rows_pass_all_stages(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(60)
    kinds = ", ".join(f"{name} {kind}" for name, kind in docs.dtypes)
    odd = [{"doc_id": own, "text": text} for own, text in
           [(9001, None), (9002, ""), (9003, " \n"), (None, "a text without an id"), (9004, "long words " * 60_000), (9004, "same id")]]
    odd = spark.createDataFrame([tuple(row.get(c) for c in docs.columns) for row in odd], kinds)
    docs = docs.unionByName(odd).unionByName(odd)
    for name in ("document", "mix_place", "mix_slot", "id", "size", "place", "label"):
        docs = docs.withColumn(name, F.lit("clash"))
    rows = []
    for table in (docs, docs.limit(0)):
        columns = table.columns
        for _, stage in corpus_pipeline.STAGES:
            assert table.columns == columns
            table = stored(stage(spark, table, folder), "odd-stage")
        rows.append(table.count())
    assert rows[0] > 30 and rows[1] == 0
