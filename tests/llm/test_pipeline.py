import corpus_pipeline
from tests.llm.cases import documents


def test_stages_keep_the_columns(spark, sf0001, scratch):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    counts = [docs.count()]
    columns = docs.columns
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, sf0001).write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
        counts.append(docs.count())
        if number < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == columns
    toxic, passages, near, secrets, _ = counts[1:]
    assert counts[0] > toxic == passages > near == secrets
    assert docs.select("doc_id").distinct().count() == secrets


def test_odd_rows(spark, sf0001):
    for frame in (documents(spark), documents(spark, [])):
        for _, stage in corpus_pipeline.STAGES:
            assert stage(spark, frame, sf0001).count() >= 0


def test_whole_run(spark, sf0001):
    assert corpus_pipeline.run(spark, sf0001).where("sequence_id is null").count() == 0
