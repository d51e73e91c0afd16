import os

import pytest

import corpus_pipeline
from tests.llm.corpus import sentence


@pytest.fixture
def warehouse(spark, sf_small, tmp_path):
    """The small tables with odd documents; the added texts are made up for the test."""
    for name in ("labels", "benchmark"):
        os.symlink(f"{sf_small}/{name}.parquet", f"{tmp_path}/{name}.parquet")

    def write(documents):
        documents.write.parquet(f"{tmp_path}/documents.parquet")
        return str(tmp_path)

    return write


def test_odd_rows_and_columns_pass_through_all_stages(spark, sf_small, warehouse):
    documents = spark.read.parquet(f"{sf_small}/documents.parquet")
    odd = spark.createDataFrame(
        [(None, None), (None, ""), (10**6, None), (10**6 + 1, sentence(1, 60)), (10**6 + 1, sentence(1, 60))], "doc_id long, text string"
    )
    both = documents.unionByName(odd, allowMissingColumns=True).selectExpr("*", "0.5D AS quality_score", "1 AS key", "2 AS `a.b`")
    root = warehouse(both)
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root)
        assert docs.columns == both.columns
        docs = docs.checkpoint()
    ids = [r.doc_id for r in docs.select("doc_id").collect() if r.doc_id is not None]
    assert len(ids) == len(set(ids)) and len(ids) > 50
    pieces = corpus_pipeline.run(spark, root)
    assert {r.doc_id for r in pieces.select("doc_id").distinct().collect()} - {None} == set(ids)


def test_empty_table(spark, sf_small, warehouse):
    root = warehouse(spark.read.parquet(f"{sf_small}/documents.parquet").limit(0))
    assert corpus_pipeline.run(spark, root).count() == 0
