import os

import corpus_pipeline
from blockwatch.sources.tables import new_output_dir, write_table


def test_stages_keep_columns_and_take_effect(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES:
        docs = write_table(stage(spark, docs, folder), new_output_dir(spark, "stage"))
        counts.append(docs.count())
        assert docs.columns[: len(columns)] == columns
    assert counts[0] > counts[1] > counts[2] > counts[3] > 0.7 * counts[0]
    assert counts[5] == counts[4] and docs.columns == [*columns, "shard", "slot"]


def test_stages_take_an_empty_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        docs = write_table(stage(spark, docs, folder), new_output_dir(spark, "stage"))
        assert docs.count() == 0


def test_no_labels_keep_every_document(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    folder = new_output_dir(spark, "unlabelled")
    docs = write_table(spark.read.parquet(f"{tables}/documents.parquet"), f"{folder}/documents.parquet")
    write_table(spark.read.parquet(f"{tables}/labels.parquet").where("false"), f"{folder}/labels.parquet")
    assert corpus_pipeline.drop_toxic(spark, docs, folder).count() == docs.count()
