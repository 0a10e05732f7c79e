"""The whole corpus pipeline on a small set of tables."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from viewtally.llm import decontaminate
from viewtally.sources.tables import read_table


def test_pipeline_keeps_clean_documents_in_order(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    documents, benchmark = read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark")
    result = corpus_pipeline.run(spark, tables)
    assert result.columns == [*documents.columns, "moment", "words"]
    kept = result.select("doc_id").distinct()
    assert 0.5 * documents.count() < kept.count() <= documents.count()
    assert kept.join(documents, "doc_id", "left_anti").count() == 0
    texts = result.select("doc_id", "text").distinct()
    index = decontaminate.build_index(texts)
    assert decontaminate.find_passages(index, benchmark).count() == 0
    assert result.where(F.col("words") <= 0).count() == 0
