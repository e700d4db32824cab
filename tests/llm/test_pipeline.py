"""The whole corpus pipeline over the smallest tables."""

import os

import corpus_pipeline
from loglens.sources.tables import read_table


def test_pipeline_encodes_what_its_filters_keep(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = {r.doc_id for r in read_table(spark, folder, "documents").select("doc_id").collect()}
    encoded = corpus_pipeline.run(spark, folder).select("doc_id", "n_tokens").collect()
    kept = {r.doc_id for r in encoded}
    assert len(kept) == len(encoded) and kept < docs and len(kept) > len(docs) / 2
