"""The whole corpus pipeline on a small made-up table with odd rows."""

import random

import corpus_pipeline
from tests.llm.test_text_operators import prose


def test_clean_documents_go_through_all_stages(spark, scratch):
    rng = random.Random(8)
    # Made-up documents; every tenth is called toxic for one word.
    texts = [prose(rng, 400) + (" you idiots" * 3 if i % 10 == 0 else "") for i in range(80)]
    rows = [(i, text, "en", "a", len(text)) for i, text in enumerate(texts)]
    copy = texts[1] + " edited"
    rows += [(200, copy, None, "a", None), (201, None, "en", "a", 0), (202, "", "en", "a", 0), (203, "same " * 500, "en", "a", 0),
             (None, prose(rng, 400), "en", "a", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, 1, int(i % 10 == 0)) for i in range(80)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    found = {row.doc_id for row in corpus_pipeline.run(spark, scratch).collect()}
    clean = {i for i in range(80) if i % 10} | {None}
    assert clean <= found and not found & {200, 201, 202, 203}
