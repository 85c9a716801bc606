"""All stages in a row, over small tables with odd rows."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.helpers import prose, words

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def _tables(spark, folder, texts, toxic, item):
    rows = [(i, t, None if i % 7 == 0 else "en", "s", None if t is None else len(t)) for i, t in enumerate(texts)]
    tables = {
        "documents": spark.createDataFrame(rows, DOCUMENTS),
        "labels": spark.createDataFrame([(i, None, int(i in toxic)) for i in range(len(texts))], "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame([("item", item), ("none", None)], "item_id string, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_each_stage_takes_out_its_documents_and_no_others(spark, scratch):
    rng = random.Random(21)
    item = " ".join(words(rng, 30))
    texts = [prose(rng, rng.randint(60, 200)) for _ in range(80)]
    toxic = set(range(0, 20))
    for i in toxic:  # a made-up word stands for toxic language
        texts[i] += " nastyword vileword"
    texts[40] = f"{texts[40]} {item}"  # holds a benchmark item
    texts += [None, "", texts[31]]  # the copy is left without text, so these three are alike
    packed = corpus_pipeline.run(spark, _tables(spark, scratch, texts, toxic, item))
    kept = {r.doc_id for r in packed.select("doc_id").collect()}
    assert not kept & {*toxic, 40}
    assert set(range(20, 80)) - {40} <= kept
    assert len(kept & {80, 81, 82}) == 1
    assert packed.where("length > 4096").isEmpty()


def test_no_documents_give_no_sequences(spark, scratch):
    assert corpus_pipeline.run(spark, _tables(spark, scratch, [], set(), "a b c")).isEmpty()
