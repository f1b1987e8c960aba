"""A benchmark that is searched in blocks gives what one search gives."""

import random

from lakeward.llm.decontaminate import decontaminate


def test_blocks_of_items_find_the_same(spark):
    rng = random.Random(8)
    text = lambda k: " ".join(rng.choices("abcdef", k=k))
    docs = [(i, text(rng.randint(0, 80)), i) for i in range(60)] + [(60, None, 0), (None, text(40), 1), (3, text(40), None)]
    items = [(i % 30, text(rng.randint(0, 12))) for i in range(40)] + [(None, "a b"), (99, None)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, hits_in long").repartition(3)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    order = lambda found: sorted(map(tuple, found.collect()), key=str)
    for options in ({}, {"clean": "text", "keep": ["doc_id", "hits_in"]}, {"keep": ["doc_id"]}):
        whole = decontaminate(frame, benchmark, window=5, **options)
        blocks = decontaminate(frame, benchmark, window=5, block_bytes=200, **options)
        assert blocks.columns == whole.columns and order(blocks) == order(whole)
    assert whole.where("n_items > 1").count() > 5
