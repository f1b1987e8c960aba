"""Stages of the corpus pipeline on documents with missing and repeated ids."""

from corpus_pipeline import keep_one_of_each_group


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    # Texts made up for the test.
    text = lambda name: " ".join(f"{name}{i}" for i in range(40))
    rows = [
        (None, text("alone")), (None, text("other")), (None, text("other")), (1, text("twice")), (1, text("twice")),
        (None, text("copied")), (3, text("copied") + " end"), (2, text("copied")), (4, text("same")), (4, text("id")),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = [tuple(r) for r in keep_one_of_each_group(spark, docs, "").collect()]
    expected = [(None, text("alone")), (None, text("other")), (1, text("twice")), (2, text("copied")), (4, text("same")), (4, text("id"))]
    assert sorted(kept, key=str) == sorted(expected, key=str)
