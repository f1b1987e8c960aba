"""Lines that are very common, or much alike, are removed without meeting in one task."""

from pyspark.sql import functions as F

from lakeward.llm.line_dedup import remove_repeated_lines


def test_long_lines_from_one_template(spark):
    # Made up for the test: long lines that differ in a number of three digits.
    text = lambda i: "x" * 2000 + f"{i:03d}" + "y" * 2000
    frame = spark.createDataFrame([(i, text(i)) for i in range(200)], "doc_id long, text string").repartition(4)
    left = {r.doc_id for r in remove_repeated_lines(frame).where("n_lines_removed = 0").collect()}
    assert left == {0}  # each other number is one digit from an earlier one


def test_one_line_in_half_of_all_documents(spark):
    rows = spark.range(4000).select(
        F.col("id").alias("doc_id"),
        F.concat(F.sha2(F.col("id").cast("string"), 256), F.when(F.col("id") % 2 == 0, "\nA line that every second page has.").otherwise("")).alias("text"))
    found = remove_repeated_lines(rows).groupBy("n_lines_removed").count().collect()
    assert {r.n_lines_removed: r["count"] for r in found} == {0: 2001, 1: 1999}
