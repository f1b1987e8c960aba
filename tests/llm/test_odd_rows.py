"""Every text operator on nulls, empty and repeated rows, clashing columns, and no rows at all."""

import pytest
from pyspark.sql import functions as F

from lakeward.llm.decontaminate import decontaminate
from lakeward.llm.language import identify
from lakeward.llm.language_model import score_texts
from lakeward.llm.line_dedup import remove_repeated_lines
from lakeward.llm.mixing import mix
from lakeward.llm.near_duplicates import near_duplicates
from lakeward.llm.quality import score_quality
from lakeward.llm.quality_rules import learn_rules, text_statistics, verdict
from lakeward.llm.toxicity import score_toxicity
from lakeward.llm.url_rules import judge_urls

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, score string, text_in int, Hash int"
# Texts made up for the test.
LONG = "a long line of words that goes on and on " * 3000
ROWS = [
    (1, None, "en", "a", "x", "y", 1, 2), (2, "", None, None, "x", "y", 1, 2), (3, " \n ", "en", "a", None, None, None, None),
    (4, "one word", "en", "a", "x", "y", 1, 2), (4, "one word", "en", "a", "x", "y", 1, 2), (4, "other text, same id", "en", "b", "x", "y", 1, 2),
    (5, LONG, "en", "a", "x", "y", 1, 2), (6, "Ünïcödé 漢字 😀 | # | #", "??", "a.b.c", "x", "y", 1, 2), (7, "\u0000\u000b\u000c", "", "", "x", "y", 1, 2),
]
LABELS = [(1, 1, 0), (2, None, None), (4, 1, 0), (4, 0, 1), (5, 0, 1), (99, 1, 1), (None, 1, 1)]


def _labels(spark):
    return spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")


def _benchmark(spark):
    return spark.createDataFrame([(1, "a long line of words that goes on and on"), (2, None), (None, "x"), (3, "")], "item_id long, text string")


def _rules(spark, documents):
    statistics = text_statistics(documents)
    rules = learn_rules(statistics.join(_labels(spark).select("doc_id", F.col("quality").alias("label")), "doc_id"))
    return statistics.withColumn("kept", verdict(rules))


OPERATORS = {
    "quality": lambda s, d: score_quality(d, _labels(s)),
    "toxicity": lambda s, d: score_toxicity(d, _labels(s)),
    "benchmark": lambda s, d: decontaminate(d, _benchmark(s), clean="clean"),
    "language": lambda s, d: identify(d, declared=F.col("lang"), host=F.col("source")),
    "rules": _rules,
    "lines": lambda s, d: remove_repeated_lines(d),
    "mix": lambda s, d: mix(d, {"source": F.col("source"), "topic": F.col("topic")}),
    "model": lambda s, d: score_texts(d, d.where("doc_id != 4")),
    "groups": lambda s, d: near_duplicates(d),
    "urls": lambda s, d: judge_urls(d, s.createDataFrame([("b/", "block"), ("b/", "allow"), ("x", "block")], "rule string, verdict string"), key="doc_id", url="text"),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_keep_their_place(spark, name):
    result = OPERATORS[name](spark, spark.createDataFrame(ROWS, SCHEMA).repartition(3))
    assert len(set(c.lower() for c in result.columns)) == len(result.columns)
    assert sorted(r["doc_id"] for r in result.collect()) == sorted(r[0] for r in ROWS)


@pytest.mark.parametrize("name", OPERATORS)
def test_no_rows_give_no_rows(spark, name):
    assert OPERATORS[name](spark, spark.createDataFrame([], SCHEMA)).collect() == []
