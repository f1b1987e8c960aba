"""From raw documents to a training corpus, stage by stage.

Every stage takes all documents that the one before kept and returns documents again. Between
stages the table is written to the shared folder for intermediates, so a lost executor costs a
re-read, and no plan grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.llm.decontaminate import decontaminate
from lakeward.llm.language import identify
from lakeward.llm.line_dedup import remove_repeated_lines
from lakeward.llm.mixing import mix
from lakeward.llm.near_duplicates import near_duplicates
from lakeward.llm.text_arrays import spare_name
from lakeward.session import materialize


def _recounted(documents: DataFrame, columns: list[str]) -> DataFrame:
    """Documents that have a word left, with their length as it is now."""
    return documents.where(F.col("text").rlike(r"[^ \t-\r]")).withColumn("n_chars", F.length("text").cast("long")).select(*columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is in no recognisable language; set lang to what was recognised."""
    found = identify(docs, declared=F.col("lang"), host=F.col("source"))
    return found.where("language_accepted").withColumn("lang", F.col("language")).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that appeared before; documents left without a word go."""
    return _recounted(remove_repeated_lines(docs), docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that are near copies of each other, keep the one with the smallest id.

    Ids may be missing or repeated, so rows are told apart by a key of their own, written once so
    that it stays the same. A row without an id is kept when no copy of it has one.
    """
    row = spare_name(docs.columns, "row_key")
    keyed = materialize(docs.withColumn(row, F.monotonically_increasing_id()), "corpus-rows")
    groups = near_duplicates(keyed, key=row).join(keyed.select(row, "doc_id"), row)
    order = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col(row))
    first = groups.groupBy("component_id").agg(F.min_by(row, order).alias(row))
    return keyed.join(first, row, "left_semi").select(*docs.columns)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut every passage that the benchmark has; documents left without a word go."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = decontaminate(docs, benchmark, keep=[c for c in docs.columns if c != "text"], clean="text")
    return _recounted(found, docs.columns)


def sample_to_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics have their target shares."""
    groupings = {"source": F.col("source"), "language": F.col("lang"), "topic": F.col("topic")}
    return mix(docs, groupings, temper={"source": 0.7, "language": 0.9}).where("mix_sampled").select(*docs.columns)


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark", cut_benchmark_passages),
    ("mix", sample_to_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
