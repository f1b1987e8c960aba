"""Corpus queries: each reads the tables of a folder and returns one row per document or page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.llm.collocations import collocations
from lakeward.llm.decontaminate import decontaminate
from lakeward.llm.fingerprints import similar_fingerprints
from lakeward.llm.language import declared_language, identify, page_text
from lakeward.llm.language_model import score_texts
from lakeward.llm.line_dedup import remove_repeated_lines
from lakeward.llm.mixing import mix
from lakeward.llm.near_duplicates import near_duplicates
from lakeward.llm.quality import score_quality
from lakeward.llm.quality_rules import learn_rules, text_statistics, verdict
from lakeward.llm.toxicity import score_toxicity
from lakeward.llm.url_rules import judge_urls, url_host
from lakeward.llm.whitening import whiten
from lakeward.session import materialize


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def _fold(folds: int) -> Column:
    """A document's fold, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Chance that each document is of good quality; fold 2 of 4 is held out of training."""
    documents, labels = _read(spark, folder, "documents"), _read(spark, folder, "labels")
    scored = score_quality(documents, labels.where(_fold(4) != 2), keep=["doc_id"])
    return scored.select("doc_id", (_fold(4) == 2).alias("held_out"), "score", "predicted")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and how much of them."""
    return decontaminate(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"), keep=["doc_id"])


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every page's URL by a block and allow list."""
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    listed = F.explode(F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])).alias("rule", "verdict")
    return judge_urls(_read(spark, folder, "pages"), spark.range(1).select(listed))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every page, from its text, markup, address and host."""
    pages = _read(spark, folder, "pages").select(
        "page_id", page_text(F.col("html")).alias("text"), declared_language(F.col("html")).alias("declared"),
        F.nullif(url_host(F.col("url")), F.lit("")).alias("host"),
    )
    return identify(pages, declared=F.col("declared"), host=F.col("host"), keep=["page_id", "declared", "host"])


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Chance that each document is toxic; fold 1 of 3 is held out of the examples."""
    documents, labels = _read(spark, folder, "documents"), _read(spark, folder, "labels")
    scored = score_toxicity(documents, labels.where(_fold(3) != 1), keep=["doc_id"])
    return scored.select("doc_id", (_fold(3) == 1).alias("held_out"), "score", "predicted", "nearest_ids")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Keep or drop each document by fixed limits and by rules learned from the quality labels."""
    documents, labels = _read(spark, folder, "documents"), _read(spark, folder, "labels")
    statistics = materialize(text_statistics(documents, keep=["doc_id"]), "text-statistics")
    known = labels.select("doc_id", F.col("quality").alias("label"))
    rules = learn_rules(statistics.join(known, "doc_id"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return statistics.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & verdict(rules)).alias("kept"),
    )


def corpus_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Sampling weights that level the corpus over sources, languages and topics."""
    groupings = {"source": F.col("source"), "language": F.col("lang"), "topic": F.col("topic")}
    level = {"source": 0.7, "language": 0.9}
    return mix(_read(spark, folder, "documents"), groupings, temper=level, keep=["doc_id", "source", "lang"])


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is by a language model; fold 2 of 7 is held out of training."""
    documents = _read(spark, folder, "documents")
    scored = score_texts(documents, documents.where(_fold(7) != 2), keep=["doc_id"])
    return scored.select(
        "doc_id", (_fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that are copies or near copies of each other."""
    return near_duplicates(_read(spark, folder, "documents"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that an earlier document, or line, already has."""
    return remove_repeated_lines(_read(spark, folder, "documents"), keep=["doc_id", "text"])


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 16 strongest whitened components of every embedding."""
    white = whiten(_read(spark, folder, "embeddings"), components=16, keep=["vec_id"])
    parts = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "part")
    return white.select("vec_id", "n", "deviation", "identity_error", parts).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "part.whitened", "part.explained", "identity_error"
    )


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in two bits or fewer."""
    return similar_fingerprints(_read(spark, folder, "documents"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations(_read(spark, folder, "documents"), top=2000)
