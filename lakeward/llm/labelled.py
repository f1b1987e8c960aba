"""Bounded samples of labelled texts, for models that are fitted in one place."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeward.llm.text_arrays import quoted

#: Of a longer text, a sample holds this many equally long parts from all over it (scores cover all of it).
MAX_SAMPLE_BYTES = 16_384
PARTS, PART_CHARS = 8, 1024


def excerpt(text: Column) -> Column:
    """The text, or parts from all over it where it is long."""
    start = lambda i: F.floor((F.length(text) - PART_CHARS) * i / (PARTS - 1)).cast("int") + 1
    parts = [F.substring(text, start(i), F.lit(PART_CHARS)) for i in range(PARTS)]
    return F.when(F.octet_length(text) <= MAX_SAMPLE_BYTES, text).otherwise(F.concat(*parts))


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label: str, size: int, key: str = "doc_id", text: str = "text", balanced: bool = False
) -> tuple[np.ndarray, pa.Array, np.ndarray, float]:
    """Ids, texts and 0/1 labels of at most ``size`` documents, and the share of label 1 among all labels.

    Rows are chosen by a hash of their id, so the sample is the same on every run and at every
    partitioning. ``balanced`` takes at most half of them from label 1 and half from label 0.
    Null labels, ids and texts are left out; of repeated ids one row is taken.
    """
    known = (
        labels.select(F.col(quoted(key)).alias("id"), F.col(quoted(label)).cast("int").alias("label"))
        .where("id is not null and label in (0, 1)").groupBy("id").agg(F.max("label").alias("label"))
    )
    rate = known.agg(F.avg("label")).first()[0]
    order = F.xxhash64("id", F.lit(17))
    if balanced:
        chosen = known.where("label = 1").orderBy(order, "id").limit(size // 2).unionAll(
            known.where("label = 0").orderBy(order, "id").limit(size - size // 2)
        )
    else:
        chosen = known.orderBy(order, "id").limit(size)
    texts = documents.select(F.col(quoted(key)).alias("id"), F.col(quoted(text)).cast("string").alias("text"))
    found = (
        texts.where("text is not null").join(F.broadcast(chosen), "id")  # at most `size` rows
        .withColumn("text", excerpt(F.col("text")))
        .toArrow()
    )
    ids = np.array(found["id"].to_pylist())
    found = found.take(pa.array(np.unique(ids, return_index=True)[1])) if len(ids) else found
    shuffle = pa.array(np.random.default_rng(5).permutation(len(found)))
    found = found.take(shuffle).combine_chunks()
    one = lambda c: pa.concat_arrays(found[c].chunks) if found[c].num_chunks else pa.array([], found[c].type)
    return np.array(found["id"].to_pylist()), one("text"), np.array(found["label"].to_pylist(), dtype=np.float32), rate or 0.0
