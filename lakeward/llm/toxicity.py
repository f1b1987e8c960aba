"""Score documents for toxicity by their nearest labelled examples."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.llm.labelled import labelled_sample
from lakeward.llm.nearest_labels import LabelIndex, in_pieces, known_terms, telling_terms, text_terms
from lakeward.llm.text_arrays import quoted, slices, with_text_columns

#: Labelled documents in the index, at most; half of them toxic where there are enough.
EXAMPLES = 6000
PREDICT_AT = 0.7
#: How many times its TF-IDF weight a term counts that goes with the label.
TELLING = 10.0


def document_frequencies(documents: DataFrame, text: str, vocabulary: np.ndarray) -> tuple[np.ndarray, int]:
    """In how many documents each term of the vocabulary stands, and how many documents there are."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, rows = np.zeros(len(shared.value), dtype=np.int64), 0
        for batch in batches:
            rows += len(batch)
            for piece in slices(batch, "text"):
                totals += np.bincount(known_terms(piece.column("text"), shared.value)[1], minlength=len(totals))
        found = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(found, -1), pa.int64()), pa.array(np.append(totals[found], rows), pa.int64())], names=["term", "n"]
        )

    source = documents.select(F.col(quoted(text)).cast("string").alias("text"))
    counted = source.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    totals = np.zeros(len(vocabulary) + 1)  # the number of documents comes last, as term -1
    totals[counted["term"]] = counted["n"]
    return totals[:-1], int(totals[-1])


def score_toxicity(
    documents: DataFrame, labels: DataFrame, label: str = "toxic", key: str = "doc_id", text: str = "text",
    keep: list[str] | None = None, examples: int = EXAMPLES,
) -> DataFrame:
    """Add score (chance of label 1), predicted (1 from PREDICT_AT on) and nearest_ids to every document.

    The score is a vote of the nearest examples by TF-IDF cosine, closer ones counting more,
    weighed back to the labels' true rate. All terms of the examples count, those that go with the
    label most. ``nearest_ids`` names the three closest examples as evidence. A text that shares
    no term with them (null and empty ones too) gets the rate of examples without any term. Without labels every score is 0. Rows stay as they are, repeated
    ones too; columns with the names of results are replaced.
    """
    ids, texts, known, rate = labelled_sample(documents, labels, label, examples, key, text, balanced=True)
    vocabulary = np.unique(in_pieces(texts, text_terms)[1]) if len(set(known)) == 2 else np.zeros(0, dtype=np.uint64)
    frequency, total = document_frequencies(documents, text, vocabulary)
    idf = np.log((total + 1) / (frequency + 1)) + 1
    if len(vocabulary):
        idf[np.isin(vocabulary, telling_terms(texts, known))] *= TELLING
    index = LabelIndex(ids, known, texts, vocabulary, idf, rate)
    shared = documents.sparkSession.sparkContext.broadcast(index)

    def score(texts: pa.Array) -> list[pa.Array]:
        scores, evidence = shared.value.score(texts)
        return [
            pa.array(scores, pa.float64()), pa.array(scores >= PREDICT_AT).cast(pa.int32()), pa.array(evidence, pa.list_(pa.int64())),
        ]

    return with_text_columns(documents, text, score, "score double, predicted int, nearest_ids array<long>", keep)
