"""Language identification by fusing text, markup, address and host evidence.

Letter trigrams give each text a likelihood per language. Bayes' rule combines it with the
declared markup language, the address suffix, and what other pages of the same host and
domain are written in. All counts come from every row of the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeward.llm.text_arrays import flat_bytes, quoted, slices, spare_name, with_text_columns
from lakeward.session import materialize

#: So many languages, those that most rows declare, have their trigrams learned.
MOST_LANGUAGES = 100
#: How often markup names the right language.
DECLARED_RIGHT = 0.9
#: Rows that a wider level (all, domain) counts for in the prior of a narrower one (domain, host).
PRIOR_ROWS = 10.0
UNDETERMINED = "und"

# Letters have a class each, other ASCII is class 0, bytes of other letters share five.
_CLASS = np.zeros(256, dtype=np.int32)
_CLASS[65:91] = _CLASS[97:123] = np.arange(1, 27)
_CLASS[128:] = 27 + np.arange(128) % 5
GRAMS = 32**3


def language_tag(declared: Column) -> Column:
    """The primary part of a language tag: ``en`` for ``en-GB``; null for blank."""
    return F.nullif(F.lower(F.regexp_extract(declared, "^\\s*([A-Za-z]+)", 1)), F.lit(""))


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Trigram codes in which at least one letter stands, and the text of each."""
    data, starts = flat_bytes(texts)
    c = _CLASS[data]
    codes = np.zeros(len(c), dtype=np.int32)
    codes[:-2] = (c[:-2] << 10) + (c[1:-1] << 5) + c[2:]
    found = np.flatnonzero(codes)
    return codes[found], np.searchsorted(found, starts)


def _sums(table: np.ndarray, codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the codes' values for each text (row) and each row of ``table`` (column).

    One row of the table is summed at a time, so memory doesn't grow with the languages.
    """
    sums = np.zeros((len(bounds) - 1, len(table)))
    total = np.zeros(len(codes) + 1)
    for i, values in enumerate(table):
        np.cumsum(values[codes], out=total[1:])
        sums[:, i] = total[bounds[1:]] - total[bounds[:-1]]
    return sums


def trigram_model(frame: DataFrame, text: str, declared: Column) -> tuple[list[str], np.ndarray]:
    """Languages and log-probabilities (trigram x language), counted over all declared rows.

    The last column belongs to text in no language: every trigram is equally likely.
    """
    tagged = frame.select(language_tag(declared).alias("tag"), F.col(quoted(text)).cast("string").alias("text")).where("tag is not null")
    sizes = tagged.groupBy("tag").count()
    most = sizes.orderBy(F.desc("count"), "tag").limit(MOST_LANGUAGES)
    languages = sorted(r["tag"] for r in most.collect())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(languages), GRAMS), dtype=np.int64)
        for batch in batches:
            for piece in slices(batch, "text"):
                codes, bounds = _grams(piece.column("text"))
                tags = np.array([languages.index(t) for t in piece.column("tag").to_pylist()])
                flat = np.repeat(tags, np.diff(bounds)) * GRAMS + codes
                totals += np.bincount(flat, minlength=totals.size).reshape(totals.shape)
        language, gram = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays(
            [pa.array(language, pa.int32()), pa.array(gram, pa.int32()), pa.array(totals[language, gram])],
            names=["language", "gram", "n"],
        )

    counts = np.full((GRAMS, len(languages) + 1), 0.5)
    if languages:
        rows = (
            tagged.where(F.col("tag").isin(languages)).mapInArrow(count, "language int, gram int, n long")
            .groupBy("language", "gram").agg(F.sum("n").alias("n")).toPandas()
        )
        counts[rows["gram"], rows["language"]] += rows["n"]
    return languages, np.log(counts / counts.sum(axis=0))


def identify(
    frame: DataFrame, text: str = "text", declared: Column | None = None, host: Column | None = None,
    keep: list[str] | None = None, least: float = 0.5,
) -> DataFrame:
    """Add language, language_probability and language_accepted to every row.

    ``declared`` is a language tag such as ``de-AT``; ``host`` is a host or source name. Both
    may be null in any row. ``keep`` lists the columns to return (default: all); columns with
    the names of results are replaced. A text without letters (null and empty ones too) gets
    ``und`` with probability 0. A row is accepted when its language is not ``und`` and its
    probability is ``least`` or more. A text that is in none of the learned languages but declares
    another one is taken to be in that. Repeated rows stay.
    """
    declared = F.lit(None).cast("string") if declared is None else declared
    host = F.lit(None).cast("string") if host is None else host
    languages, table = trigram_model(frame, text, declared)
    names = [*languages, UNDETERMINED]
    shared = frame.sparkSession.sparkContext.broadcast(np.ascontiguousarray(table.T))

    def likelihoods(texts: pa.Array) -> list[pa.Array]:
        codes, bounds = _grams(texts)
        # Neighbouring trigrams share two letters, so three of them count as one observation.
        sums = _sums(shared.value, codes, bounds) / 3
        offsets = np.arange(len(texts) + 1) * len(names)
        return [
            pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(sums.ravel())),
            pa.array(np.diff(bounds), pa.int64()),
        ]

    out = frame.columns if keep is None else keep
    results = ("language", "language_probability", "language_accepted")
    out = [c for c in out if c.lower() not in results]
    inner = {n: spare_name(frame.columns, n) for n in ("tag_in", "host_in", "evidence", "n_grams")}
    tag, site, evidence, n_grams = (F.col(inner[n]) for n in inner)
    marked = frame.withColumns({inner["tag_in"]: language_tag(declared), inner["host_in"]: F.lower(host)})
    fields = f"{inner['evidence']} array<double>, {inner['n_grams']} long"
    domain = F.substring_index(site, ".", -2)
    suffix = F.substring_index(site, ".", -1)

    def best(scores: Column) -> Column:
        return F.array_position(scores, F.array_max(scores)).cast("int")

    # What each host, domain and suffix is written in, judged by text alone.
    judged = with_text_columns(marked, text, likelihoods, fields, keep=[inner["host_in"]])
    hosts = materialize(
        judged.where(n_grams > 0).groupBy(site.alias("site"), best(evidence).alias("place")).agg(F.count("*").alias("n")),
        "language-hosts",
    )

    def level(key: Column, name: str) -> DataFrame:
        sums = [F.sum(F.when(F.col("place") == i + 1, F.col("n")).otherwise(0)).cast("double") for i in range(len(names))]
        return hosts.groupBy(key.alias(name)).agg(F.array(*sums).alias(f"{name}_n"))

    total = level(F.lit(1), "all").first()
    total = np.array(total["all_n"] if total else np.zeros(len(names)))
    prior = (total + 1) / (total + 1).sum()
    site_key = F.col("site")
    domains, suffixes = (
        level(F.substring_index(site_key, ".", -2), "domain"),
        level(F.substring_index(site_key, ".", -1), "suffix"),
    )
    per_host = materialize(
        level(site_key, "host").where("host is not null")
        .withColumn("domain", F.substring_index("host", ".", -2)).withColumn("suffix", F.substring_index("host", ".", -1))
        .join(domains, "domain", "left").join(suffixes, "suffix", "left")
        .select(F.col("host").alias("prior_host"), "host_n", "domain_n", "suffix_n"),
        "language-priors",
    )
    spare = {c: spare_name(frame.columns, c) for c in per_host.columns}
    per_host = per_host.withColumnsRenamed(spare)

    scored = with_text_columns(marked, text, likelihoods, fields, keep=[*out, inner["tag_in"], inner["host_in"]])
    own = best(evidence)

    def posterior(i: int) -> Column:
        here = F.when((own == i + 1) & (n_grams > 0), 1.0).otherwise(0.0)  # a row is no evidence for itself
        at = lambda c: F.greatest(F.coalesce(F.col(spare[c])[i], F.lit(0.0)) - here, F.lit(0.0))
        size = lambda c: F.greatest(
            F.coalesce(F.aggregate(F.col(spare[c]), F.lit(0.0), lambda a, x: a + x), F.lit(0.0)) - 1, F.lit(0.0)
        )
        wide = (at("domain_n") + PRIOR_ROWS * float(prior[i])) / (size("domain_n") + PRIOR_ROWS)
        narrow = (at("host_n") + PRIOR_ROWS * wide) / (size("host_n") + PRIOR_ROWS)
        # The suffix tells a language by how much more often it appears there than elsewhere.
        lift = (at("suffix_n") + PRIOR_ROWS * float(prior[i])) / (size("suffix_n") + PRIOR_ROWS) / float(prior[i])
        others = (1 - DECLARED_RIGHT) / len(names)
        said = F.when(tag == names[i], DECLARED_RIGHT + others).otherwise(others)
        markup = F.when(tag.isNull() | ~tag.isin(languages), 1.0).otherwise(said)
        return evidence[i] + F.log(narrow) + F.log(lift) + F.log(markup)

    inner_all = spare_name(frame.columns, "posteriors")
    posteriors = F.col(inner_all)
    top = F.array_max(posteriors)
    # The sum runs over all languages after the largest is taken out, so it can't overflow.
    share = 1 / reduce(lambda a, b: a + b, [F.exp(posteriors[i] - top) for i in range(len(names))])
    language = F.when(n_grams > 0, F.element_at(F.array(*[F.lit(x) for x in names]), best(posteriors))).otherwise(UNDETERMINED)
    chance = F.when(n_grams > 0, share).otherwise(0.0)
    rare = (n_grams > 0) & (language == UNDETERMINED) & tag.isNotNull() & ~tag.isin(languages)  # has no trigrams to go by
    language, chance = F.when(rare, tag).otherwise(language), F.when(rare, share * DECLARED_RIGHT).otherwise(chance)
    return (
        scored.join(per_host, site == F.col(spare["prior_host"]), "left")
        .withColumn(inner_all, F.array(*[posterior(i) for i in range(len(names))]))
        .select(
            *[F.col(quoted(c)) for c in out], language.alias("language"), chance.alias("language_probability"),
            ((language != UNDETERMINED) & (chance >= least)).alias("language_accepted"),
        )
    )


def page_text(html: Column) -> Column:
    """The visible text of a page: scripts, styles, comments and tags become blanks."""
    return F.regexp_replace(html, r"(?is)<script\b.*?</script>|<style\b.*?</style>|<!--.*?-->|<[^>]*>", " ")


def declared_language(html: Column) -> Column:
    """The lang attribute of the html element; null where there is none."""
    return F.nullif(F.regexp_extract(html, r"(?is)<html\b[^>]*?\slang\s*=\s*[\"']?([A-Za-z-]+)", 1), F.lit(""))
