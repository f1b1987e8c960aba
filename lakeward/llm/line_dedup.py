"""Remove lines that repeat an earlier line of the corpus, exactly or but for one edit.

A segment-partition join finds near lines without comparing all of them: a line is split into
two segments, one more than the edits allowed, so one of the two is untouched. Segments are
indexed by line length and probed with the matching parts of lines that are equally long or
one character longer. An edit distance that stops beyond the threshold verifies each pair.
Where many lines share a segment, the rest of the line is split further until few do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeward.llm.text_arrays import quoted, spare_name
from lakeward.session import materialize

#: Shorter lines stay unless a caller asks for less: they repeat by chance.
MIN_CHARS = 20
#: Keys that more lines share are split further instead of joined.
CROWDED = 60
FINER = 16
#: Values of a coarse hash that picks lines before a shuffle, which bounds what is broadcast.
COARSE = 1 << 20
#: Lines with more than this part of all lines (so fewer than 1,000) are each dealt over 64 tasks.
MOST_COMMON, DEALT = 1000, 64


def _keys(line: Column, length: Column, windows: int) -> Column:
    """For each of ``windows`` parts of a line of ``length``: a hash of all that stands around it."""
    start = lambda j: F.floor(length * j / windows).cast("int")
    return F.array(*[
        F.xxhash64(length, F.lit(windows), F.lit(j), F.left(line, start(j)), F.right(line, length - start(j + 1)))
        for j in range(windows)
    ])


def _members(lines: DataFrame, windows: int) -> DataFrame:
    """Keys of each line at its own length, and (longer) at the length of lines one shorter."""
    own = F.posexplode(_keys(F.col("line"), F.col("length"), windows)).alias("window", "key")
    shorter = F.posexplode(_keys(F.col("line"), F.col("length") - 1, windows)).alias("window", "key")
    return lines.select("id", own, F.lit(False).alias("longer")).unionAll(lines.select("id", shorter, F.lit(True).alias("longer")))


def _shared(members: DataFrame) -> DataFrame:
    """Members of keys that could hold a pair: two lines, not all of them longer."""
    sizes = members.groupBy("key").agg(F.count("*").alias("n"), F.min("longer").alias("all_longer"))
    return members.join(sizes.where("n > 1 and not all_longer").select("key", "n"), "key")


def _later(shared: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines that are one edit from an earlier line with a key in common."""
    full = shared.join(lines.select("id", "line", "born"), "id")
    side = lambda x: full.select("key", *[F.col(c).alias(f"{c}_{x}") for c in ("id", "longer", "line", "born")])
    near = F.levenshtein("line_a", "line_b", 1) >= 0
    pairs = side("a").join(side("b"), "key").where((F.col("born_a") < F.col("born_b")) & ~(F.col("longer_a") & F.col("longer_b")) & near)
    return pairs.select(F.col("id_b").alias("id")).distinct()


def _later_by_character(shared: DataFrame, lines: DataFrame) -> DataFrame:
    """The same for keys that many lines have: these lines differ only in one window of FINER.

    The window's text without one character is the key now, so the work grows with the window's
    length and the number of lines, not with their pairs.
    """
    length = F.col("length") - F.col("longer").cast("int")  # the one that the key was made for
    start, stop = (F.floor(length * (F.col("window") + i) / FINER).cast("int") for i in (0, 1))
    inner = F.expr("substring(line, start + 1, wide)")
    rows = shared.join(lines, "id").withColumns({"start": start, "wide": F.col("length") - length + stop - start}).withColumn("inner", inner)
    spots = lambda made: F.explode(F.array_distinct(F.expr(f"transform(sequence(1, wide), j -> xxhash64(key, {made}))"))).alias("spot")

    own, longer = rows.where("not longer"), rows.where("longer")
    replaced = own.where("wide > 0").select("id", "born", spots("j, substring(inner, 1, j - 1), substring(inner, j + 1)"))
    first = replaced.groupBy("spot").agg(F.min("born").alias("first"), F.count("*").alias("n")).where("n > 1")
    swapped = replaced.join(first, "spot").where(F.col("born") > F.col("first")).select("id")
    without = spots("concat(substring(inner, 1, j - 1), substring(inner, j + 1))")
    longer = longer.select(F.col("id").alias("id_b"), F.col("born").alias("born_b"), without)
    added = own.select("id", "born", F.xxhash64("key", "inner").alias("spot")).join(longer, "spot")
    return swapped.unionAll(added.select(F.when(F.col("born") < F.col("born_b"), F.col("id_b")).otherwise(F.col("id")).alias("id"))).distinct()


def _spread(lines: DataFrame, repeated: DataFrame, distinct: DataFrame) -> DataFrame:
    """``lines`` joined to ``repeated`` by id; very common lines are dealt over many tasks."""
    least = (distinct.agg(F.sum("n")).first()[0] or 0) / MOST_COMMON
    common = distinct.where(F.col("n") > least).select("id", F.lit(True).alias("common"))  # fewer than MOST_COMMON
    dealt = F.when(F.col("common"), F.pmod(F.xxhash64("doc", "hash", "place"), F.lit(DEALT)).cast("int")).otherwise(0)
    every = F.when(F.col("common"), F.sequence(F.lit(0), F.lit(DEALT - 1))).otherwise(F.array(F.lit(0)))
    left = lines.join(F.broadcast(common), "id", "left").withColumn("part", dealt).drop("common")
    right = repeated.join(F.broadcast(common), "id", "left").withColumn("part", F.explode(every)).drop("common")
    return left.join(right, ["id", "part"])


def remove_repeated_lines(documents: DataFrame, text: str = "text", key: str = "doc_id", keep: list[str] | None = None, min_chars: int | None = None) -> DataFrame:
    """Cut repeated lines from the texts and add n_lines and n_lines_removed.

    Lines end at line feeds. A line of ``min_chars`` characters or more (MIN_CHARS by default) goes when an earlier line
    equals it or is one edit away; earlier means a smaller key, then an earlier place in the
    text. Rows that agree in key and text are treated alike. Null texts stay null and have no
    lines. Columns with the names of results are replaced.
    """
    results = ("n_lines", "n_lines_removed")
    out = [c for c in (documents.columns if keep is None else keep) if c.lower() not in results]
    doc, body = F.col(quoted(key)), F.col(quoted(text)).cast("string")
    hashed = F.xxhash64(body)
    lines = (
        documents.select(doc.alias("doc"), hashed.alias("hash"), F.posexplode(F.split(body, "\n")).alias("place", "line"))
        .withColumn("length", F.length("line")).where(F.col("length") >= max(MIN_CHARS if min_chars is None else min_chars, 1))
        .withColumn("id", F.unhex(F.md5("line")))
    )
    born = F.struct("doc", "hash", "place")
    segments = F.concat(_keys(F.col("line"), F.col("length"), 2), _keys(F.col("line"), F.col("length") - 1, 2))
    distinct = materialize(
        lines.select("id", born.alias("born"), segments.alias("keys")).groupBy("id")
        .agg(F.min("born").alias("born"), F.count("*").alias("n"), F.first("keys").alias("keys")), "lines",
    )
    members = distinct.select("id", F.posexplode("keys").alias("place", "key")).select("id", "key", (F.col("place") >= 2).alias("longer"))
    shared = materialize(_shared(members), "shared-segments")

    # The texts of lines that may have a partner; a bounded table rules out most others before the shuffle.
    wanted = shared.select("id").distinct()
    coarse = F.pmod(F.xxhash64("id"), F.lit(COARSE)).alias("coarse")
    picked = lines.select("id", "line", "length", coarse).join(F.broadcast(wanted.select(coarse).distinct()), "coarse", "left_semi")
    texts = picked.groupBy("id").agg(F.first("line").alias("line"), F.first("length").alias("length"))
    near = materialize(texts.join(wanted, "id", "left_semi").join(distinct.select("id", "born"), "id"), "near-lines")

    crowded = lambda rows: near.join(rows.where(F.col("n") > CROWDED).select("id").distinct(), "id", "left_semi")
    finer = materialize(_shared(_members(crowded(shared), FINER)), "shared-segments")
    later = _later(shared.where(F.col("n") <= CROWDED), near).unionAll(_later(finer.where(F.col("n") <= CROWDED), near))
    later = later.unionAll(_later_by_character(finer.where(F.col("n") > CROWDED), near)).distinct().withColumn("near", F.lit(True))

    # Of a line that only repeats, the first stays; one that is near an earlier line goes everywhere.
    repeated = distinct.join(later, "id", "left").where("n > 1 or near").select("id", F.when(F.col("near").isNull(), F.col("born")).alias("first"))
    gone = (
        _spread(lines.select("id", "doc", "hash", "place"), repeated, distinct).where(F.col("first").isNull() | (F.col("first") != born))
        .groupBy("doc", "hash").agg(F.collect_set("place").alias("gone"))
    )
    spare = {c: spare_name([*documents.columns, *results], c) for c in ("doc", "hash", "gone", "pieces")}
    gone = gone.withColumnsRenamed({c: spare[c] for c in ("doc", "hash", "gone")})
    dropped, pieces = F.col(spare["gone"]), F.col(spare["pieces"])
    joined = documents.join(gone, doc.eqNullSafe(F.col(spare["doc"])) & (hashed == F.col(spare["hash"])), "left")
    joined = joined.withColumn(spare["pieces"], F.split(body, "\n"))
    left = F.array_except(F.sequence(F.lit(0), F.size(pieces) - 1), dropped)
    rest = F.when(dropped.isNull(), body).otherwise(F.array_join(F.transform(left, lambda i: pieces[i]), "\n"))
    return joined.select(
        *[rest.alias(c) if c == text else F.col(quoted(c)) for c in out],
        F.coalesce(F.size(pieces), F.lit(0)).cast("long").alias("n_lines"),
        F.when(dropped.isNull(), 0).otherwise(F.size(dropped)).cast("long").alias("n_lines_removed"),
    )
