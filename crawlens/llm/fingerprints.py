"""Document fingerprints by I-Match over randomised lexicons.

The lexicon holds the terms within a band of inverse document frequency.  It is dealt at
random into disjoint subsets, and each subset into nested ones that halve at every level.
Of each subset a text uses the smallest nested one that still holds any of its terms, and
hashes its distinct terms there.  Terms too common for the band are nested in the same way
and stand in for a subset in which the text has no others.  Small sets of terms survive an edit far more often than
the set of all terms, so a changed text keeps many of its hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Random subsets of the lexicon, and the band: terms in at most this share of the distinct texts.
SUBSETS, MOST_COMMON = 64, 0.1
#: Characters that separate terms.
SEPARATORS = "\n\t\r\v\f.,;:!?\"'()[]{}<>|*#$%&/\\+=_-"
#: Rows that lie together when each row is compared with the next one.
TOGETHER = 4_000


def terms(text: Column) -> Column:
    """Lower-case terms of a text, with repeats; empty ones stand between separators that follow each other."""
    return F.split(F.translate(F.lower(text), SEPARATORS, " " * len(SEPARATORS)), " ")


def common_terms(texts: DataFrame, text: str = "text", most: float = MOST_COMMON) -> DataFrame:
    """Hashes of the terms below the band: those in more than a share ``most`` of the distinct texts.

    Copies count once, so a text that repeats often does not make its own terms common.
    Their number is at most the mean number of distinct terms in a text, divided by ``most``.
    """
    hashed = F.xxhash64(text)
    limit = most * texts.agg(F.count_distinct(hashed)).first()[0]
    each = texts.groupBy(hashed).agg(F.first(text).alias(text)).select(F.explode(F.array_distinct(terms(F.col(text)))).alias("term")).select(F.xxhash64("term").alias("term"))
    return each.groupBy("term").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > limit).select("term")


def numbers(values: list[int]) -> Column:
    """A constant array of whole numbers."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>") if values else F.array().cast("array<bigint>")


def _packed(term: Column, level: Column) -> Column:
    """Subset, level (7 bits) and 32 bits of hash in one number that sorts by them."""
    subset = F.shiftleft(F.pmod(term, F.lit(SUBSETS)), 39)
    return subset.bitwiseOR(F.shiftleft(level.cast("long"), 32)).bitwiseOR(F.xxhash64(term).bitwiseAND(F.lit(2**32 - 1)))


def _deepest(found: Column, term: Column) -> Column:
    """Add a packed term to those found; terms come by subset, the deepest level first."""
    last = F.element_at(found, -1)
    together = F.concat(F.slice(found, F.lit(1), F.size(found) - 1), F.array(last.bitwiseXOR(term.bitwiseAND(F.lit(2**32 - 1)))))
    return F.when(F.shiftright(last, 32) == F.shiftright(term, 32), together).when(F.shiftright(last, 39) == F.shiftright(term, 39), found).otherwise(F.concat(found, F.array(term)))


def with_fingerprint(rows: DataFrame, text: str, name: str, common: Column) -> DataFrame:
    """Add the fingerprint of a text column; ``common`` is the array of the common terms' hashes.

    A fingerprint lists the subset and hash (10 hex digits) of every subset in which the
    text has terms.  Common terms are hashed only in subsets where the text has none in the
    band; a text without terms has an empty fingerprint.  Each row is worked on where it is.
    """
    hashes = F.array_distinct(F.transform(F.array_remove(terms(F.coalesce(text, F.lit(""))), ""), lambda word: F.xxhash64(word)))
    # The lowest bits choose the subset; the run of zeros above them is the deepest nested subset with the term.
    above = lambda term: F.shiftright(term, 6).bitwiseAND(F.lit(2**40 - 1)).bitwiseOR(F.lit(2**40))
    level = lambda term: 1 + F.bit_count(above(term).bitwiseAND(-above(term)) - 1)
    rows = rows.withColumn("_terms", hashes).withColumn("_banded", F.array_except("_terms", common))
    # Levels of terms in the band lie above all levels of common ones.
    packed = F.concat(F.transform("_banded", lambda t: _packed(t, 64 + level(t))), F.transform(F.array_except("_terms", "_banded"), lambda t: _packed(t, level(t))))
    deepest = F.aggregate(F.sort_array(packed, asc=False), F.array(F.lit(-1).cast("long")), _deepest)
    part = lambda x: F.lower(F.lpad(F.hex(F.shiftleft(F.shiftright(x, 39), 32).bitwiseOR(x.bitwiseAND(F.lit(2**32 - 1)))), 10, "0"))
    return rows.withColumn(name, F.concat_ws(" ", F.transform(F.reverse(F.slice(deepest, 2, SUBSETS)), part))).drop("_terms", "_banded")


def likeness(a: Column, b: Column) -> Column:
    """Share of equal hashes among the subsets that either fingerprint has (0 to 1); 1 for equal fingerprints."""
    a_parts, b_parts = F.split(a, " "), F.split(b, " ")
    either = F.size(F.array_union(F.transform(a_parts, lambda x: F.left(x, F.lit(2))), F.transform(b_parts, lambda x: F.left(x, F.lit(2)))))
    return F.when(a == b, 1.0).when((a == "") | (b == ""), 0.0).otherwise(F.size(F.array_intersect(a_parts, b_parts)) / either)


def with_next(docs: DataFrame) -> DataFrame:
    """Rows in descending order of doc_id, dealt to stretches that each also hold the next stretch's first row.

    Returns stretch, place, doc_id, text, next_text and extra (true for the added row).
    A null text is empty; null ids come last; rows with equal ids are ordered by text.
    Stretches are cut at quantiles of the ids, so gaps between ids don't matter.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    cuts = max(1, docs.count() // TOGETHER)
    bounds = docs.select(F.percentile_approx("doc_id", F.array(*[F.lit(i / cuts) for i in range(1, cuts)]), 10 * cuts)).first()[0] if cuts > 1 else []
    bounds = sorted(set(bounds or []))
    spark = docs.sparkSession
    # Stretch n holds ids above bounds[n - 1] up to bounds[n].
    ranges, steps = numbers(bounds), [2**n for n in reversed(range(len(bounds).bit_length()))]
    further = lambda at, step: F.when(F.get(ranges, at + step - 1) < F.col("doc_id"), at + step).otherwise(at)
    stretch = F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), further) if bounds else F.lit(0)
    dealt = docs.withColumn("stretch", stretch)
    firsts = dealt.groupBy("stretch").agg(F.max(F.struct("doc_id", F.xxhash64("text"))).alias("first")).collect()
    first = {r["stretch"]: tuple(r["first"]) for r in firsts}
    order = sorted(first, reverse=True)
    after = [(before, *first[n]) for before, n in zip(order, order[1:] + order[:1])]
    extra = spark.createDataFrame(after, "to int, first_id long, hashed long")
    added = docs.join(F.broadcast(extra), F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.xxhash64("text") == F.col("hashed"))).dropDuplicates(["to"])
    every = dealt.select("stretch", "doc_id", "text", F.lit(False).alias("extra")).union(added.select("to", "doc_id", "text", F.lit(True)))
    ordered = Window.partitionBy("stretch").orderBy("extra", F.desc("doc_id"), F.xxhash64("text").desc())
    return every.select("stretch", F.row_number().over(ordered).alias("place"), "doc_id", "text", F.coalesce(F.lead("text").over(ordered), F.lit("")).alias("next_text"), "extra")


def edit_resistance(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and an edited copy of it, and compare.

    The edited text has its last third replaced by as many characters from the start of
    the next document (in descending order of doc_id; the first follows the last).
    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited
    and near_next: the likeness to the edited text and to the next document.  Null texts
    count as empty; a text without terms has an empty fingerprint.
    """
    common = numbers([r["term"] for r in common_terms(docs.select(F.coalesce("text", F.lit("")).alias("text"))).collect()])
    rows = with_next(docs)
    cut = F.floor(F.length("text") / 3).cast("int")
    rows = rows.withColumn("edited", F.concat(F.left("text", F.length("text") - cut), F.left("next_text", cut))).drop("next_text")
    rows = with_fingerprint(with_fingerprint(rows, "text", "fingerprint", common), "edited", "edited_fingerprint", common)
    facts = rows.select("stretch", "place", "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint", "extra")
    joined = facts.withColumn("next", F.lead("fingerprint").over(Window.partitionBy("stretch").orderBy("place"))).where("not extra")
    near = likeness(F.col("fingerprint"), F.col("edited_fingerprint")), likeness(F.col("fingerprint"), F.col("next"))
    return joined.select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", near[0].alias("near_edited"), near[1].alias("near_next"))
