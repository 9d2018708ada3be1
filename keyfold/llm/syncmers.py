"""Document fingerprints from closed syncmers, in Spark's own functions.

A text is read as a row of small pieces: up to four letters or digits, or one
other mark; white space only separates.  Of all runs of five pieces, those
count whose smallest pair of neighbouring pieces, by hash, stands at either
end.  That choice depends on the run alone, not on its surroundings, so two
texts that share a passage choose the same runs in it.  A fingerprint keeps the
smallest hashes of the chosen runs, which is a fair sample of them: two
fingerprints tell how much of their texts' runs is common.  All chosen runs with
their places tell where two texts share a passage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEPT = 64  # hashes in a fingerprint
_PIECE = r"[\p{L}\p{M}\p{N}]{1,4}|[^\p{L}\p{M}\p{N}\s]"
_RUN = 5
_GAP = 20  # pieces, about eight words, that may differ within a shared passage


def anchors(text: Column) -> Column:
    """Hashes of the chosen runs of a text, in their order; a text of fewer pieces is one run, one without any has none.

    The hash of a run that is not chosen is null at its place.
    """
    pieces = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_PIECE), F.lit(0))

    def choose(pairs: Column) -> Column:
        def run(i: Column) -> Column:
            first, second, third, last = (F.get(pairs, i + k) for k in range(_RUN - 1))
            at_edge = F.least(first, last) <= F.least(second, third)
            return F.when(at_edge, F.xxhash64(first, third, last))
        return F.transform(F.sequence(F.lit(0), F.size(pairs) - (_RUN - 1)), run)

    def pairs(found: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(found) - 2), lambda i: F.xxhash64(F.get(found, i), F.get(found, i + 1)))

    # A one-element array binds a value to a name, so that it is computed once.
    bind = lambda value, use: F.element_at(F.transform(F.array(value), use), 1)
    return bind(pieces, lambda found: F.when(F.size(found) >= _RUN, bind(pairs(found), choose))
                .when(F.size(found) > 0, F.array(F.xxhash64(found))).otherwise(F.array().cast("array<bigint>")))


def fingerprint(text: Column, kept: int = KEPT) -> Column:
    """The ``kept`` smallest distinct anchors of a text in hexadecimal, ascending as signed numbers, comma-joined."""
    smallest = F.slice(F.sort_array(F.array_distinct(F.array_compact(anchors(text)))), 1, kept)
    return F.array_join(F.transform(smallest, lambda h: F.lower(F.hex(h))), ",")


def likeness(left: Column, right: Column, kept: int = KEPT) -> Column:
    """Share of common runs of two texts by their fingerprints, from 0 to 1.

    That is 2 |A and B| / (|A| + |B|), estimated on the smallest hashes of
    both.  Equal fingerprints give 1, those of texts without pieces included.
    """
    # Leading zeros and an offset make the hexadecimal order the order of the numbers.
    numbers = lambda f: F.transform(F.filter(F.split(f, ","), lambda h: h != ""), lambda h: F.lpad(h, 16, "0"))
    signed = lambda h: F.concat(F.translate(F.substring(h, 1, 1), "89abcdef01234567", "0123456789abcdef"), F.substring(h, 2, 15))
    a, b = F.transform(numbers(left), signed), F.transform(numbers(right), signed)
    union = F.slice(F.sort_array(F.array_union(a, b)), 1, kept)
    both = F.size(F.array_intersect(union, F.array_intersect(a, b))) / F.size(union)
    return F.when(left == right, 1.0).otherwise(F.coalesce(2 * both / (1 + both), F.lit(0.0)))


def fingerprints(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) with the ``fingerprint`` of every whole text.

    All columns stay; a column of that name is replaced.  A null or empty text,
    or one of white space only, has the fingerprint "".  Equal texts have equal
    fingerprints.
    """
    return docs.withColumn("fingerprint", fingerprint(F.col("text")))


def located_anchors(docs: DataFrame) -> DataFrame:
    """All anchors of every text of ``docs`` (doc_id, text): doc_id, anchor and piece, its place counted in pieces from 0."""
    return docs.select("doc_id", F.posexplode(anchors(F.col("text"))).alias("piece", "anchor")).where("anchor is not null")


def _passage(text: Column, first: Column, last: Column) -> tuple[Column, Column]:
    """Where piece ``first`` of a text starts, in characters from 0, and the text from there to the end of piece ``last``."""
    spaced = F.regexp_extract_all(text, F.lit(rf"\s*(?:{_PIECE})"), F.lit(0))
    upto = lambda start, count: F.array_join(F.slice(spaced, start, count), "")
    passage = F.regexp_replace(upto(first + 1, last - first + 1), r"^\s+", "")
    return F.length(upto(F.lit(1), last + 1)) - F.length(passage), passage


def shared_passages(docs: DataFrame, others: DataFrame, least: int = 40) -> DataFrame:
    """Passages of at least ``least`` pieces (about 15 words) that texts of ``docs`` share with texts of ``others``.

    Both have a unique doc_id and text, of any length; ``others`` is the set to
    look for, such as benchmark items.  Returns doc_id, other_id, start and
    other_start (characters from 0) and passage, as it stands in ``docs``.  A
    few different words within a passage don't split it.  A passage that a text
    of ``others`` repeats is reported at its first place there; text that only
    repeats a phrase shorter than ``least`` shares nothing.  Null texts and texts of under
    five pieces share nothing.  Other columns are not read.
    """
    wanted = (located_anchors(others).groupBy(F.col("doc_id").alias("other_id"), "anchor")
              .agg(F.min("piece").alias("other_piece")))
    line = Window.partitionBy("doc_id", "other_id", "shift").orderBy("piece")
    hits = located_anchors(docs).join(wanted, "anchor").withColumn("shift", F.col("piece") - F.col("other_piece"))
    begins = (F.col("piece") - F.lag("piece", 1, -_GAP - 1).over(line) > _GAP).cast("int")
    found = (hits.withColumn("begins", begins).withColumn("nth", F.sum("begins").over(line))
             .groupBy("doc_id", "other_id", "shift", "nth")
             .agg(F.min("piece").alias("first"), (F.max("piece") + _RUN - 1).alias("last"))
             .where(F.col("last") - F.col("first") + 1 >= least))
    start, passage = _passage(F.col("text"), F.col("first"), F.col("last"))
    other_start, _ = _passage(F.col("other_text"), F.col("first") - F.col("shift"), F.col("last") - F.col("shift"))
    return (found.join(docs.select("doc_id", "text"), "doc_id")
            .join(others.select(F.col("doc_id").alias("other_id"), F.col("text").alias("other_text")), "other_id")
            .select("doc_id", "other_id", start.alias("start"), other_start.alias("other_start"), passage.alias("passage")))
