"""Mixing document sources to target weights by weighted sampling.

A source gets whole passes over its documents first.  What is left of its
target is filled by Efraimidis-Spirakis sampling: each document draws an
exponential key divided by its quality weight, and documents are taken in key
order until their words reach the target.

No source is ever sorted in one task.  Keys fall into ``2 ** 20`` slots of about equal
frequency.  Word counts per slot, summed in two steps of 1024 slots each, show
in which slot the target is reached, and only that slot's documents are
sorted.  The outcome is one small row per source: its passes and the last
document taken.  Every document can then tell from its own key whether it is in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyfold.operators.indexing import dense_index
from keyfold.session import cut_lineage, stored

_SLOTS = 1 << 20
_STEP = 1 << 10


def word_count(text: Column) -> Column:
    """Number of runs of characters other than white space (space, tab to carriage return)."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def clean_share(text: Column) -> Column:
    """A cheap quality weight: the share of characters that are letters, digits, white space or common marks."""
    plain = F.length(F.regexp_replace(text, r"""[^\p{L}\p{N}\s.,;:'"()?-]+""", ""))
    return F.greatest(F.coalesce(plain / F.nullif(F.length(text), F.lit(0)), F.lit(1.0)), F.lit(0.05))


def sampling_key(quality: Column, seed: int) -> Column:
    """An exponential draw fixed by doc_id and ``seed``, divided by the quality weight."""
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return -F.log(uniform) / quality


def source_targets(sources: DataFrame, share: float, passes: float) -> DataFrame:
    """Add ``target`` to ``sources`` (size, weight): the words that each source gives to the mix.

    The targets add up to ``share`` times all sizes, in proportion to the
    weights.  A target stops at ``passes`` times its source's size, and the
    rest is shared again by weight until no target is above that.
    """
    limit, level, capped = F.col("size") * float(passes), 0.0, -1
    while True:
        full = limit <= F.lit(level) * F.col("weight")
        row = sources.agg(F.sum("size") * float(share), F.sum(F.when(full, limit)), F.count(F.when(full, 1)),
                          F.sum(F.when(~full, F.col("weight")))).first()
        if row[2] == capped or not row[3]:
            return sources.withColumn("target", F.least(limit, F.lit(level) * F.col("weight")) if row[3] else limit)
        capped, level = row[2], (row[0] - (row[1] or 0.0)) / row[3]


def _crossing(cells: DataFrame, cell: str) -> DataFrame:
    """Per source the ``cell`` in which the running sum of ``size`` reaches ``budget``, and the sum before it.

    ``cells`` has (source, cell, size) and what is left of ``budget``.
    """
    running = F.sum("size").over(Window.partitionBy("source").orderBy(cell)
                                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (cells.withColumn("__after", running)
                 .where((F.col("__after") >= F.col("budget")) & (F.col("__after") - F.col("size") < F.col("budget")))
                 .select("source", cell, (F.col("budget") - F.col("__after") + F.col("size")).alias("budget")))


def _with_source(rows: DataFrame, per_source: DataFrame, how: str = "inner") -> DataFrame:
    """Join on the source, a missing source being a source of its own."""
    named = per_source.withColumnRenamed("source", "__source")
    return rows.join(named, F.col("source").eqNullSafe(F.col("__source")), how).drop("__source")


def mixing_plan(docs: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0), share: float = 1.5,
                passes: int = 2) -> DataFrame:
    """What the mix takes from each source of ``docs`` (doc_id, source, size, key).

    Sources in code point order, null last, have the given weights in turn.
    Returns (source, source_size, target, epochs, last_key, last_id,
    last_words): every document is taken whole ``epochs`` times, documents
    before (last_key, last_id) once more, and of that one ``last_words`` words.
    """
    sizes = docs.groupBy("source").agg(F.sum("size").alias("size"))
    ranked, count = dense_index(sizes, [F.col("source").asc_nulls_last()], "__rank")
    if not count:
        ranked = sizes.withColumn("__rank", F.lit(0))
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.pmod("__rank", F.lit(len(weights))) + 1).cast("int"))
    targets = source_targets(cut_lineage(ranked.select("source", "size", turn.alias("weight"))), share, passes)
    epochs = F.coalesce(F.floor(F.col("target") / F.nullif(F.col("size"), F.lit(0))), F.lit(0))
    plan = cut_lineage(targets.select(
        "source", F.col("size").alias("source_size"), "target", epochs.alias("epochs"),
        F.round(F.col("target") - epochs * F.col("size")).cast("bigint").alias("budget")))

    slot = F.floor((1 - F.exp(-F.col("key"))) * _SLOTS)
    drawn = docs.select("doc_id", "source", "size", "key", slot.alias("slot"), F.floor(slot / _STEP).alias("coarse"))
    coarse = _crossing(_with_source(drawn.groupBy("source", "coarse").agg(F.sum("size").alias("size")),
                                    plan.select("source", "budget")), "coarse")
    inside = _with_source(drawn, cut_lineage(coarse.withColumnRenamed("coarse", "__coarse"))).where("coarse = __coarse")
    fine = _crossing(inside.groupBy("source", "slot", "budget").agg(F.sum("size").alias("size")), "slot")
    last = _with_source(drawn, cut_lineage(fine.withColumnRenamed("slot", "__slot"))).where("slot = __slot")
    last = (_crossing(last.select("source", "size", "budget", F.struct("key", "doc_id").alias("place")), "place")
            .select("source", F.col("place.key").alias("last_key"), F.col("place.doc_id").alias("last_id"),
                    F.col("budget").alias("last_words")))
    return stored(_with_source(plan.drop("budget"), last, "left"), "mixing-plan")


def words_taken() -> Column:
    """Words that the mix takes of a document (doc_id, size, key), given its source's row of the plan."""
    place, last = F.struct("key", "doc_id"), F.struct(F.col("last_key"), F.col("last_id"))
    extra = F.when(F.col("last_key").isNull(), 0).when(place < last, F.col("size")).when(
        place == last, F.least("last_words", "size")).otherwise(0)
    return (F.col("epochs") * F.col("size") + extra).cast("bigint")


def mixed(docs: DataFrame, seed: int = 7, **settings) -> DataFrame:
    """Which part of ``docs`` (doc_id, source, text) a mix of its sources takes; see ``mixing_plan``.

    Returns per row doc_id, size (words), source_size, target (both of its
    source), and taken (words, repeats counted).  A null or empty text has
    size 0 and gives nothing.  Documents without a source form one source.
    The last document taken of a source may count in part.  Rows that share a
    doc_id draw the same key.  Other columns are not read.
    """
    drawn = cut_lineage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                                    sampling_key(clean_share(F.col("text")), seed).alias("key")))
    return (_with_source(drawn, mixing_plan(drawn, **settings))
            .select("doc_id", "size", "source_size", "target", words_taken().alias("taken")))


def mixed_documents(docs: DataFrame, seed: int = 7, **settings) -> DataFrame:
    """The mix itself: rows of ``docs`` as often as they are taken, with all their columns.

    Documents stay whole: the last one of a source comes in if at least half of it is taken.
    """
    size, key = word_count(F.col("text")), sampling_key(clean_share(F.col("text")), seed)
    drawn = cut_lineage(docs.select("doc_id", "source", size.alias("size"), key.alias("key")))
    held = docs.select(F.struct("*").alias("__row"), "doc_id", "source", size.alias("size"), key.alias("key"))
    copies = F.round(words_taken() / F.nullif(F.col("size"), F.lit(0))).cast("int")
    return (_with_source(held, mixing_plan(drawn, **settings)).withColumn("__copies", copies).where("__copies > 0")
            .select("__row", F.explode(F.sequence(F.lit(1), F.col("__copies")))).select("__row.*"))


def document_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mix all ``documents``: one and a half times their words, no document more than twice."""
    return mixed(spark.read.parquet(f"{source_dir}/documents.parquet"))
