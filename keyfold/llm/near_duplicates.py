"""Near-duplicate documents: MinHash with tensored banding, then exact comparison.

Two texts are near copies when the Jaccard similarity of their word-shingle
sets reaches a threshold.  Candidates come from hash tables whose keys pair up
entries of two small collections: each of the ``2 * HALVES`` half-keys joins
``WIDTH`` minhashes, and every pair (a_i, b_j) keys one of ``HALVES ** 2``
tables.  So 128 minhashes serve 256 tables of eight minhashes each, which
separate tables would need 2048 for.  A pair at similarity 0.8 misses all
tables with probability 0.0004, and less above that.

Work is kept in proportion to the input however large a group of copies is:

* Equal shingle sets collapse into one class before anything else.
* A table's bucket links its members to the smallest one, never pairwise.
  Connected components of those links are the candidate clusters.
* The members of a large cluster are compared with a few of them first.  Copies
  of one text are all linked then, and go no further.
* The rest are compared on their full sets in blocks, one piece per pair of
  blocks, by counting common shingles with matrix products.  A piece returns
  at most one link per document in it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, LongType, StructField, StructType

from keyfold.llm.shingles import mix, shingle_set
from keyfold.operators.components import connected_components
from keyfold.session import cut_lineage, ship_package

HALVES = 16  # half-keys in each of the two collections
WIDTH = 4  # minhashes in a half-key
BLOCK_DOCS = 1024  # documents compared with each other in one piece
BLOCK_SHINGLES = 1_000_000  # shingles of such a piece
REPRESENTATIVES = 16  # documents of a large cluster that all others are compared with first
_FACTORS = np.random.Generator(np.random.PCG64(5)).integers(1, 1 << 63, 2 * HALVES * WIDTH, np.uint64) * 2 + 1


def half_keys(shingles: np.ndarray) -> np.ndarray:
    """The ``2 * HALVES`` half-keys of a non-empty shingle set."""
    lowest = np.full(len(_FACTORS), ~np.uint64(0))
    for at in range(0, len(shingles), 1024):
        np.minimum(lowest, (shingles[at:at + 1024, None] * _FACTORS).min(0), out=lowest)
    key = np.zeros(2 * HALVES, np.uint64)
    for column in lowest.reshape(-1, WIDTH).T:
        key = mix(key + column)
    return key.view(np.int64)


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): set size, a 128-bit digest of the set, and its half-keys."""
    import hashlib

    schema = StructType([docs.schema["doc_id"], StructField("n_shingles", LongType()),
                         StructField("digest_a", LongType()), StructField("digest_b", LongType()),
                         StructField("keys", ArrayType(LongType()))])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, first, second, keys = [], [], [], []
            for text in batch.column(1).cast(pa.large_binary()):
                found = shingle_set(text.as_py(), words)
                digest = np.frombuffer(hashlib.blake2b(found.tobytes(), digest_size=16).digest(), np.int64)
                sizes.append(len(found))
                first.append(int(digest[0]) if len(found) else None)
                second.append(int(digest[1]) if len(found) else None)
                keys.append(half_keys(found) if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(first, pa.int64()),
                 pa.array(second, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
                names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(sign, schema)


def _shared(rows: DataFrame) -> DataFrame:
    """``rows`` (doc, bucket) of buckets with several documents, with the bucket's smallest document.

    The buckets' minima are stored before they are joined, so that adaptive
    execution can split the rows of a very large bucket.
    """
    leaders = cut_lineage(rows.groupBy("bucket").agg(F.min("doc").alias("leader"), F.max("doc").alias("last"))
                              .where("leader < last").select("bucket", "leader"))
    return rows.join(leaders, "bucket")


def candidate_clusters(classes: DataFrame) -> DataFrame:
    """(node, component) of the documents that share a table's bucket with another one."""
    numbered = F.transform(F.slice("keys", 1, HALVES), lambda key, i: F.xxhash64(i, key))
    halves = cut_lineage(_shared(classes.select("doc", F.explode(numbered).alias("bucket")))
                         .select("doc", F.col("bucket").alias("half")))
    paired = F.transform(F.slice("keys", HALVES + 1, HALVES), lambda key, j: F.xxhash64("half", j, key))
    tables = halves.join(classes.select("doc", "keys"), "doc").select("doc", F.explode(paired).alias("bucket"))
    links = _shared(tables).where("doc <> leader").select("doc", "leader").distinct()
    return connected_components(links, "doc", "leader")


def _link(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the position of the first one it is linked with, directly or through others."""
    count = len(sets)
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(count), sizes)
    _, value, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.cumsum(times > 1) - 1
    owner, column = owner[times[value] > 1], rank[value[times[value] > 1]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((count, count), np.float32)
    at = 0
    while at < len(column):
        end = np.searchsorted(column, column[at] + 2048)
        held = np.zeros((count, column[end - 1] - column[at] + 1), np.float32)
        held[owner[at:end], column[at:end] - column[at]] = 1
        common += held @ held.T
        at = end
    union = sizes[:, None] + sizes - common.astype(np.int64)
    linked = 100 * common.astype(np.int64) >= percent * union
    label = np.full(count, -1)
    for start in range(count):
        reached = np.array([start]) if label[start] < 0 else np.empty(0, int)
        while len(reached):
            label[reached] = start
            reached = np.flatnonzero(linked[reached].any(0) & (label < 0))
    return label


def _blocks(clusters: DataFrame) -> DataFrame:
    """``clusters`` (doc, n_shingles, cluster) with blocks, how many the cluster has, and own, the document's one."""
    sizes = cut_lineage(clusters.groupBy("cluster").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_DOCS, F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks")))
    return clusters.join(sizes, "cluster").withColumn("own", F.pmod(F.xxhash64("doc"), F.col("blocks")))


def _on_pieces(docs: DataFrame, placed: DataFrame, run: Callable[[pa.Table, list[np.ndarray]], pa.Table], words: int,
               schema: StructType) -> DataFrame:
    """Call ``run`` for each piece of ``placed`` (doc, n_shingles, piece and others), with its rows and their shingle sets."""
    total = placed.agg(F.sum("n_shingles") / BLOCK_SHINGLES + F.count("*") / BLOCK_DOCS).first()[0] or 0
    texts = (docs.select(F.col("doc_id").alias("doc"), "text").join(placed.drop("n_shingles"), "doc")
                 .withColumn("unit", F.pmod("piece", F.lit(int(total) + 1))))

    def each(table: pa.Table) -> pa.Table:
        table = table.sort_by([("piece", "ascending"), ("doc", "ascending")])
        piece = table["piece"].to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(piece)) + 1), len(piece)]
        return pa.concat_tables(
            run(rows, [shingle_set(t.as_py(), words) for t in rows["text"].cast(pa.large_binary())])
            for rows in (table.slice(start, end - start) for start, end in zip(edges[:-1], edges[1:], strict=True)))

    return texts.groupBy("unit").applyInArrow(each, schema)


def compared(docs: DataFrame, clusters: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (doc, leader) that connect exactly the near copies within each cluster.

    ``clusters`` has (doc, n_shingles, cluster), ``docs`` the texts.  Every two
    blocks of a cluster meet in one piece.
    """
    other = F.explode(F.expr("sequence(0L, blocks - 1)"))
    pairs = cut_lineage(_blocks(clusters).withColumn("other", other).where("blocks = 1 or own <> other")
                        .select("doc", "n_shingles", F.xxhash64(
                            "cluster", F.least("own", "other"), F.greatest("own", "other")).alias("piece")))
    doc_type = docs.schema["doc_id"].dataType

    def link(rows: pa.Table, sets: list[np.ndarray]) -> pa.Table:
        label = _link(sets, percent)
        linked = np.flatnonzero(label != np.arange(len(label)))
        return pa.table({"doc": rows["doc"].take(linked), "leader": rows["doc"].take(label[linked])})

    return _on_pieces(docs, pairs, link, words, StructType([StructField("doc", doc_type), StructField("leader", doc_type)]))


def against_few(docs: DataFrame, clusters: DataFrame, words: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """Compare the documents of large clusters with a few of them first.

    Returns links (doc, leader), and the rows of ``clusters`` that may have
    links to documents that those do not connect them with.

    One minus the similarity of two sets is a distance.  So a document that is
    linked with a representative can't be linked with one that is much further
    from it, and needs no comparison with others when all that are not
    connected with the representative are that far away.
    """
    placed = cut_lineage(_blocks(clusters))
    large = placed.where("blocks > 1")
    doc_type = docs.schema["doc_id"].dataType
    if large.isEmpty():
        none = StructType([StructField("doc", doc_type), StructField("leader", doc_type)])
        return docs.sparkSession.createDataFrame([], none), clusters
    nth = F.row_number().over(Window.partitionBy("cluster").orderBy(F.xxhash64("doc", F.lit(1)), "doc"))
    few = cut_lineage(large.withColumn("nth", nth).where(F.col("nth") <= REPRESENTATIVES))
    everywhere = few.withColumn("own", F.explode(F.expr("sequence(0L, blocks - 1)")))
    rows = large.withColumn("nth", F.lit(0)).unionByName(everywhere).select(
        "doc", "n_shingles", "cluster", "nth", F.xxhash64("cluster", "own").alias("piece"))

    def measure(rows: pa.Table, sets: list[np.ndarray]) -> pa.Table:
        nth = rows["nth"].to_numpy()
        own, chosen = np.flatnonzero(nth == 0), np.flatnonzero(nth)
        chosen = chosen[np.argsort(nth[chosen])]
        sizes = np.array([len(sets[k]) for k in own])
        values = np.concatenate([sets[k] for k in own]) if len(own) else np.empty(0, np.uint64)
        starts = np.cumsum(sizes) - sizes
        apart, linked = np.ones((len(own), len(chosen))), np.zeros((len(own), len(chosen)), bool)
        for column, held in enumerate(sets[k] for k in chosen):
            found = held[np.minimum(np.searchsorted(held, values), len(held) - 1)] == values
            common = np.add.reduceat(found.astype(np.int64), starts) if len(own) else sizes
            union = sizes + len(held) - common
            apart[:, column], linked[:, column] = 1 - common / union, 100 * common >= percent * union
        return pa.table({"cluster": rows["cluster"].take(own), "doc": rows["doc"].take(own),
                         "apart": pa.array(list(apart), pa.list_(pa.float64())),
                         "linked": pa.array(list(linked), pa.list_(pa.bool_()))})

    measured = cut_lineage(_on_pieces(docs, rows, measure, words, StructType([
        clusters.schema["cluster"], StructField("doc", doc_type), StructField("apart", ArrayType(DoubleType())),
        StructField("linked", ArrayType(BooleanType()))])))
    # Representatives are connected when a document is linked with both of them.
    first = F.array_position("linked", True).cast("int")
    names = few.select("cluster", F.col("nth").alias("first"), F.col("doc").alias("leader"))
    both = (measured.where(F.size(F.filter("linked", lambda x: x)) > 1).select("cluster", "linked").distinct()
            .select("cluster", first.alias("first"), F.posexplode("linked").alias("second", "linked")).where("linked")
            .select("cluster", "first", (F.col("second") + 1).alias("second")).distinct())
    others = names.select("cluster", F.col("first").alias("second"), F.col("leader").alias("doc"))
    bridges = cut_lineage(both.join(names, ["cluster", "first"]).join(others, ["cluster", "second"]).select("doc", "leader"))
    groups = connected_components(bridges, "doc", "leader").withColumnRenamed("node", "leader")
    named = cut_lineage(names.join(groups, "leader", "left").select(
        "cluster", "first", "leader", F.coalesce("component", "leader").alias("group")))
    known = measured.withColumn("first", first).join(named, ["cluster", "first"], "left")
    # How near to each representative is the nearest document that is not connected with it?
    outside = (known.select("cluster", F.col("group").alias("own"), F.posexplode("apart").alias("first", "away"))
               .withColumn("first", F.col("first") + 1).join(named.drop("leader"), ["cluster", "first"])
               .where(~F.col("own").eqNullSafe(F.col("group"))).groupBy("cluster", "first").agg(F.min("away").alias("nearest")))
    reach = 1 - percent / 100 + 1e-9
    done = (known.where("leader IS NOT NULL").join(cut_lineage(outside), ["cluster", "first"], "left")
            .where(F.coalesce(F.col("nearest") - F.element_at("apart", F.col("first")) > reach, F.lit(True))).select("doc"))
    links = known.where("leader IS NOT NULL AND doc <> leader").select("doc", "leader").unionByName(bridges)
    return links, clusters.join(done, "doc", "left_anti")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group ``docs`` (doc_id, text) whose sets of ``words``-word shingles are ``percent`` percent alike.

    Returns per row: doc_id, n_shingles (set size), component_id (the smallest
    doc_id reachable through such links, itself included) and kept (whether
    that is its own).  A text with fewer words than a shingle is one shingle.
    A null, empty or blank text has none and is linked with nothing.  Rows
    that share a doc_id count as one document.  A row without doc_id is linked
    with nothing: its component is null and it is kept.  Other columns of
    ``docs`` are not read.
    """
    ship_package(docs.sparkSession)
    signed = cut_lineage(signatures(docs, words))
    known = signed.where(F.col("doc_id").isNotNull() & F.col("digest_a").isNotNull())
    classes = cut_lineage(known.groupBy("digest_a", "digest_b", "n_shingles", "keys")
                               .agg(F.min("doc_id").alias("doc")))
    clusters = candidate_clusters(classes).withColumnsRenamed({"node": "doc", "component": "cluster"})
    sized = clusters.join(classes.select("doc", "n_shingles"), "doc")
    links, rest = against_few(docs, cut_lineage(sized), words, percent)
    links = cut_lineage(links.unionByName(compared(docs, cut_lineage(rest), words, percent)))
    groups = connected_components(links, "doc", "leader").withColumnRenamed("node", "doc")
    grouped = cut_lineage(classes.join(groups, "doc", "left").select(
        "digest_a", "digest_b", F.coalesce("component", "doc").alias("component")))
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (signed.join(grouped, ["digest_a", "digest_b"], "left")
                  .select("doc_id", "n_shingles", own.alias("component_id"))
                  .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def distinct_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that ``near_duplicates`` keeps, with all their columns.

    Of rows that share a doc_id one stays.  Rows without doc_id all stay.
    """
    kept = near_duplicates(docs, words, percent).where("kept").select(F.col("doc_id").alias("__kept"))
    named = docs.join(kept, F.col("doc_id") == F.col("__kept"), "left_semi").dropDuplicates(["doc_id"])
    return named.unionByName(docs.where(F.col("doc_id").isNull()))


def four_word_near_duplicates(spark, source_dir: str) -> DataFrame:
    """Near copies among ``documents``, on shingles of four words."""
    return near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"), words=4)
