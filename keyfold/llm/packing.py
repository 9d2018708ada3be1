"""Packing documents into training sequences by best fit under conflict rules.

Sequences are bins of fixed capacity.  No bin holds two documents of one
duplicate cluster, or more than a few of one source.  Bins are kept in order
of the room they have left.  A document goes through them from the first one
it fits in, and enters the first that it does not conflict with: the tightest
compatible bin.  Conflicts are read from bitmaps that each bin carries: one of
its clusters, and one per permitted document of a source.

Documents are dealt at random into shards of about equal size, and each shard
is packed by itself, so no task grows with the input.  A shard holds enough
documents that packing all of them together would hardly save bins.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm.mixing import word_count
from keyfold.llm.near_duplicates import near_duplicates
from keyfold.session import cut_lineage, ship_package, stored

CAPACITY = 2048  # words in a training sequence
PER_SOURCE = 4  # documents of one source in a sequence
SHARD = 8192  # documents packed together
_SPACE = r"\x20\x09-\x0D"


def _bits(values: list, least: int) -> dict:
    """A bit for each value that occurs more than ``least`` times; the others can't conflict."""
    return {v: 1 << k for k, (v, n) in enumerate((v, n) for v, n in Counter(values).items() if n > least)}


def best_fit(sizes: list[int], sources: list, clusters: list, capacity: int, per_source: int) -> list[int]:
    """The bin of each document, largest documents first; sizes are from 1 to ``capacity``."""
    source_bits, cluster_bits = _bits(sources, per_source), _bits(clusters, 1)
    room: list[tuple[int, int]] = []  # (room left, bin), ascending
    held_clusters: list[int] = []
    held_sources: list[list[int]] = []  # per bin: sources held at least once, twice, ...
    chosen = [0] * len(sizes)
    for k in sorted(range(len(sizes)), key=lambda k: -sizes[k]):
        size, source, cluster = sizes[k], source_bits.get(sources[k], 0), cluster_bits.get(clusters[k], 0)
        for place in range(bisect_left(room, (size, 0)), len(room)):
            left, target = room[place]
            if not (held_clusters[target] & cluster or held_sources[target][-1] & source):
                del room[place]
                break
        else:
            left, target = capacity, len(held_clusters)
            held_clusters.append(0)
            held_sources.append([0] * per_source)
        if left > size:
            insort(room, (left - size, target))
        held_clusters[target] |= cluster
        for level, held in enumerate(held_sources[target]):
            if not held & source:
                held_sources[target][level] |= source
                break
        chosen[k] = target
    return chosen


def packed(docs: DataFrame, capacity: int = CAPACITY, per_source: int = PER_SOURCE, shard: int = SHARD) -> DataFrame:
    """Pack ``docs`` (doc_id, source, cluster, size) into bins of ``capacity``.

    A document larger than a bin is cut: its full pieces fill bins alone and
    the rest is packed with others.  Returns a row per piece: bin, doc_id,
    source, piece_start and piece_size (what part of the document), and
    bin_start (where it stands in the bin).  A document of size 0 or null
    gives one row of size 0 without a bin.  Missing sources are a source of
    their own; a missing cluster conflicts with nothing.  Repeated rows are
    packed as often as they occur.
    """
    rows = docs.select("doc_id", "source", "cluster", "size").withColumn("row", F.monotonically_increasing_id())
    return _placed(rows, capacity, per_source, shard).drop("row")


def _placed(docs: DataFrame, capacity: int, per_source: int, shard: int) -> DataFrame:
    """What ``packed`` returns, with the number ``row`` that each row of ``docs`` has."""
    ship_package(docs.sparkSession)
    rows = cut_lineage(docs.select("doc_id", "source", "cluster", "row",
                                   F.coalesce("size", F.lit(0)).cast("bigint").alias("size")))
    shards = rows.count() // shard + 1
    id_type = docs.schema["doc_id"].dataType.simpleString()
    source_type = docs.schema["source"].dataType.simpleString()

    def pack(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("row", ignore_index=True)
        whole, rest = frame["size"] // capacity, frame["size"] % capacity
        part = frame[rest > 0]
        sources = part["source"].astype(object).where(part["source"].notna(), None).tolist()
        clusters = [row if pd.isna(c) else str(c) for c, row in zip(part["cluster"], part["row"], strict=True)]
        ends = part.assign(piece_start=whole * capacity, piece_size=rest,
                           bin=best_fit(rest[rest > 0].tolist(), sources, clusters, capacity, per_source))
        ends["bin_start"] = ends.groupby("bin")["piece_size"].cumsum() - ends["piece_size"]
        full = frame.loc[frame.index.repeat(whole)]
        full = full.assign(piece_start=full.groupby("row").cumcount() * capacity, piece_size=capacity, bin_start=0,
                           bin=range(len(ends), len(ends) + len(full)))
        empty = frame[frame["size"] == 0].assign(piece_start=0, piece_size=0)
        out = pd.concat([ends, full, empty])
        out["bin"] = out["bin"].astype("Int64") + (key[0] << 32)
        out["bin_start"] = out["bin_start"].astype("Int64")
        return out[["row", "bin", "doc_id", "source", "piece_start", "piece_size", "bin_start"]]

    return (rows.withColumn("shard", F.pmod(F.xxhash64("row"), F.lit(shards))).groupBy("shard").applyInPandas(
        pack, f"row bigint, bin bigint, doc_id {id_type}, source {source_type}, "
              "piece_start bigint, piece_size bigint, bin_start bigint"))


def _pieces(text: Column, capacity: int) -> Column:
    """A text cut before every ``capacity``-th word; together the pieces are the whole text, white space included."""
    piece = rf"[{_SPACE}]*+(?:[^{_SPACE}]++[{_SPACE}]*+){{1,{capacity}}}+"
    return F.when(word_count(text) > capacity, F.regexp_extract_all(text, F.lit(piece), F.lit(0))).otherwise(F.array(text))


def packed_texts(docs: DataFrame, capacity: int = CAPACITY, per_source: int = PER_SOURCE, shard: int = SHARD,
                 near_copies: bool = False) -> DataFrame:
    """Pack ``docs`` (doc_id, source, text) by their words; texts that differ only in case or spacing conflict.

    With ``near_copies`` all texts of one group of ``near_duplicates`` conflict;
    documents without near copies do not need that search.
    Returns what ``packed`` does and the ``text`` of each piece.  A document's
    pieces in order are its text as given here; a null text becomes "".
    """
    texts = stored(docs.select("doc_id", "source", F.coalesce("text", F.lit("")).alias("text"))
                       .withColumn("row", F.monotonically_increasing_id()), "packing-texts")
    plain = F.regexp_replace(F.lower(F.trim("text")), r"\s+", " ")
    rows = texts.select("doc_id", "source", "row", F.xxhash64(plain).alias("cluster"), word_count(F.col("text")).alias("size"))
    if near_copies:  # each row counts as a document, so those without or with the same doc_id are compared too
        groups = near_duplicates(texts.select(F.col("row").alias("doc_id"), "text"))
        rows = rows.drop("cluster").join(groups.select(F.col("doc_id").alias("row"), F.col("component_id").alias("cluster")), "row")
    layout = _placed(rows, capacity, per_source, shard)
    pieces = (texts.select("row", F.posexplode(_pieces(F.col("text"), capacity)).alias("piece", "text"))
                   .select("row", (F.col("piece") * F.lit(capacity).cast("bigint")).alias("piece_start"), "text"))
    return layout.join(pieces, ["row", "piece_start"]).select(
        "bin", "doc_id", "source", "piece_start", "piece_size", "bin_start", "text")


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack all ``documents`` into training sequences, near copies into different ones."""
    return packed_texts(spark.read.parquet(f"{source_dir}/documents.parquet"), near_copies=True)
