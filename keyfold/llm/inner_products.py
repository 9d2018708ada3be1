"""Exact top-k search by inner product over a bit-sliced index.

Vectors are turned into whole numbers.  The index of a block of vectors holds,
for each dimension, the leading bits of all its values as bitmaps, one bit per
vector.  A query adds those bitmaps up, weighted with its own values, by bit
arithmetic alone: the result is again a number per vector, kept as bitmaps.
Going down from the most significant of them finds the k-th highest sum, and
the dropped bits bound how far a true score can lie above its sum.  Only the
vectors within that bound get their scores computed in full.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyfold.session import ship_package

SCALE = 1024  # vectors are rounded down to multiples of 1 / SCALE
SLICES = 8  # leading bits kept per dimension
BLOCK = 8192  # vectors in an index block
QUERIES = 4096  # queries that meet a block in one task


def _add_up(columns: dict[int, np.ndarray]) -> list[np.ndarray]:
    """Sum bitmaps given by weight (a power of two): bitmap k of the result has the sums' bits of weight 2 ** k."""
    out, weight = [], 0
    while any(k >= weight for k in columns):
        maps = columns.pop(weight, None)
        while maps is not None and len(maps) > 1:
            third = max(len(maps) // 3, 1)
            a, b = maps[:third], maps[third:2 * third]
            c = maps[2 * third:3 * third] if len(maps) > 2 else np.zeros_like(a)
            half = a ^ b
            carry = (a & b) | (half & c)
            columns[weight + 1] = np.concatenate([columns[weight + 1], carry]) if weight + 1 in columns else carry
            maps = np.concatenate([half ^ c, maps[3 * third:]])
        out.append(np.zeros(0, np.uint64) if maps is None else maps[0])
        weight += 1
    return out


class BitSlicedIndex:
    """Bitmaps of the leading bits of whole-number vectors (rows x dimensions)."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = vectors
        lifted = vectors - vectors.min(0)
        self.dropped = max(int(lifted.max(initial=0)).bit_length() - SLICES, 0)
        padded = np.zeros((-(-len(vectors) // 64) * 64, vectors.shape[1]), np.int64)
        padded[:len(vectors)] = lifted >> self.dropped
        bits = (padded.T[:, None, :] >> np.arange(SLICES)[:, None]) & 1
        self.maps = np.packbits(bits.astype(np.uint8), axis=2, bitorder="little").view(np.uint64)
        self.present = np.packbits(np.arange(len(padded)) < len(vectors), bitorder="little").view(np.uint64)

    def candidates(self, query: np.ndarray, count: int) -> np.ndarray:
        """Rows that hold the ``count`` highest inner products with ``query``, ties and some others included."""
        if len(self.vectors) <= count:
            return np.arange(len(self.vectors))
        # A negative factor times a value is its size times the value's complement, less a constant.
        factors = np.abs(query)
        maps = np.where((query < 0)[:, None, None], ~self.maps, self.maps)
        columns: dict[int, list[np.ndarray]] = {}
        for bit in range(int(factors.max(initial=0)).bit_length()):
            chosen = maps[(factors >> bit) & 1 == 1]
            for k in range(SLICES):
                columns.setdefault(bit + k, []).append(chosen[:, k])
        sums = _add_up({k: held for k, v in columns.items() if len(held := np.concatenate(v))})
        sums = [m if len(m) else np.zeros_like(self.present) for m in sums]
        surely, open_, highest = np.zeros_like(self.present), self.present, 0
        for k in range(len(sums) - 1, -1, -1):  # the count-th highest sum, bit by bit
            above = surely | (open_ & sums[k])
            if int(np.bitwise_count(above).sum()) >= count:
                open_, highest = open_ & sums[k], highest | 1 << k
            else:
                surely, open_ = above, open_ & ~sums[k]
        least = max(highest - int(factors.sum()), 0)  # dropped bits add less than one unit per factor
        more, equal = np.zeros_like(self.present), self.present
        for k in range(len(sums) - 1, -1, -1):
            if least >> k & 1:
                equal = equal & sums[k]
            else:
                more, equal = more | (equal & sums[k]), equal & ~sums[k]
        return np.flatnonzero(np.unpackbits((more | equal).view(np.uint8), bitorder="little"))


def top_matches(vectors: DataFrame, queries: DataFrame, count: int = 10) -> DataFrame:
    """The ``count`` vectors with the highest inner product for each query, never the query itself.

    Both inputs have (vec_id, embedding); components are multiplied by 1024
    and rounded down.  Returns query_id, rank (from 1), vec_id and score; ties
    go to the smaller vec_id, and a query with fewer partners gets them all.
    Vectors that are null, empty or have null or non-finite components take no
    part, nor do rows without vec_id.  Vectors of another length than the
    query's are no partners.  Repeated rows are repeated partners, but one query.  Other
    columns are not read.
    """
    ship_package(vectors.sparkSession)
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    used = lambda df: (df.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & F.forall("embedding", finite))
                         .select("vec_id", whole.alias("vector"), F.size("embedding").alias("length")))
    blocks, groups = vectors.count() // BLOCK + 1, queries.count() // QUERIES + 1
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    rows = (used(vectors).withColumns({"is_query": F.lit(False), "block": dealt(blocks)}).withColumn("part", spread(groups))
            .unionByName(used(queries).dropDuplicates(["vec_id"]).withColumns({"is_query": F.lit(True), "part": dealt(groups)})
                         .withColumn("block", spread(blocks))))
    id_type = vectors.schema["vec_id"].dataType.simpleString()

    def search(frame: pd.DataFrame) -> pd.DataFrame:
        asked = frame[frame["is_query"]]
        held = frame[~frame["is_query"]].sort_values("vec_id", ignore_index=True)
        found = []
        if len(asked) and len(held):
            ids, index = held["vec_id"].to_numpy(), BitSlicedIndex(np.stack(held["vector"].to_numpy()))
            for query_id, query in zip(asked["vec_id"], asked["vector"], strict=True):
                own = int((ids == query_id).sum())
                rows = index.candidates(query, count + own)
                rows = rows[ids[rows] != query_id]
                scores = index.vectors[rows] @ query
                best = np.argsort(-scores, kind="stable")[:count]
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[rows[best]], "score": scores[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    best = rows.groupBy("length", "block", "part").applyInPandas(search, f"query_id {id_type}, vec_id {id_type}, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
                .select("query_id", "rank", "vec_id", "score"))


def every_hundredth_vector_matched(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten best matches among all ``embeddings`` for those whose id is a multiple of 100."""
    vectors = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    return top_matches(vectors, vectors.where("vec_id % 100 = 0"))
