"""Document quality from a text classifier and the record of the document's site.

The classifier knows how often each word and each sequence of three characters
occurs in good and in poor texts.  A text's measures are the mean log ratios of
its words and of its sequences, and the variety of its words; a logistic
regression weighs them.  Labelled texts are counted in two halves, by a hash of
the text, and every text is judged by the half that it is not in.  So no text,
nor any exact copy, is judged by its own label.

The verdicts are pooled per host and per path below it.  A site's prior is an
empirical Bayes estimate: the mean verdict of its documents, shrunk toward the
level above as strongly as the spread between sites of that level suggests.  A
site with few documents so stays near the global prior.  A document's final
odds are its own evidence times the odds of its path, in which its own verdict
is left out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.session import cut_lineage, ship_package, stored

LEVELS = ("source", "lang")  # host, then path below it
SAMPLE = 20_000  # most labelled documents that the classifier learns from
BUCKETS = 1 << 16  # for hashed words, and as many for hashed character sequences
UNSEEN = (0.3, 0.001)  # share of poor and of good text that is taken to be unlike any labelled text
_LIMIT = 8.0  # largest evidence of one document, in log odds
_UNIT = 1 << 30  # weight of a document in the counts, which are whole numbers so that reruns agree
_PIECE = 1 << 20  # characters hashed at once
_MIX = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)  # odd multipliers
_HALF = "pmod(xxhash64(text), 2)"


def hashed(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words of a text, in lower case, and of all its sequences of three characters."""
    words, sequences = [], []
    for at in range(0, len(text), _PIECE):
        piece = text[at:at + _PIECE]
        words.append(np.array(list(map(crc32, piece.lower().encode().split())), np.int64) % BUCKETS)
        codes = np.frombuffer(text[at:at + _PIECE + 2].encode("utf-32-le"), np.uint32)
        mixed = codes[:-2] * _MIX[0] + codes[1:-1] * _MIX[1] + codes[2:] * _MIX[2]
        sequences.append((mixed >> np.uint32(8)).astype(np.int64) % BUCKETS)
    return (np.concatenate(words), np.concatenate(sequences)) if words else (np.empty(0, np.int64),) * 2


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the shares of each bucket in texts (text, half, quality), for the half that they are not in."""
    sums = np.zeros((2, 2, 2 * BUCKETS), np.int64)  # half to judge, quality, bucket
    for batch in batches:
        for text, half, quality in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            for kind, buckets in enumerate(hashed(text)):
                place, n = np.unique(buckets, return_counts=True)
                sums[1 - half, quality, place + kind * BUCKETS] += n * _UNIT // max(len(buckets), 1)
    half, bucket = np.nonzero(sums.any(axis=1))
    yield pa.RecordBatch.from_pydict({"half": half, "bucket": bucket,
                                      "poor": sums[half, 0, bucket], "good": sums[half, 1, bucket]})


def log_ratios(texts: DataFrame) -> np.ndarray:
    """Log ratio of good to poor per half to judge, kind (word, sequence) and bucket, from (text, half, quality)."""
    rows = (texts.mapInArrow(_count, "half bigint, bucket bigint, poor bigint, good bigint")
            .groupBy("half", "bucket").agg(F.sum("poor").alias("poor"), F.sum("good").alias("good")))
    table = rows.toArrow()  # at most 4 x BUCKETS rows
    half, bucket, *sums = (table[c].to_numpy() for c in ("half", "bucket", "poor", "good"))
    logs = []
    for found, unseen in zip(sums, UNSEEN, strict=True):
        counts = np.zeros((2, 2 * BUCKETS))
        counts[half, bucket] = found
        counts = counts.reshape(2, 2, BUCKETS)
        shares = counts / np.maximum(counts.sum(axis=2, keepdims=True), 1)
        logs.append(np.log((1 - unseen) * shares + unseen / BUCKETS))
    return (logs[1] - logs[0]).astype(np.float32)


def measures(ratios: Broadcast) -> Column:
    """Measures of the column ``text``: of its words, its character sequences and its variety; null for a text without words."""

    @F.arrow_udf("array<double>")
    def measured(texts: pa.Array, halves: pa.Array) -> pa.Array:
        out = []
        for text, half in zip(texts, halves, strict=True):
            words, sequences = hashed(text.as_py() or "")
            if not len(words):
                out.append(None)
                continue
            known = ratios.value[half.as_py()]
            # Damped for texts of a few words, where one word would weigh too much.
            means = [float(known[kind][found].sum(dtype=np.float64)) / (len(found) + damping)
                     for kind, found, damping in ((0, words, 10), (1, sequences, 50))]
            # log(distinct words) / log(words) hardly depends on length
            variety = math.log(len(np.unique(words)) + 20) / math.log(len(words) + 20)
            out.append([*means, variety])
        return pa.array(out, pa.list_(pa.float64()))

    return measured(F.col("text"), F.expr(_HALF))


@dataclass(frozen=True)
class Classifier:
    """A trained text classifier.  ``prior`` is the log odds of good quality among the labelled texts."""

    ratios: Broadcast | None
    weights: tuple[float, ...] = ()
    offset: float = 0.0
    prior: float = 0.0

    def evidence(self) -> Column:
        """Log likelihood ratio of good against poor quality for the column ``text``; 0 for a text without words."""
        if self.ratios is None:
            return F.lit(0.0)
        weighed = F.zip_with(measures(self.ratios), F.array(*map(F.lit, self.weights)), lambda m, w: m * w)
        total = F.aggregate(weighed, F.lit(self.offset), lambda a, b: a + b)
        return F.coalesce(F.greatest(F.least(total, F.lit(_LIMIT)), F.lit(-_LIMIT)), F.lit(0.0))


def train(docs: DataFrame, labels: DataFrame, most: int = SAMPLE) -> Classifier:
    """Learn from the documents that ``labels`` (doc_id, quality 0 or 1) judge.

    Of more than ``most`` labels, those with the smallest hashes of their
    doc_id are taken.  Without labels of both kinds, all evidence is 0.
    """
    spark = docs.sparkSession
    ship_package(spark)
    chosen = (labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", F.col("quality").cast("int"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(most))
    texts = stored(docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
                   .select("text", F.expr(_HALF).cast("int").alias("half"), "quality"), "labelled-texts")
    n, good = texts.agg(F.count("*"), F.sum("quality")).first()
    if not n or good in (0, n):
        return Classifier(None)
    ratios = spark.sparkContext.broadcast(log_ratios(texts))
    rows = cut_lineage(texts.select(measures(ratios).alias("measures"), "quality").where("measures is not null"))
    if rows.select("quality").distinct().count() < 2:
        return Classifier(None)
    model = LogisticRegression(labelCol="quality", regParam=0.001, maxIter=50).fit(
        rows.select(array_to_vector("measures").alias("features"), "quality"))
    prior = math.log(good / (n - good))
    return Classifier(ratios, tuple(map(float, model.coefficients)), float(model.intercept) - prior, prior)


def _odds(share: Column) -> Column:
    return F.log(share / (1 - share))


def _chance(odds: Column) -> Column:
    return 1 / (1 + F.exp(-odds))


def _same_site(levels: tuple[str, ...]) -> Column:
    return reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"__{c}")) for c in levels))


def site_priors(verdicts: DataFrame, levels: tuple[str, ...]) -> DataFrame:
    """Shrunken mean of ``verdict`` per site of the lowest level, with those of the levels above.

    Columns: ``levels``, and for each level k from 0 (all sites) to n: prior_k,
    strength_k (how many documents the level above counts for) and size_k
    (that plus the site's own documents).
    """
    sites = cut_lineage(verdicts.groupBy(*levels).agg(F.count("*").alias("n"), F.sum("verdict").alias("good")))
    total, good = sites.agg(F.sum("n"), F.sum("good")).first()
    top = ((good or 0.0) + 0.5) / ((total or 0) + 1)
    out = sites.withColumns({"prior_0": F.lit(top), "strength_0": F.lit(1.0), "size_0": F.lit((total or 0) + 1.0)})
    for depth in range(1, len(levels) + 1):
        keys = [F.col(c).alias(f"__{c}") for c in levels[:depth]]
        level = cut_lineage(out.groupBy(*keys).agg(F.sum("n").alias("__n"), F.sum("good").alias("__good"),
                                                   F.first(f"prior_{depth - 1}").alias("__above")))
        # Method of moments: spread of the sites' means beyond what chance gives for their sizes.
        above, own = F.col("__above"), F.col("__good") / F.col("__n")
        seen, chance = level.agg(F.avg((own - above) ** 2), F.avg(above * (1 - above) / F.col("__n"))).first()
        between = max((seen or 0.0) - (chance or 0.0), 1e-4)
        strength = max(top * (1 - top) / between - 1, 1.0)
        size = F.col("__n") + strength
        level = level.select(*(f"__{c}" for c in levels[:depth]), ((F.col("__good") + strength * above) / size).alias(f"prior_{depth}"),
                             F.lit(strength).alias(f"strength_{depth}"), size.alias(f"size_{depth}"))
        out = out.join(level, _same_site(levels[:depth])).drop(*(f"__{c}" for c in levels[:depth]))
    return stored(out.drop("n", "good"), "site-priors")


def with_quality(rows: DataFrame, priors: DataFrame, levels: tuple[str, ...], prior: float) -> DataFrame:
    """Add the priors without the row's own verdict, and ``quality``, to ``rows`` with ``levels`` and ``evidence``."""
    verdict = _chance(F.col("evidence") + prior)
    others, above = {}, F.lit(0.0)  # above: what leaving the verdict out changes in the level above
    for k in range(len(levels) + 1):
        mean, size = F.col(f"prior_{k}"), F.col(f"size_{k}")
        left = (mean * size - verdict + F.col(f"strength_{k}") * above) / (size - 1)
        others[f"prior_{k}"] = F.greatest(F.least(left, F.lit(1 - 1e-6)), F.lit(1e-6))
        above = others[f"prior_{k}"] - mean
    return (rows.join(priors.withColumnsRenamed({c: f"__{c}" for c in levels}), _same_site(levels), "left")
                .withColumns(others)
                .withColumn("quality", _chance(F.col("evidence") + _odds(F.col(f"prior_{len(levels)}"))))
                .drop(*(f"__{c}" for c in levels), "prior_0", *(f"{c}_{k}" for c in ("strength", "size") for k in range(len(levels) + 1))))


def fitted(docs: DataFrame, labels: DataFrame, levels: tuple[str, ...]) -> tuple[DataFrame, DataFrame, Classifier]:
    """The documents' evidence, the site priors, and the classifier."""
    classifier = train(docs, labels)
    scored = cut_lineage(docs.select("doc_id", *levels, classifier.evidence().alias("evidence")))
    return scored, site_priors(scored.withColumn("verdict", _chance(F.col("evidence") + classifier.prior)), levels), classifier


def document_quality(docs: DataFrame, labels: DataFrame, levels: tuple[str, ...] = LEVELS) -> DataFrame:
    """Quality of every row of ``docs`` (doc_id, text and ``levels``), learnt from ``labels`` (doc_id, quality 0 or 1).

    Returns doc_id, ``levels``, evidence (log likelihood ratio of the text
    alone), prior_1 ... prior_n (of its host, path, ..., by their other
    documents), quality (chance of good quality) and accepted (at least one
    half).  Text unlike any labelled text counts as poor, so label some of every
    language.  A null text, or one without words, has evidence 0 and is judged
    by its site.  A missing level value is a site of its own.  Labels that are
    null or for other documents are ignored; without labels of both kinds, all
    evidence is 0 and every document is accepted.
    """
    scored, priors, classifier = fitted(docs, labels, levels)
    return with_quality(scored, priors, levels, classifier.prior).withColumn("accepted", F.col("quality") >= 0.5)


def accepted_documents(docs: DataFrame, labels: DataFrame, levels: tuple[str, ...] = LEVELS) -> DataFrame:
    """The rows of ``docs`` of good quality, with all their columns."""
    _, priors, classifier = fitted(docs, labels, levels)
    rows = docs.select(F.struct("*").alias("__row"), *levels, classifier.evidence().alias("evidence"))
    return with_quality(rows, priors, levels, classifier.prior).where("quality >= 0.5").select("__row.*")


def labelled_document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of all ``documents``, learnt from the table ``labels``."""
    return document_quality(*(spark.read.parquet(f"{source_dir}/{t}.parquet") for t in ("documents", "labels")))
