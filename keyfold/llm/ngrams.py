"""How likely texts are, by an interpolated modified Kneser-Ney model of word pairs.

The model is counted in Spark from all texts that it may learn from, however
many there are.  Tasks count the word pairs of their texts, cut the counts into
shards by the pairs' hashes, and merge each shard into sorted arrays: the
hashes and, beside them, the counts.  Word statistics (how often a word occurs,
after how many different words, and what follows it) come from the merged pairs
and are stored in the same way.

Workers map these files into memory to score texts.  They look up each batch's
distinct pairs and words in ascending order, so they read the arrays from front
to back, and only the pages that hold an answer.  The operating system keeps
those pages as long as there is room, so no worker needs memory for the model.

A word is its 64-bit hash: among a billion words, two share one with a chance
of about three per cent.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from keyfold.llm.shingles import mix, word_hashes
from keyfold.session import scratch_path, ship_package

SHARD_BYTES = 1 << 23  # text behind one shard of the model
SHARDS_IN_TASK = 4
COUNTED, SCORED = 1 << 21, 1 << 20  # words counted and scored at once
_START, _END = np.uint64(1), np.uint64(2)  # stand before and after the words of a text
_FACTOR = np.uint64(0xC2B2AE3D27D4EB4F)
_STATISTICS = ("seen", "preceded", "followed", "once", "twice", "more")
_BLOCK = "shard int, a binary, b binary, c binary, d binary"  # arrays on their way to a shard
_ARROW_BLOCK = pa.schema([("shard", pa.int32()), *((c, pa.binary()) for c in "abcd")])


def _packed(numbers: np.ndarray) -> bytes:
    """Counts in the smallest type that holds them all."""
    return numbers.astype(np.min_scalar_type(int(numbers.max(initial=0)))).tobytes()


def _unpacked(held: bytes, count: int) -> np.ndarray:
    return np.frombuffer(held, f"u{len(held) // count}" if count else np.uint8)


def _blocks(rows: list[tuple[int, bytes, bytes, bytes, bytes]]) -> pa.RecordBatch:
    columns = [pa.array(c) for c in zip(*rows, strict=True)]
    return pa.RecordBatch.from_arrays(columns, ["shard", *"abcd"]).cast(_ARROW_BLOCK)


def _pair(first: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(first * _FACTOR + word)


def _shard(keys: np.ndarray, shards: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def _cut(keys: np.ndarray, shards: int) -> Iterator[tuple[int, slice]]:
    """The stretch of each shard that occurs in ascending ``keys``."""
    found, starts = np.unique(_shard(keys, shards), return_index=True)
    for shard, start, end in zip(found.tolist(), starts, np.append(starts, len(keys))[1:], strict=True):
        yield shard, slice(start, end)


def _summed(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in ascending order, a place of each in ``keys``, and the sums of their values, one row each."""
    order = np.argsort(keys)
    ordered = keys[order]
    starts = np.flatnonzero(np.concatenate([np.ones(min(len(keys), 1), bool), ordered[1:] != ordered[:-1]]))
    sums = np.zeros((len(values), len(starts)), np.int64)
    if len(starts):
        for row, value in zip(sums, values, strict=True):
            np.add.reduceat(value[order], starts, dtype=np.int64, out=row)
    return ordered[starts], order[starts], sums


def _pieces(batches: Iterator[pa.RecordBatch], column: int, most: int) -> Iterator[tuple[list, np.ndarray, np.ndarray, np.ndarray]]:
    """Whole texts of about ``most`` words together: their rows' first column, words, word before each, and first places."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for row, text in zip(batch.column(0), batch.column(column).cast(pa.large_binary()), strict=True):
            ids.append(row)
            texts.append(np.append(word_hashes(text.as_py() or b""), _END))
            size += len(texts[-1])
            if size >= most:
                yield _joined(ids, texts)
                ids, texts, size = [], [], 0
    if ids:
        yield _joined(ids, texts)


def _joined(ids: list, texts: list[np.ndarray]) -> tuple[list, np.ndarray, np.ndarray, np.ndarray]:
    words = np.concatenate(texts)
    starts = np.cumsum([0] + [len(t) for t in texts[:-1]])
    before = np.roll(words, 1)
    before[starts] = _START
    return ids, words, before, starts


def mounted(path: str) -> str:
    """``path`` as workers open it; it must lie in a folder that all of them have mounted."""
    parts = urlparse(path)
    if parts.scheme not in ("", "file"):
        raise ValueError(f"the model needs a mounted folder to map its files from, not {path}")
    return unquote(parts.path) if parts.scheme else path


def _save(folder: str, name: str, keys: np.ndarray, columns: dict[str, np.ndarray]) -> None:
    """Store sorted keys and their values, each in the smallest type that holds it; a repeated task writes the same."""
    values = np.empty(len(keys), [(c, np.min_scalar_type(int(v.max(initial=0)))) for c, v in columns.items()])
    for column, held in columns.items():
        values[column] = held
    for kind, array in (("keys", keys), ("values", values)):
        part = f"{folder}/.{name}-{kind}-{uuid.uuid4().hex}"
        with open(part, "wb") as file:
            np.save(file, array)
        os.replace(part, f"{folder}/{name}-{kind}.npy")


def _look_up(folder: str, name: str, shards: int, keys: np.ndarray, columns: tuple[str, ...]) -> list[np.ndarray]:
    """Stored values of distinct, ascending ``keys``; 0 where there are none."""
    out = [np.zeros(len(keys), np.int64) for _ in columns]
    for shard, part in _cut(keys, shards):
        held, values = (np.load(f"{folder}/{name}-{shard}-{kind}.npy", mmap_mode="r") for kind in ("keys", "values"))
        if len(held):
            places = np.minimum(np.searchsorted(held, keys[part]), len(held) - 1)
            known = held[places] == keys[part]
            rows = values[places[known]]
            for column, target in zip(columns, out, strict=True):
                target[part][known] = rows[column]
    return out


def discounts(counts: list[int]) -> tuple[float, float, float]:
    """What to take off counts of one, two, and three or more, given how many counts are 1, 2, 3 and 4."""
    one, two, *_ = counts
    share = one / (one + 2 * two) if one else 0.5
    more = [counts[k + 1] / counts[k] if counts[k] else 0.5 for k in range(3)]
    return tuple(float(np.clip(k + 1 - (k + 2) * share * more[k], 0.0, k + 1)) for k in range(3))


@dataclass(frozen=True)
class PairModel:
    """A trained model: its files and the few totals that every score needs."""

    folder: str
    shards: int
    tokens: int  # words and text ends learnt from
    vocabulary: int  # different ones among them
    pairs: int  # different pairs
    pair_discounts: tuple[float, float, float]
    word_discounts: tuple[float, float, float]
    spare: float  # chance that the word level leaves to all words alike

    def chances(self, words: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each word after the one before it: how often it was seen at all, and its chance."""
        distinct, places = np.unique(np.concatenate([words, before]), return_inverse=True)
        seen, preceded, followed, *kinds = _look_up(self.folder, "words", self.shards, distinct, _STATISTICS)
        taken = np.array([0.0, *self.word_discounts])
        low = (preceded - taken[np.minimum(preceded, 3)]) / max(self.pairs, 1) + self.spare / (self.vocabulary + 1)
        left = np.where(followed > 0, np.dot(self.pair_discounts, kinds) / np.maximum(followed, 1), 1.0)
        own, context = places[:len(words)], places[len(words):]

        pairs, places = np.unique(_pair(before, words), return_inverse=True)
        count, = _look_up(self.folder, "pairs", self.shards, pairs, ("count",))
        taken = np.array([0.0, *self.pair_discounts])
        high = (count - taken[np.minimum(count, 3)])[places] / np.maximum(followed, 1)[context]
        return seen[own], high + left[context] * low[own]


def train(texts: DataFrame, folder: str | None = None) -> PairModel:
    """Learn from the first column of ``texts``, and keep the model's arrays in ``folder``.

    The folder must be mounted by all workers.  By default it is a new one in
    the session's shared scratch folder.
    """
    spark = texts.sparkSession
    ship_package(spark)
    folder = mounted(folder or scratch_path(spark, "word-pairs"))
    os.makedirs(folder, exist_ok=True)
    shards = (texts.agg(F.sum(F.octet_length(texts.columns[0]))).first()[0] or 0) // SHARD_BYTES + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words, before, _ in _pieces(batches, 0, COUNTED):
            keys, places, (counts,) = _summed(_pair(before, words), np.ones(len(words), np.int8))
            rows = []
            for shard, part in _cut(keys, shards):
                first, word = before[places[part]], words[places[part]]
                order = np.argsort(first)  # a word that begins many pairs is sent once
                firsts, runs = np.unique(first, return_counts=True)
                rows.append((shard, firsts.tobytes(), _packed(runs), word[order].tobytes(), _packed(counts[part][order])))
            yield _blocks(rows)

    def merge_pairs(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        held = [[np.frombuffer(row["a"], np.uint64), row["b"], np.frombuffer(row["c"], np.uint64), row["d"]]
                for row in table.to_pylist()]
        before = np.concatenate([np.repeat(firsts, _unpacked(runs, len(firsts))) for firsts, runs, _, _ in held])
        words = np.concatenate([words for _, _, words, _ in held])
        counts = np.concatenate([_unpacked(counts, len(words)) for _, _, words, counts in held])
        keys, places, (counts,) = _summed(_pair(before, words), counts)
        before, words = before[places], words[places]
        _save(folder, f"pairs-{key[0]}", keys, {"count": counts})
        rows = []
        for ends, values, at in ((words, (counts, np.ones(len(counts), np.int8)), 0),
                                 (before, (counts, counts == 1, counts == 2, counts > 2), 2)):
            found, _, sums = _summed(ends, *values)
            statistics = np.zeros((len(_STATISTICS), len(found)), np.int64)
            statistics[at:at + len(values)] = sums
            rows += [(shard, found[part].tobytes(), _packed(statistics[:, part]), b"", b"")
                     for shard, part in _cut(found, shards)]
        spectrum = np.bincount(np.minimum(counts, 5), minlength=6)[1:5]
        return pa.Table.from_batches([_blocks([*rows, (0, b"", b"", spectrum.tobytes(), b"")])])

    def merge_words(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        found = [np.frombuffer(v.as_py(), np.uint64) for v in table["a"]]
        held = [_unpacked(v.as_py(), len(_STATISTICS) * len(f)).reshape(len(_STATISTICS), -1)
                for v, f in zip(table["b"], found, strict=True)]
        keys, _, sums = _summed(np.concatenate(found), *np.concatenate(held, axis=1))
        _save(folder, f"words-{key[0]}", keys, dict(zip(_STATISTICS, sums, strict=True)))
        spectrum = sum((np.frombuffer(v.as_py(), np.int64) for v in table["c"] if v.as_py()), np.zeros(4, np.int64))
        seen, preceded = sums[:2]
        totals = [seen.sum(), (seen > 0).sum(), preceded.sum(), *spectrum,
                  *np.bincount(np.minimum(preceded, 5), minlength=6)[1:]]
        return pa.table({"place": np.arange(len(totals)), "total": np.array(totals, np.int64)})

    # Every shard gets a file, also one that no pair or word falls into.
    empty = spark.range(shards).selectExpr("CAST(id AS INT) AS shard", *(f"X'' AS {c}" for c in "abcd"))
    by_shard = lambda df: df.unionByName(empty).repartition(shards // SHARDS_IN_TASK + 1, "shard").groupBy("shard")
    pairs = by_shard(texts.mapInArrow(count, _BLOCK)).applyInArrow(merge_pairs, _BLOCK)
    words = by_shard(pairs).applyInArrow(merge_words, "place bigint, total bigint")
    totals = [total for _, total in sorted(words.groupBy("place").agg(F.sum("total")).collect())]
    tokens, vocabulary, different, *spectra = totals
    taken = discounts(spectra[4:8])
    spare = float(np.dot(taken, [*spectra[4:6], sum(spectra[6:])])) / different if different else 1.0
    return PairModel(folder, shards, tokens, vocabulary, different, discounts(spectra[:4]), taken, spare)


def text_scores(docs: DataFrame, model: PairModel) -> DataFrame:
    """Per row of ``docs`` (an id, a text): the id, n_tokens, n_known, base_score and score.

    Both scores are log10 probabilities of the whole text and its end;
    base_score is that of a model that knows only how often each word occurs.
    """
    ship_package(docs.sparkSession)
    key = docs.schema[0]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, words, before, starts in _pieces(batches, 1, SCORED):
            seen, chance = model.chances(words, before)
            base = np.log10((seen + 1) / (model.tokens + model.vocabulary + 1))
            sizes = np.diff(starts, append=len(words))
            sums = [np.add.reduceat(v, starts) for v in ((seen > 0).astype(np.int64), base, np.log10(chance))]
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(sizes), *map(pa.array, sums)], out.names)

    out = StructType([key, StructField("n_tokens", LongType()), StructField("n_known", LongType()),
                      StructField("base_score", DoubleType()), StructField("score", DoubleType())])
    return docs.mapInArrow(score, out)


def scored_documents(docs: DataFrame, held_out: Column, folder: str | None = None) -> DataFrame:
    """Score all ``docs`` (doc_id, text) with a model learnt from those that are not ``held_out``.

    Words are runs of characters other than ASCII white space, with A to Z as
    a to z.  Returns doc_id, held_out, n_tokens (words and one end), n_known
    (tokens that occur in the texts learnt from), train_tokens (all tokens
    there), base_score and score.

    A null text counts as an empty one, which is its end alone.  A document
    whose ``held_out`` is null is held out.  Rows that share a doc_id are
    scored, and learnt from, one by one.  Without any text to learn from, all
    words are equally likely.
    """
    marked = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(True)).alias("held_out"))
    model = train(marked.where("not held_out").select("text"), folder)
    scores = text_scores(marked.select(F.struct("doc_id", "held_out").alias("row"), "text"), model)
    return scores.select("row.*", "n_tokens", "n_known", F.lit(model.tokens).cast("bigint").alias("train_tokens"),
                         "base_score", "score")


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores of all ``documents``; a seventh of them, chosen by a checksum of the id, is not learnt from."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return scored_documents(docs, F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
