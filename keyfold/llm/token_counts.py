"""Exact token counts of whole texts, however long, under a ``tokenizers`` JSON file.

A tokenizer that splits text before white space never joins what stands on the
two sides of the place where a word ends and white space begins.  Two uses
follow:

* A huge text is encoded in overlapping chunks with offsets.  Neighbouring
  chunks are spliced at a word end in their overlap around which both gave the
  same tokens at the same offsets.  If there is none, the overlap widens.
* In other texts each word with the white space before it is encoded once and
  its count remembered.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from keyfold.session import ship_package

CHUNK = 1 << 16  # characters; longer texts are encoded in chunks of this size
OVERLAP = 256  # characters that neighbouring chunks share at first
REMEMBERED = 500_000  # words whose counts a worker keeps
TOGETHER = 1 << 20  # characters of texts whose words are looked up at once
_WORD = re.compile(r"[ \t\r\n]*[^ \t\r\n]+|[ \t\r\n]+")
_WORD_END = re.compile(r"[^ \t\r\n](?=[ \t\r\n])")


class _Chunk:
    """Tokens of ``text[start:end]`` with their places in ``text``."""

    def __init__(self, tokenizer, text: str, start: int, end: int) -> None:
        encoded = tokenizer.encode(text[start:end], add_special_tokens=False)
        self.end = min(end, len(text))
        self.places = np.array(encoded.offsets, np.int64).reshape(-1, 2) + start
        self.ids = np.array(encoded.ids, np.int64)

    def before(self, place: int) -> int:
        """Number of tokens that begin before ``place``."""
        return int(np.searchsorted(self.places[:, 0], place))

    def between(self, start: int, end: int) -> np.ndarray:
        span = slice(self.before(start), self.before(end))
        return np.column_stack([self.places[span], self.ids[span]])


def _common_boundary(text: str, left: _Chunk, right: _Chunk, start: int, end: int) -> int | None:
    """A word end in ``text[start:end]`` with the same tokens in both chunks before and after it."""
    ends = [m.end() for m in _WORD_END.finditer(text, start, end)]
    for k in sorted(range(1, len(ends) - 1), key=lambda k: abs(k - len(ends) // 2)):
        ours, theirs = (c.between(ends[k - 1], ends[k + 1]) for c in (left, right))
        apart = not ((ours[:, 0] < ends[k]) & (ours[:, 1] > ends[k])).any()
        if apart and np.array_equal(ours, theirs):
            return ends[k]
    return None


def count_in_chunks(tokenizer, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Number of tokens of ``text``, encoded in overlapping chunks and spliced at common boundaries."""
    total = done = 0
    left = _Chunk(tokenizer, text, 0, chunk)
    while left.end < len(text):
        width, at = overlap, None
        while at is None:
            start = max(done, left.end - width)
            right = _Chunk(tokenizer, text, start, left.end + max(chunk, left.end - start))
            at = _common_boundary(text, left, right, start, left.end)
            if at is None and start == done:  # no word ends here; the new chunk holds all that is left to count
                at = done
            width *= 2
        total += left.before(at) - left.before(done)
        left, done = right, at
    return total + len(left.ids) - left.before(done)


class TokenCounter:
    """Counts tokens of texts with one tokenizer, remembering the counts of words."""

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, int] = {}

    def counts(self, texts: list[str], chunk: int, overlap: int) -> list[int]:
        out: list[int] = []
        at = 0
        while at < len(texts):  # some texts at once, so that their new words are encoded together
            end, size = at, 0
            while end < len(texts) and size < TOGETHER:
                size += len(texts[end])
                end += 1
            words = [_WORD.findall(t) if len(t) <= chunk else None for t in texts[at:end]]
            self._learn({w for found in words if found for w in found})
            out += [count_in_chunks(self.tokenizer, text, chunk, overlap) if found is None
                    else sum(map(self.known.__getitem__, found)) for text, found in zip(texts[at:end], words, strict=True)]
            at = end
        return out

    def _learn(self, words: set[str]) -> None:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list(words.difference(self.known))
        encoded = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        self.known.update(zip(new, map(len, encoded), strict=True))


@lru_cache(maxsize=2)
def _counter(definition: str) -> TokenCounter:
    return TokenCounter(definition)


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int = 2048,
                 chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Size of every text of ``docs`` (doc_id, text) in bytes and tokens.

    ``tokenizer_file`` is read here and sent to the executors.  Special tokens
    are not added; their strings in a text count as the tokenizer has it.
    Returns one row per input row: doc_id, n_bytes (UTF-8), n_tokens, and
    over_limit (more than ``limit`` tokens).  A null text counts as empty: 0
    bytes, 0 tokens.  Null and repeated doc_ids are carried along.  Other
    columns are not read.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    schema = StructType([docs.schema["doc_id"], StructField("n_bytes", LongType()),
                         StructField("n_tokens", LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(definition)
        for batch in batches:
            texts = ["" if t is None else t for t in batch.column(2).to_pylist()]
            counts = pa.array(counter.counts(texts, chunk, overlap), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), counts], names=schema.names)

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes")
    return (docs.select("doc_id", size, "text").mapInArrow(count, schema)
                .withColumn("over_limit", F.col("n_tokens") > limit))


def document_token_counts(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of ``documents`` under the lower-case word tokenizer of ``$TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return token_counts(docs, os.path.join(folder, "word_bpe_49k.json"))
