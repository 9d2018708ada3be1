"""The word-pair model against a plain statement of interpolated modified Kneser-Ney smoothing."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from odd_rows import empty_documents, odd_documents
from pyspark.sql import functions as F

from keyfold.llm import ngrams

START, END = object(), object()


def tokens(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), END]


def level(counts):
    """Discount by count, from how many counts are one to four."""
    n = Counter(counts.values())
    share = n[1] / (n[1] + 2 * n[2])
    taken = [0.0] + [min(max(k - (k + 1) * share * n[k + 1] / n[k], 0.0), k) for k in (1, 2, 3)]
    return lambda count: taken[min(count, 3)]


def expected(learnt, texts):
    pairs = Counter(p for t in learnt for p in zip([START, *tokens(t)], tokens(t)))
    words = Counter(w for t in learnt for w in tokens(t))
    before = Counter(word for _, word in pairs)
    total, size = sum(words.values()), len(words)
    taken, low_taken = level(pairs), level(before)
    spare = sum(map(low_taken, before.values())) / len(pairs)

    def chance(first, word):
        low = (before[word] - low_taken(before[word])) / len(pairs) + spare / (size + 1)
        after = [count for (v, _), count in pairs.items() if v == first]
        if not after:
            return low
        count = pairs[first, word]
        return (count - taken(count) + sum(map(taken, after)) * low) / sum(after)

    for text in texts:
        found = tokens(text)
        yield (len(found), sum(w in words for w in found), total,
               sum(math.log10((words[w] + 1) / (total + size + 1)) for w in found),
               sum(math.log10(chance(*p)) for p in zip([START, *found], found)))


def test_scores_follow_the_smoothing_rule(spark, monkeypatch):
    monkeypatch.setattr(ngrams, "SHARD_BYTES", 700)  # several shards, some of them empty
    draw = random.Random(3)
    vocabulary = ["the", "The", "a", "cat", "dog", "sat", "ran", "été", "x" * 300, "on", "mat", "ÉTÉ", "no\u00a0break"]
    vocabulary += [f"rare{k}" for k in range(200)]
    weights = [1 / (k + 1) for k in range(len(vocabulary))]
    texts = [" ".join(draw.choices(vocabulary, weights, k=draw.randint(0, 30))) for _ in range(150)]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id bigint, text string").repartition(5)
    got = ngrams.scored_documents(docs, F.col("doc_id") % 3 == 0).orderBy("doc_id").collect()
    learnt = [t for k, t in enumerate(texts) if k % 3]
    for row, want in zip(got, expected(learnt, texts), strict=True):
        assert row.held_out == (row.doc_id % 3 == 0)
        assert (row.n_tokens, row.n_known, row.train_tokens) == want[:3]
        assert (row.base_score, row.score) == pytest.approx(want[3:], rel=1e-9)


def test_chances_of_all_words_sum_to_one(spark):
    docs = spark.createDataFrame([("a b a c a b d e a a b",), ("b b c",), ("d a b c c",)], "text string")
    model = ngrams.train(docs)
    words = [w for t in "abcde" for w in ngrams.word_hashes(t.encode())]
    every = np.array([*words, ngrams._END, 12345], np.uint64)  # the last stands for all unknown words
    for first in [*words, ngrams._START, 999]:
        _, chances = model.chances(every, np.full(len(every), first, np.uint64))
        assert chances.sum() == pytest.approx(1)


def test_scores_of_odd_rows(spark):
    got = {r.doc_id: r for r in ngrams.scored_documents(odd_documents(spark), F.col("doc_id") == 10).collect()}
    assert len(got) == 10 and (got[4].n_tokens, got[5].n_tokens, got[6].n_tokens) == (1, 1, 1)
    assert got[4].score == got[5].score and got[10].n_known == 1 and all(math.isfinite(r.score) for r in got.values())
    unlearnt = ngrams.scored_documents(odd_documents(spark), F.lit(None).cast("boolean")).collect()
    assert all(r.held_out and r.score == r.base_score == r.n_known == 0 for r in unlearnt)
    assert ngrams.scored_documents(empty_documents(spark), F.lit(True)).count() == 0


def test_folder_must_be_mounted():
    assert ngrams.mounted("file:///a%20b/c") == "/a b/c" and ngrams.mounted("/a%20b") == "/a%20b"
    with pytest.raises(ValueError, match="mounted"):
        ngrams.mounted("hdfs://host/a")
