"""Operators over whole corpora: quality, mixing, packing, and the pipeline."""

from __future__ import annotations

import os
import random
import string
from collections import Counter, defaultdict

import numpy as np
import pytest
from odd_rows import PLAIN, empty_documents, odd_documents
from pyspark.sql import functions as F

import corpus_pipeline
from keyfold.llm import mixing, packing, quality


@pytest.fixture
def source_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.environ["TEST_DATA_DIR"]


def test_quality_of_held_out_documents(spark, source_dir):
    docs, labels = (spark.read.parquet(f"{source_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    judged = quality.document_quality(docs, labels.where("doc_id % 2 = 0")).select("doc_id", "accepted")
    counts = Counter((r.quality, r.accepted) for r in judged.join(labels.where("doc_id % 2 = 1"), "doc_id").collect())
    assert counts[1, True] >= 0.98 * (counts[1, True] + counts[1, False])
    assert counts[0, False] >= 0.93 * (counts[0, True] + counts[0, False])


def test_random_letters_and_shuffled_spam_are_rejected(spark, source_dir):
    docs, labels = (spark.read.parquet(f"{source_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    dice = random.Random(5)
    letters = [" ".join("".join(dice.choices(string.ascii_lowercase, k=dice.randint(3, 9))) for _ in range(120)) for _ in range(5)]
    known = docs.join(labels, "doc_id").where("length(text) > 400").orderBy("doc_id")
    good, spam = ([r.text for r in known.where(f"quality = {q}").limit(10).collect()] for q in (1, 0))
    shuffled = [" ".join(dice.sample(t.split(), len(t.split()))) for t in spam]
    made = [(-k, text, "src1", "en") for k, text in enumerate(letters + shuffled + good, 1)]  # made up for this test
    judged = quality.document_quality(docs.select("doc_id", "text", "source", "lang").unionByName(
        spark.createDataFrame(made, "doc_id bigint, text string, source string, lang string")), labels)
    accepted = {-r.doc_id for r in judged.where("accepted and doc_id < 0").collect()}
    assert accepted == set(range(len(letters + shuffled) + 1, len(made) + 1))


def test_hashes_cover_whole_texts(monkeypatch):
    text = "Some words, and a few more words than fit into one piece. " * 3
    words, sequences = quality.hashed(text)
    assert len(words) == len(text.split()) and len(sequences) == len(text) - 2
    monkeypatch.setattr(quality, "_PIECE", 10)
    assert np.array_equal(quality.hashed(text)[1], sequences)
    assert [len(x) for x in quality.hashed("")] == [0, 0] and [len(x) for x in quality.hashed("a")] == [1, 0]


def test_own_verdict_is_left_out_of_the_prior(spark):
    rows = [(k, "a" if k < 3 else "b", "x", (-1.0) ** k * (1 + k % 5)) for k in range(40)]
    docs = spark.createDataFrame(rows, "doc_id bigint, host string, path string, evidence double")
    verdicts = docs.withColumn("verdict", 1 / (1 + F.exp(-F.col("evidence") - 0.5)))
    priors = quality.site_priors(verdicts, ("host", "path"))
    strength = priors.first().strength_1, priors.first().strength_2
    held = {r.doc_id: r.verdict for r in verdicts.collect()}
    for r in quality.with_quality(docs, priors, ("host", "path"), 0.5).collect():
        others = [v for k, v in held.items() if k != r.doc_id]
        site = [v for k, v in held.items() if k != r.doc_id and (k < 3) == (r.doc_id < 3)]
        want = (sum(others) + 0.5) / (len(others) + 1)
        for s in strength:
            want = (sum(site) + s * want) / (len(site) + s)
        assert r.prior_2 == pytest.approx(want)


def test_sparse_sites_stay_near_the_global_prior(spark):
    rows = [("big", "x", 0.05)] * 400 + [("good", "x", 0.95)] * 400 + [("small", "x", 0.05)] + [(None, "x", 0.95)]
    priors = {r.host: r.prior_2 for r in quality.site_priors(
        spark.createDataFrame(rows, "host string, path string, verdict double"), ("host", "path")).collect()}
    assert priors["big"] < 0.1 and priors["good"] > 0.9 and priors["big"] < priors["small"] < 0.5 < priors[None]


def test_quality_of_odd_rows(spark):
    labels = spark.createDataFrame([(1, 1), (7, None), (50, 0), (None, 1)], "doc_id bigint, quality int")
    assert quality.document_quality(odd_documents(spark), labels).count() == 11
    kept = quality.accepted_documents(odd_documents(spark), labels.limit(0))
    assert kept.columns == odd_documents(spark).columns and kept.count() == 11
    assert quality.document_quality(empty_documents(spark), labels).count() == 0


def test_targets_share_the_excess_by_weight(spark):
    sizes = [("a", 100, 3.0), ("b", 1000, 1.0), ("c", 300, 2.0), ("d", 0, 3.0)]
    got = {r.source: r.target for r in mixing.source_targets(
        spark.createDataFrame(sizes, "source string, size bigint, weight double"), 1.5, 2).collect()}
    assert got == {"a": 200, "b": 1300, "c": 600, "d": 0}


def test_mix_meets_its_targets(spark, source_dir):
    docs = spark.read.parquet(f"{source_dir}/sf0.01/documents.parquet")
    got = mixing.mixed(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    taken, target = Counter(), {}
    for r in got:
        assert 0 <= r.taken <= 2 * r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert all(abs(taken[s] - t) <= 1 for s, t in target.items())
    assert sum(target.values()) == pytest.approx(1.5 * sum(r.size for r in got))
    assert sorted(got) == sorted(mixing.mixed(docs).join(docs.select("doc_id", "source"), "doc_id").collect())


def test_better_documents_are_sampled_more(spark):
    rows = [(k, "a", PLAIN if k % 2 else "word ######## " * 9) for k in range(2000)]
    rows += [(9999, "b", PLAIN)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string")
    taken = Counter()
    for r in mixing.mixed(docs, share=0.3, weights=(1.0,)).collect():
        taken[r.doc_id % 2] += r.taken > 0
    assert taken[1] > 1.5 * taken[0]


def test_mix_of_odd_rows(spark):
    docs = odd_documents(spark)
    assert {r.doc_id: r.taken for r in mixing.mixed(docs).collect()}[4] == 0
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.mixed(empty_documents(spark)).count() == 0


def test_best_fit_takes_the_tightest_bin_without_conflict():
    #          60 | 50 | 40 conflicts with the first by cluster | 30 fits both; the second is fuller by then
    assert packing.best_fit([60, 50, 40, 30], list("abcd"), [1, 2, 1, 3], 100, 1) == [0, 1, 1, 0]
    assert packing.best_fit([50, 50, 50], ["a", "a", "b"], [1, 2, 3], 100, 1) == [0, 1, 0]
    assert packing.best_fit([30] * 4, ["a"] * 4, [1, 2, 3, 4], 100, 2) == [0, 0, 1, 1]


@pytest.mark.parametrize("shard", [40, 8192])
def test_packing_keeps_all_words_within_the_rules(spark, source_dir, shard):
    docs = spark.read.parquet(f"{source_dir}/sf0.01/documents.parquet")
    sized = docs.select("doc_id", "source", docs.doc_id.alias("cluster"), mixing.word_count(docs.text).alias("size"))
    sizes = {r.doc_id: r.size for r in sized.collect()}
    bins, pieces = defaultdict(list), defaultdict(list)
    for r in packing.packed(sized, 1000, 2, shard).collect():
        bins[r.bin].append(r)
        pieces[r.doc_id].append((r.piece_start, r.piece_size))
    for doc_id, size in sizes.items():
        at = 0
        for start, length in sorted(pieces[doc_id]):
            assert start == at
            at += length
        assert at == size
    for rows in bins.values():
        at = 0
        for r in sorted(rows, key=lambda r: r.bin_start):
            assert r.bin_start == at
            at += r.piece_size
        assert at <= 1000 and max(Counter(r.source for r in rows).values()) <= 2


def test_packing_of_odd_rows(spark):
    got = packing.packed_texts(odd_documents(spark)).collect()
    assert len({r.doc_id for r in got}) == 10 and [r.bin for r in got if r.doc_id == 4] == [None]
    copies = [r.bin for r in got if r.doc_id in (1, 2)]
    assert len(set(copies)) == 2
    assert packing.packed_texts(empty_documents(spark)).count() == 0


def test_packed_pieces_hold_the_given_texts(spark):
    texts = {1: " one  two\nthree\tfour five six seven ", 2: "été 漢字 😀", 3: " \n", 4: None, 5: "a b c", 6: "w " * 9000}
    docs = spark.createDataFrame([(k, "a", t) for k, t in texts.items()], "doc_id bigint, source string, text string")
    for capacity in (3, 2048):
        pieces = defaultdict(list)
        for r in packing.packed_texts(docs, capacity).collect():
            assert len(r.text.split()) == r.piece_size
            pieces[r.doc_id].append((r.piece_start, r.text))
        assert {k: "".join(t for _, t in sorted(p)) for k, p in pieces.items()} == {k: t or "" for k, t in texts.items()}


def test_near_copies_do_not_share_a_sequence(spark, tmp_path):
    words = [f"w{k}" for k in range(100)]
    texts = [" ".join([*words[:9 * k], f"e{k}", *words[9 * k + 1:]]) for k in range(4)]
    rows = [(None if k == 3 else k, f"s{k}", text) for k, text in enumerate(texts)] + [(9, "t", PLAIN)]
    spark.createDataFrame(rows, "doc_id bigint, source string, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = packing.packed_documents(spark, str(tmp_path)).collect()
    assert len(got) == 5 and len({r.bin for r in got if r.doc_id != 9}) == 4
    assert len({r.bin for r in got}) == 4


def test_masked_texts_reach_the_sequences(spark):
    secret = "abcdefghijkl0123"  # made up
    docs = odd_documents(spark).where("doc_id = 1").withColumn("text", F.lit(f'{PLAIN} token = "{secret}" {PLAIN}'))
    got = corpus_pipeline.pack_sequences(spark, corpus_pipeline.mask_secrets(spark, docs, ""), "").collect()
    assert [r.text for r in got] == [f'{PLAIN} [secret]" {PLAIN}']


def test_pipeline_stages_keep_the_columns(spark, source_dir):
    folder = f"{source_dir}/sf0.001"
    docs = odd_documents(spark)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        assert kept.count() > 0, name
    given = spark.read.parquet(f"{folder}/documents.parquet").count()
    packed = corpus_pipeline.run(spark, folder)
    assert 0.5 * given < packed.select("doc_id").distinct().count() <= given
