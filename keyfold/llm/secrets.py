"""Secrets in texts: known formats, and random-looking strings by character Markov models.

Keys and passwords of known form are found by pattern.  Others look random:
two first-order Markov models, one of random strings and one of ordinary
words and identifiers, are trained from labelled samples.  A candidate is a
long run of key characters with a digit in it.  It counts as a secret when the
random model explains it far better.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Kinds in order: pattern, group that must be long, and its least length.  Matches that are too short are dropped.
PATTERNS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{20,}"
KINDS = [*PATTERNS, "random"]
SAMPLE = 300  # documents that give words to the labelled sample, about
MARGIN = math.log(1e4)  # how much likelier than an ordinary string a secret must be, in logs
_LETTERS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
_CLASSES = len(_LETTERS) + 3  # each letter, any digit, joining marks, other marks


def _class(code: int) -> int:
    char = chr(code)
    return (_LETTERS.index(char) if char in _LETTERS else len(_LETTERS) if char.isdigit()
            else len(_LETTERS) + 1 if char in "_-" else len(_LETTERS) + 2)


def _numbers(values: list, kind: str) -> Column:
    return F.split(F.lit(",".join(map(str, values))), ",").cast(f"array<{kind}>")


def _pairs(text: Column) -> Column:
    """Neighbouring characters of an ASCII text as one number each: class of the first x classes + class of the second."""
    classes = F.transform(F.split(text, ""), lambda c: F.get(_numbers([_class(k) for k in range(128)], "int"), F.ascii(c)))
    join = lambda held: F.transform(F.slice(held, 2, F.size(held)), lambda c, i: F.get(held, i) * _CLASSES + c)
    return F.element_at(F.transform(F.array(classes), join), 1)


def labelled_strings(docs: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Strings with a flag ``random``: digests in the usual encodings, and words and identifiers made of words.

    They come from about ``sample`` documents, chosen by a hash of their id.
    """
    share = min(1.0, sample / max(docs.count(), 1))
    chosen = (docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30))).select("doc_id", "text"))
    digest = F.sha2(F.concat(F.lit("key"), F.col("doc_id").cast("string")), 256)
    encoded = F.array(digest, F.base64(F.unhex(digest)), F.upper(F.translate(F.base64(F.unhex(digest)), "+/=", "Q7")))
    words = F.regexp_extract_all("text", F.lit("[A-Za-z]{2,}"), F.lit(0))
    number = F.pmod(F.xxhash64("doc_id", "word"), F.lit(3000)).cast("string")
    named = F.array(F.col("word"), F.concat_ws("_", "word", "next", number), F.concat("word", F.initcap("next"), number),
                    F.concat_ws("-", F.lower("word"), number, F.lower("next")), F.upper(F.concat_ws("_", "word", "next")))
    following = F.transform(F.sequence(F.lit(1), F.size("words") - 1), lambda i: F.struct(
        F.get("words", i - 1).alias("word"), F.get("words", i).alias("next")))
    ordinary = (chosen.select("doc_id", words.alias("words")).where(F.size("words") > 1)
                .select("doc_id", F.inline(following)).select(F.explode(named).alias("string"), F.lit(False).alias("random")))
    return chosen.select(F.explode(encoded).alias("string"), F.lit(True).alias("random")).unionByName(ordinary)


def train(strings: DataFrame) -> list[float]:
    """Log likelihood ratio, random against ordinary, of each pair of character classes."""
    counts = {True: Counter(), False: Counter()}
    pairs = strings.select("random", F.explode(_pairs(F.col("string"))).alias("pair")).groupBy("random", "pair").count()
    for random, pair, n in pairs.collect():  # at most classes x classes x 2 rows
        counts[random][pair] = n
    chance = {}
    for random, found in counts.items():
        after = Counter()
        for pair, n in found.items():
            after[pair // _CLASSES] += n
        chance[random] = [(found[p] + 0.5) / (after[p // _CLASSES] + 0.5 * _CLASSES) for p in range(_CLASSES ** 2)]
    return [round(math.log(r / o), 4) for r, o in zip(chance[True], chance[False], strict=True)]


def _found(text: Column, kind: str, pattern: str, group: int = 0, least: int = 0) -> Column:
    """Matches of ``pattern`` as (start, kind number, end, string), from the lengths of what lies between them."""
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    number = KINDS.index(kind)

    def step(state: Column, match: Column) -> Column:
        start = state["at"] + F.length(match["gap"])
        end = start + F.length(match["whole"])
        span = F.struct(start.alias("start"), F.lit(number).alias("kind"), end.alias("end"), match["whole"].alias("string"))
        return F.struct(end.alias("at"), F.when(F.length(match["part"]) >= least, F.array_append(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    none = F.array().cast("array<struct<start:int,kind:int,end:int,string:string>>")
    matches = F.arrays_zip(F.slice(F.split(text, pattern), 1, F.size(whole)).alias("gap"), whole.alias("whole"), parts.alias("part"))
    spans = F.aggregate(matches, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda s: s["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(none)


def known_secrets(text: Column) -> Column:
    """Secrets of known form, sorted by place and kind; leftmost and without overlap within a kind."""
    return F.sort_array(F.concat(*(_found(text, kind, *rule) for kind, rule in PATTERNS.items())))


def random_strings(text: Column, ratios: list[float]) -> Column:
    """Strings that the random model explains better than the ordinary one by ``MARGIN``."""
    table = _numbers(ratios, "double")
    score = lambda string: F.aggregate(_pairs(string), F.lit(0.0), lambda total, pair: total + F.get(table, pair))
    return F.filter(_found(text, "random", CANDIDATE), lambda s: score(s["string"]) > MARGIN)


def scanned(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """``docs`` (text) with columns ``known`` and ``spans``: secrets of known form, and all.

    A random string that lies within a known secret is left out.
    """
    within = lambda a, b: (b["start"] <= a["start"]) & (a["end"] <= b["end"])
    more = F.filter("__random", lambda r: ~F.exists("known", lambda k: within(r, k)))
    text = F.coalesce("text", F.lit(""))
    return (docs.withColumns({"known": known_secrets(text), "__random": random_strings(text, ratios)})
                .withColumn("spans", F.sort_array(F.concat("known", more))).drop("__random"))


def secret_spans(docs: DataFrame) -> DataFrame:
    """Where the texts of ``docs`` (doc_id, text) hold secrets.

    Returns per row doc_id, the number of known secrets of each kind (n_assign,
    n_access, n_hex), base_sha256 (digest of their list) and spans (the list of
    all).  A list has kind:start:end per secret, comma-joined, in code points
    with the end exclusive.  A null text counts as empty.  Other columns are
    not read.
    """
    kinds = F.array(*map(F.lit, KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda k: F.size(F.filter("known", lambda s: s["kind"] == k)).cast("bigint")
    found = scanned(docs.select("doc_id", "text"), train(labelled_strings(docs)))
    return found.select("doc_id", *(count(k).alias(f"n_{kind}") for k, kind in enumerate(PATTERNS)),
                        F.sha2(listed("known"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def redacted(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; ``n_chars``, if there, follows.

    All rows and columns stay.
    """
    row = docs.select(F.struct("*").alias("__row"), "text")
    spans = scanned(row, train(labelled_strings(docs)))

    def step(state: Column, span: Column) -> Column:
        between = F.substr("text", state["at"] + 1, span["start"] - state["at"])
        apart = span["start"] >= state["at"]
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(apart, F.concat(state["out"], between, F.lit(mark))).otherwise(state["out"]).alias("out"))

    clean = F.aggregate("spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                        lambda s: F.concat(s["out"], F.substr("text", s["at"] + 1)))
    out = (spans.select("__row", F.when(F.size("spans") > 0, clean).otherwise(F.col("text")).alias("__clean"))
                .select("__row.*", "__clean").withColumn("text", F.col("__clean")).drop("__clean"))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in all ``documents``."""
    return secret_spans(spark.read.parquet(f"{source_dir}/documents.parquet"))
