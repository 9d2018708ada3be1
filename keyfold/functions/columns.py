"""Scalar column functions shared by the jobs.

All of them are built from ``pyspark.sql.functions`` so they stay inside the
JVM and whole-stage code generation; none depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text of a timestamp written yyyy-MM-dd HH:mm:ss, hours 00-23, minutes and seconds 00-59.
TIME_TEXT = r"^\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"
# Text of a day written yyyyMMdd.
DAY_TEXT = r"^\d{8}\z"
# Text of an hour partition: one or two digits.
HOUR_TEXT = r"^\d{1,2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def preferred_id(preferred: Column | str, fallback: Column | str) -> Column:
    """The preferred id when it is present (an empty string counts), else the fallback."""
    return F.coalesce(_col(preferred), _col(fallback))


def whole_number(c: Column | str) -> Column:
    """Text read as a whole number; null for anything that is not one."""
    return _col(c).try_cast("bigint")


def day_text(day: Column) -> Column:
    """A whole-number day as text that sorts like the number: eight digits from 0 to 99999999.

    Other days get a mark that sorts before or after all digits, and enough digits for any bigint.
    """
    shifted = (day.cast("decimal(20,0)") + F.lit(str(1 << 63)).cast("decimal(20,0)")).cast("decimal(20,0)").cast("string")
    return (F.when(day < 0, F.concat(F.lit("-"), F.lpad(shifted, 20, "0")))
             .when(day > 99999999, F.concat(F.lit("~"), F.lpad(shifted, 20, "0")))
             .otherwise(F.lpad(day.cast("string"), 8, "0")))


def valid_day(c: Column | str) -> Column:
    """True when the text is eight digits naming a real calendar date."""
    c = _col(c)
    return F.coalesce(
        c.rlike(DAY_TEXT) & F.try_to_date(c, "yyyyMMdd").isNotNull(), F.lit(False)
    )


def valid_hour(c: Column | str) -> Column:
    """True when the text is one or two digits with value 0 to 23."""
    c = _col(c)
    return F.coalesce(c.rlike(HOUR_TEXT) & (c.try_cast("int") <= 23), F.lit(False))


def two_digit_hour(c: Column | str) -> Column:
    """An hour partition written with two digits ('7' becomes '07'); null when not 0 to 23."""
    h = whole_number(c)
    return F.when((h >= 0) & (h <= 23), F.lpad(h.cast("string"), 2, "0"))


def valid_time_text(c: Column | str) -> Column:
    """True when the text is exactly yyyy-MM-dd HH:mm:ss and names a real time."""
    c = _col(c)
    return F.coalesce(
        c.rlike(TIME_TEXT) & F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd").isNotNull(),
        F.lit(False),
    )


def epoch_seconds(c: Column | str) -> Column:
    """yyyy-MM-dd HH:mm:ss text read in UTC as whole seconds since the epoch; null for other text.

    The day comes from a strict date parse and the clock part from the digits,
    so the result is the same under any session time zone.
    """
    c = _col(c)
    day = F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd")
    clock = (
        F.substring(c, 12, 2).cast("bigint") * 3600
        + F.substring(c, 15, 2).cast("bigint") * 60
        + F.substring(c, 18, 2).cast("bigint")
    )
    return F.when(valid_time_text(c), F.unix_date(day).cast("bigint") * 86400 + clock)


def time_text_of_seconds(c: Column | str) -> Column:
    """Epoch seconds written back as yyyy-MM-dd HH:mm:ss in UTC, whatever the session time zone."""
    secs = _col(c)
    day = F.date_from_unix_date(F.floor(secs / 86400).cast("int"))
    clock = F.pmod(secs, F.lit(86400))

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    return F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit(" "),
                    two(F.floor(clock / 3600)), F.lit(":"), two(F.floor(F.pmod(clock, F.lit(3600)) / 60)),
                    F.lit(":"), two(F.pmod(clock, F.lit(60))))


def utc_timestamp(c: Column | str) -> Column:
    """yyyy-MM-dd HH:mm:ss text read as a UTC instant (TIMESTAMP); null for other text."""
    return F.timestamp_seconds(epoch_seconds(c))


def day_of_time_text(c: Column | str) -> Column:
    """The yyyyMMdd day of a yyyy-MM-dd HH:mm:ss text."""
    return F.translate(F.substring(_col(c), 1, 10), "-", "")


def prefixed_label(prefix: str, c: Column | str) -> Column:
    """A value converted to text with a fixed prefix, such as 'rider-' + commit time."""
    return F.concat(F.lit(prefix), _col(c).cast("string"))


def hash_label(seed: int, *parts: Column | str) -> Column:
    """The text ``'<seed>:<part>:...'`` that a deterministic draw hashes."""
    return F.concat_ws(":", F.lit(str(int(seed))), *[_col(p).cast("string") for p in parts])


def hash_number(seed: int, *parts: Column | str, hex_digits: int = 15) -> Column:
    """A non-negative whole number from the first ``hex_digits`` hex digits of md5(label)."""
    return F.conv(F.substring(F.md5(hash_label(seed, *parts)), 1, hex_digits), 16, 10).cast("bigint")


def uniform(seed: int, *parts: Column | str) -> Column:
    """A deterministic draw uniform in [0, 1): 52 bits of md5('<seed>:<parts>') over 2**52.

    The value depends only on its inputs, never on partitioning or task order,
    so reruns and retries reproduce it exactly, and any engine with md5 can
    recompute it (the quotient is exact in a double).
    """
    return hash_number(seed, *parts, hex_digits=13).cast("double") / float(1 << 52)


def distinct_estimate(c: Column | str, lg_k: int) -> Column:
    """Estimated number of distinct non-null values, from a DataSketches HLL sketch.

    The sketch keeps exact hash coupons while a group is small and switches to
    HyperLogLog registers (relative standard error about 1.04 / sqrt(2**lg_k))
    only when it grows, so small groups are counted exactly and a sketch's
    memory follows the group's real cardinality.  The aggregate merges partial
    sketches before the shuffle.  Values are counted as text behind a fixed
    one-character prefix, because the sketch skips empty strings and an empty
    string is a value here.
    """
    tagged = F.concat(F.lit("#"), _col(c).cast("string"))
    return F.hll_sketch_estimate(F.hll_sketch_agg(tagged, lg_k)).cast("double")


def strip_space(c: Column | str) -> Column:
    """Text without surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def first_failed_rule(rules: list[tuple[str, Column]]) -> Column:
    """The name of the first rule whose check is false, or null when every check holds.

    ``rules`` pairs a reason with a boolean column that is true for a good row.
    """
    expr = None
    for reason, ok in reversed(rules):
        check = F.coalesce(ok, F.lit(False))
        expr = F.when(~check, F.lit(reason)) if expr is None else F.when(~check, F.lit(reason)).otherwise(expr)
    return expr
