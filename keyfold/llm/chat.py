"""Chat conversations as training text, with a loss flag on every segment.

A declarative template says how a turn is marked, which roles the model learns
to write, and which role may follow which.  The order of turns is checked by a
finite-state machine whose transitions the template lists.  Control strings
inside a text get a backslash, which ``read_back`` takes off again, so a text
can't pose as markup and no character of it is lost.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written.  Marks must begin with ``<|`` and end with ``|>``."""

    opening: str = "<|im_start|>"  # followed by the role and a line break
    closing: str = "<|im_end|>"  # followed by a line break
    learnt: tuple[str, ...] = ("assistant",)
    # State (the last role, or "start") and the roles that may come next.
    transitions: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})


def escaped(text: Column) -> Column:
    r"""``text`` with a backslash more in every ``<|``, ``<\|``, ``<\\|`` ..., so that ``<|`` does not occur."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    """The inverse of ``escaped``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _role_name(role: Column) -> Column:
    """A role on one line: percent signs and line breaks in it are written as codes."""
    return escaped(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _final_state(roles: Column, template: ChatTemplate) -> Column:
    """The machine's state after all ``roles``; null from the first role that is out of turn."""
    moves = F.array(*(F.lit(f"{state}\n{role}") for state, after in template.transitions.items() for role in after))
    step = lambda state, role: F.when(F.array_contains(moves, F.concat(state, F.lit("\n"), role)), role)
    return F.aggregate(roles, F.lit("start"), step)


def formatted(conversations: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation of ``conversations`` (conv_id, turn, role, text).

    Returns conv_id, segments (array of text and loss: whether the model is
    trained to write the segment) and in_order (whether the roles follow the
    template's transitions).  The formatted conversation is the segments' texts
    joined.  Conversations out of order are formatted all the same.  Turns are
    in order of ``turn``, nulls first, then by role and text; repeated rows are
    repeated turns.  A null role or text counts as empty.  Rows without conv_id
    form one conversation.  A conversation becomes one value, so one must
    fit in a task's memory.  Other columns are not read.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))

    def segments(row: Column) -> Column:
        opening = F.concat(F.lit(template.opening), _role_name(row["role"]), F.lit("\n"))
        return F.array(segment(opening, F.lit(False)), segment(escaped(row["text"]), row["role"].isin(*template.learnt)),
                       segment(F.lit(template.closing + "\n"), F.lit(False)))

    return (conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"),
                    _final_state(F.col("turns.role"), template).isNotNull().alias("in_order")))


def joined(segments: Column) -> Column:
    """The formatted conversation."""
    return F.array_join(segments["text"], "")


def read_back(text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns of a formatted conversation, as an array of (role, text)."""
    pieces = F.split(text, "".join(f"\\x{ord(c):02x}" for c in template.closing + "\n"))
    role = lambda piece: F.substring_index(F.substring(piece, len(template.opening) + 1, 1 << 30), "\n", 1)

    def turn(piece: Column) -> Column:
        name = unescaped(role(piece))
        body = F.substr(piece, F.length(role(piece)) + len(template.opening) + 2)
        return F.struct(F.replace(F.replace(name, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")).alias("role"),
                        unescaped(body).alias("text"))

    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), turn)


def conversation_digests(conversations: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Format ``conversations`` and digest what the output says, to compare it with its source.

    Returns conv_id, n_turns, turns_sha256 (role, line break, text and line
    break of each turn), loss_chars and loss_sha256 (the text under loss,
    unescaped and joined), formatted_chars and in_order.
    """
    text = joined(F.col("segments"))
    learnt = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (formatted(conversations, template)
            .select("conv_id", "in_order", text.alias("formatted"), learnt.alias("learnt"))
            .withColumn("turns", read_back(F.col("formatted"), template))
            .select("conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                    F.length("learnt").cast("bigint").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
                    F.length("formatted").cast("bigint").alias("formatted_chars"), "in_order"))
