"""Conversations as training text: a template marks the turns, a state machine checks their order.

A template declares, for each role, which text counts towards the loss, and which role may follow
which. Formatting is one pass of built-in SQL functions: every turn becomes segments with a loss
flag, and control strings inside texts are broken by a backslash, so that the original turns can
always be read back.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, INVALID = "start", "invalid"


@dataclass(frozen=True)
class ChatTemplate:
    """Marks around a turn's role and text, the roles whose text is learned, and the allowed orders of roles.

    A state is the role of the last turn. ``follows`` names the states from which a role may speak. The marks
    must hold no backslash, and none may begin with what it or another one ends with.
    """

    opening: str = "### "
    after_role: str = ": "
    closing: str = "</turn>\n"
    learned: Sequence[str] = ("assistant",)
    follows: Mapping[str, Sequence[str]] = field(default_factory=lambda: {
        "system": (START,), "user": (START, "system", "assistant"), "assistant": ("user",)})
    final: Sequence[str] = ("assistant",)


CHAT = ChatTemplate()


def escaped(text: Column, *controls: str) -> Column:
    """``text`` with backslashes doubled and a backslash after the first character of each control string."""
    broken = "|".join(f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in controls)
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), broken, r"$0\\")


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def final_state(turns: Column, template: ChatTemplate = CHAT) -> Column:
    """The state after all turns (an array with a field role): the last role, or ``invalid`` from the first
    turn on whose role may not speak there."""
    moves = F.create_map(*[F.lit(x) for role, states in template.follows.items() for state in states
                           for x in (f"{state} {role}", role)])
    return F.aggregate(turns, F.lit(START), lambda state, turn: F.coalesce(
        F.try_element_at(moves, F.concat(state, F.lit(" "), turn["role"])), F.lit(INVALID)))


def format_conversations(turns: DataFrame, template: ChatTemplate = CHAT) -> DataFrame:
    """Per conversation of ``turns`` (conv_id, turn, role, text): conv_id, valid, and segments, an array of
    (text, learned) whose texts joined are the training text.

    ``valid`` says that the turns' order fits the template and ends in a final role; other conversations are
    formatted too, for the caller to drop or keep. Turns are taken in the order of ``turn``, null first, equal ones
    by role and text; repeated rows are turns of their own. A null role or text counts as empty, and a null conv_id
    as a conversation of its own. Other columns are ignored; an empty table gives an empty one. A conversation is one
    training example and has to fit into a row.
    """
    turn = F.struct("turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    gathered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    closing = template.closing.strip()

    def segment(text: Column, learned: Column) -> Column:
        return F.struct(text.alias("text"), learned.alias("learned"))

    def segments(turn: Column) -> Column:
        head = F.concat(F.lit(template.opening), escaped(turn["role"], template.after_role, closing), F.lit(template.after_role))
        return F.array(segment(head, F.lit(False)),
                       segment(escaped(turn["text"], template.opening, closing), turn["role"].isin(*template.learned)),
                       segment(F.lit(template.closing), F.lit(False)))

    return gathered.select("conv_id", final_state(F.col("turns"), template).isin(*template.final).alias("valid"),
                           F.flatten(F.transform("turns", segments)).alias("segments"))


def whole_text(segments: Column) -> Column:
    """The training text of a conversation."""
    return F.array_join(segments["text"], "")


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before formatting, with nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["learned"]), lambda s: unescaped(s["text"])), "")


def read_turns(text: Column, template: ChatTemplate = CHAT) -> Column:
    """The turns (role, text) of a training text, in order."""
    parts = F.split(text, re.escape(template.closing))

    def turn(part: Column) -> Column:
        role = F.substring_index(F.substring(part, len(template.opening) + 1, F.length(part)), template.after_role, 1)
        start = F.length(role) + len(template.opening) + len(template.after_role) + 1
        return F.struct(unescaped(role).alias("role"), unescaped(F.substring(part, start, F.length(part))).alias("text"))

    return F.transform(F.slice(parts, 1, F.size(parts) - 1), turn)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What can be read back from formatted conversations: conv_id, n_turns, turns_sha256 (each turn's role and text,
    a line end after both), loss_chars, loss_sha256 (the learned text), formatted_chars and valid."""
    read = formatted.select("conv_id", "valid", whole_text(F.col("segments")).alias("whole"), learned_text(F.col("segments")).alias("learned"))
    turns = read.withColumn("turns", read_turns(F.col("whole")))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return turns.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                        F.length("whole").cast("long").alias("formatted_chars"), "valid")
