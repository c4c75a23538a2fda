"""Chat formatting: roles checked by a state machine, loss flags by segment.

A declarative template names the marks around a turn, the roles whose text is
learnt, and the allowed orders of roles. All marks begin with ``<`` or ``[``.
In the texts between them these characters, and the backslash, are followed by
an added backslash, so a text can hold any mark and still read back exactly.
Everything is SQL expressions over one row for each conversation.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    open: str = "<|im_start|>"
    header_end: str = "\n"
    close: str = "<|im_end|>\n"
    learnt: tuple[str, ...] = ("assistant",)
    #: State: the roles that may follow, each also the next state.
    order: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[\\])", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[\\])\\", "$1")


def format_conversations(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """Format conversations given as rows ``conv_id, turn, role, text``.

    Returns ``conv_id``; ``segments``, an array of ``text, loss`` whose texts in
    a row are the formatted conversation; and ``in_order``, whether the roles
    follow the template's order. Turns are taken by number, ties by role and
    text; repeated rows are turns of their own. Null texts and roles are empty.
    Other columns are ignored.
    """
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))
    steps = F.create_map(*[F.lit(x) for state, roles in template.order.items() for role in roles
                           for x in (f"{state}>{role}", role)])
    state = F.aggregate("turns", F.lit("start"), lambda s, t: F.coalesce(
        F.try_element_at(steps, F.concat(s, F.lit(">"), t["role"])), F.lit("out of order")))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    return grouped.select(
        "conv_id",
        F.flatten(F.transform("turns", lambda t: F.array(
            segment(F.concat(F.lit(template.open), escape(t["role"]), F.lit(template.header_end)), F.lit(False)),
            segment(escape(t["text"]), t["role"].isin(*template.learnt)),
            segment(F.lit(template.close), F.lit(False))))).alias("segments"),
        (state != "out of order").alias("in_order"))


def read_turns(segments: str = "segments", template: Template = Template()) -> Column:
    """The turns (``role, text``) of a formatted conversation, read from its marks."""
    before, after = len(template.open), len(template.header_end)
    heads = F.filter(F.transform(segments, lambda s, i: F.struct(s["text"].alias("text"), i.alias("i"))),
                     lambda s: F.startswith(s["text"], F.lit(template.open)))
    return F.transform(heads, lambda s: F.struct(
        unescape(F.substring(s["text"], F.lit(before + 1), F.char_length(s["text"]) - before - after)).alias("role"),
        unescape(F.get(F.col(segments), s["i"] + 1)["text"]).alias("text")))


def conversation_digests(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """Format conversations and describe what reads back from the result.

    ``conv_id, n_turns, turns_sha256`` (role, line break, text, line break for
    each turn), ``loss_chars, loss_sha256`` (all learnt text, in a row),
    ``formatted_chars`` and ``in_order``.
    """
    formatted = format_conversations(turns, template).withColumn("turns", read_turns(template=template))
    learnt = formatted.withColumn("learnt", F.array_join(F.transform(
        F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), ""))
    return learnt.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(
            t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").cast("binary"), 256).alias("turns_sha256"),
        F.char_length("learnt").cast("long").alias("loss_chars"),
        F.sha2(F.col("learnt").cast("binary"), 256).alias("loss_sha256"),
        F.aggregate("segments", F.lit(0).cast("long"), lambda n, s: n + F.char_length(s["text"])).alias("formatted_chars"),
        "in_order")
