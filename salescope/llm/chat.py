"""Chat formatting: turns become text segments that say where the loss applies.

A template names, for each role, the text around a turn and whether the model
learns from it, and the order in which roles may follow each other. Control
strings inside turns are escaped by one backslash between ``<`` and ``|`` (one
more where there are some already), which ``unescaped`` takes away again.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    learned_roles: tuple[str, ...] = ("assistant",)
    #: For each state the roles that may come next; a turn's role is the next state.
    order: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user",),
    })
    #: States in which a conversation may end.
    final: tuple[str, ...] = ("assistant",)


CHATML = ChatTemplate()


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*+)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def format_chats(
    turns: DataFrame, template: ChatTemplate = CHATML, conversation: str = "conv_id", turn: str = "turn",
    role: str = "role", text: str = "text",
) -> DataFrame:
    """One row for each conversation: its segments in order, and whether its roles follow the template.

    A segment has its text, ``learn`` (the loss applies) and ``part``: ``role``,
    ``text`` or ``mark``. A null role or text counts as empty. Conversations
    with turns out of order are formatted too, with ``valid`` false. Rows with
    equal turn numbers, repeated rows included, all stay, ordered by role and
    text; null numbers come first. Other columns are not read. A conversation
    is one record of the output, so its turns meet in one task.
    """
    fields = F.struct(
        F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text")
    )
    grouped = turns.groupBy(F.col(conversation).alias("_conversation")).agg(F.sort_array(F.collect_list(fields)).alias("_turns"))

    def segment(body: Column, part: str, learn: Column | None = None) -> Column:
        return F.struct(body.alias("text"), F.lit(part).alias("part"), (F.lit(False) if learn is None else learn).alias("learn"))

    def segments(t: Column) -> Column:
        return F.array(
            segment(F.lit(template.before_role), "mark"), segment(escaped(t["role"]), "role"),
            segment(F.lit(template.after_role), "mark"),
            segment(escaped(t["text"]), "text", t["role"].isin(*template.learned_roles)),
            segment(F.lit(template.after_text), "mark"),
        )

    steps = [f"{a}>{b}" for a, after in template.order.items() for b in after]
    state = F.aggregate(
        "_turns", F.lit("start"),
        lambda s, t: F.when(F.concat_ws(">", s, t["role"]).isin(*steps), t["role"]).otherwise(F.lit("out of order")),
    )
    return grouped.select(
        F.col("_conversation").alias(conversation), F.flatten(F.transform("_turns", segments)).alias("segments"),
        state.isin(*template.final).alias("valid"),
    )


def chat_digests(chats: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Read formatted conversations back: their turns and learned text as hashes, with sizes.

    ``turns_sha256`` covers role, line end, text and line end of each turn;
    ``loss_sha256`` all text under the loss mask, with nothing between.
    """
    def texts(keep) -> Column:
        return F.transform(F.filter("segments", keep), lambda s: unescaped(s["text"]))

    content = F.transform(texts(lambda s: s["part"] != "mark"), lambda s: F.concat(s, F.lit("\n")))
    read = chats.select(
        conversation, "valid", F.size(F.filter("segments", lambda s: s["part"] == "text")).cast("long").alias("n_turns"),
        F.array_join(content, "").alias("_turns"), F.array_join(texts(lambda s: s["learn"]), "").alias("_learned"),
        F.array_join("segments.text", "").alias("_formatted"),
    )
    return read.select(
        conversation, "n_turns", F.sha2("_turns", 256).alias("turns_sha256"),
        F.char_length("_learned").cast("long").alias("loss_chars"), F.sha2("_learned", 256).alias("loss_sha256"),
        F.char_length("_formatted").cast("long").alias("formatted_chars"), "valid",
    )
