"""Chat conversations as training text with a loss mask, and back.

A declarative template states the markers, the allowed order of roles as a
finite-state machine, and the roles that the loss covers.  Everything is
DataFrame expressions, so formatting stays inside the JVM.

One turn is written as ``### role: text</turn>`` and a newline.  Inside role
names and texts a backslash is doubled and a backslash breaks up every
marker, so a text can hold any marker and is still read back exactly.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INVALID = "invalid"


@dataclass(frozen=True)
class ChatTemplate:
    """Markers, role order and loss of a chat format.

    ``order`` maps each state to the roles that may follow and the state they
    lead to; a conversation is valid if it ends in one of ``final``.
    """

    loss_roles: tuple[str, ...] = ("assistant",)
    start: str = "start"
    final: tuple[str, ...] = ("answered",)
    order: dict[str, dict[str, str]] = field(
        default_factory=lambda: {
            "start": {"system": "briefed", "user": "asked"},
            "briefed": {"user": "asked"},
            "asked": {"assistant": "answered"},
            "answered": {"user": "asked", "tool": "asked"},
        }
    )


OPEN, MIDDLE, CLOSE = "### ", ": ", "</turn>\n"


def _replace(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))


def escape(text: Column) -> Column:
    """Break up every marker inside ``text``; ``unescape`` is its exact inverse."""
    text = _replace(text, "\\", "\\\\")
    return _replace(_replace(text, "##", "#\\#"), "</turn>", "<\\/turn>")


def unescape(text: Column) -> Column:
    text = _replace(_replace(text, "<\\/turn>", "</turn>"), "#\\#", "##")
    return _replace(text, "\\\\", "\\")


def _escape_role(role: Column) -> Column:
    return _replace(escape(role), ":", ":\\;")


def _unescape_role(role: Column) -> Column:
    return unescape(_replace(role, ":\\;", ":"))


def _final_state(turns: Column, template: ChatTemplate) -> Column:
    steps = {(state, role): to for state, roles in template.order.items() for role, to in roles.items()}

    def step(state: Column, turn: Column) -> Column:
        to = F.lit(INVALID)
        for (known, role), following in steps.items():
            to = F.when((state == known) & (turn["role"] == role), following).otherwise(to)
        return to

    return F.aggregate(turns, F.lit(template.start), step)


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation: ``segments``, ``formatted`` and ``valid_order``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored.  ``segments`` are the pieces of the output in order, each
    with a ``loss`` flag that is true for the texts of the loss roles alone.
    Turns are ordered by number, then role and text; repeated rows are
    repeated turns.  A null role or text is empty, a null ``conv_id`` is one
    conversation, and a null turn number comes first.  A conversation whose
    roles break the order is formatted all the same and marked not valid.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    talks = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def pieces(t: Column) -> Column:
        def piece(text: Column, loss: Column) -> Column:
            return F.struct(text.alias("text"), loss.alias("loss"))

        return F.array(
            piece(F.concat(F.lit(OPEN), _escape_role(t["role"]), F.lit(MIDDLE)), F.lit(False)),
            piece(escape(t["text"]), t["role"].isin(*template.loss_roles)),
            piece(F.lit(CLOSE), F.lit(False)),
        )

    return talks.select(
        "conv_id",
        F.flatten(F.transform("turns", pieces)).alias("segments"),
        _final_state(F.col("turns"), template).isin(*template.final).alias("valid_order"),
    ).withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def parse_conversations(formatted: DataFrame) -> DataFrame:
    """Add ``turns``, the roles and texts read back from ``formatted``."""
    written = F.filter(F.split("formatted", CLOSE, -1), lambda t: t != "")

    def read(t: Column) -> Column:
        end = F.instr(t, MIDDLE)
        role = F.substring(t, F.lit(len(OPEN) + 1), end - len(OPEN) - 1)
        text = F.substring(t, end + len(MIDDLE), F.length(t))
        return F.struct(_unescape_role(role).alias("role"), unescape(text).alias("text"))

    return formatted.withColumn("turns", F.transform(written, read))


def conversation_digests(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Format all conversations, read them back, and return counts and digests of what was read."""
    read = parse_conversations(format_conversations(turns, template))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    return read.withColumn("learned", learned).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid_order",
    )
