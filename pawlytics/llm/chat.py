"""Formats conversations for training, with a loss flag for every segment of text.

A declarative template says how turns are marked, which role may follow which,
and whose words are learned. A finite-state machine over the roles checks the
order of turns. Control strings inside texts are escaped reversibly, so the
formatted text reads back to the very same turns. All of it is DataFrame
expressions.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, INVALID = "start", "invalid"
OPENING, CLOSING = "### ", "</turn>\n"
#: A control string inside a text gets one more backslash after its first character, and reading back takes one away.
CONTROLS = ((r"#", r"## "), (r"<", r"/turn>"))
OTHER = "role="  # before the name of a role that the template doesn't know


@dataclass(frozen=True)
class ChatTemplate:
    """``labels`` names the known roles, ``follows`` the roles that may come next, ``learned`` those under the loss."""

    labels: dict[str, str] = field(
        default_factory=lambda: {"system": "System", "user": "User", "assistant": "Assistant"}
    )
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            START: ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )
    ends: tuple[str, ...] = ("assistant",)
    learned: tuple[str, ...] = ("assistant",)


def escape(text: Column) -> Column:
    for first, rest in CONTROLS:
        text = F.regexp_replace(text, rf"{first}(\\*){rest}", rf"{first}\\$1{rest}")
    return text


def unescape(text: Column) -> Column:
    for first, rest in CONTROLS:
        text = F.regexp_replace(text, rf"{first}\\(\\*){rest}", rf"{first}$1{rest}")
    return text


def _lookup(pairs: dict[str, str], key: Column) -> Column:
    return F.create_map(*[F.lit(x) for pair in pairs.items() for x in pair])[key]


def _label(role: Column, template: ChatTemplate) -> Column:
    other = F.replace(F.replace(escape(role), F.lit("\\"), F.lit("\\b")), F.lit(":"), F.lit("\\c"))
    return F.coalesce(_lookup(template.labels, role), F.concat(F.lit(OTHER), other))


def _role(label: Column, template: ChatTemplate) -> Column:
    other = F.substring(label, len(OTHER) + 1, 1 << 30)
    other = unescape(F.replace(F.replace(other, F.lit("\\c"), F.lit(":")), F.lit("\\b"), F.lit("\\")))
    return F.coalesce(_lookup({v: k for k, v in template.labels.items()}, label), other)


def format_conversations(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """One row per conv_id: valid (boolean), segments (array of text and loss) and formatted (their texts joined).

    ``turns`` has conv_id, turn, role and text. Turns are ordered by number,
    those without one last, then by role and text; repeated rows stay repeated
    turns. A null role or text is an empty one, and a null conv_id is a
    conversation of its own. A conversation is one training example and so one
    row, whatever its length.
    """
    template = template or ChatTemplate()
    blank = lambda c: F.coalesce(F.col(c), F.lit(""))
    ordered = F.struct(F.col("turn").isNull().alias("last"), "turn", blank("role").alias("role"), blank("text").alias("text"))
    told = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(ordered)).alias("turns"))
    steps = [f"{state}>{role}" for state, roles in template.follows.items() for role in roles]
    state = F.aggregate(
        "turns",
        F.lit(START),
        lambda state, t: F.when(F.concat(state, F.lit(">"), t["role"]).isin(steps), t["role"]).otherwise(INVALID),
    )
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    marked = F.transform(
        "turns",
        lambda t: F.array(
            segment(F.concat(F.lit(OPENING), _label(t["role"], template), F.lit(": ")), F.lit(False)),
            segment(escape(t["text"]), t["role"].isin(*template.learned)),
            segment(F.lit(CLOSING), F.lit(False)),
        ),
    )
    out = told.select("conv_id", state.isin(*template.ends).alias("valid"), F.flatten(marked).alias("segments"))
    return out.withColumn("formatted", F.concat_ws("", F.col("segments.text")))


def read_turns(formatted: Column, template: ChatTemplate | None = None) -> Column:
    """The turns (array of role and text) that a formatted conversation holds."""
    template = template or ChatTemplate()
    parts = F.split(formatted, CLOSING)
    pattern = rf"(?s)\A{OPENING}([^:]*+): (.*+)\z"
    read = lambda part: F.struct(
        _role(F.regexp_extract(part, pattern, 1), template).alias("role"),
        unescape(F.regexp_extract(part, pattern, 2)).alias("text"),
    )
    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), read)


def conversation_digests(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Formats every conversation, reads it back, and returns digests of what was read.

    Returns conv_id, n_turns, turns_sha256 (role, line feed, text, line feed of
    each turn), loss_chars and loss_sha256 (all text under the loss),
    formatted_chars and valid.
    """
    made = format_conversations(turns, template).select(
        "conv_id",
        "valid",
        "formatted",
        read_turns(F.col("formatted"), template).alias("read"),
        F.concat_ws(
            "", F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
        ).alias("learned"),
    )
    told = F.concat_ws("", F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    return made.select(
        "conv_id",
        F.size("read").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid",
    )
