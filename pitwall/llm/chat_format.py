"""Turn conversations into training text with a mask for the loss.

A declarative template says how turns are marked, which roles may follow each
other, and which roles' texts the loss counts.  A finite-state machine checks
the order of turns.  Control strings that occur inside a text get a backslash
after their first character, and one more where there already are some, so
that no text can open or close a turn and every text can be read back.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEGMENT = "struct<role:string,text:string,loss:boolean>"


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written: ``open`` role ``role_end`` text ``close``.

    ``moves`` maps a state to the roles that may come next; a role's name is
    the state after it.  ``start`` and ``final`` name the first and last states.
    """

    open: str = "<|turn:"
    role_end: str = ":|>\n"
    close: str = "<|end|>\n"
    loss_roles: tuple[str, ...] = ("assistant",)
    moves: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    start: str = "start"
    # A last question that nobody answered is in order; it has no loss.
    final: tuple[str, ...] = ("assistant", "user")

    def __post_init__(self):
        for a in self._marks():
            for b in self._marks():
                # Else a backslash in one mark could hide another from being read back.
                if a != b and (b in a or any(a.endswith(b[:k]) for k in range(2, len(b)))):
                    raise ValueError(f"marks {a!r} and {b!r} overlap")

    def _marks(self) -> list[str]:
        return sorted({m.rstrip("\n") for m in (self.open, self.role_end, self.close)})

    def escape(self, text: Column) -> Column:
        """``text`` with a backslash inside every control string."""
        return F.regexp_replace(text, "|".join(
            f"(?<={re.escape(m[0])})(?=\\\\*{re.escape(m[1:])})" for m in self._marks()), r"\\")

    def unescape(self, text: Column) -> Column:
        """What :func:`escape` was given."""
        return F.regexp_replace(text, "|".join(
            f"(?<={re.escape(m[0])})\\\\(?=\\\\*{re.escape(m[1:])})" for m in self._marks()), "")

    def in_order(self, roles: Column) -> Column:
        """Whether an array of roles is a path of the state machine to a final state."""
        allowed = F.array(*[F.lit(f"{a} {b}") for a, follow in self.moves.items() for b in follow])
        # "!" is no role: once there, the machine stays there.
        state = F.aggregate(roles, F.lit(self.start), lambda s, r: F.when(
            F.array_contains(allowed, F.concat_ws(" ", s, F.coalesce(r, F.lit("!")))), r).otherwise("!"))
        return state.isin(*self.final)


def format_chats(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation: conv_id, valid, segments and formatted.

    Needs conv_id, turn, role and text.  ``segments`` are the formatted text in
    parts (role, text, loss); joined they are ``formatted``.  A null text or
    role is empty; repeated turn numbers are ordered by role and text.
    Conversations out of order are formatted too and have ``valid`` false, and
    a null conv_id is a conversation of its own.
    """
    empty = F.lit("")
    rows = turns.select("conv_id", F.struct("turn", F.coalesce("role", empty).alias("role"),
                                            F.coalesce("text", empty).alias("text")).alias("t"))
    chats = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    part = lambda role, text, loss: F.struct(role.alias("role"), text.alias("text"), loss.alias("loss"))
    head, no = F.lit(template.open), F.lit(False)
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        part(t["role"], F.concat(head, template.escape(t["role"]), F.lit(template.role_end)), no),
        part(t["role"], template.escape(t["text"]), t["role"].isin(*template.loss_roles)),
        part(t["role"], F.lit(template.close), no)))).cast(f"array<{SEGMENT}>")
    return (chats.select("conv_id", template.in_order(F.col("turns.role")).alias("valid"), segments.alias("segments"))
            .withColumn("formatted", F.array_join(F.col("segments.text"), "")))


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns (role, text) of a formatted conversation, as they were."""
    closed = F.split(formatted, re.escape(template.close))
    size = len(template.open)

    def turn(written: Column) -> Column:
        end = F.instr(written, template.role_end)
        return F.struct(template.unescape(F.substring(written, size + 1, end - size - 1)).alias("role"),
                        template.unescape(F.substring(written, end + len(template.role_end), F.length(written))).alias("text"))

    return F.transform(F.slice(closed, 1, F.size(closed) - 1), turn)


def loss_text(segments: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """All text that the loss counts, as it was, with nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: template.unescape(s["text"])), "")


def chat_digests(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Sizes and checksums read back from every formatted conversation."""
    chats = format_chats(turns, template).select(
        "conv_id", "valid", read_turns(F.col("formatted"), template).alias("turns"),
        loss_text(F.col("segments"), template).alias("loss"), F.length("formatted").cast("long").alias("formatted_chars"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars", "valid")
