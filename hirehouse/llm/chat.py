r"""Formatting conversations as training text that provably parses back, in built-in functions only.

A template is a grammar::

    conversation = { turn }
    turn         = opening role separator text closing ending

A turn is rendered, parsed again and compared with its source. If the two differ, its content
conflicts with the grammar, and it is rendered with stronger escaping until they are identical:

0. nothing is escaped;
1. backslashes and whole markers become ``\0`` to ``\3``;
2. backslashes and the first characters of markers become codes, so no marker can even begin.

Ordinary text thus stays exactly as it was written, and no text can forge a turn.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirehouse.functions.columns import let, evaluate_once

ESCAPE = "\\"
ESCAPE_LEVELS = range(3)


@dataclass(frozen=True)
class ChatTemplate:
    """The markers around a turn. They may hold no backslash and may not begin with a digit."""

    opening: str = "<turn>"
    separator: str = "\n"
    closing: str = "</turn>"
    ending: str = "\n"

    def __post_init__(self):
        for marker in self._markers:
            if not marker or ESCAPE in marker or marker[0].isdigit():
                raise ValueError(f"{marker!r} cannot be a marker")

    def parse(self, formatted: Column) -> Column:
        """``array<struct<role, text>>`` for a formatted conversation; null if it is malformed."""

        def turn(piece: Column) -> Column:
            role = F.substring_index(piece, self.separator, 1)
            rest = F.substr(piece, F.length(role) + len(self.separator) + 1)
            return let(
                F.substring_index(rest, self.closing, 1),
                lambda text: F.when(
                    F.concat(F.lit(self.opening), piece) == self.render(role, text),
                    _build_turn(self.unescape(role), self.unescape(text)),
                ),
            )

        def turns(pieces: Column) -> Column:
            return let(
                F.transform(F.slice(pieces, 2, F.size(pieces)), turn),
                lambda found: F.when(
                    (pieces[0] == "") & F.forall(found, F.isnotnull), found
                ),
            )

        return let(F.split(formatted, rf"\Q{self.opening}\E"), turns)

    def render(self, role: Column, text: Column) -> Column:
        """One turn, from a role and a text that are already escaped."""
        return F.concat(self.header(role), text, F.lit(self.closing + self.ending))

    def header(self, role: Column) -> Column:
        """What stands before a turn's text."""
        return F.concat(F.lit(self.opening), role, F.lit(self.separator))

    def escape_until_identical(self, role: Column, text: Column) -> Column:
        """``struct<role, text, level>`` at the lowest level at which the turn parses back."""

        def attempt(level: int) -> Column:
            escaped = self._escape(role, level, in_role=True), self._escape(text, level)
            return F.when(
                self.parse(self.render(*escaped)) == F.array(_build_turn(role, text)),
                _build_turn(*escaped).withField("level", F.lit(level)),
            )

        return F.coalesce(*map(attempt, ESCAPE_LEVELS))

    def unescape(self, content: Column) -> Column:
        """Undo the escaping of any level."""
        codes = reversed(self._codes.items())
        undone = reduce(
            lambda text, pair: _replace(text, pair[1], pair[0]), codes, content
        )
        return F.when(content.contains(ESCAPE), undone).otherwise(content)

    def _escape(self, content: Column, level: int, in_role: bool = False) -> Column:
        # A role ends at the first separator, so separators are harmless in a text.
        markers = self._markers if in_role else (self.opening, self.closing)
        conflicts = [
            [],
            [ESCAPE, *markers],
            [ESCAPE, *(marker[0] for marker in markers)],
        ][level]
        return reduce(
            lambda text, old: _replace(text, old, self._codes[old]), conflicts, content
        )

    @property
    def _markers(self) -> tuple[str, ...]:
        return self.opening, self.closing, self.separator

    @property
    def _codes(self) -> dict[str, str]:
        escapable = dict.fromkeys(
            [ESCAPE, *self._markers, *(m[0] for m in self._markers)]
        )
        return {
            content: f"{ESCAPE}{number}" for number, content in enumerate(escapable)
        }


CHAT_ML = ChatTemplate("<|im_start|>", "\n", "<|im_end|>")


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: tuple[str, ...] = ("assistant",),
) -> DataFrame:
    """``[conv_id, formatted, loss_spans, escaped_turns]`` from ``[conv_id, turn, role, text]``.

    ``loss_spans`` is the loss mask: the ``start``, from 0, and ``length`` in UTF-8 bytes of the
    text of every turn in one of the ``loss_roles``. Each finished conversation is parsed once more
    and compared with its source; the job fails rather than return one that differs, which can only
    happen if the template's markers contain each other.

    A null role or text is empty. Turns are ordered by ``turn``, nulls last, and ties by role and
    text; a repeated row is a turn each time. Rows with a null ``conv_id`` form one conversation.
    Nothing is cut short: a conversation becomes one value, so it must fit in a task's memory.
    Other columns are ignored.
    """
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    sources = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    order = [F.col("turn").asc_nulls_last(), "role", "text"]
    in_order = Window.partitionBy("conv_id").orderBy(*order)
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    rendered = template.render(F.col("safe.role"), F.col("safe.text"))
    start = F.zeroifnull(F.sum(F.octet_length(rendered)).over(before))
    span = F.struct(
        (start + F.octet_length(template.header(F.col("safe.role")))).alias("start"),
        F.octet_length("safe.text").cast("long").alias("length"),
    )
    part = F.struct(
        F.row_number().over(in_order).alias("number"),
        rendered.alias("rendered"),
        F.xxhash64("role", "text").alias("source_hash"),
        F.when(F.col("role").isin(*loss_roles), span).alias("span"),
    )
    joined = (
        sources.withColumn(
            "safe",
            evaluate_once(
                template.escape_until_identical(F.col("role"), F.col("text"))
            ),
        )
        .select("conv_id", part.alias("part"), "safe.level")
        .groupBy("conv_id")
        .agg(
            F.sort_array(F.collect_list("part")).alias("parts"),
            F.count_if(F.col("level") > 0).alias("escaped_turns"),
        )
    )
    formatted = F.array_join("parts.rendered", "")
    reread = F.transform(
        template.parse(formatted), lambda t: F.xxhash64(t["role"], t["text"])
    )
    verified = F.when(reread == F.col("parts.source_hash"), formatted).otherwise(
        F.raise_error(f"{template} is ambiguous: a conversation does not parse back")
    )
    return joined.select(
        "conv_id",
        verified.alias("formatted"),
        F.array_compact("parts.span").alias("loss_spans"),
        "escaped_turns",
    )


def extract_loss_texts(
    formatted: Column, spans: Column, template: ChatTemplate
) -> Column:
    """The unescaped text under each span of a loss mask."""

    def cut(content: Column) -> Column:
        pieces = F.transform(
            spans, lambda s: F.substr(content, s["start"] + 1, s["length"])
        )
        return F.transform(
            pieces, lambda piece: template.unescape(piece.cast("string"))
        )

    return let(formatted.cast("binary"), cut)


def _build_turn(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


def _replace(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))
