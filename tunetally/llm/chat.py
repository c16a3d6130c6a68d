"""Chat template formatting for training data, using only built-in Spark SQL functions.

A message is a list of typed parts. A visitor renders each part as either escaped text or an attachment placeholder.
Each attachment's URI and token count are recorded alongside the text. A formatted turn looks like this::

    <|start|>user<|message|>What is this?
    <|image|><|end|>

Messages cannot inject special tokens from this template or from common ones using ``<s>``, ``[INST]`` and ``<<SYS>>``:
the first character of any such token is escaped as a character reference, which :func:`unescape` reverses.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunetally.llm.expressions import let, or_empty, words

START = "<|start|>"
MESSAGE = "<|message|>"
END = "<|end|>\n"

# Schema of a message part. ``type`` is text, image, audio or document, and fields that do not apply are null.
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}

# Escape rules: (character, character reference, lookahead that must match for the character to be escaped).
_ESCAPES = (
    ("&", "&amp;", "(?:amp|lt|lsqb);"),
    ("<", "&lt;", r"\||/?s>|</?SYS>>"),
    ("[", "&lsqb;", r"/?INST\]"),
)


@dataclass(frozen=True)
class PartVisitor:
    """Renders each type of message part as text and estimates its token count.

    An attachment of unknown size counts as one tile, second or page. Subclass to apply another model's rules.
    """

    tile_pixels: int = 512
    tokens_per_tile: int = 256
    tokens_per_second: int = 25
    tokens_per_page: int = 768

    def visit(self, part: Column) -> Column:
        """Return a (``type``, ``uri``, ``shown``, ``tokens``) struct. Null parts and unknown types count as text."""
        result = _make_part_struct(
            "text", F.lit(None), escape(or_empty(part["text"])), self.text(part)
        )
        for part_type, count_tokens in (
            ("image", self.image),
            ("audio", self.audio),
            ("document", self.document),
        ):
            attachment = _make_part_struct(
                part_type, part["uri"], F.lit(f"<|{part_type}|>"), count_tokens(part)
            )
            result = F.when(part["type"] == part_type, attachment).otherwise(result)
        return result

    def text(self, part: Column) -> Column:
        """Estimate the token count of a text part as its word count."""
        return F.size(words(part["text"]))

    def image(self, part: Column) -> Column:
        """Return the token count of an image, based on the number of tiles needed to cover it."""
        tiles_x, tiles_y = (
            _count_units(part[dimension] / self.tile_pixels)
            for dimension in ("width", "height")
        )
        return tiles_x * tiles_y * self.tokens_per_tile

    def audio(self, part: Column) -> Column:
        """Return the token count of an audio part, rounding its duration up to whole seconds."""
        return _count_units(part["seconds"]) * self.tokens_per_second

    def document(self, part: Column) -> Column:
        """Return the token count of a document, based on its page count."""
        return _count_units(part["pages"]) * self.tokens_per_page


def part(part_type: str, **fields: Column) -> Column:
    """Build a message part struct, such as ``part("image", uri=..., width=..., height=...)``."""
    values = {"type": F.lit(part_type), **fields}
    if unknown_fields := values.keys() - PART_FIELDS.keys():
        raise ValueError(f"A part has no field {', '.join(sorted(unknown_fields))}")
    return F.struct(
        *[
            values.get(name, F.lit(None)).cast(dtype).alias(name)
            for name, dtype in PART_FIELDS.items()
        ]
    )


def with_text_parts(messages: DataFrame) -> DataFrame:
    """Add a ``parts`` column that wraps each message's ``text`` in a single text part."""
    return messages.withColumn("parts", F.array(part("text", text=F.col("text"))))


def format_turns(
    messages: DataFrame, visitor: PartVisitor = PartVisitor()
) -> DataFrame:
    """Format each message (``conv_id``, ``turn``, ``role``, ``parts``) independently, without a shuffle.

    The result has ``conv_id``, ``turn``, ``role``, ``header``, ``body`` (the rendered parts joined by newlines),
    ``n_tokens``, and ``attachments`` in placeholder order. A null role is treated as an empty string, and null parts
    as an empty array.
    """
    rendered_parts = F.transform(
        F.coalesce("parts", F.array()), lambda p: visitor.visit(p)
    )
    turns = messages.select(
        "conv_id", "turn", or_empty("role").alias("role"), rendered_parts.alias("parts")
    )
    attachments = F.filter("parts", lambda p: p["type"] != "text")
    attachments = F.transform(
        attachments, lambda p: p.dropFields("shown").withField("turn", F.col("turn"))
    )
    return turns.select(
        "conv_id",
        "turn",
        "role",
        F.concat(F.lit(START), escape(F.col("role")), F.lit(MESSAGE)).alias("header"),
        F.array_join("parts.shown", "\n").alias("body"),
        F.aggregate(
            "parts.tokens",
            F.lit(0).cast("bigint"),
            lambda total, tokens: total + tokens,
        ).alias("n_tokens"),
        attachments.alias("attachments"),
    )


def format_chats(
    messages: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    trained_role: str = "assistant",
    turns_per_segment: int | None = None,
) -> DataFrame:
    """Format each chat as ``conv_id``, ``segment``, ``formatted``, ``loss_spans``, ``attachments`` and ``n_tokens``.

    ``loss_spans`` cover the bodies of the ``trained_role`` turns, as ``start`` and exclusive ``end`` UTF-8 byte
    offsets, to line up with byte-level tokens. The n-th attachment corresponds to the n-th placeholder.

    Turns are ordered by ``turn``, nulls last, with ties broken by role and content. Duplicate rows become duplicate
    turns, null or empty text becomes an empty turn, and rows with a null ``conv_id`` form one conversation. Long text
    is never truncated. By default each conversation is one row, in segment 0. If that row could be too large, set
    ``turns_per_segment``: each range of that many turn numbers then becomes a separate row that can be processed in
    its own task, and concatenating the rows in order gives the full conversation.
    """
    segment = (
        F.floor(F.col("turn") / turns_per_segment)
        if turns_per_segment
        else F.lit(0).cast("bigint")
    )
    turns = format_turns(messages, visitor).withColumn("segment", segment)
    window = Window.partitionBy("conv_id", "segment").orderBy(
        F.asc_nulls_last("turn"), "role", "body", "attachments"
    )
    text = F.concat("header", "body", F.lit(END))
    running_bytes = F.sum(F.octet_length(text)).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    turns = turns.withColumn("end", running_bytes - len(END))
    span = F.struct((F.col("end") - F.octet_length("body")).alias("start"), "end")
    turn = F.struct(
        "end",
        text.alias("text"),
        F.when(F.col("role") == trained_role, span).alias("span"),
        "attachments",
    )
    chats = turns.groupBy("conv_id", "segment").agg(
        F.sort_array(F.collect_list(turn)).alias("turns"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    return chats.select(
        "conv_id",
        "segment",
        F.array_join("turns.text", "").alias("formatted"),
        F.array_compact("turns.span").alias("loss_spans"),
        F.flatten("turns.attachments").alias("attachments"),
        "n_tokens",
    )


def parse_turns(formatted: Column | str) -> Column:
    """Parse a formatted conversation into the ``role`` and unescaped ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        role, text = (
            unescape(F.split_part(turn, F.lit(MESSAGE), F.lit(part_num)))
            for part_num in (1, 2)
        )
        return F.struct(
            F.substr(role, F.lit(len(START) + 1)).alias("role"), text.alias("text")
        )

    return F.transform(
        F.array_remove(F.split(formatted, rf"\Q{END}\E"), ""), parse_turn
    )


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Extract the unescaped text covered by each span of the loss mask."""

    def extract_span(data: Column, span: Column) -> Column:
        start = span["start"].cast("int") + 1
        length = (span["end"] - span["start"]).cast("int")
        return unescape(F.substr(data, start, length).cast("string"))

    return let(
        formatted.cast("binary"),
        lambda data: F.transform(loss_spans, lambda span: extract_span(data, span)),
    )


def escape(text: Column) -> Column:
    """Escape special tokens and the three character references used for escaping. All other text is unchanged."""
    for character, reference, lookahead in _ESCAPES:
        text = F.regexp_replace(text, rf"\{character}(?={lookahead})", reference)
    return text


def unescape(text: Column) -> Column:
    """Reverse :func:`escape` to restore the original text."""
    for character, reference, _ in reversed(_ESCAPES):
        text = F.replace(text, F.lit(reference), F.lit(character))
    return text


def _make_part_struct(
    part_type: str, uri: Column, rendered: Column, tokens: Column
) -> Column:
    fields = {
        "type": F.lit(part_type),
        "uri": uri.cast("string"),
        "shown": rendered,
        "tokens": tokens.cast("bigint"),
    }
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def _count_units(amount: Column) -> Column:
    return F.greatest(F.ceil(amount), F.lit(1))
