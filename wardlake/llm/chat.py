"""Chat formatting for turns made of typed content parts.

Each turn is rendered as ``<|im_start|>role``, a newline, its content, ``<|im_end|>`` and a newline. A visitor flattens
the content parts: text is kept, while images, audio and documents become placeholders. Each attachment's URI and
expanded token count are recorded in placeholder order.

Text is escaped to prevent marker injection. Wherever ``<`` is followed by zero or more backslashes and ``|``, escaping
adds one backslash and unescaping removes one. Roles are percent-encoded.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_remove,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sort_array,
    split,
    struct,
    transform,
    url_decode,
    url_encode,
    when,
    zeroifnull,
    zip_with,
)

from wardlake.llm.arrays import iter_values, iter_text_blocks
from wardlake.llm.columns import null_to_empty, to_utf8
from wardlake.llm.tokenizing import BLOCK_BYTES, ID_TYPE, make_worker_cache_getter

PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
TEXT_BREAK = "<|text|>"
PLACEHOLDERS = {
    kind: f"<|{kind}|>" for kind in ("image", "audio", "document", "attachment")
}
MARKERS = (TURN_START, TURN_END, TEXT_BREAK, *PLACEHOLDERS.values())
SEGMENT_TURNS = 1024


def escape_markers(text: Column) -> Column:
    return regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def unescape_markers(text: Column) -> Column:
    return regexp_replace(text, r"<\\(\\*+\|)", r"<$1")


def text_parts(text: Column | str) -> Column:
    """Build the ``parts`` array for a text-only turn."""
    fields = {"type": lit("text"), "text": null_to_empty(text)}
    return array(
        struct(
            *(
                fields.get(name, lit(None)).cast(dtype).alias(name)
                for name, dtype in PART_FIELDS.items()
            )
        )
    )


@dataclass(frozen=True)
class PartVisitor:
    """Converts a content part to its rendered text and, for non-text parts, an attachment record.

    The fields configure the model's token cost for each modality. An attachment with a missing or non-positive size
    counts as a single placeholder token. Override a ``visit_`` method to render a type differently.
    """

    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        """Dispatch on part type, treating a null part or type as text and unrecognised types as unsized attachments."""
        part_type = coalesce(part["type"], lit("text"))
        return (
            when(part_type == "text", self.visit_text(part))
            .when(part_type == "image", self.visit_image(part))
            .when(part_type == "audio", self.visit_audio(part))
            .when(part_type == "document", self.visit_document(part))
            .otherwise(self.attached(part, "attachment", lit(1)))
        )

    def visit_text(self, part: Column) -> Column:
        null_attachment = lit(None).cast("struct<type:string,uri:string,tokens:long>")
        return struct(
            escape_markers(null_to_empty(part["text"])).alias("text"),
            null_attachment.alias("attachment"),
        )

    def visit_image(self, part: Column) -> Column:
        patch_cols, patch_rows = (
            greatest(ceil(part[dim] / self.patch_pixels), lit(0))
            for dim in ("width", "height")
        )
        return self.attached(part, "image", patch_cols * patch_rows)

    def visit_audio(self, part: Column) -> Column:
        seconds = when(part["seconds"] < 2.0**31, part["seconds"])
        return self.attached(part, "audio", ceil(seconds * self.tokens_per_second))

    def visit_document(self, part: Column) -> Column:
        return self.attached(
            part, "document", part["pages"].cast("long") * self.tokens_per_page
        )

    def attached(self, part: Column, placeholder_type: str, tokens: Column) -> Column:
        tokens = greatest(tokens, lit(1)).cast("long")
        attachment = struct(
            part["type"].alias("type"), part["uri"].alias("uri"), tokens.alias("tokens")
        )
        return struct(
            lit(PLACEHOLDERS[placeholder_type]).alias("text"),
            attachment.alias("attachment"),
        )


def format_conversations(
    turns_df: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    trained_roles: Sequence[str] = ("assistant",),
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Apply the chat template to rows of ``conv_id``, integer ``turn``, ``role`` and ``parts`` (see ``PART_FIELDS``).

    Returns ``conv_id``, ``segment``, the formatted ``text``, its ``attachments`` in placeholder order, and
    ``loss_spans``: the start and length, in code points, of the content of each turn whose role is in
    ``trained_roles``. A conversation of up to ``segment_turns`` turns, numbered from 0, produces one row. Longer ones
    are split into rows that separate tasks can format; concatenate them in ``segment`` order to get the full text.

    Turns are sorted by turn number (nulls last), then by role and content. Duplicate rows are kept. A null role or
    content is treated as empty, and null is a valid conversation ID. Other columns are ignored.
    """
    rendered_parts = transform(
        coalesce("parts", array()), lambda part: visitor.visit(part)
    )
    df = turns_df.select(
        "conv_id",
        col("turn").cast("long"),
        null_to_empty("role").alias("role"),
        rendered_parts.alias("visited"),
    )
    df = df.select(
        "conv_id",
        "turn",
        "role",
        _concat_parts(col("visited")).alias("content"),
        array_compact("visited.attachment").alias("attachments"),
        coalesce(expr(f"turn div {segment_turns}"), lit(2**63 - 1)).alias("stretch"),
    )
    bucket_window = Window.partitionBy("conv_id", "stretch").orderBy(
        "turn", "role", "content", "attachments"
    )
    df = df.withColumn("place", row_number().over(bucket_window) - 1)
    # A turn bucket ("stretch") only overflows into multiple segments if it has duplicate turn numbers.
    df = df.withColumn("overflow", expr(f"place div {segment_turns}"))

    header = concat(lit(TURN_START), url_encode("role"), lit("\n"))
    rendered_turn = concat(header, "content", lit(f"{TURN_END}\n"))
    segment_window = Window.partitionBy("conv_id", "stretch", "overflow").orderBy(
        "place"
    )
    turn_offset = zeroifnull(
        F.sum(length(rendered_turn)).over(
            segment_window.rowsBetween(Window.unboundedPreceding, -1)
        )
    )
    span = struct(
        (turn_offset + length(header)).cast("int").alias("start"),
        length("content").alias("length"),
    )
    loss_span = when(col("role").isin(list(trained_roles)), span)
    df = df.withColumn(
        "piece",
        struct(
            "place",
            rendered_turn.alias("text"),
            "attachments",
            loss_span.alias("loss_span"),
        ),
    )

    sorted_turns = col("pieces")
    segments_df = df.groupBy("conv_id", "stretch", "overflow").agg(
        sort_array(collect_list("piece")).alias("pieces")
    )
    return segments_df.select(
        "conv_id",
        array("stretch", "overflow").alias("segment"),
        array_join(sorted_turns["text"], "").alias("text"),
        flatten(sorted_turns["attachments"]).alias("attachments"),
        array_compact(sorted_turns["loss_span"]).alias("loss_spans"),
    )


def with_expanded_tokens(formatted_df: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``expanded_tokens``, the token count with each marker as one token and each placeholder fully expanded."""
    get_cache = make_worker_cache_getter(formatted_df.sparkSession, tokenizer, MARKERS)

    @arrow_udf("long")
    def count_tokens(texts: pa.Array) -> pa.Array:
        blocks = map(
            get_cache().encode, iter_text_blocks(iter_values(texts), BLOCK_BYTES)
        )
        return pa.array(
            [len(ids) // ID_TYPE.itemsize for block in blocks for ids in block],
            pa.int64(),
        )

    extra_tokens = aggregate(
        "attachments.tokens",
        lit(0).cast("long"),
        lambda total, tokens: total + tokens - 1,
    )
    return formatted_df.withColumn(
        "expanded_tokens", count_tokens(to_utf8("text")) + extra_tokens
    )


def parse_turns(text: Column | str) -> Column:
    """Parse formatted text into turns of ``role`` and ``parts``. Each part has a ``type``; text parts have ``text``.

    Empty text parts do not survive the round trip.
    """
    placeholder_pattern = "|".join(PLACEHOLDERS)

    def parse_part(raw_part: Column) -> Column:
        part_type = regexp_extract(raw_part, rf"^<\|({placeholder_pattern})\|>", 1)
        is_text = part_type == ""
        return struct(
            when(is_text, "text").otherwise(part_type).alias("type"),
            when(is_text, unescape_markers(raw_part)).alias("text"),
        )

    def parse_turn(role: Column, content: Column) -> Column:
        raw_parts = split(
            content,
            rf"\Q{TEXT_BREAK}\E|(?=<\|(?:{placeholder_pattern})\|>)|(?<=>)(?<=<\|(?:{placeholder_pattern})\|>)",
        )
        parts = transform(array_remove(raw_parts, ""), parse_part)
        return struct(url_decode(role).alias("role"), parts.alias("parts"))

    turn_pattern = lit(rf"(?s)\Q{TURN_START}\E([^\n]*)\n(.*?)\Q{TURN_END}\E\n")
    return zip_with(
        regexp_extract_all(text, turn_pattern, 1),
        regexp_extract_all(text, turn_pattern, 2),
        parse_turn,
    )


def extract_loss_text(text: Column, loss_spans: Column) -> Column:
    """Extract, unescape and concatenate the text covered by the loss mask."""
    return array_join(
        transform(
            loss_spans,
            lambda span: unescape_markers(
                text.substr(span["start"] + 1, span["length"])
            ),
        ),
        "",
    )


def _concat_parts(rendered_parts: Column) -> Column:
    """Concatenate parts, separating adjacent text parts with ``TEXT_BREAK`` so they cannot combine into a marker."""

    def add_separator(part: Column, index: Column) -> Column:
        needs_separator = (
            (index > 0)
            & get(rendered_parts, index - 1)["attachment"].isNull()
            & part["attachment"].isNull()
        )
        return when(needs_separator, concat(lit(TEXT_BREAK), part["text"])).otherwise(
            part["text"]
        )

    return array_join(transform(rendered_parts, add_separator), "")
