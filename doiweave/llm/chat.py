"""Format conversations of typed content parts as training text, using only built-in Spark functions.

Each turn is rendered as ``<|turn|>role<|say|>content<|end|>``, where the content is a list of parts. A visitor flattens
the parts in order: text is kept as text, and an image, audio clip or document becomes a placeholder such as
``<|image|>``, whose reference and token count are recorded alongside the formatted text.

Text and roles are escaped to prevent control token injection. A backslash is inserted after the first character of
anything that could start one of this template's markers or the special tokens ``<s>``, ``</s>``, ``[INST]`` and
``[/INST]``.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    greatest,
    isnull,
    length,
    lit,
    posexplode,
    regexp_replace,
    row_number,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from doiweave.llm.frames import checkpoint_with_count
from doiweave.operators.joins import lookup_join
from doiweave.operators.ordered_groups import apply_group_windows, group_row_number

PART_SCHEMA = "STRUCT<type: STRING, text: STRING, ref: STRING, width: INT, height: INT, seconds: DOUBLE, pages: INT>"
TURN, SAY, END = "<|turn|>", "<|say|>", "<|end|>"

_TURN_ORDER = ["is_unnumbered", "turn", "role", "parts"]

# An opening character is also escaped before a backslash, so that escaping is reversible, and when a part ends with
# a prefix of a control token, so that the next part cannot complete the token.
_CONTROL_PREFIX_PATTERN = (
    r"<(?=[|\\]|/?s>|/?s?\z)|\[(?=\\|/?INST\]|/?(?:I|IN|INS|INST)?\z)"
)


def escape(text: Column) -> Column:
    """Escape all control tokens in ``text``, treating null as an empty string."""
    return regexp_replace(coalesce(text, lit("")), _CONTROL_PREFIX_PATTERN, r"$0\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"([<\[])\\", "$1")


def text_parts(text: Column | str) -> Column:
    """Wrap plain text in an array containing a single text part."""
    return array(struct(lit("text"), text, *[lit(None)] * 5).cast(PART_SCHEMA))


@dataclass(frozen=True)
class PartVisitor:
    """Render content parts by type. To support a new type, add a ``visit_<type>`` method in a subclass.

    A missing or non-positive size counts as one patch, token or page. A part of an unknown type is rendered as
    ``<|attachment|>`` and counts as one token.
    """

    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        """Return a part's rendered ``text`` and its ``attachment`` (null for text). A null type defaults to text."""
        part_type = coalesce(part["type"], lit("text"))
        supported_types = [
            name.removeprefix("visit_")
            for name in dir(self)
            if name.startswith("visit_")
        ]
        return reduce(
            lambda acc, name: when(
                part_type == name, getattr(self, f"visit_{name}")(part)
            ).otherwise(acc),
            supported_types,
            self.placeholder(part, "attachment", lit(1)),
        )

    def visit_text(self, part: Column) -> Column:
        return struct(escape(part["text"]).alias("text"), lit(None).alias("attachment"))

    def visit_image(self, part: Column) -> Column:
        patches_x, patches_y = (
            self.units(part[dimension] / self.patch_pixels)
            for dimension in ("width", "height")
        )
        return self.placeholder(part, "image", patches_x * patches_y)

    def visit_audio(self, part: Column) -> Column:
        return self.placeholder(
            part, "audio", self.units(part["seconds"] * self.tokens_per_second)
        )

    def visit_document(self, part: Column) -> Column:
        return self.placeholder(
            part, "document", self.units(part["pages"]) * self.tokens_per_page
        )

    @staticmethod
    def units(amount: Column) -> Column:
        return greatest(ceil(amount).try_cast("int"), lit(1)).cast("long")

    @staticmethod
    def placeholder(part: Column, name: str, n_tokens: Column) -> Column:
        attachment = struct(
            part["type"].alias("type"),
            part["ref"].alias("ref"),
            n_tokens.cast("long").alias("n_tokens"),
        )
        return struct(lit(f"<|{name}|>").alias("text"), attachment.alias("attachment"))


def _with_segments(turns: DataFrame, segment_size: int) -> DataFrame:
    """Add a ``segment`` column. Only conversations with more than ``segment_size`` turns need a distributed sort."""
    keyed = turns.withColumn("key", struct("conv_id"))
    long_keys, n_long_keys = checkpoint_with_count(
        keyed.groupBy("key").count().filter(col("count") > segment_size),
        "long-conversations",
    )
    if not n_long_keys:
        return turns.selectExpr("*", "0L AS segment")
    short_convs, long_convs = (
        lookup_join(keyed, long_keys, "key", how) for how in ("left_anti", "left_semi")
    )
    # Break ties by input partition ID so that even identical rows are distributed across tasks.
    salted = long_convs.withColumn("task", spark_partition_id())
    numbered = apply_group_windows(
        salted, ["key"], [*_TURN_ORDER, "task"], position=group_row_number()
    )
    segmented = numbered.selectExpr(
        *turns.columns, f"(position - 1) DIV {segment_size} AS segment"
    )
    return segmented.union(short_convs.selectExpr(*turns.columns, "0L"))


def _explode_parts(
    turns: DataFrame, visitor: PartVisitor, turns_per_segment: int, trained_role: str
) -> DataFrame:
    """Return one row per part, with its text's ``start`` offset and the turn delimiters in ``head`` and ``tail``."""
    content = when(array_size("parts") > 0, col("parts")).otherwise(text_parts(lit("")))
    rendered = turns.select(
        "conv_id",
        isnull("turn").alias("is_unnumbered"),
        "turn",
        coalesce("role", lit("")).alias("role"),
        transform(content, lambda part: visitor.visit(part)).alias("parts"),
    )
    segment_window = Window.partitionBy("conv_id", "segment")
    turn_no = row_number().over(segment_window.orderBy(*_TURN_ORDER))
    numbered = _with_segments(rendered, turns_per_segment).withColumn(
        "turn_no", turn_no
    )
    parts = numbered.withColumn("n_parts", array_size("parts")).select(
        "conv_id",
        "segment",
        "turn_no",
        "role",
        "n_parts",
        posexplode("parts").alias("part_no", "part"),
    )
    turn_header = concat(lit(TURN), escape(col("role")), lit(SAY))
    delimited = parts.select(
        "conv_id",
        "segment",
        "turn_no",
        "part_no",
        "part.*",
        (col("role") == trained_role).alias("trained"),
        when(col("part_no") == 0, turn_header).otherwise("").alias("head"),
        when(col("part_no") == col("n_parts") - 1, END).otherwise("").alias("tail"),
    )
    with_lengths = delimited.withColumn("length", length("text").cast("long"))
    length_with_tail = col("length") + length("tail")
    end_offset = F.sum(length("head") + length_with_tail).over(
        segment_window.orderBy("turn_no", "part_no")
    )
    return with_lengths.withColumn("start", end_offset - length_with_tail)


def format_chats(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    turns_per_segment: int = 1024,
    trained_role: str = "assistant",
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``parts`` (an array of :data:`PART_SCHEMA`) as training text.

    Returns one row per conversation and zero-based ``segment``. A segment has at most ``turns_per_segment`` turns, so
    very long conversations are distributed across tasks. Each row has ``n_turns``, the ``formatted`` text, the
    ``loss_spans`` covering the text parts of the trained role, the ordered ``attachments``, and the number of
    ``attachment_tokens`` that their placeholders expand to. Each ``start`` is a zero-based offset in code points.
    Text is never truncated.

    Turns with the same number are all kept, ordered by role and then content. Unnumbered turns sort last. A null role,
    text or parts array is treated as empty. Rows with a null ``conv_id`` form a single conversation. Other columns are
    ignored, and empty input produces empty output.
    """
    fields = ["turn_no", "part_no", "start", "length", "trained", "attachment"]
    part_struct = struct(*fields, concat("head", "text", "tail").alias("text"))
    segments = _explode_parts(turns, visitor, turns_per_segment, trained_role).groupBy(
        "conv_id", "segment"
    )
    aggregated = segments.agg(
        F.max("turn_no").cast("long").alias("n_turns"),
        sort_array(collect_list(part_struct)).alias("pieces"),
    )
    attachment_sql = (
        "struct(p.start, p.attachment.type, p.attachment.ref, p.attachment.n_tokens)"
    )
    return aggregated.selectExpr(
        "conv_id",
        "segment",
        "n_turns",
        "array_join(pieces.text, '') AS formatted",
        """transform(filter(pieces, p -> p.trained AND p.attachment IS NULL AND p.length > 0),
                     p -> struct(p.start, p.length)) AS loss_spans""",
        f"transform(filter(pieces, p -> p.attachment IS NOT NULL), p -> {attachment_sql}) AS attachments",
        "aggregate(pieces, 0L, (total, p) -> total + coalesce(p.attachment.n_tokens, 0)) AS attachment_tokens",
    )


def parse_turns(formatted: Column | str) -> Column:
    """Parse formatted text into the ``role`` and ``text`` of each turn. Placeholders are left as is."""

    def parse_turn(turn: Column) -> Column:
        role = substring_index(turn, SAY, 1)
        content = substring_index(substring_index(turn, SAY, -1), END, 1)
        return struct(unescape(role).alias("role"), unescape(content).alias("text"))

    return transform(array_remove(split(formatted, rf"\Q{TURN}\E"), ""), parse_turn)


def extract_loss_text(formatted: Column | str, loss_spans: Column | str) -> Column:
    """Return the unescaped text covered by the loss mask, with the spans concatenated without a separator."""
    span_texts = transform(
        loss_spans,
        lambda span: unescape(substring(formatted, span["start"] + 1, span["length"])),
    )
    return array_join(span_texts, "")


def digest_chats(formatted: DataFrame) -> DataFrame:
    """Compute checksums of the :func:`format_chats` output, to validate it against the source before training.

    Returns one row per ``conv_id`` with ``n_turns``, ``turns_sha256`` (over each turn's newline-terminated role and
    text), ``loss_chars`` and ``loss_sha256`` (for the text under the loss mask), and ``formatted_chars``. Partial
    SHA-256 digests cannot be merged, so unlike formatting, this step needs each whole conversation in a single row.
    """
    parsed_segment = struct(
        "segment",
        parse_turns("formatted").alias("turns"),
        extract_loss_text("formatted", "loss_spans").alias("loss"),
    )
    segments = formatted.groupBy("conv_id").agg(
        sort_array(collect_list(parsed_segment)).alias("segments"),
        F.sum(length("formatted")).alias("formatted_chars"),
    )
    conversations = segments.selectExpr(
        "*", "flatten(segments.turns) AS turns", "array_join(segments.loss, '') AS loss"
    )
    return conversations.selectExpr(
        "conv_id",
        "CAST(size(turns) AS BIGINT) AS n_turns",
        r"sha2(array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), ''), 256) AS turns_sha256",
        "CAST(length(loss) AS BIGINT) AS loss_chars",
        "sha2(loss, 256) AS loss_sha256",
        "formatted_chars",
    )
