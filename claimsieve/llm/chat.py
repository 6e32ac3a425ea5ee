r"""Format conversations as training text with a loss mask, using only native Spark expressions.

Consecutive turns with the same role are merged into one block, where each keeps its own marker:

    <turn>user
    <text>Hello
    <text>Anyone there?</turn>
    <turn>assistant
    <text>Yes.</turn>

A marker inside a role or text is escaped with a backslash after its `<`, as in `<\/turn>`, and an
already escaped marker gets one more. Nothing else is changed. This prevents text from injecting a
turn and lets `parse_turns` recover exactly what was formatted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    get,
    isnull,
    least,
    lit,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    try_element_at,
    when,
)

from claimsieve.llm.corpus import let, null_to_empty, project, integer_divide
from claimsieve.operators.lookup import attach, matching
from claimsieve.operators.numbering import with_row_numbers
from claimsieve.sources.workspace import materialize

_OPEN = "<turn>"
_TEXT = "\n<text>"
_CLOSE = "</turn>\n"
_MARKER_LOOKAHEAD = r"(?=\\*+(?:/?turn|text)>)"
_TURN_SORT_COLUMNS = ("unnumbered", "turn", "role", "text")
_SPANS_SCHEMA = "array<struct<start: int, length: int>>"


def format_conversations(
    turns: DataFrame, loss_role: str = "assistant", segment_turns: int = 512
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `text` as `text` with its `loss_spans`.

    Each `loss_role` turn produces one span, with a zero-based `start` and a `length` in code
    points. The span covers the turn's escaped text and excludes markers.

    To bound task memory, a conversation is split into one row per `segment_turns` turns, indexed by
    `segment` from 0 to `segments - 1`. Concatenating their texts in order gives the full
    conversation, with same-role turns also merged across segment boundaries.

    Turns are sorted by `turn`, nulls last, with ties broken by role and text. Duplicates are kept.
    A null role or text is treated as empty, rows with a null `conv_id` form one conversation, and
    other columns are ignored. Text is never truncated. Empty input produces empty output.
    """
    if segment_turns < 1:
        raise ValueError("segment_turns must be at least 1")
    normalized = project(
        turns,
        conv_id=col("conv_id"),
        conversation=coalesce(concat(lit("+"), col("conv_id").cast("string")), lit("")),
        unnumbered=isnull("turn"),
        turn=col("turn"),
        role=null_to_empty("role"),
        text=null_to_empty("text"),
    )
    turn_in_segment = when(~col("is_lead_in"), struct(*_TURN_SORT_COLUMNS))
    segments = (
        _assign_segments(normalized, segment_turns)
        .groupBy("conv_id", "segment", "segments")
        .agg(
            sort_array(collect_list(turn_in_segment)).alias("turns"),
            get(collect_list(when(col("is_lead_in"), col("role"))), 0).alias(
                "open_role"
            ),
        )
    )
    fragments = _render_blocks(_merge_adjacent_turns(col("turns")), loss_role)
    return segments.withColumn("pieces", fragments).select(
        "conv_id",
        "segment",
        "segments",
        array_join("pieces.text", "").alias("text"),
        _loss_spans(col("pieces")).alias("loss_spans"),
    )


def concat_segments(formatted: DataFrame, *text_columns: str) -> DataFrame:
    """Concatenate each text column across segments, returning one row per `conv_id`.

    Only multi-segment conversations are shuffled. Each must fit in a single column value.
    """
    sorted_segments = sort_array(collect_list(struct("segment", *text_columns)))
    concat_aggs = [
        array_join(sorted_segments[name], "").alias(name) for name in text_columns
    ]
    multi_segment = (
        formatted.filter(col("segments") > 1).groupBy("conv_id").agg(*concat_aggs)
    )
    return (
        formatted.filter(col("segments") == 1)
        .select("conv_id", *text_columns)
        .unionByName(multi_segment)
    )


def parse_turns(text: Column) -> Column:
    """Parse a complete formatted conversation into an array of (`role`, `text`) structs."""

    def parse_block(fields: Column) -> Column:
        role = _unescape(substr(fields[0], lit(len(_OPEN) + 1))).alias("role")
        texts = F.slice(fields, 2, size(fields))
        return transform(
            texts, lambda turn_text: struct(role, _unescape(turn_text).alias("text"))
        )

    blocks = split(text, _CLOSE)
    return flatten(
        transform(blocks, lambda block: let(split(block, _TEXT), parse_block))
    )


def extract_loss_texts(text: Column, loss_spans: Column) -> Column:
    """Return an array with the unescaped text of each loss span."""
    return transform(
        loss_spans,
        lambda span: _unescape(substring(text, span["start"] + 1, span["length"])),
    )


def _escape(text: Column) -> Column:
    return regexp_replace(text, f"<{_MARKER_LOOKAHEAD}", r"<\\")


def _unescape(text: Column) -> Column:
    return regexp_replace(text, rf"<\\{_MARKER_LOOKAHEAD}", "<")


def _assign_segments(turns: DataFrame, segment_turns: int) -> DataFrame:
    """Add `segment` and `segments`, copying each segment's last turn to the next as `is_lead_in`.

    Only multi-segment conversations need row numbers, which are assigned by a distributed sort.
    """
    num_segments = ceil(count("*") / segment_turns).alias("segments")
    multi_segment = materialize(
        turns.groupBy("conversation").agg(num_segments).filter(col("segments") > 1)
    )
    defaults = {"segment": lit(0).cast("long"), "segments": lit(1).cast("long")}
    defaults["is_lead_in"] = lit(False)
    if multi_segment.isEmpty():
        return turns.withColumns(defaults)
    unsplit_turns = (
        attach(turns, multi_segment, "conversation")
        .filter(isnull("segments"))
        .withColumns(defaults)
    )
    numbered = with_row_numbers(
        matching(turns, multi_segment, "conversation"),
        *_TURN_SORT_COLUMNS,
        within=["conversation"],
    )
    first_segment = integer_divide(col("position") - 1, segment_turns)
    last_segment = least(
        integer_divide(col("position"), segment_turns), col("segments") - 1
    )
    split_turns = numbered.withColumn(
        "segment", explode(sequence(first_segment, last_segment))
    )
    split_turns = split_turns.withColumn(
        "is_lead_in", col("segment") > first_segment
    ).drop("position")
    return unsplit_turns.unionByName(split_turns)


def _merge_adjacent_turns(turns: Column) -> Column:
    """Merge consecutive same-role turns of a sorted array into (`role`, `texts`) blocks."""

    def add_turn(blocks: Column, turn: Column) -> Column:
        last_block = try_element_at(blocks, lit(-1))
        extended_block = last_block.withField(
            "texts", array_append(last_block["texts"], turn["text"])
        )
        new_block = struct(
            turn["role"].alias("role"), array(turn["text"]).alias("texts")
        )
        merged = array_append(F.slice(blocks, 1, size(blocks) - 1), extended_block)
        is_same_role = last_block["role"] == turn["role"]
        return when(is_same_role, merged).otherwise(array_append(blocks, new_block))

    initial = array().cast("array<struct<role: string, texts: array<string>>>")
    return aggregate(turns, initial, add_turn)


def _render_blocks(blocks: Column, loss_role: str) -> Column:
    """Render a segment as an ordered array of markers and escaped texts with `has_loss` flags."""

    def make_fragment(text: Column, has_loss: Column | bool = False) -> Column:
        return struct(text.alias("text"), lit(has_loss).alias("has_loss"))

    def render_block(block: Column, index: Column) -> Column:
        opening = concat(lit(_OPEN), _escape(block["role"]))
        header = (
            when((index == 0) & isnull("open_role"), opening)
            .when((index == 0) & (col("open_role") == block["role"]), "")
            .otherwise(concat(lit(_CLOSE), opening))
        )
        has_loss = block["role"] == loss_role
        body = transform(
            block["texts"],
            lambda turn_text: array(
                make_fragment(lit(_TEXT)), make_fragment(_escape(turn_text), has_loss)
            ),
        )
        return concat(array(make_fragment(header)), flatten(body))

    footer = when(col("segment") == col("segments") - 1, _CLOSE).otherwise("")
    return concat(
        flatten(transform(blocks, render_block)), array(make_fragment(footer))
    )


def _loss_spans(fragments: Column) -> Column:
    def add_fragment(acc: Column, fragment: Column) -> Column:
        length = F.length(fragment["text"])
        span = struct(acc["chars"].alias("start"), length.alias("length"))
        spans = when(fragment["has_loss"], array_append(acc["spans"], span))
        spans = spans.otherwise(acc["spans"])
        return struct((acc["chars"] + length).alias("chars"), spans.alias("spans"))

    initial = struct(lit(0).alias("chars"), array().cast(_SPANS_SCHEMA).alias("spans"))
    return aggregate(fragments, initial, add_fragment)["spans"]
