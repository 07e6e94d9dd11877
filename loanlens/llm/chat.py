"""Format conversations as training text with a loss mask, using only native Spark expressions.

Turns are collected and sorted, consecutive turns with the same role are merged into one block, and
the blocks are concatenated::

    [INST]user[/INST]Hello<sep>Anyone there?</s>[INST]assistant[/INST]Yes.</s>

A control string inside a role or text is escaped with a backslash after its first character, and
backslashes are doubled. This prevents turn injection and lets ``parse_turns`` recover every turn
exactly.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    array,
    array_append,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    flatten,
    length,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
    when,
)

from loanlens.operators.joins import fits_broadcast, lookup
from loanlens.operators.ordered import with_rank
from loanlens.sources.storage import checkpoint

# Their first characters appear at no other position in any of them, so matches cannot overlap.
OPEN_ROLE = "[INST]"
CLOSE_ROLE = "[/INST]"
NEXT_TURN = "<sep>"
CLOSE_BLOCK = "</s>"
CONTROL_STRINGS = (OPEN_ROLE, CLOSE_ROLE, NEXT_TURN, CLOSE_BLOCK)

_BLOCKS_SCHEMA = "array<struct<role: string, texts: array<string>>>"
_SPANS_SCHEMA = "array<struct<start: int, length: int>>"


def format_conversations(
    turns: DataFrame, trained_role: str = "assistant", turns_per_part: int = 256
) -> DataFrame:
    """Render conversation turns as training text with loss spans.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``, and returns ``conv_id``, ``part``, ``text``,
    ``loss`` and ``open_role``. ``loss`` lists the spans of ``trained_role`` texts as a zero-based
    ``start`` and a ``length``, in code points.

    Conversations longer than ``turns_per_part`` turns are split into parts of that size, so that no
    conversation has to fit in one row. Concatenating the parts in order gives the full formatted
    conversation. A block can therefore continue into the next part, which then starts with
    ``<sep>`` and has the block's role in ``open_role``.

    A null role or text is treated as empty, and texts are never truncated. Null turn numbers sort
    last, ties are broken by role and text, and duplicate rows become duplicate turns. A null
    ``conv_id`` is treated as a regular id, empty input gives empty output, and other columns are
    ignored regardless of their names.
    """
    parts = (
        _assign_parts(turns, turns_per_part)
        .groupBy("conv_id", "part")
        .agg(
            sort_array(collect_list("turn")).alias("turns"),
            any_value("open_role", True).alias("open_role"),
            bool_or("left_open").alias("left_open"),
        )
    )
    escaped_turns = transform(
        "turns",
        lambda x: struct(escape(x.role).alias("role"), escape(x.text).alias("text")),
    )
    # Exploding a one-element array makes Spark evaluate the blocks once instead of per reference.
    merged = parts.withColumn(
        "blocks", explode(array(_merge_turns_into_blocks(escaped_turns)))
    )
    blocks = col("blocks")
    is_continuation = col("open_role").isNotNull()
    return merged.select(
        "conv_id",
        "part",
        _render_blocks(blocks, is_continuation, col("left_open")).alias("text"),
        _loss_spans(blocks, is_continuation, escape(lit(trained_role))).alias("loss"),
        "open_role",
    )


def escape(text: Column) -> Column:
    """Escape backslashes and control strings in the text."""
    text = replace(text, lit("\\"), lit("\\\\"))
    for control in CONTROL_STRINGS:
        text = replace(text, lit(control), lit(f"{control[0]}\\{control[1:]}"))
    return text


def unescape(text: Column) -> Column:
    """Reverse ``escape``."""
    return regexp_replace(text, r"(?s)\\(.)", "$1")


def parse_turns(text: Column, open_role: Column | None = None) -> Column:
    """Parse formatted text back into the original ``role`` and ``text`` of each turn.

    Turns that continue a block from the previous part get ``open_role``, or null if it is omitted.
    """

    def parse_block(block: Column) -> Column:
        is_continuation = block.startswith(NEXT_TURN)
        header = substring_index(block, CLOSE_ROLE, 1)
        header_role = unescape(substring_index(header, OPEN_ROLE, -1))
        role = when(is_continuation, open_role).otherwise(header_role).alias("role")
        rest = substr(block, lit(len(NEXT_TURN) + 1))
        body = when(is_continuation, rest).otherwise(
            substring_index(block, CLOSE_ROLE, -1)
        )
        texts = split(body, re.escape(NEXT_TURN))
        return transform(texts, lambda text: struct(role, unescape(text).alias("text")))

    blocks = F.filter(split(text, re.escape(CLOSE_BLOCK)), lambda block: block != "")
    return flatten(transform(blocks, parse_block))


def extract_loss_texts(text: Column, loss: Column) -> Column:
    """Extract and unescape the texts covered by the loss mask."""
    return transform(loss, lambda x: unescape(text.substr(x["start"] + 1, x["length"])))


def _assign_parts(turns: DataFrame, part_size: int) -> DataFrame:
    """Assign each turn a ``part`` and pack its number, role and text in a sortable ``turn`` struct.

    Long conversations are split by turn rank, so tied turns are split like any others. Boundary
    metadata is unioned in as rows with a null turn, since a join would shuffle the texts again.
    """
    turn_number = col("turn")
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    turn = struct(
        turn_number.isNull().alias("unnumbered"), turn_number, role, text
    ).alias("turn")
    # Wrap the join key in a struct to make the join null-safe.
    df = turns.select("conv_id", struct("conv_id").alias("conversation"), turn)
    long_convs = checkpoint(
        df.groupBy("conversation").count().where(col("count") > part_size)
    )
    single_part_cols = {
        "part": lit(0).cast("long"),
        "open_role": lit(None).cast("string"),
        "left_open": lit(False),
    }
    if long_convs.isEmpty():
        return df.withColumns(single_part_cols)
    df = lookup(df, long_convs, ["conversation"], small=fits_broadcast(long_convs))
    long_turns = df.where("count IS NOT NULL").withColumn(
        "row", monotonically_increasing_id()
    )
    ranked = with_rank(long_turns, ["turn", "row"], ["conv_id"])
    split_turns = ranked.withColumn("part", expr(f"(rank - 1) div {part_size}"))
    split_turns = split_turns.unionByName(
        _find_part_boundaries(split_turns), allowMissingColumns=True
    )
    return split_turns.unionByName(
        df.where("count IS NULL").withColumns(single_part_cols),
        allowMissingColumns=True,
    )


def _find_part_boundaries(split_turns: DataFrame) -> DataFrame:
    """Find parts that continue a block of ``open_role`` or whose last block is ``left_open``."""
    end_roles = split_turns.groupBy("conv_id", "part").agg(
        array(min_by("turn.role", "rank"), max_by("turn.role", "rank")).alias("roles")
    )
    exploded = end_roles.select(
        "conv_id", "part", posexplode("roles").alias("side", "role")
    )
    boundary_counts = exploded.groupBy(
        "conv_id", expr("part + side AS seam"), "role"
    ).count()
    return boundary_counts.where("count = 2").selectExpr(
        "conv_id",
        "stack(2, seam, role, false, seam - 1, NULL, true) AS (part, open_role, left_open)",
    )


def _merge_turns_into_blocks(turns: Column) -> Column:
    def append_turn(blocks: Column, turn: Column) -> Column:
        last = try_element_at(blocks, lit(-1))
        extended_block = last.withField("texts", array_append(last.texts, turn.text))
        new_block = struct(turn.role.alias("role"), array(turn.text).alias("texts"))
        merged = array_append(F.slice(blocks, 1, size(blocks) - 1), extended_block)
        return when(last.role == turn.role, merged).otherwise(
            array_append(blocks, new_block)
        )

    return aggregate(turns, array().cast(_BLOCKS_SCHEMA), append_turn)


def _header(block: Column) -> Column:
    return concat(lit(OPEN_ROLE), block.role, lit(CLOSE_ROLE))


def _render_blocks(
    blocks: Column, is_continuation: Column, left_open: Column
) -> Column:
    def render_block(block: Column, index: Column) -> Column:
        prefix = when(is_continuation & (index == 0), NEXT_TURN).otherwise(
            _header(block)
        )
        suffix = when(left_open & (index == size(blocks) - 1), "").otherwise(
            CLOSE_BLOCK
        )
        return concat(prefix, array_join(block.texts, NEXT_TURN), suffix)

    return array_join(transform(blocks, render_block), "")


def _loss_spans(
    blocks: Column, is_continuation: Column, trained_role: Column
) -> Column:
    """Collect the spans of ``trained_role`` turns, tracking the rendered text offset in ``at``."""

    def make_state(offset: Column, spans: Column) -> Column:
        return struct(offset.alias("at"), spans.alias("spans"))

    def process_block(state: Column, block: Column) -> Column:
        def process_turn(acc: Column, text: Column) -> Column:
            span = struct(acc.at.alias("start"), length(text).alias("length"))
            spans = when(block.role == trained_role, array_append(acc.spans, span))
            offset = acc.at + length(text) + len(NEXT_TURN)
            return make_state(offset, spans.otherwise(acc.spans))

        def close_block(acc: Column) -> Column:
            return make_state(acc.at - len(NEXT_TURN) + len(CLOSE_BLOCK), acc.spans)

        after_header = make_state(state.at + length(_header(block)), state.spans)
        return aggregate(block.texts, after_header, process_turn, close_block)

    # A block continued from the previous part starts with a separator instead of its header.
    shift = when(
        is_continuation, len(NEXT_TURN) - length(_header(blocks[0]))
    ).otherwise(0)
    initial_state = make_state(shift, array()).cast(
        f"struct<at: int, spans: {_SPANS_SCHEMA}>"
    )
    return aggregate(blocks, initial_state, process_block, lambda acc: acc.spans)
