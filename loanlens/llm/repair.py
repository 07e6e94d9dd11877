"""Repair the turn structure of conversations with minimum-cost edits.

Turns are grouped into parts of bounded length, and nearly every conversation fits in one part. For
longer conversations, each part is reduced to its minimum-cost transitions between grammar states,
and groups of those transitions are merged recursively. The optimal path through the conversation
then fixes the start and end state of each part, so the result is exact and no task has to hold an
entire long conversation.

Text stays in the JVM. The search in ``turn_grammar`` only receives role initials and faults.
"""

import hashlib
import math
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    get,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    posexplode,
    rtrim,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from loanlens.llm import turn_grammar as grammar
from loanlens.llm.turn_grammar import EditCosts, Move
from loanlens.operators.joins import skew_join, fits_broadcast, lookup
from loanlens.operators.ordered import with_rank
from loanlens.sources.storage import checkpoint

COUNT_COLUMNS = ("gaps", *grammar.FAULTS, "illegal", "cost")

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_VALID_ROLE_PAIRS = ("su", "ua", "au")
_MOVES_SCHEMA = "array<struct<before: int, after: int, cost: long, letters: string>>"
_ENDPOINTS_SCHEMA = "array<struct<entry: int, goal: int>>"
_SOLUTION_SCHEMA = (
    "struct<cost: long, edits: array<struct<letter: string, place: int, role: string>>>"
)
_PART_KEY = ["conversation", "part"]


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), turns_per_part: int = 256
) -> DataFrame:
    """Repair rows of ``conv_id``, ``turn``, ``role`` and ``text``, returning one row per part.

    Each output row has ``conv_id``, the ``part`` number, ``is_whole``, the repaired ``turns``, an
    ``audit`` string and the part's ``COUNT_COLUMNS``. The audit has one letter per edit: Keep,
    Rerole, Delete, or Insert an empty turn. Ties between equal-cost repairs are broken by the
    smallest audit string.

    A turn's fault is the first that applies: ``blank``, ``duplicate`` (same role and text as an
    earlier turn) or ``truncated`` (does not end in ``.``, ``!`` or ``?``). Blank turns, duplicate
    turns and duplicate rows are always deleted. ``gaps`` counts missing turn numbers, and
    ``illegal`` counts invalid role transitions between adjacent turns. Roles are identified by
    their first letter.

    Rows are ordered by turn (nulls first), then by role and text. A null role or text is treated as
    empty, and a null ``conv_id`` is treated as a regular id. Texts and conversations are never
    truncated. Empty input produces empty output, and all other columns are ignored.
    """
    if turns_per_part < 2:
        raise ValueError("a part needs room for two turns at least")
    rows = turns.select(
        # Wrap the id in a struct to make the join key null-safe.
        struct("conv_id").alias("conversation"),
        col("turn").cast("long"),
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )
    turn_counts = rows.groupBy("conversation").agg(count("*").alias("n_turns"))
    long_convs = checkpoint(turn_counts.where(col("n_turns") > turns_per_part))
    max_turns = long_convs.agg(F.max("n_turns")).first()[0]
    if max_turns is None:
        return _repair_parts(_group_short_conversations(rows), costs)
    rows = lookup(rows, long_convs, ["conversation"], small=fits_broadcast(long_convs))
    parts = _split_long_conversations(rows.where("n_turns IS NOT NULL"), turns_per_part)
    spans = parts.select(*_PART_KEY, _min_cost_transitions(costs).alias("moves"))
    endpoints = _resolve_span_states(
        spans, math.ceil(max_turns / turns_per_part), turns_per_part
    )
    short_convs = _group_short_conversations(rows.where("n_turns IS NULL"))
    return _repair_parts(short_convs, costs).unionByName(
        _repair_parts(parts.join(endpoints, _PART_KEY), costs)
    )


def build_repair_report(
    parts: DataFrame, expected: DataFrame | None = None
) -> DataFrame:
    """Return the ``COUNT_COLUMNS``, full ``audit`` and ``repaired_sha256`` of each conversation.

    ``repaired_sha256`` is the digest of the repaired turns formatted as ``role:text`` lines. A
    ``conv_id`` in ``expected`` that has no parts is reported as an empty conversation. SHA-256 is
    sequential, so the parts of a long conversation are hashed incrementally, in order.
    """
    lines = transform("turns", lambda turn: concat(turn.role, lit(":"), turn.text))
    parts = parts.withColumn("lines", array_join(lines, "\n")).drop("turns")
    digest = sha2("lines", 256).alias("repaired_sha256")
    report = parts.where("is_whole").select("conv_id", *COUNT_COLUMNS, "audit", digest)
    report = report.unionByName(
        _aggregate_parts_in_order(parts.where("NOT is_whole"), report.schema)
    )
    if expected is None:
        return report
    expected_ids = expected.select(struct("conv_id").alias("conversation")).distinct()
    joined = report.withColumn("conversation", struct("conv_id")).join(
        expected_ids, "conversation", "full"
    )
    defaults = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    joined = joined.select("conversation.conv_id", *report.columns[1:])
    return joined.fillna(dict.fromkeys(COUNT_COLUMNS, 0) | defaults)


def _group_short_conversations(rows: DataFrame) -> DataFrame:
    """Group the turns of each short conversation into a single part."""
    parts = rows.groupBy("conversation").agg(_collect_sorted_turns())
    return _with_shape(parts).withColumns(
        {
            "part": lit(0).cast("long"),
            "is_whole": lit(True),
            "is_last": lit(True),
            "previous": lit(None).cast("struct<turn: long, role: string>"),
            **_default_endpoints(),
        }
    )


def _split_long_conversations(rows: DataFrame, part_size: int) -> DataFrame:
    """Split long conversations into parts by rank, so tied turn numbers cannot overfill a part."""
    rows = rows.withColumn("row", monotonically_increasing_id())
    ranked = with_rank(rows, ["turn", "role", "text", "row"], ["conversation"])
    dedup_key = struct(
        "conversation", *(unhex(sha2(x, 256)).alias(x) for x in ("role", "text"))
    )
    ranked = ranked.withColumns(
        {"part": expr(f"(rank - 1) div {part_size}"), "saying": dedup_key}
    )
    first_ranks = ranked.groupBy("saying").agg(
        F.min("rank").alias("first"), count("*").alias("n")
    )
    parts = skew_join(ranked, checkpoint(first_ranks), "saying").groupBy(*_PART_KEY)
    parts = parts.agg(
        _collect_sorted_turns(said_before=col("rank") > col("first")),
        F.max(col("rank") == col("n_turns")).alias("is_last"),
    )
    boundary_turns = ranked.where(col("rank") % part_size == 0).selectExpr(
        "conversation", "part + 1 AS part", "struct(turn, role) AS previous"
    )
    checkpointed = checkpoint(
        _with_shape(parts).join(boundary_turns, _PART_KEY, "left")
    )
    return checkpointed.withColumn("is_whole", lit(False))


def _collect_sorted_turns(said_before: Column | bool = False) -> Column:
    turn = struct("turn", "role", "text", lit(said_before).alias("said_before"))
    return sort_array(collect_list(turn)).alias("turns")


def _with_shape(parts: DataFrame) -> DataFrame:
    """Add a ``shape`` column holding the role initial and fault of each turn."""

    def classify_turn(turn: Column, index: Column) -> Column:
        trimmed = rtrim(turn.text, lit(_WHITE_SPACE))
        is_duplicate = array_position("sayings", get("sayings", index)) <= index
        is_terminated = (
            trimmed.endswith(".") | trimmed.endswith("!") | trimmed.endswith("?")
        )
        fault = (
            when(trimmed == "", grammar.BLANK)
            .when(turn.said_before | is_duplicate, grammar.DUPLICATE)
            .when(~is_terminated, grammar.TRUNCATED)
        )
        return struct(
            make_valid_utf8(_role_initial(turn)).alias("initial"), fault.alias("fault")
        )

    dedup_keys = transform("turns", lambda turn: struct(turn.role, turn.text))
    classified = parts.withColumn("sayings", dedup_keys).withColumn(
        "shape", transform("turns", classify_turn)
    )
    return classified.drop("sayings")


def _resolve_span_states(spans: DataFrame, max_spans: int, fanout: int) -> DataFrame:
    """Return each span's ``entry`` and ``goal`` states on its conversation's minimum-cost path."""
    groups = spans.groupBy("conversation", expr(f"part div {fanout}").alias("run"))
    groups = groups.agg(
        sort_array(collect_list(struct("part", "moves")))["moves"].alias("steps")
    )
    groups = checkpoint(groups.withColumnRenamed("run", "part"))
    if max_spans <= fanout:
        groups = groups.withColumns(_default_endpoints())
    else:
        merge_udf = _make_cached_udf(
            lambda steps: grammar.compose_steps(_to_steps(steps)), _MOVES_SCHEMA
        )
        merged = groups.select(*_PART_KEY, merge_udf("steps").alias("moves"))
        groups = groups.join(
            _resolve_span_states(merged, math.ceil(max_spans / fanout), fanout),
            _PART_KEY,
        )

    def find_endpoints(steps: tuple, entry: int, goal: int) -> list[tuple]:
        return [
            move[:2]
            for move in grammar.find_min_cost_moves(_to_steps(steps), entry, goal)
        ]

    exploded = groups.select(
        *_PART_KEY,
        posexplode(
            _make_cached_udf(find_endpoints, _ENDPOINTS_SCHEMA)(
                "steps", "entry", "goal"
            )
        ),
    )
    return exploded.selectExpr(
        "conversation", f"part * {fanout} + pos AS part", "col.*"
    )


def _min_cost_transitions(costs: EditCosts) -> Column:
    def compute_transitions(shape: tuple, is_last: bool) -> grammar.Step:
        return grammar.compose_steps(_turn_steps(shape, is_last, costs))

    return _make_cached_udf(compute_transitions, _MOVES_SCHEMA)("shape", "is_last")


def _repair_parts(parts: DataFrame, costs: EditCosts) -> DataFrame:
    def solve(shape: tuple, is_last: bool, entry: int, goal: int) -> tuple:
        moves = grammar.find_min_cost_moves(
            _turn_steps(shape, is_last, costs), entry, goal
        )
        edits = [
            (letter, index, role)
            for index, move in enumerate(moves)
            for letter, role in grammar.expected_roles(move)
        ]
        return sum(move.cost for move in moves), edits

    def apply_edit(edit: Column) -> Column:
        turn = when(edit.letter != "I", get("turns", edit.place))
        role = when(edit.letter == "K", turn.role).otherwise(edit.role)
        text = coalesce(turn.text, lit(""))
        return struct(turn.turn.alias("turn"), role.alias("role"), text.alias("text"))

    solution = _make_cached_udf(solve, _SOLUTION_SCHEMA)(
        "shape", "is_last", "entry", "goal"
    )
    edits = col("solution.edits")
    return parts.withColumn("solution", solution).select(
        "conversation.conv_id",
        "part",
        "is_whole",
        _sum_over_adjacent_turns(_count_missing_turns).alias("gaps"),
        *(_count_fault(name).alias(name) for name in grammar.FAULTS),
        _sum_over_adjacent_turns(_is_illegal_transition).alias("illegal"),
        "solution.cost",
        array_join(edits.letter, "").alias("audit"),
        transform(F.filter(edits, lambda edit: edit.letter != "D"), apply_edit).alias(
            "turns"
        ),
    )


def _count_fault(name: str) -> Column:
    return size(F.filter("shape", lambda turn: turn.fault == name)).cast("long")


def _sum_over_adjacent_turns(metric: Callable[[Column, Column], Column]) -> Column:
    """Sum ``metric`` over each turn and its predecessor, which may be in the previous part."""

    def evaluate_pair(turn: Column, index: Column) -> Column:
        within_part = metric(get("turns", index - 1), turn)
        return (
            when(index > 0, within_part)
            .otherwise(metric(col("previous"), turn))
            .cast("long")
        )

    non_null_values = array_compact(transform("turns", evaluate_pair))
    return aggregate(non_null_values, lit(0).cast("long"), lambda acc, x: acc + x)


def _count_missing_turns(before: Column, turn: Column) -> Column:
    return when(turn.turn > before.turn, turn.turn - before.turn - 1)


def _is_illegal_transition(before: Column, turn: Column) -> Column:
    return ~concat(_role_initial(before), _role_initial(turn)).isin(*_VALID_ROLE_PAIRS)


def _role_initial(turn: Column) -> Column:
    return substring(turn.role, 1, 1)


def _default_endpoints() -> dict[str, Column]:
    return {"entry": lit(grammar.START), "goal": lit(grammar.DONE)}


def _turn_steps(shape: tuple, is_last: bool, costs: EditCosts) -> list[grammar.Step]:
    steps = {turn: costs.turn_step(*turn) for turn in set(shape)}
    return [steps[turn] for turn in shape] + [costs.closing_step()] * is_last


def _to_steps(steps: tuple) -> list[grammar.Step]:
    return [tuple(Move(*move) for move in step) for step in steps]


def _make_cached_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Wrap ``func`` in an Arrow UDF, memoized because most conversations share the same shape."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cached_func = lru_cache(maxsize=4096)(func)
        for batch in batches:
            yield pa.array(
                [cached_func(*_to_hashable(row)) for row in batch.to_pylist()],
                arrow_type,
            )

    return lambda *columns: arrow_udf(process_batches, return_type)(struct(*columns))


def _to_hashable(value: object) -> object:
    """Recursively convert structs and arrays to tuples."""
    if isinstance(value, dict):
        return tuple(map(_to_hashable, value.values()))
    return tuple(map(_to_hashable, value)) if isinstance(value, list) else value


def _aggregate_parts_in_order(parts: DataFrame, schema: StructType) -> DataFrame:
    arrow_schema = to_arrow_schema(schema)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for conv_id, conv_parts in groupby(rows, lambda part: part["conv_id"]):
            counts, audits, digest, separator = (
                dict.fromkeys(COUNT_COLUMNS, 0),
                [],
                hashlib.sha256(),
                b"",
            )
            for part in conv_parts:
                counts = {name: total + part[name] for name, total in counts.items()}
                audits.append(part["audit"])
                if part["lines"]:
                    digest.update(separator + part["lines"])
                    separator = b"\n"
            string_fields = {
                "audit": "".join(audits),
                "repaired_sha256": digest.hexdigest(),
            }
            yield pa.RecordBatch.from_pylist(
                [{"conv_id": conv_id} | counts | string_fields], arrow_schema
            )

    binary_parts = parts.withColumn("lines", col("lines").cast("binary"))
    return (
        binary_parts.repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(aggregate_partition, schema)
    )
