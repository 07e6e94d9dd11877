"""Mix data sources to target weights using weighted fair queueing.

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is the
cumulative size of its queue, including the document, divided by the source's target. The queues are
merged by finish time in a single range sort and truncated at the budget. As a result, the target
proportions hold in every contiguous range of the mix, not just overall.

Running totals are computed over sorted slices, so neither a single source nor the list of sources
has to fit in one task. Document text is never shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    isnan,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    size,
    when,
    xxhash64,
)

from loanlens.llm.common.joins import broadcast_if_small
from loanlens.operators.joins import skew_join
from loanlens.operators.ordered import SortedSlices, descending, nulls_last, with_rank
from loanlens.sources.storage import checkpoint, stage_as_parquet

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin by code point, nulls last."""
    ranked = with_rank(docs.select("source").distinct(), [nulls_last("source")])
    weights = lit([float(weight) for weight in cycle])
    return ranked.select(
        "source", weights[(col("rank") - 1) % len(cycle)].alias("weight")
    )


def schedule_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_ratio: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``positions`` per row.

    Sizes are word counts. The budget is ``budget_ratio`` times the corpus size and is split across
    sources by ``weights``. Each ``target`` is capped at ``max_epochs`` times the source size, and
    any excess is redistributed to the other sources. Documents are never split, so a source misses
    its target by less than one document. ``positions`` lists the document's 1-based positions in
    the mix, and ``taken`` is its size times the number of positions.

    Null is a valid source, and sources without a positive weight are not scheduled. Null or blank
    texts have size 0 and are not scheduled. Each row is a separate document, even if its id is null
    or duplicated. Ties are broken by id, and the result depends on the seed but not on
    partitioning. Texts are never truncated, empty input gives empty output, and other columns are
    ignored regardless of name.
    """
    word_count = regexp_count(coalesce("text", lit("")), lit(_WORD_PATTERN)).cast(
        "long"
    )
    doc_sizes = docs.select(
        "doc_id", _source_key().alias("queue"), word_count.alias("size")
    )
    doc_sizes = stage_as_parquet(
        doc_sizes.withColumn("row", monotonically_increasing_id()), "document-sizes"
    )
    budget = budget_ratio * (doc_sizes.agg(F.sum("size")).first()[0] or 0)
    targets = _allocate_source_targets(doc_sizes, weights, budget, max_epochs)

    epoch = explode(sequence(lit(1), lit(max_epochs))).alias("epoch")
    queued = skew_join(doc_sizes, targets, "queue").select("*", epoch).drop("n")
    queued = queued.withColumn("draw", xxhash64(lit(seed), "epoch", "doc_id"))
    sort_keys = ["epoch", "draw", "doc_id", "size", "row"]
    queued = SortedSlices.of(queued, ["queue"], sort_keys).running_totals("size")

    is_eligible = (col("size") > 0) & (col("target") > 0)
    with_finish_times = queued.withColumns(
        {
            "finish": when(is_eligible, col("size_so_far") / col("target")),
            "words": when(is_eligible, col("size")).otherwise(0),
            "documents": is_eligible.cast("long"),
        }
    ).drop("size_so_far", "size_total", "draw")
    merged = SortedSlices.of(with_finish_times, [], ["finish", "queue", "row", "epoch"])
    merged = merged.running_totals("words", "documents")
    position = when(
        is_eligible & (col("words_so_far") <= budget), col("documents_so_far")
    )
    columns = "doc_id", "size", "source_size", "target"
    schedule = merged.groupBy("row", *columns).agg(
        array_sort(collect_list(position)).alias("positions")
    )
    scheduled_words = col("size") * size("positions")
    return schedule.select(*columns, scheduled_words.alias("taken"), "positions")


def apply_mix_schedule(docs: DataFrame, schedule: DataFrame) -> DataFrame:
    """Return one row per scheduled occurrence of each document, with its ``position``.

    Sort by ``position`` to read the mix in order; any existing column of that name is replaced.
    The join key is ``doc_id``, so rows with a null id are dropped and rows that share an id are
    deduplicated.
    """
    positions = schedule.select("doc_id", explode("positions").alias("position"))
    positions = stage_as_parquet(positions.where("doc_id IS NOT NULL"), "mix-positions")
    docs = docs.drop("position")
    if not docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        docs = docs.dropDuplicates(["doc_id"])
    return docs.join(broadcast_if_small(positions), "doc_id")


def _source_key() -> Column:
    """Return a non-null join key for the source."""
    return coalesce(concat(lit(":"), col("source")), lit(""))


def _allocate_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by water-filling: each source gets ``level * weight``, up to capacity.

    With sources ordered by saturation level, assuming that only the first k are saturated gives a
    lower bound on the level. The bound is exact for one k, so the level is the maximum over all k.
    """
    sources = doc_sizes.groupBy("queue").agg(
        F.sum("size").alias("source_size"), count("*").alias("n")
    )
    weights = weights.where((col("weight") > 0) & ~isnan("weight"))
    weights = weights.groupBy(_source_key().alias("queue")).agg(
        F.max("weight").alias("weight")
    )
    sources = sources.join(weights, "queue", "left")
    sources = checkpoint(
        sources.withColumn("room", col("source_size") * float(max_epochs))
    )
    weighted = sources.dropna(subset=["weight"])
    saturation_levels = weighted.withColumn("full_at", col("room") / col("weight"))
    # Sort descending so that each running total covers the unsaturated sources.
    totals = SortedSlices.of(saturation_levels, [], [descending("full_at"), "queue"])
    totals = totals.running_totals("room", "weight")
    remaining_budget = budget - (col("room_total") - col("room_so_far"))
    level = totals.agg(F.max(remaining_budget / col("weight_so_far"))).first()[0] or 0.0
    target = least("room", coalesce("weight", lit(0.0)) * level)
    return sources.select("queue", "source_size", "n", target.alias("target"))
