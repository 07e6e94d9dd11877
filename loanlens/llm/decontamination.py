"""Benchmark decontamination using greedy string tiling (Wise, 1993).

A seed is an n-gram of ``min_match`` words. Documents are scanned once against a Bloom filter of the
benchmark's seeds, and only the spans covered by matching seeds are retained. Joining on the seeds
yields candidate pairs of a document and a benchmark item. Each pair is then tiled: the longest
common word sequences are marked first, no word is used twice, and order is ignored, so a passage
with reordered sentences gets the same coverage as a verbatim copy.
"""

import logging
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from loanlens.llm.common.bloom import BloomFilter, build_bloom_filter
from loanlens.llm.common.joins import anti_join
from loanlens.llm.common.words import (
    Words,
    to_list_array,
    to_byte_buffer,
    apply_text_udf,
    split_normalized_words,
    window_hashes,
)
from loanlens.operators.joins import skew_join, fits_broadcast, lookup
from loanlens.sources.storage import stage_as_parquet

log = logging.getLogger(__name__)

MIN_MATCH = 5
MIN_COVERAGE = 0.5
MIN_ITEM_WORDS = 3

# Scripts written without spaces between words, and the Unicode ranges of their punctuation.
_UNSPACED_LETTER = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)
_WIDE_PUNCTUATION = (
    "[\u3000-\u3004\u3008-\u3020\u30fb\uff01-\uff0f\uff1a-\uff20\uff5b-\uff65]"
)

_HASH_MODULUS = (1 << 61) - 1
_HASH_BASE = 1_000_003
_TILES_SCHEMA = "array<struct<doc_word: int, item_word: int, n_words: int>>"


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
    min_item_words: int = MIN_ITEM_WORDS,
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``coverage`` and ``tiles`` for each leaked benchmark item.

    A document leaks an item if tiles of at least ``min_match`` words cover ``min_coverage`` of the
    item's words, or if it contains a shorter item in full. Words are lowercased alphanumeric runs,
    or single characters in scripts without spaces. Tile positions are 0-based word indices. Ties
    between equally long matches are broken by position in the item, then in the document.

    Texts are never truncated. Rows with a null text or id are ignored. Items with fewer than
    ``min_item_words`` words could match by chance, so they are skipped and their count is logged.
    Duplicate rows count once, empty input returns no rows, and all other columns of either table
    are ignored regardless of their names.
    """
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be positive and min_coverage above 0 and at most 1"
        )
    items_df = _prepare_benchmark_items(benchmark, min_match)
    counts_by_width = dict(
        items_df.groupBy(least(size("words"), lit(min_match))).count().collect()
    )
    widths = sorted(
        width
        for width in counts_by_width
        if width >= max(min(min_item_words, min_match), 1)
    )
    if n_skipped := sum(
        n for width, n in counts_by_width.items() if width not in widths
    ):
        log.warning("%d benchmark items are too short to be looked for", n_skipped)
    widths = widths or [min_match]
    items_df = items_df.where(size("words") >= widths[0])
    seeds_df = items_df.select("item", posexplode("seeds").alias("place", "seed"))
    spans_df = _extract_candidate_spans(
        docs, build_bloom_filter(seeds_df.select("seed")), widths
    )
    pairs_df = _find_candidate_pairs(
        spans_df, _prune_common_seeds(items_df, seeds_df, min_match, min_coverage)
    )
    pairs_df = pairs_df.join(spans_df.drop("seeds"), "stretch")
    items_df = items_df.select("item", "item_id", col("words").alias("item_words"))
    pairs_df = lookup(pairs_df, items_df, ["item"], small=fits_broadcast(items_df))
    pairs_df = pairs_df.withColumn("item_size", size("item_words"))
    tiled_df = _tile_pairs(pairs_df, ["doc_id", "item_id", "item_size"], min_match)
    n_covered = aggregate("tiles", lit(0), lambda acc, tile: acc + tile.n_words)
    leaks_df = tiled_df.select(
        "doc_id", "item_id", (n_covered / col("item_size")).alias("coverage"), "tiles"
    )
    return leaks_df.where(col("coverage") >= min_coverage).distinct()


def flag_contaminated(docs: DataFrame, leaks_df: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and ``n_items`` (the leaked item count) for every row.

    ``item_id``, ``coverage`` and ``tiles`` describe the item with the highest coverage, with ties
    broken by smallest id. They are null for clean documents.
    """
    top_leak = F.min(struct(-col("coverage"), "item_id", "coverage", "tiles"))
    summary_df = leaks_df.groupBy("doc_id").agg(
        count("*").alias("n_items"), top_leak.alias("worst")
    )
    flagged_df = docs.select("doc_id").join(summary_df, "doc_id", "left")
    return flagged_df.select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "worst.item_id",
        "worst.coverage",
        "worst.tiles",
    )


def drop_contaminated(docs: DataFrame, leaks_df: DataFrame) -> DataFrame:
    """Remove the documents that leak a benchmark item, preserving all columns."""
    return anti_join(
        docs,
        stage_as_parquet(leaks_df.select("doc_id").distinct(), "leaking"),
        docs["doc_id"],
    )


def greedy_tiles(
    pattern: Sequence[int], text: Sequence[int], min_match: int
) -> list[tuple[int, int, int]]:
    """Return (pattern start, text start, length) tiles by Running Karp-Rabin greedy string tiling.

    Each pass uses rolling hashes to find all unmarked matches of at least ``search_length`` words
    and marks the longest. If there are none, the search length is halved, down to ``min_match``.
    """
    pattern = list(pattern)
    text = list(text)
    tiles = []
    search_length = max(min(len(pattern), len(text)), min_match)
    while True:
        matches = _find_maximal_matches(pattern, text, search_length)
        if not matches:
            if search_length == min_match:
                return sorted(tiles)
            search_length = max(search_length // 2, min_match)
            continue
        search_length = max(length for _, _, length in matches)
        for p, t, length in matches:
            # Existing tiles are at least as long as this match, so any overlap covers an endpoint.
            endpoints = (
                pattern[p],
                pattern[p + length - 1],
                text[t],
                text[t + length - 1],
            )
            if length == search_length and None not in endpoints:
                pattern[p : p + length] = text[t : t + length] = [None] * length
                tiles.append((p, t, length))


def _find_maximal_matches(
    pattern: list, text: list, search_length: int
) -> list[tuple[int, int, int]]:
    """Find matches of at least ``search_length`` unmarked words that cannot be extended."""
    starts_by_hash = defaultdict(lambda: defaultdict(list))
    for t, fingerprint in _rolling_hashes(text, search_length):
        starts_by_hash[fingerprint][text[t - 1] if t else None].append(t)
    matches = []
    word_to_id = {
        word: word_id for word_id, word in enumerate(pattern) if word is not None
    }
    pattern_ids = np.array([word_to_id.get(word, -1) for word in pattern], np.int32)
    text_ids = np.array([word_to_id.get(word, -2) for word in text], np.int32)
    for p, fingerprint in _rolling_hashes(pattern, search_length):
        prev_word = pattern[p - 1] if p else None
        starts_by_prev_word = starts_by_hash.get(fingerprint, {}).items()
        candidate_starts = [
            starts
            for word, starts in starts_by_prev_word
            if word is None or word != prev_word
        ]
        for t in sorted(t for starts in candidate_starts for t in starts):
            max_length = min(len(pattern_ids) - p, len(text_ids) - t)
            is_mismatch = (
                pattern_ids[p : p + max_length] != text_ids[t : t + max_length]
            )
            first_mismatch = int(is_mismatch.argmax())
            length = first_mismatch if is_mismatch[first_mismatch] else max_length
            if length >= search_length:
                matches.append((p, t, length))
    return matches


def _rolling_hashes(words: list, width: int) -> Iterator[tuple[int, int]]:
    """Yield the start index and hash of every window of ``width`` unmarked words."""
    outgoing_weight = pow(_HASH_BASE, width, _HASH_MODULUS)
    fingerprint = 0
    run_length = 0
    for position, word in enumerate(words):
        if word is None:
            fingerprint = run_length = 0
            continue
        fingerprint = fingerprint * _HASH_BASE + word
        run_length = run_length + 1
        if run_length > width:
            fingerprint -= words[position - width] * outgoing_weight
        fingerprint %= _HASH_MODULUS
        if run_length >= width:
            yield position - width + 1, fingerprint


def _tile_pairs(
    pairs_df: DataFrame, passthrough_cols: list[str], min_match: int
) -> DataFrame:
    """Return ``passthrough_cols`` and the computed ``tiles`` for each candidate pair."""
    input_cols = ["item_words", "words", "places"]
    schema = pairs_df.select(passthrough_cols).schema
    schema = StructType([*schema, *StructType.fromDDL(f"tiles {_TILES_SCHEMA}")])
    tiles_type = to_arrow_type(schema["tiles"].dataType)

    def tile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*batch.select(input_cols).columns)
            tiles = [
                _tile_item(*(cell.values.to_numpy() for cell in row), min_match)
                for row in rows
            ]
            yield batch.select(passthrough_cols).append_column(
                "tiles", pa.array(tiles, tiles_type)
            )

    return pairs_df.select(*passthrough_cols, *input_cols).mapInArrow(
        tile_batches, schema
    )


def _tile_item(
    item_words: np.ndarray, doc_words: np.ndarray, positions: np.ndarray, min_match: int
) -> list[tuple]:
    """Tile an item against a document's candidate spans, with a ``None`` sentinel for each gap."""
    in_item = np.isin(doc_words, item_words)
    doc_words, positions = doc_words[in_item], positions[in_item]
    gaps = np.flatnonzero(np.diff(positions) > 1) + 1
    text, positions = np.insert(doc_words.astype(object), gaps, None), np.insert(
        positions, gaps, -1
    )
    tiles = greedy_tiles(
        item_words.tolist(), text.tolist(), min(min_match, len(item_words))
    )
    return [(int(positions[t]), p, length) for p, t, length in tiles]


def _split_words(texts: pa.Array) -> Words:
    # Skip the regexes when possible: they only match characters with a UTF-8 lead byte >= 0xE0.
    if to_byte_buffer(texts)[0].max() >= 0xE0:
        texts = pc.replace_substring_regex(texts, _WIDE_PUNCTUATION, " ")
        texts = pc.replace_substring_regex(texts, _UNSPACED_LETTER, r" \0 ")
    return split_normalized_words(texts)


def _prepare_benchmark_items(benchmark: DataFrame, min_match: int) -> DataFrame:
    """Return the word hashes and seeds of each distinct item, with a surrogate key ``item``."""

    def extract_words_and_seeds(texts: pa.Array) -> dict:
        words = _split_words(texts)
        hashes = words.hashes()
        hashes_by_item = np.split(hashes, words.offsets[1:-1])
        seeds = [
            window_hashes(item_hashes, min(max(len(item_hashes), 1), min_match))
            for item_hashes in hashes_by_item
        ]
        n_seeds = np.array([len(item_seeds) for item_seeds in seeds])
        return {
            "words": to_list_array(hashes, words.counts),
            "seeds": to_list_array(np.concatenate(seeds), n_seeds),
        }

    distinct_df = benchmark.select("item_id", "text").dropna().distinct()
    items_df = distinct_df.select(
        "item_id",
        apply_text_udf(
            extract_words_and_seeds, "words array<long>, seeds array<long>"
        ).alias("split"),
    )
    keyed_df = items_df.select(
        monotonically_increasing_id().alias("item"), "item_id", "split.*"
    )
    return stage_as_parquet(keyed_df, "benchmark-items")


def _extract_candidate_spans(
    docs: DataFrame, seed_filter: BloomFilter, widths: Sequence[int]
) -> DataFrame:
    """Return the seeds that pass the Bloom filter, the words they cover and the word positions.

    The result has one row for each document with at least one such seed.
    """

    def scan_texts(texts: pa.Array) -> dict:
        words = _split_words(texts)
        hashes = words.hashes()
        text_indices = words.owners()
        matches = []
        for width in widths:
            ngram_hashes, starts = window_hashes(hashes, width), words.window_starts(
                width
            )
            starts = starts[seed_filter.admits(ngram_hashes[starts])]
            matches.append(
                (
                    starts,
                    ngram_hashes[starts],
                    (starts[:, None] + np.arange(width)).ravel(),
                )
            )
        starts, matched_seeds, covered = map(np.concatenate, zip(*matches))
        covered = np.unique(covered)
        n_seeds, n_words = (
            np.bincount(text_indices[x], minlength=len(texts))
            for x in (starts, covered)
        )
        return {
            "seeds": to_list_array(matched_seeds[np.argsort(starts)], n_seeds),
            "words": to_list_array(hashes[covered], n_words),
            "places": to_list_array(
                covered - words.offsets[text_indices[covered]], n_words
            ),
        }

    schema_ddl = "seeds array<long>, words array<long>, places array<int>"
    scanned_df = docs.where("doc_id IS NOT NULL").select(
        "doc_id", apply_text_udf(scan_texts, schema_ddl).alias("x")
    )
    keyed_df = scanned_df.select(
        monotonically_increasing_id().alias("stretch"), "doc_id", "x.*"
    )
    return stage_as_parquet(keyed_df.where(size("seeds") > 0), "seed-stretches")


def _prune_common_seeds(
    items_df: DataFrame, seeds_df: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Return ``seed`` and ``item`` pairs, excluding each item's most frequent seeds.

    The pruned seeds together cover less than ``min_coverage``, so any leak must match a remaining
    seed. This stops shared boilerplate, such as a question prefix, from pairing a document with
    every item that contains it.
    """
    counts_df = stage_as_parquet(
        seeds_df.groupBy("seed").agg(count("*").alias("n")), "seed-counts"
    )
    ranked = skew_join(seeds_df, counts_df, "seed").groupBy("item")
    ranked = ranked.agg(
        sort_array(collect_list(struct(-col("n"), "place"))).alias("rank")
    )
    ranked = ranked.join(items_df.select("item", "seeds"), "item")

    def prune_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            retained_seeds = []
            for order, item_seeds in zip(batch["order"], batch["seeds"]):
                order, item_seeds = (
                    order.values.to_numpy(),
                    item_seeds.values.to_numpy(),
                )
                retained_seeds.append(
                    np.unique(
                        item_seeds[
                            order[
                                _count_prunable_seeds(order, min_match, min_coverage) :
                            ]
                        ]
                    )
                )
            item_keys = np.repeat(
                batch["item"].to_numpy(),
                [len(item_seeds) for item_seeds in retained_seeds],
            )
            yield pa.record_batch(
                {"seed": np.concatenate(retained_seeds), "item": item_keys}
            )

    ordered_df = ranked.select("item", "seeds", col("rank.place").alias("order"))
    return stage_as_parquet(
        ordered_df.mapInArrow(prune_batches, "seed long, item long"), "telling-seeds"
    )


def _count_prunable_seeds(
    positions: np.ndarray, min_match: int, min_coverage: float
) -> int:
    """Count the leading seeds in ``positions`` that together cover less than ``min_coverage``."""
    first_seed_rank = np.full(len(positions) + min_match - 1, len(positions))
    for shift in range(min_match):
        first_seed_rank[positions + shift] = np.minimum(
            first_seed_rank[positions + shift], range(len(positions))
        )
    coverage = np.cumsum(np.bincount(first_seed_rank, minlength=len(positions))) / len(
        first_seed_rank
    )
    return int(np.count_nonzero(coverage < min_coverage))


def _find_candidate_pairs(spans_df: DataFrame, seeds_df: DataFrame) -> DataFrame:
    """Return the distinct ``stretch`` and ``item`` pairs that share a seed."""
    doc_seeds_df = spans_df.select(
        "stretch", explode(array_distinct("seeds")).alias("seed")
    )
    joined_df = lookup(doc_seeds_df, seeds_df, ["seed"], small=fits_broadcast(seeds_df))
    return joined_df.where("item IS NOT NULL").select("stretch", "item").distinct()
