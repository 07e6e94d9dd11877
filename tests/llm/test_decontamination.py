"""Tests for benchmark decontamination, checked against brute-force greedy string tiling."""

import random
import re

from hypothesis import given
from hypothesis import strategies as st

from loanlens.llm import jobs
from loanlens.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
    greedy_tiles,
)
from loanlens.sources.frames import create_local_df
from tests.llm.made_up import make_edge_case_rows, generate_text, words

BENCHMARK_SCHEMA = "item_id long, text string"


def brute_force_tiles(
    pattern: list, text: list, min_match: int
) -> list[tuple[int, int, int]]:
    pattern = list(pattern)
    text = list(text)
    tiles = []
    while True:
        best = (0, 0, 0)
        for p in range(len(pattern)):
            for t in range(len(text)):
                n = 0
                for pattern_token, text_token in zip(pattern[p:], text[t:]):
                    if pattern_token is None or pattern_token != text_token:
                        break
                    n += 1
                best = (p, t, n) if n > best[2] else best
        p, t, n = best
        if n < min_match:
            return sorted(tiles)
        pattern[p : p + n] = text[t : t + n] = [None] * n
        tiles.append(best)


sequences = st.lists(st.integers(-1, 1), max_size=30)


@given(sequences, sequences, st.integers(1, 4))
def test_greedy_tiles_matches_brute_force(pattern, text, min_match):
    assert greedy_tiles(pattern, text, min_match) == brute_force_tiles(
        pattern, text, min_match
    )


def test_find_leaks_matches_brute_force(spark, documents, as_if_large):
    rng = random.Random(4)
    items = {i: [*words(7, 0), *words(rng.randrange(3, 20), i)] for i in range(1, 9)}
    texts = {}
    for doc_id in range(60):
        fragments = [words(rng.randrange(4), 100 + doc_id)]
        for item in rng.choices(list(items.values()), k=2) * 2:
            start = rng.randrange(len(item))
            fragments.append(item[start : start + rng.randrange(2, 12)])
        texts[doc_id] = [
            word
            for fragment in rng.sample(fragments, len(fragments))
            for word in fragment
        ]
    expected = {}
    for doc_id, text in texts.items():
        for item_id, item in items.items():
            tiles = brute_force_tiles(item, text, 3)
            if 2 * sum(n for _, _, n in tiles) >= len(item):
                expected[doc_id, item_id] = [(t, p, n) for p, t, n in tiles]
    benchmark_df = create_local_df(
        spark, [(i, " ".join(item)) for i, item in items.items()], BENCHMARK_SCHEMA
    )
    docs_df = documents([(doc_id, " ".join(text)) for doc_id, text in texts.items()])
    leaks = find_leaks(docs_df, benchmark_df, min_match=3).collect()
    assert len(expected) > 20
    assert {
        (row.doc_id, row.item_id): list(map(tuple, row.tiles)) for row in leaks
    } == expected


def test_corpus_job_flags_documents_containing_a_benchmark_item(spark, corpus, table):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [normalize(row.text) for row in table("benchmark").collect()]
    texts = {row.doc_id: normalize(row.text) for row in table("documents").collect()}
    expected_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    rows = jobs.benchmark_contamination(spark, corpus).collect()
    assert len(rows) == len(texts) and expected_ids
    assert {row.doc_id for row in rows if row.coverage == 1} == expected_ids
    assert sum(row.contaminated for row in rows) <= len(expected_ids) + 2


def test_reordered_passages_and_edge_case_rows(spark, documents):
    first = generate_text(8, 41)
    second = generate_text(8, 42)
    third = generate_text(8, 43)
    item = f"{first}. {second}? {third}."
    items = [(2, item), (1, item), (1, item), (3, None), (4, "")]
    items += [(5, "12 345"), (None, generate_text(30, 7))]
    docs_df = documents(
        [
            *make_edge_case_rows(),
            (10, f"{third.upper()}! Then: “{first}”, and\n{second}"),
            (11, f"{generate_text(90_000, 1)} {item}"),
            (11, f"{generate_text(90_000, 1)} {item}"),
            (12, f"{first} {first} {first}"),
            (None, item),
        ]
    )
    leaks_df = find_leaks(docs_df, create_local_df(spark, items, BENCHMARK_SCHEMA))
    rows = flag_contaminated(docs_df, leaks_df).collect()
    assert len(rows) == 14
    flagged = [row for row in rows if row.contaminated]
    assert {row.doc_id: (row.n_items, row.item_id, row.tiles) for row in flagged} == {
        10: (2, 1, [(9, 0, 8), (18, 8, 8), (0, 16, 8)]),
        11: (2, 1, [(90_000, 0, 24)]),
    }
    clean_df = drop_contaminated(docs_df, leaks_df)
    assert clean_df.columns == docs_df.columns and clean_df.count() == 11


def test_repeated_token_is_tiled_from_earliest_position():
    assert greedy_tiles([7] * 2000, [7] * 40_000, 5) == [(0, 0, 2000)]
    assert greedy_tiles([7] * 999 + [8] + [7] * 9, [7] * 20_000, 5) == [
        (0, 0, 999),
        (1000, 999, 9),
    ]


def test_unsegmented_scripts_and_short_items(spark, documents, caplog):
    # A synthetic three-sentence question in Chinese, which has no spaces between words.
    sentences = [
        "小船每小时行驶十二公里。",
        "河流全长六十公里，",
        "请问需要几个小时才能到达？",
    ]
    items = [
        (1, "".join(sentences)),
        (2, "Name three primes."),
        (3, "Yes"),
        (4, generate_text(9, 4)),
    ]
    colliding_cols = "1 AS item", "2 AS words", "3 AS doc_id"
    benchmark_df = create_local_df(spark, items, BENCHMARK_SCHEMA).selectExpr(
        "*", *colliding_cols
    )
    texts = [
        f"今天的作业：{''.join(sentences)}明天交。",
        "然后".join(reversed(sentences)),
        "小船在河流里，需要几个人？",
        f"Yes, so: name three PRIMES! {generate_text(9, 4)}",
        "Name three other primes. Yes",
    ]
    leaks = find_leaks(documents(list(enumerate(texts))), benchmark_df).collect()
    actual = {
        (row.doc_id, row.item_id): (row.coverage, len(row.tiles)) for row in leaks
    }
    assert actual == {(0, 1): (1, 1), (1, 1): (1, 3), (3, 2): (1, 1), (3, 4): (1, 1)}
    assert "1 benchmark items are too short" in caplog.text


def test_empty_input(spark, documents):
    rows = [(1, generate_text(9, 1))]
    assert find_leaks(
        documents(rows), create_local_df(spark, [], BENCHMARK_SCHEMA)
    ).isEmpty()
    assert find_leaks(
        documents([]), create_local_df(spark, rows, BENCHMARK_SCHEMA)
    ).isEmpty()
