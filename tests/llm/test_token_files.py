"""Tests for token files: Huffman coding, the tokenizer fast path and the Spark round trip."""

import os
import struct
import zlib
from collections import Counter
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loanlens.llm import jobs
from loanlens.llm.common import tokenizing
from loanlens.llm.common.huffman import CanonicalCode, code_lengths
from loanlens.llm.token_files import TokenFileLayout, TokenFiles, write_token_files
from tests.llm.made_up import make_edge_case_rows, generate_text

FRAGMENTS = [
    *" \n\t\r.,!?'sa1é中😀\xa0\u2028\u3000\x1c\x85\x00",
    *("  ", "\n\n", "'ll", "<|endoftext|>"),
]


def tokenizer_path(name: str = jobs.TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(
    texts, tokenizer_name: str = jobs.TOKENIZER, eos_id: int = 0
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    return [
        [*tokenizer.encode(x or "", add_special_tokens=False).ids, eos_id]
        for x in texts
    ]


@given(st.lists(st.integers(0, 200), min_size=1, max_size=6), st.integers(3, 4))
@settings(deadline=None, max_examples=60, database=None)
def test_length_limited_prefix_code_is_optimal(counts, max_bits):
    lengths = code_lengths(np.array(counts), max_bits).tolist()
    nonzero_counts = [n for n in counts if n]
    candidates = product(range(1, max_bits + 1), repeat=len(nonzero_counts))
    min_cost = min(
        np.dot(nonzero_counts, candidate)
        for candidate in candidates
        if sum(2.0**-n for n in candidate) <= 1
    )
    assert np.dot(counts, lengths) == min_cost
    assert max(lengths) <= max_bits and sum(2.0**-n for n in lengths if n) <= 1


def test_codes_are_canonical_and_written_msb_first():
    code = CanonicalCode(np.array([2, 1, 0, 3, 3], np.uint8))
    payload, checkpoints = code.encode(np.array([1, 0, 3, 4, 1]), stride=2)
    assert payload == bytes([0b0_10_110_11, 0b1_0_000000])
    assert checkpoints.tolist() == [0, 3, 9]
    with pytest.raises(ValueError, match="symbol 2 has no code"):
        code.encode(np.array([2]), stride=2)
    with pytest.raises(ValueError, match="5 symbols"):
        code_lengths(np.ones(5, np.int64), 2)


@pytest.mark.parametrize("n_symbols, max_bits", [(1, 1), (2, 1), (40, 6), (40, 24)])
def test_decodes_from_any_checkpoint(n_symbols, max_bits):
    code = CanonicalCode(code_lengths(2 ** np.arange(n_symbols), max_bits))
    assert code.lengths.max() == max_bits
    symbols = np.random.default_rng(0).integers(n_symbols, size=500)
    payload, checkpoints = code.encode(symbols, stride=7)
    for i in range(len(checkpoints)):
        expected = symbols[7 * i :]
        assert (
            code.decode(payload, checkpoints[i:], 7, len(expected)).tolist()
            == expected.tolist()
        )


def test_chunked_tokenization_matches_full_text_tokenization(monkeypatch):
    monkeypatch.setattr(tokenizing, "MEMORY_BYTES", 20_000)
    rng = np.random.default_rng(1)
    fragment_indices = (
        rng.integers(len(FRAGMENTS), size=rng.integers(12)) for _ in range(20_000)
    )
    texts = ["".join(FRAGMENTS[i] for i in indices) for indices in fragment_indices]
    encoder = tokenizing.TextEncoder(Path(tokenizer_path()).read_text(encoding="utf-8"))
    actual = []
    for start in range(0, len(texts), 100):
        batch_ids, counts = encoder.encode(pa.array(texts)[start : start + 100])
        actual += [
            [*ids.tolist(), 0] for ids in np.split(batch_ids, np.cumsum(counts)[:-1])
        ]
    assert actual == reference_token_ids(texts)


def test_token_file_index_matches_reference_tokenizer(spark, corpus):
    docs = pq.read_table(f"{corpus}/documents.parquet").sort_by("doc_id").to_pydict()
    token_ids = reference_token_ids(docs["text"])
    checksums = (zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)) for ids in token_ids)
    expected = zip(
        docs["doc_id"],
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        checksums,
    )
    index_df = jobs.token_file_index(spark, corpus)
    assert index_df.dtypes == [
        (x, "bigint") for x in ("doc_id", "start", "n_tokens", "ids_crc32")
    ]
    assert sorted(map(tuple, index_df.collect())) == list(expected)


def test_edge_case_rows_round_trip_in_order_across_shards(
    spark, documents, tmp_path, as_if_large
):
    rows = [
        *make_edge_case_rows(),
        *((100 - n, generate_text(n, n)) for n in range(60)),
        *[(8, generate_text(400, 8))] * 200,
    ]
    rows.append((8, "The same id, another text"))
    layout = TokenFileLayout(
        max_bits=13, stride=16, block_tokens=500, shard_tokens=200_000
    )
    write_token_files(documents(rows), str(tmp_path), tokenizer_path(), layout=layout)

    files = TokenFiles.open(spark, str(tmp_path))
    actual = files.documents().orderBy("start").collect()
    expected = zip(
        (row[0] for row in rows),
        map(tuple, reference_token_ids(row[1] for row in rows)),
    )
    assert Counter((row.doc_id, tuple(row.ids)) for row in actual) == Counter(expected)
    expected_order = [*sorted(row[0] for row in rows if row[0] is not None), None]
    assert [row.doc_id for row in actual] == expected_order
    assert [row.start for row in actual] == [
        0,
        *accumulate(len(row.ids) for row in actual[:-1]),
    ]

    shards = [pq.read_table(path) for path in sorted(tmp_path.glob("blocks/*.parquet"))]
    shard_doc_ids = [sum(shard["doc_ids"].to_pylist(), []) for shard in shards]
    assert (
        sum(shard_doc_ids, []) == expected_order
        and sum(8 in ids for ids in shard_doc_ids) > 1
    )
    assert files.code.lengths.max() == 13

    stream = [token for row in actual for token in row.ids]
    for start, end in ((len(stream) - 3001, len(stream) + 5), (1003, 1004), (9, 9)):
        chunks = files.window(start, end).orderBy("start").collect()
        assert [token for chunk in chunks for token in chunk.ids] == stream[start:end]


def test_supports_alternate_tokenizer_and_eos_id_above_uint16(documents, tmp_path):
    texts = ["Some  Text.\nMore", None]
    tokenizer_name = "word_bpe_49k.json"
    docs = documents(list(enumerate(texts)))
    files = write_token_files(
        docs, str(tmp_path), tokenizer_path(tokenizer_name), end_id=70_000
    )
    actual = [row.ids for row in files.documents().orderBy("start").collect()]
    assert actual == reference_token_ids(texts, tokenizer_name, 70_000)


def test_empty_input_writes_valid_output_and_rejects_overwrite(
    spark, documents, tmp_path
):
    with pytest.raises(FileNotFoundError):
        TokenFiles.open(spark, str(tmp_path))
    files = write_token_files(documents([]), str(tmp_path), tokenizer_path())
    assert files.documents().collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(documents([]), str(tmp_path), tokenizer_path())
