"""Test keyed table correctness, and that small batches need little I/O on a large table."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit, pmod, xxhash64

from loanlens.operators.deliveries import upsert_deliveries, build_versions_schema
from loanlens.sources import keyed, storage
from loanlens.sources.frames import create_local_df
from loanlens.sources.keyed import KeyedTable
from loanlens.sources.tables import read_table
from loanlens.streaming.counters import IncrementalTotals
from tests.comparing import count_scanned_rows
from tests.made_up import INF, NAN

LARGE_ROW_COUNT = 10_000_000


@pytest.fixture
def every_run_is_large(monkeypatch):
    monkeypatch.setattr(keyed, "SCAN_BYTES", 0)


def test_keyed_table_preserves_upserts_across_compactions(spark, tmp_path):
    rng = random.Random(9)
    expected = {}
    schema = "k int, v int"
    table = KeyedTable(spark, str(tmp_path), schema, ["k"], merge_runs=3)
    assert table.read().isEmpty()
    for version in range(8):
        changes = {
            rng.choice([None, *range(8)]): rng.choice([None, version]) for _ in range(4)
        }
        table.upsert(create_local_df(spark, changes.items(), schema), version)
        table.upsert(create_local_df(spark, [(99, 99)], schema), version)
        expected |= changes
        rows = table.read().collect()
        assert dict(rows) == expected and len(rows) == len(expected)
    assert [run[:2] for run in table.runs()] == [(0, 6), (7, 7)]
    live_files = {*table.read().inputFiles()}
    assert len(table.superseded_folders()) == 8
    assert not any(
        f"{folder}/" in file
        for folder in table.superseded_folders()
        for file in live_files
    )

    # Remove the _SUCCESS marker to simulate an interrupted write of the compacted run.
    (tmp_path / "merged/0-6/_SUCCESS").unlink()
    assert dict(table.read().collect()) == expected and len(table.runs()) == 4


def test_lookup_returns_same_rows_with_page_pruning_file_pruning_or_full_scan(
    spark, tmp_path, monkeypatch, as_if_large, every_run_is_large
):
    table = KeyedTable(spark, str(tmp_path), "k long, part long, v long", ["k", "part"])
    table.upsert(
        spark.range(900).selectExpr("IF(id < 400, 7, id) k", "id part", "0L v"), 0
    )
    table.upsert(
        spark.range(398, 402).selectExpr("IF(id < 400, 7, id) k", "id part", "1L v"), 1
    )
    keys_df = create_local_df(
        spark, [(7,), (7,), (None,), (401,), (899,), (-(2**63),)], "wanted long"
    )
    expected = [(7, part, int(part > 397)) for part in range(400)] + [
        (401, 401, 1),
        (899, 899, 0),
    ]
    assert sorted(map(tuple, table.lookup(keys_df).collect())) == expected
    assert table.lookup(keys_df.limit(0)).isEmpty()
    assert len(table.rows_near(table.runs()[0], np.array([899])).inputFiles()) == 1
    for threshold_name in ("PAGE_KEYS", "FILE_KEYS"):
        monkeypatch.setattr(keyed, threshold_name, 2)
        assert sorted(map(tuple, table.lookup(keys_df).collect())) == expected


def test_small_upsert_of_scattered_keys_has_low_read_and_write_amplification(
    spark, book, tmp_path, monkeypatch, every_run_is_large
):
    deliveries_df = read_table(spark, book, "loan_deliveries")
    hashed_id = pmod(xxhash64("loan_id"), lit(LARGE_ROW_COUNT))
    batch_df = (
        deliveries_df.orderBy("delivery_id")
        .limit(1000)
        .withColumn("loan_id", hashed_id)
    )
    loan_ids = np.unique(batch_df.select("loan_id").toArrow()[0])
    assert len(np.unique(loan_ids * 100 // LARGE_ROW_COUNT)) > 50

    schema = build_versions_schema(["industry"], remember=["industry"])
    table = KeyedTable(spark, str(tmp_path), schema, ["loan_id"], merge_runs=3)
    initial_df = spark.range(LARGE_ROW_COUNT).selectExpr(
        "id AS loan_id", "'booked' AS industry"
    )
    null_columns = dict.fromkeys(schema.names[2:], lit(None))
    table.upsert(initial_df.withColumns(null_columns).to(schema), 0)

    scanned_row_counts = []
    original_rows_near = KeyedTable.rows_near

    def spy_rows_near(*args):
        scanned_row_counts.append(count_scanned_rows(original_rows_near(*args)))
        return original_rows_near(*args)

    monkeypatch.setattr(KeyedTable, "rows_near", spy_rows_near)
    changes_df = upsert_deliveries(table, batch_df, 1)
    assert changes_df.where("previous.industry = 'booked'").count() == len(loan_ids)
    assert len(loan_ids) <= sum(scanned_row_counts) < LARGE_ROW_COUNT / 20

    for version in (2, 3):
        table.upsert(changes_df, version)
    base_run, compacted_run = table.runs()
    assert (base_run[:2], compacted_run[:2]) == ((0, 0), (1, 3))
    assert (
        storage.size(spark, compacted_run.folder)
        < storage.size(spark, base_run.folder) / 100
    )


def test_retracted_amounts_do_not_affect_incremental_totals(spark, tmp_path):
    totals = IncrementalTotals(spark, str(tmp_path), "who string")
    schema = "who string, sign int, amount double"
    retracted = [
        ("a", 1.7e308),
        ("a", -3e17),
        ("a", 1e-320),
        ("a", INF),
        (None, 5.0),
        ("gone", 1.0),
    ]
    retained = [
        ("a", 0.1),
        ("a", 0.2),
        ("a", 0.0),
        ("a", NAN),
        (None, None),
        ("tiny", 1.5e-200),
    ]
    totals.post(
        create_local_df(
            spark, [(key, 1, x) for key, x in retracted + retained], schema
        ),
        0,
    )
    for _ in range(2):
        totals.post(
            create_local_df(spark, [(key, -1, x) for key, x in retracted], schema), 1
        )
    assert {key: aggregates for key, *aggregates in totals.read().collect()} == {
        "a": [4, 3, pytest.approx(0.3, rel=1e-14)],
        None: [1, 0, None],
        "tiny": [1, 1, pytest.approx(1.5e-200, rel=1e-14, abs=0)],
    }


def test_lookup_above_key_limit_skips_collect(
    spark, tmp_path, monkeypatch, every_run_is_large
):
    monkeypatch.setattr(keyed, "FILE_KEYS", 10)
    table = KeyedTable(spark, str(tmp_path), "k bigint, v bigint", ["k"])
    table.upsert(spark.range(100).selectExpr("id AS k", "-id AS v"), 0)
    df_class = type(spark.range(0))
    collected_tables = []
    original_to_arrow = df_class.toArrow

    def spy_to_arrow(df):
        collected_tables.append(original_to_arrow(df))
        return collected_tables[-1]

    monkeypatch.setattr(df_class, "toArrow", spy_to_arrow)
    assert dict(table.lookup(spark.range(11)).collect()) == {k: -k for k in range(11)}
    assert not collected_tables
    assert dict(table.lookup(spark.range(10)).collect()) == {k: -k for k in range(10)}
    assert len(collected_tables[0]) == 10
