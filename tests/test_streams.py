"""Tests that stream output is unaffected by batch boundaries, arrival order, stops and restarts."""

import os

import pytest
from loanlens.plans.ingest import LoadedExports
from loanlens.plans.prediction import score_applications
from loanlens.schema import LOAN_DELIVERIES
from loanlens.sources.tables import read_table
from loanlens.streaming.applications import stream_score_applications
from loanlens.streaming.deliveries import (
    stream_borrower_interest,
    stream_industry_ranking,
    stream_merge_loans,
)
from loanlens.streaming.exports import stream_ingest_loan_files
from loanlens.streaming.feeds import InputStreams, TriggerConfig
from tests import made_up
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.files import stopping_at
from tests.made_up import HEADER, csv_line, make_delivery, loan

ONE_FILE_PER_TRIGGER = TriggerConfig(max_files=1)


def add_source_file(source_dir, table: str, file_index: int, rows: list[dict]) -> None:
    """Write rows to a new Parquet file in the table's source directory."""
    made_up.write_parquet_file(
        source_dir / f"{table}.parquet" / f"{file_index}.parquet", table, rows
    )


def test_updated_loan_is_retracted_from_previous_industry_and_borrower(spark, tmp_path):
    source = tmp_path / "in"
    versions = [
        make_delivery(1, 5, 10, industry="old", user_id=1, total_loan=-1e300),
        make_delivery(3, 5, 20, industry=None, user_id=2),
        make_delivery(4, 5, 15, industry="late", user_id=3),
    ]
    for i, version in enumerate(versions):
        add_source_file(source, "loan_deliveries", i, [version])
        os.utime(source / f"loan_deliveries.parquet/{i}.parquet", (1e9 + i,) * 2)
    ranking_df = stream_industry_ranking(
        spark, str(source), str(tmp_path / "a"), pace=ONE_FILE_PER_TRIGGER
    )
    assert list(map(tuple, ranking_df.collect())) == [(1, None, 1, 1.0)]
    totals_df = stream_borrower_interest(
        spark, str(source), str(tmp_path / "b"), pace=ONE_FILE_PER_TRIGGER
    )
    assert list(map(tuple, totals_df.collect())) == [(2, 1, 1, 2400.0)]


def test_delivery_count_is_saved_after_each_batch(spark, tmp_path):
    source, output = tmp_path / "in", tmp_path / "out"
    for file_index, ids in enumerate([(1, 1, 2), (2, 3)]):
        add_source_file(
            source, "loan_deliveries", file_index, [make_delivery(i, 5, i) for i in ids]
        )
        stream_merge_loans(spark, str(source), str(output))
    counts_df = spark.read.parquet(str(output / "counts/changes")).select(
        "version", "n_deliveries"
    )
    assert dict(counts_df.collect()) == {0: 2, 1: 3}


def test_csv_stream_accepts_same_files_as_batch_jobs(spark, tmp_path, settings):
    source = tmp_path / "in"
    output = tmp_path / "out"
    names = LOAN_DELIVERIES.names
    industries = ["plain", "two\nlines", 'a "b", c', "x\n" * 2000]
    rows = [
        make_delivery(i, i % 50, i % 7 or None, industry=industries[i % 4])
        for i in range(70)
    ]
    source.mkdir()
    for name, columns, file_rows in (
        ("large", names, rows[:66]),
        ("reordered", names[::-1], rows[66:]),
    ):
        lines = (csv_line(row | {"user_id": 1.0}, columns) for row in file_rows)
        (source / f"{name}.csv").write_bytes(
            "\r\n".join([",".join(columns), *lines]).encode()
        )
    parquet_source = made_up.write_tables(tmp_path / "tables", loan_deliveries=rows)

    with settings({"spark.sql.files.maxPartitionBytes": "9000"}):
        stream_merge_loans(spark, str(source), str(output))
    landed_df = spark.read.parquet(str(output / "landed/loan_deliveries/records"))
    assert len(landed_df.inputFiles()) > 6
    assert_same_rows(
        landed_df, read_table(spark, parquet_source, "loan_deliveries").toArrow()
    )

    # Delete the checkpoint's commit files to force a replay of the batch.
    for commit_file in ("0", ".0.crc"):
        (output / "landed/loan_deliveries/progress/commits" / commit_file).unlink()
    merged_df = stream_merge_loans(spark, str(source), str(output))
    assert_matches_sql(merged_df, "stream_merge_loans", parquet_source)


def test_long_running_stream_stops_and_raises_on_malformed_csv(spark, tmp_path):
    (tmp_path / "feed.csv").write_text(",".join(LOAN_DELIVERIES.names) + "\ncut,short")
    streams = InputStreams(
        spark,
        f"{tmp_path}/feed.csv",
        f"{tmp_path}/out",
        TriggerConfig(every="1 second"),
    )
    with pytest.raises(Exception, match="line 2 of .*feed.csv"):
        streams.run(streams.read("loan_deliveries"), lambda batch_df, batch_id: None)
    assert not spark.streams.active


def test_text_exports_are_ingested_regardless_of_file_age(spark, tmp_path):
    source = tmp_path / "in"
    output = str(tmp_path / "out")
    source.mkdir()
    (source / "new.csv").write_text(
        "\n".join([HEADER, csv_line(loan(1)), csv_line(loan(1))])
    )
    stream_ingest_loan_files(spark, str(source), output)
    (source / "old.csv").write_text(
        "\n".join([csv_line(loan(2, total_loan=None)), "cut,short"])
    )
    os.utime(source / "old.csv", (1e9, 1e9))
    report_df = stream_ingest_loan_files(spark, str(source), output).drop("file_id")
    assert sorted(map(tuple, report_df.collect())) == [
        (2, 1, 1, 1, 0.0),
        (3, 2, 1, 1, 24000.0),
    ]
    quarantined_df = LoadedExports.at(spark, output).quarantine()
    offsets = dict(quarantined_df.select("reason", "byte_offset").collect())
    assert offsets == {
        "header": 0,
        "field_count": len(csv_line(loan(2, total_loan=None))) + 1,
    }


def test_applications_are_scored_once_by_initial_model_across_restarts(
    spark, odd_book, tmp_path
):
    tables = made_up.make_edge_case_tables()
    source = tmp_path / "in"
    output = str(tmp_path / "out")
    made_up.write_tables(source, loans=tables["loans"])
    for part in range(2):
        add_source_file(
            source, "loan_applications", part, tables["loan_applications"][part::3]
        )
    with stopping_at("predictions", 1):
        stream_score_applications(spark, str(source), output, pace=ONE_FILE_PER_TRIGGER)

    made_up.write_tables(source, loans=[loan(1)])
    add_source_file(source, "loan_applications", 2, tables["loan_applications"][2::3])
    streamed_df = stream_score_applications(
        spark, str(source), output, pace=ONE_FILE_PER_TRIGGER
    )
    batch_df = score_applications(spark, odd_book).drop("user_id")
    assert_same_rows(streamed_df.drop("applied_on"), batch_df.toArrow(), within=1e-6)
    expected_dates = {
        row["loan_id"]: row["applied_at"] and row["applied_at"].date()
        for row in tables["loan_applications"]
    }
    assert dict(streamed_df.select("loan_id", "applied_on").collect()) == expected_dates
