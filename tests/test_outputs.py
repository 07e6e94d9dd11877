"""Test batch job outputs, including idempotent reruns and recovery from interrupted runs."""

import logging
from pathlib import Path

import pytest
from loanlens.plans import book, ingest, quality, reports
from loanlens.sources.releases import open_release, superseded_folders
from loanlens.sources.tables import read_loans
from tests import made_up
from tests.comparing import assert_matches_sql
from tests.files import read_published_lines, stopping_at, stopping_before_publishing
from tests.made_up import HEADER, csv_line, loan

LOANS = [
    loan(
        1,
        user_id=10,
        industry="北岸",
        employer_type="a,b",
        work_year="10+ years",
        total_loan=999.99,
    ),
    loan(
        2,
        user_id=None,
        industry="北岸",
        employer_type=None,
        work_year="n/a",
        monthly_payment=None,
    ),
    loan(3, user_id=30, industry="south", employer_type=None, work_year="5 years"),
]


@pytest.fixture
def export(tmp_path) -> str:
    """Write a CSV file with a header and the three sample loans, and return its path."""
    path = tmp_path / "export.csv"
    path.write_text("\n".join([HEADER, *map(csv_line, LOANS)]) + "\n", encoding="utf-8")
    return str(path)


def test_industry_report_skips_only_first_line_of_each_file(spark, tmp_path):
    lines = [
        csv_line(loan(1, industry=name)) for name in ("北岸", "b", "北岸", "a", None)
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/1.txt").write_text(
        "\n".join([HEADER, *lines, "short,line"]), encoding="utf-8"
    )
    (tmp_path / "in/2.txt").write_text("\n".join([lines[1], HEADER]), encoding="utf-8")
    reports.industry_ranking_report(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    ranking = read_published_lines(tmp_path / "out")["industry_ranking"]
    assert ranking == ["北岸 2", " 1", "a 1", "b 1", "industry 1"]


def test_borrower_reports_write_three_outputs_and_count_rejections(
    spark, export, tmp_path, caplog
):
    with Path(export).open("a") as file:
        file.write("cut,short\n")
    with caplog.at_level(logging.INFO, "loanlens"):
        for _ in range(2):
            reports.borrower_reports_from_csv(spark, export, str(tmp_path / "out"))
    assert "accepted 3 lines and rejected 2" in caplog.text
    Path(export).write_text(HEADER)
    with stopping_before_publishing():
        reports.borrower_reports_from_csv(spark, export, str(tmp_path / "out"))
    assert open_release(spark, str(tmp_path / "out")).facts == {
        "n_accepted": 3,
        "n_rejected": 2,
    }
    assert {
        name: sorted(lines)
        for name, lines in read_published_lines(tmp_path / "out").items()
    } == {
        "employer_share": ['"a,b",0.333333', ",0.666667"],
        "interest_owed": [",", "10,13400.010000", "30,2400.000000"],
        "long_tenure": [",1,", "10,1,10"],
    }


def test_ingest_resumes_interrupted_load_without_duplicates(spark, odd_book, tmp_path):
    lines = made_up.make_edge_case_tables()["loan_lines"]
    output = str(tmp_path / "out")
    partial_source = made_up.write_tables(tmp_path / "some", loan_lines=lines[::3])
    with stopping_at("lines", 0):
        ingest.ingest_loan_files(spark, odd_book, output)
    ingest.ingest_loan_files(spark, partial_source, output)
    for _ in range(2):
        loaded_df = ingest.ingest_loan_files(spark, odd_book, output)
        assert_matches_sql(loaded_df, "ingest_loan_files", odd_book)
        quarantine_df = ingest.LoadedExports.at(spark, output).quarantine()
        assert_matches_sql(
            quarantine_df.drop("file_path"), "rejected_line_report", odd_book
        )


def test_ingest_rejects_modified_file(spark, tmp_path):
    def write_and_ingest(*loan_ids):
        lines = (made_up.csv_line(made_up.loan(loan_id)) for loan_id in loan_ids)
        (tmp_path / "export.csv").write_text("\n".join(lines))
        loaded_df = ingest.ingest_loan_files(
            spark, f"{tmp_path}/export.csv", f"{tmp_path}/out"
        )
        return sorted(row.loan_id for row in loaded_df.collect())

    assert write_and_ingest(1, 2, 3) == write_and_ingest(1, 2, 3) == [1, 2, 3]
    for modified_ids in ((4, 55, 6), (2, 1, 3)):
        with pytest.raises(ValueError, match="export.csv has changed"):
            write_and_ingest(*modified_ids)
    assert write_and_ingest(1, 2, 3) == [1, 2, 3]


def test_ingest_records_source_file_of_quarantined_line(spark, export, tmp_path):
    output = str(tmp_path / "out")
    for _ in range(2):
        assert ingest.ingest_loan_files(spark, export, output).count() == 3
    (header,) = ingest.LoadedExports.at(spark, output).quarantine().collect()
    assert Path(header.file_path).name == "export.csv"
    assert (header.byte_offset, header.reason) == (0, "header")


@pytest.mark.parametrize(
    ("job", "table", "version"),
    [
        (book.merge_loan_deliveries, "changes", 2),
        (book.incremental_industry_ranking, "ranking", 2),
    ],
)
def test_incremental_jobs_handle_arbitrary_batches_and_interruption(
    spark, odd_book, tmp_path, job, table, version
):
    tables = made_up.make_edge_case_tables()
    output = str(tmp_path / "out")
    loans = tables["loans"]
    deliveries = tables["loan_deliveries"]
    first_batch, second_batch, third_batch = (
        made_up.write_tables(
            tmp_path / f"part{i}", loans=loans, loan_deliveries=deliveries[i::3]
        )
        for i in range(3)
    )
    assert_matches_sql(job(spark, first_batch, output), job.__name__, first_batch)
    with stopping_at(table, version):
        job(spark, second_batch, output)
    if job is book.merge_loan_deliveries:
        committed_df = book.open_loan_table(spark, output).read().drop("changed_at")
        assert_matches_sql(committed_df, job.__name__, first_batch)
    job(spark, second_batch, output)
    assert_matches_sql(job(spark, third_batch, output), job.__name__, odd_book)
    assert_matches_sql(job(spark, odd_book, output), job.__name__, odd_book)


def archived_files(spark, output: Path, month: str) -> set[str]:
    files = book.read_archive(spark, str(output)).inputFiles()
    return {file for file in files if f"/issue_month={month}/" in file}


def test_reload_overwrites_month_partitions_atomically(spark, tmp_path):
    old_loans = [loan(i, issue_date=f"2015-0{i}-01") for i in (1, 2, 3)]
    output = str(tmp_path / "out")
    months = ["2015-01", "2015-02"]
    book.monthly_loan_archive(
        spark, made_up.write_tables(tmp_path / "a", loans=old_loans), output
    )
    snapshot_df = book.read_archive(spark, output)
    new_source = made_up.write_tables(
        tmp_path / "b", loans=[loan(9, issue_date="2015-01-02")]
    )

    def get_ids(loans_df) -> list[int]:
        return sorted(row.loan_id for row in loans_df.select("loan_id").collect())

    with stopping_before_publishing():
        book.monthly_loan_archive(spark, new_source, output, months=months)
    assert get_ids(book.read_archive(spark, output)) == [1, 2, 3]
    (unpublished_dir,) = Path(output).glob("release-1-*")

    book.monthly_loan_archive(spark, new_source, output, months=months)
    assert (
        get_ids(book.read_archive(spark, output))
        == get_ids(read_loans(spark, output))
        == [3, 9]
    )
    assert get_ids(snapshot_df) == [1, 2, 3]
    assert superseded_folders(spark, output) == [str(unpublished_dir)]

    # Corrupt the March file to verify partition pruning: reading another month must not open it.
    (march_file,) = Path(output).glob("release-0-*/loans/issue_month=2015-03/part-*")
    march_file.write_text("no Parquet")
    assert get_ids(
        book.read_archive(spark, output).where("issue_month = '2015-01'")
    ) == [9]


def test_reload_leaves_other_month_partitions_unchanged(spark, tmp_path):
    dates = ["2015-07-01", "2015/07/09", "2015-08-01", None]
    old_loans = [loan(i, issue_date=date) for i, date in enumerate(dates)]
    new_loans = [loan(9, issue_date="2015-07-02"), loan(8, issue_date="2015-08-02")]
    source = made_up.write_tables(tmp_path / "a", loans=old_loans)
    output = tmp_path / "out"
    for _ in range(2):
        book.monthly_loan_archive(spark, source, str(output))
    august_files = archived_files(spark, output, "2015-08")
    new_source = made_up.write_tables(tmp_path / "b", loans=new_loans)
    summary_df = book.monthly_loan_archive(
        spark, new_source, str(output), months=["2015-07"]
    )
    assert sorted(map(tuple, summary_df.collect())) == [
        ("2015-07", 1, 1, 9, 9),
        ("2015-08", 1, 1, 2, 2),
        ("unknown", 1, 1, 3, 3),
    ]
    assert august_files and archived_files(spark, output, "2015-08") == august_files
    unknown_month_df = book.read_archive(spark, str(output)).where(
        "issue_month = 'unknown'"
    )
    assert unknown_month_df.drop("issue_month").first().asDict() == old_loans[3]


def test_invalid_loans_are_quarantined_and_counted(spark, tmp_path):
    loans = [loan(1), loan(2), loan(2), loan(3, user_id=None, total_loan=0.0)]
    source = made_up.write_tables(tmp_path, loans=loans)
    quality.loan_rule_violations(spark, source, str(tmp_path / "out"))
    release = open_release(spark, str(tmp_path / "out"))
    quarantine_df = release.read("quarantine").select("loan_id", "rules")
    assert dict(quarantine_df.collect()) == {
        2: ["repeated"],
        3: ["missing_user", "bad_amount"],
    }
    counts_df = release.read("loans_per_rule")
    assert dict(counts_df.collect()) == {
        "repeated": 1,
        "missing_user": 1,
        "bad_amount": 1,
    }
