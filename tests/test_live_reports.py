"""Test the five streaming reports against reference aggregations. All exports are synthetic."""

import math
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from loanlens.functions.loans import TENURE_LABELS
from loanlens.plans.ingest import LoadedExports
from loanlens.sources.releases import open_release
from loanlens.streaming.reports import (
    REPORTS,
    union_reports,
    stream_publish_loan_reports,
)
from tests import made_up
from tests.comparing import assert_same_rows
from tests.files import stopping_before_publishing
from tests.test_headed_files import reference_read


def reference_reports(records: list[dict]) -> pa.Table:
    sorted_records = sorted(
        records, key=lambda record: (record["file_id"], record["byte_offset"])
    )
    groups = defaultdict(list)
    for loan in {record["loan_id"]: record for record in sorted_records}.values():
        terms = years, payment, amount = [
            loan[name] for name in ("year_of_loan", "monthly_payment", "total_loan")
        ]
        for name in ("industry", "employer_type"):
            groups[name, loan[name]].append(None)
        if amount is not None and abs(amount) < 1e15:
            groups["amount", math.floor(amount) // 1000 * 1000].append(None)
        if loan["work_year"] not in (None, *TENURE_LABELS[:6]):
            groups["long_tenure", loan["censor_status"]].append(None)
        if None not in terms and math.isfinite(
            interest := years * payment * 12 - amount
        ):
            groups["interest", loan["user_id"]].append(interest)
    report_counts = Counter(
        report for (report, _), values in groups.items() for _ in values
    )
    return pa.Table.from_pylist(
        [
            {
                "report": report,
                "label": None if label is None else str(label),
                "n": len(values),
                "share": len(values) / report_counts[report],
                "total_money": math.fsum(values) if report == "interest" else None,
            }
            for (report, label), values in groups.items()
        ]
    )


@pytest.mark.parametrize("tables", ["book", "odd_book"])
def test_reports_match_reference_aggregations(spark, request, tables):
    source = request.getfixturevalue(tables)
    expected = reference_reports(reference_read(source).to_pylist())
    assert_same_rows(stream_publish_loan_reports(spark, source), expected, within=1e-6)


def test_empty_input_returns_no_rows(spark, tmp_path):
    source = made_up.write_tables(tmp_path, loan_lines=[])
    assert stream_publish_loan_reports(spark, source).collect() == []


def test_interrupted_publish_keeps_previous_reports_and_restart_publishes_updates(
    spark, tmp_path
):
    source = tmp_path / "in"
    output = str(tmp_path / "out")
    source.mkdir()

    def read_published_reports() -> set[tuple]:
        release = open_release(spark, f"{output}/reports")
        assert tuple(release.outputs) == REPORTS
        return set(map(tuple, union_reports(release).drop("share").collect()))

    header = (
        "loan_id,user_id,industry,total_loan,year_of_loan,monthly_payment,work_year"
    )
    (source / "b.csv").write_text(
        f"{header}\n1.0,7.0,old,1000,1,100,9 years\ncut,short\n"
    )
    stream_publish_loan_reports(spark, str(source), output)
    (source / "a.csv").write_text("loan_id,industry\n1,outdated\n2,new\n")
    (source / "c.csv").write_text("total_loan,industry,loan_id\n2500.5,new,1\n")
    with stopping_before_publishing():
        stream_publish_loan_reports(spark, str(source), output)
    assert read_published_reports() == {
        ("industry", "old", 1, None),
        ("amount", "1000", 1, None),
        ("employer_type", None, 1, None),
        ("long_tenure", None, 1, None),
        ("interest", "7", 1, 200.0),
    }

    stream_publish_loan_reports(spark, str(source), output)
    assert read_published_reports() == {
        ("industry", "new", 2, None),
        ("amount", "2000", 1, None),
        ("employer_type", None, 2, None),
    }
    (rejected_row,) = LoadedExports.at(spark, output).quarantine().collect()
    assert (
        rejected_row.file_path.endswith("b.csv")
        and rejected_row.reason == "field_count"
    )
    assert rejected_row.byte_offset == (source / "b.csv").read_text().index("cut,short")
