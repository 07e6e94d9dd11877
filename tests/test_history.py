"""Test loan version history (SCD Type 2) and point-in-time borrower exposure."""

from datetime import timedelta

from loanlens.plans.history import (
    LoanHistory,
    application_borrower_exposure,
    loan_version_history,
)
from tests import made_up
from tests.comparing import assert_matches_sql
from tests.files import stopping_at
from tests.made_up import NAN, START, make_delivery, loan


def day(offset: int):
    return START + timedelta(days=offset)


def test_late_delivery_inserts_version_and_restores_deduplicated_version(
    spark, tmp_path
):
    output = str(tmp_path / "out")
    loans = [loan(5, f0=NAN, f1=0.0)] * 2
    unchanged = make_delivery(1, 5, 20, f0=NAN, f1=-0.0)
    late = make_delivery(2, 5, 10, f0=None, f1=0.0, use=2)
    first_source, second_source = (
        made_up.write_tables(tmp_path / str(i), loans=loans, loan_deliveries=rows)
        for i, rows in enumerate(
            [[unchanged], [late, late, unchanged, make_delivery(3, 6, 15)]]
        )
    )
    history = LoanHistory(spark, output)

    def read_versions() -> list[tuple]:
        columns = (
            "loan_id",
            "version",
            "valid_from",
            "valid_to",
            "is_current",
            "changed_columns",
        )
        return sorted(map(tuple, history.read().select(*columns).collect()))

    loan_version_history(spark, first_source, output)
    with stopping_at("changes", 2):
        loan_version_history(spark, second_source, output)
    assert read_versions() == [(5, 1, None, None, True, [])]
    for _ in range(2):
        loan_version_history(spark, second_source, output)
    assert history.table.changes.versions() == [0, 1, 2]
    assert read_versions() == [
        (5, 1, None, day(10), False, []),
        (5, 2, day(10), day(20), False, ["use", "f0"]),
        (5, 3, day(20), None, True, ["use", "f0"]),
        (6, 1, day(15), None, True, []),
    ]
    snapshots = [
        dict(history.as_of(day(n)).select("loan_id", "use").collect())
        for n in (9, 10, 20)
    ]
    assert snapshots == [{5: 1}, {5: 2}, {5: 1, 6: 1}]


def test_exposure_uses_only_data_received_before_application(spark, tmp_path):
    deliveries = [
        make_delivery(1, 1, 8, user_id=2, total_loan=50.0, is_default=1)
        | {"received_at": day(10)},
        make_delivery(2, 1, 5, user_id=1, total_loan=70.0) | {"received_at": day(12)},
        make_delivery(3, 9, None, user_id=1, total_loan=2e9) | {"received_at": day(14)},
    ]
    applications = [
        (1, day(10)),
        (1, day(13)),
        (2, day(13)),
        (1, day(15)),
        (3, day(1)),
        (1, None),
    ]
    source = made_up.write_tables(
        tmp_path,
        loans=[
            loan(1, user_id=1, total_loan=100.1),
            *[loan(2, user_id=1, total_loan=0.2)] * 2,
        ],
        loan_deliveries=deliveries * 2,
        loan_applications=[
            loan(100 + i, user_id=user, applied_at=ts)
            for i, (user, ts) in enumerate(applications)
        ],
    )
    exposure_df = application_borrower_exposure(spark, source)
    assert [row[2:] for row in sorted(exposure_df.collect())] == [
        (2, 0, 100.3),
        (1, 0, 0.2),
        (1, 1, 50.0),
        (2, 0, 0.2),
        (0, 0, 0.0),
        (None, None, None),
    ]
    assert_matches_sql(exposure_df, "application_borrower_exposure", source)
