"""History updates collect data to the driver only for skewed loan IDs."""

import pytest

from loanlens.operators import joins, ordered, skew
from loanlens.plans.history import loan_version_history
from tests import made_up
from tests.comparing import assert_matches_sql
from tests.made_up import make_delivery, loan


@pytest.fixture
def source(tmp_path, monkeypatch) -> str:
    """Write 12 loans: the first is a hot key with 30 deliveries, and most others have two."""
    monkeypatch.setattr(ordered, "ROWS_PER_SLICE", 3)
    deliveries = [make_delivery(i, 0, i % 7, use=i // 3) for i in range(30)]
    deliveries += [
        make_delivery(100 + i, 3 + i // 2, 30 - i, use=i % 3) for i in range(20)
    ]
    loans = [loan(i) for i in range(12)]
    return made_up.write_tables(
        tmp_path / "in", loans=loans * 2, loan_deliveries=deliveries
    )


def test_unskewed_keys_need_no_sampling_or_broadcast(spark, source, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(
        ordered, "_sample_edges", lambda *_: pytest.fail("a sample was fetched")
    )
    monkeypatch.setattr(
        ordered.F, "broadcast", lambda _: pytest.fail("a table was broadcast")
    )
    assert_matches_sql(
        loan_version_history(spark, source), "loan_version_history", source
    )


def test_only_skewed_keys_are_split_into_slices(spark, source, monkeypatch):
    original_sample_edges = ordered._sample_edges
    sampled_loan_ids = []

    def spy_sample_edges(df, *args):
        sampled_loan_ids.append({row.loan_id for row in df.select("loan_id").collect()})
        return original_sample_edges(df, *args)

    monkeypatch.setattr(ordered, "_sample_edges", spy_sample_edges)
    monkeypatch.setattr(skew, "CROWD_ROWS", 20)
    assert_matches_sql(
        loan_version_history(spark, source), "loan_version_history", source
    )
    assert sampled_loan_ids == [{0}, {0}]
