"""Test that keyed table reads broadcast changed keys only if their hash table is small enough."""

import pytest

from loanlens.operators import joins
from loanlens.sources.frames import create_local_df
from loanlens.sources.keyed import KeyedTable


@pytest.mark.parametrize(("n_changed", "is_broadcast"), [(10, True), (100, False)])
def test_broadcast_size_estimate_includes_null_markers(
    spark, tmp_path, monkeypatch, capsys, n_changed, is_broadcast
):
    # A two-column key takes over 100 bytes in the hash table of a null-safe join.
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 100 * 100)
    schema = "loan_id bigint, delivery_id bigint, v int"
    table = KeyedTable(spark, str(tmp_path), schema, ["loan_id", "delivery_id"])
    table.upsert(create_local_df(spark, [(i, None, 0) for i in range(200)], schema), 0)
    table.upsert(
        create_local_df(spark, [(i, None, 1) for i in range(n_changed)], schema), 1
    )

    df = table.read()
    df.explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast
    expected = [(i, None, int(i < n_changed)) for i in range(200)]
    assert sorted(map(tuple, df.collect())) == expected
