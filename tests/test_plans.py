"""Test physical plans for the scans, shuffles, joins and pushdowns that matter at scale."""

import re

import pytest
from loanlens.operators import lines as line_operators
from loanlens.operators.headed_files import HeadedFiles
from loanlens.operators.ordered import with_rank
from loanlens.plans import (
    book,
    borrowers,
    portfolio,
    prediction,
    reports,
    scorecards,
    sketches,
)
from loanlens.sources.frames import create_local_df
from loanlens.sources.keyed import KeyedTable
from loanlens.sources.stored import VersionedTable
from loanlens.sources.tables import read_loan_lines, read_loans, read_table
from loanlens.streaming.scorecards import lookup_candidate_scores
from tests import made_up


def final_plan(df, capsys) -> str:
    """Execute ``df`` and return its final adaptive (AQE) plan, without per-node details."""
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def test_tenure_filter_is_pushed_down_to_four_column_scan(spark, small_book, capsys):
    reports.get_long_tenure_loans(read_loans(spark, small_book)).explain("formatted")
    plan = capsys.readouterr().out
    assert "PushedFilters: [Not(In(work_year" in plan and "Exchange" not in plan
    assert re.search(r"ReadSchema: struct<(.*)>", plan)[1].count(":") == 4


def test_scorecard_metrics_use_one_scan_and_one_shuffle(spark, small_book, capsys):
    plan = final_plan(scorecards.scorecard_metrics(spark, small_book), capsys)
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)


def test_share_total_reuses_count_exchange(spark, small_book, capsys):
    shares_df = reports.long_tenure_status_share(spark, small_book)
    shares_df.collect()
    shares_df.explain("formatted")
    assert "ReusedExchange" in capsys.readouterr().out


@pytest.mark.parametrize(
    "job", [borrowers.borrower_loan_history, borrowers.top_borrowers_by_industry]
)
def test_self_join_with_totals_scans_loans_once(spark, small_book, capsys, job):
    assert final_plan(job(spark, small_book), capsys).count("FileScan") == 1


def test_top_borrowers_applies_partial_group_limit_before_shuffle(
    spark, small_book, capsys
):
    plan = final_plan(borrowers.top_borrowers_by_industry(spark, small_book), capsys)
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_cube_explodes_rows_after_last_large_shuffle(spark, small_book, capsys):
    plan = final_plan(portfolio.default_rate_cube(spark, small_book), capsys)
    post_explode_plan = plan.split("Generate explode")[0]
    assert "Expand" not in plan and post_explode_plan.count("Exchange") == 1
    assert "Exchange hashpartitioning(level" in post_explode_plan
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 2)


def test_loan_table_is_sorted_and_deduplicated_in_one_shuffle(
    spark, small_book, monkeypatch, capsys
):
    def raise_with_plan(table, rows, version):
        raise InterruptedError(final_plan(rows, capsys))

    monkeypatch.setattr(VersionedTable, "commit", raise_with_plan)
    with pytest.raises(
        InterruptedError, match="Exchange rangepartitioning.loan_id"
    ) as exc_info:
        book.merge_loan_deliveries(spark, small_book)
    assert str(exc_info.value).count("Exchange") == 1


def test_borrower_sketches_merge_in_two_stages(spark, small_book, capsys):
    plan = final_plan(sketches.distinct_borrowers_approx(spark, small_book), capsys)
    assert re.search(
        r"Exchange hashpartitioning\(industry#\d+, issue_year#\d+, part#", plan
    )


def test_quantile_sketches_merge_in_two_stages_without_coalescing_scan(
    spark, small_book, capsys
):
    plan = final_plan(sketches.amount_quantiles_approx(spark, small_book), capsys)
    assert re.search(
        r"Exchange hashpartitioning\(industry#\d+, measure#\d+, _part#", plan
    )
    assert plan.count("Exchange") == 2 and "Coalesce " not in plan


def test_rank_across_slices_shuffles_rows_once(spark, as_if_large, capsys):
    tracker = spark.sparkContext.statusTracker()
    prior_job_ids = set(tracker.getJobIdsForGroup())
    ranked_df = with_rank(
        spark.range(500).selectExpr("id", "id % 3 AS g"), ["id"], ["g"]
    )
    first_job = tracker.getJobInfo(
        min(set(tracker.getJobIdsForGroup()) - prior_job_ids)
    )
    main_plan, broadcast_plan = final_plan(ranked_df, capsys).split("BroadcastExchange")
    assert len(first_job.stageIds) == 1 and main_plan.count("Exchange") == 1
    assert "partial_sum" in broadcast_plan.split("Exchange")[-1]


def test_ingest_validates_and_splits_each_line_once(spark, small_book, capsys):
    lines_df = read_loan_lines(spark, small_book)
    nodes = final_plan(HeadedFiles.of(lines_df).judged(), capsys).splitlines()
    for fragment in ("FileScan", "split(line", "missing_id"):
        assert sum(fragment in node for node in nodes) == 1
    nodes = final_plan(line_operators.validate_lines(lines_df), capsys).splitlines()
    for fragment in ("FileScan", "AS _values", "missing_id"):
        assert sum(fragment in node for node in nodes) == 1


def test_one_hot_coefficients_are_broadcast_joined_not_inlined(
    spark, small_book, capsys
):
    plan = final_plan(
        prediction.one_hot_logistic_predictions(spark, small_book), capsys
    )
    assert plan.count("BroadcastHashJoin") == 5


def test_text_lines_are_read_in_one_scan_without_shuffle_or_python_udf(
    spark, tmp_path, capsys
):
    (tmp_path / "export.csv").write_text(made_up.csv_line(made_up.loan(1)))
    lines_df = read_table(spark, str(tmp_path), "loan_lines")
    plan = final_plan(lines_df, capsys)
    assert (
        "FileScan text" in plan and plan.count("Scan") == 1 and "Exchange" not in plan
    )
    assert "count_along(file_id, block, n_bytes, file_path)" in re.sub(
        r"#\d+L?", "", plan
    )
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None


def test_score_lookback_filter_is_pushed_down_to_scan(
    spark, small_book, tmp_path, capsys
):
    outcomes_df = create_local_df(
        spark, [(1, made_up.START)], "loan_id long, changed_at timestamp_ntz"
    )
    scores_df = read_table(spark, small_book, "legacy_scores")
    table = KeyedTable(
        spark, str(tmp_path), scores_df.schema, ["loan_id", "scorecard", "scored_at"]
    )
    table.upsert(scores_df.distinct(), 0)
    lookup_candidate_scores(table, outcomes_df, 90).explain("formatted")
    pushed_filters = re.search("PushedFilters: .*", capsys.readouterr().out)[0]
    assert "GreaterThanOrEqual(scored_at,2020-10-03" in pushed_filters
