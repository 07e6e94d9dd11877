"""Tests for file readers and writers."""

import gzip
import random
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from loanlens.operators import lines as line_operators
from loanlens.plans import book as book_jobs
from loanlens.plans import reports
from loanlens.schema import LOANS
from loanlens.sources import csv_files, storage, text_files
from loanlens.sources.csv_files import read_csv
from loanlens.sources.frames import create_local_df
from loanlens.sources.sinks import write_csv, write_report
from loanlens.sources.tables import read_loan_lines, read_loans, read_table
from tests import made_up
from tests.comparing import assert_same_rows
from tests.files import read_output_lines

SMALL_PARTITION_CONF = {
    "spark.sql.files.maxPartitionBytes": "3000",
    "spark.sql.files.openCostInBytes": "0",
}


@pytest.mark.parametrize("only_spark_can_open", [False, True])
def test_byte_offsets_are_exact_in_split_files(
    spark, tmp_path, settings, as_if_large, monkeypatch, only_spark_can_open
):
    monkeypatch.setattr(text_files, "_PEEK_BYTES", 16)
    if only_spark_can_open:
        monkeypatch.setattr(text_files, "_can_look_into", lambda files: False)
    lines = made_up.make_dirty_lines(120)[8:]
    contents = {
        "plain.csv": "\n".join(lines) + "\n",
        "no-last-line-end.csv": "\n".join(lines[:40]),
        "windows.csv": "\r\n".join(["", *lines[:40]]) + "\r\n",
        "marked.csv": "\ufeff" + "\n".join(lines[:40]) + "\n",
        "on-the-edges.csv": "x" * 2999 + "\n\n" + "y" * 7000 + "\n" * 3000,
        "packed.csv.gz": "\n".join(lines[:40]) + "\n",
    }
    expected = []
    for name, text in contents.items():
        raw, offset = text.encode(), 0
        (tmp_path / name).write_bytes(
            gzip.compress(raw) if name.endswith(".gz") else raw
        )
        for line in raw.removesuffix(b"\n").split(b"\n"):
            expected.append(
                (name, offset, line.decode().removesuffix("\r").removeprefix("\ufeff"))
            )
            offset += len(line) + 1
    with settings(SMALL_PARTITION_CONF):
        rows = read_loan_lines(spark, str(tmp_path)).collect()
    assert sorted(
        (Path(r.file_path).name, r.byte_offset, r.line) for r in rows
    ) == sorted(expected)
    assert len({row.file_id for row in rows}) == len(contents)


def test_parses_field_with_100k_quotes(spark):
    long_text = 'a",' * 100_000
    line = made_up.csv_line(made_up.loan(1, industry=long_text))
    lines_df = create_local_df(spark, [(line,)], "line string")
    assert line_operators.validate_lines(lines_df).first().industry == long_text


def test_extracts_fields_with_custom_separator(spark):
    lines_df = create_local_df(spark, [("id|x",), ('1|"a|b"',), ("2",)], "line string")
    records_df = line_operators.drop_headers(lines_df, "id", "|")
    fields_df = line_operators.extract_fields(records_df, {"x": 1}, "|")
    assert list(map(tuple, fields_df.collect())) == [(3, '"a'), (1, None)]


def test_csv_round_trip_preserves_text_and_is_idempotent(spark, tmp_path):
    rng = random.Random(8)
    tokens = [*'",\\\n\r', "\r\n", *" \t#é😀\ufeff", "\\N", "null", "x"]
    texts = [
        *tokens,
        *("".join(rng.choices(tokens, k=4)) for _ in range(400)),
        "x" * 50_000,
    ]
    loans = [
        made_up.loan(i, industry=text, work_year=text) for i, text in enumerate(texts)
    ]
    loans.append(
        made_up.loan(
            -1, total_loan=1.7e308, interest=-1e-9, user_id=-(2**63), f0=made_up.INF
        )
    )
    source = made_up.write_tables(tmp_path / "in", loans=loans)

    first_pass_df = book_jobs.csv_round_trip(spark, source, str(tmp_path / "once"))
    assert_same_rows(first_pass_df, read_loans(spark, source).toArrow(), within=5e-7)
    second_pass_df = book_jobs.csv_round_trip(
        spark, str(tmp_path / "once"), str(tmp_path / "twice")
    )
    assert_same_rows(second_pass_df, first_pass_df.toArrow(), within=0)


def test_csv_columns_are_resolved_by_name_and_type_checked(spark, tmp_path):
    record = made_up.loan(1, industry="a,b")
    columns = list(reversed(LOANS.names))
    values = ",".join(
        '"a,b"' if name == "industry" else str(record[name]) for name in columns
    )
    path = tmp_path / "loans.csv"
    path.write_text(f"{','.join(columns)}\n{values.replace(',3,', ',3.0,')}\n")
    assert read_loans(spark, str(tmp_path)).first().asDict() == record
    assert dict(read_csv(spark, str(path)).dtypes)["total_loan"] == "double"

    path.write_text(f"{','.join(columns)}\n{values.replace('12000.0', 'N/A')}\n")
    with pytest.raises(Exception, match="total_loan cannot hold the value N/A"):
        read_loans(spark, str(path)).collect()


def test_parses_id_with_decimal_point(spark, tmp_path):
    line = made_up.csv_line(made_up.loan(1, user_id=7.0))
    (tmp_path / "loans.csv").write_text(f"{made_up.HEADER}\n{line}\n")
    assert read_loans(spark, str(tmp_path)).first().user_id == 7


@pytest.mark.parametrize(
    "damage",
    [
        lambda line: line.replace(",x,", ',"x,', 1),
        lambda line: line.replace(",x,", ',x"y",', 1),
        lambda line: "2,5,1000",
        lambda line: line + line,
    ],
    ids=["unclosed quote", "stray quotes", "cut", "joined"],
)
def test_count_fails_on_malformed_record(spark, tmp_path, settings, damage):
    lines = [made_up.HEADER, *(made_up.csv_line(made_up.loan(i)) for i in range(100))]
    lines[60], lines[90] = damage(lines[60]), damage(lines[90])
    (tmp_path / "loans.csv").write_text("\n".join(lines))
    with settings(SMALL_PARTITION_CONF), pytest.raises(
        ValueError, match="line 61 of .*loans.csv "
    ):
        reports.loan_count(spark, str(tmp_path))


def test_rejects_file_with_mismatched_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text('a;b;c\r\n1;x;1e3\r\n\r\na;b;c\r\n;"y;";NaN\r\n')
    df = read_csv(spark, str(tmp_path), separator=";")
    assert df.dtypes == [("a", "int"), ("b", "string"), ("c", "double")]
    assert [row[:2] for row in df.collect()] == [(1, "x"), (None, "y;")]
    (tmp_path / "b.csv").write_text("b;a;c\n")
    with pytest.raises(ValueError, match="line 1 of .* is not the header"):
        read_csv(spark, str(tmp_path), separator=";")


def test_rejects_record_exceeding_size_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "MAX_RECORD_BYTES", 100)
    (tmp_path / "a.csv").write_text('a,b\n1,"' + "x\n" * 60 + '"\n')
    with pytest.raises(ValueError, match="line 2 of"):
        read_csv(spark, str(tmp_path))


def test_reads_multiline_csv_across_partitions(spark, tmp_path, settings):
    texts = ["plain", "two\nlines", '\n\n"\n', "a\r\nb", "x\n" * 2000]
    loans = [
        made_up.loan(i, industry=texts[i % 5], work_year=texts[i % 3])
        for i in range(60)
    ]
    lines = [made_up.HEADER, *map(made_up.csv_line, loans)]
    (tmp_path / "loans.csv").write_bytes("\r\n".join(lines).encode())
    with settings(SMALL_PARTITION_CONF):
        csv_df = read_loans(spark, str(tmp_path / "loans.csv"))
        assert csv_df.select(spark_partition_id()).distinct().count() > 3
        parquet_source = made_up.write_tables(tmp_path / "tables", loans=loans)
        assert_same_rows(csv_df, read_loans(spark, parquet_source).toArrow())


def test_read_table_rejects_missing_or_mismatched_table(spark, tmp_path):
    source = made_up.write_tables(tmp_path, loans=[made_up.loan(1)])
    with pytest.raises(FileNotFoundError):
        read_table(spark, source, "legacy_scores")
    with pytest.raises(ValueError, match="scorecard"):
        read_table(spark, f"{source}/loans.parquet", "legacy_scores")


def test_report_is_sorted_across_part_files(spark, tmp_path, as_if_large):
    df = spark.range(500).selectExpr("-id AS key", "string(id) AS line")
    write_report(df, str(tmp_path / "report"), ["key"])
    assert len(list((tmp_path / "report").glob("part-*"))) > 1
    assert read_output_lines(tmp_path / "report") == [
        str(i) for i in reversed(range(500))
    ]


def test_writer_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    for target in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            write_csv(spark.range(1), str(target))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_scratch_dir_uses_checkpoint_dir_and_is_never_local_on_cluster(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert storage.resolve_output_folder(spark, None, "job").startswith(checkpoint_dir)
    for master in ("yarn", "spark://host:7077", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            storage._get_local_scratch_dir(master)
