"""Test header-based CSV ingestion against a reference reader. All input lines are synthetic."""

import csv
import re
from fractions import Fraction

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema

from loanlens.functions.number_text import whole_number
from loanlens.plans.ingest import load_exports_by_header
from loanlens.schema import LOAN_COLUMNS, LOANS
from loanlens.sources.frames import create_local_df
from loanlens.sources.releases import open_release
from tests import made_up
from tests.comparing import assert_same_rows

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
FIELD_PATTERN = r'(?:"(?:[^"]|"")*"|[^",]*)'
NUMBER_PATTERN = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
MAGNITUDE_BITS = {"int": 31, "bigint": 63}
COLUMN_TYPES = {field.name: field.dataType.simpleString() for field in LOANS}

FILES = {
    1: [
        BOM + 'industry,"loan_id",note,note,user_id,total_loan,use',
        "007,7.0,a,,9007199254740993.0,1.5E-2,+1e3",
        '"a, ""b""",8,,,,-Infinity,',
        BOM + 'industry,"loan_id",note,note,user_id,total_loan,use',
        "x,9,,,3.5,NaN,1",
        "x,10,,,1,1,2147483648",
        "x,,,,1,1,1",
        "x,11",
        'x"y,12,,,1,1,1',
        "",
    ],
    2: ["loan_id,use,use", "1,1,1"],
    3: ["Loan_ID", "1"],
    4: ['loan_id,"open', "1,2"],
    5: ["loan_id"],
    6: ["loan_id", "5", "5"],
}


def split(line: str) -> list[str] | None:
    has_valid_quoting = re.fullmatch(f"{FIELD_PATTERN}(?:,{FIELD_PATTERN})*", line)
    return (next(csv.reader([line])) or [""]) if has_valid_quoting else None


def parse_value(text: str, dtype: str):
    if not text or dtype == "string":
        return text or None
    if dtype == "double" and re.fullmatch(f"{NUMBER_PATTERN}|NaN|-?Infinity", text):
        return float(text)
    if dtype in MAGNITUDE_BITS and re.fullmatch(NUMBER_PATTERN, text):
        value = Fraction(text)
        if (
            value.denominator == 1
            and -(2 ** MAGNITUDE_BITS[dtype]) <= value < 2 ** MAGNITUDE_BITS[dtype]
        ):
            return int(value)
    raise ValueError(text)


def reference_read(folder: str) -> pa.Table:
    lines = pq.read_table(f"{folder}/loan_lines.parquet").to_pylist()
    header_rows = (row for row in lines if row["byte_offset"] == 0)
    headers = {
        row["file_id"]: split(row["line"].removeprefix(BOM)) for row in header_rows
    }
    records = []
    for row in lines:
        columns, values = headers.get(row["file_id"]), split(row.pop("line"))
        if (
            not columns
            or not values
            or len(columns) != len(values)
            or row["byte_offset"] == 0
        ):
            continue
        raw_record = dict(zip(columns, values))
        if raw_record.get("loan_id") and all(
            columns.count(name) < 2 for name in LOAN_COLUMNS
        ):
            try:
                records.append(
                    row
                    | {
                        name: parse_value(raw_record.get(name), dtype)
                        for name, dtype in COLUMN_TYPES.items()
                    }
                )
            except ValueError:
                continue
    lineage_fields = [pa.field(name, pa.int64()) for name in ("file_id", "byte_offset")]
    return pa.Table.from_pylist(
        records, pa.schema([*lineage_fields, *to_arrow_schema(LOANS)])
    )


def test_whole_number_parses_integers_without_precision_loss(spark):
    inputs = [
        *(
            "7",
            "+7",
            "-7.000",
            "007",
            "1e3",
            "1.5E1",
            "150e-1",
            "0.0012e4",
            "-0.0",
            "00.00e-5",
        ),
        *(
            "3.5",
            "15e-1",
            "7." + "0" * 50 + "1",
            "1" + "0" * 50 + "e-50",
            "1e18",
            "1e19",
            "10.E1",
        ),
        *(
            "9223372036854775807.0",
            "9223372036854775808",
            "-9.223372036854775808E+18",
            "100E0",
        ),
        *("", ".5", "5.", "1e", " 5", "5\n", "NaN", "５", "1e3e3", "--1"),
    ]

    def try_parse_bigint(text: str) -> int | None:
        try:
            return parse_value(text, "bigint")
        except ValueError:
            return None

    huge_exp = "9" * 30
    expected = {text: try_parse_bigint(text) for text in inputs}
    expected |= {
        f"0e{huge_exp}": 0,
        f"1e{huge_exp}": None,
        f"1e-{huge_exp}": None,
        "1e2147483647": None,
    }
    df = create_local_df(
        spark, [(text,) for text in expected], "text string"
    ).repartition(1)
    assert dict(df.select("text", whole_number(col("text"))).collect()) == expected


def test_loaded_records_match_reference_reader(spark, book):
    assert_same_rows(load_exports_by_header(spark, book), reference_read(book))


def test_edge_case_lines_match_reference_reader_on_large_data_paths(
    spark, odd_book, as_if_large
):
    assert_same_rows(load_exports_by_header(spark, odd_book), reference_read(odd_book))


def test_empty_input_returns_no_records(spark, tmp_path):
    assert load_exports_by_header(
        spark, made_up.write_tables(tmp_path, loan_lines=[])
    ).isEmpty()


def test_every_line_is_parsed_as_header_or_record_or_quarantined(spark, tmp_path):
    headerless_row = {"file_id": 7, "byte_offset": 8, "line": "1"}
    source = made_up.write_tables(
        tmp_path / "in",
        loan_lines=[*made_up.make_loan_line_rows(FILES), headerless_row],
    )
    output = str(tmp_path / "out")
    records_df = load_exports_by_header(spark, source, output).orderBy(
        "file_id", "byte_offset"
    )
    actual_df = records_df.select(
        "loan_id", "user_id", "total_loan", "use", "industry", "is_default"
    )
    assert [tuple(row) for row in actual_df.collect()] == [
        (7, 9007199254740993, 0.015, 1000, "007", None),
        (8, None, -made_up.INF, None, 'a, "b"', None),
        *[(5, None, None, None, None, None)] * 2,
    ]

    rejected_df = (
        open_release(spark, output).read("quarantine").orderBy("file_id", "byte_offset")
    )
    assert [
        (row.file_id, row.reason, row.bad_column) for row in rejected_df.collect()
    ] == [
        (1, "header", None),
        (1, "bad_value", "user_id"),
        (1, "bad_value", "use"),
        *(
            (1, reason, None)
            for reason in ("missing_id", "field_count", "quoting", "blank")
        ),
        *((file_id, "no_header", None) for file_id in (2, 2, 3, 3, 4, 4, 7)),
    ]

    types_df = (
        open_release(spark, output).read("column_types").orderBy("file_id", "position")
    )
    assert [tuple(row) for row in types_df.drop("position").collect()] == [
        (1, "industry", 5, "string"),
        (1, "loan_id", 4, "int"),
        (1, "note", 1, "string"),
        (1, "note", 0, "empty"),
        (1, "user_id", 4, "double"),
        (1, "total_loan", 5, "double"),
        (1, "use", 4, "bigint"),
        (5, "loan_id", 0, "empty"),
        (6, "loan_id", 2, "int"),
    ]


def test_loads_csv_files_and_overwrites_output_on_rerun(spark, tmp_path):
    export_dir = tmp_path / "exports"
    output = str(tmp_path / "out")
    export_dir.mkdir()
    (export_dir / "a.csv").write_bytes("\r\n".join(FILES[1]).encode())
    assert load_exports_by_header(spark, str(export_dir), output).count() == 2
    (export_dir / "b.csv").write_bytes("\n".join(FILES[6]).encode())
    records_df = load_exports_by_header(spark, str(export_dir), output)
    assert sorted(row.loan_id for row in records_df.collect()) == [5, 5, 7, 8]
    rejected_rows = open_release(spark, output).read("quarantine").collect()
    assert open_release(spark, output).facts == {"n_accepted": 4, "n_rejected": 6}
    assert len(rejected_rows) == 6 and all(
        row.file_path.endswith("a.csv") for row in rejected_rows
    )
