"""Small test tables. All values, including the corrupted ones, are synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from loanlens.schema import LOAN_COLUMNS, LOANS, TABLES

NAN, INF = float("nan"), float("inf")
HEADER = ",".join(LOAN_COLUMNS)
START = datetime(2021, 1, 1)

_EDGE_CASE_LABELS = [
    "北岸",
    "north",
    "North",
    " north",
    "-1",
    "",
    None,
    'say "hi", twice',
    "a\\",
    "😀",
    "ｚ",
]
_EDGE_CASE_VALUES = {
    "user_id": [None, 1, 1, 1, 1, 2, 3, 4, 5, 6, 7, 8, -9, 2**62, 2**62 + 1],
    "total_loan": [
        None,
        NAN,
        INF,
        -INF,
        0.0,
        -0.0,
        -500.0,
        999.99,
        1000.0,
        1e15,
        8000.5,
        12000.0,
    ],
    "year_of_loan": [None, 0, -1, 1, 3, 3, 5, 5, 50, 51],
    "monthly_payment": [None, NAN, INF, 0.0, -3.0, 0.01, 120.25, 400.0, 400.0],
    "class": ["A", "A", "B", "a", None, ""],
    "sub_class": ["A1", "A2", "-1", None],
    "work_type": _EDGE_CASE_LABELS[:7],
    "employer_type": _EDGE_CASE_LABELS,
    "industry": _EDGE_CASE_LABELS,
    "work_year": [
        None,
        "< 1 year",
        "1 year",
        "5 years",
        "6 years",
        "10+ years",
        "10+ Years",
        "n/a",
    ],
    "censor_status": [None, 0, 1, 2, -1],
    "house_loan_status": [None, 0, 1],
    "issue_date": [
        *(
            None,
            "-1",
            "",
            "unknown",
            "2015/7/1",
            "2016-13-01",
            "2016-00-01",
            "２０１５-07-01",
        ),
        *(
            "2015-07-01",
            "2015/07/31",
            "2015😀08",
            "2015-12-01 10:00",
            "2016-01-05",
            "2017-03-09",
        ),
        *("1999-11-30", "2018\n06"),
    ],
    "earlies_credit_mon": [
        *(
            None,
            "-1",
            "",
            "Aug-2001",
            "aug-2001",
            "Xyz-2001",
            "Aug-01",
            "3-Feb",
            "Dec-2021",
        ),
        *("Jan-2016", "Nov1990", "2001", "May-2001\n"),
    ],
    "debt_loan_ratio": [None, NAN, -1.0, 999.0, 1.23456789, 17.5],
    "f3": [None, NAN, 0.0, -0.0, 2.0, -INF],
    "is_default": [None, 0, 0, 0, 1, 1, 2, -1],
}
_EDGE_CASE_NUMBERS = [
    *(
        "N/A",
        "NaN",
        "12.5%",
        '"9,000.00"',
        "１２",
        "1e3",
        "+5",
        " 5",
        "5 ",
        "5.",
        ".5",
        "-",
        "--1",
    ),
    *(
        "2147483647",
        "2147483648",
        "-2147483648",
        "9223372036854775807",
        "9223372036854775808",
    ),
    *(
        "0000000000000000000000007",
        "-0",
        "-0.0",
        "3.0",
        '"3"',
        '""',
        "",
        "-0.001",
        "9" * 320,
    ),
    *("999.99999999999999999999", "-1000.000", "-1000.01"),
]


def loan(loan_id: int, **values) -> dict:
    """Build a valid loan record, with column overrides from ``values``."""
    defaults_by_type = {"string": "x", "double": 1.0, "int": 1, "bigint": 1}
    record = {
        field.name: defaults_by_type[field.dataType.simpleString()] for field in LOANS
    }
    record.update(
        total_loan=12000.0, year_of_loan=3, monthly_payment=400.0, is_default=0
    )
    record.update(
        work_year="2 years", issue_date="2015-07-01", earlies_credit_mon="Aug-2001"
    )
    return record | {"loan_id": loan_id} | values


def make_delivery(delivery_id: int, loan_id: int, day: int | None, **values) -> dict:
    """Build a loan delivery whose ``changed_at`` is ``day`` days after ``START``, or null."""
    changed_at = None if day is None else START + timedelta(days=day)
    metadata = {
        "delivery_id": delivery_id,
        "changed_at": changed_at,
        "received_at": START,
    }
    return metadata | loan(loan_id, **values)


def csv_line(record: dict, columns=LOAN_COLUMNS) -> str:
    """Serialize a record as a line of a CSV export."""
    fields = ("" if record[name] is None else str(record[name]) for name in columns)
    return ",".join(
        '"' + text.replace('"', '""') + '"' if set(text) & set('",\n') else text
        for text in fields
    )


def make_dirty_lines(n: int, seed: int = 3) -> list[str]:
    """Generate CSV export lines, about half of them malformed."""
    rng = random.Random(seed)
    lines = [HEADER, "", "   ", "\t", "loan_id", "\ufeff" + HEADER]
    lines += ['"loan_id"' + HEADER[7:], "," * 41]
    while len(lines) < n:
        overrides = {
            "industry": rng.choice(_EDGE_CASE_LABELS),
            "employer_type": rng.choice(_EDGE_CASE_LABELS),
        }
        overrides["work_year"] = rng.choice(_EDGE_CASE_VALUES["work_year"])
        fields = csv_line(loan(rng.randrange(40), **overrides)).split(",")
        corruption = rng.randrange(16)
        index = rng.randrange(len(fields))
        if corruption < 4:
            fields[rng.choice([0, 1, 2, 2, 2, 3, 5, -1])] = rng.choice(
                _EDGE_CASE_NUMBERS
            )
        elif corruption == 4:
            fields = fields[:index]
        elif corruption == 5:
            fields.insert(index, "extra")
        elif corruption in (6, 7):
            fields[index] = rng.choice(
                ['"', 'a"b', '"a"b', '"a" ', '"""', '""""', '"a""', '","']
            )
        elif corruption == 8:
            fields = [field if '"' in field else f'"{field}"' for field in fields]
        lines.append(",".join(fields))
    return lines


def make_loan_line_rows(files: dict[int, list[str]]) -> list[dict]:
    """Build ``loan_lines`` rows from a mapping of file ID to lines."""
    rows = []
    for file_id, lines in files.items():
        offset = 0
        for line in lines:
            rows.append({"file_id": file_id, "byte_offset": offset, "line": line})
            offset += len(line.encode()) + 1
    return rows


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Build the five tables with nulls, NaN, duplicates, ties and a hot key in a third of rows."""
    rng = random.Random(seed)

    def sample_edge_cases() -> dict:
        values = {
            name: rng.choice(choices) for name, choices in _EDGE_CASE_VALUES.items()
        }
        rate = rng.randrange(500, 2500) / 100
        return values | {"interest": rate, "f0": float(rng.randrange(9))}

    def add_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * (len(rows) // 2)
        return rng.sample(rows, len(rows))

    def sample_time() -> datetime:
        # Whole days produce ties and exact horizon boundaries; a microsecond lands just past them.
        days = rng.randrange(0, 330, 15)
        return START + timedelta(days=days, microseconds=rng.choice([0, 0, 1]))

    loans = [loan(0, user_id=1)]
    loans += [
        loan(loan_id, **sample_edge_cases()) for loan_id in range(-5, 400) if loan_id
    ]
    deliveries = [
        make_delivery(
            i, rng.choice([7, 7, rng.randrange(340, 440)]), None, **sample_edge_cases()
        )
        | {
            "changed_at": rng.choice(
                [None, sample_time(), sample_time(), sample_time()]
            )
        }
        for i in range(400)
    ]
    applications = [
        loan(
            loan_id,
            **sample_edge_cases() | rng.choice([{}, {"industry": "new", "class": "Z"}]),
        )
        | {
            "applied_at": rng.choice(
                [None, sample_time(), datetime(2021, 3, 14, 2, 30)]
            )
        }
        for loan_id in range(1000, 1150)
    ]
    scores = {}
    for _ in range(900):
        key = (
            rng.choice([7, rng.randrange(340, 440)]),
            rng.choice(["fine", "fine", "Coarse", "é"]),
            sample_time(),
        )
        edge_case_score = rng.choice(
            [None, NAN, INF, -1.0, 0.0, -0.0, 1.0, 0.3, 0.7, 1.5]
        )
        scores[key] = {
            "score": (
                rng.random()
                if key[1] == "fine" and rng.random() < 0.8
                else edge_case_score
            ),
            "prediction": rng.choice([None, NAN, -1.0, 0.0, 0.0, 0.0, 1.0, 1.0]),
            "is_default": rng.choice(_EDGE_CASE_VALUES["is_default"]),
        }
    scores[5, "unusable", START] = {
        "score": None,
        "prediction": None,
        "is_default": None,
    }
    scores[5, "no defaults", START] = {"score": 0.5, "prediction": 0.0, "is_default": 0}
    lines = make_dirty_lines(500)
    return {
        "loans": add_duplicates(loans),
        "loan_deliveries": add_duplicates(deliveries),
        "loan_applications": add_duplicates(applications),
        "legacy_scores": add_duplicates(
            [
                dict(zip(("loan_id", "scorecard", "scored_at"), key)) | row
                for key, row in scores.items()
            ]
        ),
        "loan_lines": make_loan_line_rows(
            {
                1: lines[:300],
                2: lines[300:] + [HEADER],
                3: [HEADER],
                4: [""],
                5: [csv_line(loan(1))] * 3,
            }
        ),
    }


def write_parquet_file(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows to a single Parquet file using the schema of ``table_name``."""
    path.parent.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(rows, to_arrow_schema(TABLES[table_name]))
    # Omit statistics: other engines use them for data skipping without accounting for NaN.
    pq.write_table(table, path, write_statistics=False)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write each table as a Parquet file in ``folder`` and return the folder's path."""
    for name, rows in tables.items():
        write_parquet_file(folder / f"{name}.parquet", name, rows)
    return str(folder)
