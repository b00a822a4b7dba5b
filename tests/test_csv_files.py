"""Tests for loading and validating CSV exports. The malformed lines are synthetic."""

from pathlib import Path

import pytest

from ordermart import schemas
from ordermart.cli import main
from ordermart.jobs import star
from ordermart.sources import csv_files
from tests.support.compare import to_multiset
from tests.support.shop import at, make_df, to_money

PARSING_CASES = {
    schemas.INT: {
        "007": 7,
        "-3": -3,
        "+3": None,
        " 3": None,
        "3.0": None,
        "2147483648": None,
    },
    schemas.MONEY: {
        "-1.5": to_money(-1.5),
        "1.234": None,
        "1,5": None,
        "1e2": None,
        "123456789": None,
    },
    schemas.TIMESTAMP_NTZ: {
        "2018-11-04 00:30:00": at("2018-11-04 00:30"),
        "2017-02-30 10:00:00": None,
        "2017-01-01 24:00:00": None,
        "0000-00-00 00:00:00": None,
        "2017-01-01": None,
    },
}


@pytest.fixture
def exports(tmp_path):
    lines_by_file = {
        "customers": ['c1,ann,007," A ""B"", c ",vk'],
        "products": [],
        "orders_1": [
            'o1,c1,delivered,2017-08-01 10:00:00,0000-00-00 00:00:00,"",soon,,more',
            "",
        ],
        "orders_2": ["o2,c1"],
        "order_items": ["o1,1,p1,s1,,10.5,1", "o1,2,p2,s1,,2,1", "o1,3,p2,s1,,free,1"],
        "order_payments": ["o1,1,voucher,1,14.50"],
    }
    for name, lines in lines_by_file.items():
        (tmp_path / f"{name}.csv").write_text("\n".join(["any,header", *lines, ""]))
    return str(tmp_path)


def test_string_fields_preserve_quotes_commas_and_spaces(spark, exports):
    customers_df = csv_files.create_csv_source(spark, exports)("customers")
    assert to_multiset(customers_df) == to_multiset(
        [("c1", "ann", 7, ' A "B", c ', "vk")]
    )


def test_batch_and_streaming_parsers_keep_whitespace_only_and_very_wide_records(
    spark, tmp_path
):
    raw_lines = [
        "id,position",
        "  ",
        "",
        "\t",
        "id,position",
        "a,1" + "," * 300_000,
        '"b",2' + ',""' * 300_000,
    ]
    (tmp_path / "order_payments.csv").write_text("\r\n".join(raw_lines))
    (tmp_path / "order_payments_2.csv").write_text("\nafter an empty header\n")
    lines = [
        ("p.csv", line_no, "order_payments", text)
        for line_no, text in enumerate(raw_lines, 1)
    ]
    lines.append(("q.csv", 2, "order_payments", "after an empty header"))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 100_000)
    from_files = csv_files.create_csv_source(session, str(tmp_path))("order_payments")
    from_lines = csv_files.parse_lines(
        make_df(spark, schemas.CSV_LINES, lines), "order_payments"
    )
    expected_keys = {
        "  ": None,
        "\t": None,
        "id": None,
        "a": 1,
        "b": 2,
        "after an empty header": None,
    }
    assert (
        to_multiset(from_files)
        == to_multiset(from_lines)
        == to_multiset((*key, None, None, None) for key in expected_keys.items())
    )


def test_builds_warehouse_from_csv_files(spark, exports):
    assert to_multiset(star.warehouse_from_files(spark, exports)) == to_multiset(
        [("2017-Q3", 2, 1, 1, 2, 12.5)]
    )


def test_parse_errors_report_line_and_column(spark):
    raw_lines = ["header", "", '"o,1",1,,,', "o1,1", "o1,1,a,1,2,", 'o1,x,"a"",",1,y']
    lines = [
        ("p.csv", line_no, "order_payments", text)
        for line_no, text in enumerate(raw_lines, 1)
    ]
    errors_df = csv_files.find_malformed_lines(make_df(spark, schemas.CSV_LINES, lines))
    assert to_multiset(
        errors_df.select("line_no", "field_count", "fault", "column_name")
    ) == to_multiset(
        [
            (4, 2, "too_few_fields", None),
            (5, 6, "too_many_fields", None),
            (6, 5, "bad_value", "payment_sequential"),
        ]
    )


def test_line_numbers_are_preserved_across_file_splits(spark, exports, tmp_path):
    (tmp_path / "orders_3.csv").write_text(
        "".join(f"{line_no}\n" for line_no in range(1, 2001))
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    lines_df = csv_files.read_numbered_lines(session, exports).filter(
        "file_name LIKE '%orders_3.csv'"
    )
    expected = [(line_no, "orders", str(line_no)) for line_no in range(1, 2001)]
    assert to_multiset(lines_df.drop("file_name")) == to_multiset(expected)


def test_validate_command_reports_malformed_lines(spark, exports, tmp_path):
    main(["validate", exports, "--output", str(tmp_path / "faults")], spark)
    errors = spark.read.parquet(str(tmp_path / "faults")).collect()
    assert {(Path(row.file_name).name, row.line_no, row.fault) for row in errors} == {
        ("orders_1.csv", 2, "too_many_fields"),
        ("orders_2.csv", 2, "too_few_fields"),
        ("order_items.csv", 4, "bad_value"),
    }
