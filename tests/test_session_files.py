"""Tests for writing, reading and validating session CSV files. The malformed lines are synthetic."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from adtally.operators.session_lines import validate_lines
from adtally.schemas import FILE_LINE, VISIT
from adtally.sources.session_files import HEADER, export_visits, read_export, read_lines
from tests.support import assert_rows, make_dataframe, make_visit


def validate(spark, *lines, strict=False):
    rows = [
        ("visits.csv", line_no, line) for line_no, line in enumerate(lines, start=1)
    ]
    return (
        validate_lines(spark.createDataFrame(rows, FILE_LINE), strict)
        .orderBy("line_no")
        .collect()
    )


def test_columns_resolve_by_name_despite_quotes_and_whitespace(spark):
    header = 'note,"session_duration", bounce_rate ,page_views,visit_date,user_id\r'
    (row,) = validate(
        spark, header, "\r", '"a, ""b""", 60 ,"0.50",,2024-02-29," -7 "\r'
    )
    assert (row.line_no, row.verdict) == (3, "ok")
    assert [row[name] for name in VISIT.names] == [-7, date(2024, 2, 29), None, 0.5, 60]


def test_verdict_reports_first_failed_validation_rule(spark):
    cases = {
        "1,,,,": "ok",
        " ": "bad_shape",
        "1,,,": "bad_shape",
        "1,,,,,": "bad_shape",
        '1,,,,"6': "bad_shape",
        '1,,,,"6"0': "bad_shape",
        '"",never,,,': "missing_user",
        "1,2023-02-29,,,": "bad_value",
        "1,,2147483648,,": "bad_value",
        '1,,,"0,5",': "bad_value",
        "1,,,,6\r\r": "bad_value",
        '1,,,,"' + 'x""' * 100_000 + '"': "bad_value",
        HEADER: "bad_value",
    }
    assert [row.verdict for row in validate(spark, HEADER, *cases)] == list(
        cases.values()
    )


@pytest.mark.parametrize(
    "header", ["", HEADER.upper(), f"{HEADER},user_id", f'"{HEADER}']
)
def test_bad_header_rejects_entire_file(spark, header):
    assert [row.verdict for row in validate(spark, header, "1,,,,", HEADER)] == [
        "bad_header"
    ] * 2


def test_strict_mode_error_identifies_rejected_line(spark):
    with pytest.raises(PySparkException, match="visits.csv line 3 rejected: bad_shape"):
        validate(spark, HEADER, "1,,,,", "1", strict=True)


def test_line_numbers_are_correct_across_file_splits(spark, tmp_path, either_join):
    files = {
        "a b+c.csv": [f"{n}\r" if n % 7 else "" for n in range(3000)],
        "b.csv": ["x", "y\rz"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes("\n".join(lines).encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        lines = read_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = [
        (name, n, line)
        for name, content in files.items()
        for n, line in enumerate(content, start=1)
    ]
    assert_rows(
        [(Path(row.file_name).name, row.line_no, row.line) for row in lines], expected
    )


def test_second_export_replaces_first_and_round_trips(spark, tmp_path):
    location = str(tmp_path)
    export_visits(make_dataframe(spark, [make_visit(9)], VISIT), location)
    visits_df = make_dataframe(
        spark,
        [
            make_visit(1, bounce_rate=0.00001),
            make_visit(2, None, visit_date=None),
            make_visit(2),
        ],
        VISIT,
    )
    folder = export_visits(visits_df.repartition(2), location)

    assert {
        path.read_text().splitlines()[0] for path in Path(folder).glob("*.csv")
    } == {HEADER}
    assert_rows(read_export(spark, location).drop("line"), visits_df)
    assert_rows(
        spark.read.csv(location, VISIT, header=True, recursiveFileLookup=True),
        visits_df,
    )
    assert_rows(
        validate_lines(read_lines(spark, location), strict=True).select(*VISIT.names),
        visits_df,
    )


def test_incomplete_export_is_skipped(spark, tmp_path):
    export_visits(make_dataframe(spark, [make_visit(9)], VISIT), str(tmp_path))
    (tmp_path / "export-00000002").mkdir()
    assert read_export(spark, str(tmp_path)).first().line == "9,2024-08-01,1,0.5,60"
    assert export_visits(make_dataframe(spark, [], VISIT), str(tmp_path)).endswith(
        "export-00000003"
    )
