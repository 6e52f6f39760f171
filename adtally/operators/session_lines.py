"""Validate each line of the session CSV files against its own file's header."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.text import parse_strictly
from adtally.operators.joins import join_dimension
from adtally.operators.verdicts import (
    OK,
    fail_unless_ok,
    is_ok,
    with_validation_results,
)
from adtally.schemas import FILE_LINE, VISIT
from adtally.scratch import materialize

# Files are loaded in file name order.
LINE_ORDER = ("file_name", "line_no")

# Matches one RFC 4180 field: either quoted with inner quotes doubled, or without quotes and commas.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'


def validate_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Return each non-empty data line with a ``verdict`` and, if that is 'ok', its typed visit columns.

    ``lines`` has file_name, line_no and line, and line 1 is the header. The verdict is the first match
    among 'bad_header' (missing, or not listing each visit column exactly once), 'bad_shape' (malformed quoting
    or a field count that differs from the header's), 'missing_user', 'bad_value' and 'ok'. With ``strict``,
    any verdict other than 'ok' fails the job.
    """
    line = F.col("line")
    lines = lines.withColumn(
        "line",
        F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line),
    )
    data_lines = lines.filter((F.col("line_no") != 1) & (line != ""))
    parsed = join_dimension(
        data_lines, _parse_headers(lines), ["file_name"], "left"
    ).withColumn("_fields", _split_fields(line))

    raw_fields = {
        _text_column_name(name): F.get("_fields", F.get("_indexes", index))
        for index, name in enumerate(VISIT.names)
    }
    parsed = parsed.withColumns(raw_fields)
    parsed = parsed.withColumns(
        {
            _text_column_name(name): _unquote(F.col(_text_column_name(name)))
            for name in VISIT.names
        }
    )
    parsed = parsed.withColumns(
        {
            field.name: parse_strictly(
                F.col(_text_column_name(field.name)), field.dataType
            )
            for field in VISIT
        }
    )

    parse_failures = [
        (F.col(_text_column_name(name)) != "") & F.isnull(name) for name in VISIT.names
    ]
    verdict = (
        F.when(F.isnull("_width"), "bad_header")
        .when(~F.equal_null(F.array_size("_fields"), "_width"), "bad_shape")
        .when(F.col(_text_column_name("user_id")) == "", "missing_user")
        .when(reduce(or_, parse_failures), "bad_value")
        .otherwise(OK)
    )
    if strict:
        verdict = fail_unless_ok(
            verdict, F.format_string("%s line %d", "file_name", "line_no")
        )
    return with_validation_results(
        parsed.withColumn("verdict", verdict), FILE_LINE.names, ["verdict"], VISIT.names
    )


def get_valid_lines(validated: DataFrame) -> DataFrame:
    """Return the file name, line number and typed visit columns of each valid line."""
    return validated.filter(is_ok()).select(*LINE_ORDER, *VISIT.names)


def get_rejected_lines(validated: DataFrame) -> DataFrame:
    """Return each invalid line with its text and rejection reason."""
    return validated.filter(~is_ok()).select(
        *FILE_LINE.names, F.col("verdict").alias("reason")
    )


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Return each file's visit column indexes and field count. The count is null if the header is invalid."""
    names = F.col("names")
    headers = lines.filter(F.col("line_no") == 1).withColumn(
        "names", F.transform(_split_fields(F.col("line")), _unquote)
    )
    is_valid_header = F.forall(
        F.lit(VISIT.names),
        lambda name: F.size(names) - F.size(F.array_remove(names, name)) == 1,
    )
    indexes = F.transform(
        F.lit(VISIT.names), lambda name: (F.array_position(names, name) - 1).cast("int")
    )
    layouts = headers.select(
        "file_name",
        F.when(is_valid_header, F.size(names)).alias("_width"),
        indexes.alias("_indexes"),
    )
    return materialize(layouts)


def _split_fields(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes. Return null if the quoting is malformed."""
    terminated = F.concat(line, F.lit(","))
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        terminated.rlike(rf"\A(?:(?:{_FIELD_PATTERN}),)*+\z"),
        F.regexp_extract_all(terminated, F.lit(f"({_FIELD_PATTERN}),"), 1),
    )


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.trim(F.when(field.startswith('"'), unescaped).otherwise(field))


def _text_column_name(name: str) -> str:
    return f"_text_of_{name}"
