"""Serialize and deserialize JSON messages, for both batch and streaming DataFrames."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType, VariantType

from adtally.functions.text import format_iso_timestamp, parse_strictly
from adtally.operators.cleaning import nullify_non_finite
from adtally.operators.text_limits import first_overlong_column
from adtally.operators.verdicts import (
    OK,
    fail_unless_ok,
    is_ok,
    with_validation_results,
)
from adtally.schemas import DATE, LONG, TEXT, TIMESTAMP, get_length_limits, schema_of

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_FIELD = "_end_mark"
_STRING_ENCODED_TYPES = (DATE, TIMESTAMP)

# Matches a JSON array, object, boolean or number that Spark has coerced to a string.
_STRINGIFIED_JSON_PATTERN = (
    r'\A(?:[\[{]|(?:true|false|-?[0-9.]+(?:[eE][-+]?[0-9]+)?|"-?Infinity")\z)'
)


def encode_messages(df: DataFrame, schema: StructType) -> DataFrame:
    """Serialize each row's ``schema`` fields to a JSON object in ``value``, preserving ``seq`` if present.

    Nulls are written explicitly, non-finite numbers are encoded as null and timestamps keep microsecond precision.
    """
    fields = [
        (
            format_iso_timestamp(F.col(field.name)).alias(field.name)
            if field.dataType == TIMESTAMP
            else F.col(field.name)
        )
        for field in schema
    ]
    passthrough_cols = ["seq"] if "seq" in df.columns else []
    value = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return nullify_non_finite(df).select(*passthrough_cols, value.alias("value"))


def decode_messages(
    messages: DataFrame, schema: StructType, strict: bool = False
) -> DataFrame:
    """Parse and validate messages, adding a ``verdict``, the invalid ``field`` and the typed fields of ``schema``.

    The verdict is the first match among 'bad_json' (not a standard JSON object), 'missing_key' (a field is
    absent; an explicit null counts as present), 'bad_value' (a field violates its type or length limit)
    and 'ok'. The typed fields are null unless the verdict is 'ok'. With ``strict``, any other verdict
    raises an error.

    Every message is first parsed directly to the column types. This reads missing or mistyped fields as null and
    accepts any JSON value as a string, so the few ambiguous messages are reparsed to check their JSON types.
    """
    parsed_df = _with_json_types(_with_typed_fields(messages, schema), schema)
    missing_field = F.coalesce(
        *(F.when(~F.array_contains("_keys", name), name) for name in schema.names)
    )
    mistyped_field = F.coalesce(
        *(F.when(_has_type_mismatch(field), field.name) for field in schema)
    )
    is_reparsed = F.isnotnull("_json")
    invalid_field = F.when(is_reparsed, mistyped_field)
    if limits := get_length_limits(schema):
        invalid_field = F.coalesce(invalid_field, first_overlong_column(limits))
    parsed_df = parsed_df.withColumns(
        {"_missing": F.when(is_reparsed, missing_field), "_faulty": invalid_field}
    )

    status = (
        F.when(F.col("_in_doubt") & ~is_reparsed, "bad_json")
        .when(F.isnotnull("_missing"), "missing_key")
        .when(F.isnotnull("_faulty"), "bad_value")
        .otherwise(OK)
    )
    if strict:
        status = fail_unless_ok(
            status, F.concat_ws(" ", F.lit("message"), F.col("seq").cast("string"))
        )
    validation_cols = {"verdict": status, "field": F.coalesce("_missing", "_faulty")}
    return with_validation_results(
        parsed_df.withColumns(validation_cols),
        messages.columns,
        list(validation_cols),
        schema.names,
    )


def get_valid_messages(decoded_df: DataFrame, schema: StructType) -> DataFrame:
    """Return the sequence number and typed fields of each valid message."""
    return decoded_df.filter(is_ok()).select("seq", *schema.names)


def rejected_messages(decoded_df: DataFrame) -> DataFrame:
    """Return each invalid message with its raw payload, rejection reason and first invalid field."""
    return decoded_df.filter(~is_ok()).select(
        "seq", F.col("verdict").alias("reason"), "field", "value"
    )


def _with_typed_fields(messages: DataFrame, schema: StructType) -> DataFrame:
    """Add the fields of ``schema``. All are null unless the message is a single JSON object."""
    wire_types = {
        field.name: TEXT if field.dataType in _STRING_ENCODED_TYPES else field.dataType
        for field in schema
    }
    temporal_fields = [
        field for field in schema if field.dataType in _STRING_ENCODED_TYPES
    ]
    return (
        messages.withColumn("_items", _parse_with_sentinel(wire_types))
        .withColumn(
            "_object", F.when(_has_sentinel(F.col("_items")), F.get("_items", 0))
        )
        .select(*messages.columns, "_object.*")
        .withColumns(
            {
                field.name: parse_strictly(F.col(field.name), field.dataType)
                for field in temporal_fields
            }
        )
    )


def _with_json_types(parsed_df: DataFrame, schema: StructType) -> DataFrame:
    """Flag ambiguous messages in ``_in_doubt`` and, for well-formed ones, add ``_keys`` and ``_json`` (typed variants).

    The parser treats a syntax error inside a field it converts as a bad value and continues, so
    well-formedness is checked with a separate parse that converts no message fields.
    """
    pattern = F.lit(_STRINGIFIED_JSON_PATTERN)
    ambiguity_checks = [F.isnull(name) for name in schema.names]
    ambiguity_checks += [
        F.rlike(field.name, pattern) for field in schema if field.dataType == TEXT
    ]
    is_well_formed = F.col("value").rlike(r"\A\s*\{") & _has_sentinel(
        _parse_with_sentinel({})
    )
    variants = F.from_json(
        "value",
        schema_of(**dict.fromkeys(schema.names, VariantType())),
        _STRICT_JSON_OPTIONS,
    )
    flagged_df = parsed_df.withColumn("_in_doubt", F.greatest(*ambiguity_checks))
    reparsed_df = flagged_df.withColumn(
        "_json", F.when(F.col("_in_doubt") & is_well_formed, variants)
    )
    return reparsed_df.withColumn(
        "_keys", F.when(F.isnotnull("_json"), F.json_object_keys("value"))
    )


def _parse_with_sentinel(fields: Mapping[str, DataType]) -> Column:
    """Parse ``[message, sentinel]``, using the message's own hash as a sentinel value it cannot contain.

    Spark's parser stops after the first value and ignores trailing content. Finding the sentinel as the second
    element proves that the message was exactly one object, or null.
    """
    sentinel = F.xxhash64("value").cast("string")
    wrapped_json = F.concat(
        F.lit("["), "value", F.lit(f',{{"{_SENTINEL_FIELD}":'), sentinel, F.lit("}]")
    )
    return F.from_json(
        wrapped_json,
        ArrayType(schema_of(**fields, **{_SENTINEL_FIELD: LONG})),
        _STRICT_JSON_OPTIONS,
    )


def _has_sentinel(items: Column) -> Column:
    return F.get(items, 1)[_SENTINEL_FIELD] == F.xxhash64("value")


def _has_type_mismatch(field: StructField) -> Column:
    variant_col = f"_json.{field.name}"
    is_null = F.isnull(field.name)
    # An object with duplicate keys cannot be parsed as a variant.
    mismatch_if_null = (
        F.isnull(variant_col) | ~F.is_variant_null(variant_col)
        if field.nullable
        else True
    )
    is_non_string = F.coalesce(
        F.schema_of_variant(variant_col) != "STRING",
        F.rlike(field.name, F.lit(_STRINGIFIED_JSON_PATTERN)),
    )
    mismatch_if_parsed = is_non_string if field.dataType == TEXT else False
    return F.when(is_null, mismatch_if_null).otherwise(mismatch_if_parsed)
