"""Shared parser helpers: strict JSON parsing and the `status` column that flags rejected rows."""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, expr, from_json, lit

from tagtide.frames import with_column_once

IS_OK = "status = 'ok'"

_SENTINEL_FIELD = f"seal_{secrets.token_hex(12)}"
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def with_json_object(
    df: DataFrame, output_col: str, text: Column, schema: str
) -> DataFrame:
    """Parse `text` into a struct column that is null unless the text is exactly one JSON object.

    `from_json` alone returns partial results for truncated documents and ignores trailing text.
    Wrapping the text in an array, followed by a sentinel element, detects both in a single pass.
    The array and the sentinel use a random field name, so the input cannot spoof either.
    """
    wrapped = concat(
        lit(f'{{"{_SENTINEL_FIELD}":['), text, lit(f',{{"{_SENTINEL_FIELD}":true}}]}}')
    )
    item_schema = schema.replace("struct<", f"struct<{_SENTINEL_FIELD}: boolean, ", 1)
    parsed = from_json(
        wrapped, f"{_SENTINEL_FIELD} array<{item_schema}>, corrupt string", _STRICT_JSON
    )
    items = f"{output_col}.{_SENTINEL_FIELD}"
    is_valid = f"{output_col}.corrupt IS NULL AND size({items}) = 2 AND get({items}, 1).{_SENTINEL_FIELD}"
    document = expr(f"if({is_valid}, get({items}, 0), NULL)")
    return with_column_once(df, output_col, parsed).withColumn(output_col, document)


def first_failure(**conditions: str) -> Column:
    """Build a status column with the name of the first SQL condition that is true, or `ok`."""
    cases = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in conditions.items()
    )
    return expr(f"CASE {cases} ELSE 'ok' END")


def rejects(
    parsed: DataFrame, id_col: str, content_col: str, passes: str = IS_OK
) -> DataFrame:
    """Return the rows that fail the `passes` predicate, in the quarantine schema all jobs share."""
    rejected = parsed.filter(f"NOT ({passes})").selectExpr(
        f"bigint({id_col}) AS source_id",
        f"{content_col} AS content",
        "status AS reason",
    )
    return rejected.hint("rebalance")


def load_status(received_col: str, accepted_col: str) -> Column:
    """Build a load status column: `OK` if every received row was accepted, otherwise `!!`."""
    return expr(f"if({received_col} = {accepted_col}, 'OK', '!!')")
