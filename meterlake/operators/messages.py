"""Parsing and validation of JSON payloads from the live trip feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType, TimestampNTZType, VariantType

from meterlake.functions.expressions import all_of, literal
from meterlake.schemas import TRIP_SCHEMA

# The feed's timestamp format: yyyy-MM-ddTHH:mm:ss with optional fractional seconds.
_TIME_PATTERN = r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?\z"

_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "malformed",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def parse_messages(
    messages_df: DataFrame, schema: StructType = TRIP_SCHEMA
) -> DataFrame:
    """Parse each message's ``payload``, adding a ``readable`` flag and the top-level fields in ``schema``.

    A payload is readable if it is a JSON object in which every schema field is absent, null or of the expected
    type; unknown fields are ignored. The fields of an unreadable payload are all null.

    Spark's parser is strict about numbers but coerces any value to a string and accepts many timestamp formats.
    Strings are therefore parsed as variants, which preserve the JSON type, and timestamps as strings, which are
    validated against the feed's format.
    """
    parse_schema = StructType()
    field_exprs = {}
    checks = ["parsed IS NOT NULL", "parsed.malformed IS NULL"]
    for field in schema:
        raw = f"parsed.{field.name}"
        if isinstance(field.dataType, TimestampNTZType):
            parse_schema.add(field.name, StringType())
            value_expr = f"try_cast({raw} AS timestamp_ntz)"
            checks.append(
                f"{raw} IS NULL OR ({raw} RLIKE {literal(_TIME_PATTERN)} AND {value_expr} IS NOT NULL)"
            )
        elif isinstance(field.dataType, StringType):
            parse_schema.add(field.name, VariantType())
            value_expr = f"try_cast({raw} AS string)"
            checks.append(
                f"{raw} IS NULL OR schema_of_variant({raw}) IN ('STRING', 'VOID')"
            )
        else:
            parse_schema.add(field)
            value_expr = raw
        field_exprs[field.name] = value_expr
    return (
        messages_df.withColumn(
            "parsed",
            F.from_json(
                "payload",
                parse_schema.add("malformed", StringType()),
                _STRICT_JSON_OPTIONS,
            ),
        )
        .selectExpr("*", f"{all_of(checks)} AS readable")
        .selectExpr(
            *messages_df.columns,
            "readable",
            *(
                f"if(readable, {sql}, NULL) AS {name}"
                for name, sql in field_exprs.items()
            ),
        )
    )
