"""Tests for feed payload parsing. All payloads, including the malformed ones, are synthetic."""

import json
import re
from datetime import datetime

import pytest

from meterlake.operators.messages import parse_messages
from meterlake.queries.streams import stream_bronze_ingest
from meterlake.schemas import MESSAGE_SCHEMA, PICKUP, TRIP_COLUMNS, TRIP_SCHEMA
from tests.building import make_dataframe
from tests.comparing import assert_same_rows, run_sql

VALID_PAYLOADS = {
    "{}": {},
    ' {"vendorid": 2, "ratecodeid": null}\n': {"vendorid": 2},
    '{"extra": 1, "mta_tax": 5e-1}': {"extra": 1.0, "mta_tax": 0.5},
    '{"VendorID": "x", "device": {"vendorid": "x"}, "trace": [1], "malformed": 1}': {},
    '{"passenger_count": 9223372036854775807, "store_and_fwd_flag": null}': {
        "passenger_count": 2**63 - 1
    },
    '{"store_and_fwd_flag": " \\"é\\u00e9\\n"}': {"store_and_fwd_flag": ' "éé\n'},
    '{"store_and_fwd_flag": ""}': {"store_and_fwd_flag": ""},
    f'{{"{PICKUP}": "2024-03-10T02:30:00.25"}}': {
        PICKUP: datetime(2024, 3, 10, 2, 30, 0, 250_000)
    },
}
INVALID_TIMESTAMPS = [
    "2024-02-30T10:00:00",
    "2024-01-01T24:00:00",
    "2024-01-01 10:00:00",
    "2024-01-01T10:00",
    "2024-01-01",
]
INVALID_TIMESTAMPS += [
    "2024-01-01T10:00:00Z",
    "2024-01-01T10:00:00.",
    "2024-01-01T10:00:00\n",
    "now",
    "",
    1704103200,
]
MALFORMED_PAYLOADS = [
    *(None, "", "  ", "null", "17", '"text"', "[]", '[{"vendorid": 1}]', "no carrier"),
    *(
        '{"vendorid": 1',
        '{"vendorid": 1, "trace": [1, 2',
        '{"vendorid": 1,}',
        "{'vendorid': 1}",
        '{"extra": NaN}',
    ),
    *(
        json.dumps({"extra": 1, "vendorid": value})
        for value in (1.5, 2**31, "1", "", True, [1])
    ),
    *(json.dumps({"extra": value}) for value in ("n/a", "NaN", "1.5", {})),
    *(
        json.dumps({"store_and_fwd_flag": value})
        for value in (1, False, ["N"], {"a": 1})
    ),
    *(json.dumps({"extra": 1, PICKUP: value}) for value in INVALID_TIMESTAMPS),
]


def parsed(spark, payloads):
    rows = parse_messages(
        make_dataframe(
            spark, ({"payload": payload} for payload in payloads), MESSAGE_SCHEMA
        )
    ).collect()
    return {
        row.payload: (
            row.readable,
            {n: row[n] for n in TRIP_COLUMNS if row[n] is not None},
        )
        for row in rows
    }


def reference_parse_payload(payload):
    """Parse a payload with Python's JSON parser and return its trip columns, or None if it is malformed."""
    allowed_types = {
        "int": [int],
        "bigint": [int],
        "double": [int, float],
        "string": [str],
        "timestamp_ntz": [str],
    }
    try:
        record = json.loads(payload)
        fields = {
            name: record[name] for name in TRIP_COLUMNS if record.get(name) is not None
        }
        for name, value in fields.items():
            dtype = TRIP_SCHEMA[name].dataType.simpleString()
            if type(value) not in allowed_types[dtype]:
                return None
            if dtype == "timestamp_ntz":
                fields[name] = datetime.fromisoformat(
                    re.fullmatch(r"[\d-]{10}T[\d:]{8}(\.\d+)?", value).group()
                )
    except (AttributeError, TypeError, ValueError):
        return None
    return fields


def test_parses_valid_payloads(spark):
    assert parsed(spark, VALID_PAYLOADS) == {
        payload: (True, fields) for payload, fields in VALID_PAYLOADS.items()
    }


def test_malformed_payloads_are_unreadable_with_all_fields_null(spark):
    assert parsed(spark, MALFORMED_PAYLOADS) == dict.fromkeys(
        MALFORMED_PAYLOADS, (False, {})
    )


@pytest.mark.parametrize("tables", ["medium_tables", "odd_tables", "empty_tables"])
def test_stream_ingest_matches_reference_parser(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = []
    for message in run_sql(
        data_dir, "SELECT DISTINCT * FROM trip_messages"
    ).to_pylist():
        fields = reference_parse_payload(message["payload"])
        expected.append(message | {"readable": fields is not None} | (fields or {}))
    result_df = stream_bronze_ingest(spark, data_dir)
    assert_same_rows(result_df, make_dataframe(spark, expected, result_df.schema))
