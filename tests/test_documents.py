"""Tests for JSON record detection and value parsing. The malformed inputs are synthetic."""

import json
import random
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from registrail.functions.json_source import is_valid
from registrail.functions.json_values import parse_value
from registrail.operators.documents import flatten
from registrail.operators.records import (
    extract_first_record,
    split_lines,
    with_first_record,
)
from registrail.schemas import BIGINT, DATE, FIELDS, INT, TEXT, Field, columns
from tests.support import assert_same_rows, to_multiset, create_df

UNPARSEABLE = object()
PARSE_CASES = {
    "business_id": {
        "7": 7,
        '"7"': 7,
        "2.5": 3,
        "-2.5": -3,
        '"0.49"': 0,
        "1e3": 1000,
        "9007199254740993.0": 2**53 + 1,
        "9007199254740993e0": 2**53 + 1,
        f"0.4{'9' * 45}": 0,
        "9223372036854775807": 2**63 - 1,
        "9223372036854775808": UNPARSEABLE,
        "1e400": UNPARSEABLE,
        '""': UNPARSEABLE,
        '"7d"': UNPARSEABLE,
        "true": UNPARSEABLE,
        "[7]": UNPARSEABLE,
        "null": None,
    },
    "name": {
        '" a "': " a ",
        '"null"': "null",
        "12": "12",
        "true": "true",
        "[1, {}]": "[1,{}]",
        "7.0": "7.0",
        "2.50": "2.50",
        "-0": "-0",
        "1E+2": "1E+2",
        "123456789012345678901234567890123456789012": "123456789012345678901234567890123456789012",
        '{"z": " }\\", ", "name": [1.0]}': '{"z":" }\\", ","name":[1.0]}',
    },
    "registration_date": {
        '"2020-02-29"': date(2020, 2, 29),
        '"1500-03-01"': date(1500, 3, 1),
        '"2021-02-29"': UNPARSEABLE,
        '"2020"': UNPARSEABLE,
        '"2020-02-29T00:00:00"': UNPARSEABLE,
        "20200229": UNPARSEABLE,
    },
    "verified": {
        "false": False,
        "0.0": False,
        "-2": True,
        "1e-400": True,
        "-0e5": False,
        '"YES"': True,
        '"f"': False,
        '"2"': UNPARSEABLE,
        '"on"': UNPARSEABLE,
        "{}": UNPARSEABLE,
        "null": None,
    },
    "entity_updated_at": {
        '"2024-03-10T02:30:00"': datetime(2024, 3, 10, 2, 30),
        '"2024-03-10 02:30:00.25-05:30"': datetime(2024, 3, 10, 2, 30, 0, 250_000),
        '"2024-03-10T02:30Z"': datetime(2024, 3, 10, 2, 30),
        '"2024-03-10T25:00:00"': UNPARSEABLE,
        '"2024-03-10"': UNPARSEABLE,
        "1710037800": UNPARSEABLE,
    },
}
JSON_FRAGMENTS = [
    '{"a":1}',
    "[1]",
    '"x"',
    "0",
    "1",
    "null",
    *"{}[],:\"'\\-.e \t\r",
    "\n",
    "\n",
    "é",
]


def test_flatten_parses_input_formats_for_each_type(spark):
    cases = []
    for field in FIELDS:
        for text, value in PARSE_CASES.get(field.name, {}).items():
            for segment in reversed(field.steps):
                text = f'{{"registration_number": "", "{segment}": {text}}}'
            cases.append({"raw_data": text, "column": field.name, "value": value})
    flattened_rows = (
        flatten(create_df(spark, cases, columns(raw_data=TEXT))).toArrow().to_pylist()
    )
    rows_by_text = {row["raw_data"]: row for row in flattened_rows}
    for case in cases:
        row, is_unparseable = (
            rows_by_text[case["raw_data"]],
            case["value"] is UNPARSEABLE,
        )
        assert row[case["column"]] == (None if is_unparseable else case["value"]), case
        assert row["verdict"] == ("unreadable" if is_unparseable else "loadable"), case
        assert [error["column_name"] for error in row["unreadable"]] == [
            case["column"]
        ] * is_unparseable


def test_unparseable_value_is_reported_verbatim(spark):
    text = r'{"\u0069d" : 1e400, "name": "\u00e9\n\ud83d\ude00", "entity": {"id": "7", "x": {}}}'
    row = flatten(
        create_df(spark, [{"raw_data": text}], columns(raw_data=TEXT))
    ).first()
    assert (row.unreadable, row.name, row.entity_id) == (
        [("business_id", "1e400")],
        "é\n😀",
        7,
    )


def test_loads_documents_exceeding_spark_parser_limits(spark):
    oversized_fields = [
        f'"x": "{"a" * 21_000_000}"',
        f'"{"k" * 60_000}": 1',
        f'"x": {"9" * 1100}',
        f'"x": {"[" * 1001}{"]" * 1001}',
        f'"x": {'{"id":' * 1001}2{"}" * 1001}',
    ]
    documents = [
        f'{{"id": 1, {x}, "registration_number": "A\\tB", "name": null}}'
        for x in oversized_fields
    ]
    files = [{"file_text": f"{text[:-1]}]\n{text}"} for text in documents]
    files_df = create_df(spark, files, columns(file_text=TEXT))
    assert to_multiset(split_lines(files_df).select("line_kind")) == {
        ("malformed",): 5,
        ("record",): 5,
    }
    flattened_df = flatten(with_first_record(files_df))
    actual_df = flattened_df.select(
        "verdict", "registration_number", "business_id", "name"
    )
    assert to_multiset(actual_df) == {("loadable", "A\tB", 1, None): 5}
    with pytest.raises(PySparkException, match="No variant can hold"):
        spark.range(1).select(parse_value(lit(documents[3]))).collect()


def test_is_valid_matches_strict_json_parser(spark):
    rng, texts = random.Random(1), []
    valid_json = '{"a": [1, {"b": -0.5e3, "c": [[], {}]}, "\\u00e9\\"]"], "d": {"e": null}, "f": true}'
    for _ in range(3000):
        offset = rng.randrange(len(valid_json))
        texts.append(
            valid_json[:offset]
            + rng.choice(["", *JSON_FRAGMENTS])
            + valid_json[offset + rng.randrange(6) :]
        )
        texts.append("".join(rng.choices(JSON_FRAGMENTS, k=rng.randrange(6))))
    df = create_df(spark, [{"text": text} for text in texts], columns(text=TEXT))
    expected = [
        {"text": text, "valid": classify_line(text) == "record"} for text in texts
    ]
    assert_same_rows(df.withColumn("valid", is_valid(col("text"))), expected)


def test_flatten_flags_documents_without_key(spark):
    keyed_json = '{"registration_number": "A"}'
    texts = [
        None,
        "",
        "7",
        f"[{keyed_json}]",
        f"{keyed_json} x",
        json.dumps(keyed_json),
        keyed_json.upper(),
    ]
    documents_df = create_df(
        spark, [{"raw_data": text} for text in texts], columns(raw_data=TEXT)
    )
    assert {row.verdict for row in flatten(documents_df).collect()} == {"keyless"}


def test_flatten_supports_custom_fields(spark):
    fields = [Field("code", "$.a.b.code", BIGINT), Field("day", "$.a.first day", DATE)]
    text = '{"a": {"b": {"code": "4", "Code": 5}, "first day": "2020-01-02"}}'
    documents_df = create_df(spark, [{"raw_data": text}], columns(raw_data=TEXT))
    row = flatten(documents_df, fields, key=fields[0]).first()
    assert (row.code, row.day, row.verdict) == (4, date(2020, 1, 2), "loadable")


def classify_line(line):
    try:
        json.loads(line)
    except ValueError:
        return "malformed" if line.strip(" \t\r\n") else "blank"
    return "record"


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.randoms(use_true_random=True))
def test_record_detection_matches_strict_json_parser(spark, rng):
    texts = [
        "".join(rng.choices(JSON_FRAGMENTS, k=rng.randrange(6))) for _ in range(1500)
    ]
    files = []
    expected_lines = []
    expected_first_records = []
    for file_id, text in enumerate(texts):
        lines = [text] if classify_line(text) == "record" else text.split("\n")
        records = [line.strip() for line in lines if classify_line(line) == "record"]
        files.append({"file": file_id, "file_text": text})
        expected_first_records.append(
            {"file": file_id, "first": records[0] if records else None}
        )
        expected_lines += [
            {
                "file": file_id,
                "line_number": line_number,
                "line_kind": classify_line(line),
            }
            for line_number, line in enumerate(lines, start=1)
        ]
    staged_df = create_df(spark, files, columns(file=INT, file_text=TEXT))
    assert_same_rows(split_lines(staged_df).drop("line_text"), expected_lines)
    assert_same_rows(
        staged_df.select("file", extract_first_record(col("file_text")).alias("first")),
        expected_first_records,
    )
