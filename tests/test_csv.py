"""Tests for CSV writing and parsing on synthetic strings built from edge-case characters."""

import itertools
import math
import random
import struct
from pathlib import Path

import pytest

from rarefit.plans import loading, loading_sql
from rarefit.sources.csv_files import DEFAULT_NA_VALUES
from rarefit.sources.tables import FEATURES
from tests.support import assert_same_rows, run_sql, write_table

EDGE_CASE_TOKENS = [
    *"\",\n\r\\ \t#'\0\x85\x1a",
    "\N{BYTE ORDER MARK}",
    "\N{LINE SEPARATOR}",
    "\N{GRINNING FACE}",
    "a",
    "NA",
]


def test_export_round_trips_arbitrary_strings_and_doubles(spark, tmp_path):
    rng = random.Random(0)
    texts = [
        "".join(tokens)
        for length in range(4)
        for tokens in itertools.product(EDGE_CASE_TOKENS, repeat=length)
    ]
    texts.append('x"' * 600_000)
    responses = [
        {
            "row_id": row_id,
            **dict.fromkeys(("heart_disease", "skin_cancer"), text),
            **dict(zip(FEATURES.numeric, struct.unpack("4d", rng.randbytes(32)))),
        }
        for row_id, text in enumerate(texts)
    ]
    write_table(tmp_path, "survey_responses", responses)
    round_trip_df = loading.csv_export_responses(spark, str(tmp_path))
    assert_same_rows(round_trip_df, run_sql(tmp_path, loading_sql.EXPORTED_RESPONSES))


def test_file_scan_preserves_strings_except_na_values(spark, tmp_path, outputs):
    texts = [
        "".join(tokens)
        for length in range(4)
        for tokens in itertools.product(EDGE_CASE_TOKENS, repeat=length)
    ]
    texts += [*DEFAULT_NA_VALUES, "1d", "NA ", *[None] * 19]
    events = [
        {
            "event_id": i - 99,
            "row_id": 1,
            "bmi": [math.nan, -math.inf, 0.1 + 0.2][i % 3],
        }
        | dict.fromkeys(("race", "remark"), text)
        for i, text in enumerate(texts)
    ]
    write_table(tmp_path, "intake_events", events + events[:5])
    scanned_df = loading.csv_scan_files(spark, str(tmp_path), outputs.folder)
    assert_same_rows(scanned_df, run_sql(tmp_path, loading_sql.SCANNED_EVENTS))
    files = list(Path(outputs.path("events_csv")).glob("*.csv"))
    assert len(files) > 1 and all(
        na_value.encode() in files[0].read_bytes() for na_value in DEFAULT_NA_VALUES
    )
    column_stats = {
        row.column_name: (row.data_type, row.missing)
        for row in outputs.read_table("columns").collect()
    }
    null_count = sum(
        text is None or text in DEFAULT_NA_VALUES for text in texts + texts[:5]
    )
    assert column_stats["event_id"] == ("bigint", 0) and column_stats["remark"] == (
        "string",
        null_count,
    )


def reference_parse_line(line: str) -> list[str] | None:
    """Split a CSV line into fields with a strict state machine, returning None if it is malformed."""
    fields, state = [""], "start"
    for character in line:
        if state == "quoted" and character == '"':
            state = "closed"
        elif state == "quoted" or (state == "closed" and character == '"'):
            fields[-1], state = fields[-1] + character, "quoted"
        elif character == ",":
            fields, state = [*fields, ""], "start"
        elif state == "start" and character == '"':
            state = "quoted"
        elif state == "closed" or character == '"':
            return None
        else:
            fields[-1], state = fields[-1] + character, "bare"
    return None if state == "quoted" else fields


@pytest.fixture(scope="module")
def all_short_lines():
    short_lines = (
        "".join(chars)
        for length in range(1, 8)
        for chars in itertools.product('",a\n', repeat=length)
    )
    return [*short_lines, '"' + 'a""' * 300_000 + '",b', '"a",' * 100_000]


def test_line_parsing_matches_strict_reference_parser(
    spark, tmp_path, outputs, all_short_lines
):
    lines = [
        (1, line_no, text)
        for line_no, text in enumerate(["sex,race", *all_short_lines], 1)
    ]
    write_table(tmp_path, "survey_lines", lines)
    actual_df = loading.csv_scan_typed(spark, str(tmp_path), outputs.folder).select(
        "line_no", "sex", "race"
    )
    parsed = ((line_no, reference_parse_line(text)) for _, line_no, text in lines[1:])
    expected = [
        (line_no, *(field or None for field in fields))
        for line_no, fields in parsed
        if len(fields or ()) == 2
    ]
    assert sorted(map(tuple, actual_df.collect())) == expected
    assert outputs.read_table("rejected_lines").count() == len(all_short_lines) - len(
        expected
    )
