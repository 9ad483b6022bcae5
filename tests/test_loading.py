from __future__ import annotations

import json

import pytest

from skyledger.operators import live
from skyledger.queries.snapshot import read
from skyledger.schemas import ARCHIVE_DOCUMENTS, STATIONS
from tests.building import at, messages, payload
from tests.comparing import to_sorted_records


def test_duplicate_json_key_uses_last_value(spark):
    validated_df = live.validate_messages(
        messages(spark, ['{"current": {"cloud_cover": 1, "cloud_cover": 2}}'])
    )
    assert to_sorted_records(validated_df, "problem", "clouds_pct") == [(None, 2)]


def test_rejects_trailing_content_that_mimics_parser_wrapper(spark):
    # Synthetic injection payloads targeting a parser that wraps its input in a JSON array.
    expected_problems = {
        '{"current":{"temperature_2m":5}},null]}': "malformed",
        '{"a":1},{"end of text":true}] junk': "malformed",
        '{}],"entries":[{"current":{"temperature_2m":5}}': "malformed",
        '{"current":{"temperature_2m":5}},{}],"other":[1': "malformed",
        '{"current":{"temperature_2m":{"a":1,"a":2}}}': "bad_type",
        '{"current":{"temperature_2m":5}}': None,
    }
    messages_df = messages(spark, list(expected_problems))
    assert to_sorted_records(
        live.validate_messages(messages_df), "message_id", "problem"
    ) == list(enumerate(expected_problems.values()))
    polls_df = live.validate_polls(
        messages_df.selectExpr(
            "message_id AS poll_id", "200 AS http_status", "payload AS body"
        )
    )
    assert to_sorted_records(polls_df.filter("problem IS NULL"), "poll_id") == [
        (4,),
        (5,),
    ]
