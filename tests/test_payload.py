"""Strict payload decoding: every payload is parsed or a dead letter, never both."""

import json

import pytest
from pyspark.sql import functions as F

from poststream.operators.parsing import dead_letters, decode_messages, parsed_messages
from tests.helpers import messages, ts

# Payload cases made up for the test, deliberately corrupted ones included; the expected
# route follows RFC 8259 (NaN and Infinity are not JSON).
CASES = [
    (b'{"id":"1"}', None, "object"),
    (b"{}", None, "object"),
    (b'{"a":\n1}', None, "object"),
    (b"[1,2]", None, "array"),
    (b"42", None, "number"),
    (b'"x"', None, "string"),
    (b"null", None, "null"),
    (b"true", None, "boolean"),
    (b'{"a":1,"a":2}', None, "object"),
    (b' {"a":1} \n', None, "object"),
    (b'{"a":NaN}', "invalid_json", None),
    (b'{"a":Infinity}', "invalid_json", None),
    (b"", "invalid_json", None),
    (b"   ", "invalid_json", None),
    (b'{"id":', "invalid_json", None),
    (b"{'id':'1'}", "invalid_json", None),
    (b'{"a":1,}', "invalid_json", None),
    (b'{"a":01}', "invalid_json", None),
    (b'{"a":1} x', "invalid_json", None),
    (b'{"a":1}{"a":2}', "invalid_json", None),
    (b'{"a":1}]', "invalid_json", None),
    (b'{"a":1}}', "invalid_json", None),
    (b'{"a":1},"b":2', "invalid_json", None),
    (b"1,2", "invalid_json", None),
    (b'\xef\xbb\xbf{"a":1}', "invalid_json", None),
    (b'{"a":"x\ny"}', "invalid_json", None),
    (b'{"a":"\xff"}', "invalid_utf8", None),
    (b"\xc3\x28", "invalid_utf8", None),
]


@pytest.fixture(scope="module")
def log(spark):
    t = ts("2026-03-02 12:00:00")
    return messages(spark, [(str(i), t, t, v, {"id": str(i)}) for i, (v, _, _) in enumerate(CASES)])


def test_routes_match_strict_json(log):
    got = {r.message_id: (r.reason, r.kind) for r in decode_messages(log).collect()}
    for i, (_, reason, kind) in enumerate(CASES):
        assert got[str(i)] == (reason, kind), CASES[i][0]


def test_parsed_and_dead_letters_are_complements(log):
    parsed = {r.message_id for r in parsed_messages(log).collect()}
    dead = {r.message_id for r in dead_letters(log).collect()}
    assert parsed.isdisjoint(dead)
    assert parsed | dead == {str(i) for i in range(len(CASES))}


def test_agrees_with_python_decoder_except_nan(log):
    """Python's decoder is strict apart from accepting NaN and Infinity."""
    got = {r.message_id: r.valid for r in decode_messages(log).collect()}
    for i, (value, _, _) in enumerate(CASES):
        try:
            json.loads(value.decode("utf-8"), parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
            expected = True
        except (ValueError, UnicodeDecodeError):
            expected = False
        assert got[str(i)] == expected, value


def test_last_duplicate_key_wins(log):
    row = decode_messages(log).filter(F.col("message_id") == "8").select(
        F.variant_get("payload", "$.a", "int").alias("a")
    ).first()
    assert row.a == 2


def test_dead_letter_keeps_bytes_and_minute(log):
    rows = {r.message_id: r for r in dead_letters(log).collect()}
    assert rows["25"].payload_bytes == CASES[25][0]
    assert rows["25"].window_start.replace(tzinfo=None).isoformat() == "2026-03-02T12:00:00"
