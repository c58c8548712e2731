"""Decoding of synthetic message payloads, both valid and malformed."""

import json
import random

from tastescope.operators.messages import decode_messages
from tastescope.plans.streams import stream_decode
from tests.odd_tables import make_message_rows, make_payload, write_tables
from tests.support import assert_same_rows, table

MALFORMED_RESULT = ("malformed", None, None)

DECODE_CASES = {
    b'{"visits": [{"timestamp": 5, "url": "u"}], "uid": "\\u044f"}': (
        "ok",
        "я",
        [(5, "u")],
    ),
    b'{"uid": "a", "visits": [null, {}]}': ("ok", "a", [None, (None, None)]),
    b'{"uid": "a", "visits": [], "error": "x", "closed": 1}': ("ok", "a", []),
    b'{"uid": "a", "visits": [{"timestamp": "late", "url": "u"}]}': (
        "ok",
        "a",
        [(None, "u")],
    ),
    b'{"visits": 3, "uid": "a"}': ("ok", "a", None),
    b'{"visits": [3, {"url": "u"}], "uid": "a"}': ("ok", "a", None),
    b'{"uid": null, "visits": []}': ("no_uid", None, []),
    b"{}": ("no_uid", None, None),
    b'{"uid": "a", "visits": [{"url": "u"}': MALFORMED_RESULT,
    b'{"uid": "a"}}': MALFORMED_RESULT,
    b'{"uid": "a"}]}': MALFORMED_RESULT,
    b'{"uid": "a"} {"uid": "b"}': MALFORMED_RESULT,
    b'{"uid":"a"}],"x":[1': MALFORMED_RESULT,
    b'{"uid":"a","visits":[]}],"closed":true} junk': MALFORMED_RESULT,
    b'{"uid":"a"}],"values":[{"uid":"b"}': MALFORMED_RESULT,
    b'{"uid":"a"}],"values":[{"seal":""},{"uid":"b"}': MALFORMED_RESULT,
    b'{"uid":"a"},{"seal":""}]} junk': MALFORMED_RESULT,
    b'{"uid": "a", "seal": [1]}': ("ok", "a", None),
    b'{"uid": "a",}': MALFORMED_RESULT,
    b'{"uid": "a", "x": NaN}': MALFORMED_RESULT,
    b'{"uid": "a", "x": "\\q"}': MALFORMED_RESULT,
    b'{"uid": "a", "x": "\xc3"}': MALFORMED_RESULT,
    '{"uid": "a"}'.encode("utf-16-le"): MALFORMED_RESULT,
    b'"uid"': MALFORMED_RESULT,
    b"[]": MALFORMED_RESULT,
    b" ": MALFORMED_RESULT,
}


def test_decode_returns_status_and_fields(spark):
    records = table(spark, enumerate(DECODE_CASES), "number int, payload binary")
    expected = [(index, *fields) for index, fields in enumerate(DECODE_CASES.values())]
    assert_same_rows(decode_messages(records), expected)


def test_stream_drops_invalid_payloads(spark, tmp_path):
    folder = write_tables(
        spark, tmp_path, {"visit_messages": make_message_rows(list(DECODE_CASES))}
    )
    valid_offsets = [
        (offset,)
        for offset, fields in enumerate(DECODE_CASES.values())
        if fields[0] == "ok"
    ]
    assert_same_rows(stream_decode(spark, folder).select("msg_offset"), valid_offsets)


def test_fuzzed_payload_status_matches_strict_parser(spark):
    rng = random.Random(4)
    valid_payload = make_payload("ann", "http://a.example/", None)
    payloads = []
    for _ in range(5_000):
        start = rng.randrange(len(valid_payload) + 1)
        noise = bytes(rng.choices(b'{}[]",: \\/0-.ex\n\x00\xff', k=rng.randrange(3)))
        payloads.append(
            valid_payload[:start]
            + noise
            + valid_payload[start + rng.choice([0, 1, 2, 9, 999]) :]
        )

    def parse(payload: bytes) -> tuple:
        try:
            uid = json.loads(payload.decode()).get("uid")
        except (ValueError, AttributeError):
            return "malformed", None
        return "no_uid" if uid is None else "ok", uid

    decoded = decode_messages(
        table(spark, enumerate(payloads), "number int, payload binary")
    )
    expected = [(index, *parse(payload)) for index, payload in enumerate(payloads)]
    assert_same_rows(decoded.drop("visits"), expected)
