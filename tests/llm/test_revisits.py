"""Test resolving revisit records to the payloads of their original records."""

from tallyhouse.llm.archives import resolve_revisits
from tests.support import assert_rows

RECORD_SCHEMA = "record_id string, record_type string, refers_to string, payload binary, original int"


def resolved_payloads(session, rows):
    records = session.createDataFrame([(*row, 0) for row in rows], RECORD_SCHEMA)
    return resolve_revisits(records, ["payload"]).select(
        "record_id", "original.payload"
    )


def test_records_resolve_to_own_or_referenced_payload(session):
    originals = [("a", "response", None, b"A")] * 2 + [
        ("b", "response", None, b"B"),
        (None,) * 4,
    ]
    hot_key_revisits = [(f"copy {i}", "revisit", "a", b"") for i in range(50)]
    other_revisits = [
        ("c", "revisit", "b", b""),
        ("d", "revisit", "z", b""),
        ("e", "revisit", None, b""),
    ]
    expected = [(record_id, payload) for record_id, *_, payload in originals]
    expected += [(row[0], b"A") for row in hot_key_revisits] + [
        ("c", b"B"),
        ("d", None),
        ("e", None),
    ]
    assert_rows(
        resolved_payloads(session, originals + hot_key_revisits + other_revisits),
        expected,
    )


def test_empty_table(session):
    assert resolved_payloads(session, []).isEmpty()
