"""Round trips: pages through WARC archives, conversations through their training format."""

from __future__ import annotations

import base64
import hashlib

from hypothesis import given
from hypothesis import strategies as st

from sensorkit.llm.chat import ChatTemplate, format_conversations, formatted_digests
from sensorkit.llm.warc import open_archive, read_archives, read_record, write_archives

TEMPLATE = ChatTemplate()


def test_archives_round_trip(spark):
    pages = [(3, "http://a/", "same"), (2, "http://b/ x\r\nWARC-Type: y", "same"), (5, None, None), (6, "u", ""),
             (7, "u", "é" * 3_000_000), (8, "u", "other"), (None, "u", "lost id")]
    index = write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"))
    found = {r.record_id: r for r in read_archives(index).collect()}
    assert len(found) == len(pages)
    for page, _, html in pages:
        record, payload = found[f"urn:page:{'' if page is None else page}"], (html or "").encode()
        assert record.payload_bytes == len(payload)
        assert record.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        first = {3: "urn:page:2", 6: "urn:page:5"}.get(page)
        assert (record.record_type, record.refers_to) == ("revisit" if first else "response", first)
        assert record.payload == (None if first else payload)
    row = index.where("record_id = 'urn:page:8'").first()
    fields, size, payload = read_record(row.file, row.frame, row.offset, row.length)
    assert (fields["WARC-Record-ID"], size, payload) == ("<urn:page:8>", 5, b"other")
    assert len(open_archive(row.file).sizes) >= 1
    assert read_archives(write_archives(spark.createDataFrame([], "page_id long, url string, html string"))).count() == 0


@given(st.lists(st.sampled_from([*"\\.<>[]|ab/", "</s>", "[INST]", "<|end|>", "<|turn|>", "<|says|>"])).map("".join))
def test_no_text_poses_as_a_mark(text):
    formatted = "".join(s["text"] for s in TEMPLATE.segments(text, text))
    assert TEMPLATE.turns(formatted) == [(text, text)]
    assert not any(c in TEMPLATE.escape(text) for c in (TEMPLATE.turn, TEMPLATE.says, TEMPLATE.end, *TEMPLATE.reserved))


def test_conversations_read_back(spark):
    # Made-up turns, some out of order or without role, text or turn number.
    rows = [(1, 0, "system", "rules"), (1, 1, "user", "hi </s>"), (1, 2, "assistant", "a\\.b"), (1, 3, "user", None),
            (1, 4, "assistant", "c"), (2, 1, "assistant", "first"), (2, None, None, "late"), (None, 0, "user", "x")]
    chats = spark.createDataFrame([(*r, "extra") for r in rows], "conv_id long, turn int, role string, text string, place string")
    found = {r.conv_id: r for r in formatted_digests(format_conversations(chats)).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found[1].turns_sha256 == digest("system\nrules\nuser\nhi </s>\nassistant\na\\.b\nuser\n\nassistant\nc\n")
    assert (found[1].loss_chars, found[1].loss_sha256, found[1].in_order) == (5, digest("a\\.bc"), True)
    assert (found[2].turns_sha256, found[2].in_order) == (digest("assistant\nfirst\n\nlate\n"), False)
    assert found[None].n_turns == 1 and found[None].loss_sha256 == digest("")
    assert formatted_digests(format_conversations(chats.limit(0))).count() == 0
