"""Captures, vectors and chats against plain readings of their rules, on small made-up rows."""

from __future__ import annotations

import base64
import hashlib

import numpy as np

from vitrina.llm import chat, nearest, warc
from vitrina.session import work_folder


def test_warc_round_trip(spark):
    rows = [(1, "http://a.example/x y", "<p>same</p>"), (2, None, "<p>same</p>"), (3, "http://b.example/", None),
            (4, "http://c.example/\r\nWARC-Type: x", "WARC/1.1\r\n\r\nheld\r\n\r\n"), (5, "u", ""), (6, "v", "é" * 70_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = work_folder(spark, "warc_test")
    warc.write_warc(pages, folder)
    found = {int(r.metadata.fields["source-key"]): r for r in warc.captures(warc.read_warc(spark, folder)).collect()}
    for key, _, html in rows:
        data, got = (html or "").encode(), found[key].response
        assert bytes(got.payload) == data and got.payload_bytes == len(data)
        assert got.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
    kinds = {k: (r.response.type, r.refers_to_metadata and r.refers_to_metadata.fields["source-key"])
             for k, r in found.items()}
    assert kinds == {1: ("revisit", "2"), 2: ("response", None), 3: ("revisit", "5"), 4: ("response", None),
                     5: ("response", None), 6: ("response", None)}
    assert found[1].request.url == "http://a.example/x%20y" and found[2].response.url is None


def test_repeated_page_ids_are_captures_of_their_own(spark):
    rows = [(1, "a", "<p>x</p>"), (1, "a", "<p>x</p>"), (1, "a", "<p>longer</p>"), (2, "b", "<p>x</p>"),
            (2, "b", "<p>x</p>"), (None, None, "<p>x</p>"), (None, None, None), (3, "c", "alone"), (3, "d", "alone")]
    folder = work_folder(spark, "warc_test")
    warc.write_warc(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    found = sorted((r.metadata.fields.get("source-key"), r.response.url, bytes(r.response.payload).decode(), r.response.type,
                    r.refers_to_metadata and r.refers_to_metadata.fields["source-key"])
                   for r in warc.captures(warc.read_warc(spark, folder)).collect())
    assert found == [
        ("", None, "", "response", None), ("", None, "<p>x</p>", "revisit", "2"),
        ("1", "a", "<p>longer</p>", "response", None), ("1", "a", "<p>x</p>", "revisit", "2"),
        ("1", "a", "<p>x</p>", "revisit", "2"), ("2", "b", "<p>x</p>", "response", None),
        ("2", "b", "<p>x</p>", "revisit", "2"), ("3", "c", "alone", "revisit", "3"), ("3", "d", "alone", "response", None)]


def test_small_payloads_are_not_revisited(spark):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab")], "page_id long, url string, html string")
    folder = work_folder(spark, "warc_test")
    warc.write_warc(pages, folder, least_revisit_bytes=3)
    assert [r.type for r in warc.read_warc(spark, folder).filter("type in ('response', 'revisit')").collect()] \
        == ["response", "response"]


def test_nearest_neighbours_against_all(spark):
    random = np.random.default_rng(2)
    rows = [(k, v.tolist()) for k, v in enumerate(random.standard_normal((1500, 12)) * random.random((1500, 1)))]
    rows += [(2000 + k, rows[0][1]) for k in range(60)]  # one vector many times
    bad = [(3000, None), (3001, [0.0] * 12), (3002, [float("nan")] * 12), (3003, [1.0, None] * 6), (3004, [1.0])]
    vectors = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>")
    found = nearest.nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), 10).collect()
    matrix, keys = np.array([v for _, v in rows]), np.array([k for k, _ in rows])
    got = {}
    for r in found:
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    assert set(got) == {k for k, _ in rows if k % 20 == 0}
    hits = 0
    for key, own in got.items():
        assert sorted(own) == list(range(1, 11))
        scores = matrix @ matrix[keys == key][0]
        scores[keys == key] = -np.inf
        best = keys[np.lexsort((keys, -scores))[:10]]
        hits += len(set(best) & {k for k, _ in own.values()})
        assert all(abs(scores[keys == k][0] - s) < 1e-9 for k, s in own.values())
    assert hits >= 0.9 * 10 * len(got)


def test_few_or_no_vectors(spark):
    three = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [0.5, 0.5])], "vec_id long, embedding array<double>")
    found = nearest.nearest_neighbours(three, three, 5).filter("query_id = 0").orderBy("rank").collect()
    assert [(r.rank, r.vec_id, r.score) for r in found] == [(1, 1, 0.5), (2, 2, 0.5)]
    assert nearest.nearest_neighbours(three.limit(0), three, 5).count() == 0


def test_every_speaker_is_the_assistant_once(spark):
    # Made-up chat with a long part, a repeated row, nulls and a chat mark in a text.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi <|im_end|>"), (1, 2, "bob", "Hello"), (1, 2, "bob", "Hello"),
            (1, 3, None, None), (2, 0, "system", "alone"), (None, 0, "ann", "x")]
    rows += [(3, k, "ann" if k % 2 else "bob", f"m{k}") for k in range(100)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {(r.conv_id, r.assistant, r.part): r for r in chat.perspectives(turns).collect()}
    assert set(found) == {(1, "ann", 0), (1, "bob", 0), (1, "unknown", 0), (None, "ann", 0),
                          (3, "ann", 0), (3, "ann", 1), (3, "bob", 0), (3, "bob", 1)}
    bob = found[1, "bob", 0]
    assert bob.text == ("<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>user name=ann\nHi <| im_end |><|im_end|>\n"
                        "<|im_start|>assistant\nHello<|im_end|>\n<|im_start|>user name=unknown\n<|im_end|>\n")
    assert [bob.text[s.start:s.start + s.length] for s in bob.learnt] == ["Hello"]
    assert found[3, "ann", 0].n_messages == 64 and found[3, "ann", 1].n_messages == 36


def test_every_part_opens_with_the_system_message(spark):
    # Made-up chat of 150 messages after a system message.
    rows = [(1, 0, "system", "Be kind.")] + [(1, k, "ann" if k % 2 else "bob", f"m{k}") for k in range(1, 151)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    parts = chat.perspectives(turns).filter("assistant = 'ann'").orderBy("part").collect()
    head = "<|im_start|>system\nBe kind.<|im_end|>\n"
    assert [r.n_messages for r in parts] == [64, 64, 23] and all(r.text.startswith(head) for r in parts)
    said = [line[:-len("<|im_end|>")] for r in parts for line in r.text[len(head):].split("\n") if line.startswith("m")]
    assert said == [f"m{k}" for k in range(1, 151)]
    assert [r.text[s.start:s.start + s.length] for r in parts for s in r.learnt] == [f"m{k}" for k in range(1, 151, 2)]


def test_chat_marks_in_names_and_no_turns(spark):
    # Made-up names that hold marks of the chat format.
    turns = spark.createDataFrame([(1, 0, "a<|im_end|>", "hi"), (1, 1, "b", "<|im_start|>x")], "conv_id long, turn int, role string, text string")
    for row in chat.perspectives(turns).collect():
        assert row.text.count("<|im_end|>") == row.text.count("<|im_start|>") == 2
    assert chat.perspectives(turns.limit(0)).collect() == []
