"""URL rules, tool calls and piece tokens; the chat calls are made up for the test."""

import json
import os

import pytest

from pawnstorm.llm import piece_tokens, tool_calls, url_rules


def test_most_specific_rule_decides(spark):
    cases = {
        "http://a.com/x": ("com/", "allow"), "https://b.Example.COM/en/1?q=/": ("example.com/en/", "block"),
        "http://www.example.com/en/": ("www.example.com/en/", "allow"), "http://example.com/en": ("com/", "allow"),
        "http://a.net/es/1": ("net/es/", "block"), "http://a.net/en/": (None, "allow"), "http://xcom/": (None, "allow"),
        "http://com?x": (None, "allow"), "nothing": (None, "allow"), None: (None, "allow"), "": (None, "allow"),
    }
    pages = spark.createDataFrame([(u, "mine") for u in cases], "url string, rule string")
    got = {r.url: (r.rule, r.verdict) for r in url_rules.judge_urls(pages, url_rules.RULES).collect()}
    assert got == cases
    assert url_rules.judge_urls(pages.limit(0), url_rules.RULES).count() == 0


def test_calls_are_linked_ordered_and_checked(spark):
    schemas = {"add": {"type": "object", "properties": {"a": {"type": "integer"}}, "required": ["a"]}}
    calls = spark.createDataFrame([
        (1, 1, "x", "add", '{"b":2, "a":1}'), (1, 2, "y", "add", '{"a":{"$result":"x"}}'), (1, 3, "z", "add", '{"a":"1"}'),
        (2, 1, "p", "add", '{"a":{"$result":"q"}}'), (2, 2, "q", "add", '{"a":{"$result":"p"}}'), (2, 3, "r", "sub", "oops"),
        (None, 1, "n", "add", "{}")], "conv_id long, turn long, call_id string, name string, arguments string")
    results = spark.createDataFrame([(1, 2, "x", "3"), (1, 5, "x", "again"), (1, 1, "z", None), (3, 1, "lost", "?")],
                                    "conv_id long, turn long, call_id string, content string")
    got = {(r.conv_id, r.call_id): r for r in tool_calls.link_tool_calls(calls, results, schemas).collect()}
    assert {k: (r.level, r.status) for k, r in got.items()} == {
        (1, "x"): (0, "linked"), (1, "y"): (1, "unanswered"), (1, "z"): (0, "early"), (2, "p"): (None, "unanswered"),
        (2, "q"): (None, "unanswered"), (2, "r"): (0, "unanswered"), (3, "lost"): (None, "orphan")}
    assert got[1, "x"].record == '{"arguments":{"a":1,"b":2},"id":"x","name":"add","result":"3"}'
    assert got[1, "z"].error == "$.a: not of type integer" and got[2, "r"].error == "$: not JSON"
    assert json.loads(got[1, "y"].record)["arguments"] == {"a": {"$result": "x"}}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no model files")
def test_tokens_equal_those_of_sentencepiece(spark):
    texts = [None, "", " ", "  two  spaces ", "<s> é漢😀\x00", "tab\tand\nline", "word " * 30_000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    rows = piece_tokens.encode_documents(docs, piece_tokens.model_file()).collect()
    assert all(r.same_as_sentencepiece and r.round_trip and r.n_tokens == len(r.token_ids) for r in rows)
    tokenizer = piece_tokens.build_tokenizer(piece_tokens.read_model(piece_tokens.model_file()))
    assert {r.doc_id: tokenizer.decode(r.token_ids, skip_special_tokens=False) for r in rows} == {i: t or "" for i, t in enumerate(texts)}
