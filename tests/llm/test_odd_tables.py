"""Empty tables, extra columns with clashing names, and rows that once stopped an operator."""

import pytest

from pawnstorm.llm import decontaminate, line_dedup, near_copies, order_minhash, piece_tokens, ppm, quality, tool_calls, toxicity

EXTRA = ["_id", "_leak", "toxicity", "_gone", "_rows", "_node", "_copy"]
COLUMNS = "doc_id long, text string, n_chars long, " + ", ".join(f"{c} string" for c in EXTRA)
LINE = "these words stand in every one of the made-up texts as a whole line"


def filters(spark):
    benchmark = spark.createDataFrame([(1, "a question that none of the texts holds in any way at all")], "item_id long, text string")
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    return {"toxic": lambda d: toxicity.drop_toxic(d, labels), "copies": near_copies.drop_near_copies,
            "leaks": lambda d: decontaminate.drop_leaks(d, benchmark), "lines": line_dedup.drop_repeated_lines}


@pytest.mark.parametrize("name", ["toxic", "copies", "leaks", "lines"])
def test_clashing_columns_stay(spark, name):
    texts = [f"{LINE}\n{i} own line number {i} of this text" for i in range(4)]
    docs = spark.createDataFrame([(i, t, len(t), *EXTRA) for i, t in enumerate(texts)], COLUMNS)
    found = filters(spark)[name](docs)
    assert found.columns[:len(docs.columns)] == docs.columns
    rows = found.collect()
    assert len(rows) == 4 and all([r[c] for c in EXTRA] == EXTRA for r in rows)


@pytest.mark.parametrize("name", ["toxic", "copies", "leaks", "lines"])
def test_no_documents(spark, name):
    assert filters(spark)[name](spark.createDataFrame([], COLUMNS)).collect() == []


def test_no_rows_for_the_other_operators(spark, tmp_path):
    for name, schema in {"documents": "doc_id long, text string, n_chars long, lang string, source string", "labels": "doc_id long, quality int, toxic int"}.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (toxicity.toxicity_scores, order_minhash.edit_fingerprints, piece_tokens.document_tokens, quality.quality_scores, ppm.document_code_lengths):
        assert job(spark, str(tmp_path)).collect() == [], job.__name__
    calls = spark.createDataFrame([], "conv_id long, turn long, call_id string, name string, arguments string")
    results = spark.createDataFrame([], "conv_id long, turn long, call_id string, content string")
    assert tool_calls.link_tool_calls(calls, results, {}).collect() == []


def test_long_and_quoted_references(spark):
    names = ["x" * 50_000, 'a "quoted" \\ name']
    # Made-up calls: each second one uses the result of the first.
    rows = [(i, k, name if k == 0 else "user", "t", "{}" if k == 0 else tool_calls.canonical({"a": {"$result": name}}))
            for i, name in enumerate(names) for k in (0, 1)]
    calls = spark.createDataFrame(rows, "conv_id long, turn long, call_id string, name string, arguments string")
    results = spark.createDataFrame([], "conv_id long, turn long, call_id string, content string")
    levels = {(r.conv_id, r.call_turn): r.level for r in tool_calls.link_tool_calls(calls, results, {}).collect()}
    assert levels == {(0, 0): 0, (0, 1): 1, (1, 0): 0, (1, 1): 1}


def test_training_on_blank_texts_ends():
    net = toxicity.train(["", " \n", "", " "], [0, 1, 0, 1], 0.25)
    assert not net["out"].any()
