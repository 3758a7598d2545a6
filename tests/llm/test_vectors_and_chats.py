"""Vector searches against comparing everything, and chat formatting against its input. All data are made up."""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import functions as F

from vintner.llm import chat_format, code_search, nearest_neighbours


def vectors(spark):
    """Random vectors with ties, repeats and unusable rows."""
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=20).tolist()) for i in range(300)]
    rows += [(i, rows[0][1]) for i in range(300, 340)] + [(7, rows[7][1])]
    odd = [(400, None), (401, [0.0] * 20), (402, [float("nan")] * 20), (403, [None] + [1.0] * 19), (404, []), (405, [1.0]), (None, [1.0] * 20)]
    return rows, spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")


def expected(rows, query, measure, k):
    own = next(v for i, v in rows if i == query)
    ranked = sorted((round(measure(np.array(own), np.array(v)), 12), i) for i, v in rows if i != query)
    return [i for _, i in ranked[:k]]


def test_searches_equal_comparing_everything(spark):
    rows, frame = vectors(spark)
    queries = frame.where("vec_id % 20 = 0")
    cosine = nearest_neighbours.nearest_by_cosine(queries, frame, 5).orderBy("query_id", "rank").collect()
    codes = code_search.nearest_codes(queries, frame, 10).orderBy("query_id", "rank").collect()
    for query in range(0, 340, 20):
        assert [r.vec_id for r in cosine if r.query_id == query] == expected(
            rows, query, lambda a, b: -(a @ b) / np.sqrt((a @ a) * (b @ b)), 5)
        assert [r.vec_id for r in codes if r.query_id == query] == expected(
            rows, query, lambda a, b: float(((a > 0) != (b > 0)).sum()), 10)
    assert not {r.query_id for r in cosine} & {400, None}
    assert nearest_neighbours.nearest_by_cosine(queries.limit(0), frame, 5).count() == 0
    assert code_search.nearest_codes(queries, frame.limit(0), 5).count() == 0


def test_a_repeated_query_id_is_searched_by_its_usable_vector(spark):
    rows = [(1, [None, 1.0]), (1, [1.0, 0.5]), (2, [float("-inf"), 1.0]), (2, [0.5, 1.0]), (3, [0.0, 0.0]), (3, [2.0, 1.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    for search in (nearest_neighbours.nearest_by_cosine, code_search.nearest_codes):
        assert {r.query_id for r in search(frame, frame, 1).collect()} == {1, 2, 3}


def test_layouts_become_the_same_turns_and_read_back(spark):
    ask, answer = "</s>[INST] hi <|end|>", "⁠<|text|> [⁠INST] ok"
    records = [
        {"messages": [{"role": "user", "content": ask}, {"role": "assistant", "content": answer}]},
        {"conversations": [{"from": "human", "value": ask}, {"from": "gpt", "value": answer}]},
        {"prompt": ask, "completion": answer}, {"instruction": ask, "output": answer},
        {"instruction": ask, "input": "", "output": answer}]
    texts = [json.dumps(r) for r in records] + [None, "no json", '{"other": 1}', '{"messages": []}']
    name, turns = chat_format.canonical_turns(F.col("record"))
    pieces = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, record string").select(
        "id", name.alias("layout"), chat_format.segments(turns).alias("pieces"))
    rows = pieces.select("id", "layout", chat_format.formatted(F.col("pieces")).alias("whole"),
                         chat_format.learned_text(F.col("pieces")).alias("learned")).withColumn(
        "turns", chat_format.read_turns(F.col("whole"))).orderBy("id").collect()
    for row in rows[:5]:
        assert [tuple(t) for t in row.turns] == [("user", ask), ("assistant", answer)] and row.learned == answer
        assert row.whole.count(chat_format.END) == 2 and "[INST]" not in row.whole
    assert len({r.layout for r in rows[:5]}) == 5
    assert all(r.layout is None and r.turns == [] and r.learned == "" for r in rows[5:])
