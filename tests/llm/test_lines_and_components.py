"""Line dedup, whitening and hard negatives against plain versions. All rows are made up for the tests."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from vintner.llm import hard_negatives, jobs, line_dedup, spectral, whitening


def plain_dedup(texts: list[str | None], least: int) -> list[tuple[str, int, int]]:
    def key(line: str) -> str:
        return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(" \t\n\v\f\r"))

    lines = [(t or "").split("\n") for t in texts]
    counts: dict[str, int] = {}
    for doc in lines:
        for k in {key(line) for line in doc}:
            counts[k] = counts.get(k, 0) + 1
    kept = [[line for line in doc if not key(line) or counts[key(line)] < least] for doc in lines]
    return [("\n".join(k), len(doc), len(doc) - len(k)) for k, doc in zip(kept, lines)]


@pytest.mark.parametrize("heavy", [50_000, 2])
def test_common_lines_go_and_others_keep_their_place(spark, monkeypatch, heavy):
    monkeypatch.setattr(line_dedup, "HEAVY_LINES", heavy)
    menu = "Home | About"
    texts = [f"first {i}\n  {menu.upper()}\t\n\nlast {i % 4}\nfirst {i}\n" for i in range(12)]
    texts += [None, "", menu, f"{menu}\n{menu}", "\n\n", "É\né", "x\r\nx", "word " * 50_000 + "\n" + menu, menu] + ["same\nrow"] * 3
    rows = [(i % 9 if i % 5 else None, t, f"extra {i}", 7) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, place string, n_lines int")
    left = line_dedup.drop_common_lines(docs, min_documents=3)
    assert left.columns == ["doc_id", "text", "place", "n_lines", "n_dropped"]
    got = {r.place: (r.text, r.n_lines, r.n_dropped) for r in left.collect()}
    assert got == {r[2]: want for r, want in zip(rows, plain_dedup(texts, 3))}
    assert line_dedup.drop_common_lines(docs.limit(0)).count() == 0


def test_stored_documents_lose_the_lines_that_sql_finds(spark, small):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{small}/documents.parquet')")
    want = con.execute(line_dedup.KEPT_LINES_SQL.format(length=1, documents=10)).fetchall()
    found = jobs.documents_without_common_lines(spark, small)
    assert found.columns == ["doc_id", "n_lines", "n_dropped", "kept_sha256"]
    assert sorted(tuple(r) for r in found.collect()) == sorted(want)
    assert any(r[2] for r in want)


@pytest.mark.parametrize("matrix", [
    np.diag([1.0, 2.0, 3.0]), np.eye(5), np.diag([1.0, 1.0, 1.0, 5.0]), np.array([[0.0, 1.0], [1.0, 0.0]]), np.zeros((3, 3)),
    np.diag(10.0 ** -np.arange(12)), np.cov(np.random.default_rng(3).normal(size=(40, 200)))])
def test_eigenvectors_equal_those_of_a_direct_solver(matrix):
    values, vectors = spectral.leading_eigenvectors(matrix, 4)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:4], atol=1e-13)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-13)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)


ODD_VECTORS = [(900, None), (901, []), (902, [None, 1.0]), (903, [float("nan"), 1.0]), (904, [float("-inf"), 1.0])]


def test_whitened_components_equal_a_direct_solution(spark):
    rng = np.random.default_rng(2)
    data = rng.normal(size=(60, 6)) * [3, 2, 1, 0.7, 0.3, 0.1]
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(100 + i, data[0].tolist()) for i in range(30)] + [(5, data[5].tolist())]
    frame = spark.createDataFrame(rows + ODD_VECTORS, "n long, embedding array<double>").withColumnRenamed("n", "vec_id")
    found = whitening.whiten(frame, 4).toPandas()
    assert len(found) == 4 * len(rows)
    whole = np.floor(256 * data)
    centred = whole - whole.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / 60)
    for component in range(1, 5):
        part = found[found.component == component].drop_duplicates("vec_id").set_index("vec_id").loc[range(60)]
        want = centred @ vectors[:, -component] / np.sqrt(values[-component])
        assert np.allclose(np.abs(part.whitened), np.abs(want), atol=1e-9)
        assert np.allclose(part.explained, values[-component] / values.sum())
        assert [int(d) for d in part.deviation] == ((60 * whole - whole.sum(axis=0)) ** 2).sum(axis=1).astype(int).tolist()
    assert (found.n == 60).all() and (found.identity_error < 1e-9).all()


def test_vectors_without_variance_have_no_components(spark):
    frame = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), *ODD_VECTORS], "id long, v array<double>")
    assert whitening.whiten(frame, 4).count() == 0
    assert whitening.whiten(frame.limit(0), 4).count() == 0
    longer = frame.unionByName(spark.createDataFrame([(3, [1.0]), (4, [3.0])], frame.schema))
    assert sorted((r.id, r.component, round(abs(r.whitened), 9)) for r in whitening.whiten(longer, 4).collect()) == [(3, 1, 1.0), (4, 1, 1.0)]


def plain_negatives(rows: dict[int, tuple[int, list[int]]], anchors: list[int]) -> list[tuple]:
    found = []
    for anchor in anchors:
        label, own = rows[anchor]
        score = {i: sum(a * b for a, b in zip(own, v)) for i, (_, v) in rows.items() if i != anchor}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if rows[i][0] == label][:5]:
            inside = [i for i in order if rows[i][0] != label and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            found += [(anchor, p, rank, i, score[p], score[i]) for rank, i in enumerate(inside[:3], 1)]
    return found


def test_hard_negatives_equal_comparing_everything(spark, monkeypatch):
    for name, size in {"BLOCK_ROWS": 50, "BLOCK_ANCHORS": 7, "TILE_ANCHORS": 20, "SHARD_ROWS": 90}.items():
        monkeypatch.setattr(hard_negatives, name, size)
    rng = np.random.default_rng(4)
    # Few distinct whole numbers give many ties; a hundred rows share one vector, and one label has two rows.
    data = {i: (int(rng.integers(0, 4)), rng.integers(-1, 3, size=8).tolist()) for i in range(300)}
    data |= {i: (i % 3, data[3][1]) for i in range(300, 400)} | {400: (8, data[0][1]), 401: (8, data[1][1]), 402: (9, data[2][1])}
    rows = [(i, label, [c / 256 for c in v]) for i, (label, v) in data.items()]
    odd = [(i, 1, v) for i, v in ODD_VECTORS] + [(None, 1, [1.0] * 8), (905, None, [1.0] * 8), (906, 1, [1.0]), rows[10]]
    frame = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>")
    anchors = [*range(0, 400, 9), 400, 402]
    wanted = spark.createDataFrame([(a,) for a in [*anchors, 900, 905, 5000, anchors[0]]], "id long")
    found = hard_negatives.hard_negatives(frame, wanted)
    assert sorted(map(tuple, found.collect())) == sorted(plain_negatives(data, anchors))
    assert hard_negatives.hard_negatives(frame.limit(0), wanted).count() == 0
    assert hard_negatives.hard_negatives(frame, wanted.limit(0)).count() == 0


def test_scores_stay_exact_for_large_components():
    big = np.array([[2 ** 23 - 1] * 64], np.int64)
    assert hard_negatives.scores(big, big)[0, 0] == 64 * (2 ** 23 - 1) ** 2


def test_stored_vectors_give_the_stated_columns(spark, small):
    white = jobs.whitened_embeddings(spark, small)
    assert white.dtypes == [("vec_id", "bigint"), ("component", "int"), ("n", "bigint"), ("deviation", "bigint"), ("whitened", "double"),
                            ("explained", "double"), ("identity_error", "double")]
    assert white.agg(F.max("identity_error")).first()[0] < 1e-9
    mined = jobs.mined_negatives(spark, small)
    table = pd.read_parquet(f"{small}/embeddings.parquet")
    data = {int(i): ((int(label) + 1) % 10 if i % 7 == 0 else int(label), [int(np.floor(256 * float(c))) for c in v])
            for i, label, v in zip(table.vec_id, table.label, table.embedding)}
    assert sorted(map(tuple, mined.collect())) == sorted(plain_negatives(data, [i for i in data if i % 50 == 0]))
