"""Vector searches and source mixing against brute force."""

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tarmac.llm import mixing, neighbours
from tarmac.llm.components import connected_components
from tarmac.llm.exact_search import top_scores
from tarmac.llm.neighbours import nearest_neighbours
from tarmac.llm.vectors import is_valid


def best(vectors, ids, query, k):
    """The k best rows for a query, ties to the smaller id."""
    scores = [(-float(np.dot(vectors[i], vectors[query])), i) for i in ids if i != query]
    return [(i, -s) for s, i in sorted(scores)[:k]]


def test_exact_search_with_ties_and_copies(spark):
    rng = np.random.default_rng(1)
    vectors = {i: rng.integers(-50, 50, 6) if i % 3 else np.array([7] * 6) for i in range(300)}
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()], "id long, vector array<long>")
    found = top_scores(rows.where("id % 25 = 0"), rows, 10).collect()
    for query in range(0, 300, 25):
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [(i, s) for _, i, s in own] == best(vectors, vectors, query, 10)
    assert top_scores(rows.limit(0), rows, 10).isEmpty()
    assert top_scores(rows.where("id = 0"), rows.where("id < 3"), 10).count() == 2


def test_neighbours_reach_the_recall_and_score_exactly(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((20, 16))
    vectors = {i: centres[i % 20] + 0.3 * rng.standard_normal(16) for i in range(1500)}
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()], "id long, vector array<double>")
    found = nearest_neighbours(rows.where("id % 30 = 0"), rows, 20).collect()
    hits = 0
    for query in range(0, 1500, 30):
        own = {r.vec_id: r.score for r in found if r.query_id == query}
        assert len(own) == 20 and all(abs(s - vectors[i] @ vectors[query]) < 1e-9 for i, s in own.items())
        hits += len(own.keys() & {i for i, _ in best(vectors, vectors, query, 20)})
    assert hits >= 0.9 * 20 * 50
    assert nearest_neighbours(rows.limit(0), rows.limit(0)).isEmpty()


def test_rows_to_rank_grow_with_the_queries_only(spark, monkeypatch):
    ranked, ranks = [], neighbours.ranked
    monkeypatch.setattr(neighbours, "ranked", lambda found, k: ranked.append(found.count()) or ranks(found, k))
    rows = spark.range(20_000).select("id", F.array(*[F.randn(i) for i in range(4)]).alias("vector"))
    found = nearest_neighbours(rows.where("id % 1000 = 0"), rows, 5)
    assert found.count() == 20 * 5 and max(ranked) <= 20 * 5 * 12


def test_only_whole_finite_vectors_are_valid(spark):
    rows = [([1.0, 2.0], True), ([], True), (None, False), ([1.0, None], False), ([float("nan")], False), ([float("-inf")], False)]
    assert all(r[0] == r[1] for r in spark.createDataFrame(rows, "v array<double>, ok boolean").select(is_valid(F.col("v")), "ok").collect())


def test_no_source_is_a_block_ahead_or_behind():
    for weights in ({"a": 0.5, **{f"s{i}": 0.05 for i in range(10)}}, {"x": 3, "y": 2, "z": 2}, {"only": 1}):
        shares = mixing.blocks_per_period(weights, 1000)
        order = {slot: s for s, slots in mixing.period_slots(shares).items() for slot in slots}
        assert sorted(order) == list(range(1000))
        seen = Counter()
        for slot in range(1000):
            seen[order[slot]] += 1
            assert all(abs(seen[s] - (slot + 1) * n / 1000) < 1 for s, n in shares.items())


def test_mixture_keeps_every_row_in_its_place(spark):
    rows = spark.range(5000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 50 != 7, F.when(F.col("id") % 3 == 0, "hot").otherwise(F.concat(F.lit("s"), F.col("id") % 5))).alias("source"),
        F.lit(1).alias("first"), F.lit("x").alias("mix_source"),
    )
    found = mixing.mix_sources(rows, {"hot": 1, "s0": 1, "s1": 2, "s2": 1, "s3": 1, "s4": 1, "": 1}, block_rows=1).orderBy("mix_position").collect()
    assert sorted(r.doc_id for r in found) == list(range(5000)) and len({r.mix_position for r in found}) == 5000
    start = Counter(r.source for r in found[:80])
    assert start["s1"] in (19, 20, 21) and start["hot"] in (9, 10, 11) and start[None] in (9, 10, 11)
    assert mixing.mix_sources(rows.limit(0)).isEmpty()


def test_mixture_keeps_exact_weights_over_many_periods(spark):
    for weights in ({"a": 1, "b": 1, "c": 1}, {"a": 0.6, "b": 0.3999, "rare": 0.0001}):
        rows = spark.range(240_000).select(F.col("id").alias("doc_id"), F.element_at(F.array(*map(F.lit, weights)), (F.col("id") % 3 + 1).cast("int")).alias("source"))
        found = mixing.mix_sources(rows, weights, block_rows=4).orderBy("mix_position").select("source", "mix_position").toPandas()
        assert found.mix_position.is_unique and len(found) == 240_000
        n = 120_000  # no source has run out by then
        for source, weight in weights.items():
            ahead = (found.source[:n] == source).cumsum() - np.arange(1, n + 1) * weight / sum(weights.values())
            assert ahead.abs().max() < 4 + 1  # a block, and a document as there are no parts of one


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(201, 200), (200, 201), (300, 300)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 150)}, 200: 200, 201: 200}
