"""Queries without a SQL statement, checked against direct computations
over the same rows at sf0.01."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from phrasescope.operators import catalog, identity, ngrams, ratings, reviews, search
from phrasescope.plans import ratings as rating_plans
from phrasescope.sources import tables


def union_find_groups(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    return {n: (min(members), len(members)) for members in groups.values() for n in members}


def test_identity_groups_match_union_find(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = {r["identifier"]: (r["group_id"], r["size"]) for r in rating_plans.isbn_identity_groups(spark, folder).collect()}
    kept = catalog.kept_pages(tables.catalog_pages(spark, folder))
    pairs = []
    for r in kept.selectExpr("explode(items) AS item").selectExpr(
            "transform(item.volumeInfo.industryIdentifiers, x -> x.identifier) AS ids").collect():
        ids = [i for i in (r["ids"] or []) if i]
        pairs += [(ids[0], i) for i in ids]
    for r in tables.review_lookups(spark, folder).where("record IS NOT NULL").select("record.*").collect():
        ids = [i for i in (r["isbn"], r["isbn13"]) if i]
        pairs += [(ids[0], i) for i in ids]
    assert got == union_find_groups(pairs)


def test_quantiles_within_rank_error(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    blended = rating_plans.blend_ratings(spark, folder)
    got = {r["category"]: r for r in ratings.category_rating_quantiles(blended).collect()}
    values = {}
    for r in blended.select("category", "rating").collect():
        values.setdefault(r["category"], []).append(r["rating"])
    for category, vs in values.items():
        vs.sort()
        n = len(vs)
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == got[category][col]]
            assert ranks and min(abs(rk - exact_rank) for rk in ranks) <= 0.01 * n, (category, q)


def test_approximate_counts_within_bounds(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    lines = tables.ngram_lines(spark, folder)
    exact = {r["prefix"]: r["n"] for r in lines.selectExpr(
        "CASE WHEN lower(substring(phrase, 1, 2)) RLIKE '^[a-z]{2}$' THEN lower(substring(phrase, 1, 2)) "
        "ELSE 'other' END AS prefix", "phrase").groupBy("prefix").agg(F.count_distinct("phrase").alias("n"))
        .collect()}
    approx = {r["prefix"]: r["phrases"] for r in ngrams.approx_distinct_phrases_by_prefix(lines).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[p] - exact[p]) <= 0.10 * exact[p] for p in exact)
    current = search.current_documents(tables.search_log(spark, folder))
    est = {r["day"]: r["queries"] for r in search.approx_distinct_queries_per_day(current).collect()}
    real = {r["day"]: r["queries"] for r in search.search_volume_by_day(current).collect()}
    assert est.keys() == real.keys() and all(abs(est[d] - real[d]) <= 0.05 * real[d] for d in real)


def test_top_phrases_error_bounds(spark, data_dir):
    loaded = ngrams.load_ngrams(tables.ngram_lines(spark, f"{data_dir}/sf0.01"))
    totals = sorted((r["t"] for r in loaded.groupBy("phrase").agg({"match_count": "sum"})
                     .withColumnRenamed("sum(match_count)", "t").collect()), reverse=True)
    t100 = totals[min(99, len(totals) - 1)]
    got = ngrams.top_phrases(loaded).collect()
    assert len(got) == min(100, len(totals))
    assert all(r["matches_est"] >= 0.99 * t100 for r in got)
    reported = {r["phrase"] for r in got}
    heavy = {r["phrase"] for r in loaded.groupBy("phrase").agg({"match_count": "sum"})
             .withColumnRenamed("sum(match_count)", "t").where(f"t >= {1.01 * t100}").collect()}
    assert heavy <= reported


def test_review_batches_keep_duplicates(spark, data_dir):
    lookups = tables.review_lookups(spark, f"{data_dir}/odd")
    assert reviews.english_reviews(lookups).count() == reviews.english_records(lookups).count()


def test_components_of_long_chain_star_and_singletons(spark):
    # a 300-node chain whose labels alternate between the two ends, a star, and singletons
    names = [f"n{(i * 7919) % 300:03d}" for i in range(300)]
    pairs = list(zip(names, names[1:]))
    pairs += [("hub", f"s{i:02d}") for i in range(40)]
    pairs += [("lonely", "lonely"), ("other", "other")]
    edges = spark.createDataFrame(pairs, "src string, dst string")
    got = {r["identifier"]: (r["group_id"], r["size"])
           for r in identity.connected_components(spark, edges).collect()}
    assert got == union_find_groups(pairs)
