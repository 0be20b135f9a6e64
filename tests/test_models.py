"""Model jobs checked by laws and brute-force recomputation, not fixed numbers."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators.split import split_frames
from quarry.plans import campaign, comments, credit, flowers, links, loans, messages, mileage
from quarry.plans import passengers, vehicles
from quarry.streaming import feed


def test_fuel_regression_equals_least_squares(spark, medium_dir):
    out = {r["term"]: r["value"] for r in mileage.fuel_economy_regression(spark, medium_dir).collect()}
    recs = mileage.records(spark, medium_dir).dropna(subset=["mpg"] + mileage.REGRESSION_FEATURES)
    train, _ = split_frames(recs, "car_id", 42, 0.9)
    pdf = train.select("mpg", *mileage.REGRESSION_FEATURES).toPandas()
    x = np.column_stack([pdf[c].to_numpy() for c in mileage.REGRESSION_FEATURES] + [np.ones(len(pdf))])
    beta, *_ = np.linalg.lstsq(x, pdf["mpg"].to_numpy(), rcond=None)
    for name, b in zip(mileage.REGRESSION_FEATURES + ["intercept"], beta):
        assert out[name] == pytest.approx(b, rel=1e-4, abs=1e-9)
    assert 0.0 <= out["r2_train"] <= 1.0
    assert out["r2_test"] <= 1.0


def test_indexed_regression_summary_is_consistent(spark, medium_dir):
    rows = mileage.indexed_regression(spark, medium_dir).collect()
    assert [r["term"] for r in rows] == mileage.INDEXED_FEATURES + ["intercept"]
    for r in rows:
        assert r["t_value"] == pytest.approx(r["coefficient"] / r["std_error"], rel=1e-6)
        assert 0.0 <= r["p_value"] <= 1.0
    assert len({r["r2_test"] for r in rows}) == 1


def test_campaign_pca_matches_numpy_up_to_sign(spark, small_dir):
    numeric = campaign.numeric_contacts(campaign.contacts(spark, small_dir))
    got = campaign.campaign_pca_scores(numeric).orderBy("contact_id").toPandas()
    x = numeric.orderBy("contact_id").select(*campaign.NUMERIC_FEATURES).toPandas().to_numpy()
    cov = np.cov(x, rowvar=False)
    vals, vecs = np.linalg.eigh(cov)
    top = vecs[:, np.argsort(vals)[::-1][:3]]
    expected = x @ top
    for i in range(3):
        col = got[f"pc{i + 1}"].to_numpy()
        same = np.allclose(col, expected[:, i], rtol=1e-6, atol=1e-6)
        flipped = np.allclose(col, -expected[:, i], rtol=1e-6, atol=1e-6)
        assert same or flipped


def _nearest_own_centre(pdf, feature_cols):
    pts = pdf[feature_cols].to_numpy()
    labels = pdf["cluster"].to_numpy()
    centres = {c: pts[labels == c].mean(axis=0) for c in np.unique(labels)}
    keys = sorted(centres)
    dists = np.stack([((pts - centres[c]) ** 2).sum(axis=1) for c in keys], axis=1)
    own = dists[np.arange(len(pts)), [keys.index(c) for c in labels]]
    assert np.all(own <= dists.min(axis=1) + 1e-9)


def test_vehicle_segments_laws(spark, small_dir):
    pdf = vehicles.vehicle_segments(spark, small_dir).toPandas()
    assert set(pdf["cluster"]) <= {0, 1, 2}
    assert pdf["line_id"].is_unique
    for c in ["body_z", "doors_z", "hp_z", "mpg_z"]:
        assert abs(pdf[c].mean()) < 1e-9
        std = pdf[c].std(ddof=1)
        assert std == pytest.approx(1.0, rel=1e-9) or std == 0.0
    _nearest_own_centre(pdf, ["body_z", "doors_z", "hp_z", "mpg_z"])


def test_credit_segments_laws(spark, small_dir):
    seg = credit.credit_segments(spark, small_dir)
    feats = credit.features(spark, small_dir)
    pdf = seg.join(feats, "custid").toPandas()
    assert pdf["custid"].is_unique and len(pdf) == feats.count()
    assert set(pdf["cluster"]) <= {0, 1, 2, 3}
    z = pdf[credit.SEGMENT_FEATURES].astype(float)
    std = z.std(ddof=1).replace(0.0, 1.0)
    pdf[[f"{c}_z" for c in credit.SEGMENT_FEATURES]] = ((z - z.mean()) / std).to_numpy()
    _nearest_own_centre(pdf, [f"{c}_z" for c in credit.SEGMENT_FEATURES])


def test_credit_default_models(spark, small_dir):
    rows = {r["model"]: r for r in credit.default_models(
        credit.features(spark, small_dir), folds=2, forest_depths=(3, 4),
        forest_min_rows=(3, 9)).collect()}
    assert set(rows) == {"decision_tree", "random_forest", "boosted_trees"}
    assert rows["decision_tree"]["max_depth"] in (4, 5, 6)
    assert rows["random_forest"]["min_rows"] in (3, 9)
    assert rows["boosted_trees"]["max_depth"] == 5
    for r in rows.values():
        assert 0.0 <= r["test_accuracy"] <= 1.0 and r["test_rows"] > 0


def _confusion_sizes_match(df, labelled, key, seed, share):
    train, test = split_frames(labelled, key, seed, share)
    sizes = {r["split"]: r["n"] for r in df.groupBy("split").agg(F.sum("rows").alias("n")).collect()}
    assert sizes == {"train": train.count(), "test": test.count()}


def test_campaign_response_counts_cover_every_contact(spark, small_dir):
    numeric = campaign.numeric_contacts(campaign.contacts(spark, small_dir))
    out = campaign.response_confusion(numeric)
    _confusion_sizes_match(out, numeric, "contact_id", 7, 0.8)


def test_spam_counts_cover_every_message(spark, small_dir):
    labelled = messages.label_messages(messages.read_table(spark, small_dir, "sms_messages"))
    out = messages.spam_confusion(labelled)
    _confusion_sizes_match(out, labelled, "msg_id", 5, 0.9)
    assert set(r["prediction"] for r in out.collect()) <= {0.0, 1.0}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_species_tree_has_at_most_four_leaves(spark, small_dir, odd_dir, which):
    base = small_dir if which == "small" else odd_dir
    out = flowers.species_classification(spark, base)
    parts = flowers.flowers_from_parts(flowers.read_table(spark, base, "part"))
    sizes = {r["split"]: r["n"] for r in out.groupBy("split").agg(F.sum("rows").alias("n")).collect()}
    assert sum(sizes.values()) == parts.count()
    assert out.select("predicted").distinct().count() <= 4


def test_passenger_survival_metrics(spark, small_dir):
    rows = {r["split"]: r for r in passengers.passenger_survival(spark, small_dir).collect()}
    assert set(rows) == {"train", "test"}
    for r in rows.values():
        assert 0.0 <= r["accuracy"] <= 1.0 and 0.0 <= r["weighted_f1"] <= 1.0


def test_comment_scores_one_row_per_test_comment(spark, small_dir):
    out = comments.comment_label_scores(spark, small_dir).toPandas()
    tests = comments.ingested(spark, small_dir).filter("set = 'test'").count()
    assert len(out) == tests and out["comment_id"].is_unique
    for label in comments.LABELS:
        assert out[label].between(0.0, 1.0).all()


def test_loan_quantiles_rank_law(spark, small_dir):
    got = loans.loan_amount_quantiles_approx(spark, small_dir).toPandas()
    raw = loans.loans(spark, small_dir).filter("credit_sum IS NOT NULL").toPandas()
    for r in got.itertuples():
        vals = np.sort(raw[(raw.loan_type == r.loan_type) & (raw.status == r.status)].credit_sum.to_numpy())
        assert len(vals) == r.loans
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            assert v in vals
            lo, hi = np.searchsorted(vals, v, "left"), np.searchsorted(vals, v, "right")
            target = q * len(vals)
            assert lo - 0.01 * len(vals) - 1 <= target <= hi + 0.01 * len(vals) + 1


def test_target_distance_agrees_with_hop_distance(spark, small_dir):
    hops = {r["node"]: r["distance"] for r in links.link_hop_distance(spark, small_dir).collect()}
    target = max(hops)
    row = links.link_target_distance(spark, small_dir, start=1, target=target).first()
    assert row["reached"] == len(hops) and row["distance"] == hops[target]


def test_heavy_words_within_bounds(spark, small_dir):
    got = {r["word"]: r["est_count"] for r in feed.feed_heavy_words_approx(spark, small_dir).collect()}
    words = (spark.read.parquet(f"{small_dir}/feed_lines.parquet")
             .select(F.explode(F.filter(F.split(F.lower("value"), r"\s+", -1), lambda t: t != "")).alias("w"))
             .groupBy("w").count().toPandas())
    n = words["count"].sum()
    true = dict(zip(words.w, words["count"]))
    assert len(got) <= 20
    for w, c in got.items():
        assert abs(c - true[w]) <= 0.001 * n
    c20 = sorted(true.values(), reverse=True)[min(19, len(true) - 1)]
    for w, c in true.items():
        if c > c20 + 0.002 * n:
            assert w in got


def test_count_vectors_agree_with_grouped_term_counts(spark, small_dir):
    from quarry.plans import headlines
    stories = headlines.with_terms(headlines.headlines(spark, small_dir).select("story_id", "title"))
    model, vectors = headlines.term_count_vectors(stories)
    vocab = model.vocabulary
    from_vectors = {(r["story_id"], vocab[int(i)]): int(v) for r in vectors.collect()
                    for i, v in zip(r["counts"].indices, r["counts"].values)}
    grouped = {(r["story_id"], r["term"]): r["count"]
               for r in headlines.headline_term_counts(spark, small_dir).collect()}
    assert from_vectors == grouped


def test_unsettled_clusters_fail(spark):
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler
    from quarry.models.training import require_settled
    points = VectorAssembler(inputCols=["id"], outputCol="features").transform(spark.range(200))
    require_settled(KMeans(k=3, seed=1, maxIter=1000, tol=0.0).fit(points))
    with pytest.raises(RuntimeError, match="did not settle"):
        require_settled(KMeans(k=3, seed=1, maxIter=1, tol=0.0).fit(points))


def test_unfinished_logistic_fits_fail(spark):
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    from quarry.models.training import require_converged
    points = VectorAssembler(inputCols=["id"], outputCol="features").transform(
        spark.range(200).withColumn("label", (F.col("id") * 7 % 10 < F.col("id") / 20).cast("double")))
    require_converged(LogisticRegression(maxIter=1000).fit(points))
    with pytest.raises(RuntimeError, match="did not converge"):
        require_converged(LogisticRegression(maxIter=1).fit(points))


def test_training_data_is_cached_in_partitions_sized_by_bytes(spark):
    from quarry.models.training import fitting_cache
    df = spark.range(0, 40_000, 1, 40).select(F.sha2(F.col("id").cast("string"), 512).alias("text"))  # about 5 MB
    for size, partitions in ((64 << 20, 1), (1 << 20, range(4, 8)), (1, 40)):
        with fitting_cache(df, size) as cached:
            n = cached.rdd.getNumPartitions()
            assert n == partitions or n in (partitions if isinstance(partitions, range) else ())
            assert cached.count() == 40_000
