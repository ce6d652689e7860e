"""Property checks for jobs with randomized, learned or approximate output.

Each check takes a job's result and its data directory and validates the result against a
brute-force reference. Accuracy thresholds apply only when the sample is large enough.
"""

import numpy as np
import pandas as pd
import pytest

from taglens.plans.shared_sql import (
    ARCHIVE,
    LABELS,
    DECODED_TAG,
    top_classes_sql,
    tag_lines_sql,
)
from taglens.plans.uploads_sql import CLASSIFIED_UPLOADS
from tests.comparing import run_sql

TARGETS = [330, 364]
OUTCOMES = ["tp", "fp", "fn", "tn"]


def query_archive(data_dir: str, query: str) -> pd.DataFrame:
    return run_sql(data_dir, f"WITH {ARCHIVE} {query}").to_pandas()


def join_one_to_one(
    result: pd.DataFrame, expected: pd.DataFrame, *keys: str
) -> pd.DataFrame:
    """Join two DataFrames, asserting that their join keys are unique and match exactly."""
    joined = result.merge(
        expected, on=list(keys), suffixes=("", "_true"), validate="1:1"
    )
    assert len(joined) == len(result) == len(expected)
    return joined


def assert_proportion(flags: pd.Series, share: float) -> None:
    assert abs(flags.sum() - share * len(flags)) <= 2.5 * np.sqrt(len(flags))


def multi_hot_encode(tag_lists: pd.Series) -> np.ndarray:
    matrix = np.zeros((len(tag_lists), 1000), np.float32)
    for row, tags in enumerate(tag_lists):
        matrix[row, tags] = 1
    return matrix


def roc_auc(labels: pd.Series, probabilities: pd.Series) -> float:
    n_positive = (labels == 1).sum()
    n_negative = (labels == 0).sum()
    rank_sum = probabilities.rank()[labels == 1].sum()
    return (rank_sum - n_positive * (n_positive + 1) / 2) / (n_positive * n_negative)


def assert_depends_only_on(rows: pd.DataFrame, answer: str, *input_cols: str) -> None:
    hashable_rows = rows.assign(tag_ids=rows.tag_ids.map(tuple))
    assert (
        hashable_rows.groupby(list(input_cols))[answer].nunique(dropna=False) == 1
    ).all()


def join_per_target(result: pd.DataFrame, expected: pd.DataFrame, *keys: str):
    assert set(result.target) <= set(TARGETS)
    return [
        (target, join_one_to_one(result[result.target == target], expected, *keys))
        for target in TARGETS
    ]


def labeled_split(result, data_dir):
    observations = query_archive(data_dir, "FROM observations")
    for target, rows in join_per_target(result, observations, "photo_id", "class_id"):
        assert (rows.label == (rows.class_id == target)).all()
        for _, label_rows in rows.groupby("label"):
            assert_proportion(label_rows.is_train, 0.7)
    assert_proportion(result.groupby(["photo_id", "class_id"]).is_train.all(), 0.49)


def photo_level_split(result, data_dir):
    rows = join_one_to_one(
        result,
        query_archive(data_dir, "FROM observations"),
        "photo_id",
        "class_id",
        "score",
    )
    assert (rows.groupby("photo_id").is_train.nunique() == 1).all()
    assert_proportion(rows.groupby("photo_id").is_train.all(), 0.7)
    for _, class_rows in rows.groupby("class_id"):
        assert_proportion(class_rows.is_train, 0.7)


def _assert_valid_forest_report(result):
    for row in result.itertuples():
        assert abs(row.n_train - 0.7 * row.n_observations) <= 2.5 * np.sqrt(
            row.n_observations
        )
        tp, fp, fn, tn = row.tp, row.fp, row.fn, row.tn
        if not pd.isna(tp):
            assert (
                row.n_positive and row.n_train + tp + fp + fn + tn == row.n_observations
            )
        if pd.isna(tp) or not tp + fn or not fp + tn:
            assert pd.isna(row.area_under_pr) and pd.isna(row.area_under_roc)
            continue
        recall = tp / (tp + fn)
        prevalence = (tp + fn) / (tp + fp + fn + tn)
        precision = tp / (tp + fp) if tp + fp else prevalence
        pr_auc = recall * precision + (1 - recall) * (precision + prevalence) / 2
        assert row.area_under_pr == pytest.approx(pr_auc)
        assert row.area_under_roc == pytest.approx((1 + recall - fp / (fp + tn)) / 2)


def class_forest_report(result, data_dir):
    expected_sql = f"""
        WITH {CLASSIFIED_UPLOADS}, {LABELS}
        SELECT target AS class_id, coalesce(name, '') AS name,
               (SELECT count(*) FROM predictions) AS n_observations,
               (SELECT count(*) FROM predictions WHERE class_id = target) AS n_positive
        FROM unnest({TARGETS}) targets(target) LEFT JOIN names ON class_id = target"""
    expected = run_sql(data_dir, expected_sql).to_pandas()
    _assert_valid_forest_report(join_one_to_one(result, expected, *expected.columns))


def frequent_class_forests(result, data_dir):
    expected_sql = """
        SELECT class_id, (SELECT count(*) FROM observations) AS n_observations,
               count(*) AS n_positive
        FROM observations GROUP BY class_id HAVING n_positive > 3"""
    expected = query_archive(data_dir, expected_sql)
    _assert_valid_forest_report(join_one_to_one(result, expected, *expected.columns))
    assert len(result) < 5 or result.n_train.nunique() > 1


def _assert_votes_separate_classes(rows, min_positives):
    if rows.label.sum() >= min_positives:
        mean_votes = rows.groupby("label").votes.mean()
        assert mean_votes[1] > 2 * mean_votes[0]


def forest_votes(result, data_dir):
    observations = query_archive(data_dir, "FROM observations")
    for target, rows in join_per_target(result, observations, "photo_id", "class_id"):
        assert (rows.label == (rows.class_id == target)).all()
        assert_proportion(rows.is_test, 0.3)
        if rows.label[~rows.is_test].any():
            assert (
                rows.votes.between(0, 3).all()
                and (rows.prediction == (rows.votes >= 2)).all()
            )
            assert_depends_only_on(rows, "votes", "tag_ids", "score")
        else:
            assert rows.votes.isna().all() and rows.prediction.isna().all()
    _assert_votes_separate_classes(result[~result.is_test], min_positives=200)


def score_with_stored_forests(result, data_dir):
    new_photos_sql = f"""
        SELECT best.path AS image_path, tag_path, class_id, score, tag_ids
        FROM ({top_classes_sql("image_files")}) best JOIN (
            SELECT path AS tag_path, item_id, list_sort(list(DISTINCT tag_id)) AS tag_ids
            FROM ({tag_lines_sql("tag_files")}) JOIN vocabulary ON raw = hex(tag) GROUP BY ALL
        ) USING (item_id)"""
    keys = "image_path", "tag_path", "class_id"
    for target, rows in join_per_target(
        result, query_archive(data_dir, new_photos_sql), *keys
    ):
        assert np.allclose(rows.score, rows.score_true)
        assert all(map(np.array_equal, rows.tag_ids, rows.tag_ids_true))
        assert (rows.label == (rows.class_id == target)).all()
        assert (
            rows.votes.between(0, 3).all()
            and (rows.prediction == (rows.votes >= 2)).all()
        )
        assert_depends_only_on(rows, "votes", "tag_ids", "score")
        _assert_votes_separate_classes(rows, min_positives=200)


def forest_leaf_rules(result, data_dir):
    rows = query_archive(data_dir, "FROM observations")
    has_tag = multi_hot_encode(rows.tag_ids)
    assert set(zip(result.target, result.tree)) == {
        (t, n) for t in TARGETS for n in range(3)
    }
    counts_by_vote = result.groupby("vote")[["n_positive", "n_observations"]].sum()
    positive_rates = (
        counts_by_vote.n_positive / counts_by_vote.n_observations
    ).reindex([0, 1])
    assert len(rows) < 5_000 or positive_rates[1] > positive_rates[0]
    for (target, _), tree in result.groupby(["target", "tree"]):
        assert sorted(tree.leaf) == list(range(len(tree)))
        assert tree.n_observations.sum() == len(rows)
        for leaf in tree.itertuples():
            leaf_mask = np.ones(len(rows), bool)
            for condition in leaf.conditions:
                values = has_tag[:, condition["tag_id"]] * rows.score.to_numpy()
                leaf_mask &= (values > condition["threshold"]) == condition["above"]
            assert len(leaf.conditions) <= 4 and leaf.vote in (0, 1)
            assert leaf.n_observations == leaf_mask.sum()
            assert leaf.n_positive == (rows.class_id[leaf_mask] == target).sum()


def forest_tuning(result, data_dir):
    classes = query_archive(data_dir, "FROM observations").class_id
    for target in TARGETS:
        rows = result[result.target == target]
        assert sorted(zip(rows.n_trees, rows.depth)) == [
            (3, 4),
            (3, 12),
            (9, 4),
            (9, 12),
        ]
        assert (rows.n_observations == len(classes)).all()
        assert (rows[OUTCOMES].sum(axis=1) == len(classes)).all()
        assert (rows.n_positive == (classes == target).sum()).all()
        assert (rows.tp + rows.fn == rows.n_positive).all()
        auc = (1 + rows.tp / (rows.tp + rows.fn) - rows.fp / (rows.fp + rows.tn)) / 2
        assert np.allclose(rows.area_under_roc, auc, equal_nan=True)
        ranked = rows.assign(loss=-auc).sort_values(["loss", "n_trees", "depth"])
        assert list(ranked.is_best) == [True, False, False, False]


def forest_tag_importance(result, data_dir):
    photos = query_archive(data_dir, "FROM tag_sets JOIN best USING (photo_id)")
    has_tag = multi_hot_encode(photos.tag_ids)
    for target, rows in join_per_target(
        result, query_archive(data_dir, "FROM vocabulary"), "tag_id", "tag"
    ):
        is_positive = (photos.class_id == target).to_numpy()
        assert (rows.n_photos == has_tag.sum(axis=0)[rows.tag_id]).all()
        assert (rows.n_positive == has_tag[is_positive].sum(axis=0)[rows.tag_id]).all()
        assert (rows.importance >= 0).all() and not rows.importance[
            rows.n_photos == 0
        ].any()
        assert rows.importance.sum() == pytest.approx(float(rows.importance.any()))
        if is_positive.sum() >= 10:
            has_high_lift = rows.n_positive > 2 * is_positive.mean() * rows.n_photos
            assert rows.importance[has_high_lift].sum() > 0.5


def forest_label_unscored_photos(result, data_dir):
    photos = query_archive(data_dir, "FROM tag_sets LEFT JOIN best USING (photo_id)")
    for target, rows in join_per_target(result, photos, "photo_id"):
        scored = rows[rows.class_id.notna()]
        unscored = rows[rows.class_id.isna()]
        assert unscored.label.isna().all() and not unscored.is_test.any()
        assert (scored.label == (scored.class_id == target)).all()
        assert_proportion(scored.is_test, 0.3)
        assert rows.probability.between(0, 1).all()
        assert_depends_only_on(rows, "probability", "tag_ids")
        test_rows = rows[rows.is_test]
        if test_rows.label.sum() >= 50:
            assert roc_auc(test_rows.label, test_rows.probability) >= 0.75


def linear_target_baseline(result, data_dir):
    rows = query_archive(data_dir, "FROM observations")
    features = query_archive(
        data_dir, "SELECT tag_id, tag FROM vocabulary UNION ALL SELECT -1, NULL"
    )
    exploded = rows.explode("tag_ids")
    row_idx = exploded.index
    tag_ids = exploded.tag_ids.astype(int)
    scores = exploded.score.to_numpy()
    for target in TARGETS:
        model = result[result.target == target]
        labels = rows.class_id == target
        if labels.nunique() < 2:
            assert model.empty
            continue
        intercept, *weights = (
            join_one_to_one(model, features, "tag_id", "tag")
            .sort_values("tag_id")
            .weight
        )
        weights = np.array(weights)
        errors = (
            1
            / (1 + np.exp(-intercept - np.bincount(row_idx, scores * weights[tag_ids])))
            - labels
        )
        gradient = np.bincount(
            tag_ids, scores * errors.to_numpy()[row_idx], len(weights)
        ) / len(rows)
        assert max(abs(errors.mean()), *abs(gradient + 1e-4 * weights)) < 1e-5


def best_class_from_tags(result, data_dir):
    photos = query_archive(data_dir, "FROM tag_sets JOIN best USING (photo_id)")
    rows = join_one_to_one(result, photos, "photo_id")
    assert (rows.best_class == rows.class_id).all()
    assert_proportion(rows.is_test, 0.3)
    assert rows.predicted_class.isin(rows.best_class[~rows.is_test]).all()
    assert_depends_only_on(rows, "predicted_class", "tag_ids")
    test_rows = rows[rows.is_test]
    if len(test_rows) >= 1000:
        majority_class_count = test_rows.best_class.value_counts().max()
        assert (
            test_rows.predicted_class == test_rows.best_class
        ).sum() >= 2 * majority_class_count


def tags_from_score_vectors(result, data_dir):
    photos = query_archive(
        data_dir,
        """SELECT photo_id, tag_ids, tag_id + 1 AS rank
        FROM tag_sets JOIN score_vectors USING (photo_id), vocabulary
        WHERE len(scores) > 0 AND tag_id < 5""",
    )
    rows = join_one_to_one(result, photos, "photo_id", "rank")
    assert not rows.duplicated(["photo_id", "tag_id"]).any()
    assert list(rows.is_hit) == [
        tag in tags for tag, tags in zip(rows.tag_id, rows.tag_ids)
    ]
    assert_proportion(rows.is_test[rows["rank"] == 1], 0.3)
    test_rows = rows[rows.is_test]
    if test_rows.photo_id.nunique() >= 500:
        baseline_hits = sum(
            rank - 1 in tags for rank, tags in zip(test_rows["rank"], test_rows.tag_ids)
        )
        assert test_rows.is_hit.sum() >= 1.1 * baseline_hits


def photo_tag_clusters(result, data_dir):
    photos = query_archive(data_dir, "FROM tag_sets LEFT JOIN best USING (photo_id)")
    rows = join_one_to_one(result, photos, "photo_id")
    assert rows.best_class.equals(rows.class_id) and rows.cluster.between(0, 19).all()
    assert_depends_only_on(rows, "cluster", "tag_ids")
    vectors = multi_hot_encode(rows.tag_ids).astype(float)
    clusters, assignments = np.unique(rows.cluster, return_inverse=True)
    centroids = np.array(
        [vectors[rows.cluster == cluster].mean(axis=0) for cluster in clusters]
    )
    distances = (
        vectors.sum(axis=1)[:, None]
        - 2 * vectors @ centroids.T
        + (centroids**2).sum(axis=1)
    )
    assert np.allclose(rows.distance, distances[np.arange(len(rows)), assignments])
    assert (rows.distance <= distances.min(axis=1) + 1e-9).mean() >= 0.95
    assert rows.distance.sum() <= 0.97 * vectors.var(axis=0).sum() * len(rows)


def tag_class_embeddings(result, data_dir):
    edges = query_archive(
        data_dir,
        """SELECT tag, class_id::VARCHAR AS class, count(*) AS n
        FROM has_tag JOIN predictions USING (photo_id) WHERE score > 0.2
        GROUP BY ALL HAVING n > 1""",
    )
    tags, classes = (
        result[result.kind == kind].set_index("node") for kind in ("tag", "class")
    )
    assert sorted(tags.index) == sorted(set(edges.tag))
    assert sorted(classes.index) == sorted(set(edges["class"]))
    assert np.allclose(np.linalg.norm(np.stack(result.vector), axis=1), 1, atol=1e-4)
    cosines = np.stack(tags.vector) @ np.stack(classes.vector).T
    percentile_ranks = pd.DataFrame(cosines, tags.index, classes.index).rank(
        axis=1, pct=True
    )
    top_class_by_tag = edges.sort_values("n").groupby("tag")["class"].last()
    assert (
        np.mean([percentile_ranks.at[pair] for pair in top_class_by_tag.items()]) > 0.75
    )


def holdout_area_intervals(result, data_dir):
    scored_labels = run_sql(data_dir, "FROM scored_labels").to_pandas()
    by_class = scored_labels.dropna(subset=["prediction", "label"]).groupby("class_id")
    assert sorted(result.class_id) == [
        key for key, rows in by_class if rows.label.nunique() == 2
    ]
    for row in result.itertuples():
        rows = by_class.get_group(row.class_id)
        rates = rows.groupby("label").prediction.mean()
        sizes = rows.groupby("label").size()
        assert (row.n_negative, row.n_positive) == tuple(sizes)
        assert row.area_under_roc == pytest.approx((1 + rates[1] - rates[0]) / 2)
        assert 0 <= row.low <= row.high <= 1
        if (rows.groupby(["prediction", "label"]).size() >= 10).sum() == 4:
            std_err = np.sqrt((rates * (1 - rates) / sizes).sum()) / 2
            assert row.area_under_roc - row.low == pytest.approx(
                1.96 * std_err, abs=0.75 * std_err
            )
            assert row.high - row.area_under_roc == pytest.approx(
                1.96 * std_err, abs=0.75 * std_err
            )


def approx_vocabulary(result, data_dir):
    expected_sql = f"""
        SELECT {DECODED_TAG} AS tag, n
        FROM (SELECT raw, count(*) AS n FROM ({tag_lines_sql("tag_files")}) GROUP BY raw)"""
    expected = run_sql(data_dir, expected_sql).to_pandas()
    max_error = 2e-5 * expected.n.sum()
    assert sorted(result.tag_id) == list(range(min(1000, len(expected))))
    assert result.sort_values("tag_id").n_estimate.is_monotonic_decreasing
    joined = result.merge(expected, on="tag")
    assert joined[
        abs(joined.n - joined.n_estimate) <= max_error
    ].tag_id.nunique() == len(result)
    assert (
        expected.n[~expected.tag.isin(result.tag)]
        <= result.n_estimate.min() + 2 * max_error
    ).all()


def _assert_within_tolerance(
    estimates: pd.Series, expected: pd.Series, share: float, abs_tol: int
) -> None:
    assert (abs(estimates - expected) <= np.maximum(share * expected, abs_tol)).all()


def approx_tags_per_class(result, data_dir):
    expected_sql = """
        SELECT class_id, count(DISTINCT photo_id) AS n_photos, count(DISTINCT tag) AS n_tags
        FROM has_tag JOIN predictions USING (photo_id) WHERE score > 0.2 GROUP BY class_id"""
    rows = join_one_to_one(result, query_archive(data_dir, expected_sql), "class_id")
    _assert_within_tolerance(rows.n_photos_estimate, rows.n_photos, 0.05, 2)
    _assert_within_tolerance(rows.n_tags_estimate, rows.n_tags, 0.05, 2)


def approx_tag_growth(result, data_dir):
    expected_sql = """
        , used AS (
            SELECT DISTINCT make_timestamp(epoch_us(tagged_at))::DATE AS used_on, hash(tag) AS tag
            FROM uses WHERE tagged_at IS NOT NULL)
        SELECT day, count(DISTINCT tag) FILTER (used_on = day) AS n_day,
               count(DISTINCT tag) FILTER (used_on > day - 30) AS n_30_days,
               count(DISTINCT tag) AS n_so_far
        FROM (SELECT DISTINCT used_on AS day FROM used) JOIN used ON used_on <= day GROUP BY day"""
    rows = join_one_to_one(result, query_archive(data_dir, expected_sql), "day")
    for column in ("n_day", "n_30_days", "n_so_far"):
        _assert_within_tolerance(rows[column], rows[f"{column}_true"], 0.05, 3)


def approx_score_quantiles(result, data_dir):
    scores_by_class = (
        query_archive(data_dir, "FROM predictions").groupby("class_id").score
    )
    assert len(result) == 6 * scores_by_class.ngroups
    for class_id, rows in result.sort_values("percent").groupby("class_id"):
        scores = np.sort(scores_by_class.get_group(class_id))
        quantiles = rows.percent / 100
        assert (
            list(rows.percent) == [10, 25, 50, 75, 90, 99]
            and (rows.n == len(scores)).all()
        )
        assert rows.score.isin(scores).all() and rows.score.is_monotonic_increasing
        assert (
            scores.searchsorted(rows.score) <= (quantiles + 0.01) * len(scores) + 1
        ).all()
        assert (
            scores.searchsorted(rows.score, "right")
            >= (quantiles - 0.01) * len(scores) - 1
        ).all()


def approx_probability_areas(result, data_dir):
    scored_labels = run_sql(data_dir, "FROM scored_labels").to_pandas()
    by_class = scored_labels.dropna(subset=["probability", "label"]).groupby("class_id")
    assert sorted(result.class_id) == sorted(by_class.groups)
    for row in result.itertuples():
        rows = by_class.get_group(row.class_id)
        assert (row.n_positive, row.n_negative) == (
            rows.label.sum(),
            (1 - rows.label).sum(),
        )
        if n_minority := min(row.n_positive, row.n_negative):
            exact_auc = roc_auc(rows.label, rows.probability)
            assert row.area_estimate == pytest.approx(
                exact_auc, abs=0.005 + 1 / n_minority
            )
        else:
            assert pd.isna(row.area_estimate)


def approx_similar_tags(result, data_dir):
    counts = query_archive(
        data_dir,
        """, showing AS (FROM has_tag JOIN predictions USING (photo_id) WHERE score > 0.2)
        SELECT tag, class_id, count(*) AS n FROM showing
        WHERE tag IN (SELECT tag FROM showing GROUP BY tag HAVING count(DISTINCT photo_id) >= 5)
        GROUP BY ALL""",
    ).pivot(index="tag", columns="class_id", values="n")
    vectors = counts.fillna(0).to_numpy(float)
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = vectors @ vectors.T
    np.fill_diagonal(cosines, 0)
    top_cosines = np.sort(cosines)[:, -5:]
    cutoffs = np.where(top_cosines > 0, top_cosines, 2).min(axis=1)
    tag_idx, neighbour_idx = (
        counts.index.get_indexer(result[col]) for col in ("tag", "neighbour")
    )
    assert (
        np.bincount(tag_idx).max() <= 5
        and not result.duplicated(["tag", "neighbour"]).any()
    )
    assert (result.cosine > 0).all() and np.allclose(
        result.cosine, cosines[tag_idx, neighbour_idx]
    )
    assert (result.cosine >= cutoffs[tag_idx] - 1e-9).sum() >= 0.9 * (
        top_cosines > 0
    ).sum()


def train_forest(result, data_dir):
    n_train = 0.7 * len(query_archive(data_dir, "FROM observations"))
    assert sorted(zip(result.target, result.tree)) == [
        (t, n) for t in TARGETS for n in range(3)
    ]
    assert (result.depth <= 4).all() and (result.n_leaves <= 2**result.depth).all()
    assert (abs(result.n_sampled - n_train) <= 5 * np.sqrt(n_train)).all()
    assert ((result.impurity_reduction > 0) == (result.n_leaves > 1)).all()


def predictions_with_labels(result, data_dir):
    classes = query_archive(data_dir, "FROM observations").class_id
    assert (
        result.prediction.isin([0, 1]).all() and result.probability.between(0, 1).all()
    )
    # A majority vote needs two of three trees with leaf probability > 0.5, or two with <= 0.5.
    assert (result.probability[result.prediction == 1] > 1 / 3).all()
    assert (result.probability[result.prediction == 0] <= 2 / 3).all()
    assert 0.5 < result.probability.mean() / result.label.mean() < 2
    for target in TARGETS:
        labels = result.label[result.class_id == target]
        for n_test, n in [
            (len(labels), len(classes)),
            (labels.sum(), (classes == target).sum()),
        ]:
            assert abs(n_test - 0.3 * n) <= 2.5 * np.sqrt(n)
