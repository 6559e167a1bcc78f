import statistics
from collections import Counter, defaultdict
from datetime import date
from unittest import mock

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, format_string, lower

from hiringlake.functions.text import tokens
from hiringlake.learning import features
from hiringlake.learning.models import LabelModel, PayModel
from hiringlake.operators.silver import enrich
from hiringlake.plans import training
from hiringlake.queries import learning
from hiringlake.session import scoped_settings
from tests.plans import executed_plans
from tests.samples import (
    dated_records,
    dictionary,
    record,
    collect_rows,
    table,
    collect_values,
)

EARLY = date(2025, 9, 30)
TEST_FROM = date(2025, 10, 1)


def silver(spark, *records):
    return enrich(dated_records(spark, *records), dictionary(spark))


def labels(spark, work_modes: dict):
    rows = [(str(post_id), mode, None, None) for post_id, mode in work_modes.items()]
    return table(spark, "post_labels", rows)


def generate_labeled_examples(spark, count: int, classes: int, partitions: int = 4):
    """Generate synthetic posts, each with a token identifying its target and a unique token."""
    target = format_string("kind%d", col("id") % classes)
    text = format_string("Hiring\n%s at firm%d", target, "id")
    return spark.range(0, count, 1, partitions).select(
        target.alias("target"), text.alias("text")
    )


def load_regression_stage(model, folder):
    model.save(folder.path)
    return PipelineModel.load(folder.path).stages[-2]


def group_by_split(df) -> dict[str, list]:
    rows = defaultdict(list)
    for row in df.collect():
        rows[row["split"]].append(row)
    return rows


@pytest.mark.parametrize(
    "query",
    [learning.learn_work_mode, learning.learn_seniority, learning.learn_role_category],
)
def test_classifiers_beat_majority_class_baseline_on_test_set(spark, data_dir, query):
    rows = group_by_split(query(spark, str(data_dir / "sf0.01")))
    label_counts = Counter(row["label"] for row in rows["train"])
    accuracy = statistics.mean(row["label"] == row["predicted"] for row in rows["test"])
    baseline = statistics.mean(
        row["label"] == label_counts.most_common()[0][0] for row in rows["test"]
    )
    assert accuracy >= max(0.8, baseline + 0.15)
    assert {row["predicted"] for split in rows.values() for row in split} <= set(
        label_counts
    )


def test_salary_regressor_beats_median_baseline_on_test_set(spark, data_dir):
    rows = group_by_split(learning.predict_salary(spark, str(data_dir / "sf0.1")))
    median = statistics.median(row["stated_pay"] for row in rows["train"])
    mae = statistics.mean(
        abs(row["stated_pay"] - row["predicted_pay"]) for row in rows["test"]
    )
    assert mae <= 0.9 * statistics.mean(
        abs(row["stated_pay"] - median) for row in rows["test"]
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_within_segment_variance_is_below_total_variance(spark, data_dir, scale):
    def compute_sse(stacks):
        counts = Counter(tech for stack in stacks for tech in stack.split("|"))
        return sum(count * (1 - count / len(stacks)) for count in counts.values())

    rows = learning.cluster_tech_stacks(spark, str(data_dir / scale)).collect()
    segments = [
        [row[1] for row in rows if row["segment"] == segment_id]
        for segment_id in range(8)
    ]
    assert sum(map(len, segments)) == len(rows)
    assert len({row[1:] for row in rows}) == len({row["tech_stack"] for row in rows})
    assert sum(map(compute_sse, segments)) <= 0.93 * compute_sse(
        [row["tech_stack"] for row in rows]
    )


def test_segments_are_summarized_with_few_distinct_stacks(spark, folder):
    stacks = [(["a", "b"],)] * 3 + [(["c"],), ([],)]
    training.segment_market(table(spark, "tech_stack array<string>", stacks), folder)
    summary = spark.read.json((folder / "segments").path)
    assert collect_rows(summary, "posts", "leading_techs") == [
        (1, ["c"]),
        (3, ["a", "b"]),
    ]


def test_saved_model_scores_new_posts_without_test_label_leakage(spark, folder):
    texts = {"Remote": "work from your sofa", "Onsite": "come to our premises"}
    modes = {post_id: list(texts)[post_id % 2] for post_id in range(1, 21)}
    records = [record(post_id, texts[mode], EARLY) for post_id, mode in modes.items()]
    records += [
        record(31, "sofa", TEST_FROM),
        record(32, "sofa", "undated"),
        record(33, "", EARLY),
    ]
    post_labels = labels(
        spark, modes | {31: "Remote", 32: "Only in the test posts", 33: None}
    )
    result = training.train_label_classifier(
        silver(spark, *records), post_labels, "work_mode", TEST_FROM, folder
    )
    assert result.metrics == {
        "train_posts": 20,
        "test_posts": 2,
        "accuracy": 0.5,
        "baseline_accuracy": 0.0,
    }
    (folder / "000002" / "model").create()
    new_posts = silver(spark, record(41, "our premises", TEST_FROM))
    model = training.load_latest_model(LabelModel, folder)
    assert collect_values(model.score(new_posts), "predicted") == ["Onsite"]


@pytest.mark.parametrize(("day", "predicted"), [(EARLY, "Remote"), (TEST_FROM, None)])
def test_classifier_handles_single_row_or_empty_training_set(
    spark, folder, day, predicted
):
    posts = silver(spark, record(1, "", day), record(2, "text", day))
    post_labels = labels(spark, {1: "Remote"})
    result = training.train_label_classifier(
        posts, post_labels, "work_mode", TEST_FROM, folder
    )
    assert collect_values(result.scored, "predicted") == [predicted] * 2


def test_terms_unique_to_one_post_do_not_add_features(spark, folder):
    posts = generate_labeled_examples(spark, 30_000, classes=3)
    model = LabelModel.train(posts)
    assert load_regression_stage(model, folder / "model").numFeatures == 7
    assert model.score(posts).filter("predicted = target").count() == 30_000


def test_solver_runs_at_most_one_task_per_core(spark):
    cores = spark.sparkContext.defaultParallelism
    posts = generate_labeled_examples(
        spark, 3_000 * cores, classes=8, partitions=4 * cores
    )
    small_partitions = scoped_settings(
        spark, {"spark.sql.files.maxPartitionBytes": "1m"}
    )
    with small_partitions, mock.patch.object(
        LabelModel, "fit", return_value=[]
    ) as mock_fit:
        LabelModel.train(posts)
        assert mock_fit.call_args.args[0].rdd.getNumPartitions() == cores


def test_feature_pruning_drops_only_zero_weight_terms(spark, folder):
    def fit_feature_weights(name: str) -> dict:
        LabelModel.train(generate_labeled_examples(spark, 28_000, classes=7)).save(
            (folder / name).path
        )
        vectorizer, regression, _ = PipelineModel.load((folder / name).path).stages
        return dict(
            zip(vectorizer.vocabulary, regression.coefficientMatrix.toArray().T)
        )

    pruned = fit_feature_weights("narrow")
    with mock.patch.object(LabelModel, "weightless_below", 0.0):
        unpruned = fit_feature_weights("wide")
    assert len(pruned) == 11 and len(unpruned) > 25_000
    assert not any(
        unpruned[feature].any() for feature in unpruned.keys() - pruned.keys()
    )
    for feature, weights in pruned.items():
        assert weights == pytest.approx(unpruned[feature], abs=0.05)


def test_text_is_tokenized_once_across_training_evaluation_and_scoring(
    spark, folder, event_log
):
    rows = [("1", EARLY, "sofa"), ("2", EARLY, "desk"), ("3", TEST_FROM, "sofa")]
    posts = table(spark, "id string, run_date date, text string", rows)
    post_labels = labels(spark, {1: "Remote", 2: "Onsite", 3: "Remote"})
    spark.sparkContext.addJobTag("one training")
    try:
        result = training.train_label_classifier(
            posts.repartition(2), post_labels, "work_mode", TEST_FROM, folder
        )
        predicted = collect_rows(result.scored, "id", "predicted")
    finally:
        spark.sparkContext.removeJobTag("one training")
    assert predicted == [("1", "Remote"), ("2", "Onsite"), ("3", "Remote")]
    assert result.scored.columns == [*posts.columns, "target", "split", "predicted"]
    plans = executed_plans(spark, event_log, "one training")
    assert sum("regexp_extract_all" in plan for _, plan in plans) == 1


@pytest.mark.parametrize("classes", [2, 12])
def test_skipping_zero_weight_features_preserves_predictions(spark, classes):
    posts = generate_labeled_examples(spark, 6_000, classes)
    model = LabelModel.train(posts)
    assert len(model.weighted_slots()) == classes
    edge_cases = [
        (None, text) for text in (None, "", "unseen", "Hiring\nkind1 kind0 kind7")
    ]
    posts = posts.union(table(spark, "target string, text string", edge_cases))
    predicted = Counter(model.score(posts).collect())
    with mock.patch.object(LabelModel, "weighted_slots", return_value=None):
        assert predicted == Counter(model.score(posts).collect())


def test_text_terms_match_tokens_for_ascii_and_non_ascii_text(spark):
    all_ascii = "X".join(map(chr, range(128)))
    texts = [(f"\n{text}",) for text in (all_ascii, f"{all_ascii} Café ½ 東京 €5", "")]
    posts = table(spark, "text string", texts)
    for terms, expected in posts.select(
        features.text_terms(), tokens(lower("text"))
    ).collect():
        assert terms[1:] == expected


def test_salary_regressor_trains_on_single_post(spark, folder):
    posts = silver(spark, record(1, "$100k-120k", EARLY), record(2, "€10k-20k", EARLY))
    scored = training.train_salary_regressor(posts, "$", TEST_FROM, folder).scored
    assert collect_rows(scored, "split", "predicted") == [
        ("train", 110_000),
        ("unlabelled", 110_000),
    ]


def test_salary_amounts_in_title_do_not_leak_into_features(spark, folder):
    titles = ["SWE $100k-110k", "SWE $200k-210k", "Staff SWE | $300k-310k"] * 5
    records = [
        record(post_id, f"Acme | {title}", EARLY)
        for post_id, title in enumerate(titles, 1)
    ]
    training.train_salary_regressor(silver(spark, *records), "$", TEST_FROM, folder)
    scored = training.load_latest_model(PayModel, folder).score(
        silver(spark, *records[:3])
    )
    low, high, staff = (pay for _, pay in collect_rows(scored, "id", "predicted"))
    assert low == high < staff
