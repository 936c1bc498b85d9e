"""End-to-end job tests through the CLI and Python API, from raw logs to score evaluation."""

from pathlib import Path

import pytest

from ebbtide import cli
from ebbtide.errors import MissingDayError, SchemaError
from ebbtide.learning.forest import ChurnForest, ForestSettings
from ebbtide.operators.features import MODEL_FEATURES
from ebbtide.plans import end_to_end
from ebbtide.plans.training import (
    build_training_set,
    train_from_saved_features,
    train_per_app,
)
from ebbtide.sources.day_folders import DayFolders, RawLogFolders
from ebbtide.sources.tables import create_small_table
from ebbtide.streaming.outcomes import ScoreOutcomeStream
from ebbtide.streaming.scoring import ChurnScoringStream
from tests.builders import (
    APP,
    CRASHES,
    OTHER_APP,
    SESSIONS,
    WATCH_DAY,
    make_crash,
    day,
    event,
    make_raw_table,
    session,
    table,
    usage,
    make_usage_table,
)
from tests.compare import assert_rows, get_parquet_mtimes

SMALL_FOREST = ForestSettings(num_trees=5, max_depth=3)


def run(command: str, **options) -> int:
    flags = [
        [f"--{name.replace('_', '-')}", *str(value).split()]
        for name, value in options.items()
    ]
    return cli.main([command, *[arg for flag in flags for arg in flag]])


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory) -> str:
    """Raw logs where 20 of 60 main-app users churn four days before the watch day. The other app has no churn."""
    events = [
        event(f"u{user}", day_offset)
        for user in range(60)
        for day_offset in range(-8, -3 if user < 20 else 7)
    ]
    events += [
        event(f"u{user}", day_offset, OTHER_APP)
        for user in range(20)
        for day_offset in range(-8, 7)
    ]
    folders = RawLogFolders(spark, str(tmp_path_factory.mktemp("raw")))
    folders.write(make_raw_table(spark, *events))
    return folders.root


@pytest.fixture(scope="module")
def store(raw, tmp_path_factory) -> str:
    store_dir = str(tmp_path_factory.mktemp("store"))
    assert (
        run(
            "extract",
            raw=raw,
            store=store_dir,
            apps=f"{APP} {OTHER_APP}",
            start="2024/02/25",
            end="2024/03/10",
        )
        == 0
    )
    return store_dir


@pytest.fixture(scope="module")
def feature_path(store, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("output")
    assert (
        run(
            "features",
            store=store,
            output=output_dir,
            app=APP,
            watch_day="2024/03/04",
            period=8,
        )
        == 0
    )
    return f"{output_dir}/features/action/2024/03/04-8"


def test_cli_trains_scores_and_evaluates(spark, store, feature_path, root):
    common_options = {"store": store, "output": root, "app": APP}
    assert (
        run(
            "train",
            feature_path=feature_path,
            watch_day=WATCH_DAY,
            trees=5,
            depth=3,
            ratio=1,
            **common_options,
        )
        == 0
    )
    (model_path,) = Path(root, "forests").iterdir()
    for _ in range(2):
        assert (
            run(
                "score",
                forest=model_path,
                watch_day=WATCH_DAY,
                period=8,
                **common_options,
            )
            == 0
        )

    assert (
        run(
            "report-scores",
            scores=f"{root}/scores",
            watch_days=WATCH_DAY,
            **common_options,
        )
        == 0
    )
    assert_rows(
        spark.read.parquet(f"{root}/reports/confusion").select("tp", "fp", "fn", "tn"),
        [(20, 0, 0, 40)],
    )

    assert run("stream-outcomes", scores=f"{root}/scores", **common_options) == 0
    assert_rows(
        ScoreOutcomeStream(spark, root, APP).result().groupBy("label").count(),
        [(1.0, 20), (0.0, 40)],
    )


def test_extra_features_propagate_to_training_and_to_batch_and_stream_scoring(
    spark, store, root
):
    """Churned users have short sessions before the watch day. After it, only u59 does."""
    sessions = [
        session(user, f"u{user}", -5, stay_seconds=user if user < 20 else 600 + user)
        for user in range(60)
    ]
    sessions += [
        session(100 + user, f"u{user}", 5, stay_seconds=3 if user == 59 else 600)
        for user in range(20, 60)
    ]
    table(spark, sessions, SESSIONS).write.parquet(f"{root}/sessions")
    table(spark, [make_crash(1, "u0", -5)], CRASHES).write.parquet(f"{root}/crashes")
    common_options = {"store": store, "output": root, "app": APP}
    feature_names = "t_stay f_exception t_run brand"
    stability_options = {
        "sessions": f"{root}/sessions",
        "crashes": f"{root}/crashes",
        "period": 8,
    }

    assert (
        run(
            "features",
            watch_day=WATCH_DAY,
            feature_list=feature_names,
            **common_options,
            **stability_options,
        )
        == 0
    )
    path = f"{root}/features/action/2024/03/04-8"
    assert_rows(
        spark.read.parquet(path).filter("tdid = 'u0'").select(feature_names.split()),
        [(0.0, 1 / 8, 5.0, "B1")],
    )
    assert (
        run(
            "train",
            feature_path=path,
            watch_day=WATCH_DAY,
            feature_list=feature_names,
            ratio=1,
            **common_options,
        )
        == 0
    )
    (model_path,) = Path(root, "forests").iterdir()

    assert (
        run("score", forest=model_path, watch_day=WATCH_DAY, period=8, **common_options)
        == 1
    )
    assert (
        run(
            "score",
            forest=model_path,
            watch_day=WATCH_DAY,
            **common_options,
            **stability_options,
        )
        == 0
    )
    flagged_df = (
        spark.read.parquet(f"{root}/scores/2024/03/04")
        .filter("churn_probability > 0.5")
        .select("tdid")
    )
    assert_rows(flagged_df, [(f"u{user}",) for user in range(20)])

    assert (
        run(
            "stream-scores",
            forest=model_path,
            **common_options | {"output": f"{root}/stream"},
            **stability_options,
        )
        == 0
    )
    stream_scores_df = ChurnScoringStream(
        spark, f"{root}/stream", ChurnForest.load(str(model_path)), APP, 8
    ).result()
    assert_rows(
        stream_scores_df.filter("churn_probability > 0.5").select("tdid"), [("u59",)]
    )

    assert (
        run(
            "report-stability",
            watch_day=WATCH_DAY,
            **common_options,
            **stability_options,
        )
        == 0
    )
    assert_rows(
        spark.read.parquet(f"{root}/reports/releases").select(
            "sessions", "crashed_sessions"
        ),
        [(100, 1)],
    )


def test_cli_trains_and_scores_new_installs(spark, root):
    rows = [
        usage(f"u{user}", day_offset, install_day=day(0))
        for user in range(20)
        for day_offset in range(1 if user < 8 else 3)
    ]
    DayFolders(spark, f"{root}/store").write(
        make_usage_table(
            spark, *rows, *[usage("old", day_offset) for day_offset in range(9)]
        )
    )
    device_schema = "standard_model string, price_range double, hardware_type double, network_type double"
    create_small_table(spark, [], device_schema).write.parquet(f"{root}/devices")
    options = {
        "store": f"{root}/store",
        "devices": f"{root}/devices",
        "output": root,
        "app": APP,
    }

    assert run("train-installs", start=day(0), end=day(0), **options) == 0
    (model_path,) = Path(root, "forests").iterdir()
    for _ in range(2):
        assert (
            run(
                "score-installs", forest=model_path, start=day(0), end=day(0), **options
            )
            == 0
        )
    flagged_df = spark.read.parquet(f"{root}/install_scores/2024/03/04").filter(
        "churn_probability > 0.5"
    )
    assert_rows(flagged_df.select("tdid"), [(f"u{user}",) for user in range(8)])


def test_cli_writes_engagement_and_log_reports(spark, raw, store, root):
    assert (
        run("report-engagement", store=store, output=root, start=day(-7), end=day(6))
        == 0
    )
    lifecycle_df = spark.read.parquet(f"{root}/reports/weekly_lifecycle").filter(
        f"app_key = '{APP}'"
    )
    assert_rows(
        lifecycle_df.select("week_start", "active_users", "lapsed"),
        [(day(-7), 60, 0), (day(0), 40, 20)],
    )

    assert run("report-logs", raw=raw, output=root, start=day(0), end=day(0)) == 0
    assert_rows(
        spark.read.parquet(f"{root}/reports/os_versions"), [("OS 7", 7.0, 60, 60)]
    )


def test_cli_runs_standard_query(spark, messy_dir, root):
    assert run("run", name="label_index", data=messy_dir, output=root) == 0
    assert_rows(
        spark.read.parquet(f"{root}/reports/label_index").select("label"),
        [("0.0",), ("1.0",)],
    )


def test_cli_reports_missing_day_in_one_line(store, root, capsys):
    assert run("labels", store=store, output=root, watch_day=day(1), period=8) == 1
    assert (
        capsys.readouterr().err.strip().endswith("has no complete data for 2024/03/11")
    )


def test_cli_rejects_empty_period(store, root):
    with pytest.raises(SystemExit):
        run(
            "features", store=store, output=root, app=APP, watch_day=WATCH_DAY, period=0
        )


def test_each_training_run_saves_its_own_metrics_and_predictions(
    spark, store, feature_path, root
):
    job_args = spark, feature_path, store, root, APP, WATCH_DAY, SMALL_FOREST, 1.0
    runs = [train_from_saved_features(*job_args) for _ in range(2)]
    for training_run in runs:
        metrics = (
            Path(root, "results", "model_quality", f"{training_run.run_id}.txt")
            .read_text()
            .split()
        )
        assert {
            "feature_rows=60",
            "churned_rows=20",
            "auc=1.0",
            "precision=1.0",
            "recall=1.0",
        } <= set(metrics)

    latest_run = runs[-1]
    latest_run.save_predictions(root, table=f"predictions_{latest_run.run_id}")
    assert (
        spark.table(f"predictions_{latest_run.run_id}").count()
        == 60 - latest_run.report.first().train_rows
    )
    assert latest_run.forest.classifier.getNumTrees == 5


def test_training_requires_feature_columns_and_complete_label_week(
    spark, store, feature_path, root
):
    extended_settings = ForestSettings(features=(*MODEL_FEATURES, "t_stay"))
    with pytest.raises(SchemaError, match="t_stay"):
        train_from_saved_features(
            spark, feature_path, store, root, APP, WATCH_DAY, extended_settings
        )
    with pytest.raises(MissingDayError, match="2024/03/11"):
        train_from_saved_features(spark, feature_path, store, root, APP, day(1))


def test_training_examples_are_feature_vectors_of_sampled_rows(
    spark, store, feature_path
):
    examples = build_training_set(
        spark, feature_path, store, APP, WATCH_DAY, retained_ratio=0
    ).examples.collect()
    expected_vector = [1.0, 1.0, 0.0, 1.0, 1.0, 0.0, 5.0, 5.0, 5 / 8, 4.0, 96.0]
    actual = [
        (row.tdid, row.features.toArray().tolist(), row.label) for row in examples
    ]
    assert_rows(actual, [(f"u{user}", expected_vector, 1.0) for user in range(20)])


def test_train_per_app_skips_app_without_churn_and_continues(spark, store, root):
    reports_df = train_per_app(spark, store, root, WATCH_DAY, 8, SMALL_FOREST)
    expected = [(APP, 60, 20, 0, 1.0), (OTHER_APP, 20, 0, None, None)]
    assert_rows(
        reports_df.select("app_key", "feature_rows", "churned_rows", "fp", "precision"),
        expected,
    )
    (model_path,) = Path(root).glob("forests/*/*")
    assert model_path.name == f"app={APP}"
    assert ChurnForest.load(str(model_path)).features == list(MODEL_FEATURES)


def test_train_per_app_skips_apps_with_fewer_rows_than_categories(spark, store, root):
    reports_df = train_per_app(
        spark, store, root, WATCH_DAY, 8, ForestSettings(features=("tdid",))
    )
    assert_rows(
        reports_df.select("app_key", "feature_rows", "precision"),
        [(APP, 60, None), (OTHER_APP, 20, None)],
    )


def test_pipeline_resumes_from_last_completed_stage(spark, raw, root, monkeypatch):
    def raise_interrupt(*_):
        raise InterruptedError

    job_args = (
        spark,
        raw,
        f"{root}/store",
        f"{root}/output",
        [APP],
        APP,
        WATCH_DAY,
        8,
        SMALL_FOREST,
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(end_to_end, "train_from_saved_features", raise_interrupt)
        end_to_end.run_end_to_end(*job_args)
    interrupted_mtimes = get_parquet_mtimes(root)

    report = end_to_end.run_end_to_end(*job_args).collect()
    assert report[0][:3] == (20 * 5 + 40 * 15, 60, 20)
    completed_mtimes = get_parquet_mtimes(root)
    assert interrupted_mtimes.items() < completed_mtimes.items()

    assert end_to_end.run_end_to_end(*job_args).collect() == report
    assert get_parquet_mtimes(root) == completed_mtimes
