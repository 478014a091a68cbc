"""End-to-end CLI job tests on synthetic drivers whose label correlates with speed."""

import json
import shutil
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from pathlib import Path

import pandas as pd
import pytest

from fleetgrain import cli
from fleetgrain.models.scorer import Scorer, UnusableModelError
from fleetgrain.operators.features import EXPLORE, FINAL
from fleetgrain.plans import models
from fleetgrain.schema import FIELDS_BY_DATASET
from fleetgrain.sources.stored import StoredTable
from fleetgrain.sources.tables import read_pings
from fleetgrain.streaming.scores import DriverScores
from tests.made_up import NOON, generate_learnable_pings, make_pings_df, write_tables
from tests.support import stopping_before

EDGE_CASE_ROWS = [
    {"seq": 10_001, "driver_id": None, "epoch_s": NOON},
    {"seq": 10_002, "driver_id": 777, "epoch_s": None},
    # A driver with no readings or label, and a conflicting label for driver 0.
    {"seq": 10_003, "driver_id": 2**40, "epoch_s": NOON},
    {"seq": 10_004, "driver_id": 0, "epoch_s": NOON - 60, "y": 9.0},
]
PINGS = {
    "train": generate_learnable_pings(251, seed=1) + EDGE_CASE_ROWS,
    "test": generate_learnable_pings(40, seed=2) + EDGE_CASE_ROWS[:3],
}
TRUE_LABELS = (
    pd.DataFrame(PINGS["test"]).dropna(subset="epoch_s").groupby("driver_id").y.first()
)
ARRIVAL_METADATA = {"dataset": "test", "received_at": datetime.fromtimestamp(NOON, UTC)}
CSV_ARGS = "--train {data}/train.csv --test {data}/test.csv"
FEED_ARGS = "--feed {data}/ping_feed.parquet"
# Arguments for each command, excluding the output directory.
COMMANDS = {
    "tune": f"{CSV_ARGS} --shortening 250",
    **dict.fromkeys(
        ["train", "score", "explore", "rank-v2", "rank-v3"],
        f"{CSV_ARGS} --hurried --max-rounds 3",
    ),
    "ingest": "--test {data}/test.csv",
    "segment": "--data {data}",
    "store-days": "--data {data}",
    "merge": "--data {data} " + FEED_ARGS,
    "refresh": "--data {data} " + FEED_ARGS,
    "stream": f"hours {FEED_ARGS}",
    "stream-csv": "--test {data}/te*.csv",
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("learnable")
    for dataset, fields in FIELDS_BY_DATASET.items():
        rows = [[field.header for field in fields]]
        rows += [[ping.get(field.name) for field in fields] for ping in PINGS[dataset]]
        lines = [
            ",".join("" if value is None else str(value) for value in row)
            for row in rows
        ]
        Path(input_dir, f"{dataset}.csv").write_text("\n".join(lines))
    feed = [{**ARRIVAL_METADATA, "seq": 1, "driver_id": 900, "epoch_s": NOON}]
    return write_tables(
        input_dir, train_pings=PINGS["train"], test_pings=PINGS["test"], ping_feed=feed
    )


@pytest.fixture(scope="module")
def output_of(spark, data_dir, tmp_path_factory):
    """Return a function mapping a command to its output directory. Commands run concurrently to save time."""
    output_dirs = {command: tmp_path_factory.mktemp(command) for command in COMMANDS}
    Path(output_dirs["score"], "test.csv").write_text(
        "scores of an earlier run\n" * 1000
    )

    def run_command(command):
        option = "--model" if command == "train" else "--output"
        cli.main(
            [
                command,
                *COMMANDS[command].format(data=data_dir).split(),
                option,
                str(output_dirs[command]),
            ]
        )
        return output_dirs[command]

    with ThreadPoolExecutor(6) as pool:
        futures = {command: pool.submit(run_command, command) for command in COMMANDS}
    return lambda command: futures[command].result()


@pytest.fixture
def model_folder(output_of):
    return output_of("train")


def read_reports(output_dir):
    by_topic = defaultdict(list)
    for entry in json.loads(Path(output_dir, "report.json").read_text()):
        by_topic[entry["topic"]].append(entry["figures"])
    return by_topic


def table(spark, output_dir, name):
    return StoredTable(spark, output_dir / name).read().toPandas()


def assert_scores_track_test_labels(scores, model_metadata):
    """Assert that every test driver is scored and that scores correlate with the labels on the Box-Cox scale."""
    assert sorted(scores.index) == sorted(TRUE_LABELS.index) and scores.notna().all()
    boxcox_lambda = model_metadata["boxcox_exponent"]
    assert (
        scores.corr(TRUE_LABELS.replace(0.0, 0.00001) ** boxcox_lambda / boxcox_lambda)
        > 0.9
    )


def test_batch_job_scores_every_test_driver(output_of):
    output_dir = output_of("score")
    assert [path.name for path in output_dir.rglob("*.csv")] == ["test.csv"]
    reports = read_reports(output_dir)
    assert_scores_track_test_labels(
        pd.read_csv(output_dir / "test.csv", index_col="Id").Pred, reports["design"][0]
    )
    assert [entry["set_aside"] for entry in reports["input"]] == [2, 2]
    assert (
        reports["design"][0]["drivers"] == 252 + 41
        and reports["design"][0]["boxcox_exponent"] is not None
    )
    assert reports["holdout"] == [{"fit_drivers": 200, "validation_drivers": 50}]
    assert reports["boosting settings"][0]["max_rounds"] == 3
    assert (
        reports["validation"][0]["rmse"]
        < 0.7 * reports["validation"][0]["baseline_rmse"]
    )
    split_counts = list(reports["splits per feature"][0].values())
    assert len(split_counts) == 22 and split_counts == sorted(
        split_counts, reverse=True
    )


def test_explore_job_writes_first_labels_with_predictions(spark, output_of):
    output_dir = output_of("explore")
    predictions = table(spark, output_dir, "predictions").set_index("driver_id")
    assert len(predictions) == 251 and predictions.y[0] == PINGS["train"][0]["y"]
    holdout = predictions[predictions.role == "validation"]
    assert len(holdout) == 51 and holdout.y.corr(holdout.pred) > 0.9
    assert set(table(spark, output_dir, "drivers").minute_key) == {202401011200}
    counts = [
        (entry["drivers"], entry["non_null"]["vol"])
        for entry in read_reports(output_dir)["driver table"]
    ]
    assert counts == [(41, 40), (252, 251)]


@pytest.mark.parametrize(("command", "inputs"), [("rank-v2", 17), ("rank-v3", 19)])
def test_ranking_jobs_rank_every_feature(spark, output_of, command, inputs):
    output_dir = output_of(command)
    ranking = table(spark, output_dir, "importance").sort_values("place")
    assert (
        list(ranking.place) == list(range(1, inputs + 1))
        and ranking.splits.is_monotonic_decreasing
    )
    assert ranking.feature.iloc[0].startswith("sp_")
    assert (ranking.validation_rmse < 0.7 * ranking.baseline_rmse).all()


def test_tuning_job_scores_with_best_hyperparameters(spark, output_of):
    output_dir = output_of("tune")
    scores = table(spark, output_dir, "scores").set_index("driver_id")
    assert_scores_track_test_labels(scores.pred, read_reports(output_dir)["design"][0])
    assert set(zip(scores.learning_rate, scores.n_rounds, scores.max_depth)) == {
        (0.002, 500, 8)
    }
    assert read_reports(output_dir)["boosting settings"][0]["drivers"] == 250


def test_saved_model_scores_new_delivery(spark, data_dir, model_folder, tmp_path):
    cli.main(
        f"score-delivery --test {data_dir}/test.csv --model {model_folder} --output {tmp_path}".split()
    )
    scores = table(spark, tmp_path, "scores").set_index("driver_id")
    assert_scores_track_test_labels(
        scores.pred, json.loads(Path(model_folder, "model.json").read_text())
    )
    assert (scores.missing_inputs[0], scores.missing_inputs[2**40]) == (0, 13)


@pytest.mark.parametrize("lacking", ["model.json", "data", "bounds"])
def test_load_rejects_incomplete_model(spark, model_folder, tmp_path, lacking):
    model_copy = shutil.copytree(
        model_folder, tmp_path / "copy", ignore=shutil.ignore_patterns(lacking)
    )
    if lacking == "bounds":
        manifest = json.loads(Path(model_copy, "model.json").read_text())
        Path(model_copy, "model.json").write_text(
            json.dumps({**manifest, "bounds": {}})
        )
    with pytest.raises(UnusableModelError, match="incomplete"):
        Scorer.load(spark, model_copy, FINAL.inputs)


def test_load_rejects_model_with_mismatched_features(spark, model_folder):
    with pytest.raises(UnusableModelError, match="other inputs"):
        Scorer.load(spark, model_folder, FINAL.inputs[::-1])


def test_streaming_scores_match_batch_after_crash_recovery(
    spark, data_dir, model_folder, tmp_path, monkeypatch
):
    slow_driver_id = int(TRUE_LABELS.idxmin())
    messages = [
        {
            **ARRIVAL_METADATA,
            "seq": seq,
            "driver_id": driver_id,
            "epoch_s": NOON + 45 * seq,
            "speed": 30 + seq / 9,
        }
        for seq, driver_id in enumerate([slow_driver_id, 900] * 45)
    ]
    landing_dir = tmp_path / "landing"
    output_dir = tmp_path / "out"
    landing_dir.mkdir()

    def deliver_batch(name, batch):
        shutil.copy(
            Path(write_tables(tmp_path / name, ping_feed=batch), "ping_feed.parquet"),
            landing_dir / name,
        )

    command = f"stream-scores --data {data_dir} --feed {landing_dir} --model {model_folder} --output {output_dir}".split()
    deliver_batch(
        "first",
        [
            *messages[30:],
            {**messages[0], "seq": -1, "dataset": "train", "driver_id": 5},
        ],
    )
    cli.main(command)
    deliver_batch("second", messages[:40])
    with stopping_before(monkeypatch, "scores/_commits"), pytest.raises(
        Exception, match="Stopped"
    ):
        cli.main(command)
    cli.main(command)

    job = DriverScores(read_pings(spark, data_dir), model_folder, output_dir)
    actual = job.result().toPandas().set_index("driver_id").sort_index()
    all_pings = [
        {**ping, "dataset": "test", "seq": seq}
        for seq, ping in enumerate(PINGS["test"] + messages)
    ]
    batch_scores = job.scorer.score(
        FINAL.build(
            make_pings_df(spark, all_pings).dropna(subset=["driver_id", "epoch_s"])
        )
    )
    columns = ["dis", "dri_time", "pred"]
    pd.testing.assert_frame_equal(
        actual[columns],
        batch_scores.toPandas().set_index("driver_id").sort_index()[columns],
    )
    assert dict(actual.feed_messages[actual.feed_messages > 0]) == {
        slow_driver_id: 45,
        900: 45,
    }
    assert list(actual.index[actual.pred != actual.first_pred]) == [slow_driver_id, 900]
    assert list(actual.index[actual.first_pred.isna()]) == [900]


def test_loss_probabilities_classify_holdout_drivers(spark, data_dir):
    drivers = models.positive_label_probability(spark, data_dir).toPandas()
    assert dict(drivers.role.value_counts()) == {
        "fit": 200,
        "validation": 50,
        "test": 41,
    }
    assert drivers.probability.between(0, 1).all()
    holdout = drivers[drivers.role == "validation"]
    assert ((holdout.probability > 0.5) == holdout.is_positive).mean() > 0.85


def test_query_command_writes_named_query_result(spark, data_dir, tmp_path):
    cli.main(
        [
            "query",
            "driver_labels",
            "--data",
            data_dir,
            "--output",
            str(tmp_path / "labels"),
        ]
    )
    assert dict(pd.read_parquet(tmp_path / "labels").status.value_counts()) == {
        "ok": 250,
        "missing": 1,
        "conflict": 1,
    }


@pytest.mark.parametrize(
    ("command", "name", "rows"),
    [
        ("ingest", "features", 41),
        ("segment", "centres", 8),
        ("store-days", "quarantine", 4),
        ("merge", "pings", sum(map(len, PINGS.values())) - 4 + 1),
        ("refresh", "features", 252 + 41 + 1),
        ("stream", "hours", 1),
        ("stream-csv", "quarantine", 2),
    ],
)
def test_commands_write_expected_row_counts(spark, output_of, command, name, rows):
    assert len(table(spark, output_of(command), name)) == rows
