"""End-to-end CLI tests, from CSV exports to reviewed predictions."""

from pathlib import Path

import pandas as pd
import pytest

from staycast.cli import main
from staycast.sources.schemas import OUTPUT_EVENTS, PRESCRIPTIONS, STAY_TABLES

pytestmark = pytest.mark.usefixtures("spark")


def test_commands_run_end_to_end_from_exports_to_predictions(
    data_dir, tmp_path, capsys
):
    def run(command: str) -> str:
        assert main([arg.replace("~", str(tmp_path)) for arg in command.split()]) == 0
        return capsys.readouterr().out

    for table in (*STAY_TABLES, OUTPUT_EVENTS, PRESCRIPTIONS):
        pd.read_parquet(Path(data_dir, f"{table.name}.parquet")).to_csv(
            tmp_path / f"{table.name}.csv.gz", index=False
        )
    model_args = "--model-dir ~/models/boosted_trees"
    input_args = "--input ~/processed/modeling_dataset.parquet"

    assert "first_careunit" in run("ingest --exports-dir ~ --raw-dir ~/raw")
    assert "prescription_category" in run(
        "build-features --raw-dir ~/raw --processed-dir ~/processed --hours 12"
    )
    assert "random_forest" in run(
        "train --processed-dir ~/processed --models-dir ~/models --reports-dir ~/reports"
    )
    assert "Boosted Trees" in run(
        f"review {model_args} {input_args} --reports-dir ~/reports --strict"
    )
    assert "paper_style" in run(
        "study-labels --raw-dir ~/raw --reports-dir ~/reports --output-dir ~/study"
    )
    assert (tmp_path / "study" / "test_metrics").is_dir()

    run(f"score {model_args} {input_args} --output-dir ~/all")
    run(f"score-raw {model_args} --raw-dir ~/raw --since 2168-01-01 --output-dir ~/new")
    all_predictions, new_predictions = (
        pd.read_parquet(tmp_path / name / "predictions.parquet")
        for name in ("all", "new")
    )
    joined = new_predictions.merge(all_predictions, on="stay_id")
    assert 0 < len(joined) <= len(new_predictions) < len(all_predictions)
    assert joined.prob_class_0_x.tolist() == pytest.approx(
        joined.prob_class_0_y.tolist()
    )

    new_predictions.assign(model="live", split="recent").to_parquet(
        tmp_path / "live.parquet"
    )
    assert "recent" in run("evaluate --input ~/live.parquet --reports-dir ~/live")


def test_job_command_saves_result(data_dir, tmp_path):
    assert (
        main(
            [
                "job",
                "los_scheme_summary",
                "--data-dir",
                data_dir,
                "--save-as",
                str(tmp_path / "result"),
            ]
        )
        == 0
    )
    assert len(pd.read_parquet(tmp_path / "result")) == 6


@pytest.mark.parametrize(
    ("command", "reason"),
    [
        ("job label_stays --data-dir ~", "icustays not found"),
        ("job item_dictionary --data-dir ~ --strict", "takes no strict"),
        (
            "train --processed-dir ~ --models-dir ~ --reports-dir ~",
            "no processed table",
        ),
        (
            "train --raw-dir ~ --models-dir ~ --reports-dir ~ --tune --candidates 0",
            "at least one setting",
        ),
    ],
)
def test_error_is_logged_and_returns_nonzero_exit_code(
    tmp_path, caplog, command, reason
):
    assert main([arg.replace("~", str(tmp_path)) for arg in command.split()]) == 1
    assert reason in caplog.text
