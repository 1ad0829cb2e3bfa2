"""Tests for the command-line interface."""

import json
from dataclasses import asdict

import pytest

from panelcast import cli
from panelcast.spec import ACTIVE, NEW
from tests import tiny_panel
from tests.tiny_panel import TINY_SPEC


def test_runs_job_with_options(spark, tmp_path):
    rows = [
        row for entity in "abc" for row in tiny_panel.history(entity, [NEW, ACTIVE])
    ]
    data_dir = tiny_panel.write_tables(spark, tmp_path, snapshots=rows)
    spec_path = tmp_path / "spec.json"
    result_path = tmp_path / "result"
    spec_path.write_text(json.dumps(asdict(TINY_SPEC), default=str))
    cli.main(
        [
            "sample_entities",
            data_dir,
            "--size=2",
            f"--spec={spec_path}",
            f"--result={result_path}",
        ]
    )
    assert spark.read.parquet(str(result_path)).count() == 4


def test_rejects_invalid_transition_before_starting_spark(capsys):
    rule = json.dumps({"name": "typo", "initial": [NEW], "converted": ["SUBSCRIBER"]})
    with pytest.raises(SystemExit):
        cli.main(["prepare_dataset", "nowhere", "--transition", rule])
    assert "invalid transition" in capsys.readouterr().err
