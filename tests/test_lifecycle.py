"""Tests for the CLI that drives the pipeline from source tables to promoted runs."""

from dataclasses import replace

import pytest
from ordermill.cli import main
from ordermill.plans.delivery.features import HISTORY_FEATURES


def test_cli_reports_missing_input_data(folder, capsys):
    with pytest.raises(SystemExit):
        main(["--workspace", folder.path, "explore"])
    assert "run ingest or pass --data" in capsys.readouterr().err
