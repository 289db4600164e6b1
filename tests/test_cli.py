"""Tests for the command-line interface."""

import pytest

from stockcast import cli
from tests import tables


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["write_reports", "in"], "invalid choice"),
        (["stream_weekly_sales", "in"], "out_dir"),
        (["stock_totals", "in", "--legacy"], "settings"),
        (["stream_stockout_alerts", "in", "--out", "out", "--legacy"], "legacy weeks"),
        (["refresh_run_audit", "in"], "KIND=PATH"),
        (["forecast_demand", "in", "--horizon", "0"], "horizon must lie between"),
        (["rotation_classes", "in", "--class-a-weeks", "3"], "better class"),
    ],
)
def test_rejects_invalid_arguments_before_running(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        cli.main(arguments)
    assert complaint in capsys.readouterr().err
