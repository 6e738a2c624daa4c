"""End-to-end tests for the CLI commands, from landing files to printed output."""

import json

import pytest

from aerostrata.cli import main
from aerostrata.jobs import BATCH_JOBS, STATUS_REPORTS, STREAM_JOBS
from aerostrata.plans import feeds
from aerostrata.streaming import flights
from tests.comparison import collect_sorted_tuples
from tests.made_up import write_landing_file, flight, route


def test_lists_every_job_with_its_description(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(BATCH_JOBS) + len(STREAM_JOBS) + len(STATUS_REPORTS)
    assert any(line.startswith("run flight_events_clean: Rebuild") for line in lines)


def test_rejects_unknown_job():
    with pytest.raises(SystemExit):
        main(["run", "no_such_job", "anywhere"])


def test_refresh_then_report_and_stream(spark, lake, landing, tmp_path, capsys):
    write_landing_file(landing, feeds.FLIGHT_EVENTS, [flight(delay_minutes=20)])
    write_landing_file(landing, feeds.ROUTES, [route(), route()])

    assert main(["refresh", str(landing), lake.root, "--merge", "--strict"]) == 1
    assert json.loads(capsys.readouterr().out)["feature_rows"] == 2

    main(["run", "overall_delay_rate", lake.root, "--output", str(tmp_path / "rate")])
    assert collect_sorted_tuples(spark.read.parquet(str(tmp_path / "rate"))) == [
        (2, 2, 0, 100.0)
    ]

    main(["stream", "flight_status_board", lake.root])
    assert collect_sorted_tuples(
        lake.table(flights.STATUS_BOARD).read(), "flight_id", "delay_minutes"
    ) == [("f1", 20)]

    main(["status", "runs", lake.root])
    assert capsys.readouterr().out.count("SUCCEEDED") == 3

    main(["compact", lake.root])
    assert "live.flight_status_board: rewrote 0 partitions" in capsys.readouterr().out
