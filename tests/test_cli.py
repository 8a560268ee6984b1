import pytest

from statloom.cli import discover_jobs, main
from tests.support.tables import read_output


def test_list_describes_every_job(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_jobs()) and all(
        line.endswith(".") for line in lines
    )


def test_run_passes_options_and_writes_result(tables, tmp_path):
    main(
        [
            "run",
            "life_bootstrap_means",
            "--data",
            str(tables.folder),
            "--out",
            str(tmp_path),
            "--set",
            "replicates=7",
        ]
    )
    assert (
        len(read_output(tmp_path, "result"))
        == read_output(tmp_path, "interval").n_replicates[0]
        == 7
    )


def test_rejects_unknown_option_before_running_job(tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "run",
                "churn_shapley",
                "--data",
                "nowhere",
                "--out",
                str(tmp_path),
                "--set",
                "sead=1",
            ]
        )
    assert "has no option sead; it takes: seed" in capsys.readouterr().err


def test_missing_input_column_exits_with_clear_error(tables, tmp_path, capsys):
    invalid_tables = tables.changed(
        tmp_path, commute_trips=lambda table: table.drop_columns("age")
    )
    with pytest.raises(SystemExit):
        main(
            [
                "run",
                "commute_clean",
                "--data",
                str(invalid_tables.folder),
                "--out",
                str(tmp_path / "out"),
            ]
        )
    assert "commute_trips lacks the columns: age" in capsys.readouterr().err
