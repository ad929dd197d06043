"""End-to-end CLI tests, from upload to reporting."""

import pytest

from orderlake.cli import FILES_FAILED, main
from tests.helpers import HEADER, collect_prices, write_files


@pytest.fixture
def run(warehouse, capsys):
    def run_command(command, *args):
        exit_code = main([command, warehouse.path, *map(str, args)])
        return exit_code, capsys.readouterr().out

    return run_command


def test_upload_load_and_report(run, tmp_path):
    with pytest.raises(SystemExit, match="no order table"):
        run("report")
    files = {
        "a.txt": [HEADER, "1,ann,tea,1,1,"],
        "b.txt": [HEADER, "1,bob,tea,2,1250,"],
    }
    write_files(tmp_path, files)
    for name in files:
        run("upload", tmp_path / name)
    write_files(tmp_path, {"blank.txt": []})
    with pytest.raises(SystemExit, match="Nothing was replaced"):
        run("upload", tmp_path / "blank.txt")
    assert run("pending")[1].startswith("extract sales_data_")
    exit_code, stdout = run("start", "--run-time", "2024-05-06")
    assert exit_code == 0
    assert stdout.split()[:7] == [
        "Top",
        "5",
        "Customers",
        "by",
        "Revenue:",
        "bob",
        "2,500.00",
    ]
    assert "2024-05 was the best month" in run("insights")[1]
    run("report", "--json", tmp_path / "json")
    assert len(list(tmp_path.glob("json/report=*"))) == 5


def test_failed_file_sets_exit_code(run, warehouse, tmp_path):
    write_files(tmp_path / "in", {"a.csv": [HEADER, "1,c,p,1,5,"], "b.csv": []})
    result = run("load", "--staged", "--landing", tmp_path / "in")
    assert result == (FILES_FAILED, "files loaded: 1, files failed: 1\n")
    write_files(tmp_path / "in", {"b.csv": [HEADER, "2,c,p,1,6,"]})
    run("watch", "--landing", tmp_path / "in")
    assert "snapshots" in run("compact")[1]
    assert collect_prices(warehouse.orders) == {"1": 5, "2": 6}
