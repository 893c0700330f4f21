import pytest

from tests.support.comparison import values
from tests.support.tables import day, frame
from tillhouse.cli import main

SHEETS = ("branches", "customers", "transactions")


def read_csv_contents(directory):
    return {
        path.parent.stem: path.read_text()
        for path in directory.glob("*.csv/part-000000.csv")
    }


def test_publish_csv_requires_all_files_and_replaces_only_with_overwrite_flag(
    spark, tmp_path, caplog
):
    command = ["publish-csv", str(tmp_path), str(tmp_path / "landing"), "2026-06-15"]
    (tmp_path / "customers.csv").write_text("id\nfirst\n")
    assert main(command) == 1
    assert (
        "no file for branches, transactions" in caplog.text
        and not (tmp_path / "landing").exists()
    )

    for name in SHEETS:
        (tmp_path / f"{name}.csv").write_text("id\nfirst\n")
    assert main(command) == 0
    (tmp_path / "branches.csv").write_text("id\n")
    with pytest.raises(SystemExit):
        main(command)
    assert read_csv_contents(tmp_path / "landing/2026/06/15") == dict.fromkeys(
        SHEETS, "id\nfirst\n"
    )
    assert main([*command, "--overwrite"]) == 0
    assert read_csv_contents(tmp_path / "landing/2026/06/15")["branches"] == "id\n"
