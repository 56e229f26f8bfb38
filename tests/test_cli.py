from __future__ import annotations

import json

import pytest

from quayside import cli
from tests.helpers import persons_xml, write_files_atomically, shard_bytes


def run(spark, *args):
    cli.run(spark, cli.build_parser().parse_args([str(arg) for arg in args]))


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([command, "--help"])
    assert exc_info.value.code == 0 and "source" in capsys.readouterr().out


def test_scan_xml_prints_totals(spark, tmp_path, capsys):
    write_files_atomically(tmp_path, {"a.xml": persons_xml(("ab", 3))})
    run(spark, "scan-xml", tmp_path / "*.xml")
    totals = json.loads(capsys.readouterr().out)
    assert (totals["n_records"], totals["name_chars"], totals["age_sum"]) == (1, 2, 3)


def test_layout_and_polling_options_are_applied(spark, tmp_path):
    write_files_atomically(
        tmp_path / "in", {"a": "<stock><item><n>2</n><label>x</label></item></stock>"}
    )
    layout_args = [
        "--root-tag",
        "stock",
        "--record-tag",
        "item",
        "--schema",
        "label STRING, n INT",
    ]
    paths = [tmp_path / "in/*", tmp_path / "out"]
    run(spark, "watch-xml-to-csv", *paths, *layout_args, "--separator", "|", "--once")
    assert b"".join(shard_bytes(tmp_path / "out/data").values()) == b"x|2\n"


@pytest.mark.parametrize(
    ("pattern", "message"),
    [("*.none", "Nothing matches"), ("*.csv", "Rejected in strict mode")],
)
def test_invalid_input_exits_with_error_message(
    spark, tmp_path, monkeypatch, pattern, message
):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    write_files_atomically(tmp_path, {"a.csv": "name;age"})
    with pytest.raises(SystemExit, match=f"^quayside: {message}"):
        cli.main(
            ["csv-to-avro", f"{tmp_path}/{pattern}", f"{tmp_path}/out", "--strict"]
        )
