import json

import pytest

from strongroom.cli import main
from strongroom.plans.model import HUB_USER, LINK_LOGIN
from strongroom.sources.inputs import read_table
from strongroom.sources.warehouse import Warehouse
from tests.builders import to_multiset, login, md5


@pytest.fixture
def run(spark, capsys):
    def run_command(*args):
        exit_code = main(list(map(str, args)))
        captured = capsys.readouterr()
        return exit_code, captured.out + captured.err

    return run_command


def test_load_maintenance_and_query_commands_end_to_end(
    spark, warehouse, tmp_path, run
):
    dump_dir = tmp_path / "dump"
    dump_dir.mkdir()
    (dump_dir / "events.jsonl").write_text(
        "\n".join(map(json.dumps, [login("good"), login("bad", user_id="guest")]))
    )
    run("init", warehouse.path)
    run("backfill", dump_dir, warehouse.path)

    exit_code, output = run("load", warehouse.path, "--on-error", "fail")
    assert exit_code == 1 and "user_id: not_integer" in output
    assert "Set aside 1" in run("repair", warehouse.path)[1]
    assert (
        run("load", warehouse.path, "--on-error", "fail", "--record-source", "night")[0]
        == 0
    )

    assert (
        "Archived 1"
        in run(
            "archive", warehouse.path, tmp_path / "archive", "--before", "2999-01-01"
        )[1]
    )
    run("rebuild", warehouse.path, tmp_path / "rebuilt")
    for table, rebuilt_df in (
        Warehouse(spark, str(tmp_path / "rebuilt")).read_vault().items()
    ):
        assert to_multiset(rebuilt_df, *table.key) == to_multiset(
            warehouse.table(table).read(), *table.key
        )
    with pytest.raises(FileNotFoundError, match="archive"):
        run(
            "rebuild",
            warehouse.path,
            tmp_path / "partial",
            "--archive",
            tmp_path / "nowhere",
        )
    assert (
        f"{warehouse.path}/{LINK_LOGIN.name}/part=" in run("compact", warehouse.path)[1]
    )
    assert to_multiset(
        warehouse.table(LINK_LOGIN).read(), "login_hk", "rec_src"
    ) == to_multiset([(md5("good"), "night")])

    run(
        "query",
        "user_activity_summary",
        warehouse.path,
        "--output",
        tmp_path / "summary",
    )
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "summary")), "user_id", "main_platform"
    ) == to_multiset([(7, "Slate")])


def test_loads_vault_from_exports_and_published_events(
    spark, warehouse, tangled_dir, tmp_path, run
):
    run("init", warehouse.path, "--exports", tangled_dir)
    run("publish", f"{tangled_dir}/app_events.parquet", tmp_path / "topic")
    run("serve", tmp_path / "topic", warehouse.path, "--once", "--all-tables")

    assert not warehouse.stage.read().filter("src_offset IS NOT NULL").isEmpty()
    assert warehouse.stage.pending().isEmpty()
    assert to_multiset(warehouse.table(HUB_USER).read()) > to_multiset(
        read_table(spark, tangled_dir, HUB_USER)
    )
