import pytest

from feedhouse import DIALECTS, Warehouse
from feedhouse.cli import main
from tests.support.checks import assert_rows
from tests.support.feed_files import (
    write_inbox_files,
    make_feed_content,
    make_incremental_content,
)

GENRE_HEADER = {
    "columns": "genre_id|parent_id|name",
    "types": "INTEGER|INTEGER|VARCHAR(200)",
    "key": "genre_id",
    "dialect": DIALECTS["pipe"],
}


def test_ingest_refeed_and_report(spark, tmp_path, capsys):
    files = {
        "1/genre": make_incremental_content("2|1|Rock", **GENRE_HEADER),
        "2/genre": make_feed_content("1||Music", **GENRE_HEADER),
    }
    inbox = write_inbox_files(tmp_path / "in", files)
    root = str(tmp_path / "warehouse")
    (tmp_path / "arguments").write_text(f"{inbox}\n{root}\n--dialect=pipe")

    assert main(["check", f"@{tmp_path}/arguments"], spark) == 1
    assert "genre" not in Warehouse(spark, root)
    assert main(["ingest", f"@{tmp_path}/arguments", "--small-files"], spark) == 1
    assert "no_base_table" in capsys.readouterr().out
    assert main(["refeed", f"@{tmp_path}/arguments"], spark) == 0
    assert main(["ledger", root], spark) == 0
    assert "finished/genre_" in capsys.readouterr().out
    main(["sql", root, "SELECT upper(name) FROM genre WHERE parent_id = 1"], spark)
    assert "ROCK" in capsys.readouterr().out

    main(["report", root, "genre-parentage", "--output", f"{tmp_path}/report"], spark)
    report_df = spark.read.parquet(f"{tmp_path}/report")
    assert_rows(report_df.select("parentage"), [("Music",), ("Rock --> Music",)])
    with pytest.raises(SystemExit, match="no table artist"):
        main(["report", root, "placeholder-artists"], spark)
