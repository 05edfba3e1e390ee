import pytest

from tillmark.__main__ import main
from tillmark.catalog import discover_jobs


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )

    assert descriptions.keys() == discover_jobs().keys()
    assert all(description.endswith(".") for description in descriptions.values())


def test_run_writes_output_tables_and_saves_result(spark, small_shop, tmp_path):
    tables_dir = str(tmp_path / "tables")
    result_dir = str(tmp_path / "result")
    options = ["--out-dir", tables_dir, "--save", result_dir, "--format", "json"]

    main(["run", "ingest_payments", small_shop, *options])

    assert list(tmp_path.glob("tables/*/quarantine/*.parquet"))
    assert "outcome" in spark.read.json(result_dir).columns


def test_run_rejects_out_dir_for_job_without_output_tables(small_shop, tmp_path):
    with pytest.raises(SystemExit):
        main(["run", "largest_purchases", small_shop, "--out-dir", str(tmp_path)])
