import pytest

from tillwise.llm.__main__ import JOBS, main


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in JOBS)


def test_accepts_job_specific_options_and_saves_result(spark, data_root, tmp_path):
    path_args = [
        "--data",
        f"{data_root}/sf0.001",
        "--out-dir",
        f"{tmp_path}/archive",
        "--save",
        f"{tmp_path}/list",
    ]
    main(["archive_pages", *path_args])
    pages_df = spark.read.parquet(f"{data_root}/sf0.001/pages.parquet")
    assert (
        list(tmp_path.glob("archive/*.warc.gz"))
        and spark.read.parquet(f"{tmp_path}/list").count() == pages_df.count()
    )
