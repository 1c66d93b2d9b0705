import shutil

import pytest

from tests.support import assert_same_rows, create_df, collect_tuples
from tillwise.cli import main
from tillwise.directory import BATCH_JOBS, STREAM_JOBS
from tillwise.sources.tables import Tables
from tillwise.sources.warehouse import Warehouse


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(BATCH_JOBS) + len(STREAM_JOBS)
    assert all(line.endswith(".") for line in lines)


def test_run_prints_saves_or_exports_report(spark, awkward_shop, tmp_path, capsys):
    args = ["run", "aov_trend", "--data", awkward_shop, "--out", str(tmp_path)]
    warehouse = Warehouse(spark, tmp_path)
    main(args)
    assert "aov_3mo_moving_avg" in capsys.readouterr().out
    for flag, table in (
        ("--save", warehouse.report("aov_trend")),
        ("--export", warehouse.export("aov_trend")),
    ):
        main([*args, flag])
        assert capsys.readouterr().out.splitlines() == [table.path]
        assert_same_rows(table.read(), BATCH_JOBS["aov_trend"](spark, awkward_shop))


def test_save_requires_out_option(capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["run", "aov_trend", "--data", "shop", "--save"])
    assert "need --out" in capsys.readouterr().err


def test_run_accepts_job_specific_options(spark, awkward_shop, tmp_path):
    main(
        [
            "run",
            "top_category_by_state",
            "--data",
            awkward_shop,
            "--limit",
            "2",
            "--out",
            str(tmp_path),
            "--save",
        ]
    )
    assert (
        Warehouse(spark, tmp_path).report("top_category_by_state").read().count() == 2
    )


def test_job_writes_tables_to_output_warehouse(spark, awkward_shop, tmp_path):
    main(["run", "customer_value", "--data", awkward_shop, "--out", str(tmp_path)])
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "fact_customer_retention",
        "fact_customer_value_180d",
    ]


def test_missing_tables_exit_with_error_message(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(["run", "aov_trend", "--data", str(tmp_path)])
    assert "fact_orders: no readable table" in capsys.readouterr().err


def test_stream_processes_available_input_files(spark, awkward_shop, tmp_path, capsys):
    (tmp_path / "fact_orders").mkdir()
    shutil.copy(f"{awkward_shop}/fact_orders.parquet", tmp_path / "fact_orders")
    main(
        [
            "stream",
            "monthly_roas",
            "--inbox",
            str(tmp_path),
            "--data",
            awkward_shop,
            "--out",
            str(tmp_path / "out"),
        ]
    )
    assert "|2021-03" in capsys.readouterr().out


def test_load_csv_creates_readable_lookup_table(spark, tmp_path):
    (tmp_path / "names.csv").write_text(
        "product_category_name,product_category_name_english\nlivros,books\n"
    )
    main(
        [
            "load-csv",
            "category_translation",
            "--file",
            str(tmp_path / "names.csv"),
            "--out",
            str(tmp_path),
        ]
    )
    assert collect_tuples(Tables(spark, tmp_path)["category_translation"]) == [
        ("livros", "books")
    ]


def test_export_loads_into_another_warehouse_and_is_readable_by_path_or_name(
    spark, awkward_shop, tmp_path
):
    orders_df = Tables(spark, awkward_shop)["fact_orders"].replace("", None)
    target_dir = str(tmp_path / "copy")
    for df in (orders_df.limit(1), orders_df):
        Warehouse(spark, tmp_path).export("fact_orders").replace(df)
        main(
            [
                "load-csv",
                "fact_orders",
                "--file",
                f"{tmp_path}/exports/fact_orders",
                "--out",
                target_dir,
            ]
        )
    assert_same_rows(Tables(spark, target_dir)["fact_orders"], orders_df)
    assert_same_rows(
        spark.read.parquet(f"{target_dir}/fact_orders").drop("order_month"), orders_df
    )
    main(["register", "--data", target_dir, "--namespace", "loaded_copy"])
    assert_same_rows(
        spark.table("loaded_copy.fact_orders").drop("order_month"), orders_df
    )


def test_sql_queries_input_and_warehouse_tables(spark, awkward_shop, tmp_path, capsys):
    Warehouse(spark, tmp_path).table("picks").replace(
        create_df(spark, "channel_id BIGINT", [(3,)])
    )
    query = (
        "SELECT channel_name FROM picks JOIN dim_marketing_channel USING (channel_id)"
    )
    main(["sql", query, "--data", awkward_shop, "--data", str(tmp_path)])
    assert "letter" in capsys.readouterr().out


def test_verify_export_accepts_intact_copy_and_rejects_truncated_copy(
    spark, tmp_path, capsys
):
    df = create_df(
        spark, "name STRING, price DECIMAL(18,2)", [("a", "1.00"), ("b", "2.00")]
    ).coalesce(1)
    export = Warehouse(spark, tmp_path).export("prices").replace(df)
    copy_dir = shutil.copytree(
        export.path, tmp_path / "received", ignore=shutil.ignore_patterns("*.crc")
    )
    main(["verify-export", str(copy_dir)])
    assert "rows=2" in capsys.readouterr().out
    # Simulate an interrupted transfer by truncating the file.
    (copy_dir / "prices.csv").write_text("name,price\na,1.00\n")
    with pytest.raises(SystemExit, match="1"):
        main(["verify-export", str(copy_dir)])
    assert "rows=1" in capsys.readouterr().err
