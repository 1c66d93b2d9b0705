"""Tests that star schema changes mark dependent named tables as stale and that only those are rebuilt."""

from pathlib import Path

import pytest

from tests.support import assert_same_rows, list_parquet_files, collect_tuples
from tests.test_catalog import compute_expected_tables
from tillwise.plans.freshness import INPUTS, refresh_stale_tables
from tillwise.plans.jobs import refresh_named_tables, stale_named_tables
from tillwise.plans.named import NAMED_TABLES, get_table_builders
from tillwise.sources.namespace import Namespace
from tillwise.sources.schemas import STAR_TABLES
from tillwise.sources.tables import Tables, register_tables
from tillwise.sources.warehouse import Warehouse

SPEND_TABLE = "fact_channel_spend"


@pytest.fixture
def namespace(spark, tmp_path):
    return Namespace(spark, tmp_path.name).create(tmp_path / "catalog")


def get_non_current_statuses(status_df):
    return {
        name: (status, changed_inputs)
        for name, status, changed_inputs, _ in collect_tuples(status_df)
        if status != "current"
    }


def test_declared_inputs_match_tables_read(spark, namespace, awkward_shop):
    star_builders, _ = get_table_builders(
        Tables(spark, awkward_shop), Warehouse(spark, str(namespace))
    )
    assert INPUTS.keys() == NAMED_TABLES.keys()
    for name, build in star_builders.items():
        assert {Path(file).stem for file in build().inputFiles()} == set(INPUTS[name])


def test_rebuilds_only_stale_or_unregistered_tables(
    spark, namespace, awkward_shop, empty_shop, tmp_path
):
    def list_unaffected_files():
        return {
            file
            for file in list_parquet_files(tmp_path)
            if "_by_channel" not in str(file.relative_to(tmp_path))
        }

    register_tables(awkward_shop, STAR_TABLES, namespace)
    register_tables(empty_shop, [SPEND_TABLE], namespace)
    assert (
        get_non_current_statuses(refresh_named_tables(spark, str(namespace))).keys()
        == NAMED_TABLES.keys()
    )

    files_before = list_unaffected_files()
    spend_dependents = ["cac_by_channel_month", "roas_by_channel"]
    register_tables(awkward_shop, [SPEND_TABLE], namespace)
    assert get_non_current_statuses(
        stale_named_tables(spark, str(namespace))
    ) == dict.fromkeys(spend_dependents, ("stale", SPEND_TABLE))
    assert namespace.open("roas_by_channel").isEmpty()
    status_df = refresh_named_tables(spark, str(namespace))
    expected = compute_expected_tables(awkward_shop)
    assert (
        get_non_current_statuses(status_df)
        == dict.fromkeys(spend_dependents, ("rebuilt", SPEND_TABLE))
        and list_unaffected_files() == files_before
    )
    for name, _, _, row_count in collect_tuples(status_df):
        assert_same_rows(namespace.open(name), expected[name])
        assert row_count == len(expected[name])

    namespace.free("aov_trend")
    namespace.free("dim_products")
    products_source = f"parquet.`{awkward_shop}/dim_products.parquet`"
    spark.sql(
        f"CREATE VIEW {namespace.qualified('dim_products')} AS SELECT * FROM {products_source}"
    )
    view_dependent_statuses = {"top_category_by_state": ("rebuilt", "dim_products")}
    assert get_non_current_statuses(
        refresh_stale_tables(spark, namespace.name)
    ) == view_dependent_statuses | {"aov_trend": ("rebuilt", None)}
    assert (
        get_non_current_statuses(refresh_stale_tables(spark, namespace.name))
        == view_dependent_statuses
    )
