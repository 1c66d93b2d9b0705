"""Tests for reconciling file receipts against a manifest. All files, including malformed ones, are synthetic."""

import pytest

from tests.support import (
    collect_as_strings,
    write_raw_csv_files,
    corrupt_files,
    write_file,
)
from tillwise import cli
from tillwise.streaming.ingest import ingest_delivery
from tillwise.streaming.receipts import (
    IncompleteDeliveryError,
    build_file_receipts,
    read_manifest,
    reconcile,
    require_complete,
)

HEADER = "source,file,records,amount_total\n"


@pytest.fixture(scope="module")
def receipts(hostile, tmp_path_factory):
    inbox_dir = tmp_path_factory.mktemp("inbox")
    output_dir = tmp_path_factory.mktemp("out")
    items_csv = "1,1,5,2.50\n1,1,5,2.50\n1,2,5,free\n2,1,,4\nx,1\n"
    write_raw_csv_files(
        inbox_dir,
        "a.csv",
        raw_order_items=items_csv,
        raw_orders="1,1,7,AA,,placed,2021-03-14 02:30:00,\n",
    )
    ingest_delivery(hostile, inbox_dir, output_dir)
    write_raw_csv_files(
        inbox_dir,
        "b.csv",
        raw_order_items=items_csv,
        raw_orders="1,1,,AA,7,placed,2021-03-14 02:30:00,\n",
    )
    write_raw_csv_files(
        inbox_dir, "c.csv", raw_order_items="1,1,5,2.5\n1,2,5,3\n3,1,5,-1\ny,1\n"
    )
    ingest_delivery(hostile, inbox_dir, output_dir)
    corrupt_files(inbox_dir.rglob("*.csv"))
    return build_file_receipts(hostile, f"{output_dir}/landed")


def test_receipts_classify_records_as_new_changed_resent_or_duplicate(receipts):
    assert receipts.columns[2:] == [
        "records",
        "quarantined",
        "amount_total",
        "new",
        "changed",
        "resent",
        "copies",
    ]
    assert sorted(collect_as_strings(receipts)) == [
        "raw_order_items a.csv 5 2 9.00 4 0 0 1",
        "raw_order_items b.csv 5 2 9.00 0 0 4 1",
        "raw_order_items c.csv 4 1 4.50 2 1 1 0",
        "raw_orders a.csv 1 0 - 1 0 0 0",
        "raw_orders b.csv 1 0 - 0 1 0 0",
    ]


def test_reconcile_detects_each_type_of_manifest_mismatch(hostile, receipts, tmp_path):
    status_by_entry = {
        "raw_order_items,a.csv,5,9\nraw_order_items,a.csv,5,9.00": "complete",
        "raw_order_items,b.csv,6,": "records_differ",
        "raw_order_items,c.csv,4,4.51": "amount_differs",
        "raw_order_items,d.csv,,": "missing",
        "raw_orders,a.csv,1,\nraw_orders,a.csv,2,": "contradictory",
        "raw_payments,a.csv,0,0": "complete",
    }
    manifest_df = read_manifest(
        hostile,
        write_file(tmp_path / "manifest.csv", HEADER + "\n".join(status_by_entry)),
    )
    reconciled_df = reconcile(receipts, manifest_df)
    expected = [
        " ".join([*entry.split(",")[:2], status])
        for entry, status in status_by_entry.items()
    ]
    actual = collect_as_strings(reconciled_df.select("source", "file", "status"))
    assert sorted(actual) == sorted([*expected, "raw_orders b.csv unannounced"])
    with pytest.raises(IncompleteDeliveryError, match="raw_order_items/d.csv: missing"):
        require_complete(reconciled_df)


def test_ingest_command_fails_until_all_manifest_files_arrive(spark, tmp_path, capsys):
    manifest_path = write_file(
        tmp_path / "manifest.csv", HEADER + "raw_payments,b.csv,1,12.50\n"
    )
    command = [
        "ingest",
        "--inbox",
        f"{tmp_path}/inbox",
        "--out",
        f"{tmp_path}/out",
        "--manifest",
        manifest_path,
    ]
    write_raw_csv_files(tmp_path / "inbox", "a.csv", raw_payments="1,1,card,3,\n")
    with pytest.raises(SystemExit, match="1"):
        cli.main(command)
    assert "raw_payments/b.csv: missing" in capsys.readouterr().err
    write_raw_csv_files(tmp_path / "inbox", "b.csv", raw_payments="1,2,card,12.5,\n")
    cli.main(command)
    assert "complete" in capsys.readouterr().out
