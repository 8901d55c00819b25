"""Tests for ingesting delivered files."""

import io
import math
import random
from datetime import date

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from standin.inputs import Inputs
from standin.operators.sales import to_reports
from standin.sources import csv, sas
from standin.sources.baseline import load_baseline_files, load_baseline_series
from standin.sources.csv_records import split_records
from standin.sources.deliveries import (
    load_deliveries,
    read_delivery_lines,
    reload_corrected_delivery,
)
from standin.sources.ledger import IngestionLedger
from standin.sources.masters import (
    load_cluster_maps,
    load_price_list,
    load_product_master,
)
from standin.sources.sas import load_sas_extracts
from standin.sources.schemas import SchemaError
from standin.sources.tables import Table
from standin.workspace import Workspace
from tests.support import (
    assert_same_rows,
    list_data_files,
    make_df,
    sample_folder,
    settings,
    collect_sorted_tuples,
)

JUNE, JULY = date(2017, 6, 1), date(2017, 7, 1)
MASTER_HEADER = "product_id,maker_id,category,launch_month,launch_year,product_name"


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


def reference_decode(file_name, content):
    """Yield the valid records of a SAS file, decoding one value at a time."""

    def parse_int(value):
        if isinstance(value, bytes):
            return int(value) if value.rstrip(b" ").isdigit() else None
        return int(value) if value is not None and math.isfinite(value) else None

    try:
        pdf = pd.read_sas(io.BytesIO(content), format="sas7bdat").rename(
            columns=str.lower
        )
    except ValueError:
        return
    for record in pdf.to_dict("records"):
        supplier, product, region, year, month = (
            parse_int(record.get(key))
            for key in ("phcode", "pfc", "brick", "year", "month")
        )
        if (
            None not in (supplier, product, year, month)
            and 1 <= month <= 12
            and math.isfinite(record["unit"])
        ):
            yield file_name, supplier, product, region, date(year, month, 1), record[
                "unit"
            ]


def test_loads_valid_extracts_and_isolates_corrupt_files(spark, inbox, out):
    files = {
        row["file_name"]: row["file_bytes"]
        for row in pq.read_table(
            f"{sample_folder('sf0.01')}/report_sas_files.parquet"
        ).to_pylist()
    }
    largest = max(files.values(), key=len)
    files["upper case.sas7bdat"] = largest.replace(b"phcode", b"PHCODE")
    files |= {"_hidden.sas7bdat": largest, ".also hidden": largest}
    # These files are intentionally corrupted.
    corrupt_files = {
        "empty.sas7bdat": b"",
        "last_page_lost.sas7bdat": largest[:-4096],
        "cut_mid_page.sas7bdat": largest[:-5000],
        "no_supplier.sas7bdat": largest.replace(b"phcode", b"xxxxxx"),
    }
    for name, content in (files | corrupt_files).items():
        (inbox / name).write_bytes(content)
    expected = [
        record
        for name, content in files.items()
        for record in reference_decode(name, content)
    ]

    for _ in range(2):
        with settings(spark, {"spark.sql.sources.binaryFile.maxLength": "1000"}):
            loaded_df = load_sas_extracts(spark, str(inbox), out, chunk_bytes=1000)
        assert sorted(collect_sorted_tuples(loaded_df), key=repr) == sorted(
            expected, key=repr
        )
    errors_by_file = dict(
        spark.read.parquet(str(out / "unreadable_extracts")).collect()
    )
    assert set(errors_by_file) == set(files | corrupt_files) - {
        record[0] for record in expected
    }
    assert errors_by_file["empty.sas7bdat"] == "the file is empty"
    assert "phcode" in errors_by_file["no_supplier.sas7bdat"]
    assert ("bad_period",) in collect_sorted_tuples(
        spark.read.parquet(str(out / "extract_rejects")), "status"
    )


@pytest.fixture(scope="module")
def largest_extract():
    files = pq.read_table(f"{sample_folder('sf0.1')}/report_sas_files.parquet")[
        "file_bytes"
    ].to_pylist()
    return next(
        content
        for content in sorted(files, key=len, reverse=True)
        if any(reference_decode("", content))
    )


@pytest.mark.parametrize("range_bytes", [1000, 4096, 8192, 10_007])
def test_byte_ranges_decode_each_record_once_in_order(largest_extract, range_bytes):
    units = []
    for start in range(0, len(largest_extract), range_bytes):
        *chunks, summary = sas.decode_range(
            pa.BufferReader(largest_extract), start, start + range_bytes, 3000
        )
        assert summary["n_records"].to_pylist() == [
            sum(len(chunk["record_no"]) for chunk in chunks)
        ]
        units += [chunk["unit_number"] for chunk in chunks]
    expected_pdf = pd.read_sas(io.BytesIO(largest_extract), format="sas7bdat")
    assert pa.concat_arrays(units).equals(
        pa.array(expected_pdf["unit"], from_pandas=True)
    )


def test_extract_is_decoded_in_parallel_and_corrupt_extracts_yield_no_rows(
    large_scale_spark, largest_extract, inbox, out, tmp_path
):
    spark = large_scale_spark
    range_bytes = len(largest_extract) // 7
    (inbox / "whole.sas7bdat").write_bytes(largest_extract)
    # These files are intentionally corrupted.
    (inbox / "cut.sas7bdat").write_bytes(largest_extract[:-100])
    (inbox / "hole.sas7bdat").write_bytes(
        largest_extract[:-49152] + bytes(32768) + largest_extract[-16384:]
    )
    load_sas_extracts(spark, str(inbox), out, range_bytes=range_bytes)
    load_sas_extracts(spark, str(inbox), tmp_path / "unsplit")
    for table in ("extract_sales", "extract_rejects"):
        assert_same_rows(
            *(
                spark.read.parquet(str(root / table))
                for root in (out, tmp_path / "unsplit")
            )
        )
    assert set(
        collect_sorted_tuples(
            spark.read.parquet(str(out / "extract_sales")), "file_name"
        )
    ) == {("whole.sas7bdat",)}

    files_df = make_df(
        spark,
        "file_name string, size bigint",
        [("whole.sas7bdat", len(largest_extract))],
    )
    records_df = sas.decode_extracts(
        sas.partition_file_ranges(files_df, range_bytes), str(inbox)
    ).dropna(subset="record_no")
    partition_sizes = [
        row["count"]
        for row in records_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) >= min(4, spark.sparkContext.defaultParallelism)


def test_storage_error_fails_task_instead_of_marking_file_unreadable(
    spark, largest_extract, inbox
):
    class FailingStorage(io.BytesIO):
        def read(self, size=-1):
            if self.tell() > len(largest_extract) // 2:
                raise OSError("connection reset")
            return super().read(size)

    with pytest.raises(OSError, match="connection reset"):
        list(
            sas.decode_range(
                pa.PythonFile(FailingStorage(largest_extract), "r"),
                0,
                len(largest_extract),
                3000,
            )
        )
    sas.ship_package(spark)
    missing_file_df = make_df(
        spark, "file_name string, start bigint, end bigint", [("gone.sas7bdat", 0, 1)]
    )
    with pytest.raises(PythonException, match="FileNotFoundError"):
        sas.decode_extracts(missing_file_df, str(inbox)).collect()


def test_empty_extract_directory_loads_no_rows(spark, inbox, out):
    assert load_sas_extracts(spark, str(inbox), out).collect() == []


def test_deliveries_load_once_and_are_usable_as_job_input(spark, inbox, out):
    (inbox / "a.csv").write_text(
        "supplier,product,units,date\n7.0,101,2.5,2017-06-15\n\n7,101,x,2017-06-01\n"
    )
    load_deliveries(spark, str(inbox), out)
    (inbox / "b.csv").write_text(
        "supplier,product,units,date\r\n8,101,-1,2017-07-01\r\n"
    )
    lines_df = load_deliveries(spark, str(inbox), out)
    assert collect_sorted_tuples(lines_df, "file_name", "line_no", "status") == [
        ("a.csv", 2, "ok"),
        ("a.csv", 3, "bad_shape"),
        ("a.csv", 4, "bad_units"),
        ("b.csv", 2, "ok"),
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(str(out / "quarantined_lines")), "line_text"
    ) == [("",), ("7,101,x,2017-06-01",)]
    sales_df = Inputs(spark, unit_reports=to_reports(lines_df)).sales()
    assert collect_sorted_tuples(sales_df, "supplier_id", "period", "units") == [
        (7, JUNE, 2.5),
        (8, JULY, -1),
    ]


def test_corrected_delivery_replaces_its_valid_and_quarantined_lines(spark, inbox, out):
    (inbox / "a.csv").write_text(
        "header\n7,101,x,2017-06-01\n7,102,1,2017-07-01\n7,103,1,2017-06-01\n"
    )
    (inbox / "b.csv").write_text("header\n8,101,4,2017-06-01\n")
    load_deliveries(spark, str(inbox), out)
    (inbox / "a.csv").write_text("header\n7,101,2,2017-06-01\n7,102,y,2017-07-01\n")
    lines = collect_sorted_tuples(
        load_deliveries(spark, str(inbox), out),
        "file_name",
        "line_no",
        "status",
        "units",
    )
    assert lines == [
        ("a.csv", 2, "ok", 2),
        ("a.csv", 3, "bad_units", None),
        ("b.csv", 2, "ok", 4),
    ]


def test_loads_deliveries_with_hidden_file_names(spark, inbox, out):
    for name in ("a.csv", "_b.csv", ".c.csv", "_SUCCESS"):
        (inbox / name).write_text("header\n7,101,2,2017-06-01\n")
    assert collect_sorted_tuples(
        load_deliveries(spark, str(inbox), out), "file_name"
    ) == [(".c.csv",), ("_b.csv",), ("a.csv",)]


def test_reloading_corrections_is_idempotent(spark, odd_data, out):
    first_result = reload_corrected_delivery(spark, odd_data, out).toArrow()
    files = list_data_files(out)
    assert_same_rows(reload_corrected_delivery(spark, odd_data, out), first_result)
    assert list_data_files(out) == files


def test_incremental_load_reads_no_existing_rows_and_overwrites_partial_load(
    spark, inbox, out, monkeypatch
):
    (inbox / "a.csv").write_text("header\n7,101,2,2017-06-01\nbad\n")
    load_deliveries(spark, str(inbox), out)
    original_files = {
        path: path.read_bytes()
        for path in list_data_files(out) - list_data_files(out / "loaded_deliveries")
    }
    for path in original_files:
        path.write_bytes(
            b"corrupted on purpose for the test, so that reading it would fail"
        )

    (inbox / "b.csv").write_text("header\n8,101,4,2017-06-01\n")
    original_overwrite = Table.overwrite

    def fail_after_first_table(table, rows):
        original_overwrite(table, rows)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(Table, "overwrite", fail_after_first_table)
        load_deliveries(spark, str(inbox), out)
    load_deliveries(spark, str(inbox), out)
    for path, content in original_files.items():
        path.write_bytes(content)
    assert collect_sorted_tuples(
        spark.read.parquet(str(out / "delivered_sales")), "supplier_id", "load_no"
    ) == [(7, 1), (8, 2)]


def test_ledger_entries_are_written_in_parallel_and_committed_atomically(
    spark, out, monkeypatch
):
    ledger = IngestionLedger(Workspace(spark, out), "loaded")
    table = ledger.table("contents", {"file_name": "string"})
    files_df = spark.range(40, numPartitions=4).selectExpr(
        "string(id) AS file_name", "'first' AS version"
    )
    original_overwrite = Table.overwrite

    def load_pending_files():
        pending_df = ledger.unloaded(files_df)
        ledger.load(pending_df.repartition(4), [(table, pending_df)])

    def fail_during_ledger_write(target_table, rows):
        is_ledger = "version" in target_table.schema
        original_overwrite(target_table, rows.limit(10) if is_ledger else rows)
        if is_ledger:
            raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(Table, "overwrite", fail_during_ledger_write)
        load_pending_files()
    load_pending_files()
    assert collect_sorted_tuples(table.read().groupBy("load_no").count()) == [(1, 40)]
    assert len(list_data_files(out / "loaded")) == 4
    assert ledger.unloaded(files_df).isEmpty()


def test_line_numbers_are_preserved_across_input_splits(large_scale_spark, inbox):
    (inbox / "long.csv").write_text(
        "".join(f"{line_no}\n" for line_no in range(1, 5001))
    )
    with settings(large_scale_spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        lines_df = read_delivery_lines(large_scale_spark, str(inbox))
    assert collect_sorted_tuples(lines_df, "line_no", "line_text") == [
        (line_no, str(line_no)) for line_no in range(1, 5001)
    ]


def test_baseline_load_overwrites_by_period_and_reports_skipped_input(
    spark, inbox, out, tmp_path
):
    header = "labcode;PFC;Units\n"
    (inbox / "baseline_2017_M06.txt").write_text(
        header + "1;101;2\n1;101;2\n2;101;-1\n;101;5\n1;102;NaN\n1;103;1;9\n"
    )
    (inbox / "baseline_2017_M07.txt").write_text(header + "1;101;7\n")
    (inbox / "baseline_2017_M06.txt.gz").write_text("neither compressed nor a baseline")
    totals_df = load_baseline_files(spark, str(inbox), out)
    assert collect_sorted_tuples(totals_df) == [
        (JUNE, 101, 3, 3, 2),
        (JULY, 101, 7, 1, 1),
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(str(out / "baseline_skipped")), "status", "n_lines"
    ) == [
        ("bad_file_name", None),
        ("bad_id", 1),
        ("bad_shape", 1),
        ("bad_units", 1),
    ]

    (tmp_path / "later").mkdir()
    (tmp_path / "later" / "baseline_2017_M07.txt").write_text(header + "1;105;8\n")
    totals_df = load_baseline_files(spark, str(tmp_path / "later"), out)
    assert collect_sorted_tuples(totals_df, "period", "product_id") == [
        (JUNE, 101),
        (JULY, 105),
    ]


def test_baseline_load_uses_per_file_headers_and_skips_only_invalid_files(
    spark, inbox, out
):
    files = {
        "baseline_2017_M06.txt": "labcode;PFC;Units\n1;101;2\n1;101;3\n",
        "baseline_2017_M07.txt": '\ufeffUNITS;Note;pfc;"labcode"\r\n4;"two\r\nlines; quoted";102;2\r\n',
        "baseline_2017_M08.txt": "labcode;PFC\n1;101\n",
        "baseline_2017_M09.txt": "",
        "baseline_2017_M10.txt": "PFC;labcode;Units\n",
        "_baseline_2017_M11.txt": "PFC;labcode;Units\n101;1;1\n",
    }
    for name, text in files.items():
        (inbox / name).write_bytes(text.encode())
    assert collect_sorted_tuples(load_baseline_series(spark, str(inbox), out)) == [
        (JUNE, 1, 101, "loaded", 5, 2),
        (JULY, 2, 102, "loaded", 4, 1),
        (date(2017, 8, 1), None, None, "missing_column", None, None),
        (date(2017, 9, 1), None, None, "missing_column", None, None),
    ]
    skipped = collect_sorted_tuples(
        spark.read.parquet(str(out / "baseline_skipped")), "file_name", "status"
    )
    assert ("_baseline_2017_M11.txt", "bad_file_name") in skipped and len(skipped) == 3


def test_multiline_csv_split_read_matches_whole_file_read(large_scale_spark, inbox):
    spark = large_scale_spark
    rng = random.Random(1)
    schema = {"id": "bigint", "a": "string", "b": "string"}
    edge_cases = [
        "".join(rng.choices(['"', "\n", ",", "id,a,b", "7,x,y\n"], k=rng.randint(0, 5)))
        for _ in range(600)
    ]
    texts = [
        *edge_cases,
        *["plain"] * 600,
        "a field longer than a split\n" * 400,
        *edge_cases,
    ]
    source_df = make_df(
        spark,
        "id bigint, a string, b string",
        [(n, text, texts[n - 1]) for n, text in enumerate(texts)],
    )
    path = str(inbox / "one")
    source_df.coalesce(1).write.options(**csv.write_options()).csv(path)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2500"}):
        assert spark.read.text(path).rdd.getNumPartitions() > 20
        assert split_records(spark, [path], ",").where("is_first").count() == 1
        split_result = (
            csv.read_headed(spark, path, schema)
            .drop(csv.MALFORMED_LINE_COLUMN)
            .toArrow()
        )
    assert_same_rows(
        split_result,
        spark.read.schema(source_df.schema)
        .options(**csv.read_options(free_text=True))
        .csv(path),
    )
    assert_same_rows(split_result, source_df)


def test_quote_in_unquoted_field_does_not_merge_lines(spark, inbox):
    (inbox / "odd [name] 100%.csv").write_text(
        'id,name\n1,5" pipe\n2,"two\nlines"\n3,pipe 7"\n'
    )
    assert split_records(spark, [str(inbox)], ",") is None
    lines_df = csv.read_headed(spark, str(inbox), {"id": "bigint", "name": "string"})
    assert collect_sorted_tuples(lines_df, "id", "name") == [
        (1, '5" pipe'),
        (2, "two\nlines"),
        (3, 'pipe 7"'),
    ]


def test_cluster_maps_load_without_header_and_resolve_conflicts(spark, inbox, out):
    (inbox / "region_clusters.csv").write_text("5,3\n5,2\n6,1\n6,1\n,4\n7,\n")
    (inbox / "category_clusters.csv").write_text('"A\rB",4\nA,1\r\n"A ",2\n"",3\n')
    assert collect_sorted_tuples(load_cluster_maps(spark, str(inbox), out)) == [
        ("category", "A", 1, 1, False),
        ("category", "A\rB", 4, 1, False),
        ("category", "A ", 2, 1, False),
        ("region", "5", 2, 2, True),
        ("region", "6", 1, 2, False),
    ]


def test_price_list_keeps_highest_price_and_rejects_invalid_lines(spark, inbox, out):
    lines = [
        "product_id,price_year,price_month,price",
        "1,2017,6,2",
        "1,2017,6,3",
        "1,2017,7,0",
        "1,2017,13,9",
        "1,2017,6,NaN",
        "1,2017,6,9,9",
    ]
    (inbox / "prices.csv").write_text("\n".join(lines))
    assert collect_sorted_tuples(load_price_list(spark, str(inbox), out)) == [
        (1, JUNE, 3, 2, True),
        (1, JULY, 0, 1, False),
    ]
    assert spark.read.parquet(str(out / "price_rejects")).count() == 3


def test_product_master_round_trips_text_columns(spark, odd_data, inbox, out):
    master_df = Inputs(spark, odd_data).table("product_info")
    master_df.write.options(**csv.write_options()).csv(str(inbox / "master"))
    products_df = load_product_master(spark, str(inbox / "master"), out)
    columns = "product_id", "category", "product_name"
    assert collect_sorted_tuples(products_df, *columns) == collect_sorted_tuples(
        master_df.fillna({"category": "0"}), *columns
    )
    assert collect_sorted_tuples(
        products_df.where("NOT code_is_shared").select("maker_id").distinct()
    ) == [(12,)]


def test_product_master_uses_per_file_column_order_and_rejects_missing_columns(
    spark, inbox, out
):
    (inbox / "a.csv").write_text(
        "product_id,maker_id,category,LAUNCH_YEAR,launch_month,product_name\n1,7,A,40,3,x\n"
    )
    assert collect_sorted_tuples(
        load_product_master(spark, str(inbox), out), "launch_month", "launch_year"
    ) == [(3, 40)]
    (inbox / "b.csv").write_text(f"{MASTER_HEADER}\n2,7,A,3,40,y\n")
    assert (
        collect_sorted_tuples(
            load_product_master(spark, str(inbox), out), "launch_month", "launch_year"
        )
        == [(3, 40)] * 2
    )
    (inbox / "c.csv").write_text(
        "product_id,category,launch_year,launch_month\n3,A,40,3\n"
    )
    with pytest.raises(SchemaError, match="c.csv .* no column for maker_id"):
        load_product_master(spark, str(inbox), out)


def test_product_master_applies_column_renames(spark, inbox, out):
    (inbox / "master.csv").write_text(
        "class,pack size,launch_year,launch_month,item,lab\nA1,12,140,3,1,7\n"
    )
    renames = {"item": "product_id", "lab": "maker_id", "class": "category"}
    products_df = load_product_master(spark, str(inbox), out, renames=renames)
    assert collect_sorted_tuples(products_df) == [(1, 7, 7, False, "A1", 3, 100, None)]
    with pytest.raises(SchemaError, match="no column for maker_id, category"):
        load_product_master(spark, str(inbox), out, renames={"item": "product_id"})


@pytest.mark.parametrize(
    "line", ["1,8,B,2,2,again", ",8,B,2,2,no id", "2,eight,B,2,2,bad maker"]
)
def test_invalid_product_master_fails_without_writing_output(spark, inbox, out, line):
    (inbox / "master.csv").write_text(f"{MASTER_HEADER}\n1,7,A,1,1,first\n{line}\n")
    with pytest.raises(SchemaError, match="lines in the master"):
        load_product_master(spark, str(inbox), out)
    assert not out.exists()
