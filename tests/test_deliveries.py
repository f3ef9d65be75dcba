"""Test CSV delivery ingestion against Python's csv module, using synthetic orders."""

from __future__ import annotations

import csv
import gzip
from io import StringIO
from random import Random

import pytest

from tests.support import assert_same_rows, at, create_df, collect_sorted_rows
from tierhouse.plans import batch
from tierhouse.sources import archive, deliveries
from tierhouse.sources.deliveries import Delivery, ValidationResult
from tierhouse.sources.schemas import CSV_LOADS, ORDER_FIELDS, ORDERS_RAW

HEADER = ",".join(ORDER_FIELDS)


@pytest.fixture
def deliver(tmp_path):
    def write_delivery(text: str, name: str = "orders.csv") -> Delivery:
        path = tmp_path / name
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(
            gzip.compress(text.encode()) if name.endswith(".gz") else text.encode()
        )
        return Delivery("orders", str(path), at("2025-07-01"))

    return write_delivery


@pytest.fixture
def small_blocks(strained):
    strained.conf.set("spark.sql.files.maxPartitionBytes", 2_000)
    yield strained
    strained.conf.unset("spark.sql.files.maxPartitionBytes")


def generate_messy_csv(num_records: int, line_end: str, fragments: list[str]) -> str:
    """Build CSV from ``fragments`` with reordered and extra columns, extra fields and empty lines."""
    rng, buffer = Random(7), StringIO()
    writer = csv.writer(buffer, lineterminator=line_end)
    writer.writerow(
        ["currency", "no\nte" if "\n" in fragments else "note", *ORDER_FIELDS, "more"]
    )
    for _ in range(num_records):
        num_fields = rng.choice([0, 7, 8, 8, 8, 9, 12])
        lengths = rng.choices(range(4), k=num_fields)
        writer.writerow("".join(rng.choices(fragments, k=length)) for length in lengths)
    return buffer.getvalue()


def assert_load_matches_python(spark, delivery: Delivery, text: str) -> deliveries.Load:
    records = list(csv.DictReader(StringIO(text, newline="")))
    (load,) = deliveries.check(spark, [delivery])
    assert load.verdict == ValidationResult(
        "ok", len(records), 0, sum(None in record for record in records)
    )
    assert_same_rows(
        deliveries.read(spark, [load], "orders").select(*ORDER_FIELDS),
        [[record[name].strip() for name in ORDER_FIELDS] for record in records],
    )
    return load


SINGLE_LINE_FRAGMENTS = [
    "a",
    "7",
    "é",
    " ",
    "\u00a0",
    "\t",
    ",",
    '"',
    "\\",
    "#",
    "NULL",
]
MULTILINE_FRAGMENTS = [*SINGLE_LINE_FRAGMENTS, "\n", "\r\n", "\r"]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=repr)
def test_loads_file_larger_than_parser_buffer(spark, deliver, line_end):
    text = generate_messy_csv(70_000, line_end, MULTILINE_FRAGMENTS)
    assert_load_matches_python(spark, deliver(text), text)


@pytest.mark.parametrize(
    ("name", "line_end"), [("o.csv.gz", "\n"), ("a b%20[1]é.csv", "\r")]
)
def test_handles_gzip_special_file_names_and_missing_trailing_newline(
    spark, deliver, name, line_end
):
    text = generate_messy_csv(200, line_end, SINGLE_LINE_FRAGMENTS).rstrip(line_end)
    assert_load_matches_python(spark, deliver(text, name), text)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=repr)
def test_large_multiline_csv_is_split_into_parts(small_blocks, deliver, line_end):
    text = generate_messy_csv(1_500, line_end, MULTILINE_FRAGMENTS)
    assert len(assert_load_matches_python(small_blocks, deliver(text), text).parts) > 3


@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=repr)
def test_unescaped_quotes_parse_consistently_across_partition_sizes(
    spark, small_blocks, deliver, line_end
):
    rng = Random(1)
    fields = [
        "7",
        "",
        '5" disk',
        'a""b"',
        '"two\nlines"',
        '"\n"',
        '",""\n"",x"',
        '"a"b"',
        '"a" b',
    ]
    records = (",".join([str(n), *rng.choices(fields, k=4)]) for n in range(3_000))
    delivery = deliver(line_end.join([HEADER, *records]))
    (unsplit_load,), (split_load,) = (
        deliveries.check(session, [delivery]) for session in (spark, small_blocks)
    )
    assert (
        unsplit_load.verdict
        == split_load.verdict
        == ValidationResult("ok", 3_000, 0, 0)
    )
    assert len(unsplit_load.parts) == 1 and len(split_load.parts) > 40
    assert_same_rows(
        deliveries.read(small_blocks, [split_load], "orders").drop("load_id"),
        deliveries.read(spark, [unsplit_load], "orders").drop("load_id"),
    )


def test_field_spanning_multiple_blocks_is_not_split(small_blocks, deliver):
    long_field = '"' + 'line, with ""quotes""\n' * 400 + '"'
    text = f"{HEADER}\n" + "".join(f"{n},2,3,4,{long_field}\n" for n in range(5))
    assert len(assert_load_matches_python(small_blocks, deliver(text), text).parts) == 5


def test_wide_record_loads_and_unreadable_file_is_isolated(spark, deliver):
    wide_csv = f"{HEADER}\n1,2,3,4,5{',x' * 21_000}\n"
    oversized_delivery = deliver(
        f"{HEADER}\n1{',x' * deliveries.MAX_FIELDS}\n", "endless.csv"
    )
    loads = deliveries.check(spark, [deliver(wide_csv), oversized_delivery])
    assert [load.verdict for load in loads] == [
        ValidationResult("ok", 1, 0, 1),
        ValidationResult("unreadable", 0),
    ]
    orders_df = deliveries.read(spark, loads, "orders")
    assert orders_df.count() == 1 and collect_sorted_rows(
        orders_df.select(*ORDER_FIELDS)
    ) == [tuple("12345")]


def test_archive_and_file_validation_agree_on_blank_records(spark, tmp_path):
    files = [(n, "orders", "o", at("2025-07-01"), HEADER) for n in range(3)]
    lines = [(n, 2, text) for n, text in enumerate(["\r", "", " "])]
    lines += [(n, 1, "1,2,3,4,5") for n in range(3)]
    tables = create_df(spark, archive.FILE_COLUMNS, files), create_df(
        spark, archive.LINE_COLUMNS, lines
    )
    loads = deliveries.check(
        spark, archive.restore_deliveries(*tables, str(tmp_path / "files"))
    )
    expected = [("ok", 1, 0, 0), ("ok", 1, 0, 0), ("short_record", 2, 1, 0)]
    assert_same_rows([load.verdict for load in loads], expected)
    assert_same_rows(
        archive.validate_deliveries(*tables).select(*ValidationResult._fields), expected
    )


def test_validation_scales_to_many_deliveries(spark):
    columns = (
        "id AS file_id",
        "'orders' AS dataset",
        "'o' AS file_name",
        f"'{HEADER}' header_line",
    )
    lines_df = create_df(spark, archive.LINE_COLUMNS, [(7, 1, "1")])
    report_df = archive.validate_deliveries(
        spark.range(120_000).selectExpr(*columns), lines_df
    )
    assert collect_sorted_rows(report_df.groupBy("status").count()) == [
        ("ok", 119_999),
        ("short_record", 1),
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"], ids=repr)
def test_large_csv_with_single_line_records_is_partitioned_without_rewrite(
    small_blocks, deliver, line_end
):
    text = generate_messy_csv(1_500, line_end, SINGLE_LINE_FRAGMENTS)
    load = assert_load_matches_python(small_blocks, deliver(text), text)
    assert len(load.parts) == 1
    assert deliveries.read(small_blocks, [load], "orders").rdd.getNumPartitions() > 3


def test_validation_reports_status_and_record_counts(any_session, deliver, tmp_path):
    valid_lines = "1,2,3,4,5\n" * 200
    expected = {
        f"{HEADER}\n": ValidationResult("ok", 0, 0, 0),
        f"{HEADER}\n,,,,\n\n1,2,3,4,,6\n": ValidationResult("ok", 2, 0, 1),
        f'{HEADER}\n1,"2,3",4,5\n{valid_lines}': ValidationResult(
            "short_record", 201, 1, 0
        ),
        f'{HEADER}\n{valid_lines} \n""\n1,2,3,': ValidationResult(
            "short_record", 203, 3, 0
        ),
        f"{HEADER.upper()}\n{valid_lines}": ValidationResult("missing_column", 200),
        f"{HEADER} \n": ValidationResult("missing_column", 0),
        "": ValidationResult("missing_column", 0),
    }
    input_deliveries = [
        deliver(text, f"{index}.csv") for index, text in enumerate(expected)
    ]
    loads = deliveries.check(
        any_session, [*input_deliveries, Delivery("orders", f"{tmp_path}/no.csv")]
    )
    assert [load.verdict for load in loads] == [
        *expected.values(),
        ValidationResult("missing", 0),
    ]


def test_rejected_file_is_logged_and_does_not_block_other_files(
    warehouse, deliver, caplog
):
    valid = deliver(f"{HEADER}\n1,2,3,4,5\n", "good.csv")
    reordered = deliver(
        ",".join(reversed(ORDER_FIELDS)) + "\n5,4,3,2,1\n", "swapped.csv"
    )
    batch.reload_landing_tables(
        warehouse,
        [valid, deliver(f"{HEADER}\n1,2,3,4,5\n1\n", "bad.csv"), reordered, valid],
    )

    orders_df = warehouse[ORDERS_RAW].read()
    file_names = ["good.csv", "good.csv", "swapped.csv"]
    assert_same_rows(
        orders_df.drop("load_id"),
        [(name, at("2025-07-01"), *"12345") for name in file_names],
    )
    assert len(set(collect_sorted_rows(orders_df.select("load_id")))) == 3
    assert "bad.csv: short_record" in caplog.text
    failed_loads_df = warehouse[CSV_LOADS].read().filter("status != 'ok'")
    assert_same_rows(
        failed_loads_df.select("file_name", "records", "short_records"),
        [("bad.csv", 2, 1)],
    )


def test_reload_overwrites_atomically(warehouse, deliver):
    batch.reload_landing_tables(warehouse, [deliver(f"{HEADER}\n1,2,3,4,5\n")])
    with pytest.raises(KeyboardInterrupt), batch.reloading(warehouse, []):
        raise KeyboardInterrupt
    assert warehouse[ORDERS_RAW].read().count() == 1
    batch.reload_landing_tables(warehouse, [])
    assert warehouse[ORDERS_RAW].read().isEmpty()


def test_large_archived_delivery_is_restored_in_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archive, "RECORDS_PER_PART", 100)
    files_df = create_df(
        spark, archive.FILE_COLUMNS, [(1, "orders", "o", at("2025-07-01"), HEADER)]
    )
    lines_df = create_df(
        spark, archive.LINE_COLUMNS, [(1, n, f"{n},,,,") for n in range(450)]
    )
    (load,) = deliveries.check(
        spark, archive.restore_deliveries(files_df, lines_df, str(tmp_path / "files"))
    )
    assert len(load.parts) == 5
    orders_df = deliveries.read(spark, [load], "orders")
    assert_same_rows(
        orders_df.select("order_id"), [(str(order_id),) for order_id in range(450)]
    )


def test_unknown_dataset_is_rejected():
    with pytest.raises(ValueError, match="stock"):
        Delivery("stock", "stock.csv")
