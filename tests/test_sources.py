"""Tests for source readers and writers. All files (including corrupt ones) and credentials are synthetic."""

import io
import json
import math
import os
import re
import uuid
import zipfile
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest

from cartlake.runtime import create_small_dataframe
from cartlake.schemas import SOURCE_SCHEMAS
from cartlake.sources.database import Database
from cartlake.sources.delimited import parse_catalogues, read_promotions
from cartlake.sources.exports import FileExport
from cartlake.sources.images import parse_images
from cartlake.sources.json_arrays import parse_clickstream, parse_returns
from cartlake.sources.reviews import parse_reviews
from cartlake.sources.tables import ParquetSources
from cartlake.sources.workbooks import parse_workbooks
from tests.files import (
    build_jpeg,
    build_jpeg_segment,
    build_inline_text_row,
    build_xlsx,
)
from tests.helpers import assert_same_rows, make_raw_df, collect_sorted_rows


def make_feed_files_df(spark, contents):
    rows = [
        (path, c.encode() if isinstance(c, str) else c) for path, c in contents.items()
    ]
    return create_small_dataframe(spark, rows, SOURCE_SCHEMAS["feed_files"])


def read_sample_files(data_dir, table_name, prefix):
    rows = pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    return {
        r["file_path"]: r["file_bytes"]
        for r in rows
        if r["file_path"].startswith(prefix)
    }


def iter_sample_json_arrays(data_dir, prefix):
    for path, content in read_sample_files(data_dir, "feed_files", prefix).items():
        try:
            yield path, json.loads(content)
        except json.JSONDecodeError:
            continue


@pytest.fixture
def database_url(spark):
    """Return the JDBC URL of an in-memory Derby database, so no server is needed."""
    spark._jvm.java.lang.System.setProperty("derby.stream.error.file", os.devnull)
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


def test_catalogue_parser_pads_short_rows_and_rejects_long_rows(spark):
    content = "\ufeffp;n;1;2;s\r\np,n,N/A,NULL, s\n \t\np,n,1,2,A, B\rp,n,1"
    feed = parse_catalogues(
        make_feed_files_df(
            spark, {"product_catalogue/a.csv": content, "other/a.csv": "x"}
        )
    )
    assert collect_sorted_rows(feed.rows.drop("file_path")) == [
        ("p", "n", "1", "2", "s"),
        ("p", "n", "1", None, None),
        ("p", "n", None, None, " s"),
    ]
    assert collect_sorted_rows(feed.rejects) == [
        ("product_catalogue/a.csv", "too many fields", "p,n,1,2,A, B")
    ]


def test_promotion_columns_are_matched_by_header_and_read_as_strings(spark, tmp_path):
    path = tmp_path / "promotions.csv"
    path.write_text(
        "promo_code,discount_pct,promo_id,promo_name,start_date,end_date\n"
        '004217,15%, P1 ,"Big, ""Bold""\nDays",N/A,\n'
    )
    assert collect_sorted_rows(read_promotions(spark, str(path))) == [
        (" P1 ", 'Big, "Bold"\nDays', None, None, "15%", "004217")
    ]


def test_json_parser_accepts_only_a_single_valid_array_of_objects(spark):
    malformed = [
        "",
        "null",
        "{}",
        "[1]",
        "[null]",
        "[[{}]]",
        "[{}",
        "[{},]",
        "[{}] x",
        "[{}][]",
    ]
    malformed += [
        "[{}]}",
        "[{'event_id': 1}]",
        '[{"cart_value": NaN}]',
        '[{}], "x": 1',
        '"[]"',
    ]
    malformed += [
        '[{}],"complete":true}',
        '[{"event_id":"a"}],null]} junk',
        '[{}],null],"x":[0',
    ]
    malformed += ['[],0],"parts":[[{}]']
    invalid_files = {
        f"clickstream/bad{n}.json": text for n, text in enumerate(malformed)
    }
    valid_files = {
        "clickstream/none.json": " [ ]\n",
        "clickstream/one.json": '\ufeff[{"other": [1]}]',
    }
    feed = parse_clickstream(make_feed_files_df(spark, invalid_files | valid_files))
    assert collect_sorted_rows(feed.rows) == [("clickstream/one.json", *[None] * 7)]
    assert [invalid_files[path] for path, *_ in collect_sorted_rows(feed.rejects)] == [
        invalid_files[path] for path in sorted(invalid_files)
    ]


def test_json_timestamps_parse_numbers_as_epoch_seconds_and_strings_as_iso(spark):
    cases = [
        (0, datetime(1970, 1, 1)),
        (-1.5, datetime(1969, 12, 31, 23, 59, 58, 500000)),
        (1700000000.25, datetime(2023, 11, 14, 22, 13, 20, 250000)),
        ("2024-12-01T05:30:00+05:30", datetime(2024, 12, 1)),
        *[
            (invalid, None)
            for invalid in ("1700000000", 1700000000000, 1e300, True, [5], "", None)
        ],
    ]
    events = [
        {"event_id": f"{n:02d}", "timestamp": raw_ts}
        for n, (raw_ts, _) in enumerate(cases)
    ]
    feed = parse_clickstream(
        make_feed_files_df(spark, {"clickstream/a.json": json.dumps(events)})
    )
    parsed = [
        ts for _, ts in collect_sorted_rows(feed.rows, "event_id", "event_timestamp")
    ]
    assert parsed == [expected for _, expected in cases]


def test_invalid_refund_amount_rejects_only_its_own_file(spark):
    def make_returns_json(*amounts):
        return json.dumps([{"refund_amount": amount} for amount in amounts])

    invalid_amounts = ["Rs.1,150.00", "rs.3", "", "NaN", True, {}]
    invalid_files = {
        f"returns/bad{n}.json": make_returns_json(5, amount)
        for n, amount in enumerate(invalid_amounts)
    }
    valid_files = {"returns/good.json": make_returns_json(1e-9, 12.5, " Rs. 40 ", None)}
    feed = parse_returns(make_feed_files_df(spark, invalid_files | valid_files))
    assert collect_sorted_rows(feed.rows, "refund_amount") == [
        (1e-9,),
        (12.5,),
        (40.0,),
        (None,),
    ]
    assert collect_sorted_rows(feed.rejects) == [
        (p, "a refund_amount is not a number", None) for p in invalid_files
    ]


def test_sample_clickstream_matches_python_reference(spark, data_dir):
    def parse_timestamp(value):
        try:
            if not isinstance(value, str):
                return datetime(1970, 1, 1) + timedelta(seconds=value)
            ts = datetime.fromisoformat(value)
            return ts if ts.tzinfo else ts.replace(tzinfo=timezone.utc)
        except (TypeError, ValueError, OverflowError):
            return None

    fields = ["event_id", "customer_id", "product_id", "event_type", "session_id"]
    expected = [
        (
            path,
            *map(event.get, fields),
            parse_timestamp(event.get("timestamp")),
            event.get("cart_value"),
        )
        for path, events in iter_sample_json_arrays(data_dir, "clickstream/")
        for event in events
    ]
    feed = parse_clickstream(ParquetSources(spark, data_dir).table("feed_files"))
    assert_same_rows(collect_sorted_rows(feed.rows), expected)


def test_sample_returns_match_python_reference(spark, data_dir):
    def build_expected_row(path, record):
        amount = record.get("refund_amount")
        amount = float(amount.replace("Rs.", "")) if isinstance(amount, str) else amount
        values = map(
            record.get, ["return_id", "order_id", "customer_id", "return_date"]
        )
        return (path, *values, amount, record.get("reason"))

    expected = []
    for path, records in iter_sample_json_arrays(data_dir, "returns/"):
        try:
            expected += [build_expected_row(path, record) for record in records]
        except ValueError:
            continue
    feed = parse_returns(ParquetSources(spark, data_dir).table("feed_files"))
    assert_same_rows(collect_sorted_rows(feed.rows), expected)


def test_workbook_columns_are_matched_by_header(spark):
    first_sheet = (
        build_inline_text_row("product_id", "product_name", "units_sold", "note")
        + '<row r="2"><c r="A2" t="s"><v>0</v></c><c r="C2"><v>7.50</v></c></row>'
        + '<row r="3"><c r="A3"/></row>'
        + '<row r="5"><c r="AA5"><v>1</v></c></row>'
        + '<row r="6"><c r="B6" t="s"><v>1</v></c><c r="C6"><f>SUM(C2:C5)</f><v/></c></row>'
    )
    second_sheet = build_inline_text_row(
        "Returns", "Revenue", "ProductName", "ProductID"
    )
    second_sheet += build_inline_text_row("1", "9", "SUBTOTAL", "P2")
    shared_strings = "<si><r><t> P</t></r><r><t>1</t></r><rPh><t>x</t></rPh></si><si><t>SUBTOTAL</t></si>"
    content = build_xlsx(
        {"Week_1": first_sheet, "Week_2": second_sheet, "Blank": ""}, shared_strings
    )
    feed = parse_workbooks(make_feed_files_df(spark, {"weekly_sales/a.xlsx": content}))
    assert collect_sorted_rows(feed.rows.drop("file_path")) == [
        ("Week_1", 2, " P1", None, "7.50", None, None, False),
        ("Week_1", 5, None, None, None, None, None, False),
        ("Week_1", 6, None, "SUBTOTAL", None, None, None, True),
        ("Week_2", 2, "P2", "SUBTOTAL", None, "9", "1", False),
    ]


def test_corrupt_workbook_is_rejected_without_partial_rows(spark):
    sheet = build_inline_text_row("product_id") + build_inline_text_row("P1")
    corrupt_files = {
        "weekly_sales/cut.xlsx": build_xlsx({"A": sheet})[:200],
        "weekly_sales/dangling.xlsx": build_xlsx(
            {"A": sheet + '<row><c t="s"><v>3</v></c></row>'}
        ),
        "weekly_sales/empty.xlsx": b"",
        "weekly_sales/second_sheet.xlsx": build_xlsx({"A": sheet, "B": "<row>"}),
    }
    feed = parse_workbooks(make_feed_files_df(spark, corrupt_files))
    assert collect_sorted_rows(feed.rows) == []
    assert collect_sorted_rows(feed.rejects, "file_path") == [
        (path,) for path in corrupt_files
    ]


def test_sample_workbooks_yield_all_rows_and_one_subtotal_per_sheet(spark, data_dir):
    expected = []
    for path, content in read_sample_files(
        data_dir, "feed_files", "weekly_sales/"
    ).items():
        if zipfile.is_zipfile(io.BytesIO(content)):
            archive = zipfile.ZipFile(io.BytesIO(content))
            sheets = [
                archive.read(name)
                for name in archive.namelist()
                if "worksheets/" in name
            ]
            expected.append(
                (path, sum(xml.count(b"<row ") - 1 for xml in sheets), len(sheets))
            )
    parsed_df = parse_workbooks(
        ParquetSources(spark, data_dir).table("feed_files")
    ).rows
    counts_df = (
        parsed_df.selectExpr("file_path", "1", "int(is_subtotal)")
        .groupBy("file_path")
        .sum()
    )
    assert collect_sorted_rows(counts_df) == sorted(expected)


def test_reviews_with_invalid_file_names_are_rejected(spark):
    reviews = [
        {"file_path": path, "file_text": ""}
        for path in ("r_s_t/a_b.txt", "c_p_d_x.txt")
    ]
    feed = parse_reviews(make_raw_df(spark, "review_files", *reviews))
    assert collect_sorted_rows(feed.rows) == [("c_p_d_x.txt", "c", "p", "d", "")]
    assert collect_sorted_rows(feed.rejects, "file_path") == [("r_s_t/a_b.txt",)]


def test_image_parser_distinguishes_corrupt_and_truncated_files(spark):
    valid_jpeg = build_jpeg(640, 480)
    valid = (640, 480, False, False)
    unreadable = (None, None, True, True)
    cases = {
        "plain": (valid_jpeg, valid),
        "progressive": (
            build_jpeg(
                640, 480, 0xC2, b"\xff\xff\xd0" + build_jpeg_segment(0xC4, bytes(9))
            ),
            valid,
        ),
        "thumbnail": (
            build_jpeg(
                640, 480, before_frame=build_jpeg_segment(0xE1, build_jpeg(16, 12))
            ),
            valid,
        ),
        "cut_pixels": (valid_jpeg[:-10], (640, 480, False, True)),
        "cut_header": (valid_jpeg[:-11], unreadable),
        "no_frame": (
            build_jpeg(640, 480, frame_marker=0xE0),
            (None, None, True, False),
        ),
        "text": (b"not a picture", unreadable),
        "one_byte": (b"\xd9", unreadable),
        "empty": (b"", unreadable),
    }
    contents = {
        f"product_images/{name}.jpg": content for name, (content, _) in cases.items()
    }
    images_df = parse_images(
        make_feed_files_df(
            spark, contents | {"a.JPG": valid_jpeg, "a.jpg.tmp": valid_jpeg}
        )
    ).rows
    expected = [
        (name, len(content), *metadata) for name, (content, metadata) in cases.items()
    ]
    assert collect_sorted_rows(images_df.drop("file_path")) == sorted(expected)


def test_sample_image_dimensions_match_last_frame_header(spark, data_dir):
    contents = read_sample_files(data_dir, "image_files", "")
    images_df = parse_images(ParquetSources(spark, data_dir).table("image_files")).rows
    valid_rows = collect_sorted_rows(
        images_df.filter("NOT is_corrupt"), "file_path", "height", "width"
    )
    assert len(valid_rows) > 0.9 * len(contents)
    for path, *dimensions in valid_rows:
        frames = re.findall(
            rb"\xff[\xc0\xc2]\x00.\x08(..)(..)", contents[path], re.DOTALL
        )
        assert dimensions == [int.from_bytes(dimension) for dimension in frames[-1]]


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_export_overwrites_previous_output(spark, tmp_path, file_format):
    export = FileExport(str(tmp_path), "numbers", file_format)
    export.write(spark.range(9))
    export.write(spark.range(2))
    assert collect_sorted_rows(export.read(spark, "id bigint")) == [(0,), (1,)]


def test_jdbc_overwrite_and_partitioned_read_round_trip(spark, database_url):
    rows = [
        (1, " é😊 ", 0.1),
        (1, "", -1.5),
        (None, "x" * 40_000, None),
        (900, None, 1e300),
    ]
    database = Database(database_url, connections=3, split_column="n")
    database.replace_table(spark.range(7), "things")
    database.replace_table(
        create_small_dataframe(spark, rows, "n bigint, s string, x double"), "things"
    )
    stored_df = database.read_table(spark, "things")
    assert stored_df.rdd.getNumPartitions() == 3
    assert_same_rows(collect_sorted_rows(stored_df), rows)


def test_jdbc_round_trip_preserves_nan_and_infinity(spark, database_url, caplog):
    rows = [(x, 1.5) for x in (math.nan, math.inf, -math.inf, None, 2.0)]
    database = Database(database_url)
    database.replace_table(
        create_small_dataframe(spark, rows, "x double, y double"), "things"
    )
    stored_df = database.read_table(spark, "things")
    assert stored_df.dtypes == [("x", "double"), ("y", "double")]
    assert_same_rows(collect_sorted_rows(stored_df), rows)
    assert "One task reads all of things" in caplog.text


def test_builds_partition_predicates_for_string_keys_per_dialect():
    mysql = Database("jdbc:mysql://db.example/shop", password="made-up", connections=2)
    assert mysql.key_slices("id") == [
        f"MOD(CRC32(COALESCE(`id`, '')), 2) = {n}" for n in (0, 1)
    ]
    assert len(Database("jdbc:postgresql://db.example/stock").key_slices("id")) == 8
    assert "made-up" not in repr(mysql)


def test_missing_database_config_raises_key_error(spark):
    with pytest.raises(KeyError, match="spark.cartlake.database.nowhere.url"):
        Database.configured(spark, "nowhere")
