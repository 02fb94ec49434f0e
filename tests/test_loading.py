"""Tests for CSV loading. All records and files, including malformed ones, are synthetic."""

from datetime import date, datetime

import pytest

from debutcast.operators.actuals import get_latest_actuals
from debutcast.plans.loading import (
    load_csv_files,
    load_csv_folder,
    load_source_tables,
    quarantine_csv_records,
)
from debutcast.sources.csv_files import CsvTable, validate_csv_files
from debutcast.sources.warehouse import Warehouse
from tests.awkward_tables import EDGE_CASE_TEXTS
from tests.helpers import assert_same_rows, write_input_tables, sorted_tuples

EXPECTED_REJECTION_REASONS = {
    'A,"x, ""y""\nz\\",2025-01-01,1,0,0': None,
    '"A",""," 2025-01-01 ", -1 ,"+2",': None,
    "A,t,2025-01-01,1,0": ("malformed", None),
    "A,t,2025-01-01,1,0,0,0": ("malformed", None),
    'A,2" strap,2025-01-01,1,0,0': ("malformed", None),
    'A,"open,2025-01-01,1,0,0': ("malformed", None),
    'A,"shut" ,2025-01-01,1,0,0': ("malformed", None),
    '"",t,soon,1,0,0': ("missing_id", None),
    "A,t,2025-02-30,x,0,0": ("bad_value", "month_start"),
    "A,t,2025-2-3,1,0,0": ("bad_value", "month_start"),
    "A,t,2025-01-01,1.0,0,0": ("bad_value", "units_actual_month"),
    "A,t,2025-01-01,1, ,0": ("bad_value", "promo_weeks"),
    "A,t,2025-01-01,1,0,99999999999999999999": ("bad_value", "oos_weeks"),
}


def records(feed, texts):
    return [
        {
            "record_id": record_no,
            "feed": feed,
            "file_name": "f.csv",
            "record_no": record_no,
            "raw_text": text,
        }
        for record_no, text in enumerate(["any header", *texts], 1)
    ]


def make_catalog_records(descriptions):
    return records(
        "product_catalog",
        [f"{product}{',' * 14}{text}" for product, text in descriptions.items()],
    )


def test_invalid_records_have_expected_rejection_reasons(spark, tmp_path):
    quarantine_df = quarantine_csv_records(
        spark,
        write_input_tables(
            tmp_path, csv_records=records("monthly_actuals", EXPECTED_REJECTION_REASONS)
        ),
    )
    actual = {
        text: tuple(rejection)
        for text, *rejection in sorted_tuples(
            quarantine_df, "raw_text", "reason", "bad_column"
        )
    }
    assert actual == {
        text: rejection
        for text, rejection in EXPECTED_REJECTION_REASONS.items()
        if rejection
    }


def test_long_quoted_field_is_not_truncated(spark, tmp_path):
    text = 'a "b", c\n' * 100_000
    data_dir = write_input_tables(
        tmp_path / "in",
        csv_records=make_catalog_records({"P": '"' + text.replace('"', '""') + '"'}),
    )
    load_source_tables(spark, data_dir, tmp_path / "out")
    assert (
        Warehouse(spark, tmp_path / "out")
        .read("product_catalog")
        .first()["description"]
        == text
    )


def test_load_appends_catalog_changes_and_is_idempotent(spark, tmp_path):
    outputs = Warehouse(spark, tmp_path / "out")
    first_dir = write_input_tables(
        tmp_path / "first",
        csv_records=make_catalog_records({"kept": "a", "edited": "b", "dropped": "c"}),
    )
    second_dir = write_input_tables(
        tmp_path / "second",
        csv_records=make_catalog_records({"kept": "a", "edited": "d", "added": "e"}),
    )
    reports = [
        load_source_tables(spark, data_dir, outputs.root)
        for data_dir in (first_dir, second_dir, second_dir)
    ]

    assert_same_rows(reports[1], reports[2])
    assert sorted_tuples(outputs.read("product_catalog"), "description") == [
        ("a",),
        ("d",),
        ("e",),
    ]
    assert sorted_tuples(
        outputs.read("product_catalog_changes"), "load_no", "change_type", "description"
    ) == [
        (1, "insert", "a"),
        (1, "insert", "b"),
        (1, "insert", "c"),
        (2, "delete", "c"),
        (2, "insert", "e"),
        (2, "update_postimage", "d"),
        (2, "update_preimage", "b"),
    ]


def test_load_maps_columns_by_header_and_quarantines_invalid_records(spark, tmp_path):
    path = tmp_path / "actuals.csv"
    outputs = Warehouse(spark, tmp_path / "out")
    path.write_text(
        "month_start,item_id,note,title,units_actual_month\n"
        '2025-01-01,A,x," Sock, 2"" cuff\nred ",5\n'
        "2025-02-01,A,x,,many\n"
        "2025-03-01,A\n"
    )
    loaded_df = load_csv_files(spark, str(path), outputs.root, table="monthly_actuals")
    assert sorted_tuples(loaded_df) == [
        ("A", ' Sock, 2" cuff\nred ', date(2025, 1, 1), 5, None, None)
    ]
    assert sorted_tuples(
        outputs.read("monthly_actuals_quarantine"), "file_name", "raw_text", "reason"
    ) == [
        ("actuals.csv", "2025-02-01,A,x,,many", "bad_value"),
        ("actuals.csv", "2025-03-01,A", "malformed"),
    ]
    assert (
        get_latest_actuals(outputs.read("monthly_actuals")).first()[
            "units_actual_month"
        ]
        == 5
    )


def test_new_products_csv_accepts_product_id_alias(spark, tmp_path):
    path = tmp_path / "sheet.csv"
    path.write_bytes(b"product_id,price_usd\r\nN1,9.5\r\n")
    loaded_df = load_csv_files(spark, str(path), table="new_products")
    assert sorted_tuples(loaded_df, "new_product_id", "price_usd") == [("N1", 9.5)]
    with pytest.raises(ValueError, match="item_id"):
        load_csv_files(spark, str(path), table="scale_features")


def test_csv_round_trip_preserves_text(spark, tmp_path):
    df = spark.createDataFrame(
        [(text, i) for i, text in enumerate(EDGE_CASE_TEXTS)], "text string, number int"
    )
    table = CsvTable(spark, str(tmp_path), df.schema)
    table.overwrite(df.limit(2))
    table.overwrite(df)
    assert sorted_tuples(table.read(), "number", "text") == [
        (i, text or None) for i, text in enumerate(EDGE_CASE_TEXTS)
    ]


def test_large_file_is_split_unless_it_has_multiline_fields(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": "8k"})
    for name, title in {"plain": 'a, ""b""', "broken": "a\nb"}.items():
        (tmp_path / name).write_text(
            "item_id,title\n" + "".join(f'P{i},"{title}"\n' for i in range(5000))
        )
        validated_df = validate_csv_files(
            spark, str(tmp_path / name), "monthly_actuals"
        )
        assert sorted_tuples(validated_df.groupBy("row.title", "reason").count()) == [
            (title.replace('""', '"'), None, 5000)
        ]
        assert (validated_df.rdd.getNumPartitions() > 1) == (name == "plain")


def test_folder_load_reports_totals_per_file_and_is_idempotent(spark, tmp_path):
    feed_dir = tmp_path / "in" / "monthly_actuals"
    outputs = Warehouse(spark, tmp_path / "out")
    feed_dir.mkdir(parents=True)
    (feed_dir / "week 1+2.csv").write_text(
        'any,header\nA,"é\n",2025-01-01, 5 ,,1\nB,,2025-01-01,-2,0,0\nC,,soon,1,0,0\n'
    )
    (feed_dir / "none.csv").write_text("item_id\n")
    for _ in range(2):
        assert sorted_tuples(
            load_csv_folder(
                spark, str(feed_dir.parent), outputs.root, loaded_at="2026-01-02"
            )
        ) == [
            ("monthly_actuals", "none.csv", 0, 0, 0, 0, 0),
            ("monthly_actuals", "week 1+2.csv", 2, 1, 2, 4, 4),
        ]
    assert sorted_tuples(outputs.read("monthly_actuals"), "item_id", "loaded_at") == [
        (item, datetime(2026, 1, 2)) for item in "AB"
    ]
    assert sorted_tuples(
        outputs.read("monthly_actuals_quarantine"), "file_name", "bad_column"
    ) == [("week 1+2.csv", "month_start")]
