from datetime import datetime

import pytest
from pyspark.sql.functions import col

from debutcast.operators.matches import with_blend_ratios
from debutcast.operators.signatures import blend_shape_rows, build_shape_rows
from debutcast.plans import signatures
from debutcast.plans.matching import match_category_check
from debutcast.sources.warehouse import Warehouse
from tests.helpers import (
    assert_same_rows,
    write_input_tables,
    launch,
    make_match,
    sorted_tuples,
)

# Worked example: each analog's launch month, launch week, monthly units and blend ratio,
# followed by the expected blended signature.
ANALOGS = {
    "A": (5, 21, [83, 666, 361, 134, 195, 176], 33.49504697707232),
    "B": (10, 41, [442, 331, 530, 183, 26, 109], 33.41937602855976),
    "C": (11, 45, [245, 398, 289, 189, 93, 50], 33.08557699436791),
}
EXPECTED_SIGNATURE = [
    0.172468663990545,
    0.310546543692859,
    0.259785439981407,
    0.114991098043524,
    0.070146258091922,
    0.072061996199744,
]


@pytest.fixture
def example_dir(tmp_path):
    return write_input_tables(
        tmp_path / "in",
        monthly_actuals=[
            row
            for item, (month, _, units, _) in ANALOGS.items()
            for row in launch(item, 2025, month, units)
        ],
        scale_features=[
            {
                "item_id": item,
                "launch_abs_week": week,
                "units_actual_6m_target": sum(units),
            }
            for item, (_, week, units, _) in ANALOGS.items()
        ],
        analog_matches=[
            *(
                make_match("N1", item, ratio / 40)
                for item, (*_, ratio) in ANALOGS.items()
            ),
            make_match("N2", "A", 0.5),
        ],
    )


def get_monthly_shares(signatures_df, product_id, column):
    product_df = signatures_df.filter(col("query_product_id") == product_id)
    return [share for _, share in sorted_tuples(product_df, "normalized_month", column)]


def test_week_and_date_alignment_match_expected_signature(spark, example_dir):
    week_aligned_df = signatures.generate_shape_signatures(spark, example_dir)
    assert get_monthly_shares(
        week_aligned_df, "N1", "blended_pct_of_6m_normalized"
    ) == pytest.approx(EXPECTED_SIGNATURE, abs=1e-12)
    date_aligned_df = signatures.date_aligned_signatures(spark, example_dir)
    assert get_monthly_shares(date_aligned_df, "N1", "shape_share") == pytest.approx(
        EXPECTED_SIGNATURE, abs=1e-12
    )


def test_global_ratios_produce_same_normalized_signature(spark, example_dir):
    inputs = Warehouse(spark, example_dir)
    ratios_df = with_blend_ratios(inputs.read("analog_matches")).withColumn(
        "blend_ratio", col("blend_ratio_global")
    )
    blended_df = blend_shape_rows(
        build_shape_rows(
            ratios_df, inputs.read("scale_features"), inputs.read("monthly_actuals")
        )
    )
    assert get_monthly_shares(
        blended_df, "N1", "blended_pct_of_6m_normalized"
    ) == pytest.approx(EXPECTED_SIGNATURE, abs=1e-12)


def test_single_product_run_preserves_other_signatures(spark, example_dir, tmp_path):
    outputs = Warehouse(spark, tmp_path / "out")
    all_products_df = signatures.generate_shape_signatures(
        spark, example_dir, outputs.root
    )
    single_product_df = signatures.generate_shape_signatures(
        spark, example_dir, outputs.root, product_id="N2"
    )
    assert_same_rows(
        single_product_df, all_products_df.filter("query_product_id = 'N2'")
    )
    assert_same_rows(outputs.read("product_shape_signatures"), all_products_df)
    assert sorted_tuples(
        outputs.read("match_checks"), "query_product_id", "passed"
    ) == [("N1", False), ("N2", False)]


def test_category_check_distinguishes_partial_from_full_agreement(spark, tmp_path):
    def make_product(id_column, product_id, subcategory):
        return {id_column: product_id, "category": "Shoes", "subcategory": subcategory}

    query_subcategories = {
        "all": "Boots",
        "some": "Boots",
        "none": "Boots",
        "absent": "Boots",
        "null": None,
    }
    catalog_subcategories = {"boot": "Boots", "clog": "Clogs", "blank": None}
    pairs = [
        "all boot",
        "some boot",
        "some clog",
        "none clog",
        "absent ghost",
        "null blank",
    ]
    data_dir = write_input_tables(
        tmp_path,
        new_products=[
            make_product("new_product_id", *entry)
            for entry in query_subcategories.items()
        ],
        product_catalog=[
            make_product("product_id", *entry)
            for entry in catalog_subcategories.items()
        ],
        analog_matches=[make_match(*pair.split(), 0.5) for pair in pairs],
    )
    assert sorted_tuples(
        match_category_check(spark, data_dir), "query_product_id", "passed", "all_agree"
    ) == [
        ("absent", False, False),
        ("all", True, True),
        ("none", False, False),
        ("null", False, False),
        ("some", True, False),
    ]


def test_incremental_refresh_inserts_deletes_and_is_idempotent(spark, tmp_path):
    later_load_time = datetime(2026, 4, 1)
    data_dir = write_input_tables(
        tmp_path / "in",
        monthly_actuals=launch("steady", 2025, 1, [1] * 6)
        + launch("withdrawn", 2025, 1, [1] * 6)
        + launch("withdrawn", 2025, 3, [None], loaded_at=later_load_time)
        + launch("young", 2025, 1, [1] * 5)
        + launch("young", 2025, 6, [1], loaded_at=later_load_time),
        analog_matches=[
            make_match(f"like {item}", item, 0.5)
            for item in ("steady", "withdrawn", "young")
        ],
    )
    first_run_df = signatures.refresh_signatures_incrementally(
        spark, data_dir, tmp_path / "out"
    )
    assert set(sorted_tuples(first_run_df, "query_product_id", "refreshed")) == {
        ("like steady", False),
        ("like young", True),
    }
    assert_same_rows(
        signatures.refresh_signatures_incrementally(spark, data_dir, tmp_path / "out"),
        first_run_df,
    )
