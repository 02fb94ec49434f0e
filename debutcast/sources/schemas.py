"""Explicit schemas for all input tables. Schemas are never inferred from data."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()

# The length of the vectors in ``product_embeddings``.
EMBEDDING_DIMENSIONS = 32

# Target column of the scale model: units sold in an item's first six months.
LABEL = "units_actual_6m_target"

TEXT_FEATURES = (
    "brand",
    "category",
    "subcategory",
    "gender",
    "season",
    "fit",
    "price_tier",
)

_NUMERIC_FEATURES = {
    "msrp": DOUBLE,
    "launch_abs_week": INT,
    "brand_strength": DOUBLE,
    "door_count": INT,
    "ecom_share": DOUBLE,
    "shelf_share": DOUBLE,
    "planned_markdown_depth": DOUBLE,
    "expected_degree_days": INT,
    "category_congestion": INT,
    "planned_marketing_impressions_k": DOUBLE,
    "collab_flag": INT,
    "influencer_flag": INT,
    "eco_materials_flag": INT,
    "color_intensity": DOUBLE,
}
NUMERIC_FEATURES = tuple(_NUMERIC_FEATURES)

_PRODUCT_ATTRIBUTES = {
    "brand": TEXT,
    "title": TEXT,
    "category": TEXT,
    "subcategory": TEXT,
    "gender": TEXT,
    "season": TEXT,
    "fit": TEXT,
    "color": TEXT,
    "material": TEXT,
    "price_tier": TEXT,
    "price_usd": DOUBLE,
}

_CATALOG = {
    "product_id": TEXT,
    "style_code": TEXT,
    "like_cluster": TEXT,
    **_PRODUCT_ATTRIBUTES,
    "description": TEXT,
}
CATALOG_COLUMNS = tuple(_CATALOG)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "product_catalog": _build_schema(**_CATALOG),
    "catalog_edits": _build_schema(
        edit_id=BIGINT,
        edited_at=TIMESTAMP,
        received_at=TIMESTAMP,
        is_delete=BOOLEAN,
        **_CATALOG,
    ),
    "new_products": _build_schema(
        new_product_id=TEXT,
        proposed_style_code=TEXT,
        intended_like_cluster=TEXT,
        **_PRODUCT_ATTRIBUTES,
        feature_1=TEXT,
        feature_2=TEXT,
        core_term_1=TEXT,
        core_term_2=TEXT,
        core_term_3=TEXT,
        description=TEXT,
        analog_constraint_hints=TEXT,
        planned_launch_date=DATE,
    ),
    "product_embeddings": _build_schema(
        product_id=TEXT, embedding=ArrayType(FloatType())
    ),
    "analog_matches": _build_schema(
        query_product_id=TEXT,
        matched_product_id=TEXT,
        match_score=DOUBLE,
        ai_similarity=DOUBLE,
    ),
    "monthly_actuals": _build_schema(
        item_id=TEXT,
        title=TEXT,
        month_start=DATE,
        units_actual_month=BIGINT,
        promo_weeks=BIGINT,
        oos_weeks=BIGINT,
        loaded_at=TIMESTAMP,
    ),
    "period_actuals": _build_schema(
        item_id=TEXT,
        title=TEXT,
        fiscal_period=INT,
        period_start=DATE,
        units_actual_period=BIGINT,
        promo_weeks=BIGINT,
        oos_weeks=BIGINT,
    ),
    "scale_features": _build_schema(
        item_id=TEXT,
        **dict.fromkeys(TEXT_FEATURES, TEXT),
        **_NUMERIC_FEATURES,
        units_actual_6m_target=BIGINT,
    ),
    "monthly_forecasts": _build_schema(
        item_id=TEXT,
        item_type=TEXT,
        title=TEXT,
        month_start=DATE,
        monthly_units_p50=DOUBLE,
    ),
    "period_forecasts": _build_schema(
        item_id=TEXT,
        item_type=TEXT,
        title=TEXT,
        fiscal_period=INT,
        period_start=DATE,
        period_units_p50=DOUBLE,
    ),
    "weekly_door_sales": _build_schema(
        report_id=BIGINT,
        item_id=TEXT,
        door_id=BIGINT,
        week_date=DATE,
        units=BIGINT,
        on_promo=BOOLEAN,
        out_of_stock=BOOLEAN,
        received_at=TIMESTAMP,
    ),
    "csv_records": _build_schema(
        record_id=BIGINT, feed=TEXT, file_name=TEXT, record_no=INT, raw_text=TEXT
    ),
}

# Tables whose first column is treated as a unique key when jobs read them.
UNIQUE_ID_TABLES = ("product_catalog", "new_products", "scale_features")

# For each item-level table, the columns that form its deduplication key together with ``item_id``.
ROW_KEYS = {
    "monthly_actuals": ("month_start", "loaded_at"),
    "period_actuals": ("period_start",),
    "scale_features": (),
    "monthly_forecasts": ("month_start",),
    "period_forecasts": ("period_start",),
    "weekly_door_sales": ("report_id",),
}


def file_schema(table_name: str) -> StructType:
    """Return the schema of a table's source files, which excludes ``loaded_at``."""
    return StructType(
        [field for field in SCHEMAS[table_name] if field.name != "loaded_at"]
    )
