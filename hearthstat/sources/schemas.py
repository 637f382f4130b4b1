"""Schema definitions for all input tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
TIME = TimestampType()
DOUBLES = ArrayType(DoubleType())


def _optional_fields(data_type: DataType, names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names.split()]


def _required_fields(data_type: DataType, names: str) -> list[StructField]:
    return [StructField(name, data_type, nullable=False) for name in names.split()]


def _table(*field_groups: list[StructField]) -> StructType:
    return StructType([field for group in field_groups for field in group])


def _module_schema(*field_groups: list[StructField]) -> StructType:
    """Build a questionnaire module schema. `row_id` is unique and reflects arrival order."""
    return _table(
        _required_fields(LONG, "row_id"),
        _required_fields(INT, "wave"),
        _required_fields(TEXT, "hh"),
        *field_groups,
    )


MODULES = {
    "cover": _module_schema(
        _optional_fields(TEXT, "hh_old"),
        _optional_fields(INT, "region urban district_code"),
        _optional_fields(TEXT, "county subcounty parish"),
        _optional_fields(INT, "visit_year visit_month"),
        _optional_fields(TIME, "recorded_at"),
        _optional_fields(TEXT, "remarks"),
    ),
    "person_records": _module_schema(
        _required_fields(TEXT, "form"),
        _optional_fields(TEXT, "pid"),
        _optional_fields(
            INT, "sex hh_member age father_educ father_ocup ethnic bednet"
        ),
        _optional_fields(INT, "writeread classeduc illyes"),
        _optional_fields(
            DOUBLE, "illdays ill_stop_activity months1 weeks1 cash1 inkind1"
        ),
        _optional_fields(TEXT, "period1"),
        _optional_fields(DOUBLE, "months2 weeks2 cash2 inkind2"),
        _optional_fields(TEXT, "period2"),
    ),
    "consumption": _module_schema(
        _required_fields(TEXT, "basket"),
        _optional_fields(INT, "code unit"),
        _optional_fields(DOUBLE, "purch_quant purch_value away_quant away_value"),
        _optional_fields(
            DOUBLE, "own_quant own_value gift_quant gift_value market_price"
        ),
        _optional_fields(TIME, "recorded_at"),
    ),
    "hh_records": _module_schema(
        _required_fields(TEXT, "form"),
        _optional_fields(INT, "code"),
        _optional_fields(DOUBLE, "months revenue"),
        _optional_fields(DOUBLES, "costs"),
        _optional_fields(DOUBLE, "amount1 amount2"),
        _optional_fields(TEXT, "item"),
        _optional_fields(DOUBLE, "asset_value farm_capital rent_tools_cost"),
        _optional_fields(
            DOUBLE, "month_sales month_c meat_sold milk_sold egg_sold fee"
        ),
    ),
    "parcels": _module_schema(
        _optional_fields(LONG, "parcel"),
        _required_fields(BooleanType(), "owned"),
        _optional_fields(DOUBLE, "size_gps size_reported sell_value rent_1year"),
        _optional_fields(INT, "distance tenure acquired usage_a usage_b"),
        _optional_fields(INT, "quality water_source topography certificate"),
        _optional_fields(DOUBLE, "rent_received rent_paid"),
    ),
    "plot_inputs": _module_schema(
        _required_fields(INT, "season"),
        _optional_fields(LONG, "plot"),
        _optional_fields(
            DOUBLE, "org_used org_bought org_paid chem_used chem_bought chem_paid"
        ),
        _optional_fields(DOUBLE, "pest_used pest_bought pest_paid"),
        _optional_fields(DOUBLES, "family_days"),
        _optional_fields(DOUBLE, "hired_men hired_women hired_children labor_payment"),
    ),
    "planting": _module_schema(
        _required_fields(INT, "season"),
        _optional_fields(LONG, "plot"),
        _optional_fields(TEXT, "crop"),
        _optional_fields(INT, "crop_code"),
        _optional_fields(DOUBLE, "total_area share_pct sowing_cost"),
    ),
    "harvest": _module_schema(
        _required_fields(INT, "season"),
        _optional_fields(LONG, "plot"),
        _optional_fields(TEXT, "crop"),
        _optional_fields(INT, "crop_code unit"),
        _optional_fields(
            DOUBLE, "tokg total sell gift cons food_prod animal sowing store"
        ),
        _optional_fields(DOUBLE, "value_sells trans_cost"),
        _optional_fields(TIME, "recorded_at"),
    ),
    "herds": _module_schema(
        _required_fields(TEXT, "size_class"),
        _optional_fields(TEXT, "species"),
        _optional_fields(DOUBLE, "head bought bought_value sold sold_value"),
    ),
}

# Schemas for delivered files. A cover sheet may include a district name, and a `farm_cover` sheet
# maps the farm questionnaire's household ID to the cover sheet's.
DELIVERY_SCHEMAS = MODULES | {
    "cover": _table([*MODULES["cover"]], _optional_fields(TEXT, "district_name")),
    "farm_cover": _module_schema(_optional_fields(TEXT, "alt_id")),
}

SCHEMAS = MODULES | {
    # Manually maintained, fixed-size code lists, identified by `kind`.
    "codebook": _table(
        _required_fields(LONG, "row_id"),
        _required_fields(TEXT, "kind"),
        _optional_fields(INT, "code"),
        _optional_fields(TEXT, "term maps_to"),
        _optional_fields(DOUBLE, "amount"),
    ),
    # Raw files as delivered by the field teams; `file_id` reflects arrival order.
    "raw_files": _table(
        _required_fields(LONG, "file_id"),
        _required_fields(INT, "wave"),
        _required_fields(TEXT, "file_path file_format"),
        _required_fields(BinaryType(), "payload"),
    ),
    # The full questionnaire for an additional sample, one file per field team, wave and section.
    "module_files": _table(
        _required_fields(LONG, "file_id"),
        _required_fields(INT, "wave"),
        _required_fields(TEXT, "module section file_path file_format"),
        _required_fields(BinaryType(), "payload"),
    ),
    # Manually maintained data dictionary mapping each section's fields to variables or constants.
    "module_layouts": _table(
        _required_fields(LONG, "row_id"),
        _required_fields(INT, "wave"),
        _required_fields(TEXT, "section field read_as"),
        _optional_fields(TEXT, "variable constant"),
    ),
    # A separate sample, delivered as precomputed annual amounts in constant dollars.
    "companion_panel": _table(
        _required_fields(LONG, "row_id hh"),
        _required_fields(INT, "wave"),
        _optional_fields(
            INT, "region district_code urban sex age familysize writeread classeduc"
        ),
        _optional_fields(DOUBLE, "ctotal inctotal wtotal cfood cnodur"),
        _optional_fields(DOUBLE, "crop_revenue bs_profit profit_lvstk wage_total"),
        _optional_fields(
            DOUBLE, "asset_value land_value_hat wealth_lvstk farm_capital"
        ),
    ),
}


def amount_columns(table: str) -> list[str]:
    """Return the names of a table's double-typed columns."""
    return [field.name for field in SCHEMAS[table] if field.dataType == DOUBLE]
