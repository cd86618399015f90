"""Schemas of the twelve extract tables and the sixteen relations derived from them."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

Schema = Mapping[str, DataType]

ID = LongType()
INT = IntegerType()
TEXT = StringType()
TIME = TimestampNTZType()
AMOUNT = DecimalType(19, 4)

TABLES: Mapping[str, Schema] = {
    "insurance_policy": {
        "policy_id": ID,
        "policy_number": TEXT,
        "effective_date": TIME,
        "expiration_date": TIME,
        "attachment_point": AMOUNT,
        "division_id": ID,
        "underwriter_id": ID,
    },
    "policy_risk_location": {
        "policy_risk_location_id": ID,
        "policy_id": ID,
        "sequence": INT,
        "removed_from_policy_date": TIME,
    },
    "postal_address": {
        "parent_id": ID,
        "street": TEXT,
        "suite": TEXT,
        "city": TEXT,
        "state_abbreviation": TEXT,
        "postal_code": TEXT,
        "country_code": TEXT,
    },
    "policy_risk_location_building": {
        "policy_risk_location_id": ID,
        "year_built": INT,
        "number_of_stories": INT,
        "description": TEXT,
        "construction_class_type_id": INT,
        "construction_class_custom_description": TEXT,
        "occupancy_class_type_id": INT,
        "occupancy_class_custom_description": TEXT,
    },
    "custom_property": {
        "instance_id": ID,
        "custom_property_definition_id": ID,
        "property_value": TEXT,
    },
    "policy_coverage_part": {"policy_coverage_part_id": ID, "policy_id": ID},
    "policy_limit": {
        "policy_coverage_part_id": ID,
        "limit_definition_id": ID,
        "description": TEXT,
        "amount": AMOUNT,
        "full_quota_amount": AMOUNT,
        "is_not_covered": BooleanType(),
    },
    "policy_deductible_sir": {
        "policy_coverage_part_id": ID,
        "description": TEXT,
        "amount": AMOUNT,
    },
    "policy_insured": {"policy_insured_id": ID, "policy_id": ID, "name": TEXT},
    "fact_prem": {
        "pol_num": TEXT,
        "amt": AMOUNT,
        "d_book": TIME,
        "data_source": TEXT,
        "amt_type": TEXT,
        "d_load": TIME,
    },
    "v_bus": {"policy_number": TEXT},
    "code_list": {
        "code_id": ID,
        "list_name": TEXT,
        "label": TEXT,
        "first_name": TEXT,
        "last_name": TEXT,
    },
}

# Tables delivered by finance; all others come from the policy system.
FINANCE_TABLES = ("fact_prem", "v_bus")

# Source table and columns of each relation. The four lookups are code_list filtered by list_name.
RELATIONS: Mapping[str, tuple[str, tuple[str, ...]]] = {
    "policy": ("insurance_policy", tuple(TABLES["insurance_policy"])),
    "address": ("postal_address", tuple(TABLES["postal_address"])),
    **{
        table: (table, tuple(TABLES[table]))
        for table in (
            "policy_risk_location",
            "policy_risk_location_building",
            "custom_property",
            "policy_coverage_part",
            "policy_limit",
            "policy_deductible_sir",
            "v_bus",
        )
    },
    "policy_insured": ("policy_insured", ("policy_insured_id", "policy_id")),
    "policy_named_insured": ("policy_insured", ("policy_insured_id", "name")),
    "fact_prem": ("fact_prem", ("pol_num", "amt", "d_book", "data_source", "amt_type")),
    "division": ("code_list", ("code_id", "label")),
    "limit_definition": ("code_list", ("code_id", "label")),
    "custom_property_definition": ("code_list", ("code_id", "label")),
    "underwriting_employee": ("code_list", ("code_id", "first_name", "last_name")),
}

# The location join key of each relation that has one.
LOCATION_KEYS = {
    "policy_risk_location": "policy_risk_location_id",
    "policy_risk_location_building": "policy_risk_location_id",
    "address": "parent_id",
    "custom_property": "instance_id",
}
LOCATION_DETAILS = tuple(LOCATION_KEYS)[1:]

# Optional ledger partition column: the first day of the month of ``d_book``.
BOOKING_MONTH = "booking_month"

_INTEGER_TYPES = [ByteType(), ShortType(), INT, ID]


class SourceError(ValueError):
    """Raised when an input is missing or does not match its declared schema."""


def get_struct_type(table: str) -> StructType:
    """Return a table's declared schema as a ``StructType`` for Spark readers."""
    return StructType(
        [StructField(name, dtype) for name, dtype in TABLES[table].items()]
    )


def get_relation_schema(relation: str) -> Schema:
    """Return the declared schema of one of the sixteen relations."""
    table, columns = RELATIONS[relation]
    return {column: TABLES[table][column] for column in columns}


def conform_to_schema(df: DataFrame, name: str, schema: Schema) -> DataFrame:
    """Select and cast the declared columns, or raise listing every missing or mistyped one."""
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    errors = []
    for column, expected in schema.items():
        if column not in actual_types:
            errors.append(f"column {column} is missing")
        elif not _can_upcast(actual_types[column], expected):
            errors.append(
                f"column {column} is {actual_types[column].simpleString()}, not {expected.simpleString()}"
            )
    if errors:
        raise SourceError(f"table {name}: {'; '.join(errors)}")
    return df.selectExpr(
        *[
            f"CAST({column} AS {dtype.simpleString()}) AS {column}"
            for column, dtype in schema.items()
        ]
    )


def _can_upcast(actual: DataType, expected: DataType) -> bool:
    """Return whether ``actual`` can be losslessly widened to ``expected``."""
    if isinstance(actual, DecimalType) and isinstance(expected, DecimalType):
        integer_digits_fit = (
            actual.precision - actual.scale <= expected.precision - expected.scale
        )
        return integer_digits_fit and actual.scale <= expected.scale
    if actual in _INTEGER_TYPES and expected in _INTEGER_TYPES:
        return _INTEGER_TYPES.index(actual) <= _INTEGER_TYPES.index(expected)
    return actual == expected or (actual, expected) == (TimestampType(), TIME)
