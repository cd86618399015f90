"""Policy system and ledger constants, and configurable business rules for the report.

Labels are defined in the normalized form used for comparison (lowercase, no trailing spaces).
"""

from dataclasses import dataclass

# The ledger feed that finance reports from, and its two entry types that make up net premium.
LEDGER_SOURCE = "bus"
PREMIUM = "premium"
DEDUCTION = "add_ded"

# Location properties that hold amounts.
VALUE_AT_RISK = "value at risk"
EARTHQUAKE_LIMIT = "earthquake limit (per location)"
WINDSTORM_LIMIT = "windstorm limit (per location)"
FLOOD_LIMIT = "flood limit (per location)"
AMOUNT_PROPERTIES = (VALUE_AT_RISK, EARTHQUAKE_LIMIT, WINDSTORM_LIMIT, FLOOD_LIMIT)

# Limit definitions, and the display names of the two terrorism coverages.
POLICY_LIMIT = "policy limit"
FLOOD = "flood"
TRIA = "tria"
TERRORISM = "terrorism"
COVER_NAMES = {TRIA: "TRIA", TERRORISM: "Terrorism"}

# Maps each deductible column of the report to its source deductible descriptions.
DEDUCTIBLE_LABELS = {
    "policy_deductible": ("policy deductible",),
    "eq_deductible": ("earthquake", "california earthquake"),
    "ws_deductible": ("windstorm", "florida windstorm"),
    "flood_deductible": ("flood",),
}

# Building class codes. CUSTOM_CLASS means that the class is given as free text.
CUSTOM_CLASS = 100
OCCUPANCY_CLASSES = {
    1: "Single Family Home",
    2: "Co-Op/Condo",
    3: "Museum",
    4: "Exhibition Space",
    5: "Fine Arts Storage",
    6: "Warehouse",
    7: "Gallery",
    8: "Office",
    9: "Retail",
    10: "Wholesale",
}
CONSTRUCTION_CLASSES = {
    1: "Frame",
    2: "Joisted Masonry",
    3: "Noncombustible",
    4: "Masonry Noncombustible",
    5: "Modified Fire Resistive",
    6: "Fire Resistive",
}

# Earlier construction years are treated as data entry errors.
EARLIEST_YEAR_BUILT = 1000


@dataclass(frozen=True)
class Rules:
    """Configuration options for the exposure report.

    Attributes:
        currency: the currency code written to every row; amounts are never converted.
        ledger_source: the ledger feed whose entries count as premium.
        excluded_products: products excluded from the report.
        fallback_product: the product whose missing contents default to the policy limit.
        personal_terror_prefixes: policy number prefixes that indicate personal terrorism coverage.
        occupancy_width: the maximum length of the occupancy column, in characters.
        strict: fail on an amount string that is not a plain number, instead of returning null.
    """

    currency: str = "USD"
    ledger_source: str = LEDGER_SOURCE
    excluded_products: tuple[str, ...] = ("specie",)
    fallback_product: str = "jewelers block"
    personal_terror_prefixes: tuple[str, ...] = ("BFAJ", "BFPC", "BJBP", "BAPS")
    occupancy_width: int = 30
    strict: bool = False


DEFAULT_RULES = Rules()
