"""Assemble the exposure report from location, coverage and premium data."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perilbook.functions.text import normalize_text
from perilbook.operators import coverage, spine
from perilbook.operators.bloom import split_possible_duplicates
from perilbook.operators.columns import (
    truncate_text,
    apply_contents_fallback,
    fill_missing_flags,
    net_premium,
    personal_terror,
    round_amounts,
)
from perilbook.operators.filters import (
    active_locations,
    filter_booked_entries,
    exclude_products,
    filter_in_force,
    is_in_term,
    is_reported_product,
)
from perilbook.operators.joins import (
    find_skewed_subsets,
    can_broadcast,
    skew_left_join,
    skew_join,
    union_all,
)
from perilbook.operators.ledger import premium_totals
from perilbook.operators.locations import printed_addresses, printed_buildings
from perilbook.operators.ordering import sort_pages, with_pages
from perilbook.operators.policies import (
    numbered_policies,
    with_policy_parties,
    policy_terms,
    with_located_flag,
    with_product,
)
from perilbook.operators.properties import AMOUNT_COLUMNS, get_amount_texts
from perilbook.operators.sieve import Sieve
from perilbook.rules import DEFAULT_RULES, POLICY_LIMIT, Rules
from perilbook.session import run_concurrently
from perilbook.sources import Sources
from perilbook.sources.workspace import materialize

# Output column names. Downstream consumers depend on this exact order and spelling.
REPORT_COLUMNS = (
    "Policy_Number",
    "Insured_Name",
    "Effective_Date",
    "Expiration_Date",
    "Product",
    "Underwriter",
    "Location_Number",
    "location_ID",
    "Street",
    "City",
    "State",
    "Postal_Code",
    "Country_Code",
    "Year_Built",
    "Number_of_Stories",
    "Occupancy_Type",
    "Construction_Type",
    "Construction_Type_Code",
    "Currency",
    "Policy_Limit",
    "Part_of_Limit",
    "Excess",
    "Policy_Deductible",
    "Gross_Policy_Premium",
    "Net_Policy_Premium",
    "Contents",
    "EQ_Limit",
    "EQ_Deductible",
    "WS_Limit",
    "WS Deductible",
    "Flood_Limit",
    "Flood_Deductible",
    "Include_Terror",
    "Include_TRIA",
    "Personal_Terror",
)
STAGING_COLUMNS = tuple(name.replace(" ", "_") for name in REPORT_COLUMNS)

# Computes premium columns from the source tables, with one row per ``policy_key``.
PricingFunction = Callable[[Sources], DataFrame]

_SORT_KEYS = ("policy_key", "location_number", "location_id")
_COVER_COLUMNS = (
    *(
        "policy_id",
        "policy_number",
        "policy_key",
        "located",
        "in_book",
        "attachment_point",
    ),
    *("insured_name", "effective_date", "expiration_date", "product", "underwriter"),
    *(coverage.PART_ID, "definition", "is_defined", "is_not_covered"),
    *("amount", "full_quota_amount", "is_share"),
)


def get_reportable_policies(
    src: Sources, first: date, last: date, rules: Rules
) -> DataFrame:
    """Return policies in force on any day of the period, omitting excluded products."""
    policies = with_product(filter_in_force(numbered_policies(src), first, last), src)
    return exclude_products(policies, rules.excluded_products).drop("product")


def premium_block(
    src: Sources, asof: date, rules: Rules, earlier: date | None = None
) -> DataFrame:
    """Compute gross premium, deductions and net premium per policy number, as booked by ``asof``.

    If ``earlier`` is given, its ``premium_totals`` are computed in the same ledger scan.
    """
    ledger = filter_booked_entries(src.ledger, asof, rules.ledger_source)
    return net_premium(premium_totals(ledger, earlier))


def stored_cover(src: Sources, numbers: DataFrame | None = None) -> DataFrame:
    """Join policies to their parties and limits, optionally restricted to the given ``numbers``.

    Policy details, quota shares, flags, deductibles and flood eligibility all derive from the
    limits, so the join runs once and the result is materialized for reuse.
    """
    finance_policies = src.v_bus.withColumns(
        {"policy_key": normalize_text("policy_number"), "in_book": F.lit(True)}
    )
    is_in_book = F.bool_or("in_book").alias("in_book")
    if numbers is None:
        key_flags = finance_policies.groupBy("policy_key").agg(is_in_book)
        policies = skew_join(policy_terms(src), key_flags, "policy_key", "left")
    else:
        all_keys = union_all(
            [finance_policies, numbers.selectExpr("policy_key", "true AS wanted")]
        )
        key_flags = all_keys.groupBy("policy_key").agg(
            is_in_book, F.bool_or("wanted").alias("wanted")
        )
        policies = skew_join(
            numbered_policies(src), key_flags.where("wanted"), "policy_key"
        )
    limits = coverage.with_limits(
        with_policy_parties(with_located_flag(policies, src), src), src
    )
    return materialize(limits.select(*_COVER_COLUMNS))


def select_spine_policies(cover: DataFrame) -> DataFrame:
    """Aggregate the output of ``stored_cover`` into the policy rows for ``build_location_rows``."""
    flood_eligible = F.bool_or(F.col("in_book") & F.col("is_defined")).alias(
        "flood_eligible"
    )
    return cover.groupBy(
        spine.policy_id_if_located(), "policy_number", "policy_key"
    ).agg(flood_eligible)


def number_blocks(
    cover: DataFrame, detailed: Column, premiums: DataFrame, src: Sources
) -> DataFrame:
    """Join all data keyed by policy number, returning every combination of matching rows.

    ``detailed`` selects the policies in ``cover`` whose details are included. The inputs are
    co-partitioned by ``policy_key``. Quota shares and details can each have many rows per key;
    when skewed, they are joined last, using a join that can split partitions on both sides.
    """
    cover = cover.where(F.col("policy_key").isNotNull())
    detailed &= F.col("located") & (F.col("definition") == POLICY_LIMIT)
    coverage_parts = (
        cover.where(F.col(coverage.PART_ID).isNotNull())
        .groupBy(coverage.PART_ID, "policy_key")
        .agg(F.bool_or("is_defined").alias("has_defined_limit"))
    )
    deductibles = coverage.get_applicable_deductibles(
        coverage.get_covered_deductibles(src, coverage_parts)
    )
    policy_attributes = coverage.aggregate_flag_combinations(
        union_all([cover, deductibles]),
        F.col("located"),
        F.bool_or("is_share").alias("has_share"),
        F.bool_or(detailed).alias("has_details"),
        *[F.max(name).alias(name) for name in coverage.DEDUCTIBLE_LABELS],
    ).join(premiums, "policy_key", "left")
    conditions = {"has_share": F.col("is_share"), "has_details": detailed}
    limits = {flag: cover.where(condition) for flag, condition in conditions.items()}
    builders = {
        "has_share": coverage.quota_share,
        "has_details": coverage.distinct_details,
    }
    skewed_flags = find_skewed_subsets(cover, conditions, "policy_key")
    for flag in sorted(builders.keys() - skewed_flags):
        subset_df = builders[flag](limits[flag].repartition("policy_key"))
        policy_attributes = policy_attributes.join(subset_df, "policy_key", "left")
    for flag in sorted(skewed_flags):
        policy_attributes = skew_left_join(
            policy_attributes, builders[flag](limits[flag]), "policy_key", F.col(flag)
        )
    return policy_attributes.drop(*builders)


def assemble_exposure(
    locations: DataFrame, numbers: DataFrame, rules: Rules
) -> DataFrame:
    """Left join the location spine to the output of ``number_blocks`` and set the three flags."""
    joined_df = skew_left_join(
        locations, numbers, "policy_key", F.col("policy_key").isNotNull()
    )
    flagged_df = fill_missing_flags(joined_df, list(coverage.FLAG_COLUMNS))
    return personal_terror(flagged_df, rules.personal_terror_prefixes)


def build_unrounded_rows(
    src: Sources,
    first: date,
    last: date,
    pricing_fn: PricingFunction,
    rules: Rules,
    paged: bool = False,
) -> DataFrame:
    """Build the report rows for ``first`` through ``last``, before ``finalize_report_amounts``.

    Only the policy numbers of reportable policies are joined. Locations of an expired policy that
    shares such a number are included too. Set ``paged`` if ``sort_report`` will be applied.
    """
    reportable_policies = get_reportable_policies(src, first, last, rules)
    is_reportable = is_in_term(first, last) & is_reported_product(
        rules.excluded_products
    )
    get_prefilter = cache(partial(Sieve.of, src, reportable_policies, first))
    # If the limits can be broadcast, there is no benefit in waiting for the Bloom filters.
    coverage_src = (
        src if can_broadcast(src.policy_limit) else get_prefilter().cover(src)
    )
    cover, (filtered_src, details, premiums) = run_concurrently(
        reportable_policies.sparkSession,
        partial(stored_cover, coverage_src, reportable_policies),
        lambda: _prefilter_inputs(src, get_prefilter(), pricing_fn, rules),
    )

    def build_locations() -> DataFrame:
        location_rows = active_locations(
            spine.build_location_rows(select_spine_policies(cover), filtered_src), first
        )
        location_rows = (
            with_pages(location_rows, _SORT_KEYS) if paged else location_rows
        )
        return mask_ineligible_flood_limit(
            spine.build_location_spine(location_rows, details)
        )

    build_policy_attributes = partial(
        number_blocks, cover, is_reportable, premiums, coverage_src
    )
    locations, policy_attributes = run_concurrently(
        reportable_policies.sparkSession, build_locations, build_policy_attributes
    )
    return assemble_exposure(locations, policy_attributes, rules).where(is_reportable)


def build_exposure_rows(
    src: Sources,
    first: date,
    last: date,
    pricing_fn: PricingFunction,
    rules: Rules,
    paged: bool = False,
) -> DataFrame:
    """Build the final report rows for ``first`` through ``last``, priced with ``pricing_fn``."""
    return finalize_report_amounts(
        build_unrounded_rows(src, first, last, pricing_fn, rules, paged), rules
    )


def report_rows(
    src: Sources,
    asof: date,
    rules: Rules,
    ordered: bool = False,
    joined: DataFrame | None = None,
) -> DataFrame:
    """Build the 35-column report for a single date.

    To avoid rereading the sources, pass the output of ``build_exposure_rows`` for a longer period
    as ``joined``. It must be priced as of ``asof``, and paged if ``ordered`` is set.
    """
    if joined is None:
        pricing_fn = partial(premium_block, asof=asof, rules=rules)
        exposure_df = build_exposure_rows(
            src.open(), asof, asof, pricing_fn, rules, paged=ordered
        )
    else:
        exposure_df = active_locations(filter_in_force(joined, asof), asof)
    return apply_report_layout(
        sort_report(exposure_df) if ordered else exposure_df, rules.currency
    )


def build_report_snapshots(
    src: Sources, earlier: date, asof: date, rules: Rules
) -> tuple[DataFrame, DataFrame]:
    """Build the reports for ``earlier`` and ``asof`` from a single materialized join.

    Only the premiums, the terms in force and the removed locations depend on the date.
    """
    pricing_fn = partial(premium_block, asof=asof, rules=rules, earlier=earlier)
    exposure_df = materialize(
        build_exposure_rows(src.open(), earlier, asof, pricing_fn, rules)
    )
    earlier_totals = {
        name: F.col(f"earlier_{name}") for name in ("gross_policy_premium", "add_ded")
    }
    return (
        report_rows(
            src,
            earlier,
            rules,
            joined=net_premium(exposure_df.withColumns(earlier_totals)),
        ),
        report_rows(src, asof, rules, joined=exposure_df),
    )


def build_report_from_staging(
    staging_df: DataFrame, asof: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the unsorted report from a staging table created for the same date."""
    renamed_df = staging_df.select(
        *[F.col(name).alias(name.lower()) for name in STAGING_COLUMNS]
    )
    reportable_df = exclude_products(
        filter_in_force(renamed_df, asof), rules.excluded_products
    )
    formatted_df = truncate_text(
        finalize_report_amounts(reportable_df, rules),
        "occupancy_type",
        rules.occupancy_width,
    )
    return apply_report_layout(merge_peril_rows(formatted_df), rules.currency)


def mask_ineligible_flood_limit(df: DataFrame) -> DataFrame:
    """Set ``flood_limit`` to null for locations whose policy is not flood eligible."""
    return df.withColumn(
        "flood_limit", F.when(F.col("flood_eligible"), F.col("flood_limit"))
    )


def finalize_report_amounts(df: DataFrame, rules: Rules) -> DataFrame:
    """Round location amounts and deductibles to whole units, then apply the contents fallback."""
    rounded_df = round_amounts(
        df, [*AMOUNT_COLUMNS, *coverage.DEDUCTIBLE_LABELS], rules.strict
    )
    return apply_contents_fallback(rounded_df, rules.fallback_product)


def merge_peril_rows(
    df: DataFrame,
    peril_cols: Sequence[str] = ("eq_limit", "eq_deductible", "flood_limit"),
) -> DataFrame:
    """Merge rows that differ only in their peril amounts, keeping the maximum of each amount.

    The rows are wide and duplicates are rare, so the input is materialized and only rows with a
    possibly duplicated hash are shuffled.
    """
    group_keys = [column for column in df.columns if column not in peril_cols]
    hashed_df = materialize(df.withColumn("_hash", F.xxhash64(*group_keys)))
    unique_df, possible_duplicates = split_possible_duplicates(hashed_df, "_hash")
    merged_df = possible_duplicates.groupBy(*group_keys).agg(
        *[F.max(peril).alias(peril) for peril in peril_cols]
    )
    return union_all([unique_df, merged_df]).select(*df.columns)


def apply_report_layout(
    df: DataFrame,
    currency: str = DEFAULT_RULES.currency,
    output_cols: Sequence[str] = REPORT_COLUMNS,
) -> DataFrame:
    """Add the currency, then rename and order the columns to match the report schema."""
    return df.withColumn("currency", F.lit(currency)).selectExpr(
        *[f"{name.replace(' ', '_').lower()} AS `{name}`" for name in output_cols]
    )


def sort_report(paged: DataFrame) -> DataFrame:
    """Sort by normalized policy number, location number and location ID, with nulls first.

    Pages are ranges over all three keys, so a policy with many locations is split across tasks.
    """
    return sort_pages(paged, _SORT_KEYS)


def _prefilter_inputs(
    src: Sources, prefilter: Sieve, pricing_fn: PricingFunction, rules: Rules
) -> tuple[Sources, list[spine.LocationDetails], DataFrame]:
    """Return sources, location details and premiums without most rows of unreported policy numbers."""
    filtered_src = prefilter.schedule(src)
    parts = [
        part.sifted(prefilter.locations) for part in spine.split_skewed_locations(src)
    ]
    return (
        filtered_src,
        [_build_report_details(part, rules) for part in parts],
        pricing_fn(filtered_src),
    )


def _build_report_details(part: spine.Part, rules: Rules) -> spine.LocationDetails:
    views = [
        partial(printed_buildings, occupancy_width=rules.occupancy_width),
        printed_addresses,
    ]
    amounts = get_amount_texts(part.src, *AMOUNT_COLUMNS, strict=rules.strict)
    return spine.prepare_location_details(part, views, amounts)
