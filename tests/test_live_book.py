"""Tests that jobs on live locations Bloom-filter the detail tables before shuffling them."""

from collections import Counter

import pytest

from perilbook.catalog import JOBS
from perilbook.operators.bloom import WORDS_CONFIG_KEY
from perilbook.specifications import STATEMENT_DATE, specification
from tests.compare import assert_matches_sql, query
from tests.plans import get_executed_steps

DETAIL_TABLES = {
    "postal_address": "parent_id",
    "policy_risk_location_building": "policy_risk_location_id",
    "custom_property": "instance_id",
}
LIVE_IDS_SQL = f"""
    SELECT policy_risk_location_id
    FROM policy_risk_location JOIN insurance_policy USING (policy_id)
    WHERE DATE '{STATEMENT_DATE}' BETWEEN effective_date::DATE AND expiration_date::DATE
      AND coalesce(removed_from_policy_date > TIMESTAMP '{STATEMENT_DATE}', true)
"""


@pytest.mark.parametrize(
    "name", ["peril_accumulation", "building_class_cube", "location_data_completeness"]
)
def test_shuffles_only_live_rows_and_builds_each_bloom_filter_once(
    spark, sample_book, settings, name
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    result = JOBS[name](spark, sample_book)
    assert_matches_sql(result, sample_book, specification(name))
    steps = get_executed_steps(result)

    live_by_exchange = Counter()
    for table, join_key in DETAIL_TABLES.items():
        count_sql = (
            f"SELECT count_if({join_key} IN ({LIVE_IDS_SQL})), count(*) FROM {table}"
        )
        ((live_count, total_count),) = query(sample_book, count_sql)
        assert live_count < total_count / 3
        for scan in [step for step in steps if f"{table}.parquet" in step.text]:
            live_by_exchange[
                next(step for step in scan.consumers if step.name == "Exchange")
            ] += live_count
    assert len(live_by_exchange) >= 2
    assert all(
        step.metric("shuffleRecordsWritten") < 1.05 * live_count
        for step, live_count in live_by_exchange.items()
    )

    broadcasts = [step.node for step in steps if step.name == "BroadcastExchange"]
    filter_ids = {
        node.id() for node in broadcasts if "_word" in list(node.schema().fieldNames())
    }
    assert len(filter_ids) == 2


@pytest.mark.parametrize("name", ["peril_accumulation", "shared_address_clash"])
def test_nearly_saturated_bloom_filter_does_not_change_results(
    spark, messy_book, settings, name
):
    settings({WORDS_CONFIG_KEY: "3"})
    assert (
        assert_matches_sql(
            JOBS[name](spark, messy_book), messy_book, specification(name)
        )
        > 0
    )
