"""Models are judged on held-out rows, and on small made-up books whose truth is known."""

import random
from collections import Counter
from decimal import Decimal
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from perilbook import SourceError
from perilbook.models.anomalies import booking_anomaly_scores
from perilbook.models.imputation import (
    construction_class_imputation,
    contents_imputation,
    custom_occupancy_coding,
)
from perilbook.models.pricing import premium_model, renewal_propensity
from perilbook.models.segments import location_segments
from perilbook.models.tariff import DIMENSIONS, rating_relativities
from perilbook.specifications import specification
from tests.books import CODES, generate_messy_tables, write_book
from tests.compare import assert_matches_sql, assert_same_rows, query, rows

PREDICTIONS = {
    premium_model: ("predicted_premium", 1e-30, 1e30),
    contents_imputation: ("predicted_contents", 1e-30, 1e30),
    construction_class_imputation: ("predicted_code", 1, 6),
    custom_occupancy_coding: ("predicted_code", 1, 10),
    renewal_propensity: ("probability", 0, 1),
}


def split_train_test(result) -> tuple[pd.DataFrame, pd.DataFrame]:
    frame = result.toPandas()
    assert (frame.role == "test").sum() >= 200
    return frame[frame.role == "train"], frame[frame.role == "test"]


@pytest.mark.parametrize("job", PREDICTIONS, ids=lambda job: job.__name__)
def test_every_row_of_a_messy_book_gets_its_role_and_a_prediction(
    spark, messy_book, job
):
    column, least, most = PREDICTIONS[job]
    result = job(spark, messy_book)
    assert_matches_sql(
        result.drop(column), messy_book, specification(f"{job.__name__}_examples")
    )
    assert all(least <= value <= most for (value,) in rows(result.select(column)))


@pytest.mark.parametrize(
    ("job", "amount", "bound"),
    [(premium_model, "premium", 0.5), (contents_imputation, "contents", 0.65)],
)
def test_amount_models_beat_the_mean(spark, sample_book, tmp_path, job, amount, bound):
    train, test = split_train_test(job(spark, sample_book, output_dir=tmp_path))
    truth = np.log(test[amount].astype(float))
    error = np.linalg.norm(truth - np.log(test[f"predicted_{amount}"]))
    assert error < bound * np.linalg.norm(
        truth - np.log(train[amount].astype(float)).mean()
    )
    assert PipelineModel.load(str(tmp_path / job.__name__)).stages[-1].numFeatures > 0


@pytest.mark.parametrize(
    ("job", "known", "accuracy"),
    [
        (construction_class_imputation, "known_code", 0.55),
        (custom_occupancy_coding, "occupancy_code", 0.84),
    ],
)
def test_class_models_are_mostly_right(
    spark, sample_book, tmp_path, job, known, accuracy
):
    _, test = split_train_test(job(spark, sample_book, output_dir=tmp_path))
    assert (test[known] == test.predicted_code).mean() > accuracy
    counts = spark.read.parquet(str(tmp_path / job.__name__))
    assert len(counts.drop("token").columns) == PREDICTIONS[job][2]


def test_the_rarest_word_of_a_large_vocabulary_is_learned(spark, tmp_path):
    wordings = [" ".join(f"w{n}x{k}" for k in range(500)) for n in range(300)] * 2
    buildings = [
        (5 * n + 1, None, None, x, None, None, 9, None) for n, x in enumerate(wordings)
    ]
    buildings += [(2, None, None, "orrery", None, None, 3, None)]
    buildings += [(3, None, None, None, None, None, 100, "orrery, orrery, orrery")]
    book = write_book(tmp_path, {"policy_risk_location_building": buildings})
    coded = custom_occupancy_coding(spark, book, tmp_path)
    assert rows(coded.where("role = 'score'").select("predicted_code")) == [(3,)]
    assert (
        spark.read.parquet(str(tmp_path / "custom_occupancy_coding")).count()
        == 300 * 999 + 2
    )


def test_every_length_of_term_has_a_feature_of_its_own(spark, tmp_path):
    # Every two-month term is renewed under its number, and no nine-month term is.
    policies = []
    for n in range(1, 41):
        end = "2020-03-01" if n % 2 else "2020-10-01"
        policies.append((n, f"A-{n}", "2020-01-01", end, 0, 1, 1))
        policies += [(100 + n, f"A-{n}", end, "2030-01-01", 0, 1, 1)] * (n % 2)
    names = [(row[0], row[0], f"Client {row[1]}") for row in policies]
    tables = {"code_list": CODES, "insurance_policy": policies, "policy_insured": names}
    scored = renewal_propensity(spark, write_book(tmp_path, tables))
    chance = dict(rows(scored.select("policy_id", "probability")))
    assert chance[5] > 0.9 > 0.1 > chance[10]


def test_renewed_policies_outscore_lapsed_ones(spark, sample_book):
    _, test = split_train_test(renewal_propensity(spark, sample_book))
    renewed = test.renewed.astype(bool)
    scores = test.probability.to_numpy()
    assert (scores[renewed][:, None] > scores[~renewed]).mean() > 0.68


@pytest.mark.parametrize("job", list(PREDICTIONS)[:4], ids=lambda job: job.__name__)
def test_held_out_labels_do_not_reach_the_model(spark, messy_book, tmp_path, job):
    def held_out(row_id: int | None) -> bool:
        return row_id is not None and row_id % 5 == 0

    tables = dict(generate_messy_tables(seed=1))
    holders = Counter(
        (row[1] or "").rstrip(" ").lower() for row in tables["insurance_policy"]
    )
    tables["fact_prem"] = tables["fact_prem"] + [
        (number, 777777, "2020-01-01", "bus", "premium", None)
        for policy, number, *_ in tables["insurance_policy"]
        if held_out(policy) and number and holders[number.rstrip(" ").lower()] == 1
    ]
    tables["custom_property"] = [
        (*row[:2], "12345") if held_out(row[0]) else row
        for row in tables["custom_property"]
    ]
    changed_code = {construction_class_imputation: 4, custom_occupancy_coding: 6}.get(
        job
    )
    tables["policy_risk_location_building"] = [
        tuple(
            3 if held_out(row[0]) and index == changed_code and value == 1 else value
            for index, value in enumerate(row)
        )
        for row in tables["policy_risk_location_building"]
    ]

    before = rows(job(spark, messy_book))
    after = rows(job(spark, write_book(tmp_path, tables)))
    assert {row[:-1] for row in before} != {row[:-1] for row in after}
    assert_same_rows(
        [(row[0], row[-1]) for row in after], [(row[0], row[-1]) for row in before]
    )


def test_occupancy_depends_on_wording_alone_even_with_classes_missing(spark, tmp_path):
    buildings = [
        (1, None, None, "Corner shop", None, None, 9, None),
        (2, None, None, "Small shop", None, None, 9, None),
        (3, None, None, "City museum", None, None, 3, None),
        (4, None, None, "shop", None, None, 100, "🔒 Private MUSEUM "),
        (5, None, None, "Small shop", None, None, 1, None),
        (6, None, None, None, None, None, 100, "???"),
        (
            7,
            None,
            None,
            None,
            None,
            None,
            100,
            "guarded, alarmed, by appointment only: a shop",
        ),
    ]
    book = write_book(tmp_path, {"policy_risk_location_building": buildings})
    coded = custom_occupancy_coding(spark, book, tmp_path).select(
        "location_id", "predicted_code"
    )
    assert dict(rows(coded)) == {1: 9, 2: 9, 3: 3, 4: 3, 5: 9, 6: 9, 7: 9}

    unlabelled = write_book(
        tmp_path / "later", {"policy_risk_location_building": buildings[3:4]}
    )
    (row,) = custom_occupancy_coding(
        spark, unlabelled, tmp_path, score_only=True
    ).collect()
    assert row.predicted_code == 3
    with pytest.raises(SourceError, match="model custom_occupancy_coding is missing"):
        custom_occupancy_coding(
            spark, unlabelled, tmp_path / "elsewhere", score_only=True
        )


@pytest.mark.parametrize(
    "expiration", ["2021-01-01", "2030-01-01"], ids=["one example", "none"]
)
@pytest.mark.parametrize(
    "job", [premium_model, renewal_propensity], ids=lambda job: job.__name__
)
def test_a_book_with_next_to_no_history_is_still_scored(
    spark, tmp_path, job, expiration
):
    tables = {
        "insurance_policy": [(1, "A-1", "2020-01-01", expiration, None, None, None)],
        "fact_prem": [("A-1", 100, "2020-01-01", "bus", "premium", None)],
    }
    column, least, most = PREDICTIONS[job]
    (row,) = job(spark, write_book(tmp_path, tables)).collect()
    assert least <= row[column] <= most


def assert_balanced(spark, tariff, folder) -> None:
    """Fitted premium is limit times the stored factors, and matches premium along every margin."""
    stored = spark.read.parquet(str(folder / "rating_factors")).collect()
    factors = {(row.dimension, row.value): row.factor for row in stored}
    actual, fitted = Counter(), Counter()
    for cell in tariff.collect():
        levels = [
            (name, None if cell[name] is None else str(cell[name]))
            for name in DIMENSIONS
        ]
        rate = np.prod([factors[level] for level in levels])
        assert cell.fitted_premium == pytest.approx(
            float(cell.total_limit) * rate, rel=1e-12
        )
        for level in levels:
            actual[level] += float(cell.premium)
            fitted[level] += cell.fitted_premium
    assert actual and dict(fitted) == pytest.approx(dict(actual), rel=1e-9)


def test_the_tariff_reproduces_every_margin(spark, sample_book, tmp_path):
    tariff = rating_relativities(spark, sample_book, tmp_path)
    assert_matches_sql(
        tariff.drop("fitted_premium"), sample_book, specification("tariff_cells")
    )
    assert_balanced(spark, tariff, tmp_path)


def test_the_smallest_book_balances_in_a_few_passes(
    spark, data_root, tmp_path, monkeypatch
):
    monkeypatch.setattr("perilbook.models.tariff.MOST_PASSES", 10)
    assert_balanced(
        spark, rating_relativities(spark, data_root / "sf0.001", tmp_path), tmp_path
    )


def test_an_empty_book_has_no_tariff(spark, empty_book):
    assert rows(rating_relativities(spark, empty_book)) == []


@pytest.mark.parametrize("seed", [1, 2])
def test_a_sparse_tariff_with_wildly_unequal_cells_balances(
    spark, tmp_path, monkeypatch, seed
):
    monkeypatch.setattr("perilbook.models.tariff.MOST_PASSES", 50)
    book = write_book(tmp_path, generate_messy_tables(seed))
    tariff = rating_relativities(spark, book, tmp_path)
    assert_matches_sql(
        tariff.drop("fitted_premium"), book, specification("tariff_cells")
    )
    assert_balanced(spark, tariff, tmp_path)


def test_a_tariff_with_an_unknown_underwriter_balances(spark, tmp_path):
    cells = list(enumerate(product([1, 5], [1, None], [2020, 2021])))
    tables = {
        "code_list": CODES,
        "insurance_policy": [
            (n, f"A-{n}", f"{year}-01-01", None, 0, division, underwriter)
            for n, (division, underwriter, year) in cells
        ],
        "policy_coverage_part": [(n, n) for n, _ in cells],
        "policy_limit": [(n, 0, None, 100_000 + n * n, None, None) for n, _ in cells],
        "fact_prem": [
            (f"A-{n}", 50 + n**3, None, "bus", "premium", None) for n, _ in cells
        ],
    }
    tariff = rating_relativities(spark, write_book(tmp_path, tables), tmp_path)
    assert_balanced(spark, tariff, tmp_path)


def test_segments_recover_distinct_kinds_of_location(spark, tmp_path):
    # Made-up kinds: contents, year built, stories, construction and occupancy.
    kinds = [
        (20_000, 1900, 1, 1, 1),
        (900_000, 1960, 5, 3, 7),
        (60_000_000, 2015, 40, 6, 5),
    ]
    rng, locations = random.Random(0), range(90)
    tables = {
        "code_list": CODES,
        "insurance_policy": [(1, "A-1", "2024-01-01", "2025-01-01", 0, 1, 1)],
        "policy_risk_location": [(n, 1, n, None) for n in [*locations, 999]],
        "custom_property": [
            (n, 0, str(kinds[n % 3][0] * rng.uniform(0.5, 2))) for n in locations
        ],
        "policy_risk_location_building": [
            (
                n,
                year + rng.randrange(9),
                stories,
                None,
                construction,
                None,
                occupancy,
                None,
            )
            for n in locations
            for _, year, stories, construction, occupancy in [kinds[n % 3]]
        ],
    }
    result = location_segments(spark, write_book(tmp_path, tables), segments=3).sort(
        "location_id"
    )
    *typical, unknown = result.collect()
    assert [row.segment for row in typical] == [n % 3 + 1 for n in locations]
    assert unknown.distance > max(row.distance for row in typical)


def test_every_live_location_of_a_messy_book_has_a_segment(spark, messy_book):
    result = location_segments(spark, messy_book).collect()
    live = query(
        messy_book, f"SELECT location_id FROM ({specification('live_locations')})"
    )
    assert_same_rows([(row.location_id,) for row in result], live)
    assert {row.segment for row in result} == set(range(1, 9))


@pytest.mark.parametrize("count", [0, 3])
def test_locations_that_are_all_alike_form_one_segment(spark, tmp_path, count):
    tables = {
        "insurance_policy": [(1, "A-1", "2024-01-01", "2025-01-01", 0, 1, 1)],
        "policy_risk_location": [(n, 1, n, None) for n in range(count)],
    }
    result = location_segments(spark, write_book(tmp_path, tables))
    assert rows(result.select("segment", "distance")) == [(1, 0.0)] * count


def test_keying_errors_rank_above_deposits_instalments_and_adjustments(spark, tmp_path):
    def entry(number: str, amount: float, month: int, year: int = 2023) -> tuple:
        return number, round(amount), f"{year}-{month:02}-03", "bus", "premium", None

    rng = random.Random(0)
    numbers = [f"A-{n}" for n in range(40)]
    sizes = {number: round(10 ** rng.uniform(3, 6)) for number in numbers}
    ledger = [
        entry(number, sizes[number], month)
        for number in numbers[:20]
        for month in (5, 9)
    ]
    ledger += [entry(number, sizes[number], 1) for number in numbers[1:]]
    ledger += [
        entry(number, sizes[number] * rng.uniform(-0.1, 0.1), rng.randrange(2, 13))
        for number in numbers * 6
    ]
    # Made-up errors: lost decimal points in a first and a later instalment, and a wrong year.
    errors = [
        entry("a-0", sizes["A-0"] * 100, 1),
        entry("a-1", sizes["A-1"] * 100, 12),
        entry("a-2", sizes["A-2"], 12, year=2013),
    ]
    tables = {
        "insurance_policy": [
            (n, number, "2023-01-01", "2024-01-01", 0, 1, 1)
            for n, number in enumerate(numbers)
        ],
        "fact_prem": ledger + errors,
    }
    ranked = (
        booking_anomaly_scores(spark, write_book(tmp_path, tables))
        .sort("rank")
        .collect()
    )
    assert {row[:2] for row in ranked[:3]} == {
        (entry[0], Decimal(entry[1])) for entry in errors
    }
    assert ranked[2].score > 3 * ranked[3].score


@pytest.mark.parametrize(
    "amounts",
    [
        [1000, 100_200, 1001, 1003, 1004, 1000],
        [100_200, 1000, 1001, 1003, 1004, 1000],
        [1000, 41_000, 1001, 1003, 1004, 1000],
        [1_234_500],
    ],
    ids=["second instalment", "first instalment", "no round multiple", "lone opening"],
)
def test_an_error_early_in_the_term_ranks_first_and_deposits_stay_low(
    spark, tmp_path, amounts
):
    bookings = {f"D-{n}": [9000 + 500 * n, 40 + n, -310, 520] for n in range(12)} | {
        "A-1": amounts
    }
    tables = {
        "insurance_policy": [
            (n, number, "2023-01-01", "2024-01-01", 0, 1, 1)
            for n, number in enumerate(bookings)
        ],
        "fact_prem": [
            (number, amount, f"2023-{month:02}-03", "bus", "premium", None)
            for number, booked in bookings.items()
            for month, amount in enumerate(booked, 1)
        ],
    }
    scored = booking_anomaly_scores(spark, write_book(tmp_path, tables))
    first, *rest = scored.sort("rank").collect()
    assert (first.amt, first["rank"], rest[0]["rank"]) == (max(amounts), 1, 2)
    assert first.score > 5 > 1 > rest[0].score
    assert {row.score for row in rest if row.amt >= 9000} == {0}


def test_every_entry_of_a_messy_ledger_is_ranked_once(spark, messy_book):
    result = booking_anomaly_scores(spark, messy_book).collect()
    ledger = query(messy_book, "SELECT * EXCLUDE (d_load) FROM fact_prem")
    assert_same_rows([row[:5] for row in result], ledger)
    ranks = pd.Series([row.score for row in result]).rank(method="min", ascending=False)
    assert [row["rank"] for row in result] == ranks.tolist()
