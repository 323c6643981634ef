"""Boundary-value tests for the column expressions."""

from datetime import UTC, date, datetime, timedelta, timezone
from decimal import Decimal
from itertools import product
from math import inf, nan

import pytest
from pyspark.sql.functions import col, expr, lit

from tallyhouse.functions import cron, money, scores, text, times
from tallyhouse.sources.literals import literal_table
from tests.odd_rows import UNSUPPORTED_CRONS, INVALID_TIMESTAMPS


@pytest.fixture
def assert_maps(large_spark):
    """Return a helper that asserts an expression maps each dict key to its value."""

    def check(expression, data_type, expected):
        input_df = literal_table(
            large_spark, [(value,) for value in expected], f"given {data_type}"
        )
        results = [
            result for (result,) in input_df.select(expression(col("given"))).collect()
        ]
        assert dict(zip(expected, results)) == expected

    return check


def test_amounts_round_half_away_from_zero_by_decimal_value(assert_maps):
    cases = {
        1.005: "1.01",
        -1.005: "-1.01",
        299.996: "300",
        99999999.994: "99999999.99",
    }
    expected = {value: Decimal(amount) for value, amount in cases.items()}
    assert_maps(money.round_to_amount, "double", expected)


def test_rounding_matches_decimal_cast_at_and_near_half_cents(spark):
    half_cent = "(xxhash64(id) % bigint(pow(10, 1 + id % 10)) + 0.5D) / 100"
    value = expr(f"{half_cent} * (1 + (id % 7 - 3) * 1.2e-16D)")
    is_mismatch = ~money.round_to_amount(value).eqNullSafe(
        value.try_cast(money.AMOUNT_TYPE)
    )
    assert spark.range(2_000_000).filter(is_mismatch).count() == 0


def test_multiplied_total_can_exceed_64_bits(assert_maps):
    assert_maps(
        lambda count: money.from_cents(count, count), "long", {10**15: Decimal(10**28)}
    )


def test_out_of_range_and_non_finite_amounts_become_null(assert_maps):
    invalid_amounts = [None, nan, inf, -inf, 1e300, 99999999.995, -1e8]
    assert_maps(money.round_to_amount, "double", dict.fromkeys(invalid_amounts))


def test_rates_round_by_binary_value(assert_maps):
    assert_maps(
        money.two_decimals, "double", {23 / 40: 0.57, 1 / 8: 0.13, -1 / 8: -0.13}
    )


def test_order_size_uses_unrounded_amount(assert_maps):
    sizes = {
        300.0: "large",
        nan: "large",
        299.996: "medium",
        100.0: "medium",
        99.999: "small",
    }
    assert_maps(scores.order_size, "double", sizes | {-5.0: "small", None: "small"})


def test_score_lower_bounds_are_inclusive(assert_maps):
    def make_scorer(name):
        return lambda value: scores.customer_scores(value, value, lit(63))[name]

    assert_maps(
        make_scorer("frequency_score"), "long", {0: 1, 1: 2, 2: 3, 3: 4, 4: 4, 5: 5}
    )
    assert_maps(
        make_scorer("monetary_score"),
        "long",
        {None: 1, 49: 1, 50: 2, 150: 3, 300: 4, 500: 5},
    )
    # 63 completed orders are 90% of 70, 70% of 90, 50% of 126 and 30% of 210.
    assert_maps(
        make_scorer("reliability_score"),
        "long",
        {70: 5, 90: 4, 126: 3, 210: 2, 211: 1, 0: 1},
    )


def test_clv_tier_is_correct_for_all_score_combinations(spark):
    schema = ", ".join(f"{name} int" for name in scores.SCORE_WEIGHTS)
    combinations_df = literal_table(spark, product(range(1, 6), repeat=3), schema)
    score = scores.lifetime_value_score()
    for row in combinations_df.select(
        "*", score, scores.assign_clv_tier(score)
    ).collect():
        frequency, monetary, reliability, weighted_score, tier = row
        hundredths = 35 * frequency + 45 * monetary + 20 * reliability
        assert weighted_score * 100 == hundredths
        assert (
            tier
            == ["bronze", "silver", "gold", "platinum", "platinum"][
                hundredths // 100 - 1
            ]
        )


def test_negative_spend_is_segmented_as_no_purchases(assert_maps):
    segments = {
        500: "high_value",
        200: "medium_value",
        1: "low_value",
        0: "no_purchases",
    }
    assert_maps(scores.value_segment, "long", segments | {-10: "no_purchases"})


def test_email_domain(assert_maps):
    assert_maps(
        text.email_domain,
        "string",
        {"a@B.c ": "B.c ", "a@b@c": "b", "a": "", None: None},
    )


def test_mailbox_lowercases_only_ascii(assert_maps):
    invalid_emails = dict.fromkeys([None, "", "a", "@b", "a@", "a@b@c", "a@b.INVALID"])
    assert_maps(
        text.mailbox, "string", {" ÉVA@Shop.test ": "Éva@shop.test"} | invalid_emails
    )


def test_product_id_is_extracted_only_from_canonical_paths(assert_maps):
    valid_paths = {"/products/12": 12, "/products/12?a#b": 12, "/products/0#a?b": 0}
    invalid_paths = [
        "/products/012",
        "/products/12/",
        "/Products/12",
        "/products/",
        f"/products/{2**63}",
    ]
    assert_maps(text.page_product, "string", valid_paths | dict.fromkeys(invalid_paths))


def test_event_timestamps_are_parsed_strictly_without_timezone(assert_maps):
    valid_timestamps = [
        "2025-03-09 02:30:00",
        "2024-02-29T23:59:59.5",
        "0001-01-01 00:00:00.000001",
    ]
    expected = {value: datetime.fromisoformat(value) for value in valid_timestamps}
    assert_maps(times.read_time, "string", expected | dict.fromkeys(INVALID_TIMESTAMPS))


def test_dates_are_parsed_strictly(assert_maps):
    invalid_dates = dict.fromkeys(
        ["2023-02-29", "2024-2-9", "2024", " 2024-02-29", "2024-02-29T"]
    )
    assert_maps(
        times.read_day, "string", {"2024-02-29": date(2024, 2, 29)} | invalid_dates
    )


def test_aware_datetime_is_converted_to_naive_utc():
    noon = datetime(2025, 1, 1, 12)
    assert (
        times.to_naive_utc(noon) == times.to_naive_utc(noon.replace(tzinfo=UTC)) == noon
    )
    assert (
        times.to_naive_utc(noon.replace(hour=14, tzinfo=timezone(timedelta(hours=2))))
        == noon
    )


@pytest.mark.parametrize(
    ("schedule", "ticks"),
    [
        ("* * * * *", {"09 02:30:59.999999": "09 02:30"}),
        (
            "*/7 * * * *",
            {"09 02:59": "09 02:56", "09 03:02": "09 03:00", "09 03:07": "09 03:07"},
        ),
        ("05 * * * *", {"09 03:04": "09 02:05"}),
        ("0 6 * * *", {"09 05:59": "08 06:00", "09 06:00": "09 06:00"}),
    ],
)
def test_latest_schedule_tick(assert_maps, schedule, ticks):
    def parse_march_time(day_and_time):
        return datetime.fromisoformat(f"2025-03-{day_and_time}")

    def get_latest_tick(ts):
        minute = cron.latest_schedule_tick(
            times.minute_number(ts), cron.cadence(lit(schedule))
        )
        return times.minute_number_to_timestamp(minute)

    assert_maps(
        get_latest_tick,
        "timestamp_ntz",
        {parse_march_time(now): parse_march_time(tick) for now, tick in ticks.items()},
    )


def test_unsupported_schedules_have_null_cadence(assert_maps):
    assert_maps(
        cron.cadence, "string", dict.fromkeys([*UNSUPPORTED_CRONS, "0 6 * * *\n", None])
    )
