"""Test thresholds, ties and null groups in the descriptive reports against hand-computed values."""

from cardrisk.operators import amounts, categories, cleaning, errors, profiling, timing
from cardrisk.operators.activity import card_activity, code_activity
from cardrisk.operators.ranking import preview
from tests.comparison import collect_rows
from tests.samples import make_df, make_payment, purchases, table, transactions


def make_payments_with_errors(
    card_id: int | None, count: int, error_count: int
) -> list[dict]:
    return [
        make_payment(card_id=card_id, errors="Timeout" if i < error_count else None)
        for i in range(count)
    ]


def make_client_cards(spark, *card_ids: int):
    """Build cleaned cards whose client ID equals their card ID."""
    rows = [{"id": card_id, "client_id": card_id} for card_id in card_ids]
    return cleaning.clean_cards(table(spark, "payment_cards", rows))


def holders(spark, credit_scores: dict[int, int | None]):
    rows = [
        {"id": user_id, "credit_score": score}
        for user_id, score in credit_scores.items()
    ]
    return cleaning.clean_holders(table(spark, "cardholders", rows))


def test_null_merchant_counts_as_one_distinct_merchant(spark):
    df = transactions(
        spark, [make_payment(), make_payment(), make_payment(merchant_id=None)]
    )
    summary = profiling.volume_summary(
        df, make_client_cards(spark, 1, 2), holders(spark, {})
    )
    assert collect_rows(summary) == [(3, 0, 2, 2, 1.5, None)]


def test_missing_profile_handles_special_characters_in_column_names(spark):
    df = make_df(spark, [("", 0), (" ", None), (None, 1)], "`a.b` string, `c``d` int")
    assert collect_rows(profiling.missing_profile(df)) == [
        ("a.b", 2, 66.67),
        ("c`d", 1, 33.33),
    ]


def test_preview_sorts_nulls_last_and_breaks_ties_by_next_column(spark):
    df = make_df(spark, [(None, 0), (2, 2), (2, 1), (1, 9)], "a int, b int")
    assert collect_rows(preview(df, 2, ["a", "b"])) == [(1, 9), (2, 1)]
    assert collect_rows(preview(df, 9, ["a", "b"])) == [
        (1, 9),
        (2, 1),
        (2, 2),
        (None, 0),
    ]
    assert preview(df, 3).count() == 3


def test_exactly_ten_percent_high_amounts_is_not_rare(spark):
    rows = [make_payment(amount="200.01"), *[make_payment(amount="200")] * 9]
    assert collect_rows(amounts.high_amount_share(purchases(spark, rows))) == [
        (1, 10.0, False)
    ]


def test_exactly_five_percent_at_night_is_not_abnormal(spark):
    rows = [make_payment(date="2024-01-15 05:59:59"), *[make_payment(date=None)] * 19]
    assert collect_rows(timing.night_share(purchases(spark, rows))) == [(1, 5.0, False)]
    assert collect_rows(timing.night_share(purchases(spark, rows[:-1]))) == [
        (1, 5.26, True)
    ]


def test_peak_hour_breaks_ties_by_earliest_hour(spark):
    rows = [
        make_payment(date=None),
        make_payment(date="2024-01-15 23:00:00"),
        make_payment(),
    ]
    assert collect_rows(timing.peak_hour(purchases(spark, rows))) == [(12, 1)]


def test_categories_merge_by_label_unless_grouped_by_code(spark):
    labels = {"1003": "Ferries", "1004": "Ferries", "0937": "Tea"}
    codes = [{"code": code, "label": label} for code, label in labels.items()]
    lookup = cleaning.clean_categories(table(spark, "mcc_codes", codes))
    counts = {1003: 51, 1004: 50, 937: 100, 9999: 1, None: 1}
    rows = [
        make_payment(mcc=code) for code, count in counts.items() for _ in range(count)
    ]
    activity = code_activity(purchases(spark, rows))

    by_label = categories.top_categories_by_volume(activity, lookup)
    assert collect_rows(by_label) == [("Ferries", 101), ("Tea", 100), ("Unknown", 2)]
    by_code = categories.top_categories_by_volume(activity, lookup, by="mcc_code")
    assert collect_rows(by_code) == [(937, 100), (1003, 51), (1004, 50), (None, 2)]
    assert collect_rows(categories.top_categories_by_amount(activity, lookup)) == [
        ("Ferries", 101, 1.0)
    ]


def test_error_rates_require_minimum_purchase_count(spark):
    counts = {1: 49, 2: 50, 3: 99, 4: 100}
    rows = [
        row
        for card, count in counts.items()
        for row in make_payments_with_errors(card, count, 1)
    ]
    activity = card_activity(purchases(spark, rows))
    assert {
        row.card_id for row in errors.compute_card_error_rates(activity).collect()
    } == {2, 3, 4}
    client_rates = errors.compute_client_error_rates(
        activity, make_client_cards(spark, *counts)
    )
    assert collect_rows(client_rates) == [(4, 100, 1, 1.0)]


def test_unmatched_cards_are_grouped_under_null_client(spark):
    activity = card_activity(
        purchases(
            spark,
            make_payments_with_errors(7, 80, 23)
            + make_payments_with_errors(None, 80, 0),
        )
    )
    client_rates = errors.compute_client_error_rates(
        activity, make_client_cards(spark, 1)
    )
    assert collect_rows(client_rates) == [(None, 160, 23, 14.38)]


def test_alerts_fire_only_above_threshold(spark):
    rows = (
        make_payments_with_errors(1, 100, 15)
        + make_payments_with_errors(2, 100, 20)
        + make_payments_with_errors(3, 50, 11)
    )
    activity = card_activity(
        purchases(spark, rows + make_payments_with_errors(None, 100, 100))
    )
    client_rates = errors.compute_client_error_rates(
        activity, make_client_cards(spark, 1, 2)
    )
    alerts = errors.find_error_rate_alerts(
        errors.compute_card_error_rates(activity), client_rates
    )
    assert sorted(collect_rows(alerts)) == [
        ("card", 3, 50, 11, 22.0),
        ("client", 2, 100, 20, 20.0),
    ]


def test_clients_are_weighted_equally_within_credit_band(spark):
    rows = (
        make_payments_with_errors(1, 50, 5)
        + make_payments_with_errors(2, 200, 60)
        + make_payments_with_errors(3, 50, 50)
    )
    client_rates = errors.compute_client_credit_error_rates(
        card_activity(purchases(spark, rows)),
        make_client_cards(spark, 1, 2, 3),
        holders(spark, {1: 650, 2: 650, 3: None}),
    )
    assert collect_rows(errors.credit_band_error_rates(client_rates)) == [
        ("600-699", 20.0)
    ]
    assert collect_rows(errors.credit_error_correlation(client_rates)) == [(2, None)]
