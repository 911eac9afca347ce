"""Test the models on held-out data, against brute-force results, and with insufficient training data."""

from __future__ import annotations

import random
from datetime import date, timedelta

import numpy as np
import pytest

from nightaudit import Rules
from nightaudit.models import occupancy, peers, queries
from nightaudit.models.anomalies import score_anomalies
from nightaudit.models.cancellation import CancellationModel
from nightaudit.models.price import PriceModel
from nightaudit.models.price_index import compute_price_index
from nightaudit.schemas import (
    BOOKINGS,
    DOUBLE,
    PAYMENTS,
    ROOM_INVENTORY,
    ROOM_TYPES,
    TEXT,
    build_schema,
)
from nightaudit.sqltext import build_statement
from tests.oracle import run_sql
from tests.rows import (
    to_row_multiset,
    booking,
    make_df,
    payment,
    room_count,
    room_type,
    write_extract,
)


@pytest.fixture(scope="module")
def sample(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def earlier_and_later(sample):
    bookings_pdf = (
        run_sql(build_statement("silver_bookings"), sample)
        .to_pandas()
        .set_index("booking_id")
    )
    bookings_pdf["price"] = bookings_pdf.room_price_per_night.astype(float)
    is_train = bookings_pdf.checkin_date < queries.SCORING_START_DATE
    return bookings_pdf[is_train], bookings_pdf[~is_train]


def test_occupancy_forecast_beats_hotel_mean_baseline(spark, sample):
    inventory_pdf = (
        run_sql(build_statement("silver_room_inventory"), sample)
        .to_pandas()
        .groupby(["hotel_id", "date"])
        .sum()
    )
    rates_pdf = (
        (inventory_pdf.occupied_rooms / inventory_pdf.available_rooms)
        .rename("rate")
        .reset_index()
    )
    is_train = rates_pdf.date < queries.FORECAST_PERIOD[0]
    hotel_means = rates_pdf[is_train].groupby("hotel_id").rate.mean()

    forecast_pdf = queries.occupancy_forecast(spark, sample).toArrow().to_pandas()
    assert forecast_pdf.groupby(
        "hotel_id"
    ).forecast_date.nunique().to_dict() == dict.fromkeys(hotel_means.index, 31)
    assert forecast_pdf.forecast_rate.between(0, 1).all()
    eval_pdf = forecast_pdf.dropna()
    actual_pdf = rates_pdf[~is_train & rates_pdf.hotel_id.isin(hotel_means.index)]
    assert sorted(eval_pdf.iloc[:, :3].values.tolist()) == sorted(
        actual_pdf.values.tolist()
    )
    error = eval_pdf.forecast_rate - eval_pdf.actual_rate
    baseline_error = eval_pdf.hotel_id.map(hotel_means) - eval_pdf.actual_rate
    assert error.abs().mean() <= 0.75 * baseline_error.abs().mean()


def test_predictions_have_no_target_leakage(spark, tmp_path_factory):
    def predict(status, price, occupied):
        holdout_booking = booking(
            booking_id="later", checkin_date="2025-11-01", checkout_date="2025-11-02"
        )
        holdout_booking |= {
            "booking_status": status,
            "room_price_per_night": price,
            "total_amount": price,
        }
        tables = {
            "hotels_raw": [{"hotel_id": "H1", "city": "Delhi", "total_rooms": 10}],
            "bookings_raw": [booking(), holdout_booking],
            "room_inventory_raw": [
                room_count(),
                room_count(date="2025-12-01", occupied_rooms=occupied),
            ],
        }
        folder = write_extract(tmp_path_factory.mktemp("extract"), tables)
        models = (
            queries.cancellation_model,
            queries.room_price_model,
            queries.occupancy_forecast,
        )
        return [
            row[-1]
            for model in models
            for row in sorted(model(spark, folder).collect())
        ]

    predictions = predict("Confirmed", 600, 0)
    assert predictions == pytest.approx(predict("Cancelled", 90_000, 100))
    assert 0 < predictions[0] < 0.5
    assert predictions[1:] == pytest.approx([1000] + [0.6] * 31)


def test_models_handle_empty_training_data(spark):
    empty_df = make_df(spark, BOOKINGS, [])
    holdout_df = make_df(spark, BOOKINGS, [booking(booking_date=None)])
    assert to_row_multiset(
        CancellationModel.fit(empty_df).score(holdout_df), "cancel_probability"
    ) == {(0.5,): 1}
    scored_df = PriceModel.fit(empty_df).score(
        holdout_df, make_df(spark, ROOM_TYPES, [room_type()]), Rules.nightly_price
    )
    assert to_row_multiset(scored_df, "predicted_price") == {(None,): 1}


def test_unseen_products_fall_back_to_base_rate_then_room_type(spark):
    train_df = make_df(
        spark,
        BOOKINGS,
        [booking(), booking(room_type="Family", room_price_per_night=4000)],
    )
    holdout_rows = [
        booking(hotel_id="listed"),
        booking(hotel_id="new", booking_date=None),
        booking(room_type="Deluxe"),
    ]
    room_types_df = make_df(
        spark,
        ROOM_TYPES,
        [room_type(hotel_id="listed"), room_type(hotel_id="listed", base_rate=7000)],
    )
    scored_df = PriceModel.fit(train_df).score(
        make_df(spark, BOOKINGS, holdout_rows), room_types_df, Rules.nightly_price
    )
    expected = {"listed": 7000, "new": 1000, "H1": 2000}
    assert dict(
        scored_df.select("hotel_id", "predicted_price").collect()
    ) == pytest.approx(expected)


@pytest.mark.parametrize("extract", ["awkward", "empty"])
@pytest.mark.parametrize(
    "model",
    [
        queries.cancellation_model,
        queries.room_price_model,
        queries.occupancy_forecast,
        queries.hotel_peer_groups,
        queries.mix_adjusted_price_index,
        queries.booking_anomaly_scores,
    ],
)
def test_models_return_finite_values_on_edge_case_and_empty_tables(
    spark, extracts, model, extract
):
    result_pdf = (
        model(spark, extracts[extract]).drop("actual_rate").toArrow().to_pandas()
    )
    assert result_pdf.empty == (extract == "empty")
    assert np.isfinite(result_pdf.select_dtypes("number")).all(axis=None)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_peer_groups_are_compact_and_assign_hotels_to_nearest_centroid(
    spark, data_dir, scale
):
    hotels_pdf = (
        queries.hotel_peer_groups(spark, str(data_dir / scale)).toArrow().to_pandas()
    )
    points = hotels_pdf.filter(like="_share").to_numpy()
    groups = hotels_pdf.peer_group.to_numpy()
    assert set(groups) == {0, 1, 2, 3}
    centroids = np.array([points[groups == group].mean(axis=0) for group in range(4)])
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), groups]
    assert (assigned_distances - distances.min(axis=1)).max() <= 0.005
    assert (assigned_distances**2).sum() <= 0.5 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize(
    "shares", [[0.5] * 3, [0.1, 0.9] * 3, [0.5] * 300 + [0.500001, 0.500002, 1.0]]
)
def test_peer_group_count_matches_distinct_feature_vectors(spark, shares):
    hotels = [
        {"hotel_id": "H", "share": share, "b": 0.1, "c": 0.2, "d": 0.3}
        for share in shares
    ]
    features_df = make_df(
        spark,
        build_schema(hotel_id=TEXT, share=DOUBLE, b=DOUBLE, c=DOUBLE, d=DOUBLE),
        hotels,
    )
    assert set(
        to_row_multiset(peers.assign_peer_groups(features_df), "peer_group", "share")
    ) == set(enumerate(sorted(set(shares))))


def test_price_index_matches_least_squares_fit(spark):
    rng = random.Random(6)
    start_date = Rules.window[0]
    sales = [
        (rng.choice([0, 0, 0, 1, 2, 3, 4]), rng.randrange(8), rng.randint(500, 90_000))
        for _ in range(150)
    ]
    sales += [(0, 3, 700)] * 40 + [(5, 7, 900), (5, 8, 1800), (6, 8, 600), (6, 9, 500)]
    design_matrix = np.array(
        [
            np.concatenate([np.eye(7)[product], np.eye(10)[day]])
            for product, day, _ in sales
        ]
    )
    day_effects = np.linalg.lstsq(
        design_matrix, np.log([price for *_, price in sales])
    )[0][7:]
    expected = {
        start_date + timedelta(day): 100 * np.exp(day_effects[day] - day_effects[3])
        for day in range(10)
    }

    bookings = [
        booking(
            hotel_id=f"H{product}",
            checkin_date=start_date + timedelta(day),
            room_price_per_night=price,
        )
        for product, day, price in [*sales, (7, 183, 500)]
    ]
    bookings.append(
        booking(hotel_id="H7", checkin_date=start_date, booking_status="Cancelled")
    )
    actual = dict(
        compute_price_index(make_df(spark, BOOKINGS, bookings), Rules.window)
        .drop("bookings")
        .collect()
    )
    assert actual.pop(date(2025, 12, 31)) is None
    assert actual == pytest.approx(expected, rel=1e-9)


def test_forecast_captures_weekly_seasonality(spark):
    days = [date(2025, 7, 1) + timedelta(offset) for offset in range(140)]
    inventory_rows = [
        room_count(date=day, occupied_rooms=90 if day.weekday() in (4, 5) else 40)
        for day in days
    ]
    rates_df = occupancy.compute_daily_rates(
        make_df(spark, ROOM_INVENTORY, inventory_rows)
    )
    forecast_rows = (
        occupancy.forecast(rates_df, date(2025, 12, 1), date(2025, 12, 7))
        .orderBy("date")
        .collect()
    )
    assert [row.forecast_rate for row in forecast_rows] == pytest.approx(
        [0.4] * 4 + [0.9] * 2 + [0.4], abs=0.01
    )


def test_injected_anomalies_rank_first_with_expected_reasons(spark):
    rng = random.Random(8)
    prices = [rng.randint(900, 1250) for _ in range(300)]
    bookings = [
        booking(booking_id=f"B{n}", room_price_per_night=p, total_amount=3 * p)
        for n, p in enumerate(prices)
    ]
    payments = [
        payment(booking_id=f"B{n}", paid_amount=3 * p)
        for n, p in enumerate(prices[:150])
    ]
    bookings += [
        booking(
            booking_id="price_for_room",
            room_price_per_night=20_000,
            total_amount=60_000,
        ),
        booking(booking_id="total_for_stay", total_amount=0),
        *(
            booking(booking_id=reason)
            for reason in ("share_paid", "share_refunded", "failed_payments")
        ),
    ]
    payments += [payment(booking_id="share_paid")] * 2
    payments += [payment(booking_id="share_refunded", payment_status="Refunded")]
    payments += [payment(booking_id="failed_payments", payment_status="Failed")] * 6
    ranked = score_anomalies(
        make_df(spark, BOOKINGS, bookings), make_df(spark, PAYMENTS, payments)
    ).collect()
    assert len(ranked) == len(bookings)
    assert all(row.booking_id == row.main_reason for row in ranked[:5])
    assert (ranked[-1].anomaly_score, ranked[-1].main_reason) == (0, None)


def test_extreme_outliers_and_nulls_get_separate_bins(spark):
    # Two common groups have extreme values. Clamping the bins there would put each rare booking in a common bin.
    common_overrides = [
        {"total_amount": 3000 * 60},
        {"booking_date": "2027-08-01"},
    ] * 20 + [{}] * 40
    bookings = [
        booking(booking_id=f"B{index}", **overrides)
        for index, overrides in enumerate(common_overrides)
    ]
    bookings += [booking(booking_id="total_for_stay", total_amount=3000 * 5000)]
    bookings += [booking(booking_id="lead_time", booking_date=None)]
    first, second, third = score_anomalies(
        make_df(spark, BOOKINGS, bookings), make_df(spark, PAYMENTS, [])
    ).head(3)
    assert all(
        row.booking_id == row.main_reason and row.anomaly_score > third.anomaly_score
        for row in (first, second)
    )
