"""Model tests: holdout accuracy, brute-force references, synthetic delay causes and degenerate input."""

from datetime import timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import expr

from aerostrata.models import delay_causes, queries, risk, weather
from aerostrata.models.quality import load_metrics
from aerostrata.plans.flights import staged_flights, typed_flights, with_airports
from aerostrata.plans.layers import Layers
from aerostrata.plans.sql import FACTS
from aerostrata.plans.weather import airport_observations, staged_weather
from aerostrata.schema import FACT_KEY, WEATHER_KEY
from tests.builders import (
    RAW_FLIGHT_FIELDS,
    RAW_OBSERVATION_FIELDS,
    SHARED_FACT_FIELDS,
    parse_ts,
    make_fact,
    make_flight,
    make_df,
    make_observation,
    collect_sorted,
)
from tests.comparison import connect

CUTOFF = parse_ts("2021-03-01")


@pytest.fixture(scope="module")
def snowy_facts(spark):
    """Return 90 days of synthetic facts in which snow makes cancellations and delays far more likely."""
    rng, rows = Random(1), []
    for day in range(90):
        is_snowy = day % 4 == 0
        rows += [
            make_fact(
                flight_scheduled_ts=parse_ts("2021-01-01 08:00") + timedelta(days=day),
                flight_number=str(number),
                weather_type_dk="101000" if is_snowy else "000000",
                cancelled=int(rng.random() < (0.4 if is_snowy else 0.02)),
                dep_delay_min=30.0 * (rng.random() < (0.8 if is_snowy else 0.1)),
            )
            for number in range(20)
        ]
    unseen_values_row = make_fact(
        flight_scheduled_ts=CUTOFF,
        airline=None,
        airport_origin_dk=99,
        weather_type_dk="111111",
        w_speed=999,
    )
    return make_df(spark, SHARED_FACT_FIELDS, [*rows, unseen_values_row])


def test_delay_risk_is_accurate_and_calibrated_on_holdout(
    spark, sample_tables, tmp_path
):
    scored_pdf = risk.predict_delay_risk(
        Layers(spark, sample_tables).facts, queries.TRAINING_CUTOFF, str(tmp_path)
    ).toPandas()
    late_count = scored_pdf.is_late.sum()
    late_rank_sum = scored_pdf.probability.rank()[scored_pdf.is_late == 1].sum()
    auc = (late_rank_sum - late_count * (late_count + 1) / 2) / (
        late_count * (len(scored_pdf) - late_count)
    )
    assert auc >= 0.62
    assert scored_pdf.probability.mean() == pytest.approx(
        scored_pdf.is_late.mean(), abs=0.05
    )
    assert load_metrics(spark, str(tmp_path))["area_under_roc"] == pytest.approx(
        auc, abs=0.001
    )


def test_holdout_labels_do_not_leak_into_predictions(snowy_facts, tmp_path):
    flipped_delay = expr(
        f"IF(flight_scheduled_ts >= '{CUTOFF}', 30 - dep_delay_min, dep_delay_min)"
    )
    original_predictions, flipped_predictions = (
        collect_sorted(
            risk.predict_delay_risk(facts_df, CUTOFF, str(tmp_path / name)),
            *FACT_KEY,
            "probability",
        )
        for name, facts_df in (
            ("plain", snowy_facts),
            ("flipped", snowy_facts.withColumn("dep_delay_min", flipped_delay)),
        )
    )
    assert original_predictions[0][2] == 99 and 0 < original_predictions[0][-1] < 1
    assert [row[-1] for row in original_predictions] == pytest.approx(
        [row[-1] for row in flipped_predictions], abs=1e-6
    )


def test_cancellation_forecast_beats_constant_rate_baseline(snowy_facts, tmp_path):
    daily_pdf = risk.forecast_cancellations(
        snowy_facts, CUTOFF, str(tmp_path)
    ).toPandas()
    baseline = (
        daily_pdf.departures
        * daily_pdf.cancellations.sum()
        / daily_pdf.departures.sum()
    )
    squared_errors = [
        ((forecast - daily_pdf.cancellations) ** 2).sum()
        for forecast in (daily_pdf.expected_cancellations, baseline)
    ]
    assert squared_errors[0] < 0.5 * squared_errors[1]


def test_cancellation_forecast_meets_error_bound_on_largest_sample(spark, sample_root):
    data_dir = f"{sample_root}/sf0.1"
    daily_pdf = queries.cancellation_risk_model(spark, data_dir).toPandas()
    training_filter = f"flight_scheduled_ts < '{queries.TRAINING_CUTOFF}'"
    training_rate_sql = (
        f"SELECT avg((cancelled <> 0)::INT) FROM ({FACTS}) WHERE {training_filter}"
    )
    baseline = (
        daily_pdf.departures
        * connect(data_dir).execute(training_rate_sql).fetchone()[0]
    )
    squared_errors = [
        ((forecast - daily_pdf.cancellations) ** 2).sum()
        for forecast in (daily_pdf.expected_cancellations, baseline)
    ]
    assert daily_pdf.cancellations.sum() >= 500
    assert squared_errors[0] <= 0.85 * squared_errors[1]


@pytest.mark.parametrize(
    ("delays", "probability"), [([], None), ([0.0, 1.0], 0.0), ([20.0], 1.0)]
)
def test_delay_risk_handles_empty_or_single_class_training_data(
    spark, tmp_path, delays, probability
):
    training_rows = [make_fact(dep_delay_min=delay) for delay in delays]
    facts_df = make_df(
        spark,
        SHARED_FACT_FIELDS,
        [*training_rows, make_fact(flight_scheduled_ts=CUTOFF)],
    )
    assert collect_sorted(
        risk.predict_delay_risk(facts_df, CUTOFF, str(tmp_path)), "probability"
    ) == [(probability,)]


def test_airport_regression_matches_direct_least_squares_fit(spark, awkward_tables):
    facts_df = Layers(spark, awkward_tables).facts.where("cancelled = 0")
    training_pdf = (
        facts_df.select(
            "airport_origin_dk", "weather_type_dk", "w_speed", "dep_delay_min"
        )
        .dropna()
        .toPandas()
    )
    fitted = {
        (row[0], row[1]): row[2:]
        for row in queries.airport_delay_regression(spark, awkward_tables).collect()
    }
    assert len(fitted) == 8 * training_pdf.airport_origin_dk.nunique() > 0
    for airport, airport_pdf in training_pdf.groupby("airport_origin_dk"):
        design_matrix = [
            [1, *map(int, row.weather_type_dk), row.w_speed]
            for row in airport_pdf.itertuples()
        ]
        expected_coefs = np.linalg.lstsq(
            np.vstack([design_matrix, np.sqrt(10) * np.eye(8)[1:]]),
            [*airport_pdf.dep_delay_min, *[0] * 7],
        )[0]
        terms = (
            "intercept",
            "cold",
            "rain",
            "snow",
            "thunderstorm",
            "drizzle",
            "fog_mist",
            "w_speed",
        )
        assert [fitted[airport, term][0] for term in terms] == pytest.approx(
            expected_coefs, abs=1e-6
        )
        assert fitted[airport, "drizzle"] == (0, len(airport_pdf))


def test_regime_clusters_are_compact_and_assign_rows_to_nearest_centroid(
    spark, sample_tables
):
    staged_df = Layers(spark, sample_tables).staged_weather.dropna(
        subset=list(weather.REGIME_FEATURES)
    )
    clustered_pdf = staged_df.join(
        queries.weather_regime_clusters(spark, sample_tables), list(WEATHER_KEY), "full"
    ).toPandas()
    assert sorted(clustered_pdf.regime.unique()) == list(range(6))
    features = clustered_pdf[list(weather.REGIME_FEATURES)].astype(float)
    features = (features - features.mean()) / features.std(ddof=0)
    squared_distances = (
        (
            features.to_numpy()[:, None]
            - features.groupby(clustered_pdf.regime).mean().to_numpy()
        )
        ** 2
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == clustered_pdf.regime).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(clustered_pdf)), clustered_pdf.regime].sum()
        <= 0.65 * (features.to_numpy() ** 2).sum()
    )


@pytest.mark.parametrize("copies", [0, 3])
def test_identical_observations_share_a_regime(spark, tmp_path, copies):
    measurements = {"u_humidity": 1, "ff_wind_speed": 1, "p0_sea_lvl": 760.1}
    rows = [
        make_observation(f"2021-01-0{day + 1}", **measurements) for day in range(copies)
    ]
    regimes_df = weather.cluster_weather_regimes(
        make_df(spark, RAW_OBSERVATION_FIELDS, [*rows, make_observation("2021-02-01")]),
        str(tmp_path),
    )
    assert collect_sorted(regimes_df, "regime") == [(0,)] * copies


def test_visibility_imputation_beats_training_mean_baseline(spark, sample_tables):
    staged_pdf = Layers(spark, sample_tables).staged_weather.toPandas()
    training_labels = (
        staged_pdf[staged_pdf.local_datetime < queries.TRAINING_CUTOFF]
        .vv_horizontal_visibility.dropna()
        .astype(float)
    )
    predictions_pdf = queries.visibility_imputation(spark, sample_tables).toPandas()
    observed = predictions_pdf.observed_km.astype(float)
    assert len(predictions_pdf) == len(staged_pdf) - len(training_labels)
    assert predictions_pdf.predicted_km.between(
        training_labels.min(), training_labels.max()
    ).all()
    assert (observed - predictions_pdf.predicted_km).abs().mean() <= 0.7 * (
        observed - training_labels.mean()
    ).abs().mean()


@pytest.mark.parametrize(("known", "estimate"), [([], None), ([4], 4), ([2, 6], 4)])
def test_visibility_imputation_handles_empty_or_featureless_training_data(
    spark, tmp_path, known, estimate
):
    rows = [
        make_observation(f"2021-01-0{day + 1}", vv_horizontal_visibility=km)
        for day, km in enumerate([*known, None])
    ]
    predictions_df = weather.impute_visibility(
        make_df(spark, RAW_OBSERVATION_FIELDS, rows), CUTOFF, str(tmp_path)
    )
    assert collect_sorted(predictions_df, "predicted_km") == [
        (pytest.approx(estimate, abs=0.01),)
    ]


def test_attribution_recovers_synthetic_delay_causes(spark, airports):
    def make_leg(number, day, delay, **overrides):
        defaults = {
            "flight_number": number,
            "flight_date": f"1/{day}/2021",
            "tail_number": f"Q{number}",
        }
        return make_flight(dep_delay_minutes=delay, **(defaults | overrides))

    flights = [
        *[make_leg(day, day, 2) for day in range(1, 15)],
        *[
            make_leg(
                100 + position, 15, 2 + 3 * position, crs_dep_time=f"10{position:02}"
            )
            for position in range(12)
        ],
        make_leg(
            200,
            16,
            90,
            reporting_airline="SLOW",
            origin="ORD",
            dest="LNK",
            crs_dep_time="0800",
        ),
        make_leg(201, 16, 80, tail_number="Q200"),
        make_leg(300, 21, 60),
    ]
    observations = [
        make_observation("2021-01-01"),
        make_observation("2021-01-20", ww_present="snow"),
    ]
    flights_df = with_airports(
        typed_flights(staged_flights(make_df(spark, RAW_FLIGHT_FIELDS, flights))),
        airports,
    )
    observations_df = airport_observations(
        staged_weather(make_df(spark, RAW_OBSERVATION_FIELDS, observations)), airports
    )
    late_flights = {
        int(row[1]): row
        for row in delay_causes.attribute_delays(flights_df, observations_df).collect()
    }
    expected = {
        **dict.fromkeys(range(105, 112), "congestion"),
        200: "carrier",
        201: "previous_leg",
        300: "weather",
    }
    assert {number: row.main_cause for number, row in late_flights.items()} == expected
    assert late_flights[201].previous_leg_minutes == 75


def test_attributed_minutes_sum_to_total_delay_for_every_late_flight(
    spark, awkward_tables
):
    cause_columns = [f"{cause}_minutes" for cause in delay_causes.CAUSES]
    late_pdf = (
        queries.delay_cause_attribution(spark, awkward_tables)
        .select("dep_delay_minutes", *cause_columns)
        .toPandas()
    )
    assert (
        len(late_pdf)
        == Layers(spark, awkward_tables)
        .flights.where("cancelled = 0 AND dep_delay_minutes >= 15")
        .count()
    )
    assert (late_pdf[cause_columns] >= 0).all(axis=None)
    assert list(late_pdf[cause_columns].sum(axis=1)) == pytest.approx(
        list(late_pdf.dep_delay_minutes)
    )
