"""Tests for the models on held-out data and with insufficient training history."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quadflow.functions import times
from quadflow.models import anomalies, load, recurrence, resource_types
from quadflow.plans import predictions
from quadflow.plans.predictions import TRAINING_CUTOFF
from quadflow.sources.inputs import read_settings, read_table
from tests.builders import (
    DESK_KEY,
    VOCABULARY,
    SETTINGS,
    SHELF_KEY,
    timestamp_at,
    make_change_record,
    make_child_entry,
    make_entry,
    log,
    records,
    rows,
)
from tests.comparison import fetch_rows


@pytest.fixture(params=["sample", "full_sample"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def error(predicted, actual) -> float:
    return float(np.sqrt(np.mean((np.asarray(predicted) - np.asarray(actual)) ** 2)))


def test_forecast_beats_seasonal_naive_and_mean_baselines(spark, tables):
    history = fetch_rows(
        tables,
        f"""SELECT partition_name, date_trunc('hour', arrived_at) + INTERVAL 7 DAY, count(*)
            FROM change_records JOIN routes USING (resource_key) WHERE arrived_at < '{TRAINING_CUTOFF}' GROUP BY ALL""",
    )
    seasonal_baseline = {(partition, hour): count for partition, hour, count in history}
    totals = {
        name: sum(count for partition, _, count in history if partition == name)
        for name, _ in seasonal_baseline
    }
    partitions, hours, predicted, actual = zip(
        *rows(predictions.forecast_partition_load(spark, tables))
    )

    assert len(hours) == 168 * len(totals) and min(predicted) >= 0
    assert error(predicted, actual) <= 0.9 * error(
        [seasonal_baseline.get(key, 0) for key in zip(partitions, hours)], actual
    )
    if sum(totals.values()) >= 50_000:
        assert error(predicted, actual) <= 0.85 * error(
            [totals[name] / (21 * 24) for name in partitions], actual
        )


def test_change_predictions_meet_auc_threshold_and_beat_constant_baseline(
    spark, tables
):
    results = rows(predictions.predict_next_changes(spark, tables))
    assert [row[:3] for row in results] == fetch_rows(
        tables,
        f"""SELECT resource_key, count(*) FILTER (ahead < 0) AS past, bool_or(ahead BETWEEN 0 AND 6)
            FROM (SELECT *, arrived_at::DATE - DATE '{TRAINING_CUTOFF:%F}' AS ahead FROM change_records)
            JOIN routes USING (resource_key) GROUP BY ALL HAVING past > 0 ORDER BY ALL""",
    )
    changed = np.array([row[2] for row in results])
    probability = np.array([row[3] for row in results])
    area_under_curve = (
        np.sign(probability[changed][:, None] - probability[~changed]).mean() + 1
    ) / 2
    assert area_under_curve >= 0.72
    assert error(probability, changed) ** 2 <= 0.9 * changed.var()


def test_records_at_or_after_cutoff_do_not_leak_into_predictions(spark, sample):
    records_df = read_table(spark, sample, "change_records")
    settings = read_settings(spark, sample)
    training_df = records_df.filter(
        F.col("arrived_at") < times.timestamp_literal(TRAINING_CUTOFF)
    )
    for model, column in [
        (load.forecast, "predicted"),
        (recurrence.predict, "probability"),
    ]:
        with_future, without_future = (
            rows(model(df, settings, TRAINING_CUTOFF), column)
            for df in (records_df, training_df)
        )
        assert np.allclose(with_future, without_future, rtol=1e-9)


def test_models_predict_from_single_record(spark):
    records_df = records(spark, make_change_record(1), make_change_record(2, key=None))
    cutoff = timestamp_at(times.SECONDS_PER_DAY)
    predicted = np.array(rows(load.forecast(records_df, SETTINGS, cutoff), "predicted"))
    assert len(predicted) == 168 and predicted.sum() == pytest.approx(7)
    assert rows(recurrence.predict(records_df, SETTINGS, cutoff)) == [
        (SHELF_KEY, 1, False, 0.5)
    ]


def test_suggested_types_meet_holdout_accuracy_threshold(spark, tables):
    results = rows(predictions.suggest_resource_types(spark, tables))
    is_correct = [
        label == suggested for _, label, suggested, _ in results if label is not None
    ]
    assert len(is_correct) >= 100 and np.mean(is_correct) >= 0.7
    assert all(
        suggested is not None and 0 <= confidence <= 1
        for _, _, suggested, confidence in results
    )


def test_type_labels_do_not_leak_into_features(spark):
    type_entries = [
        make_entry(2, o="<a>", g=VOCABULARY.user_graph),
        make_entry(3, o="<b>", g=VOCABULARY.user_graph, s="<other>"),
    ]
    desk, shelf = rows(
        resource_types.examples(
            log(spark, make_entry(1), *type_entries, make_entry(4, DESK_KEY))
        )
    )
    assert (desk[1], shelf[1]) == (None, "a")
    assert desk[2] == shelf[2]


def test_no_types_are_suggested_without_labeled_resources(spark):
    assert rows(resource_types.suggest_types(log(spark, make_entry(1)))) == [
        (SHELF_KEY, None, None, 0.0)
    ]


def test_anomaly_detection_uses_per_resource_baseline(spark):
    changes = [(f"quiet{key}", day, "A", day) for key in range(40) for day in range(12)]
    changes += [
        ("busy", day, op, f"{day}-{child}")
        for day in range(12)
        for child in range(60)
        for op in "AD"
    ]
    changes += [("quiet0", 12, "D", child) for child in range(60)] + [
        ("quiet1", 12, op, "same") for op in "AD" * 30
    ]
    entries = [
        make_child_entry(seq, key, child, day * times.SECONDS_PER_DAY, op)
        for seq, (key, day, op, child) in enumerate(changes)
    ]
    anomalies_df = anomalies.detect_daily_anomalies(
        log(spark, *entries, *entries[:1] * 50)
    ).filter("history_days > 2")
    expected = [("quiet0", "mass_delete", 60), ("quiet1", "looping_producer", 58)]
    assert rows(anomalies_df, "resource_key", "kind", "observed") == expected
