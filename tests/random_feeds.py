"""Synthetic source tables whose change feeds contain timestamp ties, duplicates, deletes and late-arriving events."""

import random
from datetime import datetime, timedelta

from tests import worked_example
from tests.builders import change_event, connector_group, station_record, vehicle

_rng = random.Random(16)


def _random_vehicle(number):
    motive_power = _rng.choice(["ELECTRIC", "plugin petrol hybrid", "PETROL", None])
    raw_id = _rng.choice([number, f"00{number}", f"{number}.0", f"#{number}"])
    return vehicle(
        raw_id,
        _rng.choice(["Alpha", "Otaki", "Nowhere", None]),
        motive_power,
        _rng.choice([2019, 2021, 2024]),
        3,
    )


def _random_station(number):
    groups = [
        connector_group(
            _rng.choice([7.4, 50, "?"]), _rng.choice(["Operative", "Inoperative"])
        )
        for _ in range(_rng.randint(0, 2))
    ]
    point = _rng.choice(
        [(174.5, -40.5), (174.5, -40.5), (176.5, -38.5), (0, 0), (None, None)]
    )
    return station_record(
        number,
        *point,
        _rng.choice(["1/1/2020", "1/6/2021", "1/2/2024", "soon"]),
        groups,
    )


def _random_change_feed(make_record):
    changes = []
    for change_id in _rng.sample(range(1000), 240):
        # Cover both DST transitions in the test session's time zone, plus a month boundary.
        base_time = _rng.choice(
            [datetime(2024, 4, 7), datetime(2024, 9, 29), datetime(2024, 5, 31, 22)]
        )
        event_time = base_time + timedelta(minutes=30 * _rng.randrange(12))
        published_at = event_time + timedelta(days=_rng.choice([0, 0, 1, 200]))
        key = _rng.choice([1, 1, 1, 1, 2, 3, 4, 5, 6, 30, 31, None])
        operation = _rng.choice(["UPSERT", "UPSERT", "UPSERT", "delete", "DELETE"])
        changes.append(
            change_event(
                change_id,
                None if _rng.random() < 0.05 else str(event_time),
                make_record(key),
                operation,
                str(published_at),
            )
        )
    return changes + _rng.choices(changes, k=60)


TABLES = {
    "tla_boundaries_raw": worked_example.TABLES["tla_boundaries_raw"],
    "motor_vehicle_raw": [_random_vehicle(i // 2) for i in range(40)],
    "charging_station": [_random_station(i * 2 // 3) for i in range(20)]
    + [_random_station(None)],
    "motor_vehicle_changes": _random_change_feed(_random_vehicle),
    "charging_station_changes": _random_change_feed(_random_station),
}
