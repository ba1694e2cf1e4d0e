"""A small synthetic test dataset in which nearly every row is an edge case."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from math import inf, nan
from zoneinfo import ZoneInfo

from gridtide.sources.feeds import (
    DELIVERIES,
    FREQUENCY,
    GRID_FEEDS,
    INDICATOR,
    MAIN,
    MEASURES,
    REVISIONS,
    FeedSpec,
)
from tests.support import (
    SLOT_DURATION,
    at,
    make_delivery,
    reading,
    make_revision,
    signal,
    make_slot_row,
)

# Area, split, first slot and number of slots. The series cross both DST transitions, day, week and month boundaries,
# and a holiday. One area has two overlapping splits, and some split names are unsafe as directory names.
_SERIES_SPECS = [
    (1, "train", "2022-10-29 20:00", 230),
    (1, "test", "2023-03-25 22:00", 60),
    (2, "train", "2022-12-26 21:00", 40),
    (2, "test", "2022-12-26 23:00", 20),
    (3, "test", "2023-02-01 00:00", 4),
    (4, "train", "2023-01-01 23:30", 2),
    (-5, "01", "2022-11-30 23:00", 9),
    (6, "a/b {x}=%", "2022-10-03 12:00", 7),
    (6, "", "2022-10-03 12:00", 3),
]
_SECOND = timedelta(seconds=1)


def _maybe_corrupt(
    rng: random.Random, value: float, probability: float = 0.08
) -> float | None:
    return rng.choice([None, nan, inf, -inf]) if rng.random() < probability else value


def _generate_slots(
    rng: random.Random, area: int, split: str, start: datetime, n_slots: int
) -> list[dict]:
    rows = []
    for slot_index in range(n_slots):
        if slot_index % 23 in (7, 8, 9) and slot_index < 100:
            continue
        ts = (
            start
            + slot_index * SLOT_DURATION
            + (timedelta(days=40) if slot_index > 215 else timedelta())
        )
        for offset in [0, 7 * 60 + 0.25] if slot_index % 17 in (3, 4, 5) else [0]:
            measures = {
                name: _maybe_corrupt(rng, round(rng.uniform(0, 900), 1))
                for name in MEASURES
            }
            measures["imbalance"] = _maybe_corrupt(
                rng, rng.choice([0.0, 250.0, -250.0, *[rng.gauss(0, 200)] * 9])
            )
            if area == 2:
                measures |= {
                    "mfrr_up": None,
                    "mfrr_down": nan,
                    "wind_offshore": 0.0,
                    "solar": -0.0,
                }
            if slot_index == 1:
                measures |= {
                    "forecast_wind_offshore": 0.0,
                    "forecast_wind_onshore": -0.1,
                }
            received_at = ts + timedelta(minutes=rng.choice([19, 30, 35, 36, 50, 4000]))
            rows += [
                make_slot_row(
                    ts + offset * _SECOND,
                    area,
                    split,
                    received_at=received_at,
                    **measures,
                )
            ] * rng.choice([1, 1, 1, 1, 3])
    return rows


def _generate_readings(
    rng: random.Random, area: int, split: str, start: datetime, n_slots: int
) -> list[dict]:
    rows = []
    for meter_id, step_seconds in enumerate([150, 300]):
        ts = start - SLOT_DURATION
        va = 50.0
        repeats_left = 0
        while ts < start + n_slots * SLOT_DURATION:
            if not repeats_left:
                va = rng.choice(
                    [
                        50.02,
                        49.98,
                        50.1,
                        49.88,
                        50.15,
                        *[round(rng.gauss(50, 0.03), 3)] * 12,
                    ]
                )
                repeats_left = rng.choice([1] * 12 + [9, 10, 40])
            repeats_left -= 1
            received_at = (
                ts + rng.choice([-1, 0, 1, 2, 60, 61, 300, 301, 200_000]) * _SECOND
            )
            base_row = reading(
                ts,
                45.0 if rng.random() < 0.004 else _maybe_corrupt(rng, va),
                area,
                split,
                meter_id,
            )
            rows += [base_row | {"received_at": received_at}] * rng.choice(
                [1] * 9 + [4]
            )
            if rng.random() < 0.03:
                rows.append(
                    base_row
                    | {
                        "va": va + 0.005,
                        "received_at": received_at + rng.choice([0, 5]) * _SECOND,
                    }
                )
            ts += rng.choice([step_seconds] * 30 + [3 * step_seconds, 3600]) * _SECOND
            if rng.random() < 0.05:
                rows.append(
                    reading(ts + timedelta(microseconds=1), va, area, split, meter_id)
                )
    return [*rows, reading(start, None, area, split, meter_id=9)]


def _generate_signals(
    rng: random.Random, area: int, split: str, start: datetime, n_slots: int
) -> list[dict]:
    minutes = rng.sample(range(n_slots * 9), n_slots * 2)
    timestamps = (
        start + (60 * minute + rng.choice([0] * 9 + [30])) * _SECOND
        for minute in minutes
    )
    return [
        signal(
            ts,
            _maybe_corrupt(rng, rng.choice([-2, -0.5, 0, 0.1, 0.2, -0.3, 1])),
            area,
            split,
        )
        for ts in timestamps
    ]


def _generate_revisions(rng: random.Random, slots: list[dict]) -> list[dict]:
    revision_ids = iter(rng.sample(range(1000), 1000))
    rows = []
    for slot in [*rng.sample(slots, 40), make_slot_row("10:00", area_id=77)]:
        ts = slot["ts"] + rng.choice([0, 0, 0, 2]) * SLOT_DURATION
        for _ in range(rng.choice([1, 1, 2, 4])):
            issued_at = ts + timedelta(minutes=rng.choice([20, 35, 35, 50, 66, 9000]))
            series_key = {"area_id": slot["area_id"], "split": slot["split"]}
            imbalance = _maybe_corrupt(rng, rng.gauss(0, 200), 0.2)
            row = make_revision(
                next(revision_ids),
                ts,
                issued_at,
                rng.random() < 0.25,
                **series_key,
                imbalance=imbalance,
            )
            rows += [row] * rng.choice([1, 1, 2])
    return rows


def _generate_csv_line(rng: random.Random, row: dict, header: list[str]) -> str:
    fields = {
        name: "" if row.get(name) is None else str(row[name]).replace("nan", "NaN")
        for name in header
    }
    fields["ts"] = row["ts"].astimezone(ZoneInfo("Europe/Zurich")).isoformat(" ")
    if rng.random() < 0.1:
        edge_values = [
            "#ERR",
            "\N{MINUS SIGN}1",
            "1,5",
            " 1",
            "1e999",
            "1d",
            "+.5",
            "5.",
            "2022-02-30 10:00:00+01:00",
            "\r",
        ]
        fields[rng.choice(header)] = rng.choice(edge_values)
    return ",".join(fields[name] for name in header)


def _generate_deliveries(
    rng: random.Random, tables: dict[FeedSpec, list[dict]]
) -> list[dict]:
    files = [
        make_delivery(0, "main.csv", None),
        make_delivery(1, "frequency.csv", "", area_id=88),
        make_delivery(2, "frequency.csv", "ts,va,ts\n"),
        make_delivery(
            3, "indicator.csv", "TS,INDICATOR\n2022-10-04 10:00:00+02:00,1\n"
        ),
        make_delivery(
            4, "Indicator.CSV", "ts,indicator\n2022-10-04 10:00:00+02:00,1\n"
        ),
        make_delivery(5, "indicator.csv", "ts,indicator"),
        make_delivery(6, "notes.txt", None),
    ]
    for feed in GRID_FEEDS:
        for area, split, *_ in _SERIES_SPECS * 2:
            rows = [
                row
                for row in tables[feed]
                if (row["area_id"], row["split"]) == (area, split)
            ]
            header = ["ts", *feed.values, *rng.choice([[], ["comment", "comment"]])]
            rng.shuffle(header)
            lines = [
                ",".join(header),
                "",
                *(
                    _generate_csv_line(rng, row, header)
                    for row in rows
                    if rng.random() < 0.7
                ),
            ]
            content = (
                rng.choice(["", "\N{BOM}"])
                + rng.choice(["\n", "\r\n"]).join(lines)
                + rng.choice(["", "\n"])
            )
            received_at = rng.choice(["11:00", "12:00"])
            files.append(
                make_delivery(
                    len(files), f"{feed.name}.csv", content, received_at, area, split
                )
            )
    return files


def generate_edge_case_tables(seed: int = 7) -> dict[FeedSpec, list[dict]]:
    """Generate rows for all five tables, in shuffled order."""
    rng = random.Random(seed)
    tables = {MAIN: [], FREQUENCY: [reading("10:00", 50.3, area_id=99)], INDICATOR: []}
    for area, split, start, n_slots in _SERIES_SPECS:
        series_spec = (area, split, at(start), n_slots)
        tables[MAIN] += _generate_slots(rng, *series_spec)
        tables[FREQUENCY] += _generate_readings(rng, *series_spec) if area != 3 else []
        tables[INDICATOR] += _generate_signals(rng, *series_spec) if area != 4 else []
    # Add one series that ends exactly at midnight and one whose only reading is at midnight.
    tables[INDICATOR] += [
        signal("2022-11-02 00:00", 2.0),
        signal("2023-01-02 00:00", 1.0, area_id=4),
    ]
    tables[REVISIONS] = _generate_revisions(rng, tables[MAIN])
    tables[DELIVERIES] = _generate_deliveries(rng, tables)
    for rows in tables.values():
        rng.shuffle(rows)
    return tables
