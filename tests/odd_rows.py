"""Synthetic edge-case test rows: names with special characters, extreme values and malformed text."""

import json
import random
from collections import defaultdict
from datetime import UTC, date, datetime, time, timedelta
from decimal import Decimal

TENANTS = ["o'dd/t=n%41t_é_uk", "007", ""]
STORES = [
    "plain",
    ' spaced, "quoted" ',
    "line\r\nbreak",
    "",
    r"\N",
    "#hash\\",
    "Ünï😀",
    "plain ",
]
ITEMS = ["item", "ITEM"]
MAX_DECIMAL = Decimal("9999999999999.99")
CUTOFF = datetime(2024, 6, 22, tzinfo=UTC)
DAYS = [date(2024, 4, 6) + timedelta(offset) for offset in range(84)]


def generate_edge_case_rows() -> dict[str, list[tuple]]:
    """Return extra rows for each input table. Keys are non-null, and only exact duplicates tie on load time."""
    rng, rows = random.Random(7), defaultdict(list)
    _add_facts(rng, rows)
    _add_tenants(rows)
    _add_visits(rng, rows)
    return rows


def _load_timestamp(day: date, days_late: int = 0) -> datetime:
    return datetime.combine(
        day + timedelta(1 + days_late), time(0, 30, 0, 500_001), UTC
    )


def _random_load_timestamps(rng: random.Random, day: date) -> set[datetime]:
    """Return load timestamps: usually one on time; sometimes none, late ones, or one exactly at the cutoff."""
    timestamps = set() if rng.random() < 0.05 else {_load_timestamp(day)}
    while rng.random() < 0.12:
        timestamps.add(
            rng.choice([_load_timestamp(day, rng.choice([1, 3, 20])), CUTOFF])
        )
    return timestamps


def _maybe_corrupt_value(
    rng: random.Random, valid_value: float, *extremes: Decimal | int
) -> Decimal | None:
    value = rng.choice([None, 0, -1, *extremes]) if rng.random() < 0.06 else valid_value
    return None if value is None else round(Decimal(value), 2)


def _add_facts(rng: random.Random, rows: dict) -> None:
    for tenant in TENANTS:
        for day in DAYS:
            markers = [
                f"a-B/x/s_{day:%Y%m%d}_end",
                "s_20240310023000_e",
                "s_20240230_e",
                "s_20240101235960_e",
                "_",
                "",
            ]
            markers += [
                "a/s_２0240101_e",
                "a_20240101_b/c",
                "s_2024010124_e",
                "s_202401010000009_e",
                "s_ 20240101_e",
            ]
            rows["load_log"] += [
                (tenant, day, loaded_at, rng.choice(markers))
                for loaded_at in sorted(_random_load_timestamps(rng, day))
            ]
        for store_index, store in enumerate(STORES):
            for item in ITEMS:
                _add_series(rng, rows, (tenant, store, item), level=1 + 6 * store_index)
    rows["store_hub"] = [
        (store, 90_000 + i) for i, store in enumerate(STORES) if i != 1
    ]
    rows["item_hub"] = [(ITEMS[0], "😀"), (ITEMS[1], "￮")]


def _add_series(rng: random.Random, rows: dict, series_key: tuple, level: int) -> None:
    out_of_stock = False
    for day in DAYS:
        out_of_stock = rng.random() < (0.8 if out_of_stock else 0.05)
        for loaded_at in sorted(_random_load_timestamps(rng, day)):
            units_sold = _maybe_corrupt_value(
                rng, 0 if out_of_stock else level + rng.uniform(-1, 3), 10**7
            )
            row = (
                *series_key,
                day,
                loaded_at,
                units_sold,
                _maybe_corrupt_value(rng, 2.5, MAX_DECIMAL),
                _maybe_corrupt_value(rng, 28, MAX_DECIMAL),
            )
            rows["pos_daily"] += [row] * rng.choice([1, 1, 1, 3])
        for loaded_at in sorted(_random_load_timestamps(rng, day)):
            rows["unit_prices"].append(
                (
                    *series_key,
                    day,
                    loaded_at,
                    _maybe_corrupt_value(
                        rng, 1.25, MAX_DECIMAL, MAX_DECIMAL / level * 2 / 3
                    ),
                )
            )
        for loaded_at in sorted(_random_load_timestamps(rng, day)):
            baseline = _maybe_corrupt_value(
                rng, level + rng.choice([0, 0.02, 1]), MAX_DECIMAL
            )
            rows["external_forecasts"].append(
                (
                    *series_key,
                    day,
                    loaded_at,
                    None,
                    baseline,
                    rng.choice([None, "", "m"]),
                )
            )


def _add_tenants(rows: dict) -> None:
    def make_config(**parameters) -> str:
        return json.dumps(
            {"StatusLOESS": "ON", "StatusDRFE": "ON", "groupParameters": parameters}
        )

    rows["tenant_configs"] = [
        (
            TENANTS[0],
            "O'DD/T=N%41T_É - _UK",
            make_config(percentile_low=".55", membership_multipler="0.3"),
            True,
            1,
            1,
        ),
        (
            TENANTS[1],
            "007",
            make_config(
                percentile_low="0", group_filter_percentile="0.", week_number="03"
            ),
            True,
            1,
            3,
        ),
        (TENANTS[2], " - ", make_config(minimum_pos="2.0"), True, 2, 999),
    ]
    bad_configs = [
        "[]",
        "[{}]",
        "null",
        "",
        "{} x",
        "{'StatusDRFE': 'ON'}",
        '{"statusdrfe": "ON", "groupParameters": 3}',
    ]
    bad_configs += ['{"StatusDRFE": "ON"}] junk }', "{}, {}"]
    bad_configs += [
        make_config(week_number=text)
        for text in ("0", "-1", "1e1", " 1", "1\n", "٣", "99999999999", None)
    ]
    bad_configs += [
        make_config(min_days_ratio=text)
        for text in ("1.0", "1.01", ".", "", "0..1", "NaN")
    ]
    rows["tenant_configs"] += [
        (f"bad{n}", None, text, None, None, None) for n, text in enumerate(bad_configs)
    ]


def _add_visits(rng: random.Random, rows: dict) -> None:
    def pick_or_null(*values):
        return None if rng.random() < 0.1 else rng.choice(values)

    cycles = [(1, 2, "one"), (2, 3, None), (3, 2, "three"), (4, 4, "own parent")]
    rows["retail_chains"] = cycles + [
        (chain_id, chain_id + 1, "deep") for chain_id in range(10, 31)
    ]
    for i in range(1, 201):
        store_index = rng.randrange(len(STORES))
        location = (
            pick_or_null(1, 2),
            -store_index,
            pick_or_null(1, 1, 3, 4, 10),
            pick_or_null(90_000 + store_index),
        )
        flags = (pick_or_null(0, 0, 0, 1), pick_or_null(0, 0, 0, 1))
        rows["store_visits"].append(
            (
                -i,
                -(i // 2),
                *location,
                pick_or_null(*DAYS[::9], date(1900, 1, 1)),
                *flags,
            )
        )
    for i in range(1, 1501):
        question = (
            pick_or_null(1, 2, 12, -3),
            pick_or_null(None, 1, 2),
            pick_or_null(None, 5),
        )
        answer = (pick_or_null("", " ", 'a\n"b"\\'), pick_or_null(0, 0, 0, 1))
        products = (pick_or_null(None, -1), pick_or_null(-1, -2, -3))
        rows["survey_answers"].append(
            (-i, -rng.randint(1, 210), *question, *products, *answer)
        )
    for i in range(1, 41):
        id_lists = [
            pick_or_null("1,2", "12", "1, 2", "", "2,2,-3,", "01") for _ in range(2)
        ]
        labels = (pick_or_null("g"), pick_or_null("fix", "Fix", ""))
        window = (pick_or_null(-3, 0, 4, -(2**31)), pick_or_null(-1, 5, 2**31 - 1))
        rule = (
            -i,
            pick_or_null(1),
            pick_or_null(0, 5),
            *id_lists,
            *labels,
            *window,
            pick_or_null(1, 2),
        )
        rows["intervention_rules"].append(rule)
    codes = [
        (-1, 1, 1, "\t😀 "),
        (-1, 1, 10, "a"),
        (-2, 1, 2, None),
        (-2, 1, 10, "￮"),
        (-3, 1, 10, "￮"),
    ]
    rows["product_codes"] = [
        *codes,
        (-3, 1, 11, "😀"),
        (0, 1, 4, " x"),
        (0, None, 1, "n"),
        (0, 1, 999, ""),
    ]
