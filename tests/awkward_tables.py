"""Small edge-case input tables with nulls, blanks, ties, duplicates and malformed values.

All rows, including the corrupted text, are synthetic test data.
"""

import math
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

from rationcast.columns import BULLETIN_MEASURES, DAMAGE_MEASURES, MEASURES
from rationcast.functions.months import shift_month
from tests.builders import write_tables

_DISTRICTS = [
    "HUB",
    "HUB",
    "HUB",
    "EAST, OLD",
    "ÉÑA",
    "O'FORD",
    "SOUTH",
    "WEST",
    "ZED",
    "NO JUNE",
]
_CIRCLES = {f"c-{index:02d}": _DISTRICTS[index % 10] for index in range(24)} | {
    " c-01": "ZED"
}
_BLANKS = [None, "", "  ", "\t\N{NO-BREAK SPACE}", "\N{IDEOGRAPHIC SPACE}"]
_INVALID_PERIODS = [
    None,
    "",
    "2025_13",
    "2025_00",
    " 2025_01",
    "2025_01\n",
    "Jul 2024",
    "202408",
]
_EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -1.0]
_EDGE_CASE_NUMERIC_STRINGS = [
    None,
    "",
    "n/a",
    "NaN",
    "inf",
    "1d",
    "0x1F",
    "1,000",
    "1e999",
    "-40",
    " 7 ",
    "+7.5",
]
_LABELS = [
    None,
    "",
    " padded ",
    'say "hi", twice',
    "back\\slash",
    "two\nlines",
    "#1",
    "a\r\nb\rc",
]


class _RandomDataGenerator(Random):
    def mostly(self, default, edge_cases: list, probability: float = 0.1):
        return self.choice(edge_cases) if self.random() < probability else default

    def number(self, max_value: float = 100):
        return self.mostly(round(self.uniform(0, max_value), 2), _EDGE_CASE_NUMBERS)

    def typed(self, district: str):
        variants = [district.lower(), f"\t{district} ", f"{district}\N{NO-BREAK SPACE}"]
        return self.mostly(self.mostly(district, variants, 0.3), _BLANKS, 0.03)

    def keys(self, circle: str, month: date) -> dict:
        district = self.mostly(_CIRCLES[circle], ["HUB (OLD)"], 0.03)
        period = self.mostly(f"{month:%Y_%m}", [f"{month:%Y-%m}"])
        return {
            "object_id": self.mostly(circle, _BLANKS, 0.03),
            "district": self.typed(district),
            "timeperiod": self.mostly(period, _INVALID_PERIODS, 0.03),
        }

    def moment(self, month: date) -> datetime:
        """Return a timestamp at or just before a month start 0-3 months ahead, so ties are common."""
        start = datetime.combine(
            shift_month(month, self.randint(0, 3)), datetime.min.time()
        )
        return start - timedelta(microseconds=self.choice([0, 1]))

    def delivered(self, rows: list[dict], id_column: str) -> list[dict]:
        """Assign random ids, add duplicates and shuffle; one hot key gets about a third of the rows."""
        ids = self.sample(range(10**10, 10**10 + len(rows)), len(rows))
        rows = [
            {**row, id_column: row_id} for row, row_id in zip(rows, ids, strict=True)
        ]
        rows += self.sample(rows, len(rows) // 10) + [rows[3]] * (len(rows) // 2)
        return self.sample(rows, len(rows))


def _month_range(start: date, count: int) -> list[date]:
    return [shift_month(start, offset) for offset in range(count)]


def _generate_flood_records(rng: _RandomDataGenerator) -> list[dict]:
    rows = []
    for index, (circle, district) in enumerate(_CIRCLES.items()):
        months = _month_range(date(2022, 11, 1), 43)
        months = {4: months[30:], 5: months[:20]}.get(index, months)
        if district == "NO JUNE" or index == 2:
            months = [month for month in months if month.month != 6]
        for month in months:
            for _ in range(rng.mostly(1, [0, 2, 3], 0.25)):
                row = {name: rng.number() for name in MEASURES}
                row |= {
                    name: rng.mostly("0", _EDGE_CASE_NUMERIC_STRINGS)
                    for name in DAMAGE_MEASURES
                }
                if 70 < (row["mean_rain"] or 0) < math.inf:
                    row["population_affected_total"] = f"{row['mean_rain'] ** 2:.3e}"
                row |= {"dtname": rng.choice(_LABELS), "received_at": rng.moment(month)}
                rows.append(row | rng.keys(circle, month))
    return rng.delivered(rows, "record_id")


def _generate_estimates(rng: _RandomDataGenerator) -> list[dict]:
    rows = []
    for month in _month_range(date(2025, 11, 1), 8):
        for circle in rng.choices(list(_CIRCLES), k=60):
            kits = rng.mostly(rng.randint(0, 900) / 2, [*_EDGE_CASE_NUMBERS, 0.5], 0.3)
            assumption_columns = [
                "mean_rain",
                "sum_rain",
                "inundation_pct",
                "sum_population",
            ]
            rows.append(
                {
                    **rng.keys(circle, month),
                    **{name: rng.number() for name in assumption_columns},
                    "issued_at": rng.moment(shift_month(month, -3)),
                    "forecast_scenario": rng.choice([None, "wet, very", "dry"]),
                    "estimated_kits": 0.5 if month.month == 1 else kits,
                }
            )
    return rng.delivered(rows, "estimate_id")


def _generate_bulletins(rng: _RandomDataGenerator) -> list[dict]:
    rows = [
        {
            "issued_at": rng.moment(shift_month(month, -2)),
            "object_id": rng.mostly(circle, [*_BLANKS, "unknown"]),
            "forecast_date": rng.mostly(month, [None, month.replace(day=15)]),
            "feed": "rainfall",
            **{
                name: rng.mostly(rng.number(), [None], 0.5)
                for name in BULLETIN_MEASURES
            },
        }
        for month in _month_range(date(2026, 4, 1), 4)
        for circle in rng.choices(
            [c for c, district in _CIRCLES.items() if district != "WEST"], k=50
        )
    ]
    return rng.delivered(rows, "bulletin_id")


def _generate_stock_counts(rng: _RandomDataGenerator) -> list[dict]:
    rows = [
        {
            "counted_at": rng.moment(month),
            "warehouse_id": warehouse_id,
            "district": rng.typed(
                rng.mostly(_DISTRICTS[warehouse_id % 8], ["SOUTH", "ELSEWHERE"])
            ),
            "current_stock_kits": rng.mostly(rng.randint(0, 600), [None, 0, -5], 0.2),
        }
        for month in _month_range(date(2025, 10, 1), 8)
        for warehouse_id in rng.choices(range(16), k=12)
    ]
    return rng.delivered(rows, "count_id")


def _generate_field_reports(rng: _RandomDataGenerator) -> list[dict]:
    rows = []
    for circle in rng.choices(list(_CIRCLES), k=200):
        observed_at = rng.moment(date(2025, 12, 1))
        delay = timedelta(hours=24, microseconds=rng.choice([-1, 0, 1]))
        rows.append(
            {
                "observed_at": rng.mostly(observed_at, [None]),
                "received_at": observed_at + delay,
                "object_id": rng.mostly(circle, _BLANKS),
                "district": rng.typed(_CIRCLES[circle]),
                "people_affected": rng.mostly(rng.randint(0, 2000), [None, -1, 0], 0.3),
                "remarks": rng.choice(_LABELS),
            }
        )
    return rng.delivered(rows, "report_id")


def _generate_transport_links(rng: _RandomDataGenerator) -> list[dict]:
    nodes = [*_DISTRICTS[:-1], "JUNCTION"]
    return [
        {
            "link_id": link_id,
            "from_district": rng.typed(rng.choice(nodes)),
            "to_district": rng.typed(rng.choice(nodes)),
            "distance_km": rng.mostly(rng.randint(1, 4) * 10, [None, 0, -3], 0.2),
            "is_open": rng.mostly(True, [False, None], 0.3),
        }
        for link_id in range(30)
    ]


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> str:
    """Write the edge-case tables, deterministic for a given seed, and return the directory path."""
    rng = _RandomDataGenerator(seed)
    centroid_districts = sorted(set(_DISTRICTS) - {"SOUTH"}) + ["UNUSED"]
    return write_tables(
        data_dir,
        flood_records=_generate_flood_records(rng),
        district_centroids=[
            {"district": name, "latitude": 25.0 + n / 10, "longitude": 90.0 + n / 10}
            for n, name in enumerate(centroid_districts)
        ],
        partner_estimates=_generate_estimates(rng),
        weather_bulletins=_generate_bulletins(rng),
        stock_counts=_generate_stock_counts(rng),
        field_reports=_generate_field_reports(rng),
        transport_links=_generate_transport_links(rng),
    )
