"""Generators for small edge-case test tables. All data, including the malformed text, is synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

LONG_TEXT = "lorem " * 4000
VALUES = [
    nan,
    inf,
    -inf,
    0.0,
    -0.0,
    25.0,
    75.0,
    100.0,
    1.005,
    -1.005,
    2.675,
    14.999999999999998,
    -999.0,
    5e-324,
]
CATEGORIES = [
    *["A", "A", "B", "a", " A", "A\t", "", " ", "\r\n", "null", "a,b", "é", "é", "É"],
    *["ΟΔΟΣ", "οδος", "İ", "i̇", "А", "\U0001d400", "Ａ"],
    *[LONG_TEXT + "x", LONG_TEXT + "y"],
]
TIMES = [
    datetime(1969, 12, 31, 23, 59, 59, 999999),
    datetime(2025, 1, 21),
    datetime(2025, 1, 31, 23, 59, 59, 999999),
    datetime(2025, 2, 1),
    datetime(2025, 2, 7, 23, 59, 59, 999999),
    datetime(2025, 2, 8),
    datetime(2025, 2, 10, 7, 59, 59, 999999),
    datetime(2025, 2, 10, 8),
    datetime(2025, 2, 10, 9),
    datetime(2025, 2, 10, 10, 0, 0, 1),
    datetime(2025, 2, 28, 8),
    # This local time does not exist in New York (DST gap).
    datetime(2025, 3, 9, 2, 30),
]
EXTREME_IDS = [-(2**63), -2, 0, 63, 64, 127, 5_000_000_000, 2**63 - 3, 2**63 - 1]

ID_TEXTS = [
    "1",
    "+7",
    "-007",
    " 5 ",
    "\t5",
    "5\n",
    "1.0",
    "1e3",
    "５",
    "+",
    str(2**63 - 1),
    str(2**63),
    "0" * 40 + "9",
]
TIME_TEXTS = [
    *[
        "2025-03-09 02:30:00",
        "2024-02-29T23:59:59",
        "2025-02-29 00:00:00",
        "0000-01-01 00:00:00",
        "2025-01-01",
    ],
    *[
        "0001-01-01 00:00:00",
        "1582-10-10 12:00:00",
        "2025-01-01 24:00:00",
        "2025-01-01 23:59:60",
        "2025-1-1 1:1:1",
    ],
    *[
        "2025-01-01 10:00:00Z",
        "2025-01-01 10:00:00.5",
        "2025-01-01t10:00:00",
        "2025-13-01 00:00:00",
    ],
]
VALUE_TEXTS = [
    *["1.5", "-0", "+2E-3", ".5", "5.", "1,5", "NaN", "inf"],
    *["1e999", "1e-999", "1d", "0x1p3", "1\n", "9" * 400],
]


class _RandomDataGenerator(random.Random):
    def pick(self, *choices):
        return self.choice(choices)

    def or_null(self, value, null_rate=0.1):
        return None if self.random() < null_rate else value

    def key(self):
        return self.pick(
            -1,
            -1,
            None,
            self.choice(EXTREME_IDS),
            self.randrange(200),
            self.randrange(200),
        )

    def time(self):
        random_time = datetime(2025, 1, 15) + timedelta(
            minutes=self.randrange(40 * 24 * 60)
        )
        return self.choice(TIMES) if self.random() < 0.3 else random_time

    def value(self):
        return (
            self.choice(VALUES)
            if self.random() < 0.25
            else round(self.uniform(-5, 110), self.pick(0, 3, 9))
        )

    def record(self, key, null_rate=0.0):
        fields = {
            "timestamp": self.time(),
            "value": self.value(),
            "category": self.choice(CATEGORIES),
        }
        return {"id": key} | {
            name: self.or_null(value, null_rate) for name, value in fields.items()
        }

    def with_repeats(self, rows):
        rows = rows + self.sample(rows, len(rows) // 8) + [rows[0]] * (len(rows) // 8)
        self.shuffle(rows)
        return rows


def write_edge_case_tables(template_dir: Path, output_dir: Path, seed: int = 1) -> Path:
    """Write edge-case tables to `output_dir`, using the schemas of the tables in `template_dir`."""
    rng = _RandomDataGenerator(seed)
    source_rows = [rng.record(key) for key in [*EXTREME_IDS, *range(200, 260)]]
    tables = {
        "source_records": source_rows,
        "revised_records": _generate_revised_records(rng, source_rows),
        "raw_records": _generate_raw_records(rng),
        "feed_batches": [
            _generate_manifest_row(rng, batch_id) for batch_id in range(4, 70)
        ],
        "feeds": [_make_feed_row(rng, feed_id) for feed_id in (1, 2, 3, 5, 6, 7, 8)],
        "quality_rules": [_rule(rng, rule_id) for rule_id in range(150)],
        "untyped_records": [_make_raw_row(rng, line_id) for line_id in range(150)],
        "processed_records": rng.with_repeats(
            [_make_processed_row(rng) for _ in range(150)]
        ),
        "wide_records": _make_wide_rows(rng),
        "table_writes": rng.with_repeats(
            [_make_write_log_row(rng, write_id) for write_id in range(70)]
        ),
        "check_outcomes": rng.with_repeats(
            [_make_check_result_row(rng) for _ in range(200)]
        ),
        "events": [
            {"event_id": 1, "value": value} for value in (0.0, -0.0, nan, nan, None)
        ],
        "lineitem": [{"l_orderkey": 1}],
        "documents": [
            {"doc_id": key, "text": text} for key, text in enumerate(CATEGORIES)
        ],
        "embeddings": [
            {"vec_id": key, "embedding": vector}
            for key, vector in enumerate([None, [], [nan, None]])
        ],
    }
    for name, rows in tables.items():
        file = f"{name}.parquet"
        pq.write_table(
            pa.Table.from_pylist(rows, pq.read_schema(template_dir / file)),
            output_dir / file,
            write_statistics=False,
        )
    return output_dir


def write_empty_tables(template_dir: Path, output_dir: Path) -> Path:
    """Write empty tables to `output_dir`, using the schemas of the tables in `template_dir`."""
    for table_path in template_dir.glob("*.parquet"):
        pq.write_table(
            pq.read_schema(table_path).empty_table(), output_dir / table_path.name
        )
    return output_dir


def _generate_revised_records(rng, source_rows):
    retained_rows = [
        row | rng.pick({}, {}, {"value": -row["value"]}, rng.record(row["id"]))
        for row in source_rows[3:]
    ]
    rows = retained_rows + [rng.record(key) for key in range(300, 305)]
    return [
        row | {"unit": rng.pick(None, "", "KG")}
        for row in rows
        if row["timestamp"].date() != date(2025, 2, 1)
    ]


def _generate_raw_records(rng):
    rows = []

    def add_batch(batch_id, feed_id, records):
        batch_time = rng.time()
        for position, record in enumerate(records, start=1):
            batch_fields = {
                "feed_id": feed_id,
                "batch_id": batch_id,
                "line_no": position * 13,
            }
            ingestion_fields = {
                "ingested_at": rng.pick(batch_time, batch_time, rng.time()),
                "note": rng.or_null(rng.choice(CATEGORIES), 0.8),
            }
            rows.append(record | batch_fields | ingestion_fields)

    for batch_id in range(60):
        keys = [rng.key() for _ in range(9)]
        feed_id = rng.pick(1, 1, 2, 3, 4, None)
        add_batch(
            batch_id,
            feed_id,
            [rng.record(key, 0.1) for key in keys[: rng.randint(1, 9)]],
        )
    timestamps = [datetime(2025, 1, 28) + timedelta(hours=3 * i) for i in range(70)]
    # Feed 5 is constant except for a final spike; feed 6 grows exponentially, so clipping never converges.
    add_batch(
        60,
        5,
        [
            {"id": 7, "timestamp": ts, "value": 0.1 if ts < timestamps[-1] else 0.2}
            for ts in timestamps
        ],
    )
    add_batch(
        61,
        6,
        [
            {"id": 1000 + i, "timestamp": ts, "value": 1.6**i}
            for i, ts in enumerate(timestamps)
        ],
    )
    add_batch(62, 7, [rng.record(8) | {"value": 3.0}])
    add_batch(
        63,
        1,
        [
            {name: row[name] for name in ("id", "timestamp", "value", "category")}
            for row in rows[:20]
        ],
    )
    return rng.with_repeats(rows)


def _generate_manifest_row(rng, batch_id):
    declared_rows = rng.pick(None, -1, 0, *range(1, 10))
    sent_at = rng.time()
    rejected = rng.pick(None, True, False)
    return {
        "batch_id": batch_id,
        "sent_at": sent_at,
        "declared_rows": declared_rows,
        "rejected": rejected,
    }


def _make_feed_row(rng, feed_id):
    bounds = {
        "lower_bound": rng.pick(None, -0.0, -inf, 50.0, nan),
        "upper_bound": rng.pick(None, nan, 25.0, inf),
    }
    return {
        "feed_id": feed_id,
        "feed_name": "feed",
        "max_silence_hours": rng.pick(None, 0, 2**31 - 1),
    } | bounds


def _rule(rng, rule_id):
    return {
        "rule_id": rule_id,
        "column_name": rng.pick(
            "id", "timestamp", "value", "value", "category", "category", "Value", "note"
        ),
        "rule_type": rng.pick("not_null", "unique", "range", "allowed", "sorted"),
        "lower_bound": rng.pick(None, 0.0, nan, 25.0),
        "upper_bound": rng.pick(None, -0.0, nan, inf, 100.0),
        "allowed_values": rng.pick(
            None, [], [None], ["A", "A", None, ""], [LONG_TEXT + "x"]
        ),
        "feed_id": rng.pick(None, None, 1, 4, 5, 99),
        "severity": rng.pick("fail", "warn", "WARN", None),
    }


def _make_raw_row(rng, line_id):
    pools = {
        "id": ID_TEXTS,
        "timestamp": TIME_TEXTS,
        "value": VALUE_TEXTS,
        "category": CATEGORIES,
    }
    return {"line_id": line_id} | {
        name: rng.pick(None, "", "  ", *pool) for name, pool in pools.items()
    }


def _make_processed_row(rng):
    value = rng.or_null(
        rng.pick(0.0, -0.0, 1.005, 25.0, 75.0, -300.0)
        if rng.random() < 0.97
        else 4000.0
    )
    return rng.record(rng.pick(-1, rng.randrange(150), rng.randrange(150)), 0.1) | {
        "value": value,
        "value_rounded": rng.pick(value, value, 1.0, nan, None),
        "value_category": rng.pick("low", "low", "LOW", "high", None),
        "processing_date": rng.or_null(date(2024, 12, 1)),
        "is_weekend": rng.pick(True, False, None),
    }


def _make_wide_rows(rng):
    rows = []
    for key in range(120):
        measures = {
            f"m{number:02d}": rng.or_null(rng.gauss(number, 2), 0.01)
            for number in range(1, 25)
        }
        measures |= {
            "m01": 1e5 + rng.gauss(0, 1),
            "m21": rng.value(),
            "m23": 0.1,
            "m24": None,
        }
        # m22 varies only where m20 is null, so it is constant on rows where both are present.
        measures |= (
            {"m20": None, "m22": rng.gauss(1e6, 1e5)} if key % 5 == 0 else {"m22": 0.3}
        )
        origin = rng.pick(None, {"site": None, "rack": None}, {"site": "", "rack": 0})
        record = rng.record(key, 0.1)
        rows.append(
            record
            | measures
            | {"origin": origin, "tags": rng.pick(None, [], [None], ["a", "b"])}
        )
    tag_overrides = [{"tags": None}, {"tags": []}, {"tags": ["b", "a"]}]
    overrides = [
        {},
        {},
        {"value": 0.0},
        {"value": -0.0},
        *tag_overrides,
        {"origin": None},
    ]
    return rows + [
        rng.choice(rows[:4]) | rng.choice(overrides) | {"id": -key}
        for key in range(1, 60)
    ]


def _make_write_log_row(rng, write_id):
    target = rng.pick(9, rng.randrange(30), rng.randrange(30))
    inputs = [
        rng.or_null(f"s.t{target - rng.pick(-1, 0, 1, 1, 2, 5, 9, 12)}")
        for _ in range(rng.randrange(3))
    ]
    return {
        "write_id": write_id,
        "stage": "load",
        "target_table": f"s.t{target}",
        "input_tables": rng.or_null(inputs),
        "rows_written": rng.pick(None, 0, 49, 50, 100, 200, 201, 2**63 - 1),
        "written_at": rng.choice(TIMES),
        "succeeded": rng.random() < 0.8,
    }


def _make_check_result_row(rng):
    return {
        "run_id": rng.randrange(2),
        "release_id": rng.pick(0, rng.randrange(15)),
        "suite": rng.pick("validation", "integration", "integration", "smoke", "Smoke"),
        "check_name": rng.pick("a", "B", "Ａ", "\U0001d400"),
        "passed": rng.pick(True, True, True, True, False, None),
        "checked_at": rng.choice(TIMES[-4:]),
    }
