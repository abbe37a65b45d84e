"""Small synthetic listings databases that cover the edge cases the table schemas allow.

Values are sampled from small pools, so nulls, look-alike values, duplicates and near matches are common.
"""

from __future__ import annotations

import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tablerecon.listings.tables import SPECS
from tests.support import EDGE_CASE_TEXTS, get_data_dir

EXTREME_IDS = [
    -(2**63),
    -1_000_001,
    -1000,
    -999,
    999_999,
    1_000_000,
    2**53 + 1,
    2**63 - 1,
]
IDS = [*range(-30, 900), *EXTREME_IDS]

# Includes local times that fall in the DST gap and overlap of the test session's time zone.
NAIVE_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 59, 59, 500_000),
    datetime(2024, 3, 10, 1, 45),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 10, 3, 30),
    datetime(2024, 5, 31, 23, 59, 59, 999_999),
    datetime(2024, 6, 1),
    datetime(2024, 6, 15),
    datetime(2024, 6, 17),
    datetime(2024, 11, 3, 1, 30, 0, 120_000),
]
UTC_TIMESTAMPS = [
    datetime(2024, 11, 3, 5, 59, 59, 500_000, UTC) + timedelta(seconds=seconds)
    for seconds in (-1800, 0, 1, 1.000001, 1800)
]
VALUE_POOLS = {
    pa.string(): [*EDGE_CASE_TEXTS, "ZOË", "Zoë ", "ZoÃ«", "Zo", "two\r\nlines"],
    pa.int8(): [0, 1],
    pa.int32(): [-1, 0, 1, 2**31 - 1],
    pa.int64(): [-1, 0, 1, 2, 950, 2**63 - 1],
    pa.date32(): [
        date(1900, 2, 28),
        date(1900, 3, 1),
        date(1900, 3, 2),
        date(2024, 2, 29),
    ],
    pa.timestamp("us"): NAIVE_TIMESTAMPS,
    pa.timestamp("us", "UTC"): UTC_TIMESTAMPS,
    pa.float64(): [0.0, -0.0, 1.0, 1.0000005, 1e-7, 1e21, float("nan"), float("inf")],
    pa.decimal128(12, 2): [
        Decimal(text) for text in ("-0.50", "0.00", "0.01", "9999999999.99")
    ],
    pa.bool_(): [True, False],
    pa.binary(): [b"", b"\x00\x01", b"\x00\x02", b"'\\"],
}
LISTS = [[], [None], ["a", "b"], ["b", "a"], ["a", None], [None, "a"], ['a","b']]
STRUCTS = [(None, None, None), (1, None, ""), (None, 1, ""), (1, 2, "HD")]


def write_edge_case_listings(
    output_dir: Path, seed: int = 7, duplicate_keywords: bool = True
) -> None:
    generator = _ListingsGenerator(seed)
    tables = {}
    for spec in SPECS:
        tables[f"src_{spec.name}"], tables[f"tgt_{spec.name}"] = generator.pair(
            spec.name, spec.keys
        )
    for side in ("src", "tgt") if duplicate_keywords else ():
        tables[f"{side}_keyword"] += tables[f"{side}_keyword"][::9]
    for name, text in (("src_person", "Zoë\0before"), ("tgt_person", "Zoë\0after")):
        tables[name].append(generator.row(name, nid=5000, strdescription=text))
    tables["src_person"][0]["strdescription"] = "long ' text\n" * 6000
    tables["src_channel"][0]["strdescription"] = "long \\ text " * 6000
    tables["programme_dump"] = generator.export_lines()
    tables["schedule_log"] = generator.log_entries(tables["src_schedule"])
    tables["lineitem"] = 2 * [
        generator.row("lineitem", l_orderkey=n // 2) for n in range(12)
    ]
    for name, rows in tables.items():
        _write(output_dir, name, rows)


def write_one_sided_listings(output_dir: Path) -> None:
    """Write listings with each table pair empty on one or both sides, and an empty export and change log."""
    write_edge_case_listings(output_dir)
    empty_sources = ["src_channel", "src_keyword", "src_person"]
    empty_targets = ["tgt_credit", "tgt_keyword", "tgt_schedule"]
    for name in [*empty_sources, *empty_targets, "programme_dump", "schedule_log"]:
        _write(output_dir, name, [])


def _read_table_schema(table: str) -> pa.Schema:
    return pq.read_schema(
        get_data_dir("sf0.001") / f"{table}.parquet"
    ).remove_metadata()


def _write(output_dir: Path, table: str, rows: list[dict]) -> None:
    pq.write_table(
        pa.Table.from_pylist(rows, _read_table_schema(table)),
        output_dir / f"{table}.parquet",
    )


class _ListingsGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.layouts: dict[str, pa.Schema] = {}

    def value(self, field: pa.Field):
        required = field.name in (
            "strname",
            "strshortname",
            "bincludeinlibrarysearch",
            "dtcommit",
        )
        if not required and self.random.random() < 0.25:
            return None
        if pa.types.is_nested(field.type):
            return self.random.choice(
                LISTS if pa.types.is_list(field.type) else STRUCTS
            )
        return self.random.choice(VALUE_POOLS[field.type])

    def row(self, table: str, **overrides) -> dict:
        schema = self.layouts.get(table) or self.layouts.setdefault(
            table, _read_table_schema(table)
        )
        return {field.name: self.value(field) for field in schema} | overrides

    def edited(
        self, table: str, row: dict, fixed_columns: tuple[str, ...] = ()
    ) -> dict:
        """Return a copy of ``row`` in the table's schema, with up to two values resampled."""
        random_row = self.row(table)
        mutable_columns = [name for name in random_row if name not in fixed_columns]
        resampled_columns = self.random.sample(
            mutable_columns, min(len(mutable_columns), self.random.randrange(3))
        )
        return random_row | {
            name: row[name] for name in row if name not in resampled_columns
        }

    def pair(self, table: str, keys: tuple[str, ...]) -> tuple[list[dict], list[dict]]:
        duplicate_pool = [self.row(f"src_{table}") for _ in range(20)]
        all_keys = {
            (first, *(self.random.randrange(-2, 3) for _ in keys[1:]))
            for first in IDS + IDS[:200]
        }
        source, target = [], []
        for key in sorted(all_keys):
            is_duplicate = self.random.random() < 0.1
            content = (
                self.random.choice(duplicate_pool)
                if is_duplicate
                else self.row(f"src_{table}")
            )
            row = content | dict(zip(keys, key))
            side_sample = self.random.random()
            if side_sample < 0.8:
                source.append(row)
            if side_sample > 0.3:
                target.append(self.edited(f"tgt_{table}", row, keys))
        return source, target

    def export_lines(self) -> list[dict]:
        providers = ["a", "A", "a ", "a\t", "a-b", "", "É", "é", None]
        codes = ["c", "C", "b-c", "", None, *map(str, range(25))]
        origins = ["source", "target", "backup", "mirror", "Source"]
        lines = [self.row("programme_dump", strorigin="keyless", strcode=None)]
        for provider in providers:
            for code in codes:
                base_row = self.row("programme_dump")
                for origin in self.random.choices(
                    origins, k=self.random.randrange(1, 12)
                ):
                    overrides = {
                        "strorigin": origin,
                        "strprovider": provider,
                        "strcode": code,
                    }
                    lines.append(self.edited("programme_dump", base_row) | overrides)
        self.random.shuffle(lines)
        return [line | {"nlineid": 3 * index - 50} for index, line in enumerate(lines)]

    def log_entries(self, schedule_rows: list[dict]) -> list[dict]:
        current_by_id = {row["nscheduleid"]: row for row in schedule_rows}
        actions = [*["update"] * 8, *["insert", "delete"] * 3, "UPDATE", "", None]
        schedule_ids = [*IDS[:150], *EXTREME_IDS, None, *[5] * 80]
        entries = []
        for log_id in range(-10, 2000, 3):
            schedule_id = self.random.choice(schedule_ids)
            before = current_by_id.get(schedule_id) or self.row(
                "src_schedule", nscheduleid=schedule_id
            )
            current_by_id[schedule_id] = after = self.edited(
                "src_schedule", before, ("nscheduleid",)
            )
            entry = self.row(
                "schedule_log", nlogid=log_id, straction=self.random.choice(actions)
            )
            entry |= after | {f"old_{name}": value for name, value in before.items()}
            entries += [entry] * self.random.choice([0, 1, 1, 1, 1, 2])
        self.random.shuffle(entries)
        return entries
