"""Small test tables covering many edge cases. All names, calls and malformed lines are synthetic."""

import json
import random
import uuid
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from matchloom.sources.tables import SCHEMAS

# Use four IDs per slice so that small tournaments exercise the skew handling meant for very large ones.
TINY_SLICE_BITS = 2

START_TIME = datetime(2025, 9, 30, 20, tzinfo=timezone.utc)

NAMES = [
    *(
        None,
        "",
        " ",
        "Ola",
        " ola\t",
        "OLA  VIK",
        "ola\r\nvik",
        "Ola Vik",
        "Tam O'Dree",
        "Lis Ey-Orn",
    ),
    *(
        "Zoë",
        "ZOË",
        "Zoe\u0308",
        'Vik, "Ola"',
        '"',
        '""',
        "back\\slash\\",
        '\\"',
        "#1",
        "null",
    ),
    *("two\nlines\r", "\ufeffмир 🎲", "nul\x00byte", "long " * 3000),
]

PRICES = [
    *("$7.50", " $7.50 ", "7", "$007", "999999999.99"),
    *(None, "", "7.5", "7,50", "$", "free", "\t7", "7\n", "1234567890"),
]

# Synthetic call payloads, all intentionally invalid.
INVALID_CALLS = [
    *(
        None,
        "",
        " ",
        "null",
        "7",
        '"count"',
        "[]",
        '[{"call":"count"}]',
        "{}",
        "{'call':'count'}",
        '{"call":"count"',
    ),
    *(
        '{"call":"count"} x',
        '{"call":"count"}{"call":"count"}',
        '{"call":"count"},{"seal":1}]}',
        '{"call":"count",}',
    ),
    *(
        '{"call":"Count"}',
        '{"call":["count"]}',
        '{"call":null}',
        '{"CALL":"count"}',
        '{"call":"count","x":NaN}',
    ),
    *(
        '{"call":"register","name":7}',
        '{"call":"register","name":{}}',
        '{"call":"register","name":"a\tb"}',
    ),
    *(
        '{"call":"report","winner":"1"}',
        '{"call":"report","winner":1.0}',
        '{"call":"report","winner":1e0}',
    ),
    *(
        '{"call":"report","winner":true}',
        '{"call":"report","winner":1,"loser":2,"draw":0}',
    ),
    *(
        '{"call":"report","winner":01}',
        '{"call":"report","winner":9223372036854775808}',
    ),
]

EDGE_CASE_CALLS = [
    *(
        ' {"call":"count"}\n',
        '{"call":"undo","call":"count"}',
        '{"c\\u0061ll":"co\\u0075nt"}',
        '{"call":"register"}',
    ),
    *(
        '{"call":"count","name":7,"winner":"x","seal":[],"damage":1}',
        '{"call":"report"}',
    ),
    *(
        '{"call":"report","winner":-9223372036854775808,"name":7}',
        '{"call":"register","name":"","draw":3}',
    ),
    '{"call":"count","name":{"a":1,"a":2}}',
]

# Synthetic CSV lines, most of them intentionally malformed.
EDGE_CASE_LINES = [
    *(
        None,
        "",
        ",,",
        '"","",""',
        "1,2",
        "1,2,3,",
        " 1,2,3",
        "1,2,3\n",
        "1,a,f\r",
        "+1,2,3",
        "-1,2,3",
        "١,2,3",
    ),
    *(
        '"1","2","3"',
        '"7","a","t"',
        "001,a,t",
        "1,a,T",
        '1,a"b,f',
        '1,"a"b,f',
        '1,"a,f',
        '1,"a\nb",f',
        "1,a\nb,f",
    ),
    *(
        '1,"a\\",f',
        "123456789012345678,,",
        "1234567890123456789,,",
        "90,99,",
        "91,,99",
        '8,"' + 'a""' * 9000 + '",f',
    ),
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def add_file(folder: Path, table: str, rows: list[tuple]) -> None:
    """Append one Parquet file to a table, padding short rows with nulls."""
    schema = pa.schema(
        (name, _ARROW_TYPES[sql_type])
        for name, sql_type in map(str.split, SCHEMAS[table].split(", "))
    )
    path = Path(folder, f"{table}.parquet")
    path.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    # Write to a hidden file and rename it, so a running stream never reads a partial file.
    pq.write_table(arrow_table, path / "_draft")
    (path / "_draft").rename(path / f"{uuid.uuid4().hex}.parquet")


def write_source(folder: Path, **tables: list[tuple]) -> str:
    """Write the given rows to a source directory and return its path. All other tables are written empty."""
    for table in SCHEMAS:
        add_file(folder, table, tables.get(table, []))
    return str(folder)


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    tables = {table: [] for table in SCHEMAS}
    player_counts = [0, 0, 1, 1, 240, 301, *(rng.randint(2, 14) for _ in range(150))]
    for tournament_id, n_players in enumerate(player_counts, -3):
        _add_tournament(tables, rng, tournament_id, n_players)
    for tournament_id in range(140, 200):
        tables["call_log"] += _generate_call_log(rng, tournament_id)
        tables["dump_lines"] += _generate_export_lines(rng, tournament_id)
    _add_menus(tables, rng)
    for table in (
        "entries",
        "result_reports",
        "proposed_pairs",
        "reset_requests",
        "call_log",
        "menu_requests",
    ):
        tables[table] += rng.choices(tables[table], k=len(tables[table]) // 5)
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _generate_serials(rng: random.Random, count: int) -> list[int]:
    start = rng.choice([1, 1, 0, -9, 2**31 - 3, 2**62])
    return sorted(rng.sample(range(start, start + count + count // 3), count))


def _generate_timestamp(rng: random.Random, nullable: bool = True) -> datetime | None:
    """Generate a timestamp within a microsecond of a whole hour, usually near a month end, to test boundaries."""
    if nullable and rng.random() < 0.1:
        return None
    days = rng.choice([0, 0, 0, 0, -70, 95])
    micros = rng.choice([0, 0, 0, 1, -1])
    return START_TIME + timedelta(
        days=days, hours=rng.randint(0, 12), microseconds=micros
    )


def _add_tournament(
    tables: dict, rng: random.Random, tournament_id: int, n_players: int
) -> None:
    player_ids = _generate_serials(rng, n_players)
    candidate_ids = [*player_ids[:6], None, 777]

    def random_flag() -> bool | None:
        return rng.choice([False, False, False, None, True])

    def random_member_id() -> int | None:
        return rng.choice([None, 1, 1, 2**40, rng.randint(2, 60), rng.randint(2, 60)])

    def add_rows(table: str, rows: list[tuple]) -> None:
        tables[table] += [
            (tournament_id, serial, *row)
            for serial, row in zip(_generate_serials(rng, len(rows)), rows)
        ]

    results = []
    for _ in range(3 if n_players > 100 else rng.randint(0, 6)):
        ordered_ids = [
            player_ids[i]
            for i in sorted(range(n_players), key=lambda i: i + rng.uniform(0, 7))
        ]
        results += [
            (*rng.sample(pair, 2), random_flag())
            for pair in zip(ordered_ids[::2], ordered_ids[1::2])
        ]
        results += [(ordered_ids[-1], None, random_flag())] if n_players % 2 else []
    if n_players < 100 and rng.random() < 0.25:
        results += [
            (*rng.choices(candidate_ids, k=2), random_flag())
            for _ in range(rng.randint(1, 25))
        ]
    results += [(777, 778, False)] * rng.randint(0, 1)

    if rng.random() < 0.9:
        discipline = rng.choice(["go", "Go", "chess", None, "unknown", "all"])
        tables["tournaments"].append(
            (
                tournament_id,
                rng.choice(NAMES),
                discipline,
                _generate_timestamp(rng, False),
            )
        )
    no_byes_left = n_players < 100 and rng.random() < 0.15
    tables["players"] += [
        (
            tournament_id,
            i,
            rng.choice(NAMES),
            no_byes_left or random_flag(),
            random_member_id(),
        )
        for i in player_ids
    ]
    add_rows(
        "match_records", [(*result, _generate_timestamp(rng)) for result in results]
    )
    add_rows(
        "entries",
        [
            (rng.choice(NAMES), random_member_id(), _generate_timestamp(rng))
            for _ in range(rng.choice([0, 0, 0, 1, 12]))
        ],
    )
    report_indices = range(rng.choice([0, 0, 3, 30]))
    add_rows(
        "result_reports",
        [
            (
                *rng.choices(candidate_ids, k=2),
                random_flag(),
                _generate_timestamp(rng),
                _generate_timestamp(rng, False),
            )
            for _ in report_indices
        ],
    )
    ordered_ids = player_ids[: n_players % 2] + player_ids
    proposed_pairs = list(zip(ordered_ids[::2], ordered_ids[1::2])) + [
        rng.choices(candidate_ids, k=2) for _ in range(rng.choice([0, 0, 12]))
    ]
    add_rows(
        "proposed_pairs",
        [
            (*pair, _generate_timestamp(rng))
            for pair in proposed_pairs[rng.choice([0, 0, 1]) :]
        ],
    )
    reset_scopes = rng.choices(
        ["matches", "players", "players", "PLAYERS", None], k=rng.choice([0, 1, 2, 7])
    )
    add_rows(
        "reset_requests", [(scope, _generate_timestamp(rng)) for scope in reset_scopes]
    )


def _generate_call_log(rng: random.Random, tournament_id: int) -> list[tuple]:
    calls, n_registered = [], 0
    for _ in range(rng.choice([2, 10, 60])):
        n_entrants = rng.choice([0, 0, 1, 2, 5])
        calls += [
            {"call": "register", "name": rng.choice(NAMES[:-1])}
            for _ in range(n_entrants)
        ]
        n_registered += n_entrants
        for _ in range(rng.randint(0, 2)):
            shuffled_ids = [
                *rng.sample(
                    range(n_registered - n_entrants + 1, n_registered + 1), n_entrants
                ),
                None,
            ]
            for winner, loser in zip(shuffled_ids[::2], shuffled_ids[1::2]):
                calls.append(
                    {
                        "call": "report",
                        "winner": winner,
                        "loser": loser,
                        "draw": rng.random() < 0.2,
                    }
                )
            calls.append(
                {"call": rng.choice(["pairings", "pairings", "standings", "count"])}
            )
        recent_ids = [None, *range(n_registered - 6, n_registered + 2)]
        calls += [
            {
                "loser": rng.choice(recent_ids),
                "winner": rng.choice(recent_ids),
                "call": "report",
            }
        ] * rng.randint(0, 2)
        calls += [
            {"call": call}
            for call in ("delete_matches", "delete_players", "pairings")
            if rng.random() < 0.6
        ]
    bodies = [json.dumps(call, ensure_ascii=rng.random() < 0.5) for call in calls]
    for body in rng.sample(INVALID_CALLS + EDGE_CASE_CALLS, 6):
        bodies.insert(rng.randint(0, len(bodies)), body)
    return [
        (tournament_id, seq, body, START_TIME)
        for seq, body in zip(_generate_serials(rng, len(bodies)), bodies)
    ]


def _generate_export_lines(rng: random.Random, tournament_id: int) -> list[tuple]:
    lines = {
        "players": ["id,name,had_bye", "1,Ola,f", '2,"Vik, ""Ola""",t', "3,,"],
        "matches": ["id,winner_id,loser_id", "1,1,2", "2,03,", "3,,2"],
    }
    if rng.random() < 0.1:
        lines = {table: table_lines[:1] for table, table_lines in lines.items()}
    for text in rng.sample(EDGE_CASE_LINES, rng.choice([0, 0, 1, 12])):
        lines.setdefault(
            rng.choice(["players", "matches"] * 5 + ["Players"]), ["header"]
        ).append(text)
    return [
        (tournament_id, table, line_no, text)
        for table in lines
        for line_no, text in enumerate(lines[table], 1)
    ]


def _add_menus(tables: dict, rng: random.Random) -> None:
    restaurant_ids = _generate_serials(rng, 8)
    item_ids = _generate_serials(rng, 150)

    def random_restaurant_id() -> int | None:
        return rng.choice([*restaurant_ids, None, None, None, 0, 777])

    def random_menu_item() -> tuple:
        name = rng.choice([rng.choice(NAMES), f"dish {rng.randint(1, 60)}"])
        return name, rng.choice(NAMES), rng.choice(["main", None]), rng.choice(PRICES)

    tables["restaurants"] = [
        (restaurant_id, rng.choice(NAMES)) for restaurant_id in restaurant_ids
    ]
    tables["menu_items"] = [
        (item_id, *random_menu_item(), random_restaurant_id()) for item_id in item_ids
    ]
    for seq in _generate_serials(rng, 500):
        operation = rng.choice(
            ["add", "find", "set_price", "delete"] * 3 + ["ADD", None]
        )
        target_item_id = rng.choice([*item_ids[:60], None, item_ids[-1] + 1])
        tables["menu_requests"].append(
            (
                seq,
                operation,
                target_item_id,
                random_restaurant_id(),
                rng.choice(NAMES[:4]),
                *random_menu_item(),
            )
        )
