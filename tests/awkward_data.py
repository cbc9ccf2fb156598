"""Generate small random tables that satisfy the key constraints and cover as many edge cases as possible.

All content is synthetic, including the malformed JSON and garbled text. Values are sampled from short lists,
so ties and boundary values are common. Keys are skewed: one game and one review make up about a third of their tables.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from playerpulse.sources.dataset import TABLES, table_path
from tests.support import make_arrow_table

WORDS = {
    **dict.fromkeys(("amazing", "great", "love"), 3.0),
    **dict.fromkeys(("good", "fun", ":)"), 2.0),
    **dict.fromkeys(("bad", "terrible", "garbage"), -2.5),
    **{
        "ha": 0.1,
        "meh": -0.3,
        "boring": -1.5,
        "okay": 0.0,
        ":d": 2.9,
        "génial": 2.2,
        '"x\\"': 1.0,
        "👍": 3.4,
    },
    **{"❤️": 3.6, "angry": -2.3},
}
MODIFIERS = {
    **dict.fromkeys(("very", "really", "so"), 0.293),
    **dict.fromkeys(("slightly", "barely"), -0.293),
}
NEGATORS = dict.fromkeys(("not", "never", "isn't", "don't"), -0.74)
LEXICON = [
    (token, kind, valence)
    for kind, entries in (
        ("word", WORDS),
        ("modifier", MODIFIERS),
        ("negator", NEGATORS),
    )
    for token, valence in entries.items()
]

START = datetime(2024, 2, 20)
GAME_IDS = [7] * 5 + [0, -3, 11, 12, 13, 14, 15, 2**40]
NAMES = [
    "Zephrax Arena",
    "Zephrax Arena",
    "Oxbellow Farmstead",
    "zephrax arena",
    'É, "x"',
    "😀",
    "～",
    "a" * 100,
]
LANGUAGES = ["english"] * 12 + ["English", "english ", "", None, "french", "😀" * 20]
WHITESPACE = [" "] * 10 + [
    "  ",
    "\t",
    "\r\n",
    "\xa0",
    "\u3000",
    "\x1f",
    "\x85",
    "\u2028",
    "\u200b",
]
ABSENT = object()
MALFORMED_BODIES = [
    None,
    "",
    "<html>",
    "404 Not Found",
    '{"reviews":[{"a"',
    '{"reviews":[]} x',
    "null",
    "[]",
    '"x"',
    "7",
]
MALFORMED_BODIES += [
    "{}",
    '{"reviews":null}',
    '{"reviews":[]}',
    '{"reviews":{}}',
    '{"reviews":"[]"}',
    '{"Reviews":[{}]}',
]
EDGE_CASE_FIELD_VALUES = {
    "recommendationid": [
        ABSENT,
        None,
        "",
        "r1",
        " 12 ",
        "012",
        "+5",
        "-5",
        12.75,
        "12.5",
        99,
        2**63,
        str(2**63),
        True,
    ],
    "review": [ABSENT, None, "", 5, ["x"]],
    "language": [ABSENT, None, "", False, "french"],
    "voted_up": [ABSENT, None, "true", 1],
    "votes_up": [ABSENT, None, "3", 1.5, 2**63, -1],
    "author": [
        ABSENT,
        None,
        {},
        [],
        "hidden",
        {"playtime_at_review": None},
        {"playtime_at_review": "5"},
    ],
    "timestamp_created": [
        ABSENT,
        None,
        "",
        0,
        "1704067200",
        1704067200000,
        1704067200.5,
        -86400,
        253402300799,
        False,
    ],
    "Extra": [None, 1.5, "x", {"deep": [1]}],
}


def write_tables(output_dir: Path, rows_by_table: dict[str, list]) -> str:
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_table.get(name, [])),
            table_path(output_dir, name),
        )
    return str(output_dir)


def tables(seed: int) -> dict[str, list]:
    rng = random.Random(seed)
    genres = ["puzzle", "puzzle", "Puzzle", "racing", None, ""]
    stored_ids = [*dict.fromkeys(GAME_IDS), 99]
    games = [
        (appid, NAMES[i % len(NAMES)], rng.choice(genres))
        for i, appid in enumerate(stored_ids)
    ]
    catalogue_ids = [*GAME_IDS[3:-1], 500, 500, 501]
    orders = rng.sample(range(-5, 90), len(catalogue_ids))
    patches = [
        (
            n,
            rng.choice([*GAME_IDS, 404]),
            rng.choice([None, f"1.{n}"]),
            _generate_timestamp(rng),
        )
        for n in range(-3, 90)
    ]
    return {
        "games": games,
        "game_catalogue": [
            (*pair, rng.choice(NAMES), rng.choice(genres))
            for pair in zip(orders, catalogue_ids, strict=True)
        ],
        "game_patches": patches + patches[:9],
        "reviews": _reviews(rng),
        "incoming_reviews": _generate_deliveries(rng),
        "review_pages": _generate_pages(rng),
        "feed_responses": _generate_responses(rng),
        "lexicon": LEXICON,
    }


def text(rng: random.Random) -> str | None:
    vocabulary = [
        *WORDS,
        *MODIFIERS,
        *NEGATORS,
        "but",
        "but",
        "game",
        "x",
        "游戏",
        "42",
        "...",
        "a-b",
    ]
    apply_case = rng.choice(
        [
            str,
            str,
            str.upper,
            lambda word: rng.choice([word, word.upper(), word.title()]),
        ]
    )
    tokens = [
        rng.choice([""] * 8 + ["(", '"'])
        + apply_case(rng.choice(vocabulary))
        + rng.choice([""] * 8 + ["!", "?", ",", "!!", "??", ")."])
        + rng.choice(WHITESPACE)
        for _ in range(rng.choice([0, 1, 2, 3, 5, 8, 13]))
    ]
    return "".join(tokens) or rng.choice([None, "", *WHITESPACE[9:]])


def _generate_timestamp(rng: random.Random, days: int = 80) -> datetime | None:
    jitter = timedelta(microseconds=rng.choice([0, 0, 0, 1, -1]))
    timestamp = (
        START
        + timedelta(days=rng.randrange(days), hours=rng.choice([0, 6, 12]))
        + jitter
    )
    return rng.choice([timestamp] * 40 + [None, None, datetime(1969, 12, 31, 23)])


def _reviews(rng: random.Random) -> list[tuple]:
    def generate_review(
        review_id: int,
        appid: int | None,
        created_at: datetime | None,
        voted_up: bool | None,
    ) -> tuple:
        base_score = 0.9 if created_at and created_at.month % 2 else -0.6
        score = rng.choice(
            [base_score] * 7
            + [
                None,
                0.0,
                -0.0,
                0.05,
                -0.05,
                0.15,
                0.3,
                0.5,
                -0.5,
                1.0,
                -1.0,
                0.0499,
                0.5005,
            ]
        )
        label = rng.choice(
            [
                "positive",
                "neutral",
                "negative",
                "negative",
                "negative",
                "Positive",
                "",
                None,
            ]
        )
        playtime = rng.choice(
            [
                None,
                0,
                -1,
                1,
                2,
                3,
                64,
                65_535,
                65_536,
                2**31 - 1,
                -(2**31),
                rng.randrange(500),
            ]
        )
        lag = timedelta(
            hours=rng.choice([-1, 20, 48, 49]), seconds=rng.choice([0, 0, 1, 59])
        )
        ingested_at = (
            created_at + lag
            if created_at and rng.random() < 0.8
            else _generate_timestamp(rng)
        )
        helpful_votes = rng.choice([None, 0, 1, 1, 5, 2**31 - 1])
        content = text(rng), rng.choice(LANGUAGES)
        return (
            review_id,
            appid,
            *content,
            voted_up,
            playtime,
            helpful_votes,
            created_at,
            score,
            label,
            ingested_at,
        )

    baseline = [
        (
            rng.choice([*GAME_IDS, None]),
            _generate_timestamp(rng),
            rng.choice([True] * 4 + [False, None]),
        )
        for _ in range(900)
    ]
    bursts = ((40, 9), (43, 16), (47, 25), (48, 40))
    burst_reviews = [
        (7, START + timedelta(days=day), False)
        for day, size in bursts
        for _ in range(size)
    ]
    return [
        generate_review(3 * i - 30, *fields)
        for i, fields in enumerate(baseline + burst_reviews)
    ]


def _generate_deliveries(rng: random.Random) -> list[tuple]:
    def maybe_inject_invalid(invalid_values: list, default: object) -> object:
        return rng.choice(invalid_values) if rng.random() < 0.015 else default

    rows = []
    for arrival_no in rng.sample(range(-50, 10**12, 7), 700):
        created_at = _generate_timestamp(rng, days=3)
        ids = rng.randrange(-1, 25), maybe_inject_invalid(
            [None], rng.choice([3001, rng.randrange(400), rng.randrange(9000)])
        )
        appid = maybe_inject_invalid([404, 500], rng.choice([*GAME_IDS, None]))
        content = rng.choice(["good", "good", text(rng)]), maybe_inject_invalid(
            ["x" * 21], rng.choice(LANGUAGES)
        )
        int_fields = [
            maybe_inject_invalid(
                [2**31, -(2**31) - 1], rng.choice([None, 1, 2**31 - 1, -(2**31)])
            )
            for _ in range(2)
        ]
        fetched_at = (created_at or START) + timedelta(
            hours=48, microseconds=rng.choice([-1, 0, 1])
        )
        voted_up = rng.choice([False] * 6 + [True, True, None])
        rows.append(
            (
                arrival_no,
                *ids,
                appid,
                *content,
                voted_up,
                *int_fields,
                created_at,
                fetched_at,
            )
        )
    return rows


def _generate_body(
    rng: random.Random,
    num_reviews: int,
    cursor: object,
    edge_case_rate: float = 0.1,
    misfits: bool = True,
) -> str:
    def generate_entry() -> dict:
        fields = {
            "recommendationid": str(rng.randrange(4000)),
            "review": text(rng),
            "language": "english",
            "voted_up": rng.random() < 0.5,
            "votes_up": rng.randrange(4),
            "author": {"playtime_at_review": rng.randrange(3), "player": "p"},
            "timestamp_created": base_time + rng.randrange(1000),
        }
        while rng.random() < edge_case_rate:
            name = rng.choice(list(EDGE_CASE_FIELD_VALUES))
            fields[name] = rng.choice(EDGE_CASE_FIELD_VALUES[name])
        return {name: value for name, value in fields.items() if value is not ABSENT}

    base_time = rng.randrange(1_710_000_000, 1_730_000_000)
    entries = [generate_entry() for _ in range(num_reviews)]
    if misfits and rng.random() < 0.2:
        entries[-1] = rng.choice(
            [
                None,
                "gone",
                [],
                {**generate_entry(), "votes_up": 2**31},
                {**generate_entry(), "language": "x" * 21},
            ]
        )
    return json.dumps(
        {"reviews": entries, "cursor": cursor}, ensure_ascii=rng.random() < 0.5
    )


def _generate_last_page_body(rng: random.Random) -> str | None:
    partial_page = _generate_body(rng, rng.choice([1, 9, 99]), "on")
    invalid_cursor_page = _generate_body(rng, 100, rng.choice(["", None, 5]))
    return rng.choice(
        [partial_page, partial_page, invalid_cursor_page, rng.choice(MALFORMED_BODIES)]
    )


def _generate_pages(rng: random.Random) -> list[tuple]:
    rows = [(40, 404, 1, "*", _generate_body(rng, 2, "on"), None, START)]
    rows += [
        (2, 600 + i, 1, "*", body, None, START)
        for i, body in enumerate(MALFORMED_BODIES)
    ]
    for run_id in (2, 5, 30):
        for appid in rng.sample([*dict.fromkeys(GAME_IDS), 500, 404], 8):
            bodies = [
                _generate_body(rng, 100, "on", rng.choice([0, 0.1, 0.9]))
                for _ in range(rng.randrange(3))
            ]
            bodies += [_generate_last_page_body(rng), _generate_body(rng, 2, "on")]
            for page_no, body in zip(sorted(rng.sample(range(1, 6), 4)), bodies):
                rows.append(
                    (
                        run_id,
                        appid,
                        page_no,
                        "*",
                        body,
                        rng.choice([None] * 12 + ["timeout"]),
                        START,
                    )
                )
    return rows + rng.choices(rows, k=20)


def _generate_responses(rng: random.Random) -> list[tuple]:
    rows = []
    for appid in (*dict.fromkeys(GAME_IDS), 500, 404):
        cursors = [
            "*",
            *(f"c{n}" for n in range(8 if appid == 7 else rng.randrange(3))),
        ]
        bodies = [
            _generate_body(
                rng, 100, cursor, rng.choice([0, 0.1, 0.7]), misfits=appid != 7
            )
            for cursor in cursors[1:]
        ]
        bodies.append(
            rng.choice(
                [
                    _generate_last_page_body(rng),
                    _generate_body(rng, 100, rng.choice([*cursors, "unrecorded"])),
                ]
            )
        )
        for cursor, body in zip(
            [*cursors, "orphan"], [*bodies, _generate_body(rng, 100, "*")], strict=True
        ):
            num_failures = rng.choice([0, 0, 0, 1, 2] + ([] if appid == 7 else [3]))
            responses = rng.choices(
                [(None, None), (500, "{}"), (400, "{}"), (200, '{"cut')], k=num_failures
            )
            responses += [(rng.choice([200, 399]), body), (200, "{}")]
            rows += [
                (appid, cursor, attempt, *response)
                for attempt, response in enumerate(responses, 1)
            ]
    return rows
