"""Generate a small edge-case catalog with nulls, ties, duplicates and malformed text.

All names, titles and corrupted lines are synthetic test data.
"""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from random import Random

from reelmart.sources.schemas import SOURCE_TABLES

HOT_PERSON_ID = "nm190000001"

YEARS = [
    "2000",
    "2009",
    " 2010",
    "2012.0",
    "+2013",
    "02021",
    "2022",
    "2030",
    "2031",
    "2044",
]
BAD_YEARS = [
    "1999",
    "tba",
    "2011?",
    "",
    None,
    "2e3",
    "2005\n",
    "２００５",
    "1234567890",
    "-2005",
]
RUNTIMES = ["30", "30", "45.9", " 60 ", "0", "-5", "45 min", "Drama", None, "999999999"]
NUMBERS = [
    "1",
    "1",
    "01",
    "2",
    "2.0",
    "3",
    "5",
    "7 ",
    "8",
    "21",
    "0",
    "-1",
    "70000",
    "S2",
    None,
]
GENRES = [
    "Drama",
    "Drama",
    "drama",
    "Comedy",
    " Comedy",
    "Crime",
    "",
    "year",
    "Ｚ",
    "😀",
    "War",
]
RARE_GENRES = ["News", "Sci-Fi", "Talk.Show", "Western"]
PROFESSIONS = ["actor", "actress", "director", "Writer", "writer", " producer", ""]
CATEGORIES = [
    "actor",
    "actor",
    "actress",
    "director",
    "writer",
    "self",
    "Actor",
    "",
    None,
]
NAMES = [
    "None",
    "NA",
    "",
    None,
    "  Padded Name ",
    'Quinn "Q" Ode, Jr.',
    "Back\\slash",
    "Two\nLines",
    "Éléonore 😀 de la Très-Longue Famille",
    "Иван タロウ",
    "Same Name",
]
CHARACTER_LISTS = [
    None,
    None,
    '["A"]',
    '["A","B","A"]',
    "['A', \"B\"]",
    " [ ] ",
    "[null]",
    '["A",null]',
    '["A',
    '["A"] and B',
    "[1,2]",
    '[["A"]]',
    '["Zo\\u00eb \\"Z\\", the Elder"]',
    '["bad \\x escape"]',
    "5",
    "",
    "bare text",
]
RATINGS = [
    "7.2",
    "7.3",
    "7.3",
    "7.5",
    "8.0",
    "6.1",
    "9.9",
    "10.0",
    "0.0",
    "11.0",
    "-1.0",
]
VOTES = [0, -3, 12, 900, 50_000, 50_001, 60_000, 99_999, 100_000, 2_000_000_000]
BAD_NUMBERS = [
    "",
    "x",
    "+1",
    " 1",
    "1.0",
    "2147483648",
    "-2147483648",
    "007",
    "-0",
    "7.25",
    "١",
]


def _random_list_field(rng: Random, items: list[str], max_items: int) -> str | None:
    count = rng.randint(0, max_items)
    return ",".join(rng.choices(items, k=count)) if count else None


def _random_title(rng: Random, tconst: str, title_type: str = "tvSeries") -> tuple:
    is_edge_case = rng.random() < 0.25
    return (
        tconst,
        rng.choice([title_type, "movie", "tvseries"]) if is_edge_case else title_type,
        rng.choice(NAMES),
        rng.choice(NAMES),
        rng.choice([0, 0, 1, None, 2017]) if is_edge_case else 0,
        rng.choice(YEARS + BAD_YEARS if is_edge_case else YEARS),
        rng.choice(YEARS + BAD_YEARS),
        rng.choice(RUNTIMES),
        _random_list_field(rng, GENRES + RARE_GENRES, 4),
    )


def _random_credits(
    rng: Random, tconst: str, person_ids: list[str], max_credits: int
) -> list[tuple]:
    pool_start = rng.randrange(0, len(person_ids), 8)
    pool = [
        *person_ids[pool_start : pool_start + 9],
        HOT_PERSON_ID,
        HOT_PERSON_ID,
        "nm_unknown",
    ]
    credits = []
    for ordering in range(1, rng.randint(0, max_credits) + 1):
        nconst = rng.choice(pool)
        category = rng.choice(CATEGORIES)
        job = rng.choice([None, "", "lead"])
        characters = rng.choice(CHARACTER_LISTS)
        credits += [(tconst, ordering, nconst, category, job, characters)] * rng.choice(
            [1, 1, 3]
        )
    return credits


def _random_rating(rng: Random, tconst: str) -> tuple:
    return tconst, Decimal(rng.choice(RATINGS)), rng.choice(VOTES)


def _make_update_feed(rng: Random, changes: list[tuple]) -> list[tuple]:
    """Build an out-of-order update feed, using only a few effective dates to force ties."""
    effective_dates = [
        date(2025, 12, 31) + timedelta(days) for days in (0, 1, 2, 31, 32, 59, 100)
    ]
    rows = []
    for update_id, change in enumerate(changes):
        arrival_time = datetime(2026, 4, 15, tzinfo=UTC) + timedelta(days=update_id)
        rows += [
            (update_id, rng.choice(effective_dates), arrival_time, *change)
        ] * rng.choice([1, 1, 2])
    return rows


def _random_title_update(rng: Random, title: tuple) -> tuple:
    tconst, *values = rng.choice([title, title, _random_title(rng, title[0])])
    return (
        (tconst, True, *[None] * 8) if rng.random() < 0.25 else (tconst, False, *values)
    )


def _make_dump_lines(rng: Random, tables: dict[str, list[tuple]]) -> list[tuple]:
    lines = [("unknown_source", "other.tsv", line_no, "a\tb") for line_no in (1, 2)]
    for table_name, rows in tables.items():
        files = {f"../{table_name}: 1+1%.tsv": ["any header"], "é" * 300: [""]}
        for row in [*rows, *rows[:5], tuple(SOURCE_TABLES[table_name].columns)]:
            fields = [
                "\\N" if value is None else str(value).replace("\n", "\r")
                for value in row
            ]
            if rng.random() < 0.1:
                fields[rng.randrange(len(fields))] = rng.choice([*BAD_NUMBERS, "\\N"])
            if rng.random() < 0.04:
                fields = rng.choice([[], fields[1:], [*fields, ""]])
            rng.choice(list(files.values())).append("\t".join(fields))
        for file_name, file_lines in files.items():
            lines += [
                (table_name, file_name, *line)
                for line in enumerate(file_lines, start=1)
            ]
    return [(line_id, *line) for line_id, line in enumerate(lines)]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for every catalog table and feed, in random order."""
    rng = Random(seed)
    person_ids = [f"nm{number}" for number in range(1, 48)]
    series_ids = [f"tt{number}" for number in range(1, 61)]
    episode_ids = [f"tt{number}" for number in range(100, 600)]
    parent_ids = [
        *series_ids,
        *series_ids[:4] * 15,
        *series_ids[4:5] * 40,
        "tt_unknown",
    ]
    titles = [_random_title(rng, tconst) for tconst in series_ids]
    credits = [
        row
        for tconst in series_ids
        for row in _random_credits(rng, tconst, person_ids, 9)
    ]

    def make_person(nconst: str) -> tuple:
        credited_title_ids = [credit[0] for credit in credits if credit[2] == nconst]
        years = rng.choice([1950, None]), rng.choice([2020, None])
        known_for = _random_list_field(
            rng, [*credited_title_ids, " tt1", "tt2", "tt_unknown", ""], 5
        )
        if nconst == HOT_PERSON_ID:
            known_for = ",".join(credited_title_ids)
        return (
            nconst,
            rng.choice(NAMES),
            *years,
            _random_list_field(rng, PROFESSIONS, 4),
            known_for,
        )

    tables = {
        "name_basics": [
            make_person(nconst)
            for nconst in [*person_ids, HOT_PERSON_ID, "nm0", "nm_idle"]
        ],
        "title_basics": titles
        + [_random_title(rng, tconst, "tvEpisode") for tconst in episode_ids[20:]],
        "title_principals": credits
        + [
            row
            for tconst in episode_ids
            for row in _random_credits(rng, tconst, person_ids, 4)
        ],
        "title_episode": [
            (tconst, rng.choice(parent_ids), *rng.choices(NUMBERS, k=2))
            for tconst in episode_ids
        ],
        "title_ratings": [
            _random_rating(rng, tconst) for tconst in series_ids + episode_ids[:400]
        ],
        "title_akas": [
            (tconst, 1, None if tconst < "tt2" else "Other", "NA", None, None, None, 0)
            for tconst in rng.choices(parent_ids, k=30)
        ],
        "title_crew": [
            (tconst, "nm1,nm_unknown", None) for tconst in series_ids + episode_ids[:30]
        ],
    }
    titles_to_update = [
        *titles,
        *tables["title_basics"][60:80],
        _random_title(rng, "tt_new"),
    ]
    rating_update_keys = [
        *episode_ids[300:],
        *episode_ids[:10] * 20,
        "tt1",
        "tt_unknown",
    ]
    tables |= {
        "dump_lines": _make_dump_lines(rng, tables),
        "title_updates": _make_update_feed(
            rng,
            [
                _random_title_update(rng, title)
                for title in rng.choices(titles_to_update, k=250)
            ],
        ),
        "rating_updates": _make_update_feed(
            rng,
            [
                _random_rating(rng, tconst)
                for tconst in rng.choices(rating_update_keys, k=250)
            ],
        ),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
