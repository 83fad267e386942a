"""Small synthetic test tables covering the edge cases that the jobs must handle."""

from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tastegrid.sources.tables import SCHEMAS

NAN = float("nan")
USERS = [-3, 0, *range(1, 46), 2**31, 2**53 + 1]
MOVIES = [-1500, *range(1, 28), 77, 5_000_000_000]
START = datetime(2025, 1, 1, tzinfo=UTC)

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "FLOAT": pa.float32(),
    "STRING": pa.string(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


def low_rank_rating(user: int, movie: int) -> float:
    """Return a rating from a low-rank matrix that a factorization model can learn."""
    return (5 + (user % 5 - 2) * (movie % 3 - 1) + (user % 3 - 1) + 2 * (movie % 2)) / 2


def ratings() -> list[tuple]:
    """Return ratings with varied history sizes, a hot movie, an isolated component, duplicates and invalid rows."""
    rng, rows = random.Random(1), []
    for user in USERS:
        history = {
            77,
            *rng.sample(
                MOVIES, 24 if user == 10 else rng.choice([0, 1, 3, 4, 5, 12, 18, 20])
            ),
        }
        rows += [
            (
                user,
                movie,
                low_rank_rating(user, movie),
                rng.randrange(13 * 10**8, 17 * 10**8),
            )
            for movie in sorted(history)
        ]
    rows += [(user, movie, 3.0, None) for user in (900, 901) for movie in (800, 801)]
    rows += rng.sample(rows, 25)
    rows += [
        (user, movie, rng.choice([0.5, 4.25, 5.0]), timestamp)
        for user, movie, _, timestamp in rng.sample(rows, 15)
    ]
    rows += [
        (1, 77, 2.0, timestamp)
        for timestamp in (None, -5, 0, 253_402_300_799, 253_402_300_800, 2**62)
    ]
    rows += [
        (2, 3, rating, 2 * 10**9) for rating in (None, NAN, NAN, -1.0, 0.0, 5.5, 99.0)
    ]
    return [
        *rows,
        (None, 3, 5.0, 1),
        (None, 3, 5.0, 1),
        (4, None, 4.5, 1),
        (None,) * 4,
        (950, 850, NAN, 1),
    ]


def movies() -> list[tuple]:
    """Return movies with edge-case titles and genres. IDs 26 and 27 are rated but missing; 100 to 119 are unrated."""
    titles = [
        None,
        "",
        'Say "Hello", Stranger',
        "back\\slash ",
        "Été à Lyon",
        "Twin",
        "Twin",
        "long " * 600,
    ]
    genres = [
        "Drama",
        "Drama|Comedy",
        "Comedy|Drama|",
        "drama",
        None,
        "",
        "War|War| War",
        "Comedy",
        "|",
        "A|B|Drama",
    ]
    movie_ids = [movie for movie in MOVIES if movie not in (26, 27)] + list(
        range(100, 120)
    )
    return [
        (movie, titles[i % len(titles)], genres[i % len(genres)])
        for i, movie in enumerate(movie_ids)
    ]


def user_profiles() -> list[tuple]:
    """Return profiles covering names that sort differently in UTF-8 and UTF-16, null segments and users with no ratings."""
    names = [None, "", "ada", "Ada", "ada ", "é", "é", "～", "\U0001f3ac", "ad"]
    segments = ["casual", "Casual", None, "critic"]
    profiles = [
        (user, names[i % len(names)], segments[i % len(segments)], START)
        for i, user in enumerate(USERS[1:-6])
    ]
    return [
        *profiles,
        (700, "new", "casual", None),
        (701, "alone", "unheard of", None),
        (900, "club", None, START),
    ]


def _make_line_rows(lines_by_file: dict[str, list[str]]) -> list[tuple]:
    numbered = [
        (name, line_no, text)
        for name, lines in lines_by_file.items()
        for line_no, text in enumerate(lines, 1)
    ]
    return [(line_id, *line) for line_id, line in enumerate(numbered, 1)][::-1]


def rating_lines() -> list[tuple]:
    """Return CSV lines from files with conflicting column types or deliberately malformed headers and records."""
    header = "userId,movieId,rating,timestamp"
    return _make_line_rows(
        {
            "plain.csv": [
                header,
                "1,2,3,4",
                "",
                header,
                "-5,2147483648,4,",
                "1,2",
                '1,"2,3,4',
                "007,1,5,",
            ],
            "quoted.csv": [
                '"a","b ""c""",,d',
                '"1","x,y",,9223372036854775808',
                "2.50, 3,,1",
                "1.,+1,,-0",
            ],
            "one column.csv": ["only", "", '""', "12"],
            "header only.csv": [header],
            "empty header.csv": ["", "1"],
            "broken header.csv": ['a,"b', "1,2"],
        }
    )


def movie_lines() -> list[tuple]:
    """Return new, updated, unchanged and deliberately malformed CSV lines. The later file sorts first by name."""
    header = "movieId,title,genres"
    return _make_line_rows(
        {
            "release.csv": [
                header,
                "5,Twin,",
                '2,"Say ""Hello"", Stranger",Comedy|Drama|',
                "500,New,Drama",
                "1,,",
            ],
            "fixes.csv": [
                header,
                '500,"New, The",',
                "7,a,b,c",
                '8,"open,Drama',
                "x9,Bad,Id",
                "",
                '"4",Été à Lyon,""',
            ],
        }
    )


def rating_events() -> list[tuple]:
    """Return events in arrival order, covering late, duplicate, simultaneous and invalid events, deletes and new users."""
    rng, rows = random.Random(2), []
    for event_id in range(400):
        event_type = rng.choice(["rate"] * 7 + ["delete", "delete", "Rate"])
        user = rng.choice([*USERS[:20], 700, 701, None])
        movie = rng.choice([*MOVIES, 77, 77, 100, 999, None])
        rating = (
            None
            if event_type == "delete"
            else rng.choice(
                [low_rank_rating(user or 0, movie or 0)] * 9 + [None, NAN, 7.0]
            )
        )
        event_time = START + timedelta(
            hours=rng.randrange(0, 72, 3), microseconds=rng.choice([0, -1])
        )
        rows.append(
            (
                event_id,
                user,
                movie,
                event_type,
                rating,
                event_time,
                START + timedelta(days=4),
            )
        )
    return rng.sample(rows + rows[::5], 480)


def scored_ratings() -> list[tuple]:
    """Return rows with tied, null and NaN scores, duplicates, a shared account and a user with only zero ratings."""
    rng, rows = random.Random(3), []
    scores = [None, NAN, -0.5, 0.0, 2.5, 3.1, 3.1, 4.7, 6.0]
    for i in range(300):
        user = rng.choice([1] * 20 + [10] * 6 + [700, *USERS])
        movie = rng.choice([*MOVIES, 999])
        rating = rng.choice(
            [low_rank_rating(user, movie)] * 6 + [5.0, 4.5, 0.0, None, NAN]
        )
        rows.append(
            (
                user,
                movie,
                rating,
                rng.choice(scores),
                rng.choice(scores),
                START + timedelta(minutes=17 * i),
            )
        )
    return [
        *rows,
        *rows[::7],
        (600, 1, 0.0, 1.0, 2.0, START),
        (600, 2, 0.0, 2.0, 1.0, START),
    ]


def write_rows(path: Path, name: str, rows: list[tuple]) -> None:
    """Write one Parquet file with the schema of the table ``name``."""
    schema = pa.schema(
        [
            (column, _ARROW_TYPES[sql_type])
            for column, sql_type in map(str.split, SCHEMAS[name].split(","))
        ]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_all_tables(folder: Path, empty: bool = False) -> str:
    """Write every test table to ``folder`` as Parquet and return the directory path."""
    for make_rows in (
        ratings,
        movies,
        user_profiles,
        rating_lines,
        movie_lines,
        rating_events,
        scored_ratings,
    ):
        write_rows(
            folder / f"{make_rows.__name__}.parquet",
            make_rows.__name__,
            [] if empty else make_rows(),
        )
    return str(folder)
