"""Small synthetic test tables with ties, nulls, duplicates and skewed keys."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from georec.sources.tables import TABLE_SCHEMAS

TEXTS = [
    "a",
    "A",
    " a",
    "",
    'q"uo,te',
    "back\\",
    "two\nlines",
    "cr\r\nlf",
    "\uffee",
    "😀",
    "NULL",
]
PRODUCT_IDS = ["A", "a", "B", "C", "D", "E", "F", "G", "😀", "\uffee", "", None]
IDS = [0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13, 14, 589, 2**32, 2**32 + 1, 2**62]
GENRES = ["Animation|Romance", "Romance|Romance", "", "|Documentary", "romance", None]
NUMBER_FIELDS = [
    "1",
    "2",
    " 3 ",
    '"4"',
    "+5",
    "4.5",
    "",
    "NULL",
    "x",
    "3000000000",
    "1e0",
]
TIME_FIELDS = [
    "2024-03-10 02:30:00",
    '"2024-04-01 23:59:59.5"',
    "2024-02-30 00:00:00",
    "NULL",
    "",
]
TEXT_FIELDS = ["plain", '"a, ""b"""', " x ", "", '""', "NULL", "c:\\"]


def write_edge_case_tables(folder: Path, size: int = 300, seed: int = 0) -> None:
    """Write every input table to ``folder``, the largest with about ``size`` rows."""
    rng = random.Random(seed)

    def skewed_choice(values):
        return values[0] if rng.random() < 1 / 3 else rng.choice(values)

    def maybe_null(value):
        return None if rng.random() < 0.1 else value

    def make_rows_with_duplicates(make_row, count=size):
        rows = [make_row() for _ in range(count)]
        return rows + rng.choices(rows, k=count // 4)

    def make_point():
        return maybe_null(55.75 + rng.randrange(7) / 1024), maybe_null(
            37.5 + rng.randrange(7) / 1024
        )

    def make_timestamp():
        hours = rng.choice([0, 0, 2.5, 5.999, 6, 12, 23.999])
        return maybe_null(
            datetime(2024, 2, 25) + timedelta(days=rng.randrange(18), hours=hours)
        )

    def make_trip():
        start, end = (
            (
                maybe_null(skewed_choice(IDS[-6:])),
                maybe_null(skewed_choice(TEXTS)),
                *make_point(),
            )
            for _ in range(2)
        )
        rider = (
            maybe_null(skewed_choice(IDS[:4])),
            maybe_null(skewed_choice(TEXTS[:4])),
            maybe_null(1990),
            maybe_null(1),
        )
        return (
            maybe_null(rng.randrange(-9, 900)),
            make_timestamp(),
            make_timestamp(),
            *start,
            *end,
            *rider,
        )

    def make_place(place_id):
        extreme_coords = [
            (90, 10),
            (89.9999, -170),
            (-8, 180),
            (-8, -179.9999),
            (91, 0),
        ]
        lat, lon = make_point() if rng.random() < 0.8 else rng.choice(extreme_coords)
        texts = [maybe_null(skewed_choice(TEXTS)) for _ in range(7)]
        return (
            place_id,
            maybe_null(skewed_choice(TEXTS)),
            1,
            *texts,
            maybe_null(2**31 - 1),
            None,
            lon,
            lat,
            None,
        )

    def make_zone(position):
        x = 37.5 + rng.randrange(5) / 1024
        y = 55.75 + rng.randrange(5) / 1024
        corners = rng.choice(
            [[(0, 0), (3, 0), (3, 3), (0, 3)], [(-2, 0), (0, -2), (2, 0), (0, 2)]]
        )
        ring = [[x + dx / 1024, y + dy / 1024] for dx, dy in [*corners, corners[0]]]
        return (
            position,
            skewed_choice(TEXTS),
            None,
            json.dumps({"type": "Polygon", "coordinates": [ring]}),
        )

    def make_rating(first_ids, second_ids):
        seconds = rng.choice(
            [1420070399, 1420070400, 1500000000, 1600000000, 1700000000]
        )
        return (
            skewed_choice(first_ids),
            skewed_choice(second_ids),
            maybe_null(rng.randint(1, 5)),
            maybe_null(seconds),
        )

    def make_product():
        related = [
            maybe_null(rng.choices(PRODUCT_IDS, k=rng.randrange(2))) for _ in range(2)
        ]
        asin = skewed_choice(PRODUCT_IDS)
        title = maybe_null(skewed_choice(TEXTS))
        brand = maybe_null(skewed_choice(TEXTS))
        return (asin, title, *[None] * 5, *related, None, brand, None, None)

    def make_raw_lines(make_line):
        intact_lines = make_rows_with_duplicates(make_line, size // 3 + 1)
        noisy_lines = [
            rng.choice([*[text] * 9, text[:-4], text + ",", "", "  "])
            for text in intact_lines
        ]
        return [
            (n, f"file-{n // 20}", n % 20 + 1, text)
            for n, text in enumerate(noisy_lines)
        ]

    def make_csv_lines(table_name):
        values_by_type = {"string": TEXT_FIELDS, "timestamp_ntz": TIME_FIELDS}
        columns = [
            values_by_type.get(f.dataType.typeName(), NUMBER_FIELDS)
            for f in TABLE_SCHEMAS[table_name]
        ]
        return make_raw_lines(lambda: ",".join(map(skewed_choice, columns)))

    def make_json_line():
        known_fields = {
            "asin": skewed_choice(PRODUCT_IDS),
            "imageURL": skewed_choice(TEXTS),
            "also_buy": maybe_null(PRODUCT_IDS[-2:]),
        }
        return json.dumps({"extra": {"title": "nested"}} | known_fields)

    tables = {
        "trips": make_rows_with_duplicates(make_trip),
        "places": [
            make_place(number * 2**31)
            for number in rng.sample(range(size), size // 2 + 1)
        ],
        "zone_features": [make_zone(position) for position in rng.sample(range(50), 6)],
        "movies": [
            (movie_id, skewed_choice(TEXTS), skewed_choice(GENRES))
            for movie_id in IDS[2:]
        ],
        "movie_ratings": make_rows_with_duplicates(lambda: make_rating(IDS, IDS[::-1])),
        "product_ratings": make_rows_with_duplicates(
            lambda: make_rating(PRODUCT_IDS, PRODUCT_IDS)
        ),
        "product_meta": make_rows_with_duplicates(make_product, size // 20 + 1),
        "trip_lines": make_csv_lines("trips"),
        "place_lines": make_csv_lines("places"),
        "movie_lines": make_csv_lines("movies"),
        "rating_lines": make_csv_lines("movie_ratings"),
        "product_lines": make_raw_lines(make_json_line),
    }
    for name, rows in tables.items():
        schema = to_arrow_schema(TABLE_SCHEMAS[name])
        columns = [list(column) for column in zip(*rows, strict=True)]
        pq.write_table(pa.table(columns, schema=schema), folder / f"{name}.parquet")

    elements = [0, 1, 2, -1, 1, 2, None, float("nan"), float("inf")]
    vectors = [
        maybe_null(rng.choices(elements, k=skewed_choice([3, 2]))) for _ in range(size)
    ]
    embeddings = {
        "vec_id": range(size),
        "embedding": pa.array(vectors, pa.list_(pa.float32())),
    }
    pq.write_table(pa.table(embeddings), folder / "embeddings.parquet")
