"""Test queries on small synthetic tables against hand-computed results."""

import pytest

from tallymill.queries import films, products, trips, vectors
from tallymill.sources import tables
from tests.helpers import assert_same_rows, write_parquet


def make_padded_vector(*leading_values: float) -> list[float]:
    return [*leading_values, *[0.0] * (64 - len(leading_values))]


# 2 January 2023 was a Monday.
TABLES = {
    "movies": (
        "movie_id bigint, title string, genres string",
        [
            (1, "One", "War|Drama|War"),
            (2, "Two", "Drama||"),
            (3, "Three", "Noir"),
            (4, None, None),
        ],
    ),
    "ratings": (
        tables.RATINGS_SCHEMA,
        [
            *[(10, 1, 4), (10, 2, 2), (10, 2, 3), (10, 9, 5)],
            *[(11, 1, 5), (11, 3, None)],
            *[(12, 2, 1), (12, 9, 2), (None, 2, 3)],
            *[(None, 4, 4)] * 15,
            *[(None, 4, 5)] * 5,
        ],
    ),
    "daily_trips": (
        tables.DAILY_TRIPS_SCHEMA,
        [
            *[
                ("A", "1/2/2023", 1, 4),
                ("A", "01/09/2023", 3, 6),
                ("A", "1/5/2023", 9, 10),
            ],
            *[
                ("A", "2/30/2023", 1, 99),
                ("A", "1/3/2023", None, 99),
                (None, "1/3/2023", 1, 99),
            ],
            ("", "1/8/2023", 0, -2),
        ],
    ),
    "products": (
        tables.PRODUCTS_SCHEMA,
        [
            (1, 10, "a"),
            (1, 10, "a"),
            (2, 40, "b"),
            (3, None, "b"),
            (4, None, "A"),
            (5, None, None),
        ],
    ),
    "product_codes": (
        "code string, description string",
        [("a", "Books"), ("a", "Toys"), ("a", None), ("b", "Toys"), ("c", "Unused")],
    ),
    "embeddings": (
        "vec_id bigint, embedding array<float>, label int",
        [
            *[
                (1, make_padded_vector(0, 0), 7),
                (2, make_padded_vector(0, 0), 7),
                (3, make_padded_vector(9, 12), 7),
                (4, [1.0], 7),
            ],
            *[(5, make_padded_vector(1, 1), 8), (6, make_padded_vector(2, 2), None)],
        ],
    ),
}

WEEKDAYS = ["MON", "TUE", "WED", "THR", "FRI", "SAT", "SUN"]
TRIP_TOTALS_BY_REGION_WEEKDAY = {
    ("A", "MON"): (2, 10, 4),
    ("A", "THR"): (1, 10, 9),
    ("", "SUN"): (1, -2, 0),
}

EXPECTED = {
    films.user_favourite_genre: [
        (10, "Drama", 3, 3.0),
        (11, "Drama", 1, 5.0),
        (12, "Drama", 1, 1.0),
    ],
    films.genre_rating_summary: [
        ("War", 1, 1, 2, 4.5),
        ("Drama", 2, 2, 6, 3.0),
        ("Noir", 1, 0, 0, 0.0),
    ],
    films.top_movies_with_min_ratings: [(1, 4, None, 20, 4.3)],
    films.recommend_movies: [(11, 1, 2, 5), (11, 2, 9, 5), (12, 1, 1, 3)],
    trips.region_weekday_grid: [
        (
            region,
            day_index,
            day,
            *TRIP_TOTALS_BY_REGION_WEEKDAY.get((region, day), (0, 0, 0)),
        )
        for region in ("A", "")
        for day_index, day in enumerate(WEEKDAYS)
    ],
    trips.busiest_weekday_per_region: [
        ("A", "MON", 10, 4, 2.5),
        ("", "SUN", -2, 0, None),
    ],
    products.price_summary_by_description: [
        ("Toys", 4, 3, 60, 20.0),
        ("", 2, 0, None, None),
    ],
    vectors.label_spread: [(7, 3, 20 / 3, 10.0), (8, 1, 0.0, 0.0)],
}


@pytest.fixture(scope="module")
def example_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("examples")
    for name, (schema, rows) in TABLES.items():
        write_parquet(data_dir / f"{name}.parquet", rows, schema)
    return str(data_dir)


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_matches_hand_computed_results(spark, example_dir, query):
    assert_same_rows(query(spark, example_dir), EXPECTED[query])
