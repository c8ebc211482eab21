"""Generate a small dataset of edge cases and malformed records, with a third of the rows on one key.

All data, including the corrupted lines, is synthetic.
"""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TEXT = pa.string()
INT = pa.int32()
LONG = pa.int64()
REAL = pa.float64()

WORDS = [
    "a",
    "A",
    "\xe9",
    "e\u0301",
    "𝓋",
    "ｚ",
    "x\ty",
    "(a,1)",
    '"q"',
    "a\u2028",
    "\xa0",
    "%41",
]
EDGE_CASE_NUMBERS = [
    *[
        "+7",
        "-0",
        "007",
        " 5",
        "5\t",
        "1.0",
        "1e3",
        "",
        "-",
        "٣",
        "5\u0085",
        "0x1F",
        "5d",
    ],
    *["NaN", "Infinity", "1e999", ".", "+.5", "5.", "45e-1", str(2**31), str(2**63)],
]
EDGE_CASE_DATES = [
    *[
        "2/29/2023",
        "2/29/2024",
        "02/09/0023",
        "1/1/1",
        "1/1/0",
        "10/10/1582",
        "2/29/1500",
        "",
    ],
    *[
        "13/1/2023",
        "0/1/2023",
        "1/1/02023",
        "0001/0002/2023",
        "2023-01-05",
        "1/1/2023/",
        " 1/1/23",
    ],
]
GENRES = ["Fantasy", "Dark Fantasy", "fantasy", "Drama", " Drama", "", "é", "𝓋", "ｚ"]
CATEGORIES = [
    *"ABCDEFGHIJa",
    "",
    "A & B",
    "A & A",
    " & B",
    "A & ",
    " & ",
    "A &  & B",
    "A & & B",
]


def write(output_dir: Path, empty: bool = False, seed: int = 7) -> str:
    generator = _EdgeCaseGenerator(seed)
    for name, (columns, rows) in generator.tables().items():
        schema = pa.schema(columns.items())
        records = (
            [] if empty else [dict(zip(columns, row, strict=True)) for row in rows]
        )
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


class _EdgeCaseGenerator(random.Random):
    def tables(self) -> dict[str, tuple[dict, list[tuple]]]:
        file_columns = {"file_name": TEXT, "content": TEXT}
        return {
            "input_lines": (
                {"folder": TEXT, "file_name": TEXT, "line": TEXT},
                self.input_lines(),
            ),
            "train_bitmaps": (file_columns, self.bitmaps(150)),
            "test_bitmaps": (file_columns, self.bitmaps(40)),
            "ratings": (
                {
                    "user_id": LONG,
                    "movie_id": LONG,
                    "rating": INT,
                    "rated_at": pa.timestamp("us"),
                },
                self.rows(900, self.rating)
                + [(None, 2 + n % 2 * 2, 3, None) for n in range(40)],
            ),
            "movies": (
                {"movie_id": LONG, "title": TEXT, "genres": TEXT},
                [
                    (n, self.maybe(self.word()), self.maybe(self.genres()))
                    for n in range(0, 140, 2)
                ],
            ),
            "employees": (
                {"emp_id": LONG, "dept_id": TEXT, "salary": INT, "emp_info": TEXT},
                self.rows(300, self.employee),
            ),
            "products": (
                {"product_id": LONG, "price": INT, "code": TEXT},
                self.rows(
                    300,
                    lambda: (
                        self.key(50),
                        self.maybe(self.big()),
                        self.maybe(self.code()),
                    ),
                ),
            ),
            "product_codes": (
                {"code": TEXT, "description": TEXT},
                self.rows(25, lambda: (self.code(), self.choice([None, "", *WORDS]))),
            ),
            "matrix_cells": (
                {"matrix_name": TEXT, "i": LONG, "j": LONG, "v": INT},
                self.rows(700, self.cell) + [("void", 1, 1, None)],
            ),
            "points": (
                {"point_id": LONG, "x": REAL, "y": REAL},
                [(n * 7 % 401, *self.point()) for n in range(400)],
            ),
            "daily_trips": (
                {"region": TEXT, "trip_date": TEXT, "vehicles": INT, "trips": INT},
                self.rows(300, self.report)
                + [("never", "soon", 1, 1), ("idle", "1/2/2023", 0, 0)],
            ),
            "videos": (
                {"video_id": TEXT, "uploader": TEXT, "age_days": INT, "category": TEXT}
                | {"length_s": INT, "view_count": LONG, "rating": REAL},
                self.rows(300, self.video),
            ),
            "documents": (
                {"doc_id": LONG, "text": TEXT, "lang": TEXT},
                [
                    (n, self.maybe(self.prose(" \n\r")), self.maybe(self.choice("eEf")))
                    for n in range(60)
                ],
            ),
            "embeddings": (
                {"vec_id": LONG, "embedding": pa.list_(pa.float32()), "label": INT},
                [
                    (n * 7 % 401, self.embedding(), self.maybe(self.key(4)))
                    for n in range(300)
                ],
            ),
            "dispatch_deliveries": (
                {"file_name": TEXT, "delivery_no": INT, "line": TEXT},
                self.deliveries(),
            ),
        }

    def rows(self, count, make_row) -> list[tuple]:
        """Generate rows with some duplicates, including many copies of the first row."""
        base_rows = [make_row() for _ in range(count)]
        return base_rows + base_rows[: count // 10] + base_rows[:1] * (count // 8)

    def maybe(self, value):
        return None if self.random() < 0.08 else value

    def mostly(self, value, edge_cases):
        return self.choice(edge_cases) if self.random() < 0.1 else value

    def key(self, count: int) -> int:
        return 0 if self.random() < 1 / 3 else self.randrange(count)

    def big(self) -> int:
        return self.choice(
            [0, -1, 3_499_999, 3_500_000, 2**31 - 1, self.randrange(5_000_000)]
        )

    def word(self) -> str:
        return self.choice(WORDS)

    def code(self) -> str:
        return self.mostly(f"K{self.key(20)}", ["k0", "K0 ", "K 0", ""])

    def genres(self) -> str:
        return "|".join(self.choices(GENRES, k=self.randrange(4)))

    def date(self) -> str:
        return self.mostly(
            f"{self.randint(1, 12)}/{self.randint(1, 28):02}/2024", EDGE_CASE_DATES
        )

    def prose(self, separators: str) -> str:
        words = [
            self.word() + self.choice(["", "1", "2"]) for _ in range(self.randrange(9))
        ]
        return "".join(
            word + self.choice(separators) * self.randrange(3) for word in ["", *words]
        )

    def rating(self) -> tuple:
        rated_at = datetime(2024, 4, 6, 22) + timedelta(hours=self.key(30))
        values = (
            self.key(150),
            self.key(80),
            self.choice([0, 1, 4, 5, 10, -3]),
            rated_at,
        )
        return tuple(map(self.maybe, values))

    def employee(self) -> tuple:
        info = self.choice([*WORDS, "a|b", "two\r\nlines", ""])
        return self.key(90) + 2**33, *map(self.maybe, (self.code(), self.big(), info))

    def cell(self) -> tuple:
        name = self.choice(["a", "a", "b", "c", "A", "tall", "small"])
        i, j = (self.mostly(self.key(25), [-1, 100, 2**40]) for _ in "ij")
        return name, i, j, self.maybe(self.mostly(self.randint(-2, 2), [1000]))

    def point(self) -> tuple:
        draw = self.random()
        if draw < 1 / 3:
            return self.choice([0.0, -0.0]), 0.0
        if draw < 0.6:
            return float(self.randint(-3, 3) * 10), float(self.randint(-3, 3) * 10)
        if draw < 0.7:
            return 50 + self.gauss(0, 1e-9), 50 + self.gauss(0, 1e-9)
        edge_cases = [None, math.nan, math.inf, -math.inf, 3e4]
        return self.mostly(self.gauss(20, 50), edge_cases), self.mostly(
            self.gauss(-20, 50), edge_cases
        )

    def report(self) -> tuple:
        return tuple(
            map(self.maybe, (self.code(), self.date(), self.key(3), self.big()))
        )

    def video(self) -> tuple:
        rating = self.mostly(self.randrange(21) / 4, [math.nan, math.inf, -0.25])
        views = self.mostly(self.key(5), [-(2**63), 2**62])
        values = (
            self.code(),
            self.key(900),
            self.choice(CATEGORIES),
            60,
            views,
            rating,
        )
        return f"v{self.key(200)}", *map(self.maybe, values)

    def embedding(self) -> list | None:
        if self.random() < 1 / 3:
            return [0.5] * 64
        centre = self.randrange(4)
        vector = [0.5] + [self.gauss(centre, 0.1) for _ in range(63)]
        invalid_vectors = [
            None,
            [],
            vector[:9],
            [*vector, 1.0],
            [None, *vector[1:]],
            [math.nan, *vector[1:]],
        ]
        return self.mostly(vector, invalid_vectors)

    def bitmaps(self, count: int) -> list[tuple]:
        files = {}
        for n in range(count):
            label = self.key(5)
            active_pixels = {self.randrange(60) for _ in range(label * 2)} | set(
                range(99, 99 + label * 90)
            )
            pixels = "".join(
                self.choice("1119") if label and i in active_pixels else "0"
                for i in range(1024)
            )
            lines = [pixels[i : i + 32] for i in range(0, 1024, 32)]
            grid = "\n".join(lines)
            edge_case_grids = [
                "",
                "\r\n".join(lines),
                "7 x\n".join([*lines, "more"]),
                grid[:-1],
                "٣" + grid,
            ]
            files[f"{label}_{n}.txt"] = self.mostly(grid, edge_case_grids)
        edge_case_names = [
            "_3.txt",
            ".3",
            "..",
            "3",
            "003.x_y",
            "1234567890_1",
            "2_a b+%41:é*",
            "file_name=1_",
        ]
        return [
            *files.items(),
            *((name, grid) for name in edge_case_names),
            ("1_empty.txt", ""),
        ]

    def input_lines(self) -> list[tuple]:
        def make_number(value) -> str:
            return self.mostly(str(value), EDGE_CASE_NUMBERS)

        def make_cell(num_rows: int, num_cols: int) -> list[str]:
            return [
                make_number(self.key(num_rows)),
                make_number(self.key(num_cols)),
                make_number(self.randint(-3, 3)),
            ]

        def make_movie() -> list[str]:
            return [
                make_number(self.key(40)),
                self.choice([*WORDS, "", "T:"]),
                self.genres(),
            ]

        def make_rating() -> list[str]:
            return [
                self.word(),
                make_number(self.key(50)),
                make_number(self.randint(-1, 5)),
                self.word(),
            ]

        def make_video() -> list[str]:
            rating = make_number(self.randrange(21) / 4)
            return [
                "v",
                self.word(),
                make_number(3),
                self.choice(CATEGORIES),
                make_number(9),
                make_number(7),
                rating,
            ]

        def make_employee() -> list[str]:
            return [
                make_number(self.key(50) + 2**33),
                self.code(),
                make_number(self.big()),
                self.word(),
            ]

        layouts = [
            ("employees", ["staff.txt", "007", "a b+%41:é*"], "|", make_employee),
            (
                "relations",
                ["relation_a", "x_relation_a"],
                "|",
                lambda: [make_number(1), make_number(9), self.code()],
            ),
            ("relations", ["Relation_A"], "|", lambda: [self.code(), self.word()]),
            (
                "matrices",
                ["matrix_a", "matrix_b", "matrix_a.old"],
                " ",
                lambda: make_cell(15, 15),
            ),
            ("matrices", ["matrix_b"], "\t\f", lambda: make_cell(15, 15)),
            ("dense", ["matrix_a", "matrix_b"], " ", lambda: make_cell(14, 10)),
            (
                "points",
                ["1", "01"],
                " ",
                lambda: [self.mostly(str(self.key(90)), WORDS), make_number(1.5)],
            ),
            ("films", ["movies.dat", "mixed.dat"], "::", make_movie),
            ("films", ["movies.dat", "ratings.dat"], "::", make_rating),
            (
                "trips",
                ["a b+%41:é", "2"],
                ",",
                lambda: [self.code(), self.date(), make_number(2), make_number(-4)],
            ),
            ("videos", ["crawl.txt"], "|", make_video),
            ("prose", ["one.txt", "two.gz"], " ", lambda: [self.prose(" ")]),
        ]
        return [
            (folder, name, line)
            for folder, names, sep, make_fields in layouts
            for name in names
            for line in self.rows(80, lambda: self.damaged(make_fields(), sep))
        ]

    def deliveries(self) -> list[tuple]:
        def make_line() -> str | None:
            counts = [
                self.mostly(str(self.randint(-3, 3)), EDGE_CASE_NUMBERS)
                for _ in range(2)
            ]
            return self.maybe(self.damaged([self.code(), self.date(), *counts], ","))

        versions = {
            "007": [-1, 9],
            "7": [-1],
            "a b+%41:é*": [-1, 4],
            "_late": [4],
            "new": [9],
        }
        delivery_rows = [
            (name, delivery_no, line)
            for name, delivery_numbers in versions.items()
            for delivery_no in delivery_numbers
            for line in self.rows(40, make_line)
        ]
        return [
            *delivery_rows,
            ("a b+%41:é*", 9, None),
            ("_late", 9, None),
            ("new", 4, None),
        ]

    def damaged(self, fields: list[str], sep: str) -> str:
        line = sep.join(fields)
        corrupted_lines = [
            "",
            sep * 3,
            line + sep,
            line + sep * 2,
            line + sep + sep[0],
            sep + line,
            line + sep + "extra",
            sep.join(fields[:-1]),
            (sep * 2).join(fields),
            f" {sep}\t".join(fields),
        ]
        return self.choice(corrupted_lines) if self.random() < 0.25 else line
