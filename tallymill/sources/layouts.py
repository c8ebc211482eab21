"""Record layouts for the input files.

Some files have multiple layouts because the jobs that read them apply different validation rules.
"""

from dataclasses import replace

from tallymill.functions.text import WHITESPACE, split_all, split_fields, tokenize
from tallymill.sources.records import Field, Layout, MixedLayout

# emp_id|dept_id|salary|emp_info
EMPLOYEE = Layout(
    tokenize,
    "|",
    [
        Field("emp_id", "bigint", trim=True),
        Field("dept_id", trim=True),
        Field("salary", "int", trim=True),
        Field("emp_info", trim=True),
    ],
)
EMPLOYEE_WITH_TEXT_ID = replace(
    EMPLOYEE, fields=[Field("emp_id", trim=True), *EMPLOYEE.fields[1:]]
)

# product_id|price|code
PRODUCT = Layout(
    tokenize, "|", [Field("product_id", "bigint"), Field("price", "int"), Field("code")]
)
PRODUCT_AS_TEXT = replace(
    PRODUCT, fields=[Field(field.name) for field in PRODUCT.fields]
)
PRODUCT_WITH_EMPTY_FIELDS = replace(PRODUCT, splitter=split_fields)

# code|description
CODE = Layout(tokenize, "|", [Field("code"), Field("description")])
CODE_WITH_EMPTY_FIELDS = replace(CODE, splitter=split_fields)

# movie_id::title::genres and user::movie_id::rating::time
FILM = MixedLayout(
    split_fields,
    "::",
    {
        "movie": [Field("movie_id", "bigint"), Field("title"), Field("genres")],
        "rating": [
            Field("user_text"),
            Field("movie_id", "bigint"),
            Field("rating", "int"),
            Field("time_text"),
        ],
    },
)
RATING = Layout(
    split_fields, "::", FILM.relations["rating"], exact=True, skip_miscounted=True
)
MOVIE_AS_TEXT = Layout(
    split_fields, "::", [Field("movie_id"), Field("title"), Field("genres")]
)
GENRE_SEP = "|"

# region,month/day/year,vehicles,trips
TRIP = Layout(
    split_fields,
    ",",
    [
        Field("region"),
        Field("date", "date"),
        Field("vehicles", "int"),
        Field("trips", "int"),
    ],
    exact=True,
)

# video_id|uploader|age_days|category|length_s|view_count|rating
VIDEO = Layout(
    split_all,
    "|",
    [
        Field("video_id"),
        Field("uploader"),
        Field("age_days", "bigint", optional=True),
        Field("category"),
        Field("length_s", "bigint", optional=True),
        Field("view_count", "bigint", optional=True),
        Field("rating", "double", trim=True),
    ],
)
TOPIC_SEP = " & "

# row column value
CELL = Layout(
    tokenize,
    WHITESPACE,
    [Field("i", "bigint"), Field("j", "bigint"), Field("v", "int")],
)
CELL_SINGLE_SPACED = replace(CELL, splitter=split_all, sep=" ")

# x y
POINT = Layout(tokenize, WHITESPACE, [Field("x", "double"), Field("y", "double")])
