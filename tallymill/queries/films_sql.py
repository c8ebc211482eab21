"""Reference DuckDB SQL for the expected results of the film queries."""

from tallymill.queries.shared_sql import fields, half_up, integer, lines, tokens

_FIELDS = f"""(SELECT file_name, {fields("line", "'::'")} AS f FROM {lines("films")})"""

_LISTED_GENRES = f"""(
    SELECT len(f) AS field_count, unnest({fields("f[3]", "'|'")}) AS genre
    FROM {_FIELDS}
    WHERE file_name = 'movies.dat' AND len(f) >= 3
)"""

_MOVIE_GENRES = f"""(
    SELECT movie_id, unnest(list_distinct({tokens("genres", "|")})) AS genre FROM movies
)"""

GENRE_COUNTS = f"""
SELECT genre, count(*) AS movies FROM {_LISTED_GENRES} WHERE field_count = 3 GROUP BY genre
"""

GENRE_COUNT_TUPLES = f"""
SELECT genre, count(*) AS movies, concat('(', genre, ',', count(*), ')') AS out_line
FROM {_LISTED_GENRES}
GROUP BY genre
"""

LOADED_FILMS = f"""
SELECT 'movie' AS relation, {integer("f[1]", "BIGINT")} AS movie_id, f[2] AS title, f[3] AS genres,
       NULL AS user_text, NULL AS rating, NULL AS time_text
FROM {_FIELDS}
WHERE len(f) = 3 AND movie_id IS NOT NULL
UNION ALL
SELECT 'rating', {integer("f[2]", "BIGINT")} AS movie_id, NULL, NULL,
       f[1], {integer("f[3]", "INT")} AS rating, f[4]
FROM {_FIELDS}
WHERE len(f) = 4 AND movie_id IS NOT NULL AND rating IS NOT NULL
"""

TOP_FANTASY_MOVIE_LINES = f"""
WITH films AS ({LOADED_FILMS}),
candidates AS (
    SELECT movie_id, max(title) AS title FROM films WHERE contains(genres, 'Fantasy') GROUP BY ALL
),
means AS (SELECT movie_id, coalesce(avg(rating), 0) AS mean FROM films GROUP BY ALL)
SELECT row_number() OVER (ORDER BY mean DESC, movie_id)::INT AS place,
       movie_id, title, {half_up("mean", 1)} AS avg_rating
FROM candidates JOIN means USING (movie_id)
QUALIFY place <= 10
"""

MERGED_MOVIE_MEANS = f"""
SELECT movie_id, count(*) AS n, sum(rating)::BIGINT AS rating_sum, avg(rating) AS avg_rating,
       CASE WHEN bool_and(is_new) THEN 'inserted'
            WHEN bool_or(is_new) THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM (
    SELECT movie_id, rating, false AS is_new FROM ratings
    UNION ALL
    SELECT movie_id, rating, true FROM ({LOADED_FILMS})
)
WHERE movie_id IS NOT NULL AND rating IS NOT NULL
GROUP BY movie_id
"""

MOVIE_GENRE_ROWS = f"""
SELECT movie_id, (generate_subscripts(pieces, 1) - 1)::INT AS pos, unnest(pieces) AS genre, title
FROM (SELECT *, {fields("genres", "'|'")} AS pieces FROM movies WHERE genres <> '')
"""

MOVIE_MEAN_RATINGS = """
SELECT movie_id, title, count(rating) AS n, coalesce(avg(rating), 0) AS avg_rating
FROM movies LEFT JOIN ratings USING (movie_id)
GROUP BY movie_id, title
"""

TOP_FANTASY_MOVIES = f"""
SELECT row_number() OVER (ORDER BY rated.avg_rating DESC, movie_id)::INT AS place,
       movie_id, rated.title, n, {half_up("rated.avg_rating", 1)} AS avg_rating
FROM ({MOVIE_MEAN_RATINGS}) rated JOIN movies USING (movie_id)
WHERE contains(genres, 'Fantasy')
QUALIFY place <= 10
"""

TOP_OFTEN_RATED_MOVIES = f"""
SELECT row_number() OVER (ORDER BY rated.avg_rating DESC, movie_id)::INT AS place,
       movie_id, title, n, {half_up("rated.avg_rating", 1)} AS avg_rating
FROM ({MOVIE_MEAN_RATINGS}) rated
WHERE n >= 20
QUALIFY place <= 10
"""

TITLED_RATINGS = """
SELECT movie_id, user_id, rating, rated_at, title FROM ratings JOIN movies USING (movie_id)
"""

DISTINCT_RATINGS = """
SELECT user_id, movie_id, rating, rated_at, count(*) AS copies FROM ratings GROUP BY ALL
"""

MOVIE_RATING_HISTORY = """
SELECT movie_id,
       row_number() OVER (
           PARTITION BY movie_id
           ORDER BY rated_at DESC NULLS LAST, user_id NULLS LAST, rating NULLS LAST
       ) AS seq,
       rated_at, user_id, rating
FROM ratings
WHERE movie_id IS NOT NULL
"""

TOP_MOVIES_PER_GENRE = f"""
SELECT genre,
       row_number() OVER (
           PARTITION BY genre ORDER BY rated.avg_rating DESC, movie_id
       )::INT AS place,
       movie_id, title, n, {half_up("rated.avg_rating", 1)} AS avg_rating
FROM ({MOVIE_MEAN_RATINGS}) rated JOIN {_MOVIE_GENRES} USING (movie_id)
QUALIFY place <= 10
"""

GENRE_RATING_SUMMARY = f"""
SELECT genre, count(DISTINCT movie_id) AS movies,
       count(DISTINCT movie_id) FILTER (rating IS NOT NULL) AS rated_movies,
       count(rating) AS n, coalesce(avg(rating), 0) AS avg_rating
FROM {_MOVIE_GENRES} LEFT JOIN ratings USING (movie_id)
GROUP BY genre
"""

USER_FAVOURITE_GENRE = f"""
SELECT user_id, genre, count(*) AS votes, avg(rating) AS avg_rating
FROM ratings JOIN {_MOVIE_GENRES} USING (movie_id)
WHERE user_id IS NOT NULL AND rating IS NOT NULL
GROUP BY user_id, genre
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, sum(rating) DESC, genre) = 1
"""

EXACT_GENRE_AUDIENCE = f"""
SELECT genre, count(*) AS n, count(DISTINCT user_id) AS users
FROM ratings JOIN {_MOVIE_GENRES} USING (movie_id)
WHERE user_id IS NOT NULL AND rating IS NOT NULL
GROUP BY genre
"""

MOVIES_RATED_TOGETHER = """
WITH seen AS (SELECT DISTINCT user_id, movie_id FROM ratings WHERE rating IS NOT NULL)
SELECT a.movie_id,
       row_number() OVER (PARTITION BY a.movie_id ORDER BY count(*) DESC, b.movie_id)::INT AS place,
       b.movie_id AS other_movie_id, count(*) AS shared_users
FROM seen a JOIN seen b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
GROUP BY a.movie_id, b.movie_id
QUALIFY place <= 5
"""

RECOMMENDED_MOVIES = """
WITH rated AS (
    SELECT user_id, movie_id, max(rating) AS rating
    FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
    GROUP BY ALL
), neighbours AS (
    SELECT a.movie_id, b.movie_id AS other, count(*) AS overlap
    FROM rated a JOIN rated b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id
    QUALIFY row_number() OVER (PARTITION BY a.movie_id ORDER BY count(*) DESC, b.movie_id) <= 20
), candidates AS (
    SELECT user_id, other AS movie_id, sum(rating * overlap)::BIGINT AS score
    FROM rated JOIN neighbours USING (movie_id)
    GROUP BY user_id, other
)
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id)::INT AS place,
       movie_id, score
FROM candidates ANTI JOIN rated USING (user_id, movie_id)
QUALIFY place <= 5
"""

DAILY_MOVIE_RATINGS = """
SELECT movie_id, rated_at::DATE AS rating_day, count(*) AS n, avg(rating) AS avg_rating
FROM (SELECT DISTINCT * FROM ratings)
WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND rated_at IS NOT NULL
GROUP BY ALL
"""

CATALOGUE_GENRE_COUNTS = f"""
SELECT genre, count(*) AS movies
FROM (SELECT unnest({fields("genres", "'|'")}) AS genre FROM movies)
GROUP BY genre
"""
