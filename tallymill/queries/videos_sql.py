"""DuckDB reference SQL for the video queries."""

from tallymill.queries.shared_sql import (
    decimal,
    fields,
    half_up,
    integer,
    lines,
    trimmed,
)

LOADED_VIDEOS = f"""
SELECT f[1] AS video_id, f[2] AS uploader, {integer("f[3]", "BIGINT")} AS age_days,
       f[4] AS category, {integer("f[5]", "BIGINT")} AS length_s,
       {integer("f[6]", "BIGINT")} AS view_count, {decimal(trimmed("f[7]"))} AS rating
FROM (SELECT string_split(line, '|') AS f FROM {lines("videos")})
WHERE rating IS NOT NULL
"""

TOP_CATEGORIES = f"""
SELECT row_number() OVER (ORDER BY round(avg(rating), 9) DESC, category)::INT AS place,
       category, avg(rating) AS avg_rating
FROM ({LOADED_VIDEOS})
GROUP BY category
QUALIFY place <= 10
"""

CATEGORY_MEANS = """
SELECT category, count(DISTINCT [uploader]) AS summaries, count(*) AS n,
       avg(rating) AS avg_rating, avg(length_s) AS avg_length_s
FROM videos
WHERE category IS NOT NULL AND length_s IS NOT NULL AND isfinite(rating)
GROUP BY category
"""

UPLOADER_MAJORITY_CATEGORY = """
SELECT uploader, category, count(*) AS votes,
       (sum(count(*)) OVER (PARTITION BY uploader))::BIGINT AS total_votes
FROM videos
WHERE uploader IS NOT NULL AND category IS NOT NULL
GROUP BY uploader, category
QUALIFY 1 = row_number() OVER (
    PARTITION BY uploader ORDER BY count(*) DESC, max(view_count) DESC NULLS LAST, category
)
"""

TOP_TOPICS = f"""
SELECT row_number() OVER (ORDER BY round(avg(rating), 9) DESC, topic)::INT AS place,
       topic, count(*) AS n, {half_up("avg(rating)", 4)} AS avg_rating
FROM (SELECT unnest({fields("category", "' & '")}) AS topic, rating FROM videos)
WHERE isfinite(rating)
GROUP BY topic
QUALIFY place <= 10
"""

CATEGORY_MEAN_RATINGS = """
SELECT category, count(*) AS n, avg(rating) AS avg_rating
FROM videos
WHERE isfinite(rating)
GROUP BY category
"""
