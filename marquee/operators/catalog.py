"""Catalogue reads: genre labels, search, the publishable feed and the spotlight.

Per-movie lists (genres, upcoming shows, reviews) are built with hash
aggregates on the child table and joined to movies afterwards; each list is
bounded by what one movie holds, never by the size of the catalogue.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee import config
from marquee.functions.text import col_of, like_pattern
from marquee.operators.reviews import approved_reviews
from marquee.operators.schedule import upcoming_showtimes
from marquee.sources.tables import Tables


def genre_labels(movie_genres: DataFrame) -> DataFrame:
    """movie_id, genres: distinct names, sorted by binary order, joined by ', '.

    The bridge is de-duplicated on (movie_id, genre_name) with a map-side
    partial aggregate before the shuffle; a movie holds a handful of genres,
    so the per-movie list stays tiny.
    """
    pairs = movie_genres.select("movie_id", "genre_name").dropDuplicates()
    return pairs.groupBy("movie_id").agg(
        F.array_join(F.array_sort(F.collect_list("genre_name")), ", ").alias("genres")
    )


def movie_genre_list(t: Tables) -> DataFrame:
    """Every movie with its genre label, null when it has no genre rows."""
    movies = t.movies.select(F.col("id").alias("movie_id"))
    return movies.join(genre_labels(t.movie_genres), "movie_id", "left").select("movie_id", "genres")


MOVIE_GENRE_LIST_SQL = """
SELECT m.id AS movie_id, g.genres
FROM movies m
LEFT JOIN (SELECT movie_id, string_agg(DISTINCT genre_name, ', ' ORDER BY genre_name) AS genres
           FROM movie_genres GROUP BY movie_id) g ON g.movie_id = m.id
"""

MOVIE_COLUMNS = ["id", "title", "description", "duration_minutes", "language", "age_rating", "release_date",
                 "status", "poster_url", "backdrop_url", "trailer_url"]


def movies_with_genres(t: Tables) -> DataFrame:
    g = genre_labels(t.movie_genres).withColumnRenamed("movie_id", "id")
    return t.movies.join(g, "id", "left").select(*MOVIE_COLUMNS, "genres")


def movie_search(t: Tables, q: str = " har_or ", status: str = "now_showing") -> DataFrame:
    """Catalogue search by title pattern and exact status.

    In `q`, `%` matches any run of characters and `_` any one character;
    case is ignored by comparing lower case. A blank parameter is skipped.
    """
    movies = t.movies
    q = (q or "").strip()
    status = (status or "").strip()
    if q:
        movies = movies.filter(F.lower("title").like(like_pattern(q.lower())))
    if status:
        movies = movies.filter(F.col("status") == status)
    g = genre_labels(t.movie_genres).withColumnRenamed("movie_id", "id")
    return (
        movies.join(g, "id", "left").select(*MOVIE_COLUMNS, "genres")
        .orderBy(F.desc("release_date"), F.desc("id"))
    )


MOVIE_SEARCH_SQL = """
SELECT m.*, g.genres
FROM movies m
LEFT JOIN (SELECT movie_id, string_agg(DISTINCT genre_name, ', ' ORDER BY genre_name) AS genres
           FROM movie_genres GROUP BY movie_id) g ON g.movie_id = m.id
WHERE lower(m.title) LIKE '%har_or%' AND m.status = 'now_showing'
"""


def movie_multi_field_search(t: Tables, q: str = " 100% ") -> DataFrame:
    """Admin filter: title, language, status or age rating contains q literally, ignoring case."""
    q = (q or "").strip().lower()
    cols = ["id", "title", "language", "status", "age_rating"]
    if not q:
        return t.movies.select(*cols)
    needle = F.lit(q)
    hit = None
    for c in ["title", "language", "status", "age_rating"]:
        cond = F.coalesce(F.contains(F.lower(c), needle), F.lit(False))
        hit = cond if hit is None else hit | cond
    return t.movies.filter(hit).select(*cols)


MOVIE_MULTI_FIELD_SEARCH_SQL = """
SELECT id, title, language, status, age_rating FROM movies
WHERE contains(lower(title), '100%') OR contains(lower(language), '100%')
   OR contains(lower(status), '100%') OR contains(lower(age_rating), '100%')
"""


def _js_trim(c: Column) -> Column:
    return F.regexp_replace(c, r"^[\s\x{00A0}\x{FEFF}]+|[\s\x{00A0}\x{FEFF}]+$", "")


def resolve_image(path: Column | str, fallback: str) -> Column:
    """Public path of an uploaded image.

    Blank gives the fallback; absolute URLs (http, https in any case, or
    protocol-relative), data: and blob: URIs and rooted paths stay as they
    are; `uploads/x` gains a leading slash; a bare name goes under /uploads/.
    """
    p = _js_trim(col_of(path))
    keep = (
        F.lower(p).startswith("http://") | F.lower(p).startswith("https://") | p.startswith("//")
        | p.startswith("data:") | p.startswith("blob:") | p.startswith("/")
    )
    return (
        F.when(p.isNull() | (p == ""), F.lit(fallback))
        .when(keep, p)
        .when(p.startswith("uploads/"), F.concat(F.lit("/"), p))
        .otherwise(F.concat(F.lit("/uploads/"), p))
    )


def _label(c: str, missing: str) -> Column:
    return F.when(F.col(c).isNull() | (F.col(c) == ""), F.lit(missing)).otherwise(F.col(c))


def catalog_feed(t: Tables) -> DataFrame:
    """Publishable listing of every movie with resolved images and labels."""
    m = movies_with_genres(t)
    backdrop_src = F.when(F.col("backdrop_url").isNull() | (F.col("backdrop_url") == ""), F.col("poster_url")) \
        .otherwise(F.col("backdrop_url"))
    status_label = F.lit(config.STATUS_LABEL_OTHER)
    for status, label in config.STATUS_LABELS.items():
        status_label = F.when(F.col("status") == status, F.lit(label)).otherwise(status_label)
    return m.select(
        "id", "title",
        resolve_image("poster_url", config.POSTER_PLACEHOLDER).alias("poster"),
        resolve_image(backdrop_src, config.BACKDROP_PLACEHOLDER).alias("backdrop"),
        status_label.alias("status_label"),
        _label("language", config.LANGUAGE_MISSING_LABEL).alias("language_label"),
        _label("age_rating", config.AGE_MISSING_LABEL).alias("age_label"),
        F.coalesce("genres", F.lit(config.GENRE_MISSING_LABEL)).alias("genre_label"),
    )


def _sql_resolve(p: str, fallback: str) -> str:
    t = f"regexp_replace({p}, '^\\s+|\\s+$', '', 'g')"
    return (
        f"CASE WHEN {t} IS NULL OR {t} = '' THEN '{fallback}' "
        f"WHEN lower({t}) LIKE 'http://%' OR lower({t}) LIKE 'https://%' OR {t} LIKE '//%' "
        f"OR {t} LIKE 'data:%' OR {t} LIKE 'blob:%' OR {t} LIKE '/%' THEN {t} "
        f"WHEN {t} LIKE 'uploads/%' THEN '/' || {t} ELSE '/uploads/' || {t} END"
    )


CATALOG_FEED_SQL = f"""
SELECT m.id, m.title,
       {_sql_resolve('m.poster_url', config.POSTER_PLACEHOLDER)} AS poster,
       {_sql_resolve("CASE WHEN m.backdrop_url IS NULL OR m.backdrop_url = '' THEN m.poster_url ELSE m.backdrop_url END",
                     config.BACKDROP_PLACEHOLDER)} AS backdrop,
       CASE m.status WHEN 'now_showing' THEN 'Now showing' WHEN 'upcoming' THEN 'Coming soon'
            ELSE 'Archived' END AS status_label,
       CASE WHEN m.language IS NULL OR m.language = '' THEN 'Language not specified' ELSE m.language END
         AS language_label,
       CASE WHEN m.age_rating IS NULL OR m.age_rating = '' THEN 'NR' ELSE m.age_rating END AS age_label,
       COALESCE(g.genres, 'Cinema release') AS genre_label
FROM movies m
LEFT JOIN (SELECT movie_id, string_agg(DISTINCT genre_name, ', ' ORDER BY genre_name) AS genres
           FROM movie_genres GROUP BY movie_id) g ON g.movie_id = m.id
"""


def next_showtime(t: Tables, as_of: dt.datetime = config.SNAPSHOT_AS_OF) -> DataFrame:
    """Each movie's first upcoming show, labelled `screen_type · HH:mm` for cards.

    The first show is a min over a struct ordered by the sort keys: a hash
    aggregate with a map-side partial step, so a movie with many shows is
    reduced before the shuffle instead of being sorted in one task.
    """
    up = upcoming_showtimes(t, as_of)
    first = up.groupBy("movie_id").agg(
        F.min(F.struct("show_date", "start_time", "screen_name", "showtime_id", "screen_type")).alias("f")
    )
    f = F.col("f")
    kind = F.when(f["screen_type"].isNull() | (f["screen_type"] == ""), f["screen_name"]).otherwise(f["screen_type"])
    return first.select(
        "movie_id", f["showtime_id"].alias("showtime_id"), f["show_date"].alias("show_date"),
        f["start_time"].alias("start_time"),
        F.concat(kind, F.lit(" · "), F.substring(f["start_time"], 1, 5)).alias("label"),
    )


NEXT_SHOWTIME_SQL = """
WITH up AS (
  SELECT s.id AS showtime_id, s.movie_id, s.show_date, s.start_time, sc.name AS screen_name, sc.screen_type,
         row_number() OVER (PARTITION BY s.movie_id ORDER BY s.show_date, s.start_time, sc.name, s.id) AS rn
  FROM showtimes s JOIN screens sc ON sc.id = s.screen_id
  WHERE s.status = 'scheduled'
    AND strptime(CAST(s.show_date AS VARCHAR) || ' ' || s.start_time, '%Y-%m-%d %H:%M:%S')
        >= TIMESTAMP '2027-01-10 10:00:00')
SELECT movie_id, showtime_id, show_date, start_time,
       CASE WHEN screen_type IS NULL OR screen_type = '' THEN screen_name ELSE screen_type END
         || ' · ' || substr(start_time, 1, 5) AS label
FROM up WHERE rn = 1
"""


def pinned_movie_id(app_settings: DataFrame) -> DataFrame:
    """pin: the featured setting read as its leading unsigned integer (one row at most)."""
    digits = F.regexp_extract(F.col("setting_value"), r"^\s*([0-9]+)", 1)
    return app_settings.filter(F.col("setting_key") == config.FEATURED_KEY).select(
        F.when(digits != "", digits.try_cast("bigint")).alias("pin")
    ).filter(F.col("pin").isNotNull())


def featured_movie(t: Tables, as_of: dt.datetime = config.SNAPSHOT_AS_OF) -> DataFrame:
    """The home-page spotlight: the pinned now-showing movie, else the newest one."""
    # The settings table holds a handful of keys and never grows with the data.
    pin = F.broadcast(pinned_movie_id(t.app_settings))
    candidates = t.movies.filter(F.col("status") == "now_showing")
    ranked = (
        candidates.join(pin, candidates["id"] == pin["pin"], "left")
        .withColumn("is_pinned", F.col("pin").isNotNull())
        .orderBy(F.desc("is_pinned"), F.desc("release_date"), F.desc("id"))
        .limit(1)
    )
    g = genre_labels(t.movie_genres).withColumnRenamed("movie_id", "id")
    nxt = next_showtime(t, as_of).select(F.col("movie_id").alias("id"), "label")
    return ranked.join(g, "id", "left").join(nxt, "id", "left").select(
        "id", "title", "release_date", "genres", "is_pinned",
        F.coalesce("label", F.lit(config.NO_SHOWTIME_LABEL)).alias("next_label"),
    )


def movie_details(t: Tables, as_of: dt.datetime = config.SNAPSHOT_AS_OF) -> DataFrame:
    """One nested document per movie: fields, genres, upcoming shows and approved reviews.

    Arrays are sorted by their defined order with sort_array over a struct
    whose leading fields are the sort keys; both arrays are empty, never
    null, when there is nothing to list.
    """
    up = upcoming_showtimes(t, as_of)
    show_t = ("struct<showtime_id:bigint,show_date:date,start_time:string,base_price:decimal(12,2),"
              "screen_name:string,screen_type:string>")
    shows = up.groupBy("movie_id").agg(
        F.sort_array(F.collect_list(F.struct("show_date", "start_time", "screen_name", "showtime_id",
                                             "base_price", "screen_type"))).alias("s")
    ).select(
        F.col("movie_id").alias("id"),
        F.transform("s", lambda x: F.struct(
            x["showtime_id"].alias("showtime_id"), x["show_date"].alias("show_date"),
            x["start_time"].alias("start_time"), x["base_price"].alias("base_price"),
            x["screen_name"].alias("screen_name"), x["screen_type"].alias("screen_type"))).alias("showtimes"),
    )
    rev_t = ("struct<feedback_id:bigint,rating:int,comment:string,created_at:timestamp_ntz,"
             "first_name:string,last_name:string>")
    reviews = approved_reviews(t).groupBy("movie_id").agg(
        F.sort_array(F.collect_list(F.struct("created_at", "feedback_id", "rating", "comment",
                                             "first_name", "last_name")), asc=False).alias("r")
    ).select(
        F.col("movie_id").alias("id"),
        F.transform("r", lambda x: F.struct(
            x["feedback_id"].alias("feedback_id"), x["rating"].alias("rating"), x["comment"].alias("comment"),
            x["created_at"].alias("created_at"), x["first_name"].alias("first_name"),
            x["last_name"].alias("last_name"))).alias("reviews"),
    )
    g = genre_labels(t.movie_genres).withColumnRenamed("movie_id", "id")
    return (
        t.movies.select("id", "title", "status")
        .join(g, "id", "left").join(shows, "id", "left").join(reviews, "id", "left")
        .select(
            "id", "title", "status", "genres",
            F.coalesce("showtimes", F.array().cast(f"array<{show_t}>")).alias("showtimes"),
            F.coalesce("reviews", F.array().cast(f"array<{rev_t}>")).alias("reviews"),
        )
    )


def movie_rating_summary(t: Tables) -> DataFrame:
    """Mean approved rating per movie, with a one-decimal display value or 'New'.

    The display rounds half up in exact integer arithmetic:
    floor((20 × Σrating + n) / (2n)) tenths.
    """
    per = t.feedback.filter(F.col("status") == "approved").groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("rating").cast("bigint")).alias("total")
    )
    tenths = F.floor((F.col("total") * 20 + F.col("n")) / (F.col("n") * 2)).cast("bigint")
    display = F.concat(F.floor(tenths / 10).cast("bigint").cast("string"), F.lit("."),
                       F.pmod(tenths, F.lit(10)).cast("string"))
    m = t.movies.select(F.col("id").alias("movie_id"))
    return m.join(per, "movie_id", "left").select(
        "movie_id",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("approved_reviews"),
        (F.col("total") / F.col("n")).cast("double").alias("average_rating"),
        F.when(F.col("n").isNull(), F.lit("New")).otherwise(display).alias("display"),
    )


MOVIE_RATING_SUMMARY_SQL = """
SELECT m.id AS movie_id, COALESCE(f.n, 0)::BIGINT AS approved_reviews,
       f.total::DOUBLE / f.n AS average_rating,
       CASE WHEN f.n IS NULL THEN 'New'
            ELSE CAST(FLOOR((20 * f.total + f.n) / (2 * f.n))::BIGINT // 10 AS VARCHAR) || '.'
                 || CAST(FLOOR((20 * f.total + f.n) / (2 * f.n))::BIGINT % 10 AS VARCHAR) END AS display
FROM movies m
LEFT JOIN (SELECT movie_id, COUNT(*) AS n, SUM(rating) AS total FROM feedback WHERE status = 'approved'
           GROUP BY movie_id) f ON f.movie_id = m.id
"""
