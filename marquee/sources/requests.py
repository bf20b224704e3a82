"""The write-request log: envelope parsing and one typed table per request kind.

The log holds every write request in arrival order: `request_id`, `ts`,
the signed-in `user_id`, HTTP `method` and `route`, and a JSON `body`.
Client retries are exact copies of an earlier row and count once.

Bodies are parsed with a declared schema per kind, never inferred. A number may
come as `850`, `"850"` or `"850abc"`: number fields are written out as text, JSON
numbers without an exponent, and `marquee.functions.text` then coerces them. A
body that is null, blank, cut off or not a JSON object is kept as an empty
request (`body_ok` false), which later fails validation instead of
vanishing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, VariantType

from marquee.functions.text import clean_text, lenient_decimal, lenient_int, number_text

# Request kinds: (kind, HTTP methods, route pattern). A route id is the
# first capture group.
ROUTES: list[tuple[str, tuple[str, ...], str]] = [
    ("book", ("POST",), r"^bookings$"),
    ("cancel", ("PATCH",), r"^bookings/([0-9]+)/cancel$"),
    ("review", ("POST",), r"^feedback$"),
    ("register", ("POST",), r"^auth/register$"),
    ("profile", ("PATCH",), r"^profile$"),
    ("moderate", ("PATCH",), r"^admin/feedback/([0-9]+)/status$"),
    ("movie_create", ("POST",), r"^admin/movies$"),
    ("movie_update", ("PUT", "PATCH"), r"^admin/movies/([0-9]+)$"),
    ("movie_delete", ("DELETE",), r"^admin/movies/([0-9]+)$"),
    ("feature", ("PATCH",), r"^admin/featured-movie$"),
    ("screen_create", ("POST",), r"^admin/screens$"),
    ("showtime_create", ("POST",), r"^admin/showtimes$"),
]

KINDS: list[str] = [k for k, _, _ in ROUTES]

# Declared body schema of every kind. Numbers keep their JSON type until they are
# written out, so that text is never taken for a number; the seat list and the payment object are kept as JSON text and parsed on their
# own, so a malformed seat list cannot blank out the rest of the body.
BODY_DDL: dict[str, str] = {
    "book": "showtime_id variant, seat_ids string, payment string",
    "cancel": "",
    "review": "movie_id variant, rating variant, comment string",
    "register": "first_name string, last_name string, email string, phone string, password string",
    "profile": "first_name string, last_name string, phone string",
    "moderate": "status string",
    "movie_create": "title string, description string, duration_minutes variant, language string, "
    "age_rating string, release_date string, status string, poster_url string, backdrop_url string, "
    "trailer_url string",
    "feature": "movie_id variant",
    "screen_create": "name string, screen_type string, row_count variant, seats_per_row variant",
    "showtime_create": "movie_id variant, screen_id variant, show_date string, start_time string, "
    "base_price variant",
}
BODY_DDL["movie_update"] = BODY_DDL["movie_create"]
BODY_DDL["movie_delete"] = ""

PAYMENT_DDL = "method string, cardholder_name string, card_last_four string"


def body_schema(kind: str) -> StructType:
    return StructType.fromDDL(BODY_DDL[kind]) if BODY_DDL[kind] else StructType([])


def _kind_expr() -> Column:
    expr = None
    for kind, methods, pattern in ROUTES:
        cond = F.col("method").isin(*methods) & F.col("route").rlike(pattern)
        expr = F.when(cond, F.lit(kind)) if expr is None else expr.when(cond, F.lit(kind))
    return expr.otherwise(F.lit("unknown"))


def _target_expr() -> Column:
    # Routes with an id hold exactly one run of digits.
    raw = F.regexp_extract(F.col("route"), r"([0-9]+)", 1)
    return F.when(F.col("kind").isin("cancel", "moderate", "movie_update", "movie_delete") & (raw != ""),
                  raw.try_cast("bigint"))


def distinct_log(api_requests: DataFrame) -> DataFrame:
    """One row per request_id: client retries are exact copies and collapse.

    Requests are shuffled first: with text in them, copies can only be found by
    sorting, and each piece of the log would be sorted whole before the shuffle too.
    """
    return api_requests.repartition("request_id").dropDuplicates(["request_id"])


def classify(log: DataFrame) -> DataFrame:
    """Add kind, target_id and body_ok to the log rows."""
    # Read as the only element of a list, since the parser ignores what follows a complete object.
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    listed = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), "array<map<string,string>>", strict)
    # A body may close that list itself and go on. Then it doesn't fit into an object as well.
    nested = F.from_json(F.concat(F.lit('{"body":'), "body", F.lit("}")), "map<string,string>", strict)
    closes_list = F.col("body").rlike(r"\}\s*\]")
    # In a column of its own, the list is read once for both conditions on it.
    one = (F.size("_listed") == 1) & F.get("_listed", F.lit(0)).isNotNull()
    return (
        log.withColumn("kind", _kind_expr())
        .withColumn("target_id", _target_expr())
        .withColumn("_listed", listed)
        .withColumn("body_ok", F.coalesce(one & (~closes_list | nested.isNotNull()), F.lit(False)))
        .drop("_listed")
    )


def without_passwords(log: DataFrame) -> DataFrame:
    """A classified log that may be stored: sign-up bodies lose their password, and unreadable ones go whole."""
    fields = F.from_json(F.when(F.col("body_ok"), F.col("body")), "map<string,variant>")
    kept = F.to_json(F.map_filter(fields, lambda name, value: F.lower(name) != "password"))
    return log.withColumn("body", F.when(F.col("kind") == "register", kept).otherwise(F.col("body")))


def read_requests(api_requests: DataFrame) -> DataFrame:
    """Typed envelope of every distinct request: kind, route id and body health."""
    return classify(distinct_log(api_requests)).select(
        "request_id", "ts", "user_id", "kind", "target_id", "body_ok"
    )


def requests_of(api_requests: DataFrame, kind: str) -> DataFrame:
    """Distinct requests of one kind with their body parsed by its declared schema.

    The body fields land in a struct column `b`; an unusable body gives a
    struct of nulls (every field absent). A log with a `kind` column is taken
    as distinct and classified already, so many kinds can share that work.
    """
    if "kind" in api_requests.columns:
        log = api_requests.filter(F.col("kind") == kind)
    else:  # copies are of the same kind, so only this kind is shuffled
        log = classify(distinct_log(api_requests.filter(_kind_expr() == kind)))
    return with_body(log, kind)


def with_body(rows: DataFrame, kind: str) -> DataFrame:
    """Parse the body of already classified rows of one kind into struct column `b`."""
    schema = body_schema(kind)
    if len(schema.fields) == 0:
        return rows
    parsed = rows.withColumn("b", F.from_json(F.when(F.col("body_ok"), F.col("body")), schema))
    fields = [(number_text(_field(f.name)) if f.dataType == VariantType() else _field(f.name)).alias(f.name)
              for f in schema.fields]
    return parsed.withColumn("b", F.struct(*fields))


def _field(name: str) -> Column:
    return F.col("b").getField(name)


def book_requests(api_requests: DataFrame) -> DataFrame:
    """Booking requests: raw show id, seat list and payment fields.

    seat_ids_raw keeps every list entry as text (null when the field is
    absent or not a list); cleaning happens in validation.
    """
    return book_fields(requests_of(api_requests, "book"))


def book_fields(r: DataFrame) -> DataFrame:
    """Booking fields from classified book rows whose body is parsed into `b`."""
    payment = F.from_json(_field("payment"), PAYMENT_DDL)
    return r.select(
        "request_id", "ts", "user_id", "body_ok",
        _field("showtime_id").alias("showtime_raw"),
        # From the body itself: among the fields of `b`, a list cannot be told from text that looks like one.
        F.transform(F.from_json(F.when(F.col("body_ok"), F.col("body")), "seat_ids array<variant>")["seat_ids"],
                    number_text).alias("seat_ids_raw"),
        payment.getField("method").alias("method_raw"),
        payment.getField("cardholder_name").alias("cardholder_name"),
        payment.getField("card_last_four").alias("card_last_four"),
    )


def cancel_requests(api_requests: DataFrame) -> DataFrame:
    return requests_of(api_requests, "cancel").select(
        "request_id", "ts", "user_id", F.col("target_id").alias("booking_id")
    )


def review_requests(api_requests: DataFrame) -> DataFrame:
    r = requests_of(api_requests, "review")
    return r.select(
        "request_id", "ts", "user_id",
        lenient_int(_field("movie_id")).alias("movie_id"),
        lenient_int(_field("rating")).alias("rating"),
        clean_text(_field("comment")).alias("comment"),
    )


def register_requests(api_requests: DataFrame) -> DataFrame:
    """Sign-ups. The password field is declared so it parses, and dropped here."""
    r = requests_of(api_requests, "register")
    return r.select(
        "request_id", "ts", "user_id",
        _field("first_name").alias("first_name"),
        _field("last_name").alias("last_name"),
        _field("email").alias("email"),
        _field("phone").alias("phone"),
    )


def profile_requests(api_requests: DataFrame) -> DataFrame:
    r = requests_of(api_requests, "profile")
    return r.select(
        "request_id", "ts", "user_id",
        _field("first_name").alias("first_name"),
        _field("last_name").alias("last_name"),
        _field("phone").alias("phone"),
    )


def moderate_requests(api_requests: DataFrame) -> DataFrame:
    r = requests_of(api_requests, "moderate")
    return r.select(
        "request_id", "ts", "user_id", F.col("target_id").alias("feedback_id"), _field("status").alias("status")
    )


MOVIE_FIELDS = ["title", "description", "duration_minutes", "language", "age_rating", "release_date",
                "status", "poster_url", "backdrop_url", "trailer_url"]


def movie_requests(api_requests: DataFrame, kind: str) -> DataFrame:
    """Movie create or update requests with raw fields; movie_id is the route id."""
    r = requests_of(api_requests, kind)
    return r.select(
        "request_id", "ts", "user_id", "kind", F.col("target_id").alias("movie_id"),
        *[_field(f).alias(f) for f in MOVIE_FIELDS],
    )


def movie_delete_requests(api_requests: DataFrame) -> DataFrame:
    return requests_of(api_requests, "movie_delete").select(
        "request_id", "ts", "user_id", F.col("target_id").alias("movie_id")
    )


def feature_requests(api_requests: DataFrame) -> DataFrame:
    r = requests_of(api_requests, "feature")
    return r.select("request_id", "ts", "user_id", lenient_int(_field("movie_id")).alias("movie_id"))


def screen_requests(api_requests: DataFrame) -> DataFrame:
    r = requests_of(api_requests, "screen_create")
    return r.select(
        "request_id", "ts", "user_id",
        _field("name").alias("name"),
        _field("screen_type").alias("screen_type"),
        _field("row_count").alias("row_count_raw"),
        _field("seats_per_row").alias("seats_per_row_raw"),
    )


def showtime_requests(api_requests: DataFrame) -> DataFrame:
    r = requests_of(api_requests, "showtime_create")
    return r.select(
        "request_id", "ts", "user_id",
        lenient_int(_field("movie_id")).alias("movie_id"),
        lenient_int(_field("screen_id")).alias("screen_id"),
        clean_text(_field("show_date")).alias("show_date"),
        clean_text(_field("start_time")).alias("start_time"),
        lenient_decimal(_field("base_price")).alias("base_price"),
        (lenient_decimal(_field("base_price"), "decimal(38,10)") > 0).alias("above_zero"),
    )


# The typed table of every request kind.
TYPED_REQUESTS = {
    "book": book_requests, "cancel": cancel_requests, "review": review_requests,
    "register": register_requests, "profile": profile_requests, "moderate": moderate_requests,
    "movie_create": lambda log: movie_requests(log, "movie_create"),
    "movie_update": lambda log: movie_requests(log, "movie_update"),
    "movie_delete": movie_delete_requests, "feature": feature_requests,
    "screen_create": screen_requests, "showtime_create": showtime_requests,
}
