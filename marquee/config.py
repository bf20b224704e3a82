"""Business constants and run parameters shared by the jobs."""

from __future__ import annotations

import datetime as dt

# The moment the stored state tables describe. Reads that depend on "now"
# (upcoming shows, today's dashboard) take it as a parameter; this is the
# default for the shipped snapshot.
SNAPSHOT_AS_OF = dt.datetime(2027, 1, 10, 10, 0, 0)
SNAPSHOT_DAY = SNAPSHOT_AS_OF.date()

# Booking fee added once per booking, in LKR.
BOOKING_FEE = "150.00"

# Most seats one booking may hold.
MAX_SEATS_PER_BOOKING = 10

# A booking may be cancelled only while the show is more than this many
# hours away.
CANCEL_CUTOFF_HOURS = 2

# Screen layout limits and the default layout when a request omits it.
MAX_ROWS = 26
MAX_SEATS_PER_ROW = 30
DEFAULT_ROWS = 8
DEFAULT_SEATS_PER_ROW = 10
DEFAULT_SCREEN_TYPE = "Standard"

# Seat types and their price multipliers: the last two rows are premium.
PREMIUM_ROWS = 2
PREMIUM_MULTIPLIER = "1.30"
STANDARD_MULTIPLIER = "1.00"

# Role ids: 1 is an administrator, 2 a customer (role name "user").
ROLE_ADMIN = 1
ROLE_CUSTOMER = 2
ROLE_NAMES = {1: "admin", 2: "user"}

# Allowed values of the status columns.
MOVIE_STATUSES = ["now_showing", "upcoming", "archived"]
SHOWTIME_STATUSES = ["scheduled", "cancelled"]
BOOKING_STATUSES = ["confirmed", "cancelled"]
PAYMENT_STATUSES = ["paid", "refunded"]
FEEDBACK_STATUSES = ["pending", "approved", "rejected"]
PAYMENT_METHODS = ["visa", "mastercard", "amex"]

# The only start times a show may take (first five characters).
TIME_SLOTS = ["08:00", "12:00", "16:00", "21:00"]

# Defaults applied to movie requests.
DEFAULT_MOVIE_STATUS = "upcoming"
DEFAULT_LANGUAGE = "English"
DEFAULT_AGE_RATING = "PG-13"

# Settings key naming the pinned home-page movie.
FEATURED_KEY = "featured_movie_id"

# Catalogue display fallbacks.
POSTER_PLACEHOLDER = "/uploads/ui/image-placeholder.svg"
BACKDROP_PLACEHOLDER = "/uploads/ui/cinema-hero-placeholder.svg"
STATUS_LABELS = {"now_showing": "Now showing", "upcoming": "Coming soon"}
STATUS_LABEL_OTHER = "Archived"
LANGUAGE_MISSING_LABEL = "Language not specified"
AGE_MISSING_LABEL = "NR"
GENRE_MISSING_LABEL = "Cinema release"
NO_SHOWTIME_LABEL = "SHOWTIMES AVAILABLE"
