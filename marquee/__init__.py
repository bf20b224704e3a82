"""marquee: set-based Spark jobs for a cinema ticketing business.

Reads the cinema tables (catalogue, screens and seats, schedule, bookings,
payments, reviews, settings) and the raw log of write requests, and computes
catalogue listings, seat maps, prices, booking admission, cancellations,
review moderation and occupancy, revenue and customer reports.

Every operator is a plain DataFrame function: it takes the tables and
returns a lazy DataFrame, so Catalyst plans the whole job. Jobs that change
data never write over their input; they write new table versions into a
fresh folder under the session's shared folder.
"""

__all__ = ["config"]
