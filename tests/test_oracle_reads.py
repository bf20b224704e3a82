"""Read operators against DuckDB SQL over the same Parquet tables (order-insensitive)."""

import pytest

from marquee.operators import (
     reports,
)


def test_flagship_has_rows_on_smallest_tables(spark, sf0001_dir):
    from marquee.sources.tables import Tables

    rows = reports.showtime_occupancy(Tables.load(spark, sf0001_dir)).collect()
    assert len(rows) > 0
    keys = [(r.start_time, r.screen_name, r.showtime_id) for r in rows]
    assert keys == sorted(keys)
