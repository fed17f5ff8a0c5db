"""Generic DataFrame operators: deduplication, temporal joins, calendar windows, SCD histories and search."""
