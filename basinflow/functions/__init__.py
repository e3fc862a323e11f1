"""Column expressions: ids, dates, statistics, geometry and map projection."""
