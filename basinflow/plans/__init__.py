"""Multi-step ETL jobs that read, transform and write data."""
