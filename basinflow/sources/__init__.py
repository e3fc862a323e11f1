"""Readers and writers for Parquet tables, directory trees, NetCDF, shapefiles, CSV and ID lists."""
