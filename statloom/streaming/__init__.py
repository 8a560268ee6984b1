"""Streaming from files into Parquet tables without losing or duplicating rows on restart."""
