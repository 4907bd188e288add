"""Readers: raw tables and delivered files to typed DataFrames."""
