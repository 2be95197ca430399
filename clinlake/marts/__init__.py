"""Transformations that build gold tables and reports from silver DataFrames."""
