"""Operators of a text-corpus pipeline: filtering, de-duplication, scoring, formatting and packing.

Each module holds one operator that takes and returns DataFrames; ``corpus`` holds the ready-made
jobs over a folder of tables. Nothing else in the library imports this subpackage.
"""
