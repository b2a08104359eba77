"""Operators that take DataFrames and return DataFrames or fitted state. They manage no storage paths."""
