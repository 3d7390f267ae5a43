"""Generic, feed-independent DataFrame operators.

They are designed for heavy data skew, where a single key holds a third of all rows: rows are pre-aggregated
before the shuffle, and no window spans all the rows of a key.
"""
