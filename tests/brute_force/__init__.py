"""Plain Python reference implementations of the queries, written for clarity and sharing no code with the library.

Each takes a ``Fleet`` and returns the query's rows as dictionaries. Timestamps are epoch microseconds.
"""
