"""Operators that prepare training text: tokens, quality, duplicates, leaks, packing.

Each operator takes DataFrames with at least ``doc_id`` and ``text`` and
selects the columns it needs first, so extra columns never clash.
"""
