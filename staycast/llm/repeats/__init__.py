"""Exact substring deduplication with suffix arrays, keeping only the first occurrence of each long substring.

``dedup`` is the Spark job. ``anchors`` computes the keys that partition text into shards, ``shards`` finds the first
occurrences in each shard, and ``induction`` builds its suffix array, using ``spill`` to stay within a memory budget.
"""
