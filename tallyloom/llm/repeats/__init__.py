"""Deduplicate long substrings, at byte level with suffix arrays or at word level with a graph."""
