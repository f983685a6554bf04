"""Streaming variants that keep totals current as rows arrive."""
