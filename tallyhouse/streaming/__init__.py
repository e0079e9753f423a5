"""Streaming and incremental jobs that keep stored tables up to date as data arrives."""
