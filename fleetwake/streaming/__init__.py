"""Streaming jobs that process pings from the landing zone through to Gold, and their monitors."""
