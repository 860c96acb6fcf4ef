"""Runnable jobs: each takes a Spark session and a landing folder."""
