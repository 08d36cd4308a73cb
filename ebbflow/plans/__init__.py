"""Runnable jobs: each takes (spark, folder of input tables) and returns its result DataFrame."""
