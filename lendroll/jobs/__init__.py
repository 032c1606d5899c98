"""Runnable jobs: each takes ``(spark, root)`` -- a session and the folder
holding the source tables -- and returns the job's result DataFrame."""
