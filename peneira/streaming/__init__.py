"""Structured Streaming jobs.

Each job takes a streaming DataFrame and a checkpoint directory, and returns the running query. `every`
sets the trigger interval (such as ``"30 seconds"``); without it, the query processes the available data
and stops. A query restarted from the same checkpoint resumes where it stopped without double counting.
"""
