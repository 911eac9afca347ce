"""Structured Streaming jobs that incrementally update warehouse tables as rows arrive.

None of them sets a watermark: amendments and room counts arrive weeks late, and the results must match a batch run
over the same rows. Instead, each job documents how its state grows.
"""
