"""Structured Streaming jobs: stateful aggregations whose micro-batches upsert change logs.

Every job keeps its state in a checkpoint under the shared folder, so a stop
and restart neither loses nor double-counts input, and its final result does
not depend on how the input was cut into micro-batches.
"""
