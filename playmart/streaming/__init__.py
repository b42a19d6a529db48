"""Structured Streaming jobs that keep warehouse tables up to date.

Late data must never be dropped, so the jobs use no watermarks. State that grows with event volume is therefore kept
in tables instead of Spark's state store, and each micro-batch reads only the affected weekly or monthly partitions.
Batches are idempotent, so restarting a job from its checkpoint neither loses nor duplicates rows.
"""
