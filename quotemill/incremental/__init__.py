"""Batch jobs that update stored counts incrementally, without a full recompute."""
