"""Structured Streaming jobs: continuous cleaning of arriving purchases,
daily revenue and customer spend kept current, and per-stage metrics from
event logs as they are written.  Every job keeps its progress in a
checkpoint folder, so a restart resumes without losing or repeating rows."""
