"""Structured Streaming jobs: landing, history, late data and per-device state.

Every job is a transformation of a streaming DataFrame plus a checkpointed
sink, so a stopped query resumes where it left off without losing or
repeating rows.  :mod:`sensorflow.streaming.replay` lands a table into a
folder in arrival order so the same jobs can be run over stored data.
"""
