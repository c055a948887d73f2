"""Structured Streaming jobs that keep the layers and live tables up to date.

Rides can arrive months late, and faulty clocks date some years in the future, so any watermark would drop
valid rows. The jobs therefore use none. State that grows with the number of rides is kept in stored layers
rather than the state store, and micro-batches are applied idempotently so they can be replayed after a restart.
"""
