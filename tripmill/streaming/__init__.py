"""Structured Streaming jobs that incrementally update tables as raw trips arrive.

A duplicate trip can arrive months after the original, so no watermark is safe and none is set.
Per-trip state is kept in tables rather than the state store, where it would grow without bound.
"""
