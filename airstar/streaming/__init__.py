"""Structured Streaming jobs that incrementally update tables as data arrives.

Entries can arrive days late and must still be processed, so no job uses a watermark. Each job is a ``StreamJob`` that
takes streaming DataFrames from any source. It can be stopped at any time: it resumes when restarted from the same
checkpoint, and batch replays are idempotent.
"""
