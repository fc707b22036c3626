"""Incrementally loaded tables.

Each class provides `apply(df, load_id)` and `read()`. Loads are idempotent: reapplying a load id is
a no-op. To resume after an interruption, apply the same load again; completed steps are skipped.
"""
