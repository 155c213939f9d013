"""Incremental loads over arriving rows, with checkpoints for restart."""
