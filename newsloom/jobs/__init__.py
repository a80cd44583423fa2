"""Batch entry points: each reads its input paths, writes its output and returns its result."""
