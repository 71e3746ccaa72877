"""Batch loads and incremental hops: stage to raw, raw to curated, curated to analysis."""
