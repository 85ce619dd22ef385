"""Structured Streaming versions of the feed jobs: continuous cleaning,
keyed totals upserted into serving stores, load-lag windows, the freshness
rule with checkpointed state, and a watch over the daily folder's listing."""
