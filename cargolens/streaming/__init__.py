"""Streaming jobs: keep clean lines, KPIs and daily demand current as the feed arrives."""
