"""Structured Streaming jobs: order totals, dish popularity and booking intake
kept current from feeds, with checkpoints so a restart resumes where it
stopped."""
