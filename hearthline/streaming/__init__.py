"""Structured Streaming jobs that incrementally update tables as files arrive.

Each run processes the files that arrived since the previous run and then stops, which suits monthly
deliveries. Progress is checkpointed in the workspace, so an interrupted job neither loses nor duplicates
records. No job uses a watermark, because records arrive months late and some are dated decades in the
future. State that grows with the record count is stored in Parquet tables instead of on executors.
"""
