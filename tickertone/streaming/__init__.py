"""Structured Streaming jobs. Each takes streaming DataFrames and returns writers that can use any trigger.

Each micro-batch is written with a unique label, so replaying it after a restart does not create duplicates.
Labels are tied to the stream's checkpoint directory in the workspace, so keep or delete the two together.
"""
