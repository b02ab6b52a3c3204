"""Structured Streaming jobs. Each keeps its tables and checkpoints under one root folder."""
