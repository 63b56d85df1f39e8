"""Structured Streaming jobs that incrementally update persisted tables as shop data arrives."""
