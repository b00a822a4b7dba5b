"""Structured Streaming pipelines that incrementally update warehouse tables as data arrives."""
