"""Structured Streaming drivers over the same operators the batch jobs use."""
