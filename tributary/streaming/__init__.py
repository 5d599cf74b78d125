"""Structured Streaming forms of the continuous jobs, and the checkpointed runners they share."""
