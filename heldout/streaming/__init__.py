"""Structured Streaming jobs that keep the model's inputs and answers current."""
