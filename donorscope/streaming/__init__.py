"""Structured Streaming jobs over the email activity feed and incoming gifts."""
