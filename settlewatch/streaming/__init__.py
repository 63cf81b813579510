"""Structured Streaming jobs. Each processes all available input, stops, and later resumes from its checkpoint."""
