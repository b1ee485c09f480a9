"""Structured Streaming over the vote stream and the landing folder, with restartable sinks."""
