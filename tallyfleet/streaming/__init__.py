"""Jobs that incrementally update tables in an output directory, mostly using Structured Streaming."""
