"""End-to-end jobs that take input and output paths."""
