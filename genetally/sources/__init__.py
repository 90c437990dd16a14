"""Readers and writers: the project tables, text formats of the workflow, and sinks."""
