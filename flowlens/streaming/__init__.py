"""Structured Streaming: sources, exactly-once sinks and streaming forms of the jobs.

Every sink takes a checkpoint location; a restarted query resumes from it without losing
or repeating committed output.
"""
