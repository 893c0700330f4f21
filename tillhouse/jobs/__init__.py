"""Batch jobs that modify persisted state: publish, load, build, repair and alert."""
