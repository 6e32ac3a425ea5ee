"""Batch jobs that write their results to a folder. Rerunning a job overwrites its output."""
