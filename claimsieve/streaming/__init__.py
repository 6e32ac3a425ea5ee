"""Streaming jobs that keep stored results up to date as claims, changes and audits arrive.

Each job has a `start_` function, which takes streaming DataFrames and a folder, and a `read_`
function for its stored result. The folder holds the result and the stream's checkpoint, so
restarting a job on the same folder resumes it without losing or duplicating rows. By default a job
processes all available data and stops; with `every="5 minutes"` it keeps running.

No job sets a watermark: claims can arrive months late, and late data must not be dropped.
"""
