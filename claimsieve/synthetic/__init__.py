"""Generate labelled test data of any size. The same seed produces the same rows on any cluster."""
