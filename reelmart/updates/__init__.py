"""Jobs that incrementally update stored tables as new exports arrive."""
