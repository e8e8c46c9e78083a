"""Jobs that persist their results. Each takes its input and output location as arguments."""
