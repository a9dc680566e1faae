"""Jobs to run, rerun and summarize the full land audit."""
