"""Jobs that keep stored tables up to date. Each resumes from stored state and is safe to rerun."""
