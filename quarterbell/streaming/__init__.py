"""Streaming jobs that incrementally update tables as input files arrive.

Late data is never dropped, and results do not depend on micro-batch boundaries or order. A job
restarted with the same ``output_dir`` resumes where it stopped.
"""
