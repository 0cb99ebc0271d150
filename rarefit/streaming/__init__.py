"""Structured Streaming jobs that incrementally update tables as responses, CSV lines and scores arrive.

Every job takes ``(spark, data_dir, out_dir)``, processes all available files and returns its output table.
Rerunning with the same ``out_dir`` resumes from the checkpoint. No job sets a watermark, because late or
redelivered records must be counted exactly once, no matter how late they arrive.
"""
