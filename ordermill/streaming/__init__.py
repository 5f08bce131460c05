"""Structured Streaming jobs that process Parquet files as they arrive in a folder.

They reuse the batch transformations and set no watermark, so late data is
never dropped. Each job stores its checkpoint alongside its output and
resumes from it when restarted with the same folders.
"""
