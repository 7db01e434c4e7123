"""Structured Streaming jobs that incrementally update tables as log files arrive.

Each job takes a stream and a dedicated folder, processes all available files, and returns its
table. Rerunning it with the same folder resumes from the checkpoint. Log records can arrive days
or weeks late and must still be counted, so no job uses a watermark.
"""
