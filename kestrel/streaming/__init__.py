"""Incremental forms of the jobs, as Structured Streaming queries over arriving files.

Each job reads its input table as a file stream, keeps its progress (and any state) in
a checkpoint folder, and runs until the files present have been processed. Run again
with the same ``out_dir`` and it resumes from the checkpoint: files already processed
are not read again, and nothing is lost or counted twice.
"""
