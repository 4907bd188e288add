"""Structured Streaming versions of the incremental jobs.

Every job reads its input as a stream, keeps its progress in a checkpoint
folder (so a restarted job resumes from the last committed micro-batch,
with nothing lost or applied twice) and maintains a result store that can
be read as an ordinary table at any time.
"""
