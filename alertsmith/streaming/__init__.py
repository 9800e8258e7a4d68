"""Structured Streaming versions of alert de-duplication, alert triage and
SSH brute-force detection.

Each job reads its landed table as a file stream, keeps its progress in a
checkpoint under the session's shared folder, and returns the job's result as
read back from what the stream wrote. Restarting a job resumes from its
checkpoint; every micro-batch output is published once per batch id, so a
replayed batch neither loses nor repeats rows.
"""
from alertsmith.streaming.logs import streaming_log_detection

__all__ = [ "streaming_log_detection"]
