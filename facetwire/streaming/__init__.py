"""Structured Streaming jobs that update results incrementally as files arrive.

Each job is a class that writes to a target directory. `start` takes the input streams and returns
the running queries; `read` returns the current result from any session. Checkpoints are stored
under the target, so a restarted job resumes where it stopped, and replaying a batch is idempotent.
"""
