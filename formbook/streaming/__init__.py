"""Structured Streaming jobs that incrementally update tables as files arrive.

Stat lines can arrive a year late and must still be counted, so no watermark could ever evict state
from a state store. The jobs therefore keep their state in their output tables. Each micro-batch
appends a delta layer, layers are compacted periodically, and the few that remain are merged on
read. Each job returns a configured writer: add a trigger and start it, or pass it to
``sinks.run_available_now``. On restart, a job resumes from its checkpoint.
"""
