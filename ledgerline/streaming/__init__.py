"""Structured Streaming: load files as they land, one micro-batch per file.

A file source watches a landing folder (``maxFilesPerTrigger=1``, oldest
first), and ``foreachBatch`` hands each micro-batch to the same layer jobs a
batch run uses. Progress lives in the stream's checkpoint, so a restarted
stream neither skips nor repeats a file; key state lives in the warehouse
tables themselves (a watermark would forget old keys), and every layer write
is an anti-join append, so a micro-batch replayed after a failure adds nothing
twice. ``trigger(availableNow=True)`` drains what has landed and stops, the
pattern for a scheduled job; a long-running stream uses ``processingTime``.
"""
