"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Rows can arrive days late and none may be dropped, so no watermark could ever evict state from
Spark's state store. The jobs keep state in their own tables instead: each micro-batch reads only
the time ranges it affects and writes only the rows it changes.

Each job takes an input location and an ``output`` folder. By default it processes all available data, stops
and returns its table. Rerunning with the same ``output`` resumes where the previous run stopped.
"""
