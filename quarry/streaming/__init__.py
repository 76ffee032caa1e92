"""Incremental jobs over folders where input files land.

Each job is a Structured Streaming query over a file source with one file per trigger
(whole files, so records that never span files are complete in their batch), written
with ``foreachBatch`` into outputs keyed by the batch id. The query checkpoint records
which files each batch read; a restart replays an unfinished batch over the same files,
and its outputs are overwritten rather than appended, so nothing is lost or doubled.
"""
