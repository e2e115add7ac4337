"""Streaming jobs. Each processes the new files in `data_dir`, then returns its output table.

When rerun with the same `output_dir`, a job resumes from its checkpoint without losing or
duplicating rows. `files_per_batch` limits the micro-batch size. No job uses a watermark, because
rows can arrive weeks late and must not be dropped. Set the session config named by
`sinks.TRIGGER_INTERVAL_CONF` to keep a job running indefinitely.
"""
