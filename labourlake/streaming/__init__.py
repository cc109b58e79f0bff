"""Streaming jobs that update tables incrementally as input files arrive.

Each call processes all new input and returns the table it maintains. Calling again with the same
`output_dir` resumes from the checkpoint there. All writes are idempotent, so replaying a batch
after a restart neither loses nor duplicates rows.

Arbitrarily late data is accepted, which rules out watermarks. Streaming state is therefore used only
where it is bounded without one. Jobs deduplicate against a persisted, partitioned table instead.
"""
