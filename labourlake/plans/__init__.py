"""Batch jobs. Each reads the lake at `data_dir`, applies operators and returns its result.

Jobs that write output take an `output_dir`, which may be the same as `data_dir`. If it is omitted,
they write to a new directory under `spark.checkpoint.dir`.
"""
