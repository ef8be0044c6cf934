"""Continuous jobs: file streams driving foreachBatch merges into versioned tables.

Every micro-batch writes its results as version ``batch_id + 1`` of each
output table and reads version ``batch_id``, so a replayed batch (after a
failure between writing and committing the offset) finds its version
complete and writes nothing again. The checkpoint keeps source offsets, so a
restart neither loses nor repeats input files.
"""
