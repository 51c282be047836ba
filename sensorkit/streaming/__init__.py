"""Continuously updated and incremental versions of the features.

Structured Streaming queries take in new export files, keep the readings seen so far
in their state store, and add what changed to the stored results as batches.  Their
checkpoints record which files were processed, so a restarted job resumes where it
stopped, and running the same input twice changes nothing.  Deliveries may arrive in any
order, late or repeated.  Incremental jobs hand their readings to the same queries.
"""
