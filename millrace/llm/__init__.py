"""Operators for preparing language-model training text: extraction, filtering, de-duplication,
language identification, scoring, search, archives, tokenising and packing.

Every operator takes and returns DataFrames. Text-heavy steps run on Arrow batches inside
Spark tasks, cut into slices of bounded size, so a task's memory does not depend on how long
the texts or how large the partitions are.
"""
