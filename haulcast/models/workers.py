"""Garbage collection tuning for the Python workers that run thousands of short tasks during training."""

import gc

# Well above the number of Python objects a task allocates, and well below the number imported libraries create.
_GC_FREEZE_THRESHOLD = 10_000


def freeze_imports() -> None:
    """Exclude a worker's imported libraries from garbage collection.

    Spark workers run the garbage collector after every task. Scanning pandas' objects takes as long as computing
    the counts for one tree level, or running a narrow network on a small set of rows.
    """
    if len(gc.get_objects()) > _GC_FREEZE_THRESHOLD:
        gc.freeze()
