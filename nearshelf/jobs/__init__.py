"""Batch entry points. Each job reads its input paths, runs operators and writes to an output directory.

A job returns its results keyed by name, read back from the written output. The ``summary`` result is
a single row for display to the user. Rerunning a job overwrites its previous output unless the job
is documented as resumable.
"""

from pyspark.sql import DataFrame

Results = dict[str, DataFrame]
