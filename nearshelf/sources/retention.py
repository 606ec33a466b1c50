"""Retention for versioned tables: expire old steps and report reclaimable storage.

Nothing is deleted here: the library never removes output from an earlier run. An expired step can no
longer be read, and directories referenced only by expired steps are listed in ``_reclaimable.txt``.
No retained or future step references them, so an external cleanup process can delete them at any
time and in any order once in-flight readers have finished.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame

from nearshelf.sources.ledger import SnapshotTable
from nearshelf.sources.storage import get_dir_size, is_file, read_text, write_text


def validate_keep(keep: int) -> None:
    if keep < 1:
        raise ValueError(f"keep must be at least 1, not {keep}")


def expire_steps(
    table: SnapshotTable,
    keep: int,
    get_step_dirs: Callable[[int], Collection[str]] | None = None,
    pinned: Collection[int] = (),
) -> dict[str, DataFrame]:
    """Expire all committed steps except the latest ``keep`` and any ``pinned`` ones. Idempotent and safe to retry.

    Only directories referenced by a step, according to ``get_step_dirs`` (``table.folders`` by default), are
    listed, so unrelated files are never included. Steps expired by an earlier run are skipped.
    Returns a ``reclaimable`` DataFrame of the directories that still exist with their sizes, and a ``summary``.
    """
    validate_keep(keep)
    spark = table.spark
    num_steps = table.count()
    get_step_dirs = get_step_dirs or table.folders
    if num_steps == 0:
        raise FileNotFoundError(f"{table.folder} holds no finished {table.column}")
    run_history = SnapshotTable(spark, f"{table.folder}/_expiries")
    root = f"{table.folder}/"
    last_run = run_history.notes() or {"steps": 0, "surviving": [], "reclaimable": []}

    retained_steps = []
    candidate_dirs = {root + directory for directory in last_run["reclaimable"]}
    for step in (*last_run["surviving"], *range(last_run["steps"], num_steps)):
        if (step >= num_steps - keep or step in pinned) and not table.is_expired(step):
            retained_steps.append(step)
        else:
            table.expire(step)
            candidate_dirs.update(get_step_dirs(step))
    candidate_dirs.difference_update(*map(get_step_dirs, retained_steps))
    dir_sizes = (
        (directory, get_dir_size(spark, directory))
        for directory in sorted(candidate_dirs)
    )
    reclaimable = {directory: size for directory, size in dir_sizes if size is not None}

    listing_path = f"{root}_reclaimable.txt"
    listing = "".join(f"{directory}\n" for directory in reclaimable)
    if not is_file(spark, listing_path) or read_text(spark, listing_path) != listing:
        write_text(spark, listing_path, listing)
    current_run = {
        "steps": num_steps,
        "surviving": retained_steps,
        "reclaimable": [name.removeprefix(root) for name in reclaimable],
    }
    if current_run != last_run:
        run_history.finish(run_history.count(), **current_run)
    summary_values = [len(reclaimable), sum(reclaimable.values()), listing_path]
    return {
        "reclaimable": spark.createDataFrame(
            list(reclaimable.items()), "folder string, bytes bigint"
        ),
        "summary": spark.sql(
            "SELECT ? AS reclaimable_folders, ? AS reclaimable_bytes, ? AS listed_in",
            summary_values,
        ),
    }
