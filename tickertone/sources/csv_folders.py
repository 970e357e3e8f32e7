"""Partitioned CSV writer for a filesystem mounted on the driver and all executors.

The directory layout and contents match Spark's `partitionBy`. However, Spark initializes a writer for every file,
commits directories sequentially and, without Hadoop's native library, spawns a process for each file and directory.
For small files, this overhead is several times the cost of writing the rows. Here Spark only formats the lines, and
each task writes them directly.
"""

import os
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from itertools import chain, pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Characters that Spark escapes in partition directory names, and its placeholder for null or empty values.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def write_partitioned_csv(
    df: DataFrame, root: str, partition_by: Sequence[str], options: Mapping
) -> None:
    """Write `df` to the new directory `root`, one file per task and partition key, then add a `_SUCCESS` marker.

    Row order is preserved. Each task writes hidden temporary files and renames them by Spark partition ID when done,
    so a retry overwrites the previous attempt's files. A retry must receive the same rows, as it does after a shuffle
    by key.
    """
    data_columns = [name for name in df.columns if name not in partition_by]
    header = f"{','.join(data_columns)}\n".encode() if options.get("header") else b""

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        temp_name = f".{uuid.uuid4().hex}"
        final_name = f"part-{TaskContext.get().partitionId():05d}.csv"
        written_dirs = []
        for partition_dir, chunk in chain.from_iterable(
            map(_iter_partition_chunks, batches)
        ):
            os.makedirs(f"{root}/{partition_dir}", exist_ok=True)
            with open(f"{root}/{partition_dir}/{temp_name}", "ab") as file:
                if file.tell() == 0:
                    written_dirs.append(partition_dir)
                    file.write(header)
                file.write(chunk)
        for partition_dir in written_dirs:
            os.replace(
                f"{root}/{partition_dir}/{temp_name}",
                f"{root}/{partition_dir}/{final_name}",
            )
        return iter(())

    partition_columns = [
        F.col(name).cast("string").cast("binary").alias(name) for name in partition_by
    ]
    csv_line = F.concat(
        F.to_csv(F.struct(*data_columns), dict(options)), F.lit("\n")
    ).cast("binary")
    os.makedirs(root)
    df.select(*partition_columns, csv_line.alias("_line")).mapInArrow(
        write_files, "nothing int"
    ).collect()
    Path(root, "_SUCCESS").touch()


def _iter_partition_chunks(batch: pa.RecordBatch) -> Iterator[tuple[str, bytes]]:
    """Yield the partition directory and concatenated lines for each run of consecutive rows with the same key."""
    keys = batch.drop_columns("_line")
    lines = batch["_line"].to_pylist()
    run_ends = {
        end
        for key in keys.columns
        for end in pc.run_end_encode(key).run_ends.to_pylist()
    }
    for start, end in pairwise([0, *sorted(run_ends)]):
        partition_dir = "/".join(
            _partition_dir_name(name, keys[name][start].as_py())
            for name in keys.column_names
        )
        yield partition_dir, b"".join(lines[start:end])


def _partition_dir_name(column: str, value: bytes | None) -> str:
    text = value.decode(errors="replace") if value else _HIVE_DEFAULT_PARTITION
    return f"{column}=" + _PARTITION_ESCAPE_PATTERN.sub(
        lambda match: f"%{ord(match[0]):02X}", text
    )
