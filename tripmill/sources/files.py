"""Locate and read source trip files, and add lineage columns to their rows."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tripmill.functions.literals import timestamp_ntz_literal
from tripmill.session import run_concurrently


@dataclass(frozen=True)
class SourceFile:
    """A source file identified by `name`. `path` is a Parquet file or a folder of part files."""

    name: str
    path: str

    def __post_init__(self) -> None:
        if not self.name or "/" in self.name:
            raise ValueError(
                f"a delivery needs a file name without a folder, not {self.name!r}"
            )


@dataclass(frozen=True)
class Inbox:
    """The landing folder. `stored_as` maps source file names to stored names where they differ."""

    folder: str
    stored_as: Mapping[str, str] = field(default_factory=dict)

    def delivery(self, name: str) -> SourceFile:
        """Resolve `name` to a source file, without checking that it exists."""
        return SourceFile(name, f"{self.folder}/{self.stored_as.get(name, name)}")


def read_trip_files(
    spark: SparkSession, files: Sequence[SourceFile]
) -> dict[str, DataFrame]:
    """Read each file with its own schema and return the DataFrames keyed by file name.

    Column types drift from month to month, and a single scan can neither merge nor cast them.
    """
    read_tasks = (partial(spark.read.parquet, file.path) for file in files)
    names = (file.name for file in files)
    return dict(zip(names, run_concurrently(spark, *read_tasks), strict=True))


def attach_lineage(df: DataFrame, file_name: str, loaded_at: datetime) -> DataFrame:
    """Add lineage columns for the source file name and load timestamp."""
    return df.withColumns(
        {"_source_file": lit(file_name), "_loaded_at": timestamp_ntz_literal(loaded_at)}
    )
