"""Output targets for job results."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from adtally.sources.files import REPLACED_SUFFIX, Folder, ManagedFolder


class Target(Protocol):
    """An output table: a Parquet ``Table``, a ``ParquetFolder`` or a ``DatabaseTable``."""

    def read(self) -> DataFrame:
        """Read the stored rows."""

    def overwrite(self, df: DataFrame) -> DataFrame:
        """Overwrite the data and schema. Returns the new rows as a DataFrame that is cheap to reread."""


@dataclass(frozen=True)
class ParquetFolder:
    """A folder containing only the latest result's Parquet files, for dashboards and other external readers.

    Each result is written to a staging folder and then swapped in by renaming. The previous result is archived under
    ``<location>.replaced``.
    """

    spark: SparkSession
    location: str

    def read(self) -> DataFrame:
        """Read all Parquet files under the folder recursively."""
        return self.spark.read.parquet(self.location, recursiveFileLookup=True)

    def overwrite(self, df: DataFrame) -> DataFrame:
        """Publish ``df``, rolling back on failure. Raises ``ValueError`` if the folder contains unrelated files."""
        published = Folder(self.spark, self.location)
        if unexpected := [
            name
            for name in published.names()
            if not name.startswith(("part-", "_SUCCESS", "."))
        ]:
            raise ValueError(
                f"{self.location} holds more than a published result: {unexpected[0]}"
            )
        archive = published.beside(REPLACED_SUFFIX).location
        staging = ManagedFolder(self.spark, archive, "draft")
        backup = ManagedFolder(self.spark, archive, "result")
        try:
            df.write.parquet(staging.location)
            if published.exists():
                published.move_to(backup)
            staging.move_to(published)
        except Exception:
            if backup.exists() and not published.exists():
                backup.move_to(published)
            staging.remove()
            raise
        return self.read()


def overwrite_if_nonempty(target: Target, df: DataFrame) -> bool:
    """Overwrite the target unless ``df`` is empty, and return whether it was overwritten."""
    if df.isEmpty():
        return False
    target.overwrite(df)
    return True
