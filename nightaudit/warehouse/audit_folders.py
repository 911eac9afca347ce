"""Storage paths of the reject table, the run log and their archives.

Archiving writes the retained and archived rows of both tables into one new generation and publishes it atomically.
An interrupted job therefore changes nothing, and readers never see a partial or duplicated run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from nightaudit.operators.frames import literal_frame
from nightaudit.sources.storage import Location
from nightaudit.sources.versions import VersionLog

REJECTS_TABLE = "rejected_rows"
RUN_LOG_TABLE = "etl_run_log"


class AuditFolders:
    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root
        self.generations = VersionLog(spark, f"{root}/generations")

    def live(self, table: str) -> str:
        return f"{next((generation.folder for generation in self.generations.current()), self.root)}/{table}"

    def archived(self, table: str, schema: StructType) -> DataFrame:
        folders = [
            get_archive_path(generation.folder, table)
            for generation in self.generations.history()
        ]
        return (
            self.spark.read.schema(schema).parquet(*folders)
            if folders
            else literal_frame(self.spark, [], schema)
        )

    def superseded(self) -> list[str]:
        """List the live-table folders left over from earlier generations. Their archives remain in use."""
        _, *previous = (
            *(generation.folder for generation in self.generations.history()),
            self.root,
        )
        folders = [
            f"{generation}/{table}"
            for generation in previous
            for table in (REJECTS_TABLE, RUN_LOG_TABLE)
        ]
        return [folder for folder in folders if Location(self.spark, folder).exists()]


def get_archive_path(generation_folder: str, table: str) -> str:
    return f"{generation_folder}/archived_{table}"
