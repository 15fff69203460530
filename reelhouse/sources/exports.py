"""CSV exports at fixed paths, for dashboards and other tools that cannot read release manifests."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelhouse.sources import filesystem
from reelhouse.sources.csv_files import READ_OPTIONS, WRITE_OPTIONS, write_csv

_FILE_NAME = "rows-{:06d}.csv"
_FILE_PATTERN = "rows-" + "[0-9]" * 6 + ".csv"


class Exports:
    """CSV exports under ``root``, staged until all are ready. Multiple threads may stage exports."""

    def __init__(self, spark: SparkSession, root: str, staging_root: str):
        self._spark = spark
        self._root = root
        self._staging = staging_root
        self._staged: dict[str, tuple[str, list[str]]] = {}

    def replace(self, folder: str, df: DataFrame) -> None:
        """Stage ``df`` to overwrite ``folder``. An empty DataFrame writes only the header."""
        staging_path = filesystem.new_owned_folder_path(self._staging, "table")
        write_csv(df, staging_path)
        self._staged[folder] = staging_path, df.columns

    def replace_batches(self, folders: Mapping[str, str], df: DataFrame) -> None:
        """Stage the rows of each ``batch_id`` to overwrite its folder. No folder is created for an empty batch."""
        staging_path = filesystem.new_owned_folder_path(self._staging, "batches")
        # Use a literal for a single batch so that Spark skips sorting by the partition column.
        partition_col = F.lit(*folders) if len(folders) == 1 else F.col("batch_id")
        df.withColumn("part", partition_col).write.partitionBy("part").options(
            **WRITE_OPTIONS
        ).csv(staging_path)
        for batch_id, folder in folders.items():
            self._staged[folder] = f"{staging_path}/part={batch_id}", df.columns

    def put_in_place(self) -> None:
        """Move the staged files to their final paths. Files outside the export naming pattern are left untouched.

        Surplus files from the previous export are deleted if this process created them. Those created by an
        earlier process are overwritten with header-only files and remain part of the new export.
        """
        spark = self._spark
        for folder, (staging_path, columns) in self._staged.items():
            target = f"{self._root}/{folder}"
            names = filesystem.list_names(spark, staging_path, "part-*.csv")
            for index, name in enumerate(names):
                filesystem.replace_file_atomically(
                    spark,
                    f"{staging_path}/{name}",
                    f"{target}/{_FILE_NAME.format(index)}",
                )
            for name in filesystem.list_names(spark, target, _FILE_PATTERN):
                if name >= _FILE_NAME.format(
                    len(names)
                ) and not filesystem.remove_if_owned(spark, f"{target}/{name}"):
                    filesystem.create_text_file(
                        spark, staging_path, name, ",".join(columns) + "\n"
                    )
                    filesystem.replace_file_atomically(
                        spark, f"{staging_path}/{name}", f"{target}/{name}"
                    )


@contextmanager
def exporting(
    spark: SparkSession, root: str, enabled: bool = True
) -> Iterator[Exports | None]:
    """Stage exports within the context and publish them on successful exit. Yield ``None`` if not ``enabled``."""
    staging_root = filesystem.new_owned_folder_path(f"{root}/staging", "exports")
    exports = Exports(spark, root, staging_root)
    try:
        yield exports if enabled else None
        exports.put_in_place()
    finally:
        filesystem.remove_if_owned(spark, staging_root)


def read_export(
    spark: SparkSession, folders: str | list[str], schema: StructType | str
) -> DataFrame:
    """Read exported CSV folders, matching columns to ``schema`` by position."""
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(folders)
