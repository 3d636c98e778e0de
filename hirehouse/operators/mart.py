"""A denormalised data mart of hires with department and job names, partitioned by year."""

from uuid import uuid4

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hirehouse.functions.columns import named
from hirehouse.operators.reports import hires_in, with_period
from hirehouse.operators.skew import broadcast_if_small
from hirehouse.sources import files
from hirehouse.sources.local_rows import create_local_df
from hirehouse.sources.parquet import ParquetStore

BUILDS_TABLE = "_builds"
BUILDS_SCHEMA = "year int, build string, columns string"
ALL_YEARS = None


def deduplicate_dimension(dimension: DataFrame, name_col: str) -> DataFrame:
    """Return ``[id, <name_col>]`` with the minimum non-null name for each non-null id."""
    return (
        dimension.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.min(name_col).alias(name_col))
    )


def flatten(hires: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Add ``department``, ``job``, ``year`` and ``quarter``, keeping exactly one row per hire."""
    flat_hires = hires
    for name_col, dimension in (("department", departments), ("job", jobs)):
        join_key = f"{name_col}_id"
        lookup = deduplicate_dimension(dimension, name_col).withColumnRenamed(
            "id", join_key
        )
        flat_hires = flat_hires.join(broadcast_if_small(lookup), join_key, "left")
    return with_period(flat_hires.select(*hires.columns, "department", "job"))


class HiringMart:
    """Denormalised hires stored under ``<folder>/<build>/year=<year>/``.

    Undated hires have their own partition. Builds only add files; a metadata table then points
    readers to the new build, for one year or for all. Failed builds are therefore never visible,
    and a year with no remaining hires becomes empty.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._builds = ParquetStore(spark, folder).table(BUILDS_TABLE)

    def publish(
        self, hires: DataFrame, departments: DataFrame, jobs: DataFrame
    ) -> None:
        """Build and publish all years in one pass."""
        self._build(flatten(hires, departments, jobs), ALL_YEARS, kept=[])

    def rebuild_year(
        self, hires: DataFrame, departments: DataFrame, jobs: DataFrame, year: int
    ) -> None:
        """Rebuild one year of a published mart, leaving the other years unchanged."""
        retained_builds = [
            entry for entry in self._builds.read().collect() if entry.year != year
        ]
        self._build(
            flatten(hires_in(hires, year), departments, jobs), year, retained_builds
        )

    def read(self) -> DataFrame:
        """Read the published rows. Filters on ``year`` use partition pruning."""
        entries = {entry.year: entry for entry in self._builds.read().collect()}
        rows = self._scan(entries.pop(ALL_YEARS))
        for year, entry in entries.items():
            rows = rows.filter(~F.col("year").eqNullSafe(year)).unionByName(
                self._scan(entry)
            )
        return rows

    def _scan(self, entry: Row) -> DataFrame:
        schema = StructType.fromDDL(entry.columns)
        rows = self.spark.read.schema(schema).parquet(
            files.build_child_path(self.folder, entry.build)
        )
        return rows.select(*map(named, schema.names))

    def _build(self, flat_hires: DataFrame, year: int | None, kept: list[Row]) -> None:
        build_id = f"build-{uuid4().hex}"
        flat_hires.write.partitionBy("year").parquet(
            files.build_child_path(self.folder, build_id)
        )
        entries = [*kept, (year, build_id, flat_hires.schema.toDDL())]
        self._builds.replace(create_local_df(self.spark, entries, BUILDS_SCHEMA))
