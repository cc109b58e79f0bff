"""A data lake: a root folder that stores each table as `<name>.parquet`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from labourlake.sources import schemas
from labourlake.sources.bronze import BronzeTable
from labourlake.sources.small import Schema
from labourlake.sources.storage import list_entries, new_scratch_path
from labourlake.sources.table import FILE_PARTITION_COLUMNS, Table


class Lake:
    """The tables under `root`. Inputs and outputs share one layout, so a job can read another job's lake."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

        self.listing_pages = self.table("listing_pages", schemas.LISTING_PAGES)
        self.archives = self.table("release_archives", schemas.ARCHIVES)
        self.layouts = self.table("record_layouts", schemas.LAYOUTS)
        self.codebook = self.table("codebook", schemas.CODEBOOK)
        self.respondents = self.table("respondents", schemas.RESPONDENTS)

        self.bronze = BronzeTable(
            spark,
            self.path("bronze_lines.parquet"),
            schemas.BRONZE,
            FILE_PARTITION_COLUMNS,
            gather=False,
        )
        self.manifests = self.table("manifests", schemas.MANIFESTS, ["year"])
        self.quarantine = self.table(
            "quarantine", schemas.QUARANTINE, FILE_PARTITION_COLUMNS
        )
        self.silver = self.table("silver", schemas.SILVER, FILE_PARTITION_COLUMNS)
        self.gold = self.table("gold", schemas.GOLD, FILE_PARTITION_COLUMNS)

        self.run_log = self.table("run_log", schemas.RUN_LOG)
        self.load_log = self.table("load_log", schemas.LOAD_LOG)
        self.row_counts = self.table("row_counts", schemas.ROW_COUNTS)
        self.quality_audit = self.table("quality_audit", schemas.QUALITY_AUDIT)

        self.model_scores = self.table("model_scores", schemas.MODEL_SCORES)
        self.logistic_terms = self.table("logistic_terms", schemas.LOGISTIC_TERMS)
        self.boosted_leaves = self.table("boosted_leaves", schemas.BOOSTED_LEAVES)

    @classmethod
    def for_output(cls, spark: SparkSession, root: str | None) -> Lake:
        """Return the lake at `root`, or a new lake in the cluster's shared folder if `root` is not given."""
        return cls(spark, root or new_scratch_path(spark, "output"))

    def path(self, name: str) -> str:
        """Return the path of the file or folder `name` under the lake root."""
        return f"{self.root}/{name}"

    def table(
        self,
        name: str,
        schema: Schema,
        partition_by: Sequence[str] = (),
        gather: bool = True,
    ) -> Table:
        """Return a handle to the table `name` in this lake."""
        return Table(
            self.spark, self.path(f"{name}.parquet"), schema, partition_by, gather
        )

    def read(self, name: str) -> DataFrame:
        """Read the table `name` with its stored schema. A predefined table that is missing reads as empty."""
        path = self.path(f"{name}.parquet")
        known_table = {
            table.path: table
            for table in vars(self).values()
            if isinstance(table, Table)
        }.get(path)
        if known_table and not any(list_entries(self.spark, path)):
            return known_table.read()
        partition_only_columns = (
            set(known_table.partition_by) - set(known_table.schema)
            if known_table
            else ()
        )
        return self.spark.read.parquet(path).drop(*partition_only_columns)

    def publish(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table `name` with `df` and read it back."""
        table = self.table(name, dict(df.dtypes), partition_by, gather=False)
        table.overwrite(df)
        return table.read()
