"""Storage layout of the daily job's tables and exports."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from noticemill.sources import files
from noticemill.sources.dated import DatePartitionedTable, resolve_catalog_name
from noticemill.sources.landing import LandingTable
from noticemill.sources.schemas import EVENT_RESULT, EXPORT_MANIFEST
from noticemill.sources.scratch import scratch_dir

LANDING_FOLDER = "landing"
EXPORTS_FOLDER = "exports"


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, otherwise a new scratch folder for a trial run."""
    return out_dir or scratch_dir(spark, "output")


@dataclass(frozen=True)
class Warehouse:
    """The daily job's storage locations. Instantiate directly for a custom layout."""

    landing: LandingTable
    results: DatePartitionedTable
    manifests: DatePartitionedTable
    exports: str

    @classmethod
    def under(cls, spark: SparkSession, out_dir: str | None) -> "Warehouse":
        """Create a warehouse with the standard layout under one root folder."""
        root = resolve_output_dir(spark, out_dir)
        landing_path = f"{root}/{LANDING_FOLDER}"
        results_path = f"{root}/event_result"
        return cls(
            landing=LandingTable(
                spark,
                landing_path,
                resolve_catalog_name(spark, "landing", landing_path),
            ),
            results=DatePartitionedTable(
                spark,
                results_path,
                EVENT_RESULT,
                resolve_catalog_name(spark, "event_result", results_path),
            ),
            manifests=DatePartitionedTable(
                spark, f"{root}/export_manifest", EXPORT_MANIFEST
            ),
            exports=f"{root}/{EXPORTS_FOLDER}",
        )

    def export_folder(self, dt: str) -> str:
        """Return the CSV export folder for a run date."""
        return f"{self.exports}/{dt}"

    def export_files(self, dt: str) -> list[str]:
        """List the CSV file names in a run date's export folder."""
        return files.find(self.results.spark, self.export_folder(dt), "*.csv")
