"""The input and output directories of a job."""

import json
import logging
import threading
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from framecast.session import CODEGEN_SETTINGS, get_unset_settings
from framecast.sources.files import Folder
from framecast.sources.inputs import fingerprint, read_input
from framecast.sources.scratch import create_scratch_folder
from framecast.sources.tables import CsvTable, KeyedTable, Table
from framecast.sources.versions import Versions

log = logging.getLogger("framecast")

MAX_REPORTED_EXAMPLES = 20


class Workspace:
    """Provides access to a job's raw inputs and its output tables, exports and reports.

    Without ``out_dir``, outputs go to a scratch directory that is deleted when the application exits.
    Because the jobs process wide rows, a codegen method size limit is set if the session has none.
    """

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str | None = None):
        self.spark = spark
        self.data_dir = str(data_dir)
        self._out = Folder(spark, out_dir) if out_dir else None
        self._lock = threading.Lock()
        self._fingerprints = {}
        for name, value in get_unset_settings(spark, CODEGEN_SETTINGS).items():
            spark.conf.set(name, value)

    @property
    def out(self) -> Folder:
        """The output directory. The scratch fallback is created on first access, which is thread-safe."""
        with self._lock:
            self._out = self._out or create_scratch_folder(self.spark)
            return self._out

    def input(self, name: str) -> DataFrame:
        """Read a raw input table."""
        return read_input(self.spark, self.data_dir, name)

    def fingerprint(self, *input_names: str) -> str:
        """Return a fingerprint of the input tables for detecting stale results. It is cached on first call."""
        if input_names not in self._fingerprints:
            self._fingerprints[input_names] = fingerprint(
                self.spark, self.data_dir, *input_names
            )
        return self._fingerprints[input_names]

    def table(self, name: str, schema: str | None = None) -> Table:
        """Return an output table."""
        return Table(self.spark, self.out.child(name), schema)

    def keyed_table(
        self, name: str, key: Sequence[str], schema: str | None = None
    ) -> KeyedTable:
        """Return an output table that supports upserts."""
        return KeyedTable(self.spark, self.out.child(name), key, schema)

    def export(self, name: str, schema: str | None = None) -> CsvTable:
        """Return a CSV export table."""
        return CsvTable(self.spark, self.out.child("exports", name), schema)

    def model(self, name: str) -> Versions:
        """Return the version store for a model."""
        return Versions(self.spark, self.out.child("models", name))

    def report(self, name: str, **metrics: object) -> None:
        """Log metrics and write them to ``reports/<name>.json``."""
        text = json.dumps(metrics, default=str, ensure_ascii=False)
        log.info("%s: %s", name, text)
        self.out.write_text(f"reports/{name}.json", text + "\n")

    def set_aside(self, name: str, rejected_rows: DataFrame) -> None:
        """Write rejected rows to ``quarantine/<name>`` and report them.

        The report includes the row count and sample values from the first column.
        """
        table = self.table(f"quarantine/{name}")
        quarantined = table.replace(rejected_rows)
        examples = [
            value
            for (value,) in quarantined.select(quarantined.columns[0]).take(
                MAX_REPORTED_EXAMPLES
            )
        ]
        self.report(
            name,
            count=quarantined.count(),
            examples=examples,
            stored_in=table.versions.live()[0],
        )
