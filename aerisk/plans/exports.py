"""The batch jobs over nested folders of CSV exports, whose patient files may be of the modern or the legacy layout."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession

from aerisk.operators import baseline as baseline_ops
from aerisk.operators import patients as patient_ops
from aerisk.plans.context import Tables
from aerisk.sources.csv import csv_shard_files, csv_shard_layouts, read_csv_files


class ExportTables(Tables):
    """Health records as ``<root>/*/*/csv/<table>.csv``; give it to the feature or the baseline build.

    Neither the number of files nor the order of their columns matters. A
    person with rows in both patient layouts has result rows from both. Set
    ``multi_line`` if values hold line breaks; files are then read whole by one
    task each, so leave it off for very large ones.
    """

    def __init__(self, spark: SparkSession, root: str, multi_line: bool = False, **settings):
        super().__init__(spark, root, **settings)
        self.multi_line = multi_line

    def layouts(self, name: str) -> list[DataFrame]:
        return self._memo(("layouts", name), lambda: csv_shard_layouts(self.spark, self.root, name, self.multi_line))

    def raw(self, name: str) -> DataFrame:
        return self._memo(("raw", name), lambda: reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), self.layouts(name)))

    def _people(self, patients: DataFrame) -> DataFrame:
        patient_ops.check_layout(patients)
        if not patient_ops.is_legacy(patients.columns):
            return patient_ops.normalize_patients(patients, self.as_of_col)
        fields = patients.select(*[patients[name].alias(f"f{i}") for i, name in enumerate(patient_ops.LEGACY_FIELDS, 1)])
        return patient_ops.legacy_people(fields, self.as_of_col)

    def validated_patients(self) -> DataFrame:
        def build() -> DataFrame:
            people = reduce(DataFrame.unionByName, map(self._people, self.layouts(self.patients)))
            return patient_ops.validate_cities(people, self.raw("towns"), towns_rows=self.town_rows)

        return self._memo("validated", build)

    def baseline_people(self, today: Column) -> DataFrame:
        """Modern files by column, legacy ones line by line, as their fields aren't quoted."""
        def people(names: tuple[str, ...], paths: list[str]) -> DataFrame:
            if patient_ops.is_legacy(names):
                return baseline_ops.legacy_baseline_patients(patient_ops.read_legacy_patients(self.spark.read.text(paths)), today)
            return baseline_ops.modern_baseline_patients(read_csv_files(self.spark, names, paths, self.multi_line), today)

        files = csv_shard_files(self.spark, self.root, self.patients)
        return reduce(DataFrame.unionByName, [people(*group) for group in files.items()])
