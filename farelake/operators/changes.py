"""File- and load-level changes to bronze, planned separately from their execution.

An issue is a complete new version of a file: all its reissued rows with the same ingestion time.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.operators.joins import LookupTable
from farelake.schema import FILE_LOAD_KEY, INGESTED_AT, SOURCE_FILE
from farelake.sources.scratch import materialize


@dataclass(frozen=True)
class BronzeChange:
    """A change that deletes the files or loads in `withdrawn` and inserts any `new_rows`."""

    withdrawn: LookupTable
    new_rows: DataFrame | None = None

    def affected_rows(self, bronze: DataFrame) -> DataFrame:
        """Return the rows that this change deletes or inserts."""
        return self._with_new_rows(self.withdrawn.join(bronze, "semi"))

    def apply(self, bronze: DataFrame) -> DataFrame:
        return self._with_new_rows(self.withdrawn.join(bronze, "anti"))

    def _with_new_rows(self, df: DataFrame) -> DataFrame:
        if self.new_rows is None:
            return df
        return df.unionByName(self.new_rows, allowMissingColumns=True)


def plan_file_replacement(df: DataFrame) -> BronzeChange:
    """Plan a change that overwrites each source file in `df` with its rows from `df`."""
    return BronzeChange(
        LookupTable(df.select(SOURCE_FILE).distinct(), [SOURCE_FILE]), df
    )


def plan_reissues(
    reissues: DataFrame, known_issues: DataFrame | None = None
) -> BronzeChange:
    """Plan a change that replaces each reissued file with its latest issue, as of `issued_at`.

    A file is skipped if `known_issues` has a later ingestion time for it.
    """
    issues = get_latest_loads(reissues)
    if known_issues is not None:
        latest_loads = get_latest_loads(
            issues.unionByName(known_issues.select(*FILE_LOAD_KEY))
        )
        issues = issues.join(latest_loads, list(FILE_LOAD_KEY), "semi")
    files = LookupTable(
        materialize(issues.withColumnRenamed(INGESTED_AT, "issued_at")), [SOURCE_FILE]
    )
    new_rows = (
        files.join(reissues).filter(f"{INGESTED_AT} = issued_at").drop("issued_at")
    )
    return BronzeChange(files, new_rows)


def plan_load_removal(loads: DataFrame) -> BronzeChange:
    """Plan a change that deletes the given loads, identified by source file and ingestion time."""
    return BronzeChange(
        LookupTable(materialize(loads.select(*FILE_LOAD_KEY).distinct()), FILE_LOAD_KEY)
    )


def get_latest_loads(df: DataFrame) -> DataFrame:
    """Return the latest ingestion time for each source file."""
    return df.groupBy(SOURCE_FILE).agg(F.max(INGESTED_AT).alias(INGESTED_AT))


def split_first_and_later_issues(reissues: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the rows into each file's earliest issue and all later issues."""
    earliest_loads = reissues.groupBy(SOURCE_FILE).agg(
        F.min(INGESTED_AT).alias(INGESTED_AT)
    )
    first_issues = LookupTable(materialize(earliest_loads), FILE_LOAD_KEY)
    return first_issues.join(reissues, "semi"), first_issues.join(reissues, "anti")


def find_superseded_loads(bronze: DataFrame) -> DataFrame:
    """Return loads superseded by a later load of the same file, e.g. after an interrupted load."""
    loads = materialize(bronze.select(*FILE_LOAD_KEY).distinct())
    return loads.join(get_latest_loads(loads), list(FILE_LOAD_KEY), "anti")
