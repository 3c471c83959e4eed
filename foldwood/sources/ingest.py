"""Ingestion of parsed lines: valid rows go to a typed table and invalid lines to quarantine."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwood.sources.text_files import LINE_KEYS

OK = "ok"
BLANK = "blank"


@dataclass(frozen=True)
class IngestResult:
    """The output of an ingestion. ``lines`` holds every written line with its ``status``."""

    lines: DataFrame

    @property
    def rows(self) -> DataFrame:
        """The valid, typed rows, stored in the ``status=ok`` partition."""
        return get_accepted_rows(self.lines)

    @property
    def quarantine(self) -> DataFrame:
        """The rejected lines, stored in one partition per reason."""
        return get_rejected_lines(self.lines)


def get_accepted_rows(parsed: DataFrame) -> DataFrame:
    """Return the typed rows that parsed successfully."""
    return parsed.filter(F.col("status") == OK).drop("status", "line_text")


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the rejected lines with their ``reason`` and raw text."""
    return parsed.filter(F.col("status") != OK).select(
        *LINE_KEYS, F.col("status").alias("reason"), "line_text"
    )


def clear_valid_line_text(parsed: DataFrame) -> DataFrame:
    """Set ``line_text`` to null for valid lines, keeping it only for rejected ones."""
    return parsed.withColumn(
        "line_text", F.when(F.col("status") != OK, F.col("line_text"))
    )


def write_ingested(parsed: DataFrame, folder: str) -> IngestResult:
    """Write valid and rejected lines to a new ``folder`` in one pass by partitioning on status."""
    output = clear_valid_line_text(parsed)
    output.write.partitionBy("status").parquet(folder)
    written = parsed.sparkSession.read.schema(output.schema).parquet(folder)
    return IngestResult(written.select(*output.columns))
