"""Demand exports of single sites: CSV files whose columns come in any order."""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEASURES = ("current_demand", "avg_fee", "price_delta_pct", "price_level")
LINE_SCHEMA = "site_id bigint, line_no bigint, period_text string, " + ", ".join(f"{m} string" for m in MEASURES)


def parse_demand_csv(content: bytes) -> Iterator[tuple]:
    """``line_no, period_text`` and the four measures as text, for every line below the header.

    The first column is the period whatever its name. Measures are found by
    their header in any case; of equal headers the leftmost counts. A measure
    that a line or the header lacks is None.
    """
    lines = csv.reader(io.StringIO(content.decode("utf-8-sig", errors="replace"), newline=""))
    header = [name.strip().lower() for name in next(lines, [])]
    places = [header.index(m, 1) if m in header[1:] else len(header) for m in MEASURES]
    for line_no, line in enumerate(lines, 1):
        if line:
            yield line_no, line[0], *(line[i] if i < min(len(line), len(header)) else None for i in places)


def _line_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["site_id", "line_no", "period_text", *MEASURES]
    types = [pa.int64(), pa.int64(), *[pa.string()] * (1 + len(MEASURES))]
    for batch in batches:
        for site_id, content in zip(batch["site_id"], batch["content"]):
            lines = [(site_id.as_py(), *line) for line in parse_demand_csv(content.as_py())]
            if lines:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*lines), types)], names=names)


def demand_lines(files: DataFrame) -> DataFrame:
    """The lines of all ``files(site_id, content)`` with numeric measures; text that is no number gives null."""
    from demandcast.workers import ship_package

    ship_package(files.sparkSession)
    lines = files.select("site_id", "content").mapInArrow(_line_batches, LINE_SCHEMA)
    numbers = [F.trim(m).try_cast("double").alias(m) for m in MEASURES]
    return lines.select("site_id", "line_no", "period_text", *numbers)
