"""Copy a set of test tables, adding synthetic high-cardinality labels and categories."""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from foldwood.sources.tables import SCHEMAS

NUM_UNEXPECTED_LABELS = 1_200
NUM_UNEXPECTED_PORTS = 1_400


def write_high_cardinality_tables(output_dir: Path, source_dir: str) -> Path:
    tables = {name: pq.read_table(f"{source_dir}/{name}.parquet") for name in SCHEMAS}

    def update_column(
        name: str, column: str, transform: Callable[[int, object], object]
    ) -> None:
        table = tables[name]
        values = [
            transform(index, value)
            for index, value in enumerate(table[column].to_pylist())
        ]
        field = table.schema.field(column)
        tables[name] = table.set_column(
            table.schema.get_field_index(column), field, [values]
        )

    def inject_unexpected_label(index: int, label: str) -> str:
        return (
            f"stray {index}"
            if index % 3 == 0 and index < 3 * NUM_UNEXPECTED_LABELS
            else label
        )

    update_column("balance_trials", "label", inject_unexpected_label)
    update_column(
        "manifest_lines", "line_text", lambda i, text: f"{text}{i}" if i % 5 else text
    )
    tables["passengers"] = pa.concat_tables([tables["passengers"]] * 3)[
        : 2 * NUM_UNEXPECTED_PORTS
    ]
    update_column("passengers", "passenger_id", lambda i, _: i)
    update_column(
        "passengers", "embarked", lambda i, port: f"port {i}" if i % 14 < 7 else port
    )

    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return output_dir
